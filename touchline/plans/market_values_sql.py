"""DuckDB SQL for the season-end market values."""

from touchline.plans.shared_sql import day, build_season_subquery, value

MOST_RECENT_FIRST = (
    "valuation_date DESC, recorded_at DESC NULLS LAST, market_value DESC"
)


def build_valid_valuations_query(table: str) -> str:
    """Build a subquery for the rows of ``table`` that have a valid date and a market value."""
    return f"""(SELECT * REPLACE ({day("valuation_date")} AS valuation_date) FROM {table} t
        WHERE {day("t.valuation_date")} IS NOT NULL AND {value("market_value")} IS NOT NULL)"""


SEASON_MARKET_VALUES = f"""
SELECT s.player_id, season_year, valuation_date, market_value
FROM (SELECT DISTINCT player_id, season_year FROM {build_season_subquery("player_performances", 2015)}) s
LEFT JOIN {build_valid_valuations_query("player_market_value")} v
    ON v.player_id = s.player_id AND valuation_date <= make_date(season_year, 6, 30)
QUALIFY row_number() OVER (
    PARTITION BY s.player_id, season_year ORDER BY {MOST_RECENT_FIRST}) = 1"""
