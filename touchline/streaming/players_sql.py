"""DuckDB SQL equivalents of the final tables produced by the per-player streaming jobs."""

from touchline.plans.market_values_sql import (
    MOST_RECENT_FIRST,
    build_valid_valuations_query,
)
from touchline.plans.shared_sql import (
    PERFORMANCE_MEASURES,
    each,
    build_season_subquery,
    value,
)

STREAM_CAREER_TOTALS = f"""
SELECT player_id, count(*) AS n_rows,
    {each("sum(" + value("@") + ") AS @_total", PERFORMANCE_MEASURES)}
FROM {build_season_subquery("player_performances")} GROUP BY 1"""

MERGE_LATEST_MARKET_VALUES = f"""
SELECT player_id, valuation_date, market_value, recorded_at,
    CASE WHEN in_snapshot THEN 'unchanged'
        WHEN bool_or(in_snapshot) OVER player THEN 'updated' ELSE 'inserted' END AS change
FROM (
    SELECT *, true AS in_snapshot FROM {build_valid_valuations_query("player_latest_market_value")}
    UNION ALL
    SELECT *, false FROM {build_valid_valuations_query("player_market_value")})
WINDOW player AS (PARTITION BY player_id)
QUALIFY row_number() OVER (player ORDER BY {MOST_RECENT_FIRST}, in_snapshot DESC) = 1"""
