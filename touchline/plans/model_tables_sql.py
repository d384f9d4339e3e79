"""DuckDB SQL equivalents of the model table preparation jobs."""

from touchline.plans.shared_sql import (
    DATED_TRANSFERS,
    PERFORMANCE_MEASURES,
    day,
    each,
    parse_season_label,
    build_season_subquery,
    transfer_season,
    union_all,
    value,
)

# Tables without a season get a constant that is in range for both models.
_SEASON_EXPRESSIONS = {
    "player_profiles": "2026",
    "transfer_history": transfer_season(day("transfer_date")),
    "player_performances": parse_season_label("season_name"),
    "player_national_performances": "2026",
    "player_injuries": parse_season_label("season_name"),
}

PREPARE_MODEL_TABLES = union_all(
    f"""SELECT '{model}' AS model, '{table}' AS table_name, count(*) AS rows_read,
        count(*) FILTER (WHERE season IS NULL) AS rows_no_season,
        count(*) FILTER (WHERE season NOT BETWEEN {first_season} AND 2026) AS rows_out_of_range,
        count(*) FILTER (WHERE season BETWEEN {first_season} AND 2026) AS rows_written
    FROM (SELECT {season_expr} AS season FROM {table})"""
    for model, first_season in (("prediction", 2015), ("tiers", 0))
    for table, season_expr in _SEASON_EXPRESSIONS.items()
    if (model, table) != ("tiers", "player_injuries")
)

PREPARE_TRANSFER_SEASONS = f"""
SELECT player_id, transfer_date, from_team_id, to_team_id, season_id
FROM {DATED_TRANSFERS} WHERE season_id <= 2026"""

PREPARE_PERFORMANCE_SEASONS = f"""
SELECT player_id, season_year, {each(value("@") + " AS @", PERFORMANCE_MEASURES)}
FROM {build_season_subquery("player_performances", 2015)}"""
