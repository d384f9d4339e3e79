"""DuckDB SQL for the transfer prediction training tables."""

from touchline.plans.shared_sql import (
    DATED_TRANSFERS,
    INJURY_MEASURES,
    PERFORMANCE_MEASURES,
    each,
    build_season_subquery,
    total,
)

FEATURES = (
    *(f"{measure}_{years}yr" for years in (3, 6) for measure in PERFORMANCE_MEASURES),
    *(f"{measure}_inj_{years}yr" for years in (3, 6) for measure in INJURY_MEASURES),
    "matches_nat",
    "goals_nat",
)

PREDICTION_TASK_CTES = f"""moves AS (FROM {DATED_TRANSFERS} WHERE season_id BETWEEN 2015 AND 2026),
anchors AS (
    SELECT target_season, coalesce(
        (SELECT max(season_id) FROM moves WHERE season_id < target_season), target_season - 1) AS e
    FROM (SELECT max(season_id) AS target_season FROM moves)),
facts AS (
    FROM {build_season_subquery("player_performances", 2015)}
    UNION ALL BY NAME
    FROM {build_season_subquery("player_injuries", 2015)}),
recent AS (FROM facts JOIN anchors ON season_year BETWEEN e - 5 AND e)"""

_LAST_3, _LAST_6 = (
    total("@", f"season_year > e - {window_size}") for window_size in (3, 6)
)

_TRAILING_AGGREGATES = f"""{each(_LAST_3 + " AS @_3yr", PERFORMANCE_MEASURES)},
    {each(_LAST_6 + " AS @_6yr", PERFORMANCE_MEASURES)},
    {each(_LAST_3 + " AS @_inj_3yr", INJURY_MEASURES)},
    {each(_LAST_6 + " AS @_inj_6yr", INJURY_MEASURES)}"""

_LABEL_EXPR = """(player_id IN (
    SELECT player_id FROM moves JOIN anchors ON season_id = target_season))::INTEGER
    AS transferred"""

TRANSFER_FEATURES = f"""
WITH {PREDICTION_TASK_CTES}
SELECT player_id, {_TRAILING_AGGREGATES}, {total("caps")} AS matches_nat, {total("cap_goals")} AS goals_nat,
    {_LABEL_EXPR}
FROM (
    FROM recent
    UNION ALL BY NAME
    SELECT player_id, matches AS caps, goals AS cap_goals FROM player_national_performances)
GROUP BY 1"""

TRANSFER_FEATURES_BY_SEASON = f"""
WITH {PREDICTION_TASK_CTES}
SELECT player_id,
    {each(_LAST_3 + " AS @_last3", PERFORMANCE_MEASURES)},
    {each(_LAST_6 + " AS @_last6", PERFORMANCE_MEASURES)},
    {each(_LAST_3 + " AS @_last3", INJURY_MEASURES)},
    {each(_LAST_6 + " AS @_last6", INJURY_MEASURES)},
    {each(total("@", "season_year = 2025") + " AS season_2025_@", PERFORMANCE_MEASURES)},
    {_LABEL_EXPR}
FROM recent GROUP BY 1"""

TRANSFER_CLASS_BALANCE = f"""
WITH {PREDICTION_TASK_CTES}
SELECT (SELECT target_season FROM anchors) AS target_season,
    (SELECT e FROM anchors) AS feature_end_season, count(*) AS n_players,
    count(*) FILTER (WHERE transferred = 1) AS n_transferred,
    count(*) FILTER (WHERE transferred = 0) AS n_stayed, avg(transferred) AS transfer_rate
FROM ({TRANSFER_FEATURES})"""

PLAYER_SEASON_TOTALS = f"""
WITH {PREDICTION_TASK_CTES}
SELECT player_id, season_year,
    {each(total("@") + " AS @", PERFORMANCE_MEASURES + INJURY_MEASURES)}
FROM facts GROUP BY 1, 2"""

ROLLING_SEASON_FEATURES = f"""
WITH {PREDICTION_TASK_CTES},
features AS (
    SELECT player_id, (e + 1)::INTEGER AS target_season, {_TRAILING_AGGREGATES}
    FROM facts JOIN range(2020, 2026) AS ends (e) ON season_year BETWEEN e - 5 AND e
    GROUP BY 1, 2)
SELECT *, (EXISTS (
    FROM moves WHERE moves.player_id = features.player_id AND season_id = target_season))::INTEGER
    AS transferred
FROM features"""

_MINMAX_TEMPLATE = "coalesce((@ - min(@) OVER ()) / nullif(max(@) OVER () - min(@) OVER (), 0), 0) AS @"

MINMAX_TRANSFER_FEATURES = f"""
SELECT player_id, {each(_MINMAX_TEMPLATE, FEATURES)}, transferred FROM ({TRANSFER_FEATURES})"""
