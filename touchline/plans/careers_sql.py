"""DuckDB reference queries for the career tables."""

from touchline.plans.shared_sql import (
    CAREER_VECTOR,
    DATED_TRANSFERS,
    PERFORMANCE_MEASURES,
    collapse_whitespace,
    each,
    build_season_subquery,
    total,
)

LAST_MOVES = f"""
SELECT player_id,
    row_number() OVER (PARTITION BY player_id ORDER BY transfer_date DESC,
        from_team_id NULLS LAST, to_team_id NULLS LAST)::INTEGER AS move_rank,
    transfer_date, from_team_id, to_team_id
FROM {DATED_TRANSFERS} WHERE season_id <= 2026 QUALIFY move_rank <= 3"""

_TRANSFER_PIVOT_TEMPLATE = """max(from_team_id) FILTER (WHERE move_rank = @) AS move_@_from_team_id,
    max(to_team_id) FILTER (WHERE move_rank = @) AS move_@_to_team_id"""

CAREER_FEATURES = f"""
WITH moves AS (SELECT player_id, {each(_TRANSFER_PIVOT_TEMPLATE, [1, 2, 3])} FROM ({LAST_MOVES}) GROUP BY 1),
club AS (
    SELECT player_id, {each(total("@") + " AS @", PERFORMANCE_MEASURES)}
    FROM {build_season_subquery("player_performances")} GROUP BY 1),
country AS (
    SELECT player_id, {total("matches")} AS national_matches, {total("goals")} AS national_goals
    FROM player_national_performances GROUP BY 1)
SELECT player_id, {collapse_whitespace("player_slug")} AS player_slug, moves.* EXCLUDE (player_id),
    {each("coalesce(@, 0) AS @_total", PERFORMANCE_MEASURES)},
    {each("coalesce(@, 0) AS @_total", ["national_matches", "national_goals"])}
FROM player_profiles
LEFT JOIN moves USING (player_id)
LEFT JOIN club USING (player_id)
LEFT JOIN country USING (player_id)"""

_STANDARDIZE_TEMPLATE = """if(min(@) OVER () = max(@) OVER (), 0,
    (@ - avg(@) OVER ()) / stddev_pop(@) OVER ()) AS @"""

SCALED_CAREER_VECTORS = f"""
SELECT player_id, {each(_STANDARDIZE_TEMPLATE, CAREER_VECTOR)}
FROM ({CAREER_FEATURES}) WHERE {each("@", CAREER_VECTOR, " + ")} > 0"""

SCALED_FEATURE_SUMMARY = f"""
WITH cells AS (
    SELECT unnest({list(CAREER_VECTOR)}) AS feature, unnest([{each("@", CAREER_VECTOR)}]) AS x
    FROM ({SCALED_CAREER_VECTORS}))
SELECT feature, count(x) AS n, round(avg(x), 3) + 0 AS mean, round(stddev_samp(x), 3) AS std,
    round(min(x), 3) AS min, round(quantile_cont(x, 0.25), 3) AS q25,
    round(median(x), 3) AS median, round(quantile_cont(x, 0.75), 3) AS q75,
    round(max(x), 3) AS max
FROM (SELECT unnest({list(CAREER_VECTOR)}) AS feature) LEFT JOIN cells USING (feature) GROUP BY 1"""
