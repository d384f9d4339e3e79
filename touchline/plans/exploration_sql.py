"""DuckDB SQL for the exploration reports."""

from touchline.plans.cleaning_sql import ALL_COLUMNS
from touchline.plans.shared_sql import (
    PERFORMANCE_MEASURES,
    collapse_whitespace,
    day,
    each,
    parse_number,
    transfer_season,
    union_all,
    value,
)

NUMERIC_VARIABLES = {
    "player_profiles": ("height",),
    "transfer_history": ("transfer_fee", "value_at_transfer"),
    "player_market_value": ("market_value",),
    "player_injuries": ("days_missed", "games_missed"),
    "player_performances": PERFORMANCE_MEASURES,
}
CATEGORICAL_VARIABLES = {
    "player_profiles": (
        "position",
        "main_position",
        "foot",
        "is_eu",
        "country_of_birth",
    ),
    "transfer_history": ("transfer_type",),
    "player_performances": ("competition_name",),
}
FOREIGN_KEYS = (
    ("player_performances", "player_id", "player_profiles", "player_id"),
    ("transfer_history", "player_id", "player_profiles", "player_id"),
    ("player_injuries", "player_id", "player_profiles", "player_id"),
    ("player_national_performances", "player_id", "player_profiles", "player_id"),
    ("player_teammates_played_with", "player_id", "player_profiles", "player_id"),
    (
        "player_teammates_played_with",
        "teammate_player_id",
        "player_profiles",
        "player_id",
    ),
    ("player_profiles", "current_club_id", "team_details", "club_id"),
    ("transfer_history", "from_team_id", "team_details", "club_id"),
    ("transfer_history", "to_team_id", "team_details", "club_id"),
    ("player_national_performances", "team_id", "team_details", "club_id"),
)

MISSING_PROFILE = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
        n_rows - count({value("v") if dtype == "double" else "v"}) AS n_missing,
        count(*) FILTER (WHERE {collapse_whitespace("v::VARCHAR")} = '') AS n_blank,
        n_missing / nullif(n_rows, 0) AS missing_rate
    FROM (SELECT "{column}" AS v FROM {table})"""
    for table, column, dtype in ALL_COLUMNS
)

_NUMERIC_COLUMNS = [
    column
    for column in ALL_COLUMNS
    if column[1] in NUMERIC_VARIABLES.get(column[0], ())
]
_NUMERIC_VALUES = union_all(
    f"""SELECT '{column}' AS variable, {parse_number(column) if dtype == "string" else value(column)} AS x
    FROM {table}"""
    for table, column, dtype in _NUMERIC_COLUMNS
)

NUMERIC_HISTOGRAMS = f"""
WITH ranged AS (
    SELECT *, min(x) OVER own AS low, max(x) OVER own AS high FROM ({_NUMERIC_VALUES})
    WHERE x IS NOT NULL WINDOW own AS (PARTITION BY variable)),
counts AS (
    SELECT variable, if(low = high, 0, least(19, floor(20 * (x - low) / (high - low)))) AS bin,
        count(*) AS n
    FROM ranged GROUP BY ALL),
bins AS (
    SELECT *, unnest(range(if(low = high, 1, 20)))::INTEGER AS bin
    FROM (SELECT DISTINCT variable, low, high FROM ranged))
SELECT variable, bins.bin, low + bins.bin * (high - low) / 20 AS lower,
    low + (bins.bin + 1) * (high - low) / 20 AS upper, coalesce(n, 0) AS n
FROM bins LEFT JOIN counts USING (variable, bin)"""

DISTRIBUTION_SHAPE = f"""
WITH centred AS (SELECT *, x - avg(x) OVER (PARTITION BY variable) AS d FROM ({_NUMERIC_VALUES}))
SELECT variable, count(x) AS n, avg(x) AS mean, median(x) AS median, stddev_samp(x) AS std,
    CASE WHEN min(x) < max(x) THEN avg(d * d * d) / power(avg(d * d), 1.5) END AS skewness,
    min(x) AS min, max(x) AS max
FROM (SELECT unnest({[column for _, column, _ in _NUMERIC_COLUMNS]}) AS variable)
LEFT JOIN centred USING (variable) GROUP BY 1"""

CATEGORY_FREQUENCIES = union_all(
    f"""SELECT '{column}' AS variable,
        coalesce(nullif({collapse_whitespace(f"t.{column}::VARCHAR")}, ''), '(missing)') AS category,
        count(*) AS n, n / sum(n) OVER () AS share
    FROM {table} t GROUP BY 2"""
    for table, columns in CATEGORICAL_VARIABLES.items()
    for column in columns
)

_UNPIVOTED_MEASURES_CTE = f"""cells AS (
    FROM (
        SELECT row_no, unnest({list(PERFORMANCE_MEASURES)}) AS measure,
            unnest([{each(value("@"), PERFORMANCE_MEASURES)}]) AS x
        FROM (SELECT *, row_number() OVER () AS row_no FROM player_performances))
    WHERE x IS NOT NULL)"""

PERFORMANCE_CORRELATIONS = f"""
WITH {_UNPIVOTED_MEASURES_CTE},
pairs AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, count(*) AS n,
        if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
    FROM cells a JOIN cells b USING (row_no) GROUP BY ALL),
names AS (SELECT unnest({list(PERFORMANCE_MEASURES)}))
SELECT measure_a, measure_b, coalesce(n, 0) AS n, correlation
FROM (FROM names a (measure_a), names b (measure_b)) LEFT JOIN pairs USING (measure_a, measure_b)"""

PERFORMANCE_PAIR_DENSITY = f"""
WITH {_UNPIVOTED_MEASURES_CTE},
binned AS (
    SELECT row_no, measure, min(x) OVER own AS low, max(x) OVER own AS high,
        if(low = high, 0, least(9, floor(10 * (x - low) / (high - low))))::INTEGER AS bin
    FROM cells WINDOW own AS (PARTITION BY measure))
SELECT a.measure AS measure_a, b.measure AS measure_b, a.bin AS bin_a, b.bin AS bin_b,
    count(*) AS n
FROM binned a JOIN binned b USING (row_no) WHERE a.measure < b.measure GROUP BY ALL"""

_FEE_STATISTICS = """count(*) AS n, avg(fee) AS mean_fee, avg(worth) AS mean_value,
    if(min(fee) < max(fee) AND min(worth) < max(worth), corr(fee, worth), NULL) AS correlation"""

FEE_VALUE_CORRELATION = f"""
WITH priced AS (
    SELECT {parse_number("transfer_fee")} AS fee, {value("value_at_transfer")} AS worth,
        {transfer_season(day("transfer_date"))}::VARCHAR AS season
    FROM transfer_history WHERE fee IS NOT NULL AND worth IS NOT NULL)
SELECT 'all' AS season, {_FEE_STATISTICS} FROM priced
UNION ALL
SELECT season, {_FEE_STATISTICS} FROM priced WHERE season IS NOT NULL GROUP BY 1"""

JOIN_KEY_AUDIT = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
        count(*) - count(id) AS n_null, count(id) FILTER (WHERE matches = 0) AS n_orphan_rows,
        count(DISTINCT id) FILTER (WHERE matches = 0) AS n_orphan_ids,
        coalesce(sum(matches), 0)::BIGINT AS n_joined_rows,
        coalesce(max(uses), 0) AS max_rows_per_id
    FROM (
        SELECT r.{column} AS id, count(r.{column}) OVER (PARTITION BY r.{column}) AS uses,
            (SELECT count(*) FROM {ref_table} t WHERE t.{ref_column} = r.{column}) AS matches
        FROM {table} r)""" for table, column, ref_table, ref_column in FOREIGN_KEYS
)
