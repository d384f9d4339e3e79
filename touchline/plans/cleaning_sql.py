"""DuckDB SQL for the loading, type inference and cleaning jobs."""

from touchline.plans.shared_sql import (
    PERFORMANCE_MEASURES,
    collapse_whitespace,
    day,
    each,
    parse_number,
    union_all,
    value,
)
from touchline.sources.schemas import SCHEMAS

ALL_COLUMNS = [
    (table, *column.split())
    for table, schema in SCHEMAS.items()
    for column in schema.split(",")
]

_IS_DATE_COLUMN_NAME = (
    "regexp_matches(column_name, 'date|day|dob|from|to|since|until|start|end')"
)


def _build_column_profile_query(table: str, column: str, dtype: str) -> str:
    null_tokens = "'', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None'"
    n_chars_expr = "coalesce(sum(length(v)), 0)" if dtype == "string" else "NULL"
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
            count(*) - count(v) AS n_missing, count(DISTINCT v) AS n_distinct,
            {n_chars_expr}::BIGINT AS n_chars
        FROM (SELECT if("{column}"::VARCHAR IN ({null_tokens}), NULL, "{column}") AS v FROM {table})"""


LOAD_CSV_CATALOG = union_all(
    _build_column_profile_query(*column) for column in ALL_COLUMNS
)

_TYPE_MATCH_COUNTS = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
        count(v) AS n_values, count({parse_number("v")}) AS n_numeric, count({day("v")}) AS n_dates
    FROM (SELECT "{column}" AS v FROM {table})"""
    for table, column, dtype in ALL_COLUMNS
    if dtype == "string"
)

INFER_COLUMN_TYPES = f"""
SELECT * EXCLUDE (n_values),
    CASE WHEN {_IS_DATE_COLUMN_NAME} THEN 'date'
        WHEN n_numeric > 0 AND 10 * n_numeric >= 7 * n_rows THEN 'double'
        ELSE 'string' END AS inferred_type,
    CASE inferred_type WHEN 'date' THEN n_values - n_dates
        WHEN 'double' THEN n_values - n_numeric ELSE 0 END AS n_lost
FROM ({_TYPE_MATCH_COUNTS})"""


def _build_parsed_values_query(table: str, column: str, dtype: str) -> str:
    numeric_expr = {
        "string": parse_number("v"),
        "bigint": "v",
        "double": value("v"),
    }.get(dtype, "NULL")
    is_date_expr = f"{day('v')} IS NOT NULL" if dtype == "string" else "false"
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, v IS NOT NULL AS has_value,
            {is_date_expr} AS is_day, ({numeric_expr})::DOUBLE AS amount
        FROM (SELECT "{column}" AS v FROM {table})"""


CLEAN_ALL_TABLES = f"""
WITH columns AS (
    SELECT *, {_IS_DATE_COLUMN_NAME} AS date_named, column_name LIKE '%id' AS is_id,
        regexp_matches(column_name, 'url|href|link|path|image|^date_of_death$') AS unwanted
    FROM (VALUES {each("@", ALL_COLUMNS)}) AS listed (table_name, column_name, type)),
cells AS ({union_all(_build_parsed_values_query(*column) for column in ALL_COLUMNS)}),
typed AS (
    SELECT *,
        CASE WHEN type = 'string' AND date_named THEN 'date'
            WHEN type IN ('bigint', 'double') THEN 'number'
            WHEN n_amounts > 0 AND 10 * n_amounts >= 7 * n THEN 'number' ELSE 'other' END AS kind,
        n - CASE kind WHEN 'date' THEN n_days WHEN 'number' THEN n_amounts ELSE n_values END
            AS n_missing,
        kind = 'number' AND NOT is_id AS is_amount,
        is_amount AND NOT date_named AND n > 0 AND 100 * n_missing >= 85 * n AS sparse,
        if(is_amount AND NOT date_named AND NOT sparse, middle, NULL) AS fill_value
    FROM (
        SELECT columns.*, count(has_value) AS n, count(*) FILTER (WHERE has_value) AS n_values,
            count(*) FILTER (WHERE is_day) AS n_days, count(amount) AS n_amounts,
            median(amount) AS middle
        FROM columns LEFT JOIN cells USING (table_name, column_name)
        WHERE NOT unwanted GROUP BY ALL)),
bounds AS (
    SELECT table_name, column_name, quantile_cont(coalesce(amount, fill_value), 0.01) AS low,
        quantile_cont(coalesce(amount, fill_value), 0.99) AS high
    FROM typed JOIN cells USING (table_name, column_name)
    WHERE is_amount AND NOT sparse GROUP BY ALL)
SELECT table_name, column_name,
    CASE WHEN columns.unwanted THEN 'dropped_name' WHEN sparse THEN 'dropped_sparse'
        ELSE 'kept' END AS outcome,
    kind, n_missing, fill_value, low, high
FROM columns
LEFT JOIN typed USING (table_name, column_name)
LEFT JOIN bounds USING (table_name, column_name)"""

_IMPUTE_MEDIAN_TEMPLATE = "coalesce(@, (SELECT median(@) FROM typed))"
_LOW, _HIGH = (
    f"(SELECT quantile_cont({_IMPUTE_MEDIAN_TEMPLATE}, {q}) FROM typed)"
    for q in (0.01, 0.99)
)
_CLEAN_NUMERIC_TEMPLATE = f"""CASE WHEN (SELECT 100 * count(@) <= 15 * count(*) FROM typed) THEN NULL
    WHEN {_LOW} = {_HIGH} THEN {_IMPUTE_MEDIAN_TEMPLATE}
    ELSE least(greatest({_IMPUTE_MEDIAN_TEMPLATE}, {_LOW}), {_HIGH}) END AS @"""
_MISSING_FLAG_TEMPLATE = "(typed.@ IS NULL)::INTEGER AS @_was_missing"
_NORMALIZE_TEXT_TEMPLATE = f"{collapse_whitespace('typed.@')} AS @"

CLEAN_PLAYER_PROFILES = f"""
WITH typed AS (
    SELECT * REPLACE ({day("date_of_birth")} AS date_of_birth, {parse_number("height")} AS height,
        {value("release_clause")} AS release_clause)
    FROM player_profiles)
SELECT player_id, {each(_NORMALIZE_TEXT_TEMPLATE, ["player_slug", "player_name"])}, date_of_birth,
    {each(_NORMALIZE_TEXT_TEMPLATE, ["country_of_birth", "citizenship"])}, {each(_CLEAN_NUMERIC_TEMPLATE, ["height"])}, is_eu,
    {each(_NORMALIZE_TEXT_TEMPLATE, ["position", "main_position", "foot"])},
    current_club_id, on_loan_from_club_id, player_agent_id,
    {each(_NORMALIZE_TEXT_TEMPLATE, ["player_agent_name", "outfitter", "contract_option"])},
    {each(_NORMALIZE_TEXT_TEMPLATE, ["contract_there_expires", "second_club_name"])},
    {each(_MISSING_FLAG_TEMPLATE, ["date_of_birth", "height", "current_club_id", "on_loan_from_club_id"])},
    {each(_MISSING_FLAG_TEMPLATE, ["player_agent_id", "release_clause"])}
FROM typed"""

CLEAN_PLAYER_PERFORMANCES = f"""
WITH typed AS (
    SELECT * REPLACE ({each(value("@") + " AS @", PERFORMANCE_MEASURES)}) FROM player_performances)
SELECT * REPLACE ({each(_NORMALIZE_TEXT_TEMPLATE, ["season_name", "competition_name", "team_name"])},
        {each(_CLEAN_NUMERIC_TEMPLATE, PERFORMANCE_MEASURES)}),
    {each(_MISSING_FLAG_TEMPLATE, ["competition_id", "team_id", "goals", "assists", "minutes_played"])}
FROM typed"""

CLEAN_TRANSFER_HISTORY = f"""
WITH typed AS (
    SELECT * REPLACE ({day("transfer_date")} AS transfer_date,
        {value("value_at_transfer")} AS value_at_transfer,
        {parse_number("transfer_fee")} AS transfer_fee)
    FROM transfer_history)
SELECT * REPLACE ({each(_NORMALIZE_TEXT_TEMPLATE, ["season_name", "transfer_type"])},
        {each(_CLEAN_NUMERIC_TEMPLATE, ["value_at_transfer", "transfer_fee"])}),
    {each(_MISSING_FLAG_TEMPLATE, ["transfer_date", "from_team_id", "to_team_id"])},
    {each(_MISSING_FLAG_TEMPLATE, ["value_at_transfer", "transfer_fee"])}
FROM typed"""

_CATEGORICAL_COLUMNS = ["country_of_birth", "position", "main_position", "foot"]
_MODE_TEMPLATE = """(SELECT t.@ FROM typed t WHERE t.@ IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""

IMPUTE_TEXT_MODES = f"""
WITH typed AS (
    SELECT player_id, {each("nullif(" + collapse_whitespace("p.@") + ", '') AS @", _CATEGORICAL_COLUMNS)}
    FROM player_profiles p)
SELECT player_id, {each(f"coalesce(typed.@, {_MODE_TEMPLATE}) AS @", _CATEGORICAL_COLUMNS)},
    {each(_MISSING_FLAG_TEMPLATE, _CATEGORICAL_COLUMNS)}
FROM typed"""
