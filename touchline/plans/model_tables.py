"""Select the columns and seasons that the tier and prediction models read from the raw tables.

Values are not imputed or clipped here, because the models sum the measures and treat nulls as 0.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if, lit

from touchline.functions.parsing import nan_to_null
from touchline.operators import seasons
from touchline.operators.column_types import normalize_whitespace
from touchline.operators.columns import map_columns, select_columns
from touchline.registry import job
from touchline.runtime import create_local_df, map_concurrently
from touchline.sources.catalog import load_catalog, write_catalog
from touchline.sources.csv_tables import write_csv_table
from touchline.sources.schemas import (
    INJURIES,
    INJURY_MEASURES,
    NATIONAL,
    NATIONAL_MEASURES,
    PERFORMANCES,
    PERFORMANCE_MEASURES,
    PROFILES,
    TRANSFERS,
)
from touchline.sources.storage import resolve_output_folder

# Default season range for the jobs. Later rows are agreed transfers with a future date.
FIRST_SEASON = 2015
LAST_SEASON = 2026

MODEL_COLUMNS = {
    PROFILES: ("player_id", "player_slug"),
    TRANSFERS: ("player_id", "transfer_date", "from_team_id", "to_team_id"),
    PERFORMANCES: ("player_id", "season_name", *PERFORMANCE_MEASURES),
    NATIONAL: ("player_id", *NATIONAL_MEASURES),
    INJURIES: ("player_id", "season_name", *INJURY_MEASURES),
}
SEASON_COLUMNS = {
    TRANSFERS: "season_id",
    PERFORMANCES: "season_year",
    INJURIES: "season_year",
}


class ModelScope(NamedTuple):
    """The input tables and season range of a model."""

    name: str
    tables: tuple[str, ...]
    first_season: int | None
    last_season: int

    def between(self, first: int | None, last: int) -> "ModelScope":
        """Return a copy of this scope with a different season range."""
        return self._replace(first_season=first, last_season=last)


TIERS = ModelScope(
    "tiers", (PROFILES, TRANSFERS, PERFORMANCES, NATIONAL), None, LAST_SEASON
)
PREDICTION = ModelScope("prediction", tuple(MODEL_COLUMNS), FIRST_SEASON, LAST_SEASON)


def _select_model_columns(raw_df: DataFrame, table_name: str) -> DataFrame:
    """Select the model columns and derive the season where applicable, keeping all rows."""
    df = select_columns(raw_df, MODEL_COLUMNS[table_name])
    if table_name == PROFILES:
        return normalize_whitespace(df, ["player_slug"])
    if table_name == TRANSFERS:
        return seasons.with_season_from_date(df, "transfer_date")
    if table_name == NATIONAL:
        return df
    measures = df.columns[2:]
    season_df = seasons.with_season_from_label(
        map_columns(df, measures, nan_to_null), "season_name"
    )
    return season_df.select("player_id", "season_year", *measures)


def _in_season_range(
    table_name: str, first: int | None = None, last: int | None = None
) -> Column:
    if table_name not in SEASON_COLUMNS:
        return lit(True)
    return seasons.in_season_range(SEASON_COLUMNS[table_name], first, last)


def prepare_model_table(
    raw_df: DataFrame, table_name: str, scope: ModelScope
) -> DataFrame:
    """Restrict a raw table to the model's columns and seasons. Raises if a column is missing."""
    bounds = scope.first_season, scope.last_season
    if table_name == TRANSFERS:
        raw_df = seasons.prefilter_by_date(
            select_columns(raw_df, MODEL_COLUMNS[table_name]), "transfer_date", *bounds
        )
    return _select_model_columns(raw_df, table_name).filter(
        _in_season_range(table_name, *bounds)
    )


def load_model_tables(
    spark: SparkSession,
    root: str,
    scope: ModelScope,
    table_names: Iterable[str],
    *,
    strict: bool = True,
) -> dict[str, DataFrame]:
    """Load the named raw tables and prepare them for a model."""
    raw_tables = load_catalog(spark, root, table_names, strict=strict)
    return {
        name: prepare_model_table(df, name, scope) for name, df in raw_tables.items()
    }


def _write_with_row_counts(
    raw_df: DataFrame, table_name: str, scope: ModelScope, folder: str
) -> tuple:
    """Write a prepared table, collecting row counts with an Observation to avoid a second scan."""
    in_range = _in_season_range(table_name, scope.first_season, scope.last_season)
    observation = Observation()
    observed_df = _select_model_columns(raw_df, table_name).observe(
        observation,
        count("*").alias("read"),
        count_if(_in_season_range(table_name)).alias("dated"),
        count_if(in_range).alias("written"),
    )
    write_csv_table(observed_df.filter(in_range), f"{folder}/{scope.name}/{table_name}")
    n_read, n_dated, n_written = (
        observation.get[metric] for metric in ("read", "dated", "written")
    )
    return (
        scope.name,
        table_name,
        n_read,
        n_read - n_dated,
        n_dated - n_written,
        n_written,
    )


@job
def prepare_model_tables(
    spark: SparkSession,
    root: str,
    *,
    output: str | None = None,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Write the input tables for both models and report the rows read, dropped and written.

    Returns one row per model and table. A missing table is skipped with a warning; a missing column
    raises an error. The tier model uses full careers, so ``first_season`` applies only to the
    prediction model.
    """
    folder = resolve_output_folder(spark, root, output)
    raw_tables = load_catalog(spark, root, MODEL_COLUMNS, strict=False)
    scopes = PREDICTION.between(first_season, last_season), TIERS.between(
        None, last_season
    )
    write_tasks = [
        (raw_tables[name], name, scope, folder)
        for scope in scopes
        for name in scope.tables
        if name in raw_tables
    ]
    row_counts = map_concurrently(
        spark, lambda args: _write_with_row_counts(*args), write_tasks
    )
    schema = """model string, table_name string, rows_read bigint, rows_no_season bigint,
        rows_out_of_range bigint, rows_written bigint"""
    return create_local_df(spark, row_counts, schema)


def _load_prepared_table(
    spark: SparkSession,
    root: str,
    output: str | None,
    table_name: str,
    scope: ModelScope,
) -> DataFrame:
    prepared_tables = load_model_tables(spark, root, scope, [table_name])
    write_catalog(spark, prepared_tables, resolve_output_folder(spark, root, output))
    return prepared_tables[table_name]


@job
def prepare_transfer_seasons(
    spark: SparkSession,
    root: str,
    *,
    output: str | None = None,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Prepare transfers for the tier model, keeping valid dates and adding the season."""
    return _load_prepared_table(
        spark, root, output, TRANSFERS, TIERS.between(None, last_season)
    )


@job
def prepare_performance_seasons(
    spark: SparkSession,
    root: str,
    *,
    output: str | None = None,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Prepare recent performances for the prediction model, adding the season year."""
    scope = PREDICTION.between(first_season, last_season)
    return _load_prepared_table(spark, root, output, PERFORMANCES, scope)
