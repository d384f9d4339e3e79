"""Per-player tables updated incrementally from streams of performances and valuations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from touchline.operators.aggregates import career_totals
from touchline.plans.market_values import (
    VALUATION_ORDER,
    is_valid_valuation,
    select_valid_valuations,
)
from touchline.plans.model_tables import LAST_SEASON, TIERS, prepare_model_table
from touchline.registry import job
from touchline.runtime import run_concurrently
from touchline.sources.catalog import load_table
from touchline.sources.keyed_tables import KeyedTable
from touchline.sources.schemas import (
    LATEST_VALUES,
    PERFORMANCES,
    PERFORMANCE_MEASURES,
    VALUATIONS,
)
from touchline.sources.storage import resolve_output_folder
from touchline.streaming.arrivals import (
    append_batch,
    run_available_now,
    has_started,
    validate_stream_settings,
    replay_table,
)

LATEST_VALUES_SCHEMA = """player_id bigint, valuation_date date, market_value double,
    recorded_at timestamp_ntz, change string"""
# Change type of a player's latest value relative to the initial snapshot.
UNCHANGED = "unchanged"
UPDATED = "updated"
INSERTED = "inserted"
SNAPSHOT_VERSION = 0


def update_career_totals(
    performances: DataFrame, folder: str, last_season: int = LAST_SEASON
) -> DataFrame:
    """Incrementally update each player's row count and career totals.

    Running sums are kept in Spark's state store, so a batch never reads historical data and only
    upserts the players it changed.
    """
    prepared_df = prepare_model_table(
        performances, PERFORMANCES, TIERS.between(None, last_season)
    )
    totals = career_totals(prepared_df, "player_id", PERFORMANCE_MEASURES)
    table = KeyedTable(
        totals.sparkSession,
        f"{folder}/career_totals",
        totals.schema.toDDL(),
        ["player_id"],
    )
    validate_stream_settings(table.spark, folder, last_season=last_season)
    run_available_now(totals, table.upsert, folder, mode="update")
    return table.read()


def upsert_latest_values(
    snapshot: DataFrame, valuations: DataFrame, folder: str
) -> DataFrame:
    """Upsert a stream of valuations into a table seeded from a snapshot of latest market values.

    A valuation replaces the stored one only if it is more recent, so late rows, duplicates and
    batch order do not affect the result.
    """
    spark = snapshot.sparkSession
    table = KeyedTable(
        spark, f"{folder}/latest_values", LATEST_VALUES_SCHEMA, ["player_id"]
    )

    def merge_batch(batch_df: DataFrame, version: int) -> None:
        stored_df = table.read(before=version, keys_of=batch_df).select(
            "player_id", struct(*VALUATION_ORDER).alias("stored"), "change"
        )
        is_new = col("change").isNull() | (col("change") == INSERTED)
        change_type = when(is_new, INSERTED).otherwise(UPDATED)
        updates_df = (
            select_valid_valuations(batch_df)
            .groupBy("player_id")
            .agg(F.max("valuation").alias("valuation"))
            .join(stored_df, "player_id", "left")
            .filter("stored IS NULL OR valuation > stored")
            .withColumn(
                "change", lit(UNCHANGED) if version == SNAPSHOT_VERSION else change_type
            )
            .select("player_id", "valuation.*", "change")
        )
        invalid_df = batch_df.filter(~is_valid_valuation())
        run_concurrently(
            spark,
            lambda: table.upsert(updates_df, version),
            lambda: append_batch(invalid_df, f"{folder}/quarantine", version),
        )

    if not has_started(spark, folder):
        merge_batch(snapshot, SNAPSHOT_VERSION)
    run_available_now(
        valuations,
        lambda df, batch_id: merge_batch(df, SNAPSHOT_VERSION + 1 + batch_id),
        folder,
    )
    return table.read()


@job
def stream_career_totals(
    spark: SparkSession,
    root: str,
    *,
    output: str | None = None,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Stream the performances into a table of career totals.

    A total stays null until the player has a value for that measure.
    """
    folder = resolve_output_folder(spark, root, output)
    return update_career_totals(
        replay_table(spark, root, PERFORMANCES, folder), folder, last_season
    )


@job
def merge_latest_market_values(
    spark: SparkSession, root: str, *, output: str | None = None
) -> DataFrame:
    """Merge the valuation history, in batches, into the snapshot of latest market values.

    ``change`` indicates whether a player's row was inserted, updated or unchanged relative to the
    snapshot. Rows without a valid date or a value are quarantined.
    """
    folder = resolve_output_folder(spark, root, output)
    snapshot = load_table(spark, root, LATEST_VALUES)
    return upsert_latest_values(
        snapshot, replay_table(spark, root, VALUATIONS, folder), folder
    )
