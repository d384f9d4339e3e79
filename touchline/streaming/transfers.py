"""Tables updated incrementally from a stream of transfers.

No watermark is used, because late transfers must never be dropped. Each function takes the stream
and its own output folder, processes the available data, and returns the stored table. The
corresponding job backfills that table from the stored transfer history.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from touchline.functions.parsing import parse_day
from touchline.operators.seasons import parse_and_filter_by_date
from touchline.plans.careers import get_latest_transfers
from touchline.plans.flows import PATH, build_team_league_dimension, with_leagues
from touchline.plans.model_tables import LAST_SEASON, MODEL_COLUMNS
from touchline.registry import job
from touchline.runtime import run_concurrently, get_shuffle_partitions
from touchline.sources.catalog import load_table
from touchline.sources.keyed_tables import BucketedTable, KeyedTable
from touchline.sources.schemas import TEAMS, TRANSFERS
from touchline.sources.storage import resolve_output_folder
from touchline.streaming.arrivals import (
    append_batch,
    run_available_now,
    validate_stream_settings,
    replay_table,
)

INGESTED_SCHEMA = """player_id bigint, season_name string, transfer_date date, from_team_id bigint,
    to_team_id bigint, transfer_type string, value_at_transfer double, transfer_fee string,
    season_id int"""
FLOWS_SCHEMA = """season_id int, from_league string, to_league string, n bigint,
    last_transfer_date date"""
MOVES_SCHEMA = """player_id bigint, move_rank int, transfer_date date, from_team_id bigint,
    to_team_id bigint"""
# Approximate number of seasons in a history, used to size the bucket count per season partition.
TYPICAL_SEASONS = 32


def ingest_transfers(transfers: DataFrame, folder: str) -> DataFrame:
    """Ingest deduplicated transfers, partitioned by season, and quarantine invalid dates.

    Duplicates are detected by comparing a batch against only the buckets its rows map to, so the
    stream keeps no state that grows with history.
    """
    spark = transfers.sparkSession
    table = BucketedTable(
        spark,
        f"{folder}/transfers",
        INGESTED_SCHEMA,
        keys=["player_id", "transfer_date"],
        partition_by=["season_id"],
        n_buckets=math.ceil(get_shuffle_partitions(spark) / TYPICAL_SEASONS),
    )

    def append_new_transfers(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = parse_and_filter_by_date(batch_df, "transfer_date")
        table.append(
            valid_df.distinct().subtract(table.read(batch_id, keys_of=valid_df)),
            batch_id,
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = batch_df.filter(parse_day("transfer_date").isNull())
        run_concurrently(
            spark,
            lambda: append_new_transfers(batch_df, batch_id),
            lambda: append_batch(invalid_df, f"{folder}/quarantine", batch_id),
        )

    run_available_now(transfers, write_batch, folder)
    return table.read()


def update_league_flows(
    transfers: DataFrame, teams: DataFrame, folder: str, last_season: int = LAST_SEASON
) -> DataFrame:
    """Update the transfer count and latest date per season, origin and destination league."""
    keys = ["season_id", *PATH]
    table = KeyedTable(
        transfers.sparkSession, f"{folder}/league_flows", FLOWS_SCHEMA, keys
    )
    valid_df = parse_and_filter_by_date(transfers, "transfer_date", last=last_season)
    counts = (
        with_leagues(valid_df, build_team_league_dimension(teams))
        .groupBy(*keys)
        .agg(count("*").alias("n"), F.max("transfer_date").alias("last_transfer_date"))
    )
    validate_stream_settings(table.spark, folder, last_season=last_season)
    run_available_now(counts, table.upsert, folder, mode="update")
    return table.read()


def update_latest_transfers(
    transfers: DataFrame, folder: str, last_season: int = LAST_SEASON
) -> DataFrame:
    """Update each player's three latest transfers. Late rows are ranked by transfer date."""
    table = KeyedTable(
        transfers.sparkSession, f"{folder}/last_moves", MOVES_SCHEMA, ["player_id"]
    )
    columns = MODEL_COLUMNS[TRANSFERS]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_df = table.read(before=batch_id, keys_of=batch_df)
        table.upsert(
            get_latest_transfers(batch_df.unionByName(stored_df.select(*columns))),
            batch_id,
        )

    valid_df = parse_and_filter_by_date(
        transfers, "transfer_date", last=last_season
    ).select(*columns)
    validate_stream_settings(table.spark, folder, last_season=last_season)
    run_available_now(valid_df, write_batch, folder)
    return table.read()


@job
def stream_transfer_ingest(
    spark: SparkSession, root: str, *, output: str | None = None
) -> DataFrame:
    """Stream the transfers into a deduplicated table partitioned by season.

    Rows that match on every column are duplicates. Rows without a valid date are quarantined.
    """
    folder = resolve_output_folder(spark, root, output)
    return ingest_transfers(replay_table(spark, root, TRANSFERS, folder), folder)


@job
def stream_league_flows(
    spark: SparkSession,
    root: str,
    *,
    output: str | None = None,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Stream the transfers into league-to-league counts per season."""
    folder = resolve_output_folder(spark, root, output)
    teams = load_table(spark, root, TEAMS)
    transfer_stream = replay_table(spark, root, TRANSFERS, folder)
    return update_league_flows(transfer_stream, teams, folder, last_season)


@job
def stream_last_moves(
    spark: SparkSession,
    root: str,
    *,
    output: str | None = None,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Stream the transfers into a table of each player's three latest transfers."""
    folder = resolve_output_folder(spark, root, output)
    return update_latest_transfers(
        replay_table(spark, root, TRANSFERS, folder), folder, last_season
    )
