"""Training tables for transfer prediction: performance and injury features, and transfer labels."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    lit,
    sequence,
)

from touchline.operators import aggregates
from touchline.operators.aggregates import single_season_sums, trailing_sums
from touchline.operators.columns import affix_columns, fill_zero, union_tables
from touchline.operators.joins import flag_existence, outer_join_features
from touchline.operators.scaling import minmax_scale
from touchline.operators.seasons import filter_seasons
from touchline.plans.model_tables import (
    FIRST_SEASON,
    LAST_SEASON,
    PREDICTION,
    ModelScope,
    load_model_tables,
)
from touchline.registry import job
from touchline.runtime import materialize
from touchline.sources.catalog import Tables
from touchline.sources.csv_tables import write_csv_table
from touchline.sources.schemas import (
    INJURIES,
    INJURY_MEASURES,
    NATIONAL,
    NATIONAL_MEASURES,
    PERFORMANCES,
    PERFORMANCE_MEASURES,
    TRANSFERS,
)
from touchline.sources.storage import resolve_output_folder

LABEL = "transferred"
FEATURE_TABLES = (TRANSFERS, PERFORMANCES, INJURIES, NATIONAL)
SEASONAL_TABLES = (TRANSFERS, PERFORMANCES, INJURIES)

# Map the column name template of each trailing sum to its window size in seasons.
PERFORMANCE_WINDOWS = {"{}_3yr": 3, "{}_6yr": 6}
INJURY_WINDOWS = {"{}_inj_3yr": 3, "{}_inj_6yr": 6}
BY_SEASON_WINDOWS = {"{}_last3": 3, "{}_last6": 6}
LOOKBACK = 6

FEATURES = (
    *(
        template.format(measure)
        for template in PERFORMANCE_WINDOWS
        for measure in PERFORMANCE_MEASURES
    ),
    *(
        template.format(measure)
        for template in INJURY_WINDOWS
        for measure in INJURY_MEASURES
    ),
    *(f"{measure}_nat" for measure in NATIONAL_MEASURES),
)


class AnchorSeasons(NamedTuple):
    """The target season for the transfer label, and the inclusive cutoff season for features."""

    target: int
    feature_end: int


def get_anchor_seasons(transfers: DataFrame) -> AnchorSeasons:
    """Return the two latest seasons with transfers as the target and the feature cutoff.

    If there is only one, the cutoff is the season before it. Raises ``ValueError`` if there are none.
    """
    distinct_seasons = aggregates.distinct_values(transfers, "season_id")
    latest = [
        row.season_id for row in distinct_seasons.orderBy(desc("season_id")).take(2)
    ]
    if not latest:
        raise ValueError("no transfer falls in the chosen seasons")
    return AnchorSeasons(latest[0], latest[1] if len(latest) > 1 else latest[0] - 1)


def _filter_lookback_window(df: DataFrame, end: int) -> DataFrame:
    return filter_seasons(df, "season_year", end - LOOKBACK + 1, end)


def _aggregate_trailing_windows(
    df: DataFrame,
    measures: Sequence[str],
    end: int,
    windows: Mapping[str, int],
    single_seasons: Sequence[int] = (),
) -> DataFrame:
    agg_exprs = [
        *trailing_sums(measures, "season_year", end, windows),
        *single_season_sums(measures, "season_year", single_seasons, end),
    ]
    return _filter_lookback_window(df, end).groupBy("player_id").agg(*agg_exprs)


def build_trailing_features(tables: Tables, end: int) -> DataFrame:
    """Build the 30 features as of season ``end``.

    Includes players with a row in the lookback window or a national team record. National team
    records are undated, so those two features can leak matches played after ``end``.
    """
    national_totals = aggregates.totals(
        tables[NATIONAL], ["player_id"], NATIONAL_MEASURES
    )
    feature_dfs = [
        _aggregate_trailing_windows(
            tables[PERFORMANCES], PERFORMANCE_MEASURES, end, PERFORMANCE_WINDOWS
        ),
        _aggregate_trailing_windows(
            tables[INJURIES], INJURY_MEASURES, end, INJURY_WINDOWS
        ),
        affix_columns(national_totals, ["player_id"], suffix="_nat"),
    ]
    return fill_zero(outer_join_features(feature_dfs, ["player_id"]), FEATURES)


def flag_transferred_players(
    df: DataFrame, transfers: DataFrame, season: int, flag_col: str = LABEL
) -> DataFrame:
    """Add a flag column that is 1 for players with a transfer in ``season`` and 0 otherwise."""
    season_transfers = filter_seasons(transfers, "season_id", only=[season])
    return flag_existence(df, season_transfers, ["player_id"], flag_col)


def build_labelled_features(tables: Tables, seasons: AnchorSeasons) -> DataFrame:
    """Build the 30 features as of the cutoff season and add the target season's label."""
    features = build_trailing_features(tables, seasons.feature_end)
    return flag_transferred_players(features, tables[TRANSFERS], seasons.target)


def load_prediction_task(
    spark: SparkSession,
    root: str,
    feature_end: int | None = None,
    scope: ModelScope = PREDICTION,
) -> tuple[Tables, AnchorSeasons]:
    """Load the prepared source tables for the features and determine their anchor seasons.

    ``feature_end`` overrides the feature cutoff season, to allow a longer prediction horizon.
    """
    tables = load_model_tables(spark, root, scope, FEATURE_TABLES)
    seasons = get_anchor_seasons(tables[TRANSFERS])
    if feature_end is None:
        return tables, seasons
    if feature_end >= seasons.target:
        raise ValueError(
            f"the features must end before the target season {seasons.target}"
        )
    return tables, AnchorSeasons(seasons.target, feature_end)


def compute_season_totals(tables: Tables) -> DataFrame:
    """Sum every performance and injury measure by player and season."""
    combined = union_tables([tables[PERFORMANCES], tables[INJURIES]])
    measures = PERFORMANCE_MEASURES + INJURY_MEASURES
    return aggregates.totals(combined, ["player_id", "season_year"], measures)


@job
def transfer_features(
    spark: SparkSession,
    root: str,
    *,
    output: str | None = None,
    feature_end: int | None = None,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Build the transfer model's training table: 30 trailing features and the label.

    The label marks a transfer in the latest season that has any. The features are performance and
    injury sums over the preceding three and six seasons, plus national team totals. Also writes
    the table as CSV.
    """
    output_dir = resolve_output_folder(spark, root, output)
    scope = PREDICTION.between(first_season, last_season)
    tables, seasons = load_prediction_task(spark, root, feature_end, scope)
    features = materialize(build_labelled_features(tables, seasons))
    write_csv_table(features, f"{output_dir}/transfer_features")
    return features


@job
def transfer_features_by_season(
    spark: SparkSession,
    root: str,
    *,
    single_seasons: tuple[int, ...] = (2025,),
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Build an alternative training table of trailing and single-season sums.

    The undated national team records are excluded, so no feature leaks target season data.
    """
    scope = PREDICTION.between(first_season, last_season)
    tables = load_model_tables(spark, root, scope, SEASONAL_TABLES)
    target_season, feature_end = get_anchor_seasons(tables[TRANSFERS])
    if all(
        _filter_lookback_window(tables[name], feature_end).isEmpty()
        for name in (PERFORMANCES, INJURIES)
    ):
        raise ValueError(
            f"no performance or injury falls in the {LOOKBACK} seasons up to {feature_end}"
        )
    feature_dfs = [
        _aggregate_trailing_windows(
            tables[PERFORMANCES],
            PERFORMANCE_MEASURES,
            feature_end,
            BY_SEASON_WINDOWS,
            single_seasons,
        ),
        _aggregate_trailing_windows(
            tables[INJURIES], INJURY_MEASURES, feature_end, BY_SEASON_WINDOWS
        ),
    ]
    joined = outer_join_features(feature_dfs, ["player_id"])
    ordered_cols = sorted(joined.columns, key=lambda name: name.startswith("season_"))
    features = fill_zero(joined.select(ordered_cols), joined.columns[1:])
    return flag_transferred_players(features, tables[TRANSFERS], target_season)


@job
def transfer_class_balance(
    spark: SparkSession,
    root: str,
    *,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Return the target and feature cutoff seasons, with the class counts and transfer rate."""
    scope = PREDICTION.between(first_season, last_season)
    tables, seasons = load_prediction_task(spark, root, scope=scope)
    balance = aggregates.class_balance(build_labelled_features(tables, seasons), LABEL)
    return balance.select(*map(lit, seasons), "*").toDF(
        "target_season",
        "feature_end_season",
        "n_players",
        "n_transferred",
        "n_stayed",
        "transfer_rate",
    )


@job
def player_season_totals(
    spark: SparkSession,
    root: str,
    *,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Sum every performance and injury measure by player and season, across all competitions.

    If a player-season appears in only one of the two tables, the other table's measures are 0.
    """
    scope = PREDICTION.between(first_season, last_season)
    return compute_season_totals(
        load_model_tables(spark, root, scope, [PERFORMANCES, INJURIES])
    )


@job
def rolling_season_features(
    spark: SparkSession,
    root: str,
    *,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Build trailing features and labels for every target season with a full six-season lookback.

    Each season total is exploded to the six target seasons that follow it, so data from a target
    season or later cannot leak into its features.
    """
    scope = PREDICTION.between(first_season, last_season)
    tables = load_model_tables(spark, root, scope, SEASONAL_TABLES)
    season = col("season_year")
    feature_end_expr = "target_season - 1"
    # Each player has few season totals, so shuffle by player before the explode multiplies the rows.
    season_totals = compute_season_totals(tables).repartition("player_id")
    exploded = season_totals.withColumn(
        "target_season", explode(sequence(season + 1, season + LOOKBACK))
    )
    features = (
        filter_seasons(exploded, "target_season", first_season + LOOKBACK, last_season)
        .groupBy("player_id", "target_season")
        .agg(
            *trailing_sums(
                PERFORMANCE_MEASURES,
                "season_year",
                feature_end_expr,
                PERFORMANCE_WINDOWS,
            ),
            *trailing_sums(
                INJURY_MEASURES, "season_year", feature_end_expr, INJURY_WINDOWS
            ),
        )
    )
    transfer_seasons = (
        tables[TRANSFERS]
        .groupBy("player_id")
        .agg(collect_set("season_id").alias("moves"))
    )
    has_transfer = coalesce(array_contains("moves", col("target_season")), lit(False))
    joined = features.join(transfer_seasons, "player_id", "left")
    return joined.select(*features.columns, has_transfer.cast("int").alias(LABEL))


@job
def minmax_transfer_features(
    spark: SparkSession,
    root: str,
    *,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Build the training table with each of the 30 features min-max scaled to [0, 1].

    This is an alternative to standardisation for estimators that need bounded input.
    """
    scope = PREDICTION.between(first_season, last_season)
    features = materialize(
        build_labelled_features(*load_prediction_task(spark, root, scope=scope))
    )
    return minmax_scale(features, FEATURES)
