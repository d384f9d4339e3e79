"""Raw table profiling: missing values, distributions, correlations and referential integrity."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from touchline.functions.draws import DEFAULT_SEED
from touchline.functions.parsing import nan_to_null, parse_day, parse_number
from touchline.functions.seasons import season_of_day
from touchline.operators import correlation, profiling
from touchline.operators.column_types import coerce_numeric
from touchline.operators.columns import (
    evaluate_once,
    map_columns,
    union_with_source,
    union_tables,
    text_columns,
)
from touchline.operators.joins import audit_foreign_key
from touchline.operators.sampling import sample_rows
from touchline.registry import job
from touchline.runtime import create_local_df, map_concurrently
from touchline.sources.catalog import load_catalog, load_table
from touchline.sources.schemas import (
    INJURIES,
    INJURY_MEASURES,
    NATIONAL,
    PERFORMANCES,
    PERFORMANCE_MEASURES,
    PROFILES,
    TABLE_NAMES,
    TEAMMATES,
    TEAMS,
    TRANSFERS,
    VALUATIONS,
)

NUMERIC_VARIABLES = {
    PROFILES: ("height",),
    TRANSFERS: ("transfer_fee", "value_at_transfer"),
    VALUATIONS: ("market_value",),
    INJURIES: INJURY_MEASURES,
    PERFORMANCES: PERFORMANCE_MEASURES,
}
CATEGORICAL_VARIABLES = {
    PROFILES: ("position", "main_position", "foot", "is_eu", "country_of_birth"),
    TRANSFERS: ("transfer_type",),
    PERFORMANCES: ("competition_name",),
}

_PLAYER_KEY = (PROFILES, "player_id")
_CLUB_KEY = (TEAMS, "club_id")
# Each entry is (table, foreign key column, referenced table, referenced column).
FOREIGN_KEYS = (
    (PERFORMANCES, "player_id", *_PLAYER_KEY),
    (TRANSFERS, "player_id", *_PLAYER_KEY),
    (INJURIES, "player_id", *_PLAYER_KEY),
    (NATIONAL, "player_id", *_PLAYER_KEY),
    (TEAMMATES, "player_id", *_PLAYER_KEY),
    (TEAMMATES, "teammate_player_id", *_PLAYER_KEY),
    (PROFILES, "current_club_id", *_CLUB_KEY),
    (TRANSFERS, "from_team_id", *_CLUB_KEY),
    (TRANSFERS, "to_team_id", *_CLUB_KEY),
    (NATIONAL, "team_id", *_CLUB_KEY),
)

ALL_SEASONS = "all"


def _profile_numeric_variables(
    spark: SparkSession,
    root: str,
    profile_fn: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    """Profile the numeric variables of all tables concurrently and union the results."""

    def profile_table(table_name: str) -> DataFrame:
        df = load_table(spark, root, table_name).select(*NUMERIC_VARIABLES[table_name])
        return profile_fn(coerce_numeric(df, text_columns(df)), df.columns)

    return union_tables(map_concurrently(spark, profile_table, NUMERIC_VARIABLES))


@job
def missing_profile(
    spark: SparkSession, root: str, *, tables: tuple[str, ...] = TABLE_NAMES
) -> DataFrame:
    """Count the missing and blank values in every column of the raw tables.

    Null and NaN count as missing. Whitespace-only strings are counted separately as blank.
    """
    catalog = load_catalog(spark, root, tables)
    profiles = {name: profiling.missing_profile(df) for name, df in catalog.items()}
    return union_with_source(profiles, "table_name")


@job
def numeric_histograms(spark: SparkSession, root: str, *, bins: int = 20) -> DataFrame:
    """Compute histograms of heights, fees, market values, injuries and performance measures.

    Returns one row per variable and equal-width bin between the variable's minimum and maximum.
    """
    return _profile_numeric_variables(
        spark, root, lambda df, columns: profiling.compute_histograms(df, columns, bins)
    )


@job
def distribution_shape(spark: SparkSession, root: str) -> DataFrame:
    """Compute summary statistics for heights, fees, values, injuries and performance measures.

    Uses the exact median, the sample standard deviation and the population skewness.
    """
    return _profile_numeric_variables(spark, root, profiling.distribution_shape)


@job
def category_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Compute counts and shares of positions, birth countries, transfer types and competitions.

    Null and blank values are grouped as ``(missing)``, so each variable's shares sum to 1.
    """
    return union_tables(
        profiling.category_frequencies(df, CATEGORICAL_VARIABLES[name])
        for name, df in load_catalog(spark, root, CATEGORICAL_VARIABLES).items()
    )


@job
def performance_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Compute pairwise correlations of performance measures, using rows where both are present.

    Returns one row per ordered pair. The coefficient is null if either measure is constant.
    """
    performances = load_table(spark, root, PERFORMANCES)
    matrix = correlation.correlation_matrix(performances, PERFORMANCE_MEASURES)
    return matrix.withColumnsRenamed({"a": "measure_a", "b": "measure_b"})


@job
def performance_pair_density(
    spark: SparkSession, root: str, *, bins: int = 10
) -> DataFrame:
    """Compute a 2D histogram for each pair of performance measures.

    Provides pair plot data without sampling: one row per pair of measures and non-empty cell.
    """
    performances = load_table(spark, root, PERFORMANCES)
    density = profiling.compute_pair_density(performances, PERFORMANCE_MEASURES, bins)
    return density.withColumnsRenamed({"a": "measure_a", "b": "measure_b"})


@job
def performance_row_sample(
    spark: SparkSession, root: str, *, n: int = 5000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a reproducible uniform sample of performance rows for pair plots.

    Returns exactly ``n`` rows, or all rows if there are fewer. Duplicates are sampled individually.
    """
    performances = load_table(spark, root, PERFORMANCES).select(
        "player_id", "season_name", "competition_id", "team_id", *PERFORMANCE_MEASURES
    )
    sample = sample_rows(
        map_columns(performances, PERFORMANCE_MEASURES, nan_to_null), n, seed
    )
    return sample.withColumnRenamed("draw_no", "sample_no")


@job
def fee_value_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Compute the correlation between transfer fee and market value, overall and per season.

    Uses transfers that have both amounts, including free transfers. Undated transfers contribute
    only to the ``all`` row.
    """
    with_value = load_table(spark, root, TRANSFERS).dropna(subset=["value_at_transfer"])
    with_fee = evaluate_once(with_value, fee=parse_number("transfer_fee")).dropna(
        subset=["fee"]
    )
    season = season_of_day(parse_day("transfer_date")).cast("string")
    per_season = (
        with_fee.withColumn("season", explode(array(lit(ALL_SEASONS), season)))
        .dropna(subset=["season"])
        .select("season", "fee", "value_at_transfer")
    )
    # A placeholder keeps the overall row in the report when no transfer has both amounts.
    placeholder = create_local_df(spark, [(ALL_SEASONS,)], "season string")
    return (
        union_tables([per_season, placeholder])
        .groupBy("season")
        .agg(
            count("fee").alias("n"),
            avg("fee").alias("mean_fee"),
            avg("value_at_transfer").alias("mean_value"),
            correlation.pearson("fee", "value_at_transfer").alias("correlation"),
        )
    )


@job
def join_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit each foreign key for rows that a join would drop or duplicate.

    Orphans are ids with no match in the referenced table. If ``n_joined_rows`` exceeds the matched
    row count, the referenced table has duplicate keys. ``max_rows_per_id`` measures key skew.
    """
    tables = load_catalog(
        spark, root, {name for fk in FOREIGN_KEYS for name in fk[::2]}
    )
    return union_tables(
        audit_foreign_key(tables[name], column, tables[ref_table], ref_column).select(
            lit(name).alias("table_name"), lit(column).alias("column_name"), "*"
        )
        for name, column, ref_table, ref_column in FOREIGN_KEYS
    )


@job
def approx_distinct_players(
    spark: SparkSession, root: str, *, precision_bits: int = 14
) -> DataFrame:
    """Estimate the number of distinct players and teams per competition.

    Counts are exact up to ``2 ** precision_bits``. Above that, the error is about 1% at the
    default precision.
    """

    def estimate_distinct(column: str) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(column, precision_bits))

    return (
        load_table(spark, root, PERFORMANCES)
        .filter(col("competition_id").isNotNull())
        .groupBy("competition_id")
        .agg(
            count("*").alias("n_rows"),
            estimate_distinct("player_id").alias("n_players"),
            estimate_distinct("team_id").alias("n_teams"),
        )
    )
