"""Co-occurrence reports on the birth countries of teammates.

By default every row of the teammate table is counted, including duplicates, both directions of a
pair, and self-references.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, desc

from touchline.operators import cooccurrence
from touchline.operators.columns import conform_columns, drop_null_or_blank
from touchline.operators.joins import label_edges
from touchline.operators.ranking import add_row_numbers
from touchline.registry import job
from touchline.sources.catalog import load_table
from touchline.sources.schemas import PROFILES, TEAMMATES

logger = logging.getLogger(__name__)

TOP_COUNTRIES = 30
HEADLINE_PAIRS = 2
# Source column names used by different exports, in order of preference.
PROFILE_ALIASES = {"player": ("player_id", "id"), "country": ("country_of_birth",)}
TEAMMATE_ALIASES = {
    "player": ("player_id", "player_id_1", "playerId"),
    "teammate": ("teammate_id", "teammate_player_id", "player_id_2", "teammateId"),
}


def count_country_pairs(
    teammates: DataFrame, profiles: DataFrame, *, dedupe: bool = False
) -> DataFrame:
    """Count teammate rows per unordered pair of birth countries, returning ``a``, ``b`` and ``n``.

    With ``dedupe``, player pairs are deduplicated regardless of order before counting.
    """
    birth_countries = drop_null_or_blank(
        conform_columns(profiles, PROFILE_ALIASES), ["player", "country"]
    )
    edges = conform_columns(teammates, TEAMMATE_ALIASES).toDF("source", "target")
    if dedupe:
        distinct_pairs = cooccurrence.count_unordered_pairs(edges, "source", "target")
        edges = distinct_pairs.select("a", "b").toDF("source", "target")
    return cooccurrence.count_unordered_pairs(
        label_edges(edges, birth_countries), "source_label", "target_label", weight="n"
    )


def _load_country_pair_counts(
    spark: SparkSession, root: str, dedupe: bool = False
) -> DataFrame:
    id_columns = {
        *PROFILE_ALIASES["player"],
        *TEAMMATE_ALIASES["player"],
        *TEAMMATE_ALIASES["teammate"],
    }
    id_schema = ", ".join(f"{name} bigint" for name in id_columns)
    return count_country_pairs(
        load_table(spark, root, TEAMMATES, id_schema),
        load_table(spark, root, PROFILES, id_schema),
        dedupe=dedupe,
    )


def _format_matrix_cells(matrix: DataFrame) -> DataFrame:
    cells = matrix.select("a", "b", "a_order", "b_order", "endpoints", "n")
    return cells.toDF(
        "row_country", "col_country", "row_rank", "col_rank", "row_endpoints", "n"
    )


@job
def teammate_nationality_pairs(
    spark: SparkSession, root: str, *, dedupe: bool = False
) -> DataFrame:
    """Rank all pairs of teammate birth countries by count and log the top two."""
    counts = _load_country_pair_counts(spark, root, dedupe)
    ranked = add_row_numbers(counts, [desc("n"), "a", "b"], "place", start=1)
    pairs = ranked.select(
        col("a").alias("country_a"),
        col("b").alias("country_b"),
        concat_ws(" | ", "a", "b").alias("pair"),
        "n",
        col("place").cast("int").alias("pair_rank"),
    )
    for row in pairs.orderBy("pair_rank").take(HEADLINE_PAIRS):
        logger.info("teammate pair %d: %s (%d)", row.pair_rank, row.pair, row.n)
    return pairs


@job
def teammate_nationality_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Build the full symmetric co-occurrence matrix of teammate birth countries.

    Returns one row per cell, including zero counts. A same-country edge counts once, on the diagonal.
    """
    matrix = cooccurrence.symmetric_matrix(_load_country_pair_counts(spark, root))
    return matrix.select("a", "b", "n").toDF("row_country", "col_country", "n")


@job
def teammate_top_countries_matrix(
    spark: SparkSession, root: str, *, n: int = TOP_COUNTRIES
) -> DataFrame:
    """Build a heat map matrix of the ``n`` birth countries with the most teammate edges.

    Countries are ranked by degree (``row_endpoints``), where a same-country edge counts twice.
    """
    return _format_matrix_cells(
        cooccurrence.top_members_matrix(_load_country_pair_counts(spark, root), n)
    )


@job
def teammate_cross_country_matrix(
    spark: SparkSession, root: str, *, n: int = TOP_COUNTRIES
) -> DataFrame:
    """Build a heat map matrix of the ``n`` birth countries with the most cross-country edges.

    Same-country edges are excluded before ranking because they would dominate the counts.
    """
    return _format_matrix_cells(
        cooccurrence.top_members_off_diagonal_matrix(
            _load_country_pair_counts(spark, root), n
        )
    )
