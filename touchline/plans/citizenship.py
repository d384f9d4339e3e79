"""Reports on dual citizenship among capped players and the national teams they represent.

A player is capped if they have played at least one national team match. A player with multiple
citizenships is counted once per pair of countries, and each pair is sorted by country name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    lower,
)

from touchline.functions.text import (
    collapse_whitespace_or_null,
    split_items,
    strip_whitespace,
)
from touchline.operators import cooccurrence
from touchline.operators.joins import dimension_join, skew_aware_join
from touchline.registry import job
from touchline.sources.catalog import load_tables
from touchline.sources.schemas import NATIONAL, PROFILES, TEAMS

TOP_PAIRS = 30
# Countries in the citizenship field are delimited by two spaces. The cleaning job collapses them
# into one, so these jobs require the raw profiles.
COUNTRY_SEPARATOR = "  "


def _filter_capped_records(national: DataFrame) -> DataFrame:
    return national.filter(col("matches") > 0)


def _parse_citizenships(profiles: DataFrame) -> DataFrame:
    """Split ``citizenship`` into a ``countries`` array, keeping only rows with the separator."""
    multi_citizens = profiles.filter(col("citizenship").contains(COUNTRY_SEPARATOR))
    countries = split_items("citizenship", COUNTRY_SEPARATOR)
    return multi_citizens.select("player_id", countries.alias("countries"))


def filter_capped_players(profiles: DataFrame, national: DataFrame) -> DataFrame:
    """Filter ``profiles`` to the players with at least one national team match."""
    return profiles.join(
        _filter_capped_records(national).select("player_id").distinct(),
        "player_id",
        "left_semi",
    )


def join_national_teams(national: DataFrame, teams: DataFrame) -> DataFrame:
    """Join each record to all matching team rows, adding ``team_name`` and ``team_country``."""
    team_dim = teams.select(
        col("club_id").alias("team_id"),
        collapse_whitespace_or_null("club_name").alias("team_name"),
        collapse_whitespace_or_null("country_name").alias("team_country"),
    )
    return dimension_join(national, team_dim, "team_id")


def _load_citizenship_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    profiles, national = load_tables(spark, root, PROFILES, NATIONAL)
    dual_citizens = filter_capped_players(_parse_citizenships(profiles), national)
    return cooccurrence.count_pairs(
        cooccurrence.item_pairs(dual_citizens, "countries"), "a", "b"
    )


@job
def dual_citizenship_pairs(
    spark: SparkSession, root: str, *, n: int = TOP_PAIRS
) -> DataFrame:
    """Return the most frequent citizenship pairs among players with a national team match."""
    top_pairs = cooccurrence.top_pairs(_load_citizenship_pair_counts(spark, root), n)
    return top_pairs.toDF("country_a", "country_b", "n_players", "pair_rank")


@job
def dual_citizenship_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Build the full country-by-country matrix of dual citizenships among capped players.

    Returns one row per cell of the symmetric matrix, with 0 on the diagonal and in empty cells.
    """
    matrix = cooccurrence.symmetric_matrix(_load_citizenship_pair_counts(spark, root))
    return matrix.select("a", "b", "n").toDF("row_country", "col_country", "n_players")


@job
def dual_citizenship_top_matrix(
    spark: SparkSession, root: str, *, n: int = TOP_PAIRS
) -> DataFrame:
    """Build a symmetric heat map of the top citizenship pairs.

    All other cells are 0, regardless of their actual count. Both axes are sorted by country name.
    """
    matrix = cooccurrence.top_pairs_symmetric(
        _load_citizenship_pair_counts(spark, root), n
    )
    cells = matrix.select("a", "b", "a_order", "b_order", "n")
    return cells.toDF(
        "row_country", "col_country", "row_order", "col_order", "n_players"
    )


@job
def dual_citizen_team_choice(spark: SparkSession, root: str) -> DataFrame:
    """Count players per citizenship pair by which of the two national teams they played for.

    Players whose teams are missing from the team table count as having played for neither.
    """
    profiles, national, teams = load_tables(spark, root, PROFILES, NATIONAL, TEAMS)
    team_countries = teams.select("club_id", strip_whitespace("country_name")).toDF(
        "team_id", "country"
    )
    # The collected set is bounded by the number of countries, however many records a player has.
    represented_countries = (
        dimension_join(
            _filter_capped_records(national),
            team_countries.distinct(),
            "team_id",
            "left",
        )
        .groupBy("player_id")
        .agg(collect_set("country").alias("represented"))
    )
    dual_citizens = _parse_citizenships(profiles).join(
        represented_countries, "player_id"
    )

    def played_for(country_col: str) -> Column:
        return array_contains("represented", col(country_col))

    return (
        cooccurrence.item_pairs(dual_citizens, "countries")
        .groupBy(col("a").alias("country_a"), col("b").alias("country_b"))
        .agg(
            count("*").alias("n_players"),
            count_if(played_for("a") & ~played_for("b")).alias("n_only_a"),
            count_if(~played_for("a") & played_for("b")).alias("n_only_b"),
            count_if(played_for("a") & played_for("b")).alias("n_both"),
            count_if(~played_for("a") & ~played_for("b")).alias("n_neither"),
        )
    )


@job
def national_team_appearances(spark: SparkSession, root: str) -> DataFrame:
    """Enrich each national team record with its team details and a ``born_abroad`` flag.

    Records with no matching team are dropped, and duplicate team rows produce duplicate records.
    """
    profiles, national, teams = load_tables(spark, root, PROFILES, NATIONAL, TEAMS)
    birth_countries = profiles.select(
        "player_id",
        collapse_whitespace_or_null("country_of_birth").alias("country_of_birth"),
    )
    records = skew_aware_join(national, birth_countries, "player_id", "left")
    return join_national_teams(records, teams).select(
        "player_id",
        "team_id",
        "team_name",
        "team_country",
        "country_of_birth",
        "matches",
        "goals",
        (lower("team_country") != lower("country_of_birth")).alias("born_abroad"),
    )
