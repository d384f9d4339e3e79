"""League-to-league transfer flows over time, by position and by age.

Includes all transfer types, duplicate transfer rows and transfers within a league. A transfer is
excluded if either of its teams has no league.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    inline,
    lit,
    when,
)

from touchline.functions.parsing import parse_day
from touchline.functions.seasons import age_in_years
from touchline.functions.text import collapse_whitespace_or_null, stripped_or_null
from touchline.operators import cooccurrence
from touchline.operators.association_rules import association_rules
from touchline.operators.joins import Dimension, skew_aware_join
from touchline.operators.ranking import top_n_rows, top_n_rows_with_share
from touchline.operators.seasons import parse_and_filter_by_date
from touchline.plans.model_tables import LAST_SEASON
from touchline.registry import job
from touchline.runtime import broadcast_if_small, run_concurrently
from touchline.sources.catalog import load_table, load_tables
from touchline.sources.schemas import (
    PROFILES,
    TEAMS,
    TEAM_CHILDREN,
    TEAM_SEASONS,
    TRANSFERS,
)

HORIZONS = (5, 10, 15)
BREAKDOWN_SEASONS = 10
TOP_LEAGUES = 30
# Age group labels, keyed by inclusive lower bound.
AGE_GROUPS = {0: "under 21", 21: "21-25", 26: "26-30", 31: "31+"}
UNKNOWN = "unknown"

PATH = ("from_league", "to_league")
_ENDS = ("from", "to")


def build_team_league_dimension(teams: DataFrame) -> Dimension:
    """Map each ``team_id`` to its latest ``league``, breaking ties alphabetically."""
    with_league = teams.withColumn(
        "league", collapse_whitespace_or_null("competition_name")
    ).dropna(subset=["league"])
    latest = top_n_rows(
        with_league, 1, [desc_nulls_last("season_year"), "league"], by=["club_id"]
    )
    return Dimension.of(latest.select(col("club_id").alias("team_id"), "league"))


def with_leagues(transfers: DataFrame, leagues: Dimension) -> DataFrame:
    """Add ``from_league`` and ``to_league``, dropping transfers where either team has no league."""
    for side in _ENDS:
        transfers = leagues.join(transfers, f"{side}_team_id", f"{side}_league")
    return transfers


def get_latest_season(transfers: DataFrame, last: int = LAST_SEASON) -> int:
    """Return the latest season with a transfer, ignoring future transfers after season ``last``."""
    dated_transfers = parse_and_filter_by_date(transfers, "transfer_date", last=last)
    return dated_transfers.agg(F.max("season_id")).first()[0] or last


def _load_recent_transfers(
    spark: SparkSession, root: str, n_seasons: int, last: int
) -> DataFrame:
    """Load the last ``n_seasons`` of transfers with leagues and a zero-based ``seasons_ago``."""
    transfers = load_table(spark, root, TRANSFERS)
    latest_season, leagues = run_concurrently(
        spark,
        lambda: get_latest_season(transfers, last),
        lambda: build_team_league_dimension(load_table(spark, root, TEAMS)),
    )
    recent = parse_and_filter_by_date(
        transfers, "transfer_date", latest_season - n_seasons + 1, latest_season
    )
    return with_leagues(recent, leagues).withColumn(
        "seasons_ago", latest_season - col("season_id")
    )


def _count_league_flows(transfers: DataFrame, *keys: Column | str) -> DataFrame:
    return transfers.groupBy(*keys, *PATH).agg(count("*").alias("n"))


def _load_positions(spark: SparkSession, root: str) -> DataFrame:
    position = stripped_or_null("main_position").alias("main_position")
    return load_table(spark, root, PROFILES).select("player_id", position)


def age_group(age: Column) -> Column:
    """Bucket an age in whole years into its group; null and negative ages map to ``unknown``."""
    oldest_first = sorted(AGE_GROUPS.items(), reverse=True)
    cases = [when(age >= min_age, label) for min_age, label in oldest_first]
    return coalesce(*cases, lit(UNKNOWN))


@job
def league_flows(
    spark: SparkSession,
    root: str,
    *,
    horizons: tuple[int, ...] = HORIZONS,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Count league-to-league transfers per horizon (by default the last 5, 10 and 15 seasons).

    Returns one row per horizon and directed league pair with at least one transfer. Clubs are
    attributed to their current league.
    """
    horizon_counts = [
        expr(f"struct({horizon} AS horizon, count_if(seasons_ago < {horizon}) AS n)")
        for horizon in horizons
    ]
    return (
        _load_recent_transfers(spark, root, max(horizons), last_season)
        .groupBy(*PATH)
        .agg(array(*horizon_counts).alias("counts"))
        .select(*PATH, inline("counts"))
        .filter("n > 0")
        .select("horizon", *PATH, "n")
    )


@job
def top_corridors(
    spark: SparkSession,
    root: str,
    *,
    horizons: tuple[int, ...] = HORIZONS,
    n: int = 30,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Return each horizon's top ``n`` league pairs by transfer count, with their share."""
    flows = league_flows(spark, root, horizons=horizons, last_season=last_season)
    return top_n_rows_with_share(flows, n, PATH, "path_rank", "share", by=["horizon"])


@job
def flows_by_position(
    spark: SparkSession,
    root: str,
    *,
    n_seasons: int = BREAKDOWN_SEASONS,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Count recent league-to-league transfers by the player's main position.

    Players without a position or a profile are grouped as ``unknown``, so no transfer is dropped.
    """
    recent = _load_recent_transfers(spark, root, n_seasons, last_season)
    transfers = skew_aware_join(
        recent, _load_positions(spark, root), "player_id", "left"
    )
    return _count_league_flows(
        transfers.fillna({"main_position": UNKNOWN}), "main_position"
    )


@job
def league_position_balance(
    spark: SparkSession,
    root: str,
    *,
    n_seasons: int = BREAKDOWN_SEASONS,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Count recent internal, inbound and outbound transfers per league and position."""
    is_internal = col("from_league") == col("to_league")
    flows = flows_by_position(spark, root, n_seasons=n_seasons, last_season=last_season)
    flows_by_league = flows.withColumn("league", explode(array_distinct(array(*PATH))))

    def count_transfers(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    return flows_by_league.groupBy("league", "main_position").agg(
        count_transfers(is_internal).alias("n_within"),
        count_transfers(~is_internal & (col("league") == col("to_league"))).alias(
            "n_in"
        ),
        count_transfers(~is_internal & (col("league") == col("from_league"))).alias(
            "n_out"
        ),
    )


@job
def midfield_league_matrix(
    spark: SparkSession,
    root: str,
    *,
    position: str = "Midfield",
    n_seasons: int = BREAKDOWN_SEASONS,
    n: int = TOP_LEAGUES,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Build a heatmap matrix of one position's recent transfers between its top ``n`` leagues.

    Leagues are ranked by outbound plus inbound transfers. Returns one row per cell, including
    cells with no transfers.
    """
    players = _load_positions(spark, root).filter(col("main_position") == position)
    recent = _load_recent_transfers(spark, root, n_seasons, last_season)
    transfers = skew_aware_join(recent, players, "player_id")
    pair_counts = cooccurrence.count_pairs(transfers, *PATH)
    matrix = cooccurrence.top_members_matrix(pair_counts, n, directed=True)
    cells = matrix.select("a", "b", "a_order", "b_order", "n")
    return cells.toDF(*PATH, "from_rank", "to_rank", "n")


@job
def flows_by_age(
    spark: SparkSession,
    root: str,
    *,
    n_seasons: int = BREAKDOWN_SEASONS,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Count recent league-to-league transfers by the player's age group on the transfer date.

    Players without a valid birth date are grouped as ``unknown``, so no transfer is dropped.
    """
    birth_dates = load_table(spark, root, PROFILES).select(
        "player_id", parse_day("date_of_birth").alias("born")
    )
    recent = _load_recent_transfers(spark, root, n_seasons, last_season)
    transfers = skew_aware_join(recent, birth_dates, "player_id", "left")
    with_age = transfers.withColumn("age", age_in_years("born", "transfer_date"))
    return _count_league_flows(with_age, age_group(col("age")).alias("age_group"))


@job
def league_flows_at_the_time(spark: SparkSession, root: str) -> DataFrame:
    """Count league-to-league transfers per season, using each club's league in that season.

    Youth and reserve teams are mapped to their parent club. ``n_internal`` counts transfers
    between teams of the same club.
    """
    transfers, child_teams, team_seasons = load_tables(
        spark, root, TRANSFERS, TEAM_CHILDREN, TEAM_SEASONS
    )
    parents = child_teams.groupBy("child_team_id").agg(F.min("parent_team_id"))
    leagues = team_seasons.groupBy("club_id", "season_year").agg(
        F.min(collapse_whitespace_or_null("competition_name"))
    )
    parents, leagues = (
        broadcast_if_small(lookup.dropna()) for lookup in (parents, leagues)
    )

    season_transfers = parse_and_filter_by_date(
        transfers, "transfer_date", season="season_year"
    )
    for side in _ENDS:
        team_col = f"{side}_team_id"
        club_col = f"{side}_club_id"
        season_transfers = (
            season_transfers.join(parents.toDF(team_col, club_col), team_col, "left")
            .withColumn(club_col, coalesce(club_col, team_col))
            .join(
                leagues.toDF(club_col, "season_year", f"{side}_league"),
                [club_col, "season_year"],
            )
        )
    return season_transfers.groupBy("season_year", *PATH).agg(
        count("*").alias("n"),
        count_if(col("from_club_id") == col("to_club_id")).alias("n_internal"),
    )


@job
def corridor_association_rules(
    spark: SparkSession,
    root: str,
    *,
    min_support: float = 0.002,
    min_confidence: float = 0.3,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Mine association rules between the destination leagues of transfers.

    A basket is the set of other leagues to which one league sent players in one season.
    """
    transfers = load_table(spark, root, TRANSFERS)
    league_transfers = with_leagues(
        parse_and_filter_by_date(transfers, "transfer_date", last=last_season),
        build_team_league_dimension(load_table(spark, root, TEAMS)),
    )
    cross_league = league_transfers.filter(col("from_league") != col("to_league"))
    basket_keys = ["from_league", "season_id"]
    rules = association_rules(
        cross_league, basket_keys, "to_league", min_support, min_confidence
    )
    return rules.fillna({"antecedent_2": ""})
