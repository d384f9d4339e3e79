"""Reports on which agents represent the players of each club.

A player is counted once per team row that lists their current club in a league. Names are compared
case-sensitively after whitespace normalisation, so clubs that share a name are treated as one club.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, min_by, when

from touchline.functions.text import collapse_whitespace
from touchline.operators import cooccurrence
from touchline.operators.columns import evaluate_once
from touchline.operators.communities import MIN_MODULARITY_GAIN, bipartite_communities
from touchline.operators.ranking import top_n_rows, top_n_rows_with_share
from touchline.registry import job
from touchline.runtime import broadcast_if_small
from touchline.sources.catalog import load_tables
from touchline.sources.schemas import PROFILES, TEAMS

TOP_PAIRS = 30
# Leagues that get their own heat map, keyed by the name of their count column.
FEATURED_LEAGUES = {"n_premier_league": "Premier League", "n_laliga": "LaLiga"}

AGENT = "player_agent_name"
CLUB = "club_name"
LEAGUE = "competition_name"
_AXES = {"a": AGENT, "b": CLUB}


def count_clients_per_club(profiles: DataFrame) -> DataFrame:
    """Count current ``players`` per ``club_id`` and agent, ignoring null or blank agent names."""
    club_agents = profiles.select(
        col("current_club_id").alias("club_id"), AGENT
    ).dropna()
    cleaned = evaluate_once(club_agents, **{AGENT: collapse_whitespace(AGENT)}).filter(
        col(AGENT) != ""
    )
    return cleaned.groupBy("club_id", AGENT).agg(count("*").alias("players"))


def join_agents_clubs(
    profiles: DataFrame, teams: DataFrame, *, dedupe: bool = False
) -> DataFrame:
    """Return league, agent and club, with the count ``n`` of matching profile-team row pairs.

    A club that is listed twice counts its players twice, unless ``dedupe`` is set. Both sides are
    pre-aggregated so that neither a large club nor duplicate team rows cause join fan-out.
    """
    team_counts = (
        teams.select(
            "club_id",
            *(collapse_whitespace(name).alias(name) for name in (CLUB, LEAGUE)),
        )
        .filter((col(CLUB) != "") & (col(LEAGUE) != ""))
        .groupBy("club_id", CLUB, LEAGUE)
        .agg(count("*").alias("listings"))
    )
    pair_count = col("players") if dedupe else col("players") * col("listings")
    return (
        count_clients_per_club(profiles)
        .join(broadcast_if_small(team_counts), "club_id")
        .select(LEAGUE, AGENT, CLUB, pair_count.alias("n"))
    )


def filter_competition(df: DataFrame, *names: str) -> DataFrame:
    """Filter to the rows whose league exactly matches one of ``names``."""
    return df.filter(col(LEAGUE).isin(*names))


def _load_agent_club_pairs(
    spark: SparkSession, root: str, dedupe: bool = False
) -> DataFrame:
    return join_agents_clubs(*load_tables(spark, root, PROFILES, TEAMS), dedupe=dedupe)


def _count_agent_club_pairs(pairs: DataFrame, *by: str) -> DataFrame:
    return cooccurrence.count_pairs(pairs, AGENT, CLUB, weight="n", by=by)


@job
def agent_club_top_pairs(
    spark: SparkSession,
    root: str,
    *,
    competition: str | None = None,
    n: int = TOP_PAIRS,
    dedupe: bool = False,
) -> DataFrame:
    """Return the most frequent agent-club pairs, overall or in one competition.

    ``root`` may contain either the raw or the cleaned tables.
    """
    pairs = _load_agent_club_pairs(spark, root, dedupe)
    if competition is not None:
        pairs = filter_competition(pairs, competition)
    return cooccurrence.top_pairs(_count_agent_club_pairs(pairs), n).withColumnsRenamed(
        _AXES
    )


@job
def agent_club_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count players per agent and club, overall and in each featured league.

    The result is the full agent-by-club matrix in long format, with empty cells omitted.
    """

    def sum_for_league(league: str) -> Column:
        return F.sum(when(col(LEAGUE) == league, col("n")).otherwise(0))

    league_counts = [
        sum_for_league(league).alias(name) for name, league in FEATURED_LEAGUES.items()
    ]
    return (
        _load_agent_club_pairs(spark, root)
        .groupBy(AGENT, CLUB)
        .agg(F.sum("n").alias("n"), *league_counts)
    )


@job
def agent_club_top_matrix(
    spark: SparkSession, root: str, *, n: int = TOP_PAIRS
) -> DataFrame:
    """Build a heat map of all counts between the agents and clubs that appear in the top pairs.

    Returns one row per cell. Both axes are ordered by first appearance in the top pairs.
    """
    matrix = cooccurrence.top_axes_matrix(
        _count_agent_club_pairs(_load_agent_club_pairs(spark, root)), n
    )
    cells = matrix.select("a", "b", "a_order", "b_order", "n")
    return cells.toDF(AGENT, CLUB, "agent_order", "club_order", "n")


@job
def agent_club_league_matrices(
    spark: SparkSession,
    root: str,
    *,
    leagues: tuple[str, ...] = tuple(FEATURED_LEAGUES.values()),
    n: int = TOP_PAIRS,
) -> DataFrame:
    """Build a heat map of the top agent-club pairs for each of the given leagues.

    All other cells are 0, regardless of their actual count.
    """
    counts = _count_agent_club_pairs(
        filter_competition(_load_agent_club_pairs(spark, root), *leagues), LEAGUE
    )
    matrix = cooccurrence.top_pairs_matrix(counts, n, by=[LEAGUE])
    return matrix.select(LEAGUE, "a", "b", "n").withColumnsRenamed(_AXES)


@job
def agent_club_top_pairs_per_league(
    spark: SparkSession, root: str, *, n: int = TOP_PAIRS
) -> DataFrame:
    """Return the top agent-club pairs per league, with their share of the league total."""
    counts = _count_agent_club_pairs(
        _load_agent_club_pairs(spark, root), LEAGUE
    ).withColumnsRenamed(_AXES)
    return top_n_rows_with_share(
        counts, n, [AGENT, CLUB], "pair_rank", "league_share", [LEAGUE]
    )


@job
def club_agent_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Compute the share of each club's represented players under its top one and top three agents.

    Returns one row per ``club_id``. Unlike in the pair reports, each player is counted only once.
    """
    profiles, teams = load_tables(spark, root, PROFILES, TEAMS)
    league_clubs = (
        teams.filter(collapse_whitespace(LEAGUE) != "").select("club_id").distinct()
    )
    client_counts = count_clients_per_club(profiles).join(
        broadcast_if_small(league_clubs), "club_id"
    )
    club_totals = client_counts.groupBy("club_id").agg(
        F.sum("players").alias("n_players"), count("*").alias("n_agents")
    )
    top_agents = (
        top_n_rows(client_counts, 3, [desc("players"), AGENT], by=["club_id"])
        .groupBy("club_id")
        .agg(
            min_by(AGENT, "rank").alias("top_agent"),
            F.max("players").alias("top_players"),
            F.sum("players").alias("top3_players"),
        )
    )
    return club_totals.join(top_agents, "club_id").select(
        *club_totals.columns,
        "top_agent",
        (col("top_players") / col("n_players")).alias("top_agent_share"),
        (col("top3_players") / col("n_players")).alias("top3_share"),
    )


@job
def agent_communities(
    spark: SparkSession, root: str, *, min_gain: float = MIN_MODULARITY_GAIN
) -> DataFrame:
    """Detect communities in the bipartite agent-club graph, across all leagues.

    Returns one row per agent and per club, with its total edge ``weight``. ``community`` is an
    arbitrary label, and ``modularity`` scores the whole clustering: 0 is no better than chance.
    Merging stops once a level improves modularity by at most ``min_gain``; with 0, it continues
    until there is no improvement.
    """
    nodes, modularity = bipartite_communities(
        _count_agent_club_pairs(_load_agent_club_pairs(spark, root)), min_gain
    )
    return nodes.select(
        when(col("side") == "a", "agent").otherwise("club").alias("node_type"),
        col("node").alias("node_name"),
        "weight",
        "community",
        lit(modularity).cast("double").alias("modularity"),
    )
