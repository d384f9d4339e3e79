"""Per-player career features and the standardised vectors derived from them."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc, lit

from touchline.operators import aggregates
from touchline.operators.columns import (
    affix_columns,
    assemble_features,
    fill_zero,
    filter_active,
)
from touchline.operators.joins import left_join_features
from touchline.operators.pca import fit_pca
from touchline.operators.profiling import describe_features
from touchline.operators.ranking import pivot_ranks, top_n_rows
from touchline.operators.scaling import Scaler, fit_standard_scaler
from touchline.plans.model_tables import (
    LAST_SEASON,
    TIERS,
    load_model_tables,
    prepare_model_table,
)
from touchline.registry import job
from touchline.runtime import materialize
from touchline.sources.catalog import Tables, load_catalog
from touchline.sources.csv_tables import write_csv_table
from touchline.sources.schemas import (
    NATIONAL,
    NATIONAL_MEASURES,
    PERFORMANCES,
    PERFORMANCE_MEASURES,
    PROFILES,
    TRANSFERS,
)
from touchline.sources.storage import resolve_output_folder
from touchline.sources.vector_files import write_vectors

N_MOVES = 3
# Career totals used as features for clustering and similarity search, in vector order.
CAREER_VECTOR = (
    "nb_on_pitch_total",
    "minutes_played_total",
    "goals_total",
    "assists_total",
    "penalty_goals_total",
    "clean_sheets_total",
    "goals_conceded_total",
    "yellow_cards_total",
    "national_matches_total",
    "national_goals_total",
)


class ActivePlayers(NamedTuple):
    """Checkpointed career totals of active players, and the scaler fitted on them."""

    totals: DataFrame
    scaler: Scaler

    def scaled(self) -> DataFrame:
        """Return ``player_id`` and one column per standardised career feature."""
        return self.scaler.apply(self.totals).select("player_id", *CAREER_VECTOR)

    def points(self) -> DataFrame:
        """Return the standardised career vectors as ``(id, features)`` rows."""
        return assemble_features(self.scaled(), "player_id", CAREER_VECTOR)

    def with_features(self) -> DataFrame:
        """Return the raw totals with added ``id`` and standardised ``features`` columns."""
        return self.totals.withColumns(
            {"id": col("player_id"), "features": self.scaler.vector()}
        )


def get_latest_transfers(transfers: DataFrame, n: int = N_MOVES) -> DataFrame:
    """Return each player's ``n`` latest dated transfers, with ``move_rank`` 1 for the latest."""
    latest_first = [
        desc("transfer_date"),
        asc_nulls_last("from_team_id"),
        asc_nulls_last("to_team_id"),
    ]
    return top_n_rows(transfers, n, latest_first, "move_rank", by=["player_id"])


def with_career_totals(players: DataFrame, tables: Tables) -> DataFrame:
    """Add the club and national totals from prepared tables to each row of ``players``."""
    club_totals = aggregates.career_totals(
        tables[PERFORMANCES], "player_id", PERFORMANCE_MEASURES
    )
    national_totals = aggregates.totals(
        tables[NATIONAL], ["player_id"], NATIONAL_MEASURES
    )
    feature_dfs = [
        club_totals.drop("n_rows"),
        affix_columns(
            national_totals, ["player_id"], prefix="national_", suffix="_total"
        ),
    ]
    joined = left_join_features(players, feature_dfs, ["player_id"])
    return fill_zero(joined, joined.columns[len(players.columns) :])


def build_career_features(tables: Tables) -> DataFrame:
    """Join each profile to its last three transfers' teams and its club and national totals."""
    team_cols = ["from_team_id", "to_team_id"]
    latest_transfers = get_latest_transfers(tables[TRANSFERS])
    pivoted = pivot_ranks(
        latest_transfers, "player_id", "move_rank", N_MOVES, team_cols, prefix="move"
    )
    return with_career_totals(
        left_join_features(tables[PROFILES], [pivoted], ["player_id"]), tables
    )


def select_active_players(careers: DataFrame) -> ActivePlayers:
    """Filter to the players whose career features sum to more than 0, and fit a scaler on them."""
    active = filter_active(careers, CAREER_VECTOR)
    return ActivePlayers(active, fit_standard_scaler(active, CAREER_VECTOR))


def load_active_players(
    spark: SparkSession, root: str, *profile_cols: str, last_season: int = LAST_SEASON
) -> ActivePlayers:
    """Load the active players from ``root``, including ``profile_cols`` from their raw profiles."""
    raw_tables = load_catalog(spark, root, [PROFILES, PERFORMANCES, NATIONAL])
    profiles = raw_tables.pop(PROFILES).select("player_id", *profile_cols)
    scope = TIERS.between(None, last_season)
    tables = {
        name: prepare_model_table(table, name, scope)
        for name, table in raw_tables.items()
    }
    careers = with_career_totals(profiles, tables).select(
        *profiles.columns, *CAREER_VECTOR
    )
    return select_active_players(materialize(careers))


@job
def career_features(
    spark: SparkSession,
    root: str,
    *,
    output: str | None = None,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Build one row per player: last three transfers, twelve club totals and two national totals.

    Every profile gets a row, with null for missing transfers and 0 for missing totals. Seasons
    after ``last_season`` are excluded. The table is also written as CSV.
    """
    output_dir = resolve_output_folder(spark, root, output)
    tables = load_model_tables(
        spark, root, TIERS.between(None, last_season), TIERS.tables
    )
    features = materialize(build_career_features(tables))
    write_csv_table(features, f"{output_dir}/career_features")
    return features


@job
def scaled_career_vectors(
    spark: SparkSession,
    root: str,
    *,
    output: str | None = None,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Return the standardised career vectors of active players and write them to a vector file.

    A player is active if the ten totals sum to more than 0. Standardising prevents minutes played,
    which run into the thousands, from dominating distance calculations.
    """
    output_dir = resolve_output_folder(spark, root, output)
    scaled = load_active_players(spark, root, last_season=last_season).scaled()
    write_vectors(scaled, "player_id", CAREER_VECTOR, f"{output_dir}/career_vectors")
    return scaled


@job
def scaled_feature_summary(
    spark: SparkSession, root: str, *, last_season: int = LAST_SEASON
) -> DataFrame:
    """Compute summary statistics of the standardised features to check the scaling and tails."""
    players = load_active_players(spark, root, last_season=last_season)
    return describe_features(players.scaled(), CAREER_VECTOR)


@job
def career_pca_projection(
    spark: SparkSession, root: str, *, last_season: int = LAST_SEASON
) -> DataFrame:
    """Project each active player's career vector onto the first two principal components.

    Each row also includes the explained variance ratio of both components.
    """
    vectors = load_active_players(spark, root, last_season=last_season).points()
    pca = fit_pca(vectors, len(CAREER_VECTOR))
    ratio_cols = [
        lit(ratio).cast("double").alias(f"pc{component}_variance_ratio")
        for component, ratio in enumerate(pca.variance_ratios, start=1)
    ]
    return pca.project(vectors).select(
        col("id").alias("player_id"), "pc1", "pc2", *ratio_cols
    )
