"""Apply the fitted models to report player tier history and each club's transfer risk."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lit,
    sequence,
    when,
)

from touchline.functions.draws import DEFAULT_SEED
from touchline.functions.text import strip_whitespace
from touchline.operators import aggregates
from touchline.operators.columns import affix_columns, filter_active, union_tables
from touchline.operators.joins import dimension_join, left_join_features
from touchline.operators.kmeans import assign_nearest_cluster
from touchline.plans.careers import CAREER_VECTOR, load_active_players
from touchline.plans.market_values import select_valid_valuations
from touchline.plans.model_tables import (
    FIRST_SEASON,
    LAST_SEASON,
    TIERS,
    load_model_tables,
)
from touchline.plans.tiers import TIER_LABELS, TierModel, cluster_players, load_tiering
from touchline.plans.transfer_model import score_players
from touchline.plans.transfer_prediction import prepare_next_season_inputs
from touchline.registry import job
from touchline.runtime import run_concurrently
from touchline.sources.catalog import Tables, load_tables
from touchline.sources.schemas import (
    LATEST_VALUES,
    NATIONAL,
    NATIONAL_MEASURES,
    PERFORMANCES,
    PERFORMANCE_MEASURES,
    PROFILES,
    TEAMS,
    VALUATIONS,
)
from touchline.sources.storage import resolve_output_folder

# Player count column for each tier, from highest to lowest.
TIER_COUNTS = ("n_elite", "n_star", "n_reliable", "n_squad", "n_low_impact")
HISTORY_TOTALS = (
    "nb_on_pitch_total",
    "minutes_played_total",
    "goals_total",
    "assists_total",
)


def build_careers_by_season(
    tables: Tables, first_season: int, last_season: int
) -> DataFrame:
    """Compute each player's cumulative career totals for every season in the inclusive range.

    Earlier seasons and undated national team records are attributed to ``first_season``. Fact tables
    are aggregated by season before the union, so each window partition stays small regardless of
    how many source rows a player has.
    """
    keys = ["player_id", "season_year"]
    performances = tables[PERFORMANCES].withColumn(
        "season_year", greatest("season_year", lit(first_season))
    )
    national = tables[NATIONAL].withColumn("season_year", lit(first_season))
    club_totals = aggregates.totals(performances, keys, PERFORMANCE_MEASURES)
    national_totals = aggregates.totals(national, keys, NATIONAL_MEASURES)
    season_spine = tables[PROFILES].select(
        "player_id",
        explode(sequence(lit(first_season), lit(last_season))).alias("season_year"),
        lit(True).alias("asked"),
    )
    combined_df = union_tables(
        [
            season_spine,
            affix_columns(club_totals, keys, suffix="_total"),
            affix_columns(national_totals, keys, prefix="national_", suffix="_total"),
        ]
    )
    cumulative_window = Window.partitionBy("player_id").orderBy("season_year")
    running_totals = [
        F.sum(name).over(cumulative_window).alias(name) for name in CAREER_VECTOR
    ]
    return (
        combined_df.select(*keys, "asked", *running_totals)
        .filter("asked")
        .drop("asked")
    )


@job
def player_tier_history(
    spark: SparkSession,
    root: str,
    *,
    output: str | None = None,
    model: str | None = None,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON + 1,
    model_last_season: int = LAST_SEASON,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each player a tier at the end of every season to track tier changes over time.

    Returns one row per player and season in which their cumulative totals count as active, along
    with the previous season's tier. All seasons use the same model. Unless ``model`` points to a
    saved model, one is fitted on careers up to ``model_last_season`` and saved.
    """
    if first_season > last_season:
        raise ValueError("first_season must not be after last_season")
    if model is None:
        model = f"{resolve_output_folder(spark, root, output)}/model"
        players = load_active_players(spark, root, last_season=model_last_season)
        tiering = cluster_players(players, seed)
        fitted_model = TierModel(
            players.scaler, tiering.run, tiering.labels(), model_last_season
        )
        fitted_model.save(spark, model)
    saved_model = TierModel.load(spark, model)

    scope = TIERS.between(None, last_season)
    tables = load_model_tables(spark, root, scope, [PROFILES, PERFORMANCES, NATIONAL])
    active_df = filter_active(
        build_careers_by_season(tables, first_season, last_season), CAREER_VECTOR
    )
    clustered_df = assign_nearest_cluster(
        active_df.withColumn("features", saved_model.scaler.vector()),
        saved_model.run.centres,
    )
    player_window = Window.partitionBy("player_id").orderBy("season_year")
    is_consecutive = lag("season_year").over(player_window) == col("season_year") - 1
    history = clustered_df.select(
        "player_id", "season_year", *HISTORY_TOTALS, saved_model.label(), "distance"
    )
    previous_label = when(is_consecutive, lag("player_label").over(player_window))
    return history.withColumn("previous_label", previous_label)


@job
def club_squad_outlook(
    spark: SparkSession,
    root: str,
    *,
    tier_model: str | None = None,
    transfer_model: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Summarise each club's player counts by tier, predicted transfers and market value at risk.

    Returns one row per club that plays in a league and has at least one player. Each model is fitted
    on all players unless a saved model is given. A player's market value is their latest valuation
    across the history and snapshot tables.
    """
    table_names = PROFILES, TEAMS, VALUATIONS, LATEST_VALUES
    profiles, teams, *valuations = load_tables(spark, root, *table_names)

    def assign_tiers() -> DataFrame:
        tiering = load_tiering(spark, root, seed, tier_model)
        cluster_labels = tiering.tiers().select("cluster_id", "player_label")
        return tiering.players.join(cluster_labels, "cluster_id").select(
            "player_id", "player_label"
        )

    def predict_transfers() -> DataFrame:
        scored_df = score_players(
            *prepare_next_season_inputs(spark, root, transfer_model)
        )
        return scored_df.select("player_id", "predicted", lit(True).alias("scored"))

    def sum_market_value(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("market_value"))), lit(0.0))

    latest_values = (
        select_valid_valuations(union_tables(valuations))
        .groupBy("player_id")
        .agg(F.max("valuation")["market_value"].alias("market_value"))
    )
    clubs = (
        teams.filter(strip_whitespace("competition_name") != "")
        .select("club_id")
        .distinct()
    )
    player_clubs = profiles.select("player_id", col("current_club_id").alias("club_id"))
    feature_dfs = [
        *run_concurrently(spark, assign_tiers, predict_transfers),
        latest_values,
    ]
    tier = col("player_label")
    is_predicted_transfer = col("predicted") == 1
    return (
        left_join_features(
            dimension_join(player_clubs, clubs, "club_id"), feature_dfs, ["player_id"]
        )
        .groupBy("club_id")
        .agg(
            count("*").alias("n_players"),
            *(
                count_if(tier == label).alias(count_col)
                for label, count_col in zip(TIER_LABELS, TIER_COUNTS)
            ),
            count_if(tier.isNull()).alias("n_untiered"),
            count("scored").alias("n_scored"),
            count_if(is_predicted_transfer).alias("n_predicted_moves"),
            count("market_value").alias("n_valued"),
            sum_market_value(lit(True)).alias("squad_value"),
            sum_market_value(is_predicted_transfer).alias("value_at_risk"),
        )
    )
