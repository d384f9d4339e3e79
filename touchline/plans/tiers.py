"""Cluster players into five tiers by career totals and report on the result.

Reports use the ``model`` saved by ``player_tiers``. If none is given, they refit it with the same
procedure, so all jobs in this module produce the same tiers for the same input and seed.
"""

from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    element_at,
    explode,
    lit,
    map_from_arrays,
    try_divide,
)

from touchline.functions.draws import DEFAULT_SEED
from touchline.operators import aggregates, cluster_quality, kmeans
from touchline.operators.columns import union_tables
from touchline.operators.kmeans import (
    MAX_ITERATIONS,
    TOLERANCE,
    KMeansRun,
    KMeansIteration,
)
from touchline.operators.pca import fit_pca
from touchline.operators.ranking import top_n_rows
from touchline.operators.sampling import sample_by_key
from touchline.operators.scaling import Scaler
from touchline.plans.careers import (
    CAREER_VECTOR,
    ActivePlayers,
    select_active_players,
    build_career_features,
    load_active_players,
)
from touchline.plans.model_tables import LAST_SEASON, TIERS, load_model_tables
from touchline.registry import job
from touchline.runtime import (
    broadcast_if_small,
    create_local_df,
    materialize,
    run_concurrently,
)
from touchline.sources import models
from touchline.sources.catalog import checkpoint_csv_tables, write_catalog
from touchline.sources.csv_tables import write_csv_table
from touchline.sources.storage import (
    ARCHIVE_FOLDER,
    resolve_output_folder,
    read_json,
    write_json,
)

# Tier labels, from highest to lowest.
TIER_LABELS = ("Elite", "Star", "Reliable Player", "Squad Player", "Low Impact")
# Unscaled totals whose per-cluster means are used to rank the clusters into tiers.
RANKING_TOTALS = (
    "goals_total",
    "assists_total",
    "nb_on_pitch_total",
    "minutes_played_total",
    "national_matches_total",
)
REPORTED_TOTALS = (*RANKING_TOTALS, "national_goals_total")

_VECTOR_DIM = len(CAREER_VECTOR)


class TieringResult(NamedTuple):
    """A completed k-means run and the active players with ``features`` and ``cluster_id``."""

    run: KMeansRun
    players: DataFrame

    def tiers(self) -> DataFrame:
        """Return one row per non-empty cluster, ready to broadcast. See :func:`rank_tiers`."""
        cluster_means = aggregates.group_means(
            self.players, "cluster_id", RANKING_TOTALS
        )
        return broadcast_if_small(rank_tiers(cluster_means))

    def labels(self) -> list[str | None]:
        """Return the tier label of each cluster, or None for an empty cluster."""
        label_by_cluster = dict(
            self.tiers().select("cluster_id", "player_label").collect()
        )
        return [
            label_by_cluster.get(cluster_id)
            for cluster_id in range(len(self.run.centres))
        ]

    def centres(self) -> DataFrame:
        """Return the final centroid of each ``cluster_id`` as ``features``."""
        schema = "cluster_id int, features array<double>"
        return create_local_df(
            self.players.sparkSession, enumerate(self.run.centres), schema
        )


class TierModel(NamedTuple):
    """A fitted model that assigns players to tiers. ``labels`` is None for empty clusters."""

    scaler: Scaler
    run: KMeansRun
    labels: list[str | None]
    last_season: int

    def label(self) -> Column:
        """Return a column that maps ``cluster_id`` to its tier label."""
        return lit(self.labels)[col("cluster_id")].alias("player_label")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model, overwriting any existing one."""
        models.save_scaler(spark, self.scaler, folder)
        models.save_clustering(spark, self.run, folder)
        metadata = {"labels": self.labels, "last_season": self.last_season}
        write_json(spark, f"{folder}/tiers.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TierModel":
        """Load a model saved by :meth:`save`."""
        scaler = models.load_scaler(spark, folder)
        run = models.load_clustering(spark, folder)
        return cls(scaler, run, **read_json(spark, f"{folder}/tiers.json"))


def cluster_players(
    players: ActivePlayers,
    seed: int = DEFAULT_SEED,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> TieringResult:
    """Run k-means on the standardised career vectors with one cluster per tier."""
    points = players.with_features()
    run = kmeans.kmeans(
        points,
        len(TIER_LABELS),
        max_iterations=max_iterations,
        tolerance=tolerance,
        seed=seed,
    )
    return TieringResult(run, kmeans.assign_nearest_cluster(points, run.centres))


def rank_tiers(cluster_means: DataFrame) -> DataFrame:
    """Add ``score``, ``tier_rank`` and ``player_label`` to the five rows of cluster means.

    A cluster's score is the sum of its ``RANKING_TOTALS`` means, each min-max scaled across clusters.
    """
    global_window = Window.partitionBy()
    score = lit(0.0)
    for name in RANKING_TOTALS:
        min_value = F.min(name).over(global_window)
        max_value = F.max(name).over(global_window)
        score += coalesce(
            try_divide(col(name) - min_value, max_value - min_value), lit(0.0)
        )
    sort_order = [desc("score"), "cluster_id"]
    ranked = top_n_rows(
        cluster_means.withColumn("score", score),
        len(TIER_LABELS),
        sort_order,
        "tier_rank",
    )
    label = element_at(lit(list(TIER_LABELS)), col("tier_rank"))
    return ranked.withColumn("player_label", label)


def load_tiering(
    spark: SparkSession, root: str, seed: int, model: str | None
) -> TieringResult:
    """Assign the players under ``root`` to clusters using a saved model, or fit a new one."""
    if model is None:
        return cluster_players(load_active_players(spark, root), seed)
    saved_model = TierModel.load(spark, model)
    players = load_active_players(spark, root, last_season=saved_model.last_season)
    rescaled_players = players._replace(scaler=saved_model.scaler)
    return TieringResult(
        saved_model.run,
        kmeans.assign_nearest_cluster(
            rescaled_players.with_features(), saved_model.run.centres
        ),
    )


@job
def player_tiers(
    spark: SparkSession,
    root: str,
    *,
    output: str | None = None,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
    seed: int = DEFAULT_SEED,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Assign every active player a tier, from Elite to Low Impact.

    Clusters the standardised career vectors with k-means and labels the clusters in order of mean
    performance. Writes the prepared tables, the career features, the model and the report. Raises
    if there are fewer than five distinct career vectors.
    """
    folder = resolve_output_folder(spark, root, output)
    scope = TIERS.between(None, last_season)
    tables = checkpoint_csv_tables(
        spark, load_model_tables(spark, root, scope, scope.tables), root
    )

    def fit_and_write_tiers(careers: DataFrame) -> DataFrame:
        players = select_active_players(careers)
        tiering = cluster_players(players, seed, max_iterations, tolerance)
        model = TierModel(players.scaler, tiering.run, tiering.labels(), last_season)
        report = tiering.players.select(
            "player_id", "player_slug", "cluster_id", model.label(), *REPORTED_TOTALS
        )
        run_concurrently(
            spark,
            lambda: model.save(spark, f"{folder}/model"),
            lambda: write_csv_table(report, f"{folder}/player_categories"),
        )
        return report

    careers = materialize(build_career_features(tables))
    report, *_ = run_concurrently(
        spark,
        lambda: fit_and_write_tiers(careers),
        lambda: write_catalog(
            spark, tables, f"{folder}/prepared", f"{folder}/{ARCHIVE_FOLDER}/prepared"
        ),
        lambda: write_csv_table(careers, f"{folder}/career_features"),
    )
    return report


@job
def tier_summary(
    spark: SparkSession,
    root: str,
    *,
    model: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Summarise each tier's size, share of players, mean career totals and ranking score.

    Always returns five rows; a tier with an empty cluster has zero players and null means.
    """
    tiers = load_tiering(spark, root, seed, model).tiers()
    tier_sizes = aggregates.label_distribution(
        tiers, "player_label", TIER_LABELS, weight="n"
    )
    mean_cols = [
        col(name).alias(f"mean_{name.removesuffix('_total')}")
        for name in RANKING_TOTALS
    ]
    return tier_sizes.toDF("player_label", "tier_rank", "n_players", "percent").join(
        tiers.select("player_label", *mean_cols, "score"), "player_label", "left"
    )


@job
def tier_centroid_profile(
    spark: SparkSession,
    root: str,
    *,
    model: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the standardised centroid of each tier in long format.

    One row per tier and feature, in standard deviations from the mean of all active players.
    """
    tiering = load_tiering(spark, root, seed, model)
    feature_map = map_from_arrays(lit(list(CAREER_VECTOR)), "features")
    return (
        tiering.centres()
        .select("cluster_id", explode(feature_map).alias("feature", "centroid"))
        .join(tiering.tiers(), "cluster_id")
        .select("player_label", "feature", "tier_rank", "cluster_id", "centroid")
    )


@job
def tier_convergence(
    spark: SparkSession,
    root: str,
    *,
    model: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the k-means convergence curve: the maximum centroid shift per iteration."""
    run = load_tiering(spark, root, seed, model).run
    max_shifts = [max(step.shifts) for step in run.steps[1:]]
    rows = [
        (i, shift, shift < run.tolerance) for i, shift in enumerate(max_shifts, start=1)
    ]
    return create_local_df(
        spark, rows, "iteration int, max_shift double, converged boolean"
    )


@job
def tier_quality_metrics(
    spark: SparkSession,
    root: str,
    *,
    model: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a single row with three cluster separation metrics for the tiers.

    The silhouette score (higher is better) is computed within a sample of 10,000 players.
    Calinski-Harabasz (higher is better) and Davies-Bouldin (lower is better) use all players.
    """
    tiering = load_tiering(spark, root, seed, model)
    players = materialize(tiering.players.select("id", "features", "cluster_id"))
    silhouette, separation = run_concurrently(
        spark,
        lambda: cluster_quality.silhouette(
            players, "cluster_id", within_sample=True, seed=seed
        ),
        lambda: cluster_quality.compute_separation_metrics(
            players, "cluster_id", _VECTOR_DIM
        ),
    )
    scores = (silhouette.score, separation.davies_bouldin, separation.calinski_harabasz)
    schema = """n_players bigint, sample_size bigint, silhouette double, davies_bouldin double,
        calinski_harabasz double"""
    return create_local_df(
        spark, [(separation.n_points, silhouette.n_scored, *scores)], schema
    )


@job
def tier_scatter_sample(
    spark: SparkSession,
    root: str,
    *,
    model: str | None = None,
    n: int = 5000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Project a sample of players and the tier centroids onto two principal components.

    The tiers and the PCA are computed from all players; only the plotted points are sampled.
    """
    tiering = load_tiering(spark, root, seed, model)
    pca = fit_pca(tiering.players, _VECTOR_DIM)
    sample = sample_by_key(tiering.players, n, "player_id", seed, "scatter").selectExpr(
        "'player' AS kind", "draw_no AS point_no", "player_id", "cluster_id", "features"
    )
    centroids = tiering.centres().selectExpr(
        "'centre' AS kind", "cluster_id AS point_no", "*"
    )
    return (
        pca.project(union_tables([sample, centroids]))
        .join(tiering.tiers(), "cluster_id", "left")
        .select("kind", "point_no", "player_id", "player_label", "pc1", "pc2")
    )


@job
def kmeans_choose_k(
    spark: SparkSession,
    root: str,
    *,
    max_k: int = 8,
    seed: int = DEFAULT_SEED,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Return the clusters for each k from 2 to ``max_k``, to check whether five tiers fit the data.

    ``explained_share`` is the fraction of variance explained at each k. The initial centroids for k
    are a prefix of those for k + 1, and all runs share their scans, so this takes about as many
    passes over the data as a single k-means run.
    """
    players = load_active_players(spark, root, last_season=last_season)
    with kmeans.packed(players.points()) as cached_points:
        initial_centroids = [
            seed_point.centre
            for seed_point in islice(cached_points.draw_seeds(seed), max_k)
        ]
        runs = [
            KMeansRun([KMeansIteration(initial_centroids[:k])])
            for k in range(1, len(initial_centroids) + 1)
        ]
        cached_points.iterate(runs)
        run_stats = cached_points.measure([run.centres for run in runs]) if runs else []
    rows = []
    for run, (sizes, _, within_ss) in zip(runs[1:], run_stats[1:]):
        # The k=1 run gives the total sum of squares around the overall mean.
        explained_share = 1 - within_ss.sum() / run_stats[0].within_ss.sum()
        for cluster_id, cluster_stats in enumerate(zip(run.centres, sizes, within_ss)):
            rows.append((len(sizes), cluster_id, *cluster_stats, explained_share))
    schema = """k int, cluster_id int, centroid array<double>, n_players bigint, within_ss double,
        explained_share double"""
    return create_local_df(spark, rows, schema)
