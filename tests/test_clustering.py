"""Test k-means, player tiers and cluster quality metrics against NumPy references."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, count, expr, lit

from tests.datasets import write_raw_tables
from tests.support import (
    create_points_df,
    assert_same_table,
    column,
    pairwise_distances,
    reference_kmeans,
    reference_silhouette,
)
from touchline.operators import cluster_quality, kmeans
from touchline.plans import careers, tiers, vector_clustering
from touchline.runtime import create_local_df
from touchline.sources import storage
from touchline.sources.csv_tables import read_csv_table
from touchline.sources.models import load_clustering, save_clustering
from touchline.streaming.vectors import stream_nearest_centroid


def create_grouped_points(spark, vectors, groups):
    return create_points_df(spark, vectors).withColumn(
        "g", lit(list(groups))[col("id")]
    )


def read_vector_file(result, root) -> pd.DataFrame:
    lines = (
        result(vector_clustering.read_vector_file, root).dropna().sort_values("line_no")
    )
    return pd.DataFrame(np.stack(lines.features), index=lines.line_no)


def career_vectors(result, root) -> pd.DataFrame:
    return (
        result(careers.scaled_career_vectors, root).set_index("player_id").sort_index()
    )


def player_tiers(result, root) -> pd.DataFrame:
    return result(tiers.player_tiers, root).set_index("player_id").sort_index()


def test_distance_tie_assigns_lowest_cluster_id(spark):
    assigned = kmeans.assign_nearest_cluster(
        create_points_df(spark, [1]), [[2.0], [0.0], [2.0]]
    ).first()
    assert (assigned.cluster_id, assigned.distance) == (0, 1.0)


@pytest.mark.parametrize("fetched_tasks", [kmeans.MAX_FETCHED_TASKS, 0])
def test_empty_cluster_keeps_its_centroid(spark, monkeypatch, fetched_tasks):
    monkeypatch.setattr(kmeans, "MAX_FETCHED_TASKS", fetched_tasks)
    run = kmeans.kmeans(
        create_points_df(spark, [12, 0, 10, 2]), 3, start=[[0], [10], [100]]
    )
    assert run.converged and run.centres == [[1], [11], [100]]
    assert column(run.history(spark).where("cluster_id = 2"), "max_shift") == [
        None,
        1,
        0,
    ]
    assert run.steps[-1].sizes == [2, 2, 0]


@pytest.mark.parametrize("choose", [kmeans.kmeans, kmeans.first_distinct_vectors])
def test_too_few_distinct_points_raises(spark, choose):
    with pytest.raises(kmeans.TooFewPointsError, match="only 2"):
        choose(create_points_df(spark, [0.0, -0.0, 1, 1, 1]), 3)


def test_single_partition_input_is_repartitioned_with_same_result(spark):
    vectors = np.random.default_rng(0).normal(size=(400, 2))
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    single_partition_df = create_points_df(small_batch_session, vectors).coalesce(1)
    with kmeans.packed(single_partition_df) as blocks:
        assert blocks.n_tasks == min(4, spark.sparkContext.defaultParallelism)
    actual, expected = (
        kmeans.kmeans(points, 3, max_iterations=3).centres
        for points in (
            single_partition_df,
            create_points_df(spark, vectors).coalesce(1),
        )
    )
    assert np.allclose(actual, expected, rtol=0, atol=1e-12)


def test_first_distinct_vectors_skips_duplicates(spark):
    points = create_points_df(spark, [5] * 7 + [3] * 7 + [5, 9, 1])
    assert kmeans.first_distinct_vectors(points, 3) == [[5], [3], [9]]


def test_seeds_are_sampled_in_proportion_to_squared_distance(spark):
    with kmeans.packed(
        create_points_df(spark, [0] * 400 + [1, 1, 1, 1, 2]).coalesce(1)
    ) as points:
        second_centroids = [points.seeds(2, seed)[1].centre for seed in range(60)]
    assert 20 <= second_centroids.count([2]) <= 40


@pytest.mark.parametrize("tables", ["small", "messy"])
def test_vector_jobs_match_lloyds_algorithm_from_same_seeds(result, request, tables):
    root = request.getfixturevalue(tables)
    vectors = read_vector_file(result, root)
    points = vectors.to_numpy()
    seeds = result(vector_clustering.kmeans_seed_centres, root)
    initial_centroids = np.stack(seeds.centroid)
    assert (initial_centroids == vectors.loc[seeds.line_no].to_numpy()).all()
    min_sq_distances = np.minimum.accumulate(
        pairwise_distances(initial_centroids, points) ** 2
    )
    assert seeds.cost.to_numpy() == pytest.approx(min_sq_distances.sum(axis=1))
    seed_sq_distances = [
        pairwise_distances(initial_centroids[:i], initial_centroids[i : i + 1]).min()
        ** 2
        for i in range(1, 5)
    ]
    assert seeds.squared_distance.tolist() == pytest.approx(
        [np.nan, *seed_sq_distances], nan_ok=True
    )

    expected = reference_kmeans(points, initial_centroids)
    history = result(vector_clustering.kmeans_centroid_history, root)
    assert np.stack(history.centroid) == pytest.approx(np.concatenate(expected))
    shifts = np.linalg.norm(np.diff(expected, axis=0), axis=2)
    assert history["shift"].dropna().to_numpy() == pytest.approx(
        shifts.ravel(), abs=1e-9
    )
    assert set(history.dropna().groupby("iteration").n_points.sum()) == {len(points)}

    assigned = result(vector_clustering.kmeans_vector_file, root).sort_values("line_no")
    final_distances = pairwise_distances(expected[-1], points)
    assert (assigned.cluster_id == final_distances.argmin(axis=0)).all()
    assert assigned.distance.to_numpy() == pytest.approx(final_distances.min(axis=0))


def test_interrupted_warm_start_resumes_from_checkpoint(
    spark, result, small, tmp_path, monkeypatch
):
    vectors = read_vector_file(result, small)
    expected = reference_kmeans(
        vectors.to_numpy(), vectors.drop_duplicates().to_numpy()[:5]
    )
    original_measure = kmeans.PackedPoints.measure
    scans = []

    def fail_on_fourth_scan(self, centre_sets):
        scans.append(centre_sets)
        if len(scans) == 4:
            raise InterruptedError
        return original_measure(self, centre_sets)

    monkeypatch.setattr(kmeans.PackedPoints, "measure", fail_on_fourth_scan)
    with pytest.raises(InterruptedError):
        vector_clustering.kmeans_warm_start(spark, small, output=str(tmp_path))
    (tmp_path / "progress" / "iteration-0004.json").write_text('{"centres": [[1.')
    resumed = vector_clustering.kmeans_warm_start(
        spark, small, output=str(tmp_path)
    ).toPandas()

    assert scans[4] == scans[3] and len(scans) == len(expected) + 1
    assert set(resumed.iterations) == {len(expected) - 1}
    assert np.stack(resumed.centroid) == pytest.approx(expected[-1])
    assert np.allclose(
        load_clustering(spark, f"{tmp_path}/model").centres, expected[-1]
    )
    sq_distances = pairwise_distances(expected[-1], vectors.to_numpy()) ** 2
    assert (resumed.n_points == np.bincount(sq_distances.argmin(axis=0))).all()
    assert resumed.within_ss.sum() == pytest.approx(sq_distances.min(axis=0).sum())
    with pytest.raises(ValueError, match="other centres"):
        vector_clustering.kmeans_warm_start(
            spark, small, output=str(tmp_path), centres=[[0] * 10]
        )


def test_checkpoint_is_rejected_when_input_points_change(spark, tmp_path):
    def run_warm_start(*values: int):
        (tmp_path / "points.tsv").write_text("".join(f"{value}\n" for value in values))
        return vector_clustering.kmeans_warm_start(
            spark, f"{tmp_path}/points.tsv", output=f"{tmp_path}/out", k=2, width=1
        )

    assert column(run_warm_start(0, 10, 2, 12), "centroid") == column(
        run_warm_start(0, 10, 12, 2), "centroid"
    )
    for changed_values in ([0, 10, 2, 12, 50], [0, 10, 2, 13]):
        with pytest.raises(ValueError, match="other points"):
            run_warm_start(*changed_values)


def test_vector_jobs_read_exported_career_vectors(spark, tiny, tmp_path):
    ids = sorted(
        column(careers.scaled_career_vectors(spark, tiny, output=tmp_path), "player_id")
    )

    def collect_column(job, column_name: str) -> list:
        return column(
            job(spark, f"{tmp_path}/career_vectors", keyed=True, width=0), column_name
        )

    assert collect_column(vector_clustering.read_vector_file, "status") == ["ok"] * len(
        ids
    )
    assert set(collect_column(vector_clustering.kmeans_seed_centres, "line_no")) < set(
        ids
    )
    assert sum(
        collect_column(vector_clustering.kmeans_centroid_history, "n_points")[-5:]
    ) == len(ids)
    assert sum(collect_column(vector_clustering.kmeans_warm_start, "n_points")) == len(
        ids
    )
    assert (
        sorted(collect_column(vector_clustering.kmeans_vector_file, "line_no")) == ids
    )
    assert sorted(collect_column(stream_nearest_centroid, "line_no")) == ids


def test_kmeans_any_width_matches_reference_and_ignores_row_order(
    spark, small, reordered
):
    embeddings = pd.read_parquet(f"{small}/embeddings.parquet").sort_values("vec_id")
    points = np.stack(embeddings.embedding).astype(float)
    clustered_df = vector_clustering.kmeans_any_width(spark, small)
    actual = clustered_df.toPandas().sort_values("vec_id", ignore_index=True)
    seeds = actual.dropna().sort_values("seed_of")
    final_distances = pairwise_distances(
        reference_kmeans(points, points[seeds.index])[-1], points
    )
    assert set(actual.width) == {64} and seeds.seed_of.tolist() == list(range(5))
    assert (actual.cluster_id == final_distances.argmin(axis=0)).all()
    assert np.allclose(actual.distance, final_distances.min(axis=0), rtol=0, atol=1e-12)
    assert_same_table(
        vector_clustering.kmeans_any_width(spark, reordered), clustered_df
    )


def test_width_inference_skips_invalid_vectors_and_breaks_ties_by_smallest(
    spark, tmp_path
):
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0, None],
        [None, 1.0, 2.0],
        [1.0, np.nan, 2.0],
        [np.inf] * 3,
    ]
    vectors = [[0.0, 1e-30], [1e30, 1.0], [1.0] * 3, [2.0] * 3, *invalid_vectors]
    df = create_local_df(
        spark, enumerate(vectors), "vec_id bigint, embedding array<float>"
    )
    df.write.parquet(f"{tmp_path}/in/embeddings.parquet")
    clustered_df = vector_clustering.kmeans_any_width(
        spark, f"{tmp_path}/in", output=tmp_path / "o", k=2
    )
    assert sorted(clustered_df.select("vec_id", "width").collect()) == [(0, 2), (1, 2)]
    assert storage.read_json(spark, f"{tmp_path}/o/summary.json")["lines_left_out"] == 8
    with pytest.raises(kmeans.TooFewPointsError, match="only 2"):
        vector_clustering.kmeans_any_width(spark, f"{tmp_path}/o/vectors")


def test_run_reports_not_converged_at_max_iterations(spark, small, tmp_path):
    vector_clustering.kmeans_vector_file(
        spark, small, output=str(tmp_path), k=3, max_iterations=1
    )
    saved_model = storage.read_json(spark, f"{tmp_path}/model/centres.json")
    assert (
        saved_model["iterations"],
        saved_model["converged"],
        len(saved_model["centres"]),
    ) == (1, False, 3)
    assert spark.read.parquet(f"{tmp_path}/model/history").count() == 6


@pytest.mark.parametrize(
    "job", [tiers.player_tiers, vector_clustering.kmeans_vector_file]
)
def test_clusters_do_not_depend_on_row_order(spark, small, reordered, job):
    assert_same_table(job(spark, small), job(spark, reordered))


@pytest.mark.parametrize("tables", ["small", "messy"])
def test_tier_reports_use_same_clustering(result, request, tables):
    root = request.getfixturevalue(tables)
    vectors = career_vectors(result, root)
    players = player_tiers(result, root)
    profile = result(tiers.tier_centroid_profile, root)
    centroids = profile.pivot(index="cluster_id", columns="feature", values="centroid")
    centroids = centroids[vectors.columns].to_numpy()
    assert (
        players.cluster_id
        == pairwise_distances(centroids, vectors.to_numpy()).argmin(axis=0)
    ).all()

    by_tier = players.groupby("player_label")
    means = by_tier[list(tiers.RANKING_TOTALS)].mean().loc[list(tiers.TIER_LABELS)]
    scores = ((means - means.min()) / (means.max() - means.min())).sum(axis=1)
    summary = result(tiers.tier_summary, root).sort_values("tier_rank")
    assert scores.is_monotonic_decreasing
    assert summary.score.tolist() == pytest.approx(scores.tolist())
    assert summary.filter(like="mean_").to_numpy() == pytest.approx(means.to_numpy())
    assert (
        dict(zip(summary.player_label, summary.n_players)) == by_tier.size().to_dict()
    )
    assert summary.percent.sum() == pytest.approx(100)

    sweep = result(tiers.kmeans_choose_k, root)
    assert np.stack(sweep[sweep.k == 5].centroid) == pytest.approx(centroids)
    assert sweep.groupby("k").size().to_dict() == {k: k for k in range(2, 9)}
    for _, run in sweep.groupby("k"):
        sq_distances = (
            pairwise_distances(np.stack(run.centroid), vectors.to_numpy()) ** 2
        )
        assert (run.n_players == np.bincount(sq_distances.argmin(axis=0))).all()
        explained_variance_ratio = 1 - sq_distances.min(axis=0).sum() / vectors.size
        assert run.explained_share.to_numpy() == pytest.approx(explained_variance_ratio)


def test_tier_job_writes_intermediate_and_final_outputs(spark, result, tiny, tmp_path):
    for _ in range(2):
        report_df = tiers.player_tiers(spark, tiny, output=str(tmp_path))
    assert_same_table(
        read_csv_table(spark, f"{tmp_path}/player_categories", report_df.schema),
        report_df,
    )
    features_df = careers.career_features(spark, tiny)
    written_df = read_csv_table(
        spark, f"{tmp_path}/career_features", features_df.schema
    )
    assert_same_table(written_df, features_df)
    assert len(list((tmp_path / "prepared").iterdir())) == 4
    history = (
        pd.read_parquet(tmp_path / "model" / "history")
        .dropna()
        .query("cluster_id == 0")
    )
    convergence = result(tiers.tier_convergence, tiny)
    assert convergence.max_shift.tolist() == pytest.approx(
        history.max_shift.tolist(), abs=1e-9
    )
    assert convergence.converged.tolist() == [False] * (len(convergence) - 1) + [True]


def test_tier_reports_load_saved_model(spark, small, tmp_path):
    tiers_df = tiers.player_tiers(
        spark, small, output=str(tmp_path), max_iterations=2, seed=7
    )
    summary_df = tiers.tier_summary(spark, small, model=f"{tmp_path}/model")
    sizes_df = tiers_df.groupBy("player_label").agg(count("*").alias("n_players"))
    assert_same_table(summary_df.select(sizes_df.columns), sizes_df)
    assert tiers.tier_convergence(spark, small, model=f"{tmp_path}/model").count() == 2


def test_empty_cluster_leaves_last_tier_unused(spark, tiny, tmp_path):
    model_path = f"{tmp_path}/model"
    tiers.player_tiers(spark, tiny, output=str(tmp_path))
    run = load_clustering(spark, model_path)
    run.centres[2] = [1e6] * len(careers.CAREER_VECTOR)
    save_clustering(spark, run, model_path)

    *used_tiers, unused_tier = (
        tiers.tier_summary(spark, tiny, model=model_path).orderBy("tier_rank").collect()
    )
    assert all(tier.n_players for tier in used_tiers)
    assert tuple(unused_tier) == ("Low Impact", 5, 0, 0.0, *[None] * 6)
    assert tiers.tier_centroid_profile(spark, tiny, model=model_path).count() == 40
    unlabelled_df = tiers.tier_scatter_sample(spark, tiny, model=model_path).where(
        "player_label IS NULL"
    )
    assert [row[:2] for row in unlabelled_df.collect()] == [("centre", 2)]


def test_too_few_distinct_careers_caps_k_sweep_and_fails_tier_summary(spark, tmp_path):
    root = write_raw_tables(
        spark,
        tmp_path,
        player_profiles=[{"player_id": player} for player in range(12)],
        player_national_performances=[
            {"player_id": p, "matches": p % 4} for p in range(12)
        ],
        player_performances=[],
    )
    sweep = tiers.kmeans_choose_k(spark, root).toPandas()
    assert sweep.groupby("k").n_players.sum().to_dict() == {2: 9, 3: 9}
    assert sweep.explained_share.max() == pytest.approx(1)
    with pytest.raises(kmeans.TooFewPointsError):
        tiers.tier_summary(spark, root)


def test_pca_projection_and_scatter_sample_match_svd(spark, result, small):
    vectors = career_vectors(result, small)
    _, singular_values, axes = np.linalg.svd(
        vectors - vectors.mean(), full_matrices=False
    )
    components = np.array([v * np.sign(v[np.abs(v).argmax()]) for v in axes[:2]])
    projected = (
        result(careers.career_pca_projection, small).set_index("player_id").sort_index()
    )
    assert projected[["pc1", "pc2"]].to_numpy() == pytest.approx(
        vectors.to_numpy() @ components.T
    )
    explained_variance_ratios = singular_values[:2] ** 2 / (singular_values**2).sum()
    assert projected.iloc[0, 2:].to_numpy() == pytest.approx(explained_variance_ratios)

    scatter = (
        tiers.tier_scatter_sample(spark, small, n=200)
        .toPandas()
        .sort_values("point_no")
    )
    player_points, centroid_points = (
        scatter[scatter.kind == kind] for kind in ("player", "centre")
    )
    assert (
        player_points.point_no.tolist() == list(range(200))
        and player_points.player_id.is_unique
    )
    assert player_points.pc2.tolist() == pytest.approx(
        projected.pc2[player_points.player_id].tolist()
    )
    labels = player_tiers(result, small).player_label
    assert (
        player_points.player_label.tolist() == labels[player_points.player_id].tolist()
    )
    centroids = np.stack(result(tiers.kmeans_choose_k, small).query("k == 5").centroid)
    assert centroid_points[["pc1", "pc2"]].to_numpy() == pytest.approx(
        centroids @ components.T
    )


def test_tier_quality_metrics_match_reference(result, small):
    vectors = career_vectors(result, small)
    clusters = player_tiers(result, small).cluster_id
    points = vectors.to_numpy()
    centroids = vectors.groupby(clusters).mean().to_numpy()
    distances = pd.Series(
        np.linalg.norm(points - centroids[clusters], axis=1), clusters.index
    )
    dispersion = distances.groupby(clusters).mean().to_numpy()
    within_ss = (distances**2).sum()
    separation = pairwise_distances(centroids, centroids) + np.diag([np.inf] * 5)
    expected = [
        len(points),
        len(points),
        reference_silhouette(points, clusters.to_numpy()),
        ((dispersion[:, None] + dispersion) / separation).max(axis=1).mean(),
        (points.size - within_ss) / 4 / (within_ss / (len(points) - 5)),
    ]
    assert result(tiers.tier_quality_metrics, small).iloc[0].tolist() == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    ("vectors", "groups", "scores"),
    [
        ([0, 2, 10, 12], "aabb", (79 / 99, 0.2, 50)),
        ([0, 2, 10, 99], ["a", "a", "b", None], ((0.8 + 0.75) / 3, 1 / 9, 27)),
        ([0.1] * 6, "aaabbb", (0, None, None)),
        ([0, 2], "aa", (None, None, None)),
        ([], "a", (None, None, None)),
    ],
)
def test_quality_metrics_on_small_and_degenerate_clusters(
    spark, vectors, groups, scores
):
    points = create_grouped_points(spark, vectors, groups)
    metrics = cluster_quality.compute_separation_metrics(points, "g", 1)
    silhouette = cluster_quality.silhouette(points, "g").score
    assert (
        silhouette,
        metrics.davies_bouldin,
        metrics.calinski_harabasz,
    ) == pytest.approx(scores)


@pytest.mark.parametrize("within_sample", [False, True])
def test_sampled_silhouette_approximates_exact_score(spark, within_sample):
    groups = np.arange(5000) % 7 // 3
    vectors = np.random.default_rng(0).normal(size=(5000, 3)) + 2 * groups[:, None]
    points = create_points_df(spark, vectors).withColumn("g", expr("id % 7 DIV 3"))
    actual = cluster_quality.silhouette(
        points, "g", sample_size=1000, within_sample=within_sample
    )
    assert (actual.n_scored, actual.n_points) == (1000, 1000 if within_sample else 5000)
    assert actual.score == pytest.approx(
        reference_silhouette(vectors, groups), abs=0.02
    )
