"""Test column profiling edge cases and the sampling and approximate exploration jobs."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.datasets import write_raw_tables
from tests.support import assert_same_table, rows
from touchline.operators import correlation, profiling
from touchline.plans import exploration
from touchline.runtime import create_local_df


def test_histograms_handle_bin_edges_constant_columns_and_missing_values(spark):
    values = [(x, 7.0, None) for x in (0.0, 1.0, 2.0, float("nan"), None)]
    df = create_local_df(spark, values, "x double, flat double, none double")
    assert rows(profiling.compute_histograms(df, df.columns, bins=2)) == [
        ("flat", 0, 7.0, 7.0, 5),
        ("x", 0, 0.0, 1.0, 1),
        ("x", 1, 1.0, 2.0, 2),
    ]


def test_correlations_use_complete_pairs_and_are_stable_with_large_offset(spark):
    rng = np.random.default_rng(0)
    x, noise = rng.normal(size=(2, 500))
    noise_with_nans = np.where(x > 0, noise, np.nan)
    columns = {
        "x": x,
        "far": 1e9 + x + noise,
        "gappy": noise_with_nans,
        "step": np.where(x > 0, 0.1, 0.7),
    }
    table = pa.table(columns)
    expected = table.to_pandas().corr()
    expected.loc["gappy", "step"] = expected.loc["step", "gappy"] = np.nan
    actual = correlation.correlation_matrix(
        spark.createDataFrame(table), list(columns)
    ).toPandas()
    matrix = actual.pivot(index="a", columns="b", values="correlation").reindex_like(
        expected
    )
    assert matrix.to_numpy() == pytest.approx(
        expected.to_numpy(), abs=1e-6, nan_ok=True
    )


def test_row_sample_is_deterministic_subset_of_source(spark, small, reordered):
    sample_df = exploration.performance_row_sample(spark, small)
    assert_same_table(sample_df, exploration.performance_row_sample(spark, reordered))
    sampled_rows_df = sample_df.drop("sample_no")
    source_df = spark.read.parquet(f"{small}/player_performances.parquet").select(
        sampled_rows_df.columns
    )
    assert sample_df.count() == 5000
    assert sampled_rows_df.fillna(-1).exceptAll(source_df.fillna(-1)).isEmpty()


def test_approx_distinct_counts_are_within_tolerance(result, medium):
    performances = pq.read_table(f"{medium}/player_performances.parquet").to_pandas()
    exact = performances.groupby("competition_id").agg(
        n_rows=("player_id", "size"),
        n_players=("player_id", "nunique"),
        n_teams=("team_id", "nunique"),
    )
    approx = result(exploration.approx_distinct_players, medium).set_index(
        "competition_id"
    )
    assert approx.n_rows.to_dict() == exact.n_rows.to_dict()
    assert ((approx - exact).abs() <= np.maximum(0.05 * exact, 2)).all(axis=None)


def test_team_count_is_zero_when_all_team_ids_are_null(spark, tmp_path):
    performances = [{"player_id": 1, "competition_id": 5}] * 2 + [
        {"player_id": 2, "team_id": 3}
    ]
    root = write_raw_tables(spark, tmp_path, player_performances=performances)
    assert rows(exploration.approx_distinct_players(spark, root)) == [(5, 2, 1, 0)]


def test_high_cardinality_estimates_ignore_row_order_and_duplicates(spark, tmp_path):
    columns = ["id AS player_id", "id DIV 9 AS team_id", "1 AS competition_id"]
    df = spark.range(300_000).selectExpr(*columns)
    estimates = []
    for i, variant_df in enumerate([df.coalesce(1), df.union(df).repartition(7)]):
        root = f"{tmp_path}/{i}"
        variant_df.write.parquet(f"{root}/player_performances.parquet")
        estimates.append(exploration.approx_distinct_players(spark, root).first()[2:])
    assert estimates[0] == estimates[1] == pytest.approx((300_000, 33_334), rel=0.05)
