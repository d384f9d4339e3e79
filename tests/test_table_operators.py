"""Unit tests for the projection, join, aggregation, ranking, sampling and scaling operators."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, expr

from tests.datasets import create_raw_table
from tests.support import assert_same_table, column, rows
from touchline import runtime
from touchline.operators import (
    aggregates,
    columns,
    joins,
    ranking,
    sampling,
    scaling,
    seasons,
)
from touchline.plans import careers, transfer_features
from touchline.plans.model_tables import PREDICTION, prepare_model_table
from touchline.runtime import create_local_df


def test_lenient_select_skips_missing_columns(spark):
    assert columns.select_columns(
        spark.range(1), ["x", "id"], strict=False
    ).columns == ["id"]


def test_filter_active_requires_positive_measure_sum(spark):
    df = create_local_df(
        spark, [(None, 1.0), (0.0, None), (-2.0, 1.0)], "a double, b double"
    )
    assert rows(columns.filter_active(df, ["a", "b"])) == [(0.0, 1.0)]


def test_season_bounds_are_inclusive(spark):
    dates = ["2022-01-31", "2022-02-01", "2024-01-31", "2024-02-01", "2023-13-01", None]
    filtered_df = seasons.parse_and_filter_by_date(
        create_local_df(spark, zip(dates), "day string"), "day", 2023, 2024
    )
    assert column(filtered_df, "season_id") == [2023, 2024]
    assert seasons.filter_seasons(filtered_df, "season_id", only=[2024]).count() == 1


def test_outer_join_keeps_all_keys_and_existence_flag_adds_no_rows(spark):
    left_df = create_local_df(spark, [(1, "x"), (2, None)], "key int, a string")
    right_df = create_local_df(spark, [(2, -1.0), (3, 5.0)], "key int, b double")
    events_df = create_local_df(spark, zip([3, 3, 9]), "key int")
    flagged_df = joins.flag_existence(
        joins.outer_join_features([left_df, right_df], ["key"]), events_df, ["key"], "f"
    )
    assert rows(flagged_df) == [
        (1, "x", None, 0),
        (2, None, -1.0, 0),
        (3, None, 5.0, 1),
    ]


def test_all_missing_measure_has_zero_total_and_null_career_total(spark):
    df = create_local_df(
        spark, [(1, None), (1, float("nan"))], "key int, minutes double"
    )
    assert rows(aggregates.totals(df, ["key"], ["minutes"])) == [(1, 0.0)]
    assert rows(aggregates.career_totals(df, "key", ["minutes"])) == [(1, 2, None)]


def test_trailing_and_single_season_sums_exclude_future_seasons(spark):
    years = [2019, 2020, 2022, 2023, 2025, 2026]
    df = create_local_df(spark, [(year, 1) for year in years], "year int, goals int")
    sums_df = df.agg(
        *aggregates.trailing_sums(["goals"], "year", 2025, {"{}_3": 3, "{}_6": 6}),
        *aggregates.single_season_sums(["goals"], "year", [2025, 2026], 2025),
    )
    expected = {
        "goals_3": 2,
        "goals_6": 4,
        "season_2025_goals": 1,
        "season_2026_goals": 0,
    }
    assert sums_df.first().asDict() == expected


def test_label_distribution_includes_zero_count_labels(spark):
    df = create_local_df(spark, zip("abbb"), "label string")
    distribution_df = aggregates.label_distribution(df, "label", ["b", "c", "a"])
    assert rows(distribution_df) == [
        ("a", 3, 1, 25.0),
        ("b", 1, 3, 75.0),
        ("c", 2, 0, 0.0),
    ]


@pytest.mark.parametrize(
    ("found", "anchors"),
    [
        ([2024, 2026, 2025], (2026, 2025)),
        ([2020, 2024], (2024, 2020)),
        ([2020], (2020, 2019)),
    ],
)
def test_anchor_seasons_ignore_row_order(spark, found, anchors):
    transfers_df = create_local_df(spark, zip(found * 2), "season_id int")
    assert transfer_features.get_anchor_seasons(transfers_df) == anchors


def test_feature_schema_is_stable_without_injury_data(spark):
    raw_records = {
        "player_performances": [{"player_id": 1, "season_name": "24/25", "goals": 2}]
    }
    tables = {
        name: prepare_model_table(
            create_raw_table(spark, name, raw_records.get(name, [])), name, PREDICTION
        )
        for name in transfer_features.FEATURE_TABLES
    }
    (player,) = transfer_features.build_trailing_features(tables, 2025).collect()
    expected_nonzero = {"player_id": 1, "goals_3yr": 2, "goals_6yr": 2}
    assert (
        player.asDict()
        == dict.fromkeys(transfer_features.FEATURES, 0) | expected_nonzero
    )


def test_same_day_transfers_are_ordered_by_team_with_nulls_last(spark):
    transfers = [(1, "2020-07-01", team, 5) for team in (9, None, 4)] + [
        (1, "2019-07-01", 1, 1)
    ]
    schema = "player_id int, transfer_date string, from_team_id int, to_team_id int"
    ranked_df = careers.get_latest_transfers(create_local_df(spark, transfers, schema))
    pivoted_df = ranking.pivot_ranks(
        ranked_df, "player_id", "move_rank", 3, ["from_team_id"], "move"
    )
    assert rows(pivoted_df) == [(1, 4, 9, None)]


@pytest.mark.parametrize("broadcast_rows", [runtime.MAX_BROADCAST_ROWS, 1])
def test_row_numbers_span_partitions_for_skewed_and_null_keys(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", broadcast_rows)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(3000).withColumn("g", expr("nullif(least(id % 9, 3), 0)"))
    numbered_df = ranking.add_row_numbers(
        df, [desc("id")], "place", by=["g"], start=1, size="n"
    )
    expected_df = df.selectExpr(
        "*",
        "count(*) OVER (PARTITION BY g) AS n",
        "bigint(row_number() OVER (PARTITION BY g ORDER BY id DESC)) AS place",
    )
    assert_same_table(numbered_df, expected_df)


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.range(100).withColumn("label", (col("id") >= 70).cast("int"))


def test_stratified_split_has_exact_sizes_and_is_deterministic_per_seed(labelled):
    split_df = sampling.stratified_split(labelled, "label", "id")
    sizes = Counter((label, name) for _, label, name in rows(split_df))
    assert [sizes[0, name] for name in ("train", "validation", "test")] == [49, 14, 7]
    assert [sizes[1, name] for name in ("train", "validation", "test")] == [21, 6, 3]
    assert rows(
        sampling.stratified_split(labelled.repartition(7), "label", "id")
    ) == rows(split_df)
    assert rows(sampling.stratified_split(labelled, "label", "id", seed=1)) != rows(
        split_df
    )


def test_stratified_split_is_independent_of_hash_bucket_size(labelled, monkeypatch):
    expected = rows(sampling.stratified_split(labelled, "label", "id"))
    monkeypatch.setattr(sampling, "FIRST_BITS", 2)
    assert rows(sampling.stratified_split(labelled, "label", "id")) == expected


def test_downsampling_keeps_all_rows_of_undersized_split(labelled):
    split_df = sampling.stratified_split(labelled, "label", "id")
    sample_df = sampling.downsample_splits(
        split_df, {"train": 5, "test": 50}, "id"
    ).select("split", "draw_no")
    assert rows(sample_df) == [
        *(("test", i) for i in range(10)),
        *(("train", i) for i in range(5)),
    ]


def test_sample_by_key_has_exact_size_and_is_unbiased(spark):
    sample_pdf = sampling.sample_by_key(spark.range(100_000), 1000, "id").toPandas()
    assert sorted(sample_pdf.draw_no) == list(range(1000)) and sample_pdf.id.is_unique
    assert 47_000 < sample_pdf.id.mean() < 53_000


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(90_000).selectExpr("CASE WHEN id >= 30000 THEN id DIV 2 END AS x")
    sample_df = sampling.sample_rows(df, 3000)
    value_counts = Counter(column(sample_df, "x"))
    assert sorted(column(sample_df, "draw_no")) == list(range(3000))
    assert 900 < value_counts.pop(None) < 1100
    assert (
        max(value_counts.values()) == 2 and 10 < Counter(value_counts.values())[2] < 60
    )
    assert rows(sampling.sample_rows(df.repartition(5), 3000)) == rows(sample_df)


def test_sampling_sort_size_is_bounded_regardless_of_table_size(spark, monkeypatch):
    expected = rows(sampling.sample_rows(spark.range(20_000), 50))
    monkeypatch.setattr(sampling, "FIRST_BITS", 4)
    monkeypatch.setattr(sampling, "MAX_CELLS", 800)
    original_in_cells = sampling._in_cells
    candidate_dfs = []

    def spy_in_cells(*args):
        candidate_dfs.append(original_in_cells(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(sampling, "_in_cells", spy_in_cells)
    for n_rows in (2_000_000, 20_000):
        sample = rows(sampling.sample_rows(spark.range(n_rows), 50))
        assert (
            len(sample) == 50
            and candidate_dfs[-1].count() <= (sampling.SORTED_PER_DRAW + 1) * 50
        )
    assert sample == expected


def test_running_totals_span_range_partitions_of_large_group(spark):
    df = spark.range(3000).selectExpr(
        "id", "nullif(id % 10 = 0, true) AS g", "id % 7 AS x"
    )
    totals_pdf = ranking.add_running_totals(
        df, ["id"], "x", "before", by=["g"]
    ).toPandas()
    totals_pdf = totals_pdf.sort_values("id")
    assert (
        totals_pdf.before
        == totals_pdf.groupby("g", dropna=False).x.cumsum() - totals_pdf.x
    ).all()


def test_sample_larger_than_table_returns_all_rows(spark):
    df = create_local_df(spark, zip([1, 1, None, 2]), "x int")
    assert_same_table(sampling.sample_rows(df, 10).drop("draw_no"), df)
    assert sampling.sample_rows(df.limit(0), 10).isEmpty()


def test_scalers_map_constant_column_to_zero(spark):
    df = create_local_df(
        spark, [(1.0, 0.1), (3.0, 0.1)] * 3, "a double, b double"
    ).repartition(4)
    assert set(rows(scaling.standardize(df, ["a", "b"]))) == {(-1.0, 0.0), (1.0, 0.0)}
    assert set(rows(scaling.minmax_scale(df, ["a", "b"]))) == {(0.0, 0.0), (1.0, 0.0)}
    unseen_df = create_local_df(spark, [(5.0, 9.0)], "a double, b double")
    assert rows(scaling.standardize(unseen_df, ["a", "b"], fit_on=df)) == [(3.0, 0.0)]
