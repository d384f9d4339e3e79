"""Tests for mixing sources to target weights."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, shiftrightunsigned

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, collect_dicts
from touchline.functions.draws import seeded_hash
from touchline.llm import mixing, reports
from touchline.llm.mixing import mix_sources, explode_copies, assign_cyclic_weights
from touchline.runtime import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def create_weights_df(spark, weights):
    return create_local_df(spark, weights, "source string, weight double")


def reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    targets, uncapped = {}, set(sizes)
    while True:
        per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = {
            source
            for source in uncapped
            if per_weight * weights[source] > 2 * sizes[source]
        }
        if not over_cap:
            return targets | {
                source: per_weight * weights[source] for source in uncapped
            }
        targets |= {source: 2 * sizes[source] for source in over_cap}
        uncapped -= over_cap


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["hot", "hot", "hot", "b", "c", None]
    return create_local_df(
        spark,
        [(n, "w " * (n % 37), sources[n % 6]) for n in range(3000)],
        DOCUMENTS_SCHEMA,
    )


@pytest.mark.parametrize("broadcast_rows", [100, 1])
def test_histogram_sampling_matches_sorting_by_hash(
    spark, docs, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 6)
    monkeypatch.setattr("touchline.runtime.MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr("touchline.operators.joins.MIN_HOT_ROWS", 1000)
    weights = create_weights_df(
        spark, [("hot", 1.0), ("b", 9.0), ("c", 2.0), (None, 1.0)]
    )
    sort_key = shiftrightunsigned(seeded_hash(42, "mix", "doc_id", "text"), 4)
    actual = collect_dicts(mix_sources(docs, weights, share=0.9).orderBy(sort_key))
    sizes = Counter()
    for row in actual:
        sizes[row["source"]] += len(corpus.words(row["text"]))
    targets = reference_targets(sizes, dict(weights.collect()), 0.9 * sizes.total())

    cumulative_sizes = Counter()
    for row in actual:
        source = row["source"]
        epochs, remainder = divmod(targets[source], sizes[source])
        copies = epochs + (cumulative_sizes[source] + row["size"] / 2 < remainder)
        cumulative_sizes[source] += row["size"]
        assert row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(targets[source])
        assert row["copies"] == (copies if row["size"] else 0)


def test_copy_counts_are_monotonic_in_budget(spark, docs):
    weights = assign_cyclic_weights(docs, [1])
    small_mix, large_mix = (
        dict(mix_sources(df, weights, share=share).select("doc_id", "copies").collect())
        for df, share in ((docs, 0.4), (docs.repartition(5), 1.1))
    )
    assert (
        all(small_mix[doc_id] <= large_mix[doc_id] for doc_id in small_mix)
        and small_mix != large_mix
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["é", None, "a", "Z", "", "a"]
    df = create_local_df(
        spark, [(1, "w", source) for source in sources], DOCUMENTS_SCHEMA
    )
    expected = {"": 5, "Z": 2, "a": 1, "é": 5, None: 2}
    assert dict(assign_cyclic_weights(df, [5, 2, 1]).collect()) == expected


def test_edge_case_rows_with_budget_exceeding_available_data(spark):
    rows = [(*row, None) for row in EDGE_CASE_ROWS] + [
        (50, "w", ""),
        (51, "w", "zero"),
        (52, "", "bare"),
    ]
    weights = create_weights_df(
        spark, [(None, 1.0), (None, 1.0), ("zero", 0.0), ("bare", 1.0), ("", None)]
    )
    mixed_df = mix_sources(
        create_local_df(spark, rows, DOCUMENTS_SCHEMA), weights, share=9, max_epochs=3
    )
    actual = collect_dicts(mixed_df)
    assert len(actual) == len(rows)
    for row in actual:
        assert row["size"] == len(corpus.words(row["text"]))
        assert row["copies"] == (3 if row["source"] is None and row["size"] else 0)
    copies = explode_copies(mixed_df).where("doc_id = 4").collect()
    assert sorted(row.copy for row in copies) == [1, 2, 3]


def test_accepts_custom_size_column(spark, docs):
    sized_df = docs.withColumn("size", lit(10))
    mixed_df = mix_sources(
        sized_df, create_weights_df(spark, [("b", 1.0)]), share=0.1, size=col("size")
    )
    assert explode_copies(mixed_df).groupBy("source").count().collect() == [("b", 300)]


def test_report_on_sample_table(spark, small):
    report = reports.source_mix_report(spark, small).toPandas()
    sources = report.groupby("source").agg(
        size=("size", "sum"),
        longest=("size", "max"),
        target=("target", "max"),
        taken=("taken", "sum"),
    )
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources.index)}
    targets = reference_targets(
        sources["size"].to_dict(), weights, 1.5 * report["size"].sum()
    )
    assert sources["target"].to_dict() == pytest.approx(targets)
    assert (
        (sources["taken"] - sources["target"]).abs() <= sources["longest"] / 2
    ).all()
    assert (report["taken"] <= 2 * report["size"]).all()
