"""Tests for language identification."""

import re
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents, collect_dicts
from touchline.llm import language_id, ngrams, reports
from touchline.llm.batches import Texts
from touchline.llm.language_id import FtrlConfig, fit_language_model, identify_languages
from touchline.runtime import create_local_df
from touchline.sources.catalog import load_table


def as_texts(strings) -> Texts:
    return Texts.of(pa.array([string.encode() for string in strings]))


@pytest.fixture(scope="module")
def model(spark, small):
    return fit_language_model(
        load_table(spark, small, "documents"), examples_per_language=60
    )


@pytest.mark.parametrize("part_chars", [4, 1000])
def test_ngram_counts_cover_full_text(monkeypatch, part_chars):
    monkeypatch.setattr(ngrams, "PART_CHARS", part_chars)
    strings = ["Abra, cadabra! 12 ÜBER über", "", "a"]
    for string, (features, counts) in zip(
        strings, ngrams.count_ngrams(as_texts(strings))
    ):
        normalized = re.sub(r"[\W\d]+", " ", f" {string.lower()} ")
        expected = Counter(
            gram for size in (1, 2, 3) for gram in corpus.windows(normalized, size)
        )
        assert len(set(features)) == len(expected) and sorted(counts) == sorted(
            expected.values()
        )


def test_ftrl_update_matches_formula_and_small_gradients_give_zero_weight():
    ftrl = FtrlConfig(alpha=1, beta=1, l1=0.1, l2=0.5)
    state = np.zeros((2, 3, 2))
    ftrl.learn(state, np.array([0, 2]), np.array([0.8, 0.1]), label=0)
    weight = (0.4 - 0.1) / (1 + 0.4 + 0.5)
    assert ftrl.weights(*state) == pytest.approx(
        np.array([[weight, -weight], [0, 0], [0, 0]])
    )


def test_document_frequencies_cover_all_rows_and_weights_are_sparse(model, small):
    texts = [row["text"] for row in corpus.read_table(small, "documents")]
    feature_ids = np.concatenate(
        [features for features, _ in ngrams.count_ngrams(as_texts(texts))]
    )
    frequencies = np.bincount(feature_ids, minlength=ngrams.N_FEATURES)
    expected = 1 + np.log((1 + len(texts)) / (1 + frequencies))
    np.testing.assert_allclose(model.idf, expected, rtol=1e-6)
    assert len(model.weights) < 0.8 * np.count_nonzero(frequencies)


def test_temperature_scaling_calibrates_underconfident_model(spark, small):
    docs = load_table(spark, small, "documents")
    is_held_out = col("doc_id") % 4 == 0
    underfit_model = fit_language_model(
        docs.filter(~is_held_out), ftrl=FtrlConfig(alpha=0.02, epochs=1)
    )

    def calibration_error(fitted_model):
        is_correct = (col("lang_pred") == col("lang")).cast("int")
        scored = identify_languages(docs.filter(is_held_out), fitted_model)
        return abs(scored.agg(avg(is_correct - col("score"))).first()[0])

    assert (
        calibration_error(underfit_model) < 0.03
        and calibration_error(replace(underfit_model, temperature=1.0)) > 0.1
    )


def test_examples_are_not_reshuffled_each_epoch(spark, tiny, monkeypatch, capsys):
    docs = load_table(spark, tiny, "documents")
    to_arrow, plans = type(docs).toArrow, []

    def to_arrow_spy(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return to_arrow(df)

    monkeypatch.setattr(type(docs), "toArrow", to_arrow_spy)
    monkeypatch.setattr(language_id, "EXAMPLES_PER_SHARD", 50)
    fit_language_model(docs)
    epoch_plans = [
        plan.split("InMemoryTableScan")[0]
        for plan in plans
        if "InMemoryTableScan" in plan
    ]
    assert [re.findall(r"Exchange \w+\((\w+)", plan) for plan in epoch_plans] == [
        ["cell"]
    ] * 3


@pytest.mark.parametrize("examples_per_shard", [2, 20])
def test_sharded_training_matches_group_by_with_empty_or_multi_batch_shards(
    spark, tiny, monkeypatch, examples_per_shard
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    sample_rows = [
        (row["text"], row["lang"]) for row in corpus.read_table(tiny, "documents")[:30]
    ]
    edge_cases = [
        (None, "de"),
        ("", "de"),
        ("words", None),
        (sample_rows[0][0], "xx"),
        *[sample_rows[0]] * 9,
    ]
    docs = create_local_df(
        session, [*sample_rows, *edge_cases], "text string, lang string"
    )
    monkeypatch.setattr(language_id, "EXAMPLES_PER_SHARD", examples_per_shard)
    sharded_model = fit_language_model(docs)

    def map_shards_with_group_by(examples, func, schema):
        return examples.groupBy("shard").applyInArrow(func, schema)

    monkeypatch.setattr(language_id, "_map_shards", map_shards_with_group_by)
    np.testing.assert_equal(vars(sharded_model), vars(fit_language_model(docs)))


def test_accuracy_on_held_out_documents(spark, small):
    labels = {
        row["doc_id"]: row["lang"] for row in corpus.read_table(small, "documents")
    }
    actual = collect_dicts(reports.language_report(spark, small))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for row in actual
    )
    assert (
        np.mean(
            [r["lang_pred"] == labels[r["doc_id"]] for r in actual if r["held_out"]]
        )
        > 0.97
    )


def test_edge_case_rows(spark, model):
    rows = [*EDGE_CASE_ROWS, (20, "12 34 \U0001f600 ?"), (21, "語")]
    actual = collect_dicts(identify_languages(documents(spark, rows), model))
    assert len(actual) == len(rows)
    for row in actual:
        if any(character.isalpha() for character in row["text"] or ""):
            assert row["lang_pred"] in model.languages and 0.25 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([("words", None), (None, "xx"), ("123", "yy")], ("und", 0.0)),
        ([("words", "xx"), ("words", "xx"), ("more", None)], ("xx", 1.0)),
    ],
)
def test_training_with_zero_or_one_language(spark, rows, expected):
    fitted_model = fit_language_model(
        create_local_df(spark, rows, "text string, lang string")
    )
    predicted = identify_languages(documents(spark, [(1, "other")]), fitted_model)
    assert predicted.select("lang_pred", "score").collect() == [expected]


def test_ties_resolve_to_first_language(spark, model):
    zero_weight_model = replace(model, weights=np.zeros_like(model.weights))
    predicted = identify_languages(documents(spark, [(1, "word")]), zero_weight_model)
    assert predicted.select("lang_pred", "score").collect() == [("de", 0.25)]


def test_rejects_too_many_languages(spark, tiny, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 3)
    with pytest.raises(ValueError, match="more than 3"):
        fit_language_model(load_table(spark, tiny, "documents"))
