"""Tests for the quality rules and the quality classifier."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_dicts,
    words,
)
from touchline.llm import reports
from touchline.llm.batches import Texts
from touchline.llm.quality_classifier import (
    document_statistics,
    fit_quality_model,
    score_quality,
)
from touchline.llm.quality_rules import STOP_WORDS, QualityRule, apply_quality_rules
from touchline.runtime import create_local_df
from touchline.sources.catalog import load_table

LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_text_counts(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": len("".join(tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_capitals": len(re.findall("[A-Z]", text or "")),
        "n_stop_words": sum(word.lower() in STOP_WORDS for word in tokens),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(corpus.find_repeated_positions([tokens], 5)[0]),
    }


def retention_rate(report: list[dict], root: str, column: str, quality: int) -> float:
    labels = corpus.read_table(root, "labels")
    labelled_ids = {row["doc_id"] for row in labels if row["quality"] == quality}
    return np.mean([row[column] for row in report if row["doc_id"] in labelled_ids])


def test_text_counts_match_reference(spark, tiny):
    rows = [
        (row["doc_id"], row["text"]) for row in corpus.read_table(tiny, "documents")
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (0, "a\n \n \na\na \na\r\n<#>"),
        (0, "a a a a a"),
        (0, "a a a a a a b"),
    ]
    actual = collect_dicts(apply_quality_rules(documents(spark, rows)))
    assert len(actual) == len(rows)
    for row in actual:
        expected = reference_text_counts(row["text"])
        assert {name: row[name] for name in expected} == expected


def test_each_rule_flags_violations_and_accepts_boundary_values(spark):
    valid_text = " ".join(f"the {word}" for word in words(generate_text(1, 30)))
    cases = {
        valid_text: [],
        generate_text(2, 10): [],
        generate_text(2, 9): ["too_few_words"],
        None: ["too_few_words"],
        f"a b c d e {generate_text(3, 40)} a b c d e": [],
        f"a b c d e {generate_text(3, 39)} a b c d e": ["repeated_phrases"],
        valid_text.replace("the ", "the " + "x" * 30): ["word_length"],
        valid_text.replace("the ", "the #"): ["symbols"],
        valid_text.upper(): ["capitals"],
        generate_text(4, 60): ["stop_words"],
        valid_text + "\nx" * 3: [],
        valid_text + "\nx" * 4: ["repeated_lines"],
        valid_text.replace("the ", "the\n"): ["short_lines"],
    }
    actual = collect_dicts(apply_quality_rules(documents(spark, enumerate(cases))))
    assert {row["text"]: row["failed_rules"] for row in actual} == cases
    assert all(row["kept"] == (not row["failed_rules"]) for row in actual)


def test_supports_custom_rules_and_stop_words(spark):
    docs_df = documents(spark, [(1, "og hus"), (2, "the house")])
    rules = [QualityRule("danish", "n_stop_words", "n_words", low=0.5)]
    result_df = apply_quality_rules(docs_df, rules, stop_words={"og"})
    assert dict(result_df.select("doc_id", "kept").collect()) == {1: True, 2: False}
    assert apply_quality_rules(docs_df, []).where("kept").count() == 2


def test_rule_report_avoids_shuffles_and_udfs_and_agrees_with_labels(
    spark, small, capsys
):
    report_df = reports.quality_rule_report(spark, small)
    assert not re.search(
        "Exchange|Python|Arrow|Pandas", corpus.physical_plan(report_df, capsys)
    )
    actual = collect_dicts(report_df)
    for row in actual:
        should_fail = (
            row["n_words"] < 10 or 100 * row["n_repeat_words"] > 20 * row["n_words"]
        )
        assert row["base_failed"] == should_fail and not (should_fail and row["kept"])
    assert (
        retention_rate(
            [row for row in actual if not row["base_failed"]], small, "kept", 1
        )
        > 0.97
    )
    assert retention_rate(actual, small, "kept", 0) < 0.25


def test_scores_match_gaussian_posterior(spark, small):
    docs_df, labels_df = (
        load_table(spark, small, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs_df, labels_df, pooling=0.3, shrinkage=0.2)
    actual = collect_dicts(score_quality(docs_df, model).join(labels_df, "doc_id"))
    x = document_statistics(
        Texts.of(pa.array([row["text"].encode() for row in actual]))
    )
    y = np.array([row["quality"] for row in actual])
    total_covariance = np.cov(x.T, bias=True)

    def log_density(class_features):
        pooled = 0.7 * np.cov(class_features.T, bias=True) + 0.3 * total_covariance
        covariance = 0.8 * pooled + np.diag(0.2 * np.diag(total_covariance) + 1e-6)
        centered = x - class_features.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        return (
            np.log(len(class_features) + 1)
            - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )

    expected = 1 / (1 + np.exp(log_density(x[y == 0]) - log_density(x[y == 1])))
    assert [row["score"] for row in actual] == pytest.approx(expected, abs=1e-8)


def test_classifier_is_accurate_on_held_out_documents(spark, medium):
    actual = collect_dicts(reports.quality_score_report(spark, medium))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in actual
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in actual)
    held_out = [row for row in actual if row["held_out"]]
    assert retention_rate(held_out, medium, "predicted", 1) > 0.97
    assert retention_rate(held_out, medium, "predicted", 0) < 0.25


def test_held_out_labels_do_not_leak_into_scores(spark, tiny, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    flipped_label = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    docs_df, labels_df = (
        load_table(spark, tiny, name) for name in ("documents", "labels")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        dict(
            reports.quality_score_report(spark, root)
            .select("doc_id", "score")
            .collect()
        )
        for root in (tiny, str(tmp_path))
    )
    assert after == pytest.approx(before)


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0.5),
        ([(4, 1), (4, 1), (5, 1), (1, None), (None, 0), (2, 7)], 0.75),
        ([(4, 0)], 1 / 3),
    ],
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    scored_df = score_quality(
        docs_df,
        fit_quality_model(docs_df, create_local_df(spark, labels, LABELS_SCHEMA)),
    )
    assert [row["score"] for row in collect_dicts(scored_df)] == pytest.approx(
        [score] * len(EDGE_CASE_ROWS)
    )


def test_classifier_fits_and_scores_edge_case_rows(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    model = fit_quality_model(
        docs_df,
        create_local_df(spark, [(1, 0), (-8, 0), (6, 1), (7, 1)], LABELS_SCHEMA),
    )
    scores = {
        row["doc_id"]: row["score"]
        for row in collect_dicts(score_quality(docs_df, model))
    }
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[1] == scores[2] < 0.5 < scores[7]
