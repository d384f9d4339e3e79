"""Tests for the corpus pipeline stages, individually and end to end."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, collect_dicts
from touchline.runtime import create_local_df, map_concurrently
from touchline.sources.catalog import load_table


def test_stages_remove_injected_defects_and_keep_clean_text(
    spark, tiny, medium, tmp_path
):
    labels = {
        row["doc_id"]: row["quality"] for row in corpus.read_table(medium, "labels")
    }
    unseen_texts = {
        row["text"]
        for row in corpus.read_table(medium, "documents")[5000:5200]
        if labels.get(row["doc_id"]) == 1 and len(row["text"]) > 2000
    }
    clean, duplicated, first, second, contaminated, shared = sorted(unseen_texts)[:6]
    benchmark_text = max(
        (row["text"] for row in corpus.read_table(tiny, "benchmark")), key=len
    )
    injected = {
        9001: clean,
        9002: "BUY!!! NOW!!! ### $$$ " * 60,
        9003: duplicated,
        9004: duplicated,
        9005: duplicated.replace(" ", " changed ", 2),
        9006: f"{first}\n{shared[:600]}",
        9007: f"{shared[:600]}\n{second}",
        9008: f"{contaminated}\n{' '.join(benchmark_text.split()[:12])}",
    }
    injected_df = create_local_df(
        spark,
        [(n, t, "en", "new", len(t)) for n, t in injected.items()],
        DOCUMENTS_SCHEMA,
    )
    root = tmp_path / "in"
    for name in ("documents", "labels", "benchmark"):
        table = load_table(spark, tiny, name)
        input_df = table.union(injected_df) if name == "documents" else table
        input_df.write.parquet(f"{root}/{name}.parquet")

    mixture = collect_dicts(
        corpus_pipeline.run(spark, str(root), output=f"{tmp_path}/out")
    )
    stage_outputs = [
        pq.read_table(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    rows_by_stage = [
        {row["doc_id"]: row for row in table.to_pylist()} for table in stage_outputs
    ]
    assert all(table.column_names == injected_df.columns for table in stage_outputs)
    dropped_ids = [set(injected) - set(rows) for rows in rows_by_stage]
    assert dropped_ids == [{9002}, *[{9002, 9004, 9005}] * 2, {9002, 9004, 9005, 9008}]
    texts = [rows_by_stage[-1][doc_id]["text"] for doc_id in (9001, 9003, 9006, 9007)]
    assert texts == [clean, duplicated, f"{first}\n", f"\n{second}"]
    assert all(row["n_chars"] == len(row["text"]) for row in rows_by_stage[-1].values())
    assert Counter(row["doc_id"] for row in mixture) == {
        row["doc_id"]: row["copies"] for row in mixture
    }
    available_words = sum(
        len(corpus.words(row["text"])) for row in rows_by_stage[-1].values()
    )
    assert sum(row["size"] for row in mixture) == pytest.approx(
        1.5 * available_words, rel=0.03
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, tiny, name, stage
):
    edge_case_df = create_local_df(
        spark, [(*row, None, None, None) for row in EDGE_CASE_ROWS], DOCUMENTS_SCHEMA
    )
    colliding_cols = (
        "score predicted kept_text n_removed contaminated _rest _key a.b".split()
    )
    docs_df = edge_case_df.union(
        load_table(spark, tiny, "documents").filter("doc_id > 9")
    ).withColumns({col_name: lit("mine") for col_name in colliding_cols})
    result, empty_result = map_concurrently(
        spark, lambda df: stage(spark, df, tiny).toArrow(), [docs_df, docs_df.limit(0)]
    )
    assert (
        len(empty_result) == 0 < len(result)
        and empty_result.column_names == result.column_names
    )
    assert all(
        set(result[col_name].to_pylist()) == {"mine"} for col_name in colliding_cols
    )
    if name != "source_mixing":
        assert result.column_names == docs_df.columns
    n_duplicate_id_rows = result["doc_id"].to_pylist().count(7)
    expected = {
        "minhash_near_dedup": 1,
        "suffix_array_dedup": 0,
        "benchmark_decontamination": 2,
    }
    assert (
        n_duplicate_id_rows == expected[name]
        if name in expected
        else n_duplicate_id_rows % 2 == 0
    )


def test_classifier_keeps_all_documents_without_labels(spark, tiny, caplog):
    docs_df = create_local_df(
        spark, [(-1, "### $$$", None, None, None)], DOCUMENTS_SCHEMA
    )
    assert corpus_pipeline.keep_good_documents(spark, docs_df, tiny).count() == 1
    assert "keeping all" in caplog.text
