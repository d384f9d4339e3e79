"""Tests for removing word windows (n-grams) that already occur in an earlier document."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_dicts,
    windows,
    words,
)
from touchline.llm import substring_dedup
from touchline.llm.substring_dedup import remove_repeated_windows


def assert_matches_brute_force(spark, rows, window=13, **options):
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for ngram in windows(words(text), window):
            first_doc_ids.setdefault(ngram, doc_id)
    actual = collect_dicts(
        remove_repeated_windows(documents(spark, rows), window=window, **options)
    )
    assert len(actual) == len(rows)
    for row in actual:
        tokens = words(row["text"])
        ngrams = [] if row["doc_id"] is None else windows(tokens, window)
        duplicate_starts = [
            pos
            for pos, ngram in enumerate(ngrams)
            if first_doc_ids[ngram] < row["doc_id"]
        ]
        removed_positions = corpus.get_window_positions(duplicate_starts, window)
        assert (row["n_words"], row["n_removed"]) == (
            len(tokens),
            len(removed_positions),
        )
        assert row["removed_spans"] == corpus.spans(removed_positions)
        assert words(row["kept_text"]) == [
            word for pos, word in enumerate(tokens) if pos not in removed_positions
        ]
    return actual


def test_handles_edge_case_rows(spark):
    actual = assert_matches_brute_force(spark, EDGE_CASE_ROWS)
    assert {row["doc_id"]: row["n_removed"] for row in actual if row["n_removed"]} == {
        2**62: 30
    }


@pytest.mark.parametrize("window", [1, 4])
def test_small_vocabulary_matches_brute_force_across_many_buckets_and_chunks(
    spark, monkeypatch, window
):
    monkeypatch.setattr("touchline.llm.batches.CHUNK_BYTES", 200)
    rng = random.Random(0)
    vocabulary = ["a", "A", "b\n", "é", "longer-than-eight-1", "longer-than-eight-2"]
    rows = [
        (rng.randrange(90), " ".join(rng.choices(vocabulary, k=n % 30)))
        for n in range(120)
    ]
    assert_matches_brute_force(spark, rows, window, bucket_bytes=200)


def test_removes_only_full_window_matches_and_preserves_whitespace(spark):
    rows = [
        (1, generate_text(1, 13)),
        (2, f"z\n\n{generate_text(1, 12)} b"),
        (3, f"a\n\n{generate_text(1, 13)}  b\tc"),
    ]
    kept_texts = {
        row["doc_id"]: row["kept_text"]
        for row in assert_matches_brute_force(spark, rows)
    }
    assert kept_texts == {1: rows[0][1], 2: rows[1][1], 3: "a\n\nb\tc"}


def test_hot_window_is_deduplicated_per_task_before_shuffle():
    batch = pa.record_batch(
        {"id": np.arange(5000), "text": [generate_text(1, 13).encode()] * 5000}
    )
    emitted = pa.Table.from_batches(
        substring_dedup._partition_windows(iter([batch]), 13, 50, 10_000)
    )
    first_occurrences, duplicates = (
        emitted.filter(pc.field("repeated") == flag) for flag in (False, True)
    )
    assert first_occurrences["ids"].to_pylist() == [[0]]
    assert max(map(len, duplicates["ids"])) < 150


def test_bucket_merges_batches_incrementally():
    batches = [
        substring_dedup._pack_by_bucket(
            np.zeros(len(ids)), np.array(ids), np.array(hashes), repeated=False
        )
        for ids, hashes in [([5, 6], [70, 80]), ([2, 9], [70, 80]), ([1], [70])]
    ]
    (duplicates,) = substring_dedup._group_by_document(
        substring_dedup._find_bucket_duplicates(iter(batches), 1)
    )
    assert duplicates.to_pydict() == {"id": [2, 5, 9], "hashes": [[70], [70], [80]]}


def test_bucket_size_scales_with_corpus_size_within_bounds():
    sizes = [
        substring_dedup._target_bucket_bytes(n_bytes)
        for n_bytes in (1, 2**30, 2**43, 2**60)
    ]
    assert sizes == [2**22, 2**22, 2**24, 2**26]
