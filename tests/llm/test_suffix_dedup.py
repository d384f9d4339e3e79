"""Tests for suffix-array deduplication of repeated byte sequences."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, collect_dicts
from touchline.llm import reports, suffix_dedup
from touchline.llm.suffix_dedup import remove_repeated_bytes
from touchline.llm.suffix_sort import sort_suffixes


def without(data: bytes, removed_positions: set[int]) -> bytes:
    return bytes(byte for pos, byte in enumerate(data) if pos not in removed_positions)


def assert_matches_brute_force(spark, rows, depth=200, **options):
    actual = collect_dicts(
        remove_repeated_bytes(documents(spark, rows), depth=depth, **options)
    )
    texts = [(row["text"] or "").encode() for row in actual]
    assert len(actual) == len(rows)
    for row, data, removed_positions in zip(
        actual, texts, corpus.find_repeated_positions(texts, depth)
    ):
        assert (row["n_bytes"], row["n_removed"]) == (len(data), len(removed_positions))
        assert row["removed_spans"] == corpus.spans(removed_positions)
        assert row["kept_bytes"] == without(data, removed_positions)
        masked = bytes(
            0xFF if pos in removed_positions else byte for pos, byte in enumerate(data)
        )
        assert row["kept_text"] == masked.decode(errors="ignore")
    return actual


@given(st.lists(st.sampled_from([0, 1, 255]), max_size=80), st.integers(1, 20))
def test_radix_sort_returns_suffix_order_and_group_boundaries(values, depth):
    data = bytes(values)
    starts = range(len(values) - depth + 1)
    order, is_group_start = sort_suffixes(
        np.frombuffer(data, np.uint8), np.array(starts, np.int64), depth
    )
    assert order.tolist() == sorted(starts, key=lambda pos: data[pos : pos + depth])
    prefixes = [data[pos : pos + depth] for pos in order]
    assert is_group_start.tolist() == [
        prefix != previous for prefix, previous in zip(prefixes, [None, *prefixes])
    ]


def test_handles_edge_case_rows(spark):
    assert_matches_brute_force(spark, EDGE_CASE_ROWS)


def test_matches_must_reach_full_depth_within_document_boundaries(spark):
    letters = "".join(random.Random(1).choices("abcdefgh", k=900))
    rows = [
        (1, f"<{letters[:199]}>"),
        (2, f"[{letters[:199]}]"),
        (3, f"<{letters[200:400]}>"),
        (4, f"[{letters[200:400]}]"),
        (5, letters[400:700]),
        (6, letters[400:550]),
        (7, letters[550:700]),
        (8, "y" * 200),
        (9, "z" * 201),
    ]
    actual = assert_matches_brute_force(spark, rows)
    removed_counts = {
        row["doc_id"]: row["n_removed"] for row in actual if row["n_removed"]
    }
    assert removed_counts == {3: 200, 4: 200, 9: 201}


def test_skewed_buckets_are_split_into_bounded_sorts_without_losing_matches(
    spark, monkeypatch
):
    original_sort_group = suffix_dedup._sort_group
    group_bytes = 4000

    def bounded_sort(runs, depth):
        if sum(map(len, runs["data"].to_pylist())) > 10 * group_bytes:
            raise MemoryError("a hot bucket reached one sort")
        return original_sort_group(runs, depth)

    monkeypatch.setattr(suffix_dedup, "_sort_group", bounded_sort)
    rng = random.Random(2)

    def random_text(length):
        return "".join(rng.choices("abéè", k=length))

    rows = [
        (n, random_text(n % 9) + generate_text(1, 6) + random_text(n % 14))
        for n in range(1500)
    ]
    rows += [(2000 + n, "ab" * n + random_text(3)) for n in range(10, 200, 7)]
    rows += [(3000, generate_text(2, 12))] * 1500 + [(3001, random_text(5000))]
    assert_matches_brute_force(spark, rows, 27, group_bytes=group_bytes)


def test_rejects_depth_too_large_for_group_size(spark):
    with pytest.raises(ValueError, match="depth"):
        remove_repeated_bytes(documents(spark, []), depth=500, group_bytes=1000)


def test_report_matches_brute_force_on_sample_data(spark, tiny):
    rows = corpus.read_table(tiny, "documents")
    texts = [row["text"].encode() for row in rows]
    expected = {
        (
            row["doc_id"],
            len(data),
            len(removed_positions),
            len(corpus.spans(removed_positions)),
            corpus.sha256(without(data, removed_positions)),
        )
        for row, data, removed_positions in zip(
            rows, texts, corpus.find_repeated_positions(texts, 200)
        )
    }
    assert set(reports.repeated_bytes_report(spark, tiny).collect()) == expected
