"""Tests for benchmark decontamination."""

import math
import random

import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    normalize_words,
    generate_text,
    collect_dicts,
    windows,
)
from touchline.llm import decontamination
from touchline.llm.decontamination import find_benchmark_overlap
from touchline.runtime import create_local_df


def find_match_positions(
    ngram: tuple, doc_words: list[str], containment: float
) -> list[int]:
    size = min(3, len(ngram))
    shingles = windows(ngram, size)
    doc_shingles = windows(doc_words, size)
    min_matches = math.ceil(containment * len(shingles))
    if set(shingles).isdisjoint(doc_shingles):
        return []
    return [
        i
        for i in range(len(doc_words) - len(ngram) + 1)
        if sum(a == b for a, b in zip(shingles, doc_shingles[i : i + len(shingles)]))
        >= min_matches
    ]


def assert_matches_brute_force(spark, rows, items, window=10, containment=1.0):
    benchmark = create_local_df(spark, items, "item_id bigint, text string")
    overlap_df = find_benchmark_overlap(
        documents(spark, rows), benchmark, window=window, containment=containment
    )
    actual = collect_dicts(overlap_df)
    assert len(actual) == len(rows)
    for row in actual:
        doc_words = normalize_words(row["text"])
        hit_positions = set()
        item_ids = set()
        for item_id, item in (
            (item_id, normalize_words(item)) for item_id, item in items
        ):
            for ngram in windows(item, min(window, len(item))) if item else ():
                if starts := find_match_positions(ngram, doc_words, containment):
                    hit_positions |= corpus.get_window_positions(starts, len(ngram))
                    item_ids.add(item_id)
        assert (row["n_words"], row["n_hit"]) == (len(doc_words), len(hit_positions))
        assert row["contaminated"] == bool(hit_positions)
        assert row["hit_spans"] == corpus.spans(hit_positions)
        assert row["item_ids"] == sorted(map(str, item_ids - {None}))
    return {row["doc_id"]: row for row in actual}


def test_edge_case_rows_in_documents_and_benchmark(spark):
    items = [
        (10, generate_text(2, 12)),
        (9, generate_text(2, 11)),
        (9, generate_text(2, 11)),
        (None, generate_text(3, 10)),
    ]
    items += [(1, None), (2, "?!"), (3, "ONE"), (4, "a z"), (5, "echo echo echo echo")]
    actual = assert_matches_brute_force(spark, EDGE_CASE_ROWS, items)
    assert actual[2**62]["item_ids"] == ["10", "9"]
    assert (actual[7]["n_hit"], actual[7]["item_ids"]) == (10, [])


def test_ten_word_match_ignores_ascii_case_and_punctuation(spark):
    item = "alpha beta gamma delta épsilon zeta eta theta iota kappa lambda"
    rows = [
        (1, "Alpha, BETA gamma-delta épsilon\nzeta (eta) theta iota kappa!"),
        (2, "alpha beta gamma delta épsilon zeta eta theta iota"),
        (3, item.replace("é", "É")),
        (4, "gamma delta épsilon zeta eta theta iota kappa lambda alpha beta"),
    ]
    actual = assert_matches_brute_force(spark, rows, [(1, item)])
    assert [actual[doc_id]["n_hit"] for doc_id, _ in rows] == [10, 0, 0, 0]


def test_lower_containment_matches_despite_one_changed_word(spark):
    rows = [(i, f"x {replace_words(generate_text(1, 10), [i])} y") for i in range(10)]
    actual = assert_matches_brute_force(
        spark, rows, [(1, generate_text(1, 10))], containment=0.6
    )
    assert all(row["n_hit"] == 10 for row in actual.values())


@pytest.mark.parametrize("containment", [1.0, 0.5])
def test_benchmark_exceeding_bitmap_and_broadcast_limits(
    spark, monkeypatch, containment
):
    monkeypatch.setattr(decontamination, "MAX_BITMAP_BITS", 64)
    monkeypatch.setattr("touchline.runtime.MAX_BROADCAST_ROWS", 3)
    monkeypatch.setattr("touchline.operators.joins.MIN_HOT_ROWS", 12)
    rng = random.Random(3)
    rows = [(n, " ".join(rng.choices("abcde", k=n))) for n in range(50)]
    items = [(n, " ".join(rng.choices("abcde", k=n))) for n in range(2, 12)]
    assert_matches_brute_force(spark, rows, items, 5, containment)


def test_empty_benchmark_flags_no_documents(spark):
    assert not assert_matches_brute_force(spark, [(1, "some words")], [])[1][
        "contaminated"
    ]
