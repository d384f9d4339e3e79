"""Tests for near-duplicate detection and grouping."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    collect_dicts,
)
from touchline.llm import near_dedup, reports
from touchline.llm.components import merge_components
from touchline.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from touchline.llm.order_minhash import (
    banded_edit_distance,
    distance_from,
    bounded_edit_distance,
    sketch_sequences,
)
from touchline.llm.tokens import mix, hash_with_tags
from touchline.runtime import create_local_df
from touchline.sources.scratch import scratch_tables

PERMUTATIONS = np.random.default_rng(0).integers(
    2**64, size=4000, dtype=np.uint64
) | np.uint64(1)


def sketch(kmers: np.ndarray, permutations: np.ndarray, n_minima: int) -> np.ndarray:
    return sketch_sequences(kmers, np.array([len(kmers)]), permutations, n_minima)[0]


def edit_distance(left: list[int], right: list[int]) -> int:
    offsets = np.arange(len(right) + 1)
    right_array = np.array(right)
    row = offsets
    for item in left:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (right_array != item))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def brute_force_groups(rows: list[tuple]) -> dict[int, int]:
    shingles = {}
    for doc_id, text in rows:
        tokens = corpus.normalize_words(text)
        shingles[doc_id] = [
            hash(ngram) for ngram in corpus.windows(tokens, min(5, len(tokens)))
        ]
    shingle_sets = {doc_id: set(hashes) for doc_id, hashes in shingles.items()}
    group_ids = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if group_ids[a] != group_ids[b] and not shingle_sets[a].isdisjoint(
            shingle_sets[b]
        ):
            shorter, longer = sorted((a, b), key=lambda doc_id: len(shingles[doc_id]))
            max_edits = len(shingles[longer]) // 5
            if (
                sum(
                    shingle not in shingle_sets[shorter] for shingle in shingles[longer]
                )
                > max_edits
            ):
                continue
            if edit_distance(shingles[a], shingles[b]) <= max_edits:
                low, high = sorted((group_ids[a], group_ids[b]))
                group_ids = {
                    doc_id: low if group_id == high else group_id
                    for doc_id, group_id in group_ids.items()
                }
    return group_ids


def compute_group_ids(spark, rows) -> dict[int, int]:
    grouped_df = group_near_duplicates(documents(spark, rows))
    return dict(grouped_df.select("doc_id", "group_id").collect())


@settings(max_examples=400)
@given(*[st.lists(st.integers(0, 3), min_size=1, max_size=25)] * 2)
def test_banded_and_bounded_edit_distances_match_reference(left, right):
    distance = edit_distance(left, right)
    for limit in range(max(len(left), len(right)) + 2):
        assert banded_edit_distance(left, right, limit) == min(distance, limit + 1)
        assert bounded_edit_distance(left, right, limit) == min(distance, limit + 1)


@given(*[st.lists(st.integers(0, 3), min_size=1, max_size=25)] * 3)
def test_leader_distance_satisfies_triangle_inequality(leader, left, right):
    difference = distance_from(leader, left, 0.8) - distance_from(leader, right, 0.8)
    assert abs(difference) <= edit_distance(left, right)


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(1, 6), min_size=1, max_size=12), max_size=5))
def test_batched_sketches_match_per_text_reference(texts):
    def hash_items(items: list[int]) -> np.ndarray:
        return mix(np.array(items, np.uint64))

    def reference_sketch(text: list[int], key: np.ndarray) -> int:
        prior_counts = np.array(
            [text[:pos].count(item) for pos, item in enumerate(text)]
        )
        for pos in sorted(
            np.argsort(key * hash_with_tags(hash_items(text), prior_counts))[:3]
        ):
            key = mix(key + hash_items(text)[pos])
        return key.item()

    lengths = np.array([len(text) for text in texts], np.int64)
    actual = sketch_sequences(hash_items(sum(texts, [])), lengths, PERMUTATIONS[:5], 3)
    expected = [
        [reference_sketch(text, key) for key in PERMUTATIONS[:5, None]]
        for text in texts
    ]
    assert actual.tolist() == expected


def test_sketches_are_sensitive_to_content_order_and_repetition():
    hashes = np.random.default_rng(1).integers(2**64, size=1200, dtype=np.uint64)
    kmers = hashes[:1000]

    def collision_rate(other):
        return np.mean(sketch(kmers, PERMUTATIONS, 3) == sketch(other, PERMUTATIONS, 3))

    assert collision_rate(hashes[200:]) == pytest.approx((2 / 3) ** 3, abs=0.03)
    assert collision_rate(np.roll(kmers, 500)) == pytest.approx(1 / 4, abs=0.03)
    assert collision_rate(np.tile(kmers, 2)) == pytest.approx(1 / 8, abs=0.03)
    assert collision_rate(kmers[::-1]) == 0


def test_connected_components_of_chain_and_skewed_star_graphs(spark, monkeypatch):
    monkeypatch.setattr("touchline.operators.joins.MIN_HOT_ROWS", 50)
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 200) if leaf != 150),
    ]
    labels_df = spark.range(201).selectExpr("id AS node", "id AS component")
    with scratch_tables(spark) as scratch:
        edges_df = create_local_df(spark, edges, "left bigint, right bigint")
        merged_df = merge_components(labels_df, edges_df, scratch)
        members = defaultdict(set)
        for node, component in merged_df.collect():
            members[component].add(node)
    non_singletons = sorted(
        (nodes for nodes in members.values() if len(nodes) > 1), key=len
    )
    assert non_singletons == [set(range(40)), set(range(100, 200))]


def test_groups_match_brute_force(spark):
    rng = random.Random(4)
    base = generate_text(1, 104)
    rows = [(1, base), (2, replace_words(base, [10, 30, 50, 70]))]
    rows += [(3, replace_words(base, [0, 20, 40, 60, 80], "y"))]
    rows += [
        (4, f"{generate_text(2, 60)} {generate_text(3, 60)}"),
        (5, f"{generate_text(3, 60)} {generate_text(2, 60)}"),
    ]
    rows += [(6, "Too few, words"), (7, "too FEW words!"), (8, "too few birds")]
    rows += [
        (10 + n, replace_words(generate_text(4, 120), range(0, 18 * n, 6)))
        for n in range(6)
    ]
    rows += [
        (
            100 + n,
            replace_words(
                generate_text(5, 90),
                rng.sample(range(90), rng.randint(2, 4)),
                f"v{n % 9}",
            ),
        )
        for n in range(60)
    ]
    actual = compute_group_ids(spark, rows)
    assert actual == brute_force_groups(rows)
    assert [actual[doc_id] for doc_id in (2, 3, 5, 7, 8, 15)] == [1, 3, 5, 6, 8, 10]


@pytest.fixture
def tried(monkeypatch) -> list[int]:
    """Record the number of candidate pairs compared in each call to ``_links``."""
    original_links = near_dedup._links
    pair_counts = []

    def links_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_links(pairs, *args)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    return pair_counts


def test_near_misses_are_not_compared_with_every_member_of_large_group(spark, tried):
    base = generate_text(1, 154)
    rng = random.Random(8)
    rows = [(n, replace_words(base, [n % 154], str(n))) for n in range(600)]
    for pair in range(100):
        shared_edits, *unique_edits = np.split(
            np.array(rng.sample(range(4, 150, 5), 12)), [2, 7]
        )
        for n, positions in enumerate(unique_edits, start=1000 + 2 * pair):
            rows.append(
                (
                    n,
                    replace_words(
                        replace_words(base, shared_edits, f"p{pair}"), positions, str(n)
                    ),
                )
            )
    assert compute_group_ids(spark, rows) == {n: n if n >= 1000 else 0 for n, _ in rows}
    assert sum(tried) < 10 * len(rows)


def test_large_groups_and_shared_passages_need_few_comparisons(
    spark, monkeypatch, tried
):
    monkeypatch.setattr("touchline.operators.joins.MIN_HOT_ROWS", 500)
    rows = [(n, generate_text(1, 80)) for n in range(1000)]
    rows += [
        (n, replace_words(generate_text(2, 80), [n % 80], str(n)))
        for n in range(1000, 2000)
    ]
    rows += [
        (n, f"{generate_text(3, 50)} {generate_text(n, 30)}") for n in range(2000, 3000)
    ]
    assert compute_group_ids(spark, rows) == {
        n: n if n >= 2000 else n // 1000 * 1000 for n, _ in rows
    }
    assert sum(tried) < 20 * 1000


def make_reordered_duplicates(group_size: int) -> list[tuple[int, str]]:
    """Build two groups of near duplicates that contain the same two passages in opposite order."""
    first = generate_text(1, 60)
    second = generate_text(2, 60)
    bases = f"{first} {second}", f"{second} {first}"
    return [
        (n, replace_words(bases[n % 2], [n // 2 % 120], str(n)))
        for n in range(2 * group_size)
    ]


def test_large_groups_sharing_shingles_avoid_all_pairs_comparison(spark, tried):
    rows = make_reordered_duplicates(500)
    assert compute_group_ids(spark, rows) == {n: n % 2 for n, _ in rows}
    assert sum(tried) < 30 * len(rows)


def test_leader_distance_buckets_split_only_where_no_match_is_possible(spark):
    def make_variant(n_changed: int, length: int = 100) -> list[int]:
        return [-1 - n if n < n_changed else n for n in range(length)]

    # Each variant shares a bucket with only the leader. The first and third just meet the threshold.
    variants = [
        make_variant(20),
        make_variant(21),
        make_variant(0, 125),
        make_variant(0, 126),
        make_variant(100),
    ]
    texts = enumerate([make_variant(0), *variants])
    sequences_df = create_local_df(spark, texts, "node bigint, shingles array<bigint>")
    rows = [(bucket, node, 0) for bucket in range(1, 6) for node in (0, bucket)]
    members_df = create_local_df(
        spark, rows, "bucket bigint, node bigint, leader bigint"
    )
    with scratch_tables(spark) as scratch:
        assignments = near_dedup._bucket_by_leader_distance(
            members_df, sequences_df, SimilarityConfig(), scratch
        ).collect()
    leader_buckets = {bucket for bucket, node in assignments if node == 0}
    assert len(assignments) == len(rows)
    assert {node for bucket, node in assignments if bucket in leader_buckets} == {
        0,
        1,
        3,
    }


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (9, replace_words(EDGE_CASE_ROWS[-1][1], range(0, 40_000, 50))),
    ]
    actual = collect_dicts(group_near_duplicates(documents(spark, rows)))
    groups = defaultdict(list)
    for row in actual:
        groups[row["group_id"], row["group_size"]].append(
            (row["doc_id"], row["is_representative"])
        )
    assert len(actual) == len(rows)
    assert {
        key: sorted(members, key=str) for key, members in groups.items() if key[1] > 1
    } == {
        (1, 3): [(1, True), (2, False), (None, False)],
        (6, 2): [(6, True), (None, False)],
        (7, 2): [(7, True), (7, True)],
        (9, 2): [(2**62, False), (9, True)],
    }


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(1, 60)
    rows = [
        (2, text, "b"),
        (2, text, "a"),
        (3, replace_words(text, [9]), "c"),
        (None, "alone", None),
    ]
    docs_df = create_local_df(spark, rows, "doc_id bigint, text string, _key string")
    assert set(drop_near_duplicates(docs_df).collect()) == {rows[1], rows[3]}


def test_config_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)


def test_report_matches_brute_force_on_sample_data(spark, small):
    rows = [
        (row["doc_id"], row["text"]) for row in corpus.read_table(small, "documents")
    ]
    report = collect_dicts(reports.near_duplicate_report(spark, small))
    assert {row["doc_id"]: row["class_id"] for row in report} == brute_force_groups(
        rows
    )
    assert all(row["kept"] == (row["doc_id"] == row["class_id"]) for row in report)
