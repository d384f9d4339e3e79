"""Near-duplicate detection with Order MinHash and banded alignment.

Two texts are connected by an edge if they share a sketch and their word shingle sequences align
closely enough. Duplicate groups are the connected components of that graph, computed without
enumerating all pairs:

1. Exact duplicates are collapsed into one node.
2. A node with too many shingles unique to it among the candidates cannot have an edge and is
   pruned. This empties the large buckets caused by a common line or passage.
3. Each bucket's members are aligned with its leader (the most typical member), which connects most
   real groups in one pass.
4. A large bucket that still spans several components is split by prefix filtering on its members'
   rarest shingles. Similar texts always share one of those, while a text just below the similarity
   threshold with all others shares few.
5. Members outside their bucket's largest component are aligned with a growing sample of the others,
   until they join it or have been compared with all of them. No bucket is capped and no edge is
   lost.
6. Before that gets expensive, a bucket with many such members is partitioned into rings (ranges of
   distance from its leader) at gaps that no edge can span. This separates clusters that have the
   same words in a different order.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    isnull,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sha2,
    size,
    struct,
    xxhash64,
)

from touchline.functions.draws import DEFAULT_SEED, seeded_uniform
from touchline.functions.sql_text import quoted
from touchline.llm.batches import text_udf
from touchline.llm.components import merge_components
from touchline.llm.expressions import row_key, min_count_for_fraction, encode_utf8
from touchline.llm.frames import enrich_by_key, unused_column_name
from touchline.llm.order_minhash import distance_from, is_similar, sketch_texts
from touchline.llm.tokens import hashed_shingles
from touchline.operators.joins import skew_aware_join
from touchline.sources.scratch import (
    ScratchTableWriter,
    scratch_tables,
    checkpoint_and_release_shuffle,
)

PARTNER_GROWTH = 16
# A bucket's candidate pairs are generated in tiles of about this many members per side.
TILE = 256
# Ring splitting repeats while each pass leaves less than this fraction of the members to split.
RING_PROGRESS = 0.9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate generation settings for near-duplicate detection.

    A text is represented as its sequence of ``shingle``-word shingles, ignoring ASCII case and
    punctuation. Two texts are similar if ``1 - edit_distance / max_length >= threshold``. With the
    defaults they then share two thirds of their shingles, so the probability that they collide in
    none of the ``n_sketches`` buckets is about ``(1 - (2/3) ** 3) ** 32``, or 1e-5.
    """

    threshold: float = 0.8
    shingle: int = 5
    n_sketches: int = 32
    n_minima: int = 3
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle, self.n_sketches, self.n_minima) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and the sizes must be positive"
            )

    def sketches(self, text: str) -> Column:
        """Return the Order MinHash sketches of a text column, used as LSH bucket keys."""
        settings = {
            "n_sketches": self.n_sketches,
            "n_minima": self.n_minima,
            "seed": self.seed,
        }
        return text_udf(
            sketch_texts, "array<bigint>", shingle=self.shingle, **settings
        )(encode_utf8(text))

    def aligns(self, left: str, right: str) -> Column:
        """Return whether two arrays of hashed shingles meet the similarity threshold."""
        return self._aligner(is_similar, "boolean")(left, right)

    def distance(self, leader: str, other: str) -> Column:
        """Return the distance from a leader's array of hashed shingles to another."""
        return self._aligner(distance_from, "bigint")(leader, other)

    def _aligner(
        self, metric: Callable[..., int], return_type: str
    ) -> Callable[[str, str], Column]:
        threshold = self.threshold

        @arrow_udf(return_type)
        def align(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
            sides = (
                (row.values.to_numpy().tolist() for row in side)
                for side in (left_batch, right_batch)
            )
            return pa.array([metric(*pair, threshold) for pair in zip(*sides)])

        return align


def _find_collision_buckets(nodes: DataFrame) -> DataFrame:
    """Return the ``(bucket, node)`` rows of every bucket with more than one node."""
    members = nodes.select(explode("sketches").alias("bucket"), "node")
    collisions = members.groupBy("bucket").count().filter("count > 1")
    return skew_aware_join(members, collisions, "bucket").drop("count")


def _filter_candidate_nodes(sequences: DataFrame, threshold: float) -> DataFrame:
    """Keep the nodes that share enough shingles with other nodes to reach the threshold.

    ``oddness`` ranks them by the fraction of their shingles that no other node has.
    """
    uniqueness = struct((col("n_own") / col("length")).alias("own_share"), "tie_break")
    unique_counts = (
        sequences.select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.min("node").alias("node"),
            F.max("node").alias("last"),
            count("*").alias("n"),
        )
        .filter(col("node") == col("last"))
        .groupBy("node")
        .agg(F.sum("n").alias("n_own"))
    )
    return (
        sequences.selectExpr(
            "node", "size(shingles) AS length", "xxhash64(shingles) AS tie_break"
        )
        .join(unique_counts, "node", "left")
        .fillna(0, ["n_own"])
        .filter(
            col("length") - col("n_own")
            >= min_count_for_fraction(col("length"), threshold)
        )
        .select("node", uniqueness.alias("oddness"))
    )


def _prefix_filter_buckets(sequences: DataFrame, threshold: float) -> DataFrame:
    """Bucket each node by its rarest shingles, using one more than a similar text may lack."""
    length = size("shingles")
    shingles = sequences.select(
        "node",
        (length - min_count_for_fraction(length, threshold)).alias("may_lack"),
        explode("shingles").alias("bucket"),
    )
    frequency_window = Window.partitionBy("node").orderBy("count", "bucket")
    return (
        skew_aware_join(shingles, shingles.groupBy("bucket").count(), "bucket")
        .withColumn("n_rarer", row_number().over(frequency_window) - 1)
        .filter("n_rarer <= may_lack AND count > 1")
        .select("bucket", "node")
        .distinct()
    )


def _split_large_buckets(
    members: DataFrame,
    sequences: DataFrame,
    threshold: float,
    scratch: ScratchTableWriter,
) -> DataFrame:
    """Replace large buckets with prefix-filter buckets, in which similar members still collide."""
    is_large = col("size") > PARTNER_GROWTH
    if members.filter(is_large).isEmpty():
        return members
    large_bucket_sequences = scratch.save(
        sequences.join(members.filter(is_large), "node", "left_semi")
    )
    small_buckets = members.filter(~is_large).select("bucket", "node")
    return small_buckets.union(
        _prefix_filter_buckets(large_bucket_sequences, threshold)
    )


def _find_unresolved_buckets(
    members: DataFrame, labels: DataFrame, scratch: ScratchTableWriter
) -> DataFrame:
    """Return the members of buckets that span several components, with per-bucket statistics."""
    labelled_members = scratch.save(
        members.select("bucket", "node").join(labels, "node")
    )
    largest_component = F.min(
        struct((-col("n")).alias("minus_n"), "typical", "component")
    )
    bucket_stats = (
        labelled_members.groupBy("bucket", "component")
        .agg(count("*").alias("n"), F.min(struct("oddness", "node")).alias("typical"))
        .groupBy("bucket")
        .agg(F.sum("n").alias("size"), largest_component.alias("largest"))
        .select(
            "bucket",
            "size",
            (col("size") + col("largest.minus_n")).alias("n_outside"),
            col("largest.component").alias("main"),
            col("largest.typical.node").alias("leader"),
        )
    )
    return scratch.save(
        skew_aware_join(
            labelled_members, bucket_stats.filter("n_outside > 0"), "bucket"
        )
    )


def _join_shingles(pairs: DataFrame, sequences: DataFrame) -> DataFrame:
    with_left = skew_aware_join(
        pairs, sequences.toDF("left_node", "left_shingles"), "left_node"
    )
    return skew_aware_join(
        with_left, sequences.toDF("right_node", "right_shingles"), "right_node"
    )


def _bucket_by_leader_distance(
    members: DataFrame,
    sequences: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchTableWriter,
) -> DataFrame:
    """Assign each member a new ``bucket`` based on its distance from the leader.

    By the triangle inequality, the distances of two similar texts differ by at most the number of
    edits allowed for the longer one. A ring ends at a gap that exceeds this bound from both sides.
    """
    leader_pairs = members.selectExpr(
        "leader AS left_node", "node AS right_node"
    ).distinct()
    length = size("right_shingles")
    distances = _join_shingles(scratch.save(leader_pairs), sequences).select(
        col("left_node").alias("leader"),
        col("right_node").alias("node"),
        similarity.distance("left_shingles", "right_shingles").alias("distance"),
        (length - min_count_for_fraction(length, similarity.threshold)).alias("slack"),
    )
    member_distances = scratch.save(
        members.join(distances, ["leader", "node"]).select(
            "bucket",
            "node",
            "distance",
            "slack",
            xxhash64("bucket", "distance").alias("circle"),
        )
    )
    distance = col("distance")
    max_edits = col("slack")
    asc_window, desc_window = (
        Window.partitionBy("bucket").orderBy(order) for order in (distance, -distance)
    )
    is_gap = (lag("farthest").over(asc_window) < distance) & (
        lag(distance).over(asc_window) < col("nearest")
    )
    rings = (
        member_distances.groupBy("bucket", "distance", "circle")
        .agg(F.max(max_edits).alias("slack"))
        .withColumn("nearest", F.min(distance - max_edits).over(desc_window))
        .withColumn("farthest", F.max(distance + max_edits).over(asc_window))
        .withColumn("after_gap", is_gap)
        .withColumn("ring", xxhash64("bucket", count_if("after_gap").over(asc_window)))
        .select("circle", "ring")
    )
    return skew_aware_join(member_distances, rings, "circle").selectExpr(
        "ring AS bucket", "node"
    )


def _refine_unresolved_buckets(
    members: DataFrame,
    labels: DataFrame,
    sequences: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchTableWriter,
) -> DataFrame:
    """Split buckets with many members outside the main component into rings until progress ends."""
    needs_split = col("n_outside") > PARTNER_GROWTH
    n_previous = math.inf
    while (
        0
        < (n_to_split := members.filter(needs_split).count())
        < RING_PROGRESS * n_previous
    ):
        unsplit = members.filter(~needs_split).select("bucket", "node")
        rings = _bucket_by_leader_distance(
            members.filter(needs_split), sequences, similarity, scratch
        )
        members = _find_unresolved_buckets(unsplit.union(rings), labels, scratch)
        n_previous = n_to_split
    return members


def _generate_candidate_pairs(
    members: DataFrame, n_partners: int, seed: int
) -> DataFrame:
    """Pair each member outside the main component with the leader and ~``n_partners`` others."""
    n_rows = ceil(col("n_outside") / TILE)
    n_columns = ceil(least("size", lit(n_partners + 1)) / TILE)
    is_sampled = seeded_uniform(seed, "partner", "node") * col("size") < n_partners

    def build_join_side(condition: Column, name: str, **tile_keys: Column) -> DataFrame:
        member = struct("node", "component").alias(name)
        return members.filter(condition).select(
            "bucket",
            member,
            *(tile_key.alias(axis) for axis, tile_key in tile_keys.items()),
        )

    def hash_to_tile(n_tiles: Column) -> Column:
        return pmod(xxhash64("node"), n_tiles)

    def explode_tiles(n_tiles: Column) -> Column:
        return explode(sequence(lit(0), n_tiles - 1))

    is_unmerged = col("component") != col("main")
    is_partner = is_sampled | (col("node") == col("leader"))
    unmerged = build_join_side(
        is_unmerged, "a", row=hash_to_tile(n_rows), column=explode_tiles(n_columns)
    )
    partners = build_join_side(
        is_partner, "b", row=explode_tiles(n_rows), column=hash_to_tile(n_columns)
    )
    return (
        unmerged.join(partners, ["bucket", "row", "column"])
        .filter(col("a.component") != col("b.component"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .select("a.*", "b.*")
        .toDF("left_node", "left", "right_node", "right")
        .distinct()
    )


def _links(
    pairs: DataFrame, sequences: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``(left, right)`` component edges for candidate pairs whose texts are similar."""
    is_match = similarity.aligns("left_shingles", "right_shingles")
    return _join_shingles(pairs, sequences).filter(is_match).select("left", "right")


def _find_connected_components(
    members: DataFrame,
    sequences: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchTableWriter,
) -> DataFrame:
    """Return ``(node, component)`` for every node that may have an edge."""
    candidates = _filter_candidate_nodes(sequences, similarity.threshold)
    labels = scratch.save(candidates.withColumn("component", col("node")))
    sequences = scratch.save(sequences.join(labels, "node", "left_semi"))
    n_partners = 0
    while not members.isEmpty():
        if n_partners == PARTNER_GROWTH:
            members = _split_large_buckets(
                members, sequences, similarity.threshold, scratch
            )
        members = _find_unresolved_buckets(members, labels, scratch)
        if n_partners > PARTNER_GROWTH:
            members = _refine_unresolved_buckets(
                members, labels, sequences, similarity, scratch
            )
        if members.isEmpty():
            break
        pairs = scratch.save(
            _generate_candidate_pairs(members, n_partners, similarity.seed)
        )
        edges = scratch.save(_links(pairs, sequences, similarity))
        labels = merge_components(labels, edges, scratch)
        # Drop smaller buckets: all of their cross-component pairs have now been compared.
        members = members.filter(col("size") > max(n_partners, 2))
        n_partners = PARTNER_GROWTH * max(n_partners, 1)
    return labels.select("node", "component")


def _build_duplicate_groups(
    keyed_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a ``group`` struct for each distinct key in the ``(key, id, text)`` rows."""
    with scratch_tables(keyed_df.sparkSession) as scratch:
        sketched_df = scratch.save(
            keyed_df.select(
                "key",
                "id",
                sha2(encode_utf8("text"), 256).alias("digest"),
                similarity.sketches("text").alias("sketches"),
            )
        )
        nodes = scratch.save(
            sketched_df.groupBy("digest")
            .agg(
                F.min(struct(isnull("id").alias("no_id"), "id", "key")).alias("first"),
                count("*").alias("n_rows"),
                first("sketches").alias("sketches"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        members = scratch.save(_find_collision_buckets(nodes))
        candidates = nodes.join(members, "node", "left_semi").select(
            "node", "first.key"
        )
        sequences = scratch.save(
            keyed_df.dropDuplicates(["key"])
            .join(candidates, "key")
            .select(
                "node", hashed_shingles("text", similarity.shingle).alias("shingles")
            )
        )
        labelled_nodes = scratch.save(
            nodes.join(
                _find_connected_components(members, sequences, similarity, scratch),
                "node",
                "left",
            ).select(
                "digest",
                "first",
                "n_rows",
                coalesce("component", "node").alias("component"),
            )
        )
        component_stats = labelled_nodes.groupBy("component").agg(
            F.min("first").alias("keeper"), F.sum("n_rows").alias("group_size")
        )
        digests = labelled_nodes.select("digest", "component")
        groups_by_digest = scratch.save(
            skew_aware_join(digests, component_stats, "component")
        )
        group = struct(
            col("keeper.id").alias("group_id"),
            "group_size",
            (col("key") == col("keeper.key")).alias("is_representative"),
        )
        groups_by_key = skew_aware_join(
            sketched_df.select("key", "digest"), groups_by_digest, "digest"
        )
        return checkpoint_and_release_shuffle(
            groups_by_key.select("key", group.alias("group")).distinct()
        )


def _select_keyed_rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    key = row_key(id_column, text_column)
    return docs.select(key, id_column, text_column).toDF("key", "id", "text")


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents that are near duplicates, either directly or transitively.

    Adds ``group_id``, the smallest id in the group; ``group_size``, its row count; and
    ``is_representative``, true for the document with that id. A text with fewer words than the
    shingle size is treated as one shingle. Texts without words match only their exact duplicates,
    with null and empty treated as equal.

    Null ids sort last. If the smallest id has several texts, a hash breaks the tie. Duplicate rows
    all count towards the group size and get the same result.
    """
    groups = _build_duplicate_groups(
        _select_keyed_rows(docs, id_column, text_column), similarity
    )
    return enrich_by_key(
        docs, row_key(id_column, text_column), groups, lambda group: group
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row from each group found by :func:`group_near_duplicates`.

    Ties among rows with the representative's id and text are broken by the other columns, compared
    as strings.
    """
    key_column = unused_column_name(docs, "key")
    rank_column = unused_column_name(docs, "rank")
    groups = _build_duplicate_groups(
        _select_keyed_rows(docs, id_column, text_column), similarity
    )
    representatives = groups.filter("group.is_representative").select(
        col("key").alias(key_column)
    )
    tie_breakers = [
        col(quoted(name)).cast("string") for name in docs.columns if name != text_column
    ]
    return (
        docs.withColumn(key_column, row_key(id_column, text_column))
        .withColumn(
            rank_column,
            row_number().over(Window.partitionBy(key_column).orderBy(*tie_breakers)),
        )
        .filter(col(rank_column) == 1)
        .join(representatives, key_column, "left_semi")
        .drop(key_column, rank_column)
    )
