"""Exact substring deduplication using a depth-limited radix sort of suffixes.

Suffixes are sorted by their first ``depth`` bytes only. The groups still tied at that depth are
exactly the duplicate substrings. Hashes are only used for partitioning; matches compare bytes.

1. Spark runs the first radix pass, bucketing suffixes by a minimizer signature. Adjacent suffixes
   tend to share a signature, so each run of them is shuffled as a single substring. Buckets that
   cannot contain duplicates are pruned, so most of the corpus is never sorted.
2. Tasks run the remaining passes over size-bounded groups of buckets, eight bytes at a time.
3. Oversized buckets are salted into sub-buckets (the ``lane`` column). Each sub-bucket is sorted
   and forwards one representative suffix per group of equal suffixes. The representatives go
   through the same steps with a finer signature, until no bucket needs to be split.
"""

import itertools
import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    first,
    inline,
    isnotnull,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from touchline.llm.batches import (
    SPANS_TYPE,
    Spans,
    Texts,
    coverage_mask,
    concat_ranges,
    make_struct_array,
    positions_to_rows,
    span_positions,
    text_udf,
    flatten_list_array,
)
from touchline.llm.expressions import let, row_key, encode_utf8
from touchline.llm.frames import enrich_by_key
from touchline.llm.suffix_sort import RUNS_TYPE, signature_runs, sort_suffixes
from touchline.operators.joins import skew_aware_join
from touchline.sources.scratch import (
    ScratchTableWriter,
    scratch_tables,
    checkpoint_and_release_shuffle,
)

GROUP_BYTES = 2**18

# Each row is either a duplicate span or, if `data` is not null, an input chunk for the next level.
_SORTED = "key binary, start bigint, end bigint, data binary"
_RESULT = f"n_bytes bigint, n_removed bigint, removed_spans {SPANS_TYPE}, kept_bytes binary, kept_text string"


def _blocks(data: Column, depth: int, n_suffixes: int) -> Column:
    """Split a text into overlapping ``(start, data)`` chunks to bound downstream row size."""
    starts = sequence(lit(0), length(data) - depth, lit(n_suffixes))
    return when(
        length(data) >= depth,
        transform(
            starts,
            lambda start: struct(
                start.cast("long").alias("start"),
                substring(data, start + 1, n_suffixes + depth - 1).alias("data"),
            ),
        ),
    )


def _find_candidate_runs(runs: DataFrame, group_bytes: int) -> DataFrame:
    """Return each chunk's runs that may contain duplicates, with their salted bucket key."""
    buckets_df = (
        runs.groupBy("signature")
        .agg(
            ((count("*") > 1) | bool_or("periodic")).alias("shared"),
            ceil(F.sum("length") / group_bytes).alias("n_lanes"),
        )
        .filter("shared")
    )
    salt = pmod(xxhash64("key", "start", "offset"), "n_lanes")
    run = struct(
        "offset",
        "length",
        xxhash64("signature", salt).alias("lane"),
        (col("n_lanes") > 1).alias("split"),
    )
    return (
        skew_aware_join(runs, buckets_df, "signature")
        .groupBy("key", "start")
        .agg(collect_set(run).alias("runs"))
    )


def _extract_runs(chunks_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Extract the bytes of the candidate runs, collapsing duplicate rows into a ``copies`` count."""

    def slice_run(data: Column, run: Column) -> Column:
        return struct(
            (col("start") + run["offset"]).alias("start"),
            substring(data, run["offset"] + 1, run["length"]).alias("data"),
            run["lane"].alias("lane"),
            run["split"].alias("split"),
        )

    runs = let(
        col("data"), lambda data: transform("runs", lambda run: slice_run(data, run))
    )
    return (
        chunks_df.groupBy("key", "start")
        .agg(first("data").alias("data"), count("*").alias("copies"))
        .join(candidates_df, ["key", "start"])
        .select("key", "copies", inline(runs))
    )


def _sort_group(runs: pa.Table, depth: int) -> pa.Table:
    """Sort the suffixes in a group of buckets.

    Returns the duplicate spans, plus the chunks that split buckets forward to the next level.
    """
    encoded = runs["data"].combine_chunks().dictionary_encode()
    chunks = Texts.of(encoded.dictionary)
    chunk_indices = encoded.indices.to_numpy()
    keys = runs["key"]
    run_starts = runs["start"].to_numpy()

    suffixes = concat_ranges(chunks.bounds[:-1], np.diff(chunks.bounds) - depth + 1)
    suffix_array, is_first = sort_suffixes(chunks.data, suffixes, depth)
    copy_counts = np.bincount(chunk_indices, runs["copies"].to_numpy())
    has_copies = np.repeat(copy_counts > 1, np.diff(chunks.bounds))
    dup_starts = suffix_array[
        ~(is_first & np.append(is_first[1:], True)) | has_copies[suffix_array]
    ]
    spans = Spans.of(
        coverage_mask(dup_starts, dup_starts + depth, len(chunks.data)), chunks.bounds
    )
    rows, flat_spans = flatten_list_array(spans.to_arrow().take(encoded.indices))
    duplicates = {
        "key": keys.take(rows),
        "start": run_starts[rows] + flat_spans.field("start").to_numpy(),
        "end": run_starts[rows] + flat_spans.field("end").to_numpy(),
        "data": pa.nulls(len(rows), runs["data"].type),
    }

    _, first_rows = np.unique(chunk_indices, return_index=True)
    forward_mask = np.zeros(len(chunks.data), bool)
    forward_mask[suffix_array[is_first]] = True
    forward_mask &= np.repeat(
        runs["split"].to_numpy()[first_rows], np.diff(chunks.bounds)
    )
    next_spans = Spans.of(forward_mask, chunks.bounds)
    sources = positions_to_rows(next_spans.starts, chunks.bounds)
    next_chunks = {
        "key": keys.take(first_rows[sources]),
        "start": run_starts[first_rows[sources]]
        + next_spans.starts
        - chunks.bounds[sources],
        "end": pa.nulls(len(sources), pa.int64()),
        "data": chunks.slices(next_spans.starts, next_spans.ends + depth - 1).cast(
            runs["data"].type
        ),
    }
    return pa.concat_tables([pa.table(duplicates), pa.table(next_chunks)])


def _sort_level(
    chunks_df: DataFrame,
    level: int,
    depth: int,
    group_bytes: int,
    scratch: ScratchTableWriter,
) -> DataFrame:
    """Bucket suffixes by this level's signature and sort the buckets that may hold duplicates."""
    # With zero slack a bucket holds one distinct string, so salting shrinks it at each later level.
    slack = (3 * depth // 4, depth // 12, 0)[min(level, 2)]
    find_runs = text_udf(
        signature_runs, RUNS_TYPE, depth=depth, slack=slack, seed=level
    )
    runs = scratch.save(chunks_df.select("key", "start", inline(find_runs("data"))))
    candidates_df = scratch.save(_find_candidate_runs(runs, group_bytes))
    n_bytes = candidates_df.select(inline("runs")).agg(F.sum("length")).first()[0] or 1

    def sort_group(group: pa.Table) -> pa.Table:
        return _sort_group(group, depth)

    return scratch.save(
        _extract_runs(chunks_df, candidates_df)
        .withColumn("lane", pmod("lane", lit(math.ceil(n_bytes / group_bytes))))
        .groupBy("lane")
        .applyInArrow(sort_group, _SORTED)
    )


def _cut_spans(texts: Texts, repeats: pa.ListArray) -> pa.Array:
    """Merge each text's duplicate spans into maximal spans and remove them."""
    removal_mask = coverage_mask(
        *span_positions(repeats, texts.bounds), len(texts.data)
    )
    spans = Spans.of(removal_mask, texts.bounds)

    is_continuation = np.append(texts.data & 0xC0 == 0x80, False)
    is_continuation[texts.bounds] = False
    starts, ends = spans.starts, spans.ends
    for _ in range(3):
        starts = starts - is_continuation[starts]
        ends = ends + is_continuation[ends]
    return make_struct_array(
        n_bytes=np.diff(texts.bounds),
        n_removed=spans.sizes(),
        removed_spans=spans.to_arrow(),
        kept_bytes=texts.without(removal_mask),
        kept_text=texts.without(coverage_mask(starts, ends, len(texts.data))).view(
            pa.string()
        ),
    )


def remove_repeated_bytes(
    docs: DataFrame,
    *,
    depth: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Remove every substring of ``depth`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries and are evaluated against the original input. Adds
    ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal, zero-based, half-open byte ranges),
    ``kept_bytes``, and ``kept_text``, which also drops any partially removed character.

    Texts that are null, empty or shorter than ``depth`` are unchanged. Every row counts as an
    occurrence, so duplicate rows match each other; ids may be null or non-unique. ``group_bytes``
    is the approximate amount of text that a single sort holds in memory.
    """
    if not 1 <= depth <= group_bytes // 4:
        raise ValueError("depth must be positive, and at most a quarter of group_bytes")
    key = row_key(id_column, text_column)
    blocks = let(
        encode_utf8(text_column), lambda data: _blocks(data, depth, group_bytes // 4)
    )
    chunks_df = docs.select(key.alias("key"), inline(blocks))
    span_dfs = []
    with scratch_tables(docs.sparkSession) as scratch:
        for level in itertools.count():
            level_df = _sort_level(chunks_df, level, depth, group_bytes, scratch)
            span_dfs.append(level_df.filter(isnotnull("end")))
            chunks_df = level_df.filter(isnotnull("data"))
            if chunks_df.isEmpty():
                break
        spans_df = reduce(DataFrame.unionByName, span_dfs)
        repeats = checkpoint_and_release_shuffle(
            spans_df.groupBy("key").agg(collect_list(struct("start", "end")))
        )
    remove_spans = text_udf(_cut_spans, _RESULT)
    return enrich_by_key(
        docs, key, repeats, lambda spans: remove_spans(encode_utf8(text_column), spans)
    )
