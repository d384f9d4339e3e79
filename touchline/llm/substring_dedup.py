"""Cross-document substring deduplication using Rabin-Karp hashes of word windows.

Every window of every document is hashed and shuffled to a bucket, which finds the smallest document
id for each hash. The hash is joined back to all other documents with that window, which remove it.

- One row per window would shuffle over four times the input size, so windows are packed into
  arrays, both for the shuffle to their buckets and for the shuffle back to their documents.
- Each task deduplicates its windows map-side to limit skew. A passage found in a third of all
  documents reaches its bucket at most once per million windows, and the bucket merges those entries
  incrementally.
- A second, independent hash selects the bucket, and bucket size is bounded. The collision
  probability for a window is therefore about 1e-12 regardless of corpus size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from touchline.llm.batches import (
    SPANS_TYPE,
    Spans,
    Texts,
    iter_chunks,
    coverage_mask,
    make_list_array,
    make_struct_array,
    positions_to_rows,
    text_udf,
    flatten_list_array,
)
from touchline.llm.expressions import encode_utf8
from touchline.llm.frames import enrich_by_key
from touchline.llm.tokens import (
    MIX_A,
    WHITESPACE_TRANSLATION,
    Words,
    mix,
    rolling_hashes,
    hash_with_tags,
)
from touchline.runtime import get_shuffle_partitions
from touchline.sources.scratch import checkpoint_and_release_shuffle

# Bounds on the text size per bucket; a task buffers about one bucket's worth of windows. Both grow
# with the square root of the corpus size, so a task still has several windows to pack per bucket.
MIN_BUCKET_BYTES, MAX_BUCKET_BYTES = 2**22, 2**26
BYTES_PER_WINDOW = 4
WINDOWS_PER_ROW = 8

# (document id, window hash) entries packed into arrays by `bucket`. If `repeated` is false, they
# still need to be deduplicated in that bucket. If true, they are known duplicates, and the bucket
# is derived from the document id so that they can be grouped by document.
_PACKED_SCHEMA = "bucket int, repeated boolean, ids array<bigint>, hashes array<bigint>"
_RESULT_SCHEMA = (
    f"n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}, kept_text string"
)


def _target_bucket_bytes(n_bytes: int) -> int:
    target_bytes = math.isqrt(WINDOWS_PER_ROW * BYTES_PER_WINDOW * n_bytes)
    return min(max(target_bytes, MIN_BUCKET_BYTES), MAX_BUCKET_BYTES)


def _deduplicate_hashes(
    ids: np.ndarray, hashes: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return the index of one minimum-id entry per hash, and the packed entries with larger ids."""
    codes, unique_hashes = pd.factorize(hashes)
    min_ids = np.full(len(unique_hashes), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, codes, ids)
    is_duplicate = ids > min_ids[codes]
    keep_indices = np.empty(len(unique_hashes), np.int64)
    keep_indices[codes[~is_duplicate]] = np.flatnonzero(~is_duplicate)

    ids, hashes = _distinct_entries(ids[is_duplicate], hashes[is_duplicate])
    doc_buckets = mix(ids.view(np.uint64)) % np.uint64(n_buckets)
    return keep_indices, _pack_by_bucket(doc_buckets, ids, hashes, repeated=True)


def _distinct_entries(
    ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_first = ~pd.DataFrame({"id": ids, "hash": hashes}).duplicated().to_numpy()
    return ids[is_first], hashes[is_first]


def _group_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique keys, their group offsets, and the indices that sort entries by key."""
    order = np.argsort(keys, kind="stable")
    unique_keys, group_starts = np.unique(keys[order], return_index=True)
    return unique_keys, np.append(group_starts, len(keys)), order


def _pack_by_bucket(
    buckets: np.ndarray, ids: np.ndarray, hashes: np.ndarray, repeated: bool
) -> pa.RecordBatch:
    """Pack the entries into one row per bucket."""
    bucket_ids, offsets, order = _group_by_key(buckets.astype(np.int32))
    return pa.record_batch(
        {
            "bucket": bucket_ids,
            "repeated": np.full(len(bucket_ids), repeated),
            "ids": make_list_array(offsets, ids[order]),
            "hashes": make_list_array(offsets, hashes[order]),
        }
    )


def _append_packed_rows(
    ids: np.ndarray, hashes: np.ndarray, batch: pa.RecordBatch
) -> list[np.ndarray]:
    """Return ``ids`` and ``hashes`` with the flattened entries of a packed batch appended."""
    return [
        np.concatenate([existing, batch[name].flatten().to_numpy()])
        for existing, name in ((ids, "ids"), (hashes, "hashes"))
    ]


def _hash_windows(
    batches: Iterator[pa.RecordBatch], window: int, n_buckets: int, buffer_size: int
) -> Iterator[np.ndarray]:
    """Yield the bucket, hash and document id of every window, about ``buffer_size`` at a time."""
    pending, n_pending = [], 0
    for batch in batches:
        for rows, texts in iter_chunks(batch["text"]):
            words = Words.of(texts, WHITESPACE_TRANSLATION)
            tokens, (starts, counts) = words.hashes(), words.windows(window)
            buckets = mix(rolling_hashes(tokens, starts, window, MIX_A)) % np.uint64(
                n_buckets
            )
            hashes = rolling_hashes(tokens, starts, window)
            ids = np.repeat(batch["id"][rows].to_numpy(), counts)
            pending.append(
                np.stack([buckets.view(np.int64), hashes.view(np.int64), ids])
            )
            n_pending += len(ids)
            if n_pending >= buffer_size:
                entries = np.hstack(pending)
                pending = []
                n_pending = 0
                yield entries
    if n_pending:
        yield np.hstack(pending)


def _partition_windows(
    batches: Iterator[pa.RecordBatch], window: int, n_buckets: int, buffer_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield each window's minimum-id entry packed by bucket, plus the duplicates found map-side."""
    for buckets, hashes, ids in _hash_windows(batches, window, n_buckets, buffer_size):
        keep_indices, duplicates = _deduplicate_hashes(ids, hashes, n_buckets)
        yield _pack_by_bucket(
            buckets[keep_indices],
            ids[keep_indices],
            hashes[keep_indices],
            repeated=False,
        )
        yield duplicates


def _find_bucket_duplicates(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicate windows, keeping only one entry per distinct window in memory."""
    ids = hashes = np.empty(0, np.int64)
    for batch in batches:
        yield batch.filter(batch["repeated"])
        ids, hashes = _append_packed_rows(
            ids, hashes, batch.filter(pc.invert(batch["repeated"]))
        )
        keep_indices, duplicates = _deduplicate_hashes(ids, hashes, n_buckets)
        ids = ids[keep_indices]
        hashes = hashes[keep_indices]
        yield duplicates


def _group_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate duplicate entries into one row per document, with its distinct window hashes."""
    ids = hashes = np.empty(0, np.int64)
    for batch in batches:
        ids, hashes = _distinct_entries(*_append_packed_rows(ids, hashes, batch))
    doc_ids, offsets, order = _group_by_key(ids)
    yield pa.record_batch(
        {"id": doc_ids, "hashes": make_list_array(offsets, hashes[order])}
    )


def _cut_windows(texts: Texts, repeated: pa.ListArray, window: int) -> pa.Array:
    """Merge the windows whose hashes are in ``repeated`` into maximal spans and remove them."""
    words = Words.of(texts, WHITESPACE_TRANSLATION)
    starts, counts = words.windows(window)
    window_rows = np.arange(len(counts)).repeat(counts)
    window_keys = hash_with_tags(
        rolling_hashes(words.hashes(), starts, window), window_rows
    )
    rows, hashes = flatten_list_array(repeated)
    match_starts = starts[
        pd.Index(window_keys).isin(
            hash_with_tags(hashes.to_numpy().view(np.uint64), rows)
        )
    ]
    spans = Spans.of(
        coverage_mask(match_starts, match_starts + window, words.bounds[-1]),
        words.bounds,
    )

    # Extend each span over its trailing whitespace, up to the next word or the end of its text.
    next_word_starts = np.append(words.starts, len(texts.data))[spans.ends]
    byte_ends = np.minimum(
        next_word_starts,
        texts.bounds[positions_to_rows(spans.starts, words.bounds) + 1],
    )
    kept_text = texts.without(
        coverage_mask(words.starts[spans.starts], byte_ends, len(texts.data))
    )
    return make_struct_array(
        n_words=words.counts,
        n_removed=spans.sizes(),
        removed_spans=spans.to_arrow(),
        kept_text=kept_text.view(pa.string()),
    )


def remove_repeated_windows(
    docs: DataFrame,
    *,
    window: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int | None = None,
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched
    against the original input, not the deduplicated output. Adds ``n_words``, ``n_removed``,
    ``removed_spans`` (maximal, zero-based, half-open word ranges) and ``kept_text``, which
    preserves the spacing of the remaining words.

    Texts that are null, empty or shorter than ``window`` have no windows and are left intact.
    Duplicates within a document are kept. Rows that share an id, including duplicate rows, are not
    deduplicated against each other. Rows with a null id have no ordering, so they are left intact
    and cause no removals elsewhere. Ids must be integers. ``bucket_bytes`` overrides the amount of
    text whose windows are processed in one bucket.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    doc_id = col(id_column).cast("long")
    texts = docs.select(
        doc_id.alias("id"), encode_utf8(text_column).alias("text")
    ).dropna()
    n_bytes = texts.agg(F.sum(length("text"))).first()[0] or 1
    bucket_bytes = bucket_bytes or _target_bucket_bytes(n_bytes)
    n_buckets = math.ceil(n_bytes / bucket_bytes)

    def partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _partition_windows(
            batches, window, n_buckets, bucket_bytes // BYTES_PER_WINDOW
        )

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_bucket_duplicates(batches, n_buckets)

    def group_by_bucket(packed: DataFrame) -> GroupedData:
        repartitioned = packed.repartitionById(
            get_shuffle_partitions(docs.sparkSession), "bucket"
        )
        return repartitioned.groupBy("bucket")

    # Sort so that a retried task emits the same rows, even if it reads its input in another order.
    windows = texts.sortWithinPartitions("id", "text").mapInArrow(
        partition_windows, _PACKED_SCHEMA
    )
    duplicates = group_by_bucket(windows).applyInArrow(find_duplicates, _PACKED_SCHEMA)
    duplicates_by_doc = checkpoint_and_release_shuffle(
        group_by_bucket(duplicates).applyInArrow(
            _group_by_document, "id bigint, hashes array<bigint>"
        )
    )
    dedup_udf = text_udf(_cut_windows, _RESULT_SCHEMA, window=window)
    return enrich_by_key(
        docs,
        doc_id,
        duplicates_by_doc,
        lambda hashes: dedup_udf(encode_utf8(text_column), hashes),
    )
