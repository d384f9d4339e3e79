"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each benchmark window is a set of shingles, sorted by ascending corpus frequency. A passage that
meets the containment threshold must contain one of the first few shingles (the prefix), so only
those are joined with the documents. Each joined shingle determines a candidate position for the
window. Length and position filters prune candidates, and the rest are verified word by word.

Corpus scans prefilter shingles against a bitmap of the benchmark's shingles, which keeps the join
input about as small as its output. The bitmap size is capped. A benchmark that saturates it makes
the join larger but does not affect the results.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from touchline.llm.batches import (
    Texts,
    make_list_array,
    make_struct_array,
    positions_to_rows,
    text_udf,
)
from touchline.llm.expressions import (
    let,
    null_to_empty,
    row_key,
    min_count_for_fraction,
    total,
    encode_utf8,
    words,
)
from touchline.llm.frames import enrich_by_key
from touchline.llm.tokens import (
    NORMALIZE_TRANSLATION,
    Words,
    hashed_shingles,
    rolling_hashes,
    word_count,
)
from touchline.operators.joins import dimension_join, skew_aware_join
from touchline.sources.scratch import scratch_tables, checkpoint_and_release_shuffle

# Matches a run of lowercase ASCII letters, digits and non-ASCII characters.
FOLDED_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BITS_PER_TOKEN = 256
MAX_BITMAP_BITS = 2**28

_PLACES = (
    "array<struct<token: bigint, position: bigint, n_words: bigint, context: binary>>"
)


def _build_item_windows(items: DataFrame, window: int) -> DataFrame:
    """Return the distinct sliding windows of each benchmark item as ``(item_id, words)`` rows."""

    def sliding_windows(found: Column) -> Column:
        starts = sequence(lit(1), greatest(F.size(found) - window + 1, lit(1)))
        return when(
            F.size(found) > 0, transform(starts, lambda i: F.slice(found, i, window))
        )

    normalized_words = words(
        translate(null_to_empty("text"), UPPER_CASE, UPPER_CASE.lower()), FOLDED_WORD
    )
    return items.select(
        "item_id", explode(let(normalized_words, sliding_windows)).alias("words")
    ).distinct()


def _broadcast_bitmap(tokens: DataFrame) -> Broadcast:
    """Broadcast a bitmap of at most 32 MiB with a bit set per ``token``, indexed by its low bits."""
    n_bits = min(
        1 << (BITS_PER_TOKEN * (tokens.count() + 1)).bit_length(), MAX_BITMAP_BITS
    )
    cells = (
        tokens.groupBy(shiftright(col("token").bitwiseAND(n_bits - 1), 6).alias("cell"))
        .agg(expr("bit_or(shiftleft(1L, int(token & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return tokens.sparkSession.sparkContext.broadcast(bitmap)


def _prefilter_shingles(
    found: Words, bitmap: np.ndarray, sizes: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word indices and hashes of shingles that pass the bitmap, in text order."""
    word_hashes = found.hashes()
    candidates = [np.empty((2, 0), np.int64)]
    for size in sizes:
        starts, _ = found.windows(size)
        tokens = rolling_hashes(word_hashes, starts, size).view(np.int64)
        in_bitmap = (
            bitmap[(tokens >> 6) & (len(bitmap) - 1)] >> (tokens & 63)
        ) & 1 == 1
        candidates.append(np.stack([starts[in_bitmap], tokens[in_bitmap]]))
    starts, tokens = np.hstack(candidates)
    order = np.argsort(starts)
    return starts[order], tokens[order]


def _known_tokens(texts: Texts, bitmap: Broadcast, sizes: list[int]) -> pa.Array:
    doc_words = Words.of(texts, NORMALIZE_TRANSLATION)
    starts, tokens = _prefilter_shingles(doc_words, bitmap.value, sizes)
    return make_list_array(np.searchsorted(starts, doc_words.bounds), tokens)


def _known_places(
    texts: Texts, bitmap: Broadcast, sizes: list[int], window: int
) -> pa.Array:
    """Return each candidate shingle with its position and context spanning all enclosing windows."""
    doc_words = Words.of(texts, NORMALIZE_TRANSLATION)
    starts, tokens = _prefilter_shingles(doc_words, bitmap.value, sizes)
    rows = positions_to_rows(starts, doc_words.bounds)
    first_word_idx = np.maximum(starts - window + 1, doc_words.bounds[rows])
    last_word_idx = np.minimum(starts + window, doc_words.bounds[rows + 1]) - 1
    candidates = make_struct_array(
        token=tokens,
        position=starts - doc_words.bounds[rows],
        n_words=doc_words.counts[rows],
        context=doc_words.texts.slices(
            doc_words.starts[first_word_idx], doc_words.ends[last_word_idx]
        ),
    )
    return make_list_array(np.searchsorted(starts, doc_words.bounds), candidates)


def _select_prefix_tokens(tokens: DataFrame, corpus_tokens: DataFrame) -> DataFrame:
    """Select each window's rarest shingles, keeping one more than a match is allowed to miss."""
    frequencies = corpus_tokens.groupBy("token").agg(count("*").alias("frequency"))
    rarest_first = asc_nulls_first("frequency"), "offset"
    window_spec = Window.partitionBy("item_id", "words").orderBy(*rarest_first)
    return (
        skew_aware_join(tokens, frequencies, "token", "left")
        .withColumn("rank", row_number().over(window_spec))
        .filter(col("rank") <= col("n_shingles") - col("needed") + 1)
        .drop("rank", "frequency")
    )


def _verify_candidates(candidates: DataFrame, window: int, shingle: int) -> DataFrame:
    """Return ``(key, item_id, start, end)`` for candidates that meet the containment threshold."""
    size = F.size("words")
    start = col("position") - col("offset")
    words_before = least("position", lit(window - 1)).cast("int")
    context = words(col("context").cast("string"))
    passage = F.slice(context, words_before - col("offset") + 1, size)

    def count_matching_shingles(found: Column) -> Column:
        return F.size(
            F.filter(
                sequence(lit(1), "n_shingles"),
                lambda i: F.slice(found, i, shingle) == F.slice("words", i, shingle),
            )
        )

    in_bounds = (size <= col("n_words")) & start.between(0, col("n_words") - size)
    return candidates.filter(
        when(in_bounds, let(passage, count_matching_shingles) >= col("needed"))
    ).select("key", "item_id", start.alias("start"), (start + size).alias("end"))


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches per ``key`` into a struct of ``spans``, ``item_ids``."""
    window_spec = Window.partitionBy("key").orderBy("start", "end", "item_id")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    item_ids = array_distinct(flatten(collect_list("item_ids")))
    return (
        matches.distinct()
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span_no", count_if("after_gap").over(window_spec))
        .groupBy("key", "span_no")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            ),
            collect_set("item_id").alias("item_ids"),
        )
        .groupBy("key")
        .agg(
            struct(
                sort_array(collect_list("span")).alias("spans"),
                sort_array(item_ids).alias("item_ids"),
            )
        )
    )


def _summarize_overlap(found: Column) -> Column:
    spans = coalesce(found["spans"], array())
    return struct(
        total(transform(spans, lambda span: span["end"] - span["start"])).alias(
            "n_hit"
        ),
        spans.alias("hit_spans"),
        coalesce(found["item_ids"], array()).alias("item_ids"),
        found.isNotNull().alias("contaminated"),
    )


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    shingle: int = 3,
    containment: float = 1.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Flag the words in each document that match a window of a benchmark ``(item_id, text)``.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. ASCII
    case and punctuation are ignored. A passage of the same length matches if at least the fraction
    ``containment`` of the window's ``shingle``-word shingles appear at the same offsets; 1 requires
    an exact match.

    Adds ``n_words``, ``n_hit``, ``hit_spans`` (merged, zero-based, half-open word ranges),
    ``item_ids`` (sorted, as strings) and ``contaminated``. Null and empty texts in either table
    have no words, and an empty benchmark matches nothing. Duplicate items count once. An item with
    a null id still matches but is omitted from ``item_ids``. Document ids may be null or duplicated.
    """
    if not (1 <= shingle <= window and 0 < containment <= 1):
        raise ValueError("need 1 <= shingle <= window and 0 < containment <= 1")
    key = row_key(id_column, text_column)
    text = encode_utf8(text_column)
    items = benchmark.select(col("item_id").cast("string"), "text")
    n_shingles = greatest(F.size("words") - shingle + 1, lit(1))

    with scratch_tables(docs.sparkSession) as scratch:
        tokens = scratch.save(
            _build_item_windows(items, window).select(
                "*",
                n_shingles.alias("n_shingles"),
                min_count_for_fraction(n_shingles, containment).alias("needed"),
                posexplode(hashed_shingles(array_join("words", " "), shingle)).alias(
                    "offset", "token"
                ),
            )
        )
        sizes_df = tokens.select(least(F.size("words"), lit(shingle))).distinct()
        sizes = [size for (size,) in sizes_df.collect()]

        tokens_udf = text_udf(
            _known_tokens,
            "array<bigint>",
            bitmap=_broadcast_bitmap(tokens),
            sizes=sizes,
        )
        corpus_tokens = docs.select(explode(tokens_udf(text)).alias("token"))
        prefixes = scratch.save(_select_prefix_tokens(tokens, corpus_tokens))

        bitmap = _broadcast_bitmap(prefixes)
        positions_udf = text_udf(
            _known_places, _PLACES, bitmap=bitmap, sizes=sizes, window=window
        )
        keyed_docs = docs.select(key.alias("key"), text.alias("text"))
        candidates = scratch.save(
            keyed_docs.select("key", inline(positions_udf("text")))
        )
        matches = _verify_candidates(
            dimension_join(candidates, prefixes, "token"), window, shingle
        )
        overlaps = checkpoint_and_release_shuffle(_merge_match_spans(matches))

    # Count words before the join so the text column is shuffled only if the caller selects it.
    docs_with_counts = docs.withColumn(
        "n_words", word_count(text_column, NORMALIZE_TRANSLATION)
    )
    return enrich_by_key(docs_with_counts, key, overlaps, _summarize_overlap)
