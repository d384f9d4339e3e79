"""Mix sources to target weights by sampling documents with per-source hash thresholds.

A source's token target is a number of full epochs plus a remainder. The remainder is filled with
the documents whose hash is below a threshold. To find the threshold, tokens are summed by source
and hash bucket, and only the bucket where the cumulative sum crosses the remainder is refined.
Documents are never sorted, and each source needs only a small histogram regardless of its size.

The hash does not depend on the budget, so samples are nested: a mix with larger targets contains
every copy selected by a mix with smaller ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    explode,
    floor,
    greatest,
    isnan,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
)

from touchline.functions.draws import DEFAULT_SEED, seeded_hash
from touchline.llm.expressions import null_to_empty
from touchline.llm.frames import enrich_by_key
from touchline.llm.tokens import word_count
from touchline.operators.joins import dimension_join
from touchline.operators.ranking import add_row_numbers
from touchline.sources.scratch import (
    ScratchTableWriter,
    scratch_tables,
    checkpoint_and_release_shuffle,
)

DRAW_BITS = 60
BUCKET_BITS = 12


def _null_safe_source_key(source_column: str) -> Column:
    """Build a join key that treats null as a distinct source."""
    return null_to_empty(concat(lit("="), col(source_column).cast("string")))


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Return ``(source, weight)`` rows that cycle ``pattern`` over sorted sources, nulls last."""
    sources = docs.select(col(source_column).alias("source")).distinct()
    weight = lit([float(value) for value in pattern])[col("place") % len(pattern)]
    ranked = add_row_numbers(sources, [asc_nulls_last("source")], "place")
    return ranked.select("source", weight.alias("weight"))


def _allocate_token_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Allocate the token budget by weight, redistributing any excess over a source's cap."""
    cap = max_epochs * col("source_size")
    tokens_per_weight = 0.0
    while True:
        is_capped = cap <= tokens_per_weight * col("weight")
        remaining_budget = share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        (next_tokens_per_weight,) = sources.agg(
            try_divide(remaining_budget, uncapped_weight)
        ).first()
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            return sources.withColumn(
                "target", least(cap, tokens_per_weight * col("weight"))
            )
        tokens_per_weight = next_tokens_per_weight


def _compute_sampling_thresholds(
    doc_hashes: DataFrame, remainders: DataFrame, scratch: ScratchTableWriter
) -> DataFrame:
    """Find each source's hash threshold that selects the token count nearest its ``remainder``."""
    candidates = dimension_join(doc_hashes, remainders, "source")
    preceding_tokens = F.sum("size").over(
        Window.partitionBy("source").orderBy("low")
    ) - col("size")
    for shift in range(DRAW_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        boundaries = scratch.save(
            candidates.groupBy("source", "remainder", shiftright("draw", shift))
            .agg(
                F.sum("size").alias("size"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
            )
            .withColumn("remainder", col("remainder") - preceding_tokens)
            .filter((col("remainder") >= 0) & (col("remainder") < col("size")))
            .select(
                "source", "remainder", "low", "high", col("size").alias("bucket_size")
            )
        )
        if boundaries.filter(col("low") < col("high")).isEmpty():
            break
        with_bounds = dimension_join(
            candidates.select(*doc_hashes.columns), boundaries, "source"
        )
        candidates = scratch.save(
            with_bounds.filter(col("draw").between(col("low"), col("high")))
        )
    include_boundary = 2 * col("remainder") > col("bucket_size")
    threshold = col("low") + include_boundary.cast("long")
    return boundaries.select("source", threshold.alias("threshold"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: float = 2.0,
    size: Column | None = None,
    seed: int = DEFAULT_SEED,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute the number of copies of each document needed to match the ``(source, weight)`` mix.

    The budget is ``share`` times the total token count, and each source's target is capped at
    ``max_epochs`` times its own. ``size`` is a row's token count and defaults to its word count.
    Adds ``size``, the ``source_size`` and ``target`` of the row's source, and ``copies``; use
    :func:`explode_copies` to expand the copies into rows.

    Documents are never split, so a source misses its target by at most half the size of the
    boundary document, which is excluded on a tie. Rows with the same id and text are sampled
    together. Null sources and ids are treated as ordinary values. Rows of size zero, such as null
    or empty texts, get no copies, nor do sources without a positive weight. If a source is listed
    more than once, its positive weights are summed.
    """
    if share < 0 or max_epochs <= 0:
        raise ValueError("share must not be negative, and max_epochs must be positive")
    n_tokens = greatest(
        (word_count(text_column) if size is None else size).cast("long"), lit(0)
    )
    full_hash = seeded_hash(seed, "mix", id_column, null_to_empty(text_column))
    sample_hash = shiftrightunsigned(full_hash, 64 - DRAW_BITS)
    source_key = _null_safe_source_key(source_column)
    valid_weights = weights.filter((col("weight") > 0) & ~isnan("weight"))
    source_weights = (
        valid_weights.groupBy(_null_safe_source_key("source"))
        .sum("weight")
        .toDF("source", "weight")
    )

    with scratch_tables(docs.sparkSession) as scratch:
        doc_hashes = scratch.save(
            docs.select(
                source_key.alias("source"),
                sample_hash.alias("draw"),
                n_tokens.alias("size"),
            )
        )
        source_sizes = doc_hashes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        sources = scratch.save(
            source_sizes.join(source_weights, "source", "left").fillna(0, ["weight"])
        )
        targets = _allocate_token_targets(
            sources, float(share), float(max_epochs)
        ).withColumn("epochs", floor(try_divide("target", "source_size")))
        remainder = col("target") - col("epochs") * col("source_size")
        remainders = targets.select("source", remainder.alias("remainder")).filter(
            "remainder > 0"
        )
        sampling_plans = checkpoint_and_release_shuffle(
            targets.join(
                _compute_sampling_thresholds(doc_hashes, remainders, scratch),
                "source",
                "left",
            ).select("source", struct("source_size", "target", "epochs", "threshold"))
        )

    def apply_sampling_plan(plan: Column) -> Column:
        copies = plan["epochs"] + when(sample_hash < plan["threshold"], 1).otherwise(0)
        return struct(
            n_tokens.alias("size"),
            plan["source_size"].alias("source_size"),
            plan["target"].alias("target"),
            when(n_tokens > 0, copies).otherwise(0).cast("int").alias("copies"),
        )

    return enrich_by_key(
        docs, source_key, sampling_plans, apply_sampling_plan, dimension_join
    )


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, numbering the copies from 1 in a ``copy`` column."""
    copy_numbers = when(col("copies") > 0, sequence(lit(1), "copies"))
    return mixed_df.withColumn("copy", explode(copy_numbers))
