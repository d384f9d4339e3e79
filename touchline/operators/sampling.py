"""Exact-size sampling and splitting that is independent of row order and partitioning."""

import math
import random
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
)

from touchline.functions.draws import DEFAULT_SEED, seeded_hash, seeded_uniform
from touchline.operators.columns import union_tables
from touchline.operators.ranking import top_n_rows
from touchline.runtime import broadcast_if_small, create_local_df

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
# Rows are bucketed by hash prefix (a "cell" is one bucket). The search for sampled rows starts with
# a FIRST_BITS-bit prefix and stops once at most SORTED_PER_DRAW rows per sampled row need sorting.
# MAX_CELLS bounds the number of bucket counts collected to the driver in each pass.
FIRST_BITS = 16
SORTED_PER_DRAW = 16
MAX_CELLS = 2**20
HASH_BITS = 63


def sample_by_key(
    df: DataFrame, n: int, key: str, seed: int = DEFAULT_SEED, salt: str = "sample"
) -> DataFrame:
    """Sample ``min(n, row count)`` rows uniformly by unique ``key``, with a 0-based ``draw_no``."""
    return _select_smallest_draws(df, n, df.count(), key, seed, salt)


def _select_smallest_draws(
    df: DataFrame, n: int, n_rows: int, key: str, seed: int, salt: str
) -> DataFrame:
    """Return the ``n`` rows with the smallest seeded random values.

    Rows are prefiltered by a threshold, so the ranking processes about ``n`` rows in total rather
    than ``n`` per task. The probability that fewer than ``n`` rows pass the filter is below 1e-20.
    """
    random_value = seeded_uniform(seed, salt, key)
    candidates = df.filter(random_value * n_rows < n + 10 * math.sqrt(n) + 100)
    sampled = top_n_rows(candidates, n, [random_value, key], "draw_no")
    return sampled.withColumn("draw_no", col("draw_no") - 1)


def _cell(n_bits: int) -> Column:
    return shiftright("_hash", HASH_BITS - n_bits)


def _in_cells(rows: DataFrame, cells: np.ndarray, n_bits: int) -> DataFrame:
    """Filter to the rows whose ``n_bits``-bit hash prefix is in ``cells``."""
    buckets_df = create_local_df(
        rows.sparkSession, zip(np.unique(cells).tolist()), "_cell bigint"
    )
    return rows.withColumn("_cell", _cell(n_bits)).join(
        broadcast(buckets_df), "_cell", "left_semi"
    )


def _locate_draws(
    rows: DataFrame, n: int, seed: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Sample row positions in ``_hash`` order and iteratively refine the buckets containing them.

    Returns the hash prefix length in bits, and each position's bucket and offset within it.
    """
    n_bits = FIRST_BITS
    step = FIRST_BITS
    buckets = None
    offsets = None
    while True:
        candidates = (
            rows if buckets is None else _in_cells(rows, buckets, n_bits - step)
        )
        bucket_stats = candidates.groupBy(_cell(n_bits).alias("cell")).agg(
            count("*").alias("size"), (F.min("_hash") < F.max("_hash")).alias("mixed")
        )
        sub_buckets, sizes, needs_sort = (
            c.to_numpy() for c in bucket_stats.toArrow().sort_by("cell").columns
        )
        starts = sizes.cumsum() - sizes
        if buckets is None:
            total = int(sizes.sum())
            positions = np.array(
                random.Random(seed).sample(range(total), min(n, total)), np.int64
            )
        else:
            positions = starts[np.searchsorted(sub_buckets, buckets << step)] + offsets
        indices = np.searchsorted(starts, positions, side="right") - 1
        buckets = sub_buckets[indices]
        offsets = positions - starts[indices]
        unique_indices = np.unique(indices)
        # A bucket with one distinct hash holds duplicates of one row, which are counted, not sorted.
        if (
            sizes[unique_indices][needs_sort[unique_indices]].sum()
            <= SORTED_PER_DRAW * n
        ):
            return n_bits, buckets, offsets
        step = min(
            max(int(math.log2(MAX_CELLS / len(unique_indices))), 1), HASH_BITS - n_bits
        )
        n_bits += step


def sample_rows(df: DataFrame, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample ``min(n, row count)`` rows uniformly from a keyless table, with a 0-based ``draw_no``.

    Duplicate rows are separate candidates, so a row's hash cannot serve as its random value.
    Instead, positions are sampled from an ordering that depends only on the data: by hash, then by
    value. Row counts for progressively longer hash prefixes locate those positions, so the number
    of rows shuffled and sorted scales with ``n`` rather than with the table size.
    """
    rows = df.withColumn(
        "_hash", shiftrightunsigned(seeded_hash(seed, "rows", *df.columns), 1)
    )
    n_bits, buckets, offsets = _locate_draws(rows, n, seed)
    sample_positions = create_local_df(
        df.sparkSession,
        zip(range(len(buckets)), buckets.tolist(), offsets.tolist()),
        "draw_no int, _cell bigint, _offset bigint",
    )
    bucket_window = Window.partitionBy("_cell").orderBy("_hash", *df.columns)
    return (
        _in_cells(rows, buckets, n_bits)
        .groupBy("_cell", "_hash", *df.columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_end", F.sum("_copies").over(bucket_window))
        .join(broadcast(sample_positions), "_cell")
        .filter("_offset >= _end - _copies AND _offset < _end")
        .select("draw_no", *df.columns)
    )


def stratified_split(
    df: DataFrame, label: str, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``split`` column that divides each class 70/20/10 into train, validation and test.

    For a class of n rows, exactly h = ceil(3n / 10) are held out, and ceil(h / 3) of those are test.
    Each class is split at two thresholds on the hash of the unique ``key``. Row counts per hash
    bucket locate the thresholds, so only the keys in two buckets per class are sorted and the
    table itself is never shuffled.
    """
    class_key = struct(label)
    key_hash = seeded_hash(seed, "split", key)
    sort_key = struct(key_hash.alias("hash"), col(key).alias("key"))
    bucket = shiftright(key_hash, 64 - FIRST_BITS)
    bucketed = df.select(
        class_key.alias("_class"), bucket.alias("cell"), sort_key.alias("draw")
    )

    class_window = Window.partitionBy("_class")
    bucket_window = Window.partitionBy("_class", "cell")
    preceding_rows = F.sum("count").over(class_window.orderBy("cell")) - col("count")
    boundary_ranks = {
        "test": expr("(size + 9) DIV 10 - before"),
        "held_out": expr("(3 * size + 9) DIV 10 - before"),
    }
    boundary_buckets = (
        bucketed.groupBy("_class", "cell")
        .count()
        .withColumns(
            {"size": F.sum("count").over(class_window), "before": preceding_rows}
        )
        .withColumns(boundary_ranks)
        .filter("test BETWEEN 1 AND count OR held_out BETWEEN 1 AND count")
    )
    thresholds = (
        bucketed.join(broadcast_if_small(boundary_buckets), ["_class", "cell"])
        .withColumn("turn", row_number().over(bucket_window.orderBy("draw")))
        .groupBy("_class")
        .agg(
            *(
                expr(f"max(if(turn = {name}, draw, NULL)) AS _last_{name}")
                for name in boundary_ranks
            )
        )
    )
    split = (
        when(sort_key <= col("_last_test"), TEST)
        .when(sort_key <= col("_last_held_out"), VALIDATION)
        .otherwise(TRAIN)
    )
    with_thresholds = df.join(
        broadcast_if_small(thresholds), class_key == col("_class")
    )
    return with_thresholds.select(*df.columns, split.alias("split"))


def downsample_splits(
    df: DataFrame, limits: Mapping[str, int], key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly downsample each ``split`` in ``limits``, with a 0-based ``draw_no`` per split."""
    sizes = df.agg(*(count_if(col("split") == split) for split in limits)).first()
    return union_tables(
        _select_smallest_draws(
            df.filter(col("split") == split), n, size, key, seed, "subset"
        )
        for (split, n), size in zip(limits.items(), sizes)
    )
