"""Top-n and row numbering operators that avoid sorting a table or a skewed group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from touchline.runtime import broadcast_if_small, materialize

SortOrder = Sequence[Column | str]


def top_n_rows(
    df: DataFrame,
    n: int,
    order_by: SortOrder,
    rank_col: str = "rank",
    by: Sequence[Column | str] = (),
) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, overall or per group, ranked from 1.

    Each task limits its partition to ``n`` rows per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    if by:
        return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
    return df.orderBy(*order_by).limit(n).withColumn(rank_col, row_number)


def top_n_rows_with_share(
    counts: DataFrame,
    n: int,
    tiebreakers: SortOrder,
    rank_col: str,
    share_col: str,
    by: Sequence[str],
) -> DataFrame:
    """Return each group's top rows by the count column ``n``, with their share of its total."""
    totals = counts.groupBy(*by).agg(F.sum("n").alias("_total"))
    top = top_n_rows(counts, n, [desc("n"), *tiebreakers], rank_col, by)
    return (
        top.join(totals, list(by))
        .withColumn(share_col, col("n") / col("_total"))
        .drop("_total")
    )


def add_row_numbers(
    df: DataFrame,
    order_by: SortOrder,
    output_col: str,
    *,
    by: Sequence[str] = (),
    start: int = 0,
    size: str | None = None,
) -> DataFrame:
    """Add consecutive row numbers in ``order_by`` order, overall or per group.

    The table is range-partitioned, so a large group spans many tasks. A row's number is its
    position within its partition plus the group's row count in preceding partitions. If given,
    ``size`` names an additional column that holds the group's total row count.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumn("_piece", struct(spark_partition_id().alias("_range"), *by))
        .withColumn("_place", monotonically_increasing_id())
    )
    group_window = Window.partitionBy(*(col("_piece")[key] for key in by))
    preceding_rows = F.sum("rows").over(group_window.orderBy("_piece._range")) - col(
        "rows"
    )
    offsets = (
        partitioned.groupBy("_piece")
        .agg(count("*").alias("rows"), F.min("_place").alias("first_place"))
        .select(
            "_piece",
            (preceding_rows - col("first_place") + start).alias("_shift"),
            *([F.sum("rows").over(group_window).alias(size)] if size else []),
        )
    )
    return (
        partitioned.join(broadcast_if_small(offsets), "_piece")
        .withColumn(output_col, col("_place") + col("_shift"))
        .drop("_piece", "_place", "_shift")
    )


def add_running_totals(
    df: DataFrame,
    order_by: SortOrder,
    value_col: str,
    output_col: str,
    *,
    by: Sequence[str],
) -> DataFrame:
    """Add the running total of ``value_col`` per group, excluding the current row.

    As in :func:`add_row_numbers`, range partitioning spreads a large group across many tasks.
    """
    partition_key = struct(spark_partition_id().alias("_range"), *by)
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_piece", partition_key)
    )

    def sum_preceding(column: str, window: WindowSpec) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(column).over(preceding_window), lit(0))

    group_window = Window.partitionBy(*(col("_piece")[key] for key in by)).orderBy(
        "_piece._range"
    )
    subtotals = partitioned.groupBy("_piece").agg(F.sum(value_col).alias("total"))
    offsets = subtotals.select(
        "_piece", sum_preceding("total", group_window).alias("_shift")
    )
    return (
        partitioned.withColumn(
            output_col,
            sum_preceding(value_col, Window.partitionBy("_piece").orderBy(*order_by)),
        )
        .join(offsets, "_piece")
        .withColumn(output_col, col(output_col) + col("_shift"))
        .drop("_piece", "_shift")
    )


def pivot_ranks(
    ranked: DataFrame,
    key: str,
    rank_col: str,
    n: int,
    value_cols: Sequence[str],
    prefix: str,
) -> DataFrame:
    """Pivot to one row per key, with columns ``<prefix>_<rank>_<column>`` for ranks 1 to ``n``."""
    return ranked.groupBy(key).agg(
        *(
            F.max(when(col(rank_col) == rank, col(column))).alias(
                f"{prefix}_{rank}_{column}"
            )
            for rank in range(1, n + 1)
            for column in value_cols
        )
    )
