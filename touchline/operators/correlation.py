"""Pearson correlations. A coefficient is null, not an error, where a variable is constant."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    posexplode,
    stddev_pop,
    try_divide,
    when,
)

from touchline.functions.sql_text import double, quoted
from touchline.runtime import create_local_df

# Each row's null flags are packed into the non-sign bits of 64-bit integers.
FLAGS_PER_WORD = 63


def pearson(x: str, y: str) -> Column:
    """Build a correlation aggregate for two columns, which must be null in the same rows."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    corr = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        both_vary & corr.isNotNull(), least(greatest(corr, lit(-1.0)), lit(1.0))
    )


def correlation_matrix(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute ``n`` and ``correlation`` for every ordered pair of columns ``a`` and ``b``.

    Each pair uses the rows where both values are present (pairwise deletion). Rows with the same
    null pattern contribute to the same pairs, so the table is aggregated once per pattern and only
    those few aggregates are exploded into pairs.
    """
    pattern_sums = _sums_per_null_pattern(df, names)
    pair_sums = (
        pattern_sums.select("*", posexplode("products").alias("j", "product"))
        .filter("product IS NOT NULL")
        .groupBy("i", "j")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(total) AS total"),
            F.expr("sum(product) AS product"),
            F.expr("sum(products[i]) - power(sum(total), 2) / sum(n) AS spread"),
            F.expr("min(low) < max(high) AS varies"),
        )
    )
    sums_by_pair = {(row.i, row.j): row for row in pair_sums.collect()}
    rows = [
        (a, b, *_pair_statistics(sums_by_pair.get((i, j)), sums_by_pair.get((j, i))))
        for (i, a), (j, b) in product(enumerate(names), repeat=2)
    ]
    return create_local_df(
        df.sparkSession, rows, "a string, b string, n bigint, correlation double"
    )


def _pair_statistics(x: Row | None, y: Row | None) -> tuple[int, float | None]:
    """Return the row count and correlation from each column's sums over pairwise-complete rows."""
    if x is None:
        return 0, None
    if not (x.varies and y.varies and x.spread > 0 and y.spread > 0):
        return x.n, None
    corr = (x.product - x.total * y.total / x.n) / math.sqrt(x.spread * y.spread)
    return x.n, min(max(corr, -1.0), 1.0)


def _sums_per_null_pattern(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Aggregate count, sum, range and cross-product sums per null pattern and column ``i``.

    Values are mean-centred first to avoid losing precision in the cross-product sums.
    """
    value_exprs = [f"nanvl(double({quoted(name)}), NULL)" for name in names]
    means = df.selectExpr(
        *(f"coalesce(avg({expr}), 0)" for expr in value_exprs)
    ).first()
    columns = [f"x{position}" for position in range(len(names))]
    null_bits = [
        f"if({x} IS NULL, {1 << i % FLAGS_PER_WORD}L, 0L)"
        for i, x in enumerate(columns)
    ]
    null_masks = {
        f"gaps{start}": F.expr(" | ".join(null_bits[start : start + FLAGS_PER_WORD]))
        for start in range(0, len(columns), FLAGS_PER_WORD)
    }
    return (
        df.selectExpr(
            *(f"{expr} - {double(mean)}" for expr, mean in zip(value_exprs, means))
        )
        .toDF(*columns)
        .withColumns(null_masks)
        .select("*", posexplode(array(*columns)).alias("i", "value"))
        .groupBy(*null_masks, "i")
        .agg(
            count("value").alias("n"),
            F.sum("value").alias("total"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.expr(
                f"array({', '.join(f'sum(value * {x})' for x in columns)}) AS products"
            ),
        )
    )
