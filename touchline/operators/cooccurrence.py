"""Pair counts and co-occurrence matrices for heatmaps.

Pair counts have the columns ``a``, ``b`` and ``n``. Matrices are in long format: one row per cell,
including empty cells, with ``a_order`` and ``b_order`` as 1-based axis positions. Ties are always
broken by name, in ascending code point order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    element_at,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from touchline.operators.ranking import add_row_numbers, top_n_rows
from touchline.runtime import materialize

CELLS_PER_TASK = 2_000_000


def count_pairs(
    df: DataFrame,
    a: Column | str,
    b: Column | str,
    *,
    weight: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count rows, or sum their weights, per ordered pair of values."""
    total = F.sum(weight) if weight else count("*")
    return df.groupBy(*by, a, b).agg(total).toDF(*by, "a", "b", "n")


def count_unordered_pairs(
    df: DataFrame, a: str, b: str, *, weight: str | None = None
) -> DataFrame:
    """Count unordered pairs of non-null values, normalized so that ``a <= b``."""
    return count_pairs(
        df.dropna(subset=[a, b]), least(a, b), greatest(a, b), weight=weight
    )


def item_pairs(df: DataFrame, items_col: str) -> DataFrame:
    """Explode an array column into one row per 2-combination ``(a, b)``, keeping array order."""
    exploded = df.select("*", posexplode(items_col).alias("_place", "a"))
    later_items = F.slice(items_col, col("_place") + 2, size(items_col))
    return exploded.withColumn("b", explode(later_items)).drop(items_col, "_place")


def top_pairs(pairs: DataFrame, n: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``n`` most frequent pairs, overall or per group, with a 1-based ``pair_rank``."""
    return top_n_rows(pairs, n, [desc("n"), "a", "b"], "pair_rank", by)


def top_members(pairs: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` values by weighted degree as ``(member, endpoints, member_rank)``."""
    endpoints = pairs.select(explode(array("a", "b")).alias("member"), "n")
    totals = endpoints.groupBy("member").agg(F.sum("n").alias("endpoints"))
    return top_n_rows(totals, n, [desc("endpoints"), "member"], "member_rank")


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit unordered pair counts in both directions. Self-pairs (``a == b``) are emitted once."""
    forward = struct("a", "b")
    reverse = struct(col("b").alias("a"), col("a").alias("b"))
    directions = when(col("a") == col("b"), array(forward)).otherwise(
        array(forward, reverse)
    )
    return pairs.select(inline(directions), "n")


def top_axes_matrix(pairs: DataFrame, n: int) -> DataFrame:
    """Build a matrix of all counts between values in the top pairs, ordered by first appearance."""
    return _fill_grid(_grid_of_top_pairs(top_pairs(pairs, n)), pairs)


def top_pairs_matrix(pairs: DataFrame, n: int, by: Sequence[str] = ()) -> DataFrame:
    """Build a matrix of only the top pairs, overall or per group. All other cells are 0."""
    top = top_pairs(pairs, n, by)
    return _fill_grid(_grid_of_top_pairs(top, by), top, by)


def top_pairs_symmetric(pairs: DataFrame, n: int) -> DataFrame:
    """Build a symmetric matrix of only the top unordered pairs, with sorted axes."""
    cells = symmetrize_pairs(top_pairs(pairs, n))
    axis = sort_array(collect_set("a"))
    return _fill_grid(
        _explode_grid(cells.agg(axis.alias("a_axis"), axis.alias("b_axis"))), cells
    )


def top_members_matrix(
    pairs: DataFrame, n: int, *, directed: bool = False
) -> DataFrame:
    """Build a rank-ordered matrix of all counts between top members, with ``a``'s ``endpoints``."""
    members = top_members(pairs, n)
    axis = _collect_in_rank_order("member_rank", "member")
    endpoints = _collect_in_rank_order("member_rank", "endpoints")
    grid = _explode_grid(
        members.agg(
            axis.alias("a_axis"), axis.alias("b_axis"), endpoints.alias("endpoints")
        )
    ).withColumn("endpoints", element_at("endpoints", col("a_order")))
    return _fill_grid(grid, pairs if directed else symmetrize_pairs(pairs))


def top_members_off_diagonal_matrix(pairs: DataFrame, n: int) -> DataFrame:
    """Like :func:`top_members_matrix`, but drop self-pairs (``a == b``) before ranking."""
    return top_members_matrix(pairs.filter(col("a") != col("b")), n)


def symmetric_matrix(pairs: DataFrame) -> DataFrame:
    """Build the full symmetric matrix over all values in the unordered pairs, with sorted axes."""
    cells = materialize(symmetrize_pairs(pairs))
    axis = add_row_numbers(cells.select("a").distinct(), ["a"], "a_order", start=1)
    return _fill_grid(square_grid(axis, axis.count()), cells)


def square_grid(axis: DataFrame, axis_length: int) -> DataFrame:
    """Generate the cells of a square matrix from an axis of ``axis_length`` rows ``(a, a_order)``.

    The axis is unbounded, so it stays a DataFrame, and the partition count scales with the number
    of cells.
    """
    return (
        axis.repartition(1 + axis_length**2 // CELLS_PER_TASK, "a_order")
        .withColumn("b_order", explode(sequence(lit(1).cast("long"), lit(axis_length))))
        .join(axis.selectExpr("a AS b", "a_order AS b_order"), "b_order")
    )


def pivot_matrix(
    cells: DataFrame, index_col: str, pivot_col: str, value_col: str = "n"
) -> DataFrame:
    """Pivot a long matrix to wide format for plotting. Spark rejects too many pivot values."""
    return cells.groupBy(index_col).pivot(pivot_col).agg(F.sum(value_col)).fillna(0)


def _collect_in_rank_order(rank_col: str, value_col: str) -> Column:
    """Collect a column of a top-n result into a rank-ordered array, bounded in size by ``n``."""
    return sort_array(collect_list(struct(rank_col, value_col)))[value_col]


def _grid_of_top_pairs(ranked_pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    axes = [
        array_distinct(_collect_in_rank_order("pair_rank", side)).alias(f"{side}_axis")
        for side in "ab"
    ]
    return _explode_grid(ranked_pairs.groupBy(*by).agg(*axes))


def _explode_grid(axes: DataFrame) -> DataFrame:
    """Explode the ``a_axis`` and ``b_axis`` arrays into their Cartesian product."""
    for side in "ab":
        axes = (
            axes.select("*", posexplode(f"{side}_axis").alias("_place", side))
            .withColumn(f"{side}_order", col("_place") + 1)
            .drop(f"{side}_axis", "_place")
        )
    return axes


def _fill_grid(grid: DataFrame, cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    join_keys = [*by, "a", "b"]
    return grid.join(cells.select(*join_keys, "n"), join_keys, "left").fillna(
        0, subset=["n"]
    )
