"""Cluster quality metrics for ``(id, features)`` points, based on Euclidean distance.

Points with a null group are excluded. Undefined scores are returned as None.
"""

import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count,
    expr,
    pmod,
    row_number,
    sqrt,
    struct,
    when,
    xxhash64,
)

from touchline.functions.draws import DEFAULT_SEED
from touchline.functions.vectors import (
    Vector,
    mean_vector,
    squared_distance,
    squared_distances,
)
from touchline.kernels.clusters import distance_sums
from touchline.kernels.matrices import to_matrix
from touchline.operators.cooccurrence import square_grid
from touchline.operators.sampling import sample_by_key
from touchline.runtime import broadcast_if_small

SILHOUETTE_SAMPLE_SIZE = 10_000
MEMBERS_PER_TASK = 2_000


class SeparationMetrics(NamedTuple):
    """Within-group and between-group sums of squares, and the two centroid-based indices."""

    n_points: int
    n_groups: int
    within_ss: float
    between_ss: float
    calinski_harabasz: float | None
    davies_bouldin: float | None


class Silhouette(NamedTuple):
    """The mean silhouette score of ``n_scored`` points, measured against ``n_points``."""

    n_points: int
    n_groups: int
    n_scored: int
    score: float | None


def group_centres(points: DataFrame, group_col: str, n_features: int) -> DataFrame:
    """Compute the centroid of each group as the ``centre`` column."""
    assigned_df = points.dropna(subset=[group_col])
    return assigned_df.groupBy(group_col).agg(
        mean_vector("features", n_features).alias("centre")
    )


def compute_separation_metrics(
    points: DataFrame, group_col: str, n_features: int
) -> SeparationMetrics:
    """Compute the exact Calinski-Harabasz and Davies-Bouldin indices in two scans of the points."""
    centroids_df = broadcast_if_small(group_centres(points, group_col, n_features))
    dispersion_df = (
        points.join(centroids_df, group_col)
        .select(
            group_col,
            squared_distance("features", "centre", n_features).alias("square"),
        )
        .groupBy(group_col)
        .agg(
            count("*").alias("size"),
            F.sum("square").alias("within_ss"),
            avg(sqrt("square")).alias("scatter"),
        )
    )
    # Groups are compared pairwise, so there must be few enough for an unpartitioned window.
    group_index = row_number().over(Window.orderBy(group_col)).cast("long")
    groups_df = broadcast_if_small(
        dispersion_df.join(centroids_df, group_col).withColumn("a_order", group_index)
    )
    global_mean_sql = ", ".join(
        f"sum(size * centre[{i}]) / sum(size)" for i in range(n_features)
    )
    k, n, within_ss, global_mean = groups_df.selectExpr(
        "count(*)", "sum(size)", "sum(within_ss)", f"array({global_mean_sql})"
    ).first()
    if k < 2:
        return SeparationMetrics(n or 0, k, within_ss or 0.0, 0.0, None, None)
    between_ss, davies_bouldin = _compute_between_group_metrics(
        groups_df, k, global_mean
    )
    variance_ratio = (
        (between_ss / (k - 1)) / (within_ss / (n - k)) if within_ss else None
    )
    return SeparationMetrics(
        n, k, within_ss, between_ss, variance_ratio, davies_bouldin
    )


def _compute_between_group_metrics(
    groups_df: DataFrame, k: int, global_mean: Vector
) -> tuple[float, float | None]:
    """Compute the between-group sum of squares and the Davies-Bouldin index.

    The index averages, over all groups, the maximum ratio of combined scatter to centroid distance
    between that group and any other.
    """
    axis_df = groups_df.select(
        "a_order",
        struct("centre", "scatter").alias("a"),
        (col("size") * squared_distances("centre", [global_mean])[0]).alias(
            "between_ss"
        ),
    )
    pairs_df = (
        square_grid(axis_df, k)
        .filter("a_order != b_order")
        .withColumns({"own": col("a.centre"), "other": col("b.centre")})
        .withColumn("gap", sqrt(squared_distance("own", "other", len(global_mean))))
    )
    max_ratios_df = pairs_df.groupBy("a_order", "between_ss").agg(
        expr("max(try_divide(a.scatter + b.scatter, gap)) AS ratio"),
        F.min("gap").alias("gap"),
    )
    return tuple(
        max_ratios_df.agg(
            F.sum("between_ss"), when(F.min("gap") > 0, avg("ratio"))
        ).first()
    )


def silhouette(
    points: DataFrame,
    group_col: str,
    *,
    sample_size: int = SILHOUETTE_SAMPLE_SIZE,
    within_sample: bool = False,
    seed: int = DEFAULT_SEED,
) -> Silhouette:
    """Compute the mean silhouette score: exact up to ``sample_size`` points, otherwise estimated.

    A point scores ``(b - a) / max(a, b)``, where ``a`` is its mean distance to the rest of its
    group and ``b`` is its smallest mean distance to another group. Singletons score 0. A uniform
    sample is scored against all points, so the estimate is unbiased and the cost is linear in the
    number of points. With ``within_sample`` the sample is scored against itself, at a fixed cost.
    """
    reference_df = points.dropna(subset=[group_col]).select(
        "id", "features", col(group_col).alias("group")
    )
    sample = sample_by_key(
        reference_df, sample_size, "id", seed, "silhouette"
    ).toArrow()
    sample_df = points.sparkSession.createDataFrame(sample)
    if within_sample:
        reference_df = sample_df
    sizes_df = reference_df.groupBy("group").agg(count("*").alias("size"))
    groups_df = broadcast_if_small(sizes_df)
    k, n = groups_df.agg(count("*"), F.sum("size")).first()
    if k < 2:
        return Silhouette(n or 0, k, len(sample), None)

    # Partition by group, salting large groups, so each task emits partial sums for few groups.
    salt = pmod(xxhash64("id"), ceil(col("size") / MEMBERS_PER_TASK))
    n_cores = points.sparkSession.sparkContext.defaultParallelism
    sum_distances = partial(
        distance_sums, sample["draw_no"].to_numpy(), to_matrix(sample["features"])
    )
    distance_totals_df = (
        reference_df.join(groups_df, "group")
        .repartition(min(math.ceil(n / MEMBERS_PER_TASK), 4 * n_cores), "group", salt)
        .select("group", "features")
        .sortWithinPartitions("group")
        .mapInArrow(
            sum_distances,
            f"draw_no int, `group` {dict(reference_df.dtypes)['group']}, total double",
        )
        .groupBy("draw_no", "group")
        .agg(F.sum("total").alias("total"))
    )
    sample_groups_df = broadcast(
        sample_df.select("draw_no", col("group").alias("own_group"))
    )
    mean_distances_df = (
        distance_totals_df.join(sample_groups_df, "draw_no")
        .join(groups_df, "group")
        .groupBy("draw_no")
        .agg(
            expr(
                "max(try_divide(total, size - 1)) FILTER (WHERE `group` = own_group) AS a"
            ),
            expr("min(total / size) FILTER (WHERE `group` != own_group) AS b"),
        )
    )
    score = mean_distances_df.selectExpr(
        "avg(coalesce(try_divide(b - a, greatest(a, b)), 0))"
    ).first()[0]
    return Silhouette(n, k, len(sample), score)
