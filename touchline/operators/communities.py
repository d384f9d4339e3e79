"""Community detection on a weighted bipartite graph by greedy modularity optimization.

Each ``a`` node starts in the community of the ``b`` node on its heaviest edge. At each level,
communities then merge into the larger neighbour with the highest modularity gain, and the graph is
coarsened. Merges run in parallel, but each target accepts its candidates in order and only while
each one still increases modularity. A final refinement pass reassigns the nodes of each side, which
corrects nodes initially assigned to a hub. No step decreases modularity, and all moves follow
edges, so a community never spans two connected components.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, xxhash64

from touchline.operators.joins import Dimension
from touchline.operators.ranking import add_running_totals, top_n_rows
from touchline.runtime import materialize
from touchline.sources.scratch import scratch_tables

# Stop merging after the first level whose modularity gain is at or below this threshold.
MIN_MODULARITY_GAIN = 0.005


class Communities(NamedTuple):
    """``nodes`` holds the ``weight`` and ``community`` per ``side`` (a or b) and ``node``."""

    nodes: DataFrame
    modularity: float | None


class _ModularityStats(NamedTuple):
    """The ``volume`` of each ``community``, the total volume, and the modularity."""

    volumes: Dimension
    total: float | None
    modularity: float | None


def bipartite_communities(
    edges: DataFrame, min_gain: float = MIN_MODULARITY_GAIN
) -> Communities:
    """Detect communities in the edge list ``(a, b, n)``. The result is independent of row order."""
    edges = materialize(edges.withColumn("b_community", xxhash64("b")))
    heaviest_edges = top_n_rows(edges, 1, [desc("n"), "b"], by=["a"])
    edges = edges.join(
        heaviest_edges.selectExpr("a", "b_community AS a_community"), "a"
    )
    edges, stats = _merge_by_levels(edges, min_gain)
    for side, other_side in ("ab", "ba") if stats.total else ():
        reassigned = materialize(_reassign_nodes(edges, stats, side, other_side))
        new_stats = _compute_modularity(_links(reassigned))
        if new_stats.modularity > stats.modularity:
            edges, stats = reassigned, new_stats

    stack_expr = (
        "stack(2, 'a', a, a_community, 'b', b, b_community) AS (side, node, community)"
    )
    nodes = edges.selectExpr(stack_expr, "n").groupBy("side", "node", "community")
    return Communities(nodes.agg(F.sum("n").alias("weight")), stats.modularity)


def _links(edges: DataFrame) -> DataFrame:
    """Convert each edge to two links between its endpoints' communities, one per direction."""
    stack_expr = "stack(2, a_community, b_community, b_community, a_community) AS (community, neighbour)"
    return edges.selectExpr(stack_expr, "n")


def _aggregate_links(links: DataFrame) -> DataFrame:
    return links.groupBy("community", "neighbour").agg(F.sum("n").alias("n"))


def _compute_modularity(links: DataFrame) -> _ModularityStats:
    """Compute modularity using exact sums, so summation order cannot affect comparisons."""
    volumes = Dimension.of(
        links.groupBy("community").agg(
            expr("sum(n) AS volume"),
            expr("sum(if(community = neighbour, n, 0)) AS inside"),
        )
    )
    total_volume, internal_weight, sum_of_squares = volumes.table.selectExpr(
        "sum(volume)", "sum(inside)", "sum(cast(volume AS decimal(19)) * volume)"
    ).first()
    modularity = (
        internal_weight / total_volume - int(sum_of_squares) / total_volume**2
        if total_volume
        else None
    )
    double_volumes = volumes.table.selectExpr("community", "double(volume) AS volume")
    return _ModularityStats(
        volumes._replace(table=double_volumes), total_volume, modularity
    )


def _merge_by_levels(
    edges: DataFrame, min_gain: float
) -> tuple[DataFrame, _ModularityStats]:
    """Merge communities on the coarsened graph, then relabel the edges once at the end."""
    with scratch_tables(edges.sparkSession) as scratch:
        links = scratch.save(_aggregate_links(_links(edges)))
        stats = _compute_modularity(links)
        mapping = stats.volumes.table.selectExpr("community AS origin", "community")
        while stats.total:
            merges = Dimension.of(_choose_merges(links, stats))
            mapping = scratch.save(_relabel_communities(mapping, merges, "community"))
            links = scratch.save(
                _aggregate_links(
                    _relabel_communities(links, merges, "community", "neighbour")
                )
            )
            previous_stats, stats = stats, _compute_modularity(links)
            if stats.modularity - previous_stats.modularity <= min_gain:
                break
        relabelled = _relabel_communities(
            edges, Dimension.of(mapping), "a_community", "b_community"
        )
    return materialize(relabelled), stats


def _choose_merges(links: DataFrame, stats: _ModularityStats) -> DataFrame:
    """Return this level's merges of ``community`` into target ``host``. Targets never move."""
    volumes, total_volume, _ = stats
    links_with_volume = volumes.join(
        links.withColumnRenamed("neighbour", "host"), "community", "volume"
    )
    candidates = (
        volumes.join(links_with_volume, "host", "host_volume")
        .filter("(volume, community) < (host_volume, host)")
        .withColumn(
            "gain", col("n") - col("volume") * col("host_volume") / total_volume
        )
        .filter("gain > 0")
    )
    best_merges = top_n_rows(candidates, 1, [desc("gain"), "host"], by=["community"])
    targets = best_merges.selectExpr("host AS community").distinct()
    ranked_merges = add_running_totals(
        best_merges.join(targets, "community", "left_anti"),
        [desc(col("n") / col("volume")), "community"],
        "volume",
        "ahead",
        by=["host"],
    )
    marginal_gain = (
        col("n") - col("volume") * (col("host_volume") + col("ahead")) / total_volume
    )
    return ranked_merges.filter(marginal_gain > 0).select("community", "host")


def _relabel_communities(df: DataFrame, mapping: Dimension, *columns: str) -> DataFrame:
    """Remap the community IDs in ``columns``, leaving unmapped IDs unchanged."""
    for column in columns:
        joined = mapping.join(df, column, "_to", how="left")
        df = joined.withColumn(column, coalesce("_to", column)).select(df.columns)
    return df


def _reassign_nodes(
    edges: DataFrame, stats: _ModularityStats, side: str, other_side: str
) -> DataFrame:
    """Assign each node on one side to the neighbouring community with the highest gain."""
    community_col = f"{side}_community"
    node_links = edges.groupBy(
        side, community_col, col(f"{other_side}_community").alias("community")
    ).agg(F.sum("n").alias("n"))
    degrees = node_links.groupBy(side).agg(F.sum("n").alias("degree"))
    volume_without_node = expr(f"volume - if(community = {community_col}, degree, 0)")
    gain = col("n") - col("degree") * volume_without_node / stats.total
    candidates = stats.volumes.join(node_links, "community", "volume").join(
        degrees, side
    )
    assignments = top_n_rows(candidates, 1, [desc(gain), "community"], by=[side])
    return edges.drop(community_col).join(
        assignments.select(side, col("community").alias(community_col)), side
    )
