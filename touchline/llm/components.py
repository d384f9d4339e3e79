"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least

from touchline.operators.joins import skew_aware_join
from touchline.runtime import run_concurrently
from touchline.sources.scratch import ScratchTableWriter


def _relabel_components(df: DataFrame, column: str, label_map: DataFrame) -> DataFrame:
    joined_df = skew_aware_join(df, label_map.toDF(column, "new_name"), column, "left")
    return joined_df.withColumn(column, coalesce("new_name", column)).select(
        *df.columns
    )


def _contract_graph(
    labels: DataFrame, edges: DataFrame, scratch: ScratchTableWriter
) -> list[DataFrame]:
    """Relabel each component with the minimum label among itself and its neighbours."""
    symmetric_edges = edges.union(edges.select("right", "left"))
    label_map = scratch.save(
        symmetric_edges.groupBy("left").agg(F.min(least("left", "right")).alias("name"))
    )

    def contract_edges() -> DataFrame:
        left_relabelled = scratch.save(_relabel_components(edges, "left", label_map))
        relabelled = _relabel_components(left_relabelled, "right", label_map).filter(
            col("left") != col("right")
        )
        return scratch.save(relabelled.distinct())

    return run_concurrently(
        labels.sparkSession,
        lambda: scratch.save(_relabel_components(labels, "component", label_map)),
        contract_edges,
    )


def merge_components(
    labels: DataFrame, edges: DataFrame, scratch: ScratchTableWriter
) -> DataFrame:
    """Relabel ``component`` so that components connected by ``(left, right)`` edges are merged.

    Each iteration contracts the graph. With randomly ordered labels, even a long chain converges
    in a logarithmic number of iterations. A skewed component that holds most of the edges is
    handled with a broadcast join.
    """
    while not edges.isEmpty():
        labels, edges = _contract_graph(labels, edges, scratch)
    return labels
