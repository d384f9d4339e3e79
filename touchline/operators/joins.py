"""Join helpers for enriching entities with facts, labels and attributes."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit

from touchline.functions.sql_text import quoted
from touchline.operators.columns import union_tables
from touchline.runtime import try_broadcast, broadcast_if_small, materialize

# A key is hot if it has at least MIN_HOT_ROWS rows and at least 1 / MAX_HOT_KEYS of all rows.
MIN_HOT_ROWS = 10_000
MAX_HOT_KEYS = 1000


def left_join_features(
    base: DataFrame, feature_dfs: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left join feature tables, each with one row per key, onto ``base``."""
    return reduce(lambda acc, df: acc.join(df, list(keys), "left"), feature_dfs, base)


def outer_join_features(
    feature_dfs: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Full outer join feature tables that have one row per key and share only the key columns.

    Uses a single aggregation, because chained outer joins would shuffle again at every join.
    """
    unioned = union_tables(feature_dfs)
    value_cols = [quoted(name) for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *(expr(f"max({name}) AS {name}") for name in value_cols)
    )


def flag_existence(
    df: DataFrame, events: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a flag that is 1 if the row's key exists in ``events``, else 0. No rows are added."""
    event_keys = events.select(*keys).distinct().withColumn(flag_col, lit(1))
    return df.join(event_keys, list(keys), "left").fillna(0, subset=[flag_col])


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Find keys (including null) with too many rows for one task, using a fixed-size sketch."""
    n_rows, top_keys = df.selectExpr(
        "count(*)", f"approx_top_k({quoted(key)}, {MAX_HOT_KEYS}, {4 * MAX_HOT_KEYS})"
    ).first()
    threshold = max(MIN_HOT_ROWS, n_rows / MAX_HOT_KEYS)
    return [value for value, count in top_keys if count >= threshold]


def skew_aware_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join to a large lookup table without letting skewed keys overload a task.

    Fact rows with hot keys are broadcast joined to their few matching lookup rows. Only the
    remaining fact rows are shuffled.
    """
    hot_keys = find_hot_keys(facts, key)
    if not hot_keys:
        return facts.join(lookup, key, how)
    is_hot = isnull(key) | col(key).isin(
        [value for value in hot_keys if value is not None]
    )
    hot_joined = facts.filter(is_hot).join(
        broadcast_if_small(lookup.filter(is_hot)), key, how
    )
    return facts.filter(~is_hot).join(lookup, key, how).unionByName(hot_joined)


class Dimension(NamedTuple):
    """A materialized lookup table reused across joins: broadcast if small, else checkpointed."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame) -> "Dimension":
        """Materialize ``table``, whose first column is the join key."""
        broadcast_df = try_broadcast(table)
        return (
            cls(materialize(table), False)
            if broadcast_df is None
            else cls(broadcast_df, True)
        )

    def join(
        self, facts: DataFrame, key: str, *value_cols: str, how: str = "inner"
    ) -> DataFrame:
        """Join to ``facts`` using the given column names. Handles key skew, except in streams."""
        renamed = self.table.toDF(key, *value_cols)
        if self.is_small or facts.isStreaming:
            return facts.join(renamed, key, how)
        return skew_aware_join(facts, renamed, key, how)


def dimension_join(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Broadcast join a usually small table, falling back to :func:`skew_aware_join` if large."""
    broadcast_df = try_broadcast(dimension)
    return (
        skew_aware_join(facts, dimension, key, how)
        if broadcast_df is None
        else facts.join(broadcast_df, key, how)
    )


def label_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join both endpoints of edges ``(source, target)`` to their labels in nodes ``(node, label)``.

    Returns ``(source_label, target_label, n)``, where ``n`` is the number of edges a row
    represents. Edges with an unmatched endpoint are dropped. Aggregating between the two joins
    limits skew: even the most frequent target has only one row per label.
    """
    source_label_counts = (
        skew_aware_join(edges, nodes.toDF("source", "source_label"), "source")
        .groupBy("target", "source_label")
        .agg(F.count("*").alias("n"))
    )
    return source_label_counts.join(
        nodes.toDF("target", "target_label"), "target"
    ).select("source_label", "target_label", "n")


def audit_foreign_key(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return one row of null, orphan and fan-out counts for joining ``foreign_key`` to ``key``.

    Both sides are aggregated per ID first, so the row-level join is never executed.
    """
    child_counts = child_df.groupBy(col(foreign_key).alias("id")).agg(
        F.count("*").alias("uses")
    )
    parent_counts = parent_df.groupBy(col(key).alias("id")).agg(
        F.count("*").alias("matches")
    )
    audit = child_counts.join(parent_counts, "id", "left").selectExpr(
        "sum(uses) AS n_rows",
        "sum(uses) FILTER (WHERE id IS NULL) AS n_null",
        "sum(uses) FILTER (WHERE id IS NOT NULL AND matches IS NULL) AS n_orphan_rows",
        "count(id) FILTER (WHERE matches IS NULL) AS n_orphan_ids",
        "sum(uses * matches) AS n_joined_rows",
        "max(uses) FILTER (WHERE id IS NOT NULL) AS max_rows_per_id",
    )
    return audit.fillna(0)


def as_of_join(
    periods: DataFrame,
    observations: DataFrame,
    key: str,
    period_col: str,
    value_col: str,
) -> DataFrame:
    """Add the maximum ``value_col`` as of each period to a table with one row per key and period.

    To get the latest value, use a struct whose first field is the timestamp. Observations are
    pre-aggregated to one row per key and period, so window partitions stay small however many
    observations a key has.
    """
    period_max = observations.groupBy(key, period_col).agg(
        F.max(value_col).alias(value_col)
    )
    running_window = Window.partitionBy(key).orderBy(period_col)
    return (
        union_tables([periods.withColumn("_asked", lit(True)), period_max])
        .withColumn(value_col, F.max(value_col).over(running_window))
        .filter("_asked")
        .drop("_asked")
    )
