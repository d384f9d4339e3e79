"""Association rule mining with one or two antecedents.

MLlib's FP-growth cannot limit itemset size, so its output grows exponentially on dense baskets at
low support. Rules with two antecedents only need itemsets of up to three items, so these are
counted level by level, Apriori-style, extending only the previous level's frequent itemsets.

The baskets containing an itemset are stored as bitmasks, with 64 baskets per ``word``. Extending
an itemset takes one bitwise AND per 64 baskets and never explodes a basket into its combinations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, expr

from touchline.operators.columns import union_tables
from touchline.operators.ranking import add_row_numbers
from touchline.runtime import materialize


def association_rules(
    df: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    min_support: float,
    min_confidence: float,
) -> DataFrame:
    """Mine association rules from a DataFrame with one or more rows per basket and item.

    Returns ``antecedent_1``, ``antecedent_2`` (greater than the first, or null), ``consequent``,
    ``n_baskets``, ``support``, ``confidence`` and ``lift``.
    """
    items_df = materialize(
        df.select(*basket_cols, col(item_col).alias("a")).dropna().distinct()
    )
    baskets_df = add_row_numbers(
        items_df.select(*basket_cols).distinct(), basket_cols, "basket_no"
    )
    n_baskets = max(baskets_df.count(), 1)

    def find_frequent_itemsets(masks_df: DataFrame, *item_cols: str) -> DataFrame:
        counts_df = masks_df.groupBy(*item_cols).agg(
            F.sum(bit_count("bits")).alias("n")
        )
        return counts_df.filter(col("n") / n_baskets >= min_support)

    item_masks_df = materialize(
        items_df.join(baskets_df, list(basket_cols))
        .groupBy(expr("basket_no DIV 64").alias("word"), "a")
        .agg(expr("bit_or(shiftleft(1L, int(basket_no % 64)))").alias("bits"))
    )
    singles_df = find_frequent_itemsets(item_masks_df, "a")
    pair_masks_df = _extend_itemsets(item_masks_df, singles_df, [], "a", "b")
    pairs_df = materialize(find_frequent_itemsets(pair_masks_df, "a", "b"))
    triples_df = find_frequent_itemsets(
        _extend_itemsets(pair_masks_df, pairs_df, ["a"], "b", "c"), "a", "b", "c"
    )

    pair_rules_df = _generate_candidate_rules(pairs_df, "ab").join(
        singles_df.toDF("antecedent_1", "n_given"), "antecedent_1"
    )
    triple_rules_df = _generate_candidate_rules(triples_df, "abc").join(
        pairs_df.toDF("antecedent_1", "antecedent_2", "n_given"),
        ["antecedent_1", "antecedent_2"],
    )
    confidence = col("n") / col("n_given")
    return (
        union_tables([pair_rules_df, triple_rules_df])
        .filter(confidence >= min_confidence)
        .join(singles_df.toDF("consequent", "n_consequent"), "consequent")
        .select(
            "antecedent_1",
            "antecedent_2",
            "consequent",
            col("n").alias("n_baskets"),
            (col("n") / n_baskets).alias("support"),
            confidence.alias("confidence"),
            (confidence / (col("n_consequent") / n_baskets)).alias("lift"),
        )
    )


def _extend_itemsets(
    masks_df: DataFrame,
    frequent_df: DataFrame,
    prefix_cols: Sequence[str],
    last_col: str,
    new_col: str,
) -> DataFrame:
    """Build candidate bitmasks by joining frequent itemsets that differ only in their last item."""
    left_df = masks_df.join(frequent_df, [*prefix_cols, last_col], "left_semi")
    right_df = left_df.withColumnsRenamed({last_col: new_col, "bits": "partner_bits"})
    # The self-join fans out, so repartition across all cores even when the input is small.
    n_partitions = masks_df.sparkSession.sparkContext.defaultParallelism
    return (
        left_df.repartition(n_partitions, "word", *prefix_cols)
        .join(right_df, ["word", *prefix_cols])
        .filter(col(last_col) < col(new_col))
        .selectExpr(
            "word", *prefix_cols, last_col, new_col, "bits & partner_bits AS bits"
        )
        .filter("bits != 0")
    )


def _generate_candidate_rules(
    itemsets_df: DataFrame, item_cols: Sequence[str]
) -> DataFrame:
    """Generate one candidate rule per item in each itemset, with that item as the consequent."""

    def build_rule_sql(consequent: str) -> str:
        antecedents = [name for name in item_cols if name != consequent]
        fields = [
            f"{name} AS antecedent_{i}" for i, name in enumerate(antecedents, start=1)
        ]
        return f"struct({', '.join(fields)}, {consequent} AS consequent)"

    return itemsets_df.selectExpr(
        f"inline(array({', '.join(map(build_rule_sql, item_cols))}))", "n"
    )
