"""Per-entity totals and per-label counts. Sums ignore nulls and NaN.

All aggregations use map-side partial aggregation, so even a heavily skewed key contributes only
one row per task to the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, when

from touchline.functions.sql_text import quoted
from touchline.runtime import create_local_df

SeasonBound = int | str


def _total(measure: str, alias: str, condition: str = "true") -> Column:
    value_sql = (
        f"if({condition}, coalesce(nanvl(double({quoted(measure)}), 0D), 0D), 0D)"
    )
    return expr(f"sum({value_sql}) AS {quoted(alias)}")


def sums(measures: Sequence[str]) -> list[Column]:
    """Build a sum expression per measure, keeping its name and treating missing values as 0."""
    return [_total(measure, measure) for measure in measures]


def totals(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum each measure per key, treating missing values as 0."""
    return df.groupBy(*keys).agg(*sums(measures))


def career_totals(df: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and ``<measure>_total`` per key. A total with no values stays null."""
    total_exprs = [
        expr(
            f"sum(nanvl(double({quoted(measure)}), NULL)) AS {quoted(f'{measure}_total')}"
        )
        for measure in measures
    ]
    return df.groupBy(key).agg(count("*").alias("n_rows"), *total_exprs)


def trailing_sums(
    measures: Sequence[str],
    season_col: str,
    end: SeasonBound,
    window_sizes: Mapping[str, int],
) -> list[Column]:
    """Build expressions that sum each measure over trailing windows ending at ``end``, inclusive.

    ``window_sizes`` maps a name template such as ``"{}_3yr"`` to a number of seasons. ``end`` is a
    season or a SQL expression for one. All windows are computed in a single pass.
    """
    return [
        _total(
            measure,
            template.format(measure),
            f"{quoted(season_col)} > ({end}) - {size} AND {quoted(season_col)} <= ({end})",
        )
        for template, size in window_sizes.items()
        for measure in measures
    ]


def single_season_sums(
    measures: Sequence[str], season_col: str, years: Sequence[int], end: int
) -> list[Column]:
    """Build ``season_<year>_<measure>`` sums. Years after ``end`` are 0 to prevent data leakage."""
    return [
        _total(
            measure,
            f"season_{year}_{measure}",
            f"{quoted(season_col)} = {year} AND {year <= end}",
        )
        for year in years
        for measure in measures
    ]


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column."""
    return df.select(column).dropna().distinct()


def group_means(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` and the mean of each given column per group."""
    return df.groupBy(group_col).agg(
        count("*").alias("n"), *(avg(name).alias(name) for name in columns)
    )


def class_balance(df: DataFrame, label_col: str) -> DataFrame:
    """Summarize a 0/1 label as ``n_rows``, ``n_positive``, ``n_negative`` and ``positive_rate``."""
    return df.agg(
        count("*").alias("n_rows"),
        count_if(col(label_col) == 1).alias("n_positive"),
        count_if(col(label_col) == 0).alias("n_negative"),
        avg(label_col).alias("positive_rate"),
    )


def label_distribution(
    df: DataFrame, label_col: str, labels: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the 1-based ``place``, ``n`` and ``percent`` of each of ``labels``, even if unused."""
    count_expr = F.sum(weight) if weight else count("*")
    known_label = when(col(label_col).isin(list(labels)), col(label_col))
    counts = dict(df.groupBy(known_label).agg(count_expr).collect())
    total = sum(counts.values()) or 1
    rows = [
        (label, position, counts.get(label, 0), 100 * counts.get(label, 0) / total)
        for position, label in enumerate(labels, start=1)
    ]
    schema = f"{quoted(label_col)} string, place int, n bigint, percent double"
    return create_local_df(df.sparkSession, rows, schema)
