"""Column profiling: missing values, frequencies, moments and histograms.

Each profile uses map-side aggregation, so only partial aggregates are shuffled, not raw rows.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    posexplode,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from touchline.functions.sql_text import double, quoted, string
from touchline.functions.text import collapse_whitespace_or_null
from touchline.operators.columns import melt_numeric_columns, union_tables, text_columns
from touchline.operators.quantiles import MEDIAN, Distributions
from touchline.runtime import create_local_df, run_concurrently

MISSING_CATEGORY = "(missing)"
BLANK_PATTERN = r"(?U)\A\s*+\z"
QUARTILES = (0.25, 0.5, 0.75)


class Moments(NamedTuple):
    """Summary statistics for a column. All fields except ``n`` are None if it has no values."""

    n: int = 0
    mean: float | None = None
    variance: float | None = None
    skewness: float | None = None
    low: float | None = None
    high: float | None = None

    @property
    def sample_std(self) -> float | None:
        """The standard deviation with ``n - 1`` degrees of freedom."""
        return math.sqrt(self.variance * self.n / (self.n - 1)) if self.n > 1 else None


def is_missing(df: DataFrame, name: str) -> str:
    """Return a SQL predicate that is true where the column is null or NaN."""
    column = quoted(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return f"({column} IS NULL OR isnan({column}))"
    return f"({column} IS NULL)"


def missing_profile(df: DataFrame) -> DataFrame:
    """Compute per-column ``n_rows``, ``n_missing`` (null/NaN), ``n_blank`` and ``missing_rate``."""
    text_cols = text_columns(df)

    def summary_expr(name: str) -> str:
        n_blank = (
            f"count_if({quoted(name)} RLIKE {string(BLANK_PATTERN)})"
            if name in text_cols
            else "0L"
        )
        return f"""struct({string(name)} AS column_name, count(*) AS n_rows,
            count_if({is_missing(df, name)}) AS n_missing, {n_blank} AS n_blank)"""

    summaries = df.selectExpr(
        f"array({', '.join(map(summary_expr, df.columns))}) AS summaries"
    )
    return summaries.select(inline("summaries")).withColumn(
        "missing_rate", try_divide("n_missing", "n_rows")
    )


def summarize_columns(df: DataFrame, measure_cols: Sequence[str]) -> DataFrame:
    """Compute per-column ``n_rows``, ``n_null`` and, for strings, the total length ``n_chars``.

    ``measure_cols`` also get ``mean``, ``min`` and ``max``, with dates as days since 1970-01-01.
    """

    def summary_expr(name: str, dtype: str) -> str:
        column = quoted(name)
        numeric_expr = f"unix_date({column})" if dtype == "date" else column
        measure = numeric_expr if name in measure_cols else "NULL"
        n_chars = f"coalesce(sum(length({column})), 0)" if dtype == "string" else "NULL"
        return f"""struct({string(name)} AS column_name, count(*) AS n_rows,
            count(*) - count({column}) AS n_null, avg(double({measure})) AS mean,
            min(double({measure})) AS min, max(double({measure})) AS max,
            bigint({n_chars}) AS n_chars)"""

    summaries = ", ".join(summary_expr(name, dtype) for name, dtype in df.dtypes)
    return df.selectExpr(f"array({summaries}) AS summaries").select(inline("summaries"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute per-column ``n_rows``, ``n_missing``, exact ``n_distinct`` and string ``n_chars``."""

    def cell_expr(name: str) -> str:
        """Wrap a value in a struct. Separate numeric fields are cheaper than casting to string."""
        dtype = df.schema[name].dataType
        fields = dict.fromkeys(("whole", "real", "text"), "NULL")
        if isinstance(dtype, IntegralType):
            fields["whole"] = quoted(name)
        elif isinstance(dtype, (DoubleType, FloatType)):
            fields["real"] = f"nanvl({quoted(name)}, NULL)"
        else:
            fields["text"] = quoted(name)
        return (
            "(bigint({whole}) whole, double({real}) real, string({text}) text)".format(
                **fields
            )
        )

    has_value = "whole IS NOT NULL OR real IS NOT NULL OR text IS NOT NULL"
    counts = (
        df.selectExpr(
            f"posexplode(array({', '.join(map(cell_expr, df.columns))})) AS (position, cell)"
        )
        .groupBy("position", "cell.whole", "cell.real", "cell.text")
        .count()
    )
    # Add a zero count per column so that an empty input still yields one row per column.
    zero_counts = create_local_df(
        df.sparkSession,
        [(position, 0) for position in range(len(df.columns))],
        "position int, count bigint",
    )
    column_name = lit(df.columns)[col("position")]
    n_chars = when(
        column_name.isin(text_columns(df)),
        F.expr("coalesce(sum(count * length(text)), 0)"),
    )
    return (
        union_tables([counts, zero_counts.coalesce(1)])
        .groupBy("position")
        .agg(
            column_name.alias("column_name"),
            F.expr("sum(count) AS n_rows"),
            F.expr(f"sum(if({has_value}, 0, count)) AS n_missing"),
            F.expr(f"count_if({has_value}) AS n_distinct"),
            n_chars.alias("n_chars"),
        )
        .drop("position")
    )


def category_frequencies(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute the row count ``n`` and ``share`` per ``variable`` and normalized ``category``."""
    string_df = df.select(*(col(name).cast("string") for name in names))
    by_raw_value = string_df.unpivot([], list(names), "variable", "text").groupBy(
        "variable", "text"
    )
    category = coalesce(collapse_whitespace_or_null("text"), lit(MISSING_CATEGORY))
    return (
        by_raw_value.count()
        .groupBy("variable", category.alias("category"))
        .agg(F.sum("count").alias("n"))
        .withColumn("share", col("n") / df.agg(count("*")).scalar())
    )


def compute_moments(df: DataFrame, names: Sequence[str]) -> dict[str, Moments]:
    """Compute the population moments of each column, ignoring nulls and NaN."""
    agg_funcs = (count, avg, var_pop, F.skewness, F.min, F.max)
    melted = melt_numeric_columns(df, names)
    moments = dict.fromkeys(names, Moments())
    for row in (
        melted.groupBy("position").agg(*(func("value") for func in agg_funcs)).collect()
    ):
        stats = Moments(*row[1:])
        if stats.n and stats.low == stats.high:
            # Floating-point error can give a constant column a tiny non-zero variance.
            stats = stats._replace(mean=stats.low, variance=0.0, skewness=None)
        moments[names[row[0]]] = stats
    return moments


def _compute_moments_and_quantiles(
    df: DataFrame, names: Sequence[str], probabilities: Sequence[float]
) -> list[tuple[str, Moments, list[float | None]]]:
    moments, quantiles = run_concurrently(
        df.sparkSession,
        lambda: compute_moments(df, names),
        lambda: Distributions(df, names).quantiles(probabilities),
    )
    return [(name, moments[name], quantiles[name]) for name in names]


def distribution_shape(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute count, mean, exact median, sample stddev, skewness and range per ``variable``."""
    rows = [
        (
            name,
            stats.n,
            stats.mean,
            median,
            stats.sample_std,
            stats.skewness,
            stats.low,
            stats.high,
        )
        for name, stats, (median,) in _compute_moments_and_quantiles(
            df, names, [MEDIAN]
        )
    ]
    schema = """variable string, n bigint, mean double, median double, std double,
        skewness double, min double, max double"""
    return create_local_df(df.sparkSession, rows, schema)


def describe_features(
    df: DataFrame, names: Sequence[str], decimals: int = 3
) -> DataFrame:
    """Compute count, mean, sample stddev, range and exact quartiles per ``feature``, rounded."""

    def round_value(value: float | None) -> float | None:
        return None if value is None else round(value, decimals) + 0.0

    rows = [
        (
            name,
            stats.n,
            *map(
                round_value,
                (stats.mean, stats.sample_std, stats.low, *quartiles, stats.high),
            ),
        )
        for name, stats, quartiles in _compute_moments_and_quantiles(
            df, names, QUARTILES
        )
    ]
    schema = """feature string, n bigint, mean double, std double, min double, q25 double,
        median double, q75 double, max double"""
    return create_local_df(df.sparkSession, rows, schema)


def compute_column_ranges(
    df: DataFrame, names: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return ``(min, max)`` for each column, omitting columns with no values."""
    value_exprs = [f"nanvl(double({quoted(name)}), NULL)" for name in names]
    ranges = df.selectExpr(
        *(f"array(min({expr}), max({expr}))" for expr in value_exprs)
    ).first()
    return {
        name: (low, high) for name, (low, high) in zip(names, ranges) if low is not None
    }


def _assign_bins(
    df: DataFrame, ranges: Mapping[str, tuple[float, float]], bins: int
) -> DataFrame:
    """Map the columns in ``ranges`` to equal-width bin indices, with null for missing values."""

    def bin_expr(name: str) -> str:
        low, high = ranges[name]
        scaled = (
            f"{bins} * ({quoted(name)} - {double(low)}) / {double(high - low or 1.0)}"
        )
        return f"if({is_missing(df, name)}, NULL, floor(least({scaled}, {bins - 1})))"

    return df.selectExpr(*map(bin_expr, ranges)).toDF(*ranges)


def _as_array(names: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(map(quoted, names)) or 'bigint(NULL)'})")


def compute_histograms(
    df: DataFrame, names: Sequence[str], bins: int = 20
) -> DataFrame:
    """Compute edges and count ``n`` per ``variable`` and equal-width ``bin``, including empty bins.

    The last bin includes its upper edge. A constant variable has one bin, and a variable with no
    values has none.
    """
    ranges = compute_column_ranges(df, names)
    binned = _assign_bins(df, ranges, bins).select(posexplode(_as_array(ranges)))
    counts = {
        row[:2]: row[2] for row in binned.groupBy(*binned.columns).count().collect()
    }
    rows = []
    for position, (name, (low, high)) in enumerate(ranges.items()):
        edges = [low + i * (high - low) / bins for i in range(bins + 1)]
        for i in range(bins if low < high else 1):
            rows.append((name, i, edges[i], edges[i + 1], counts.get((position, i), 0)))
    schema = "variable string, bin int, lower double, upper double, n bigint"
    return create_local_df(df.sparkSession, rows, schema)


def compute_pair_density(
    df: DataFrame, names: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute a 2D histogram for every pair of columns as ``(a, b, bin_a, bin_b, n)``.

    Rows are pre-aggregated by bin combination, which has low cardinality, and only those
    combinations are exploded into column pairs.
    """
    ranges = compute_column_ranges(df, sorted(names))
    bin_counts = _assign_bins(df, ranges, bins).groupBy(*map(quoted, ranges)).count()
    column_names = lit(list(ranges)).cast("array<string>")
    return (
        bin_counts.select("*", posexplode(_as_array(ranges)).alias("_i", "_bin_a"))
        .select("*", posexplode(_as_array(ranges)).alias("_j", "_bin_b"))
        .filter("_i < _j AND _bin_a IS NOT NULL AND _bin_b IS NOT NULL")
        .groupBy("_i", "_j", "_bin_a", "_bin_b")
        .agg(F.sum("count").alias("n"))
        .select(
            column_names[col("_i")].alias("a"),
            column_names[col("_j")].alias("b"),
            col("_bin_a").cast("int").alias("bin_a"),
            col("_bin_b").cast("int").alias("bin_b"),
            "n",
        )
    )
