"""Projections and filters. None of them triggers a shuffle or a Spark job."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, struct

from touchline.functions.sql_text import double, quoted
from touchline.functions.text import stripped_or_null


class MissingColumnError(ValueError):
    """Raised when a DataFrame is missing a required column."""


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, dtype in df.dtypes if dtype == "string"]


def select_columns(
    df: DataFrame, columns: Sequence[str], *, strict: bool = True
) -> DataFrame:
    """Select the given columns. With ``strict=False``, skip missing columns instead of raising."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing and strict:
        raise MissingColumnError(f"columns {missing} not found among {df.columns}")
    return df.select(*(name for name in columns if name in existing))


def conform_columns(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Project ``df`` onto canonical column names, using the first alias that exists for each."""
    projections = []
    for canonical_name, candidates in aliases.items():
        matches = [name for name in candidates if name in df.columns]
        if not matches:
            raise MissingColumnError(
                f"no column for {canonical_name}: expected one of {list(candidates)}, found {df.columns}"
            )
        projections.append(col(matches[0]).alias(canonical_name))
    return df.select(*projections)


def name_contains(name: str, keywords: Iterable[str]) -> bool:
    """Return whether a column name contains any of the lowercase keywords, ignoring its case."""
    return any(keyword in name.lower() for keyword in keywords)


def drop_columns_by_name(
    df: DataFrame, keywords: Sequence[str], extra_cols: Iterable[str] = ()
) -> DataFrame:
    """Drop the columns whose name contains a keyword, plus those in ``extra_cols``."""
    return df.drop(
        *(name for name in df.columns if name_contains(name, keywords)), *extra_cols
    )


def map_columns(
    df: DataFrame, columns: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``transform`` to each given column, replacing the original."""
    return df.withColumns({name: transform(col(quoted(name))) for name in columns})


def drop_null_or_blank(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim the given string columns and drop rows where any given column is null or blank."""
    string_cols = [name for name in text_columns(df) if name in columns]
    return map_columns(df, string_cols, stripped_or_null).dropna(subset=list(columns))


def fill_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls and NaN with 0 in the given numeric columns."""
    return df.fillna(0, subset=list(columns))


def filter_active(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Zero-fill the given numeric columns and keep the rows where their sum is positive."""
    return fill_zero(df, columns).filter(" + ".join(map(quoted, columns)) + " > 0")


def affix_columns(
    df: DataFrame, keys: Sequence[str], *, prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Add a prefix and suffix to non-key columns to avoid collisions when joining feature sets."""
    return df.toDF(
        *(name if name in keys else f"{prefix}{name}{suffix}" for name in df.columns)
    )


def feature_vector(columns: Sequence[str]) -> Column:
    """Combine the given columns, in order, into an array of doubles."""
    return expr(f"cast(array({', '.join(map(quoted, columns))}) AS array<double>)")


def assemble_features(
    df: DataFrame, key: str, feature_cols: Sequence[str], *extra_cols: Column | str
) -> DataFrame:
    """Build ``(id, features, *extra_cols)`` points for the clustering and neighbour operators."""
    return df.select(
        col(key).alias("id"),
        feature_vector(feature_cols).alias("features"),
        *extra_cols,
    )


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, evaluating each expensive expression only once per row.

    Predicate pushdown inlines a projected expression into every filter that references it.
    Generator output is not inlined, so the columns are produced by a single-row ``explode``.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    exploded_df = df.withColumn("_once", explode(array(fields)))
    return exploded_df.withColumns({name: col("_once")[name] for name in columns}).drop(
        "_once"
    )


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``source_col`` column that identifies each row's source."""
    return union_tables(
        df.select(lit(key).alias(source_col), "*") for key, df in dfs.items()
    )


def melt_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the given columns into ``(position, value)`` rows, indexed by order in ``columns``.

    Values are cast to double and NaN becomes null. The long format lets one small aggregation
    handle any number of columns.
    """
    values_sql = ", ".join(f"nanvl(double({quoted(name)}), NULL)" for name in columns)
    return df.selectExpr(f"posexplode(array({values_sql})) AS (position, value)")


def lookup_by_position(values: Sequence[float | None]) -> Column:
    """Look up ``values[position]`` for each row produced by :func:`melt_numeric_columns`."""
    literals = ", ".join(
        "double(NULL)" if value is None else double(value) for value in values
    )
    return expr(f"array({literals})[position]")
