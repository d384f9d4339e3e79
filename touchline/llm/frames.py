"""Helpers for adding operator results to a DataFrame with an arbitrary schema."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from touchline.functions.sql_text import quoted

JoinFunction = Callable[[DataFrame, DataFrame, str, str], DataFrame]


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting any columns with the same names."""
    name = unused_column_name(df, "record")
    struct_df = df.withColumn(name, struct_col)
    fields = struct_df.schema[name].dataType.names
    return struct_df.withColumns({field: col(name)[field] for field in fields}).drop(
        name
    )


def _default_join(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    return left.join(right, key, how)


def enrich_by_key(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    build_struct: Callable[[Column], Column],
    join: JoinFunction = _default_join,
) -> DataFrame:
    """Left join ``df`` on ``key`` to ``lookup_df``, a two-column table of unique keys and values.

    ``build_struct`` maps the value, which is null for unmatched keys, to a struct of columns to add.
    """
    key_name = unused_column_name(df, "key")
    value_name = unused_column_name(df, "value")
    renamed_df = lookup_df.toDF(key_name, value_name)
    joined_df = join(df.withColumn(key_name, key), renamed_df, key_name, "left")
    return with_struct_fields(joined_df, build_struct(col(value_name))).drop(
        key_name, value_name
    )


def apply_preserving_schema(
    df: DataFrame,
    input_columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a transform that filters rows or modifies ``input_columns``, then restore the schema.

    The other columns are packed into a struct, so they are preserved even if the transform adds
    columns with the same names.
    """
    struct_name = unused_column_name(df, "rest")
    passthrough_columns = [
        col(quoted(name)) for name in df.columns if name not in input_columns
    ]
    result_df = transform(
        df.select(*input_columns, struct(*passthrough_columns).alias(struct_name))
    )
    return result_df.select(
        *(
            col(name) if name in input_columns else col(struct_name)[name].alias(name)
            for name in df.columns
        )
    )
