"""Whitespace normalization for manually entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    lit,
    nullif,
    regexp_replace,
    sort_array,
    split,
    transform,
    trim,
)

# The code points that have the Unicode White_Space property.
WHITE_SPACE_CODES = (
    *range(0x0009, 0x000E),
    0x0020,
    0x0085,
    0x00A0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, WHITE_SPACE_CODES))


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of Unicode whitespace with a single space and trim the result."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def stripped_or_null(text: Column | str) -> Column:
    """Strip whitespace, returning null if the result is empty."""
    return nullif(strip_whitespace(text), lit(""))


def collapse_whitespace_or_null(text: Column | str) -> Column:
    """Collapse whitespace, returning null if the result is empty."""
    return nullif(collapse_whitespace(text), lit(""))


def split_items(text: Column | str, separator: str) -> Column:
    """Split a delimited field into a sorted array of distinct, stripped, non-empty items."""
    items = transform(
        split(text, rf"\Q{separator}\E"), lambda item: strip_whitespace(item)
    )
    return sort_array(array_distinct(array_remove(items, "")))
