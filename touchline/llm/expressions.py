"""Column expressions for text processing, using only Spark built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    lit,
    regexp_extract_all,
    sha2,
    substring,
    transform,
    unhex,
)

# Matches a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def encode_utf8(text: Column | str) -> Column:
    """Encode the text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize the text into an ordered array of words."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression inside a lambda for every element, which would make processing
    quadratic in the text length. Binding it to a lambda argument reduces each use to a lookup.
    """
    return transform(array(value), lambda x: body(x))[0]


def shingles(tokens: Column, size: int) -> Column:
    """Return all space-joined n-grams of ``size`` words. Bind ``tokens`` with :func:`let` first."""
    first_tokens = F.slice(tokens, 1, greatest(F.size(tokens) - (size - 1), lit(0)))
    return transform(
        first_tokens,
        lambda first, i: concat_ws(
            " ", first, *(tokens[i + n] for n in range(1, size))
        ),
    )


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def min_count_for_fraction(count: Column, fraction: float) -> Column:
    """Return ``ceil(count * fraction)``, with a tolerance for floating-point error."""
    return ceil(count * fraction - 1e-9).cast("int")


def row_key(id_column: str, text: Column | str) -> Column:
    """Hash a row's id and text into a 128-bit key that tolerates null or duplicate ids."""
    id_string = null_to_empty(col(id_column).cast("string"))
    digest = sha2(concat(id_string, lit(":"), null_to_empty(text)), 256)
    return unhex(substring(digest, 1, 32))
