"""Parse numbers and dates from strings. Unparseable input returns null instead of raising."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nanvl,
    nullif,
    regexp_extract,
    regexp_like,
    regexp_replace,
    try_to_date,
    when,
)

# An optional sign and digits with at most one decimal point.
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)"
# A decimal with an optional exponent.
NUMBER_PATTERN = rf"{DECIMAL_PATTERN}(?:[eE][+-]?+[0-9]++)?+"
# Non-numeric characters such as currency symbols, units and thousands separators.
NOT_NUMERIC_PATTERN = r"[^0-9.+-]+"
# A full-string match of yyyy-MM-dd. Year 0000 is rejected because the calendar has no year 0.
ISO_DAY_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Validation regex for each date format field. Spark's parser on its own is case-insensitive.
DATE_FORMAT_FIELDS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMMM": "[A-Z][a-z]+",
    "MMM": "[A-Z][a-z]{2}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}


def first_match(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract ``group`` from the first match of ``pattern``, or null if unmatched or empty."""
    return nullif(regexp_extract(text, pattern, group), lit(""))


def parse_number(text: Column | str) -> Column:
    """Parse a double after stripping everything except digits, signs and decimal points.

    ``EUR 1,200.50`` returns 1200.5. Units are not interpreted, so ``1.5m`` returns 1.5.
    """
    stripped = regexp_replace(text, NOT_NUMERIC_PATTERN, "")
    return first_match(stripped, rf"\A{DECIMAL_PATTERN}\z").cast("double")


def _date_format_to_regex(date_format: str) -> str:
    """Convert a date format to an anchored regex. Unrecognized fields become wildcards."""

    def token_to_regex(token: re.Match) -> str:
        return (
            DATE_FORMAT_FIELDS.get(token[0], ".*?")
            if token["field"]
            else re.escape(token[0])
        )

    return (
        r"\A"
        + re.sub(r"(?P<field>'[^']*'|([A-Za-z])\2*)|.", token_to_regex, date_format)
        + r"\z"
    )


def parse_day(text: Column | str, layouts: Sequence[str] = ()) -> Column:
    """Parse a valid date that exactly matches ``yyyy-MM-dd`` or a format in ``layouts``."""
    candidates = [when(regexp_like(text, lit(ISO_DAY_PATTERN)), try_to_date(text))]
    for date_format in layouts:
        matches_format = regexp_like(text, lit(_date_format_to_regex(date_format)))
        candidates.append(when(matches_format, try_to_date(text, date_format)))
    return coalesce(*candidates) if layouts else candidates[0]


def nan_to_null(number: Column | str) -> Column:
    """Return the value as a double, replacing NaN with null so that aggregates skip it."""
    return nanvl(number, lit(None).cast("double"))
