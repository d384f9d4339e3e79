"""Operators for deriving season columns and filtering by season range."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from touchline.functions.parsing import parse_day
from touchline.functions.seasons import (
    transfer_cutoff_date,
    season_of_day,
    season_of_label,
)
from touchline.operators.columns import evaluate_once


def in_season_range(
    season: str, first: int | None = None, last: int | None = None
) -> Column:
    """Return a predicate that ``season`` is non-null and within the optional inclusive bounds."""
    condition = col(season).isNotNull()
    if first is not None:
        condition &= col(season) >= first
    if last is not None:
        condition &= col(season) <= last
    return condition


def filter_seasons(
    df: DataFrame,
    season: str,
    first: int | None = None,
    last: int | None = None,
    only: Sequence[int] | None = None,
) -> DataFrame:
    """Filter to the rows whose season is within the bounds and, if given, listed in ``only``."""
    filtered = df.filter(in_season_range(season, first, last))
    return filtered if only is None else filtered.filter(col(season).isin(list(only)))


def with_season_from_date(
    df: DataFrame, date_col: str, season: str = "season_id"
) -> DataFrame:
    """Parse the string ``date_col`` and add its transfer season. Both are null for invalid dates."""
    return evaluate_once(df, **{date_col: parse_day(date_col)}).withColumn(
        season, season_of_day(date_col)
    )


def with_season_from_label(
    df: DataFrame, label_col: str, season: str = "season_year"
) -> DataFrame:
    """Replace ``label_col`` with the parsed season, which is null for invalid labels."""
    return evaluate_once(df, **{season: season_of_label(label_col)}).drop(label_col)


def prefilter_by_date(
    df: DataFrame, date_col: str, first: int | None, last: int | None
) -> DataFrame:
    """Drop the rows whose unparsed date falls outside the given transfer seasons.

    ISO dates sort lexicographically. Predicates on the raw string are pushed down to the scan,
    which can then skip whole files and row groups.
    """
    if first is not None:
        df = df.filter(col(date_col) > transfer_cutoff_date(first - 1))
    if last is not None:
        df = df.filter(col(date_col) <= transfer_cutoff_date(last))
    return df


def parse_and_filter_by_date(
    df: DataFrame,
    date_col: str,
    first: int | None = None,
    last: int | None = None,
    season: str = "season_id",
) -> DataFrame:
    """Parse ``date_col`` and keep the rows with a valid date in the given transfer seasons."""
    return filter_seasons(
        with_season_from_date(
            prefilter_by_date(df, date_col, first, last), date_col, season
        ),
        season,
    )


def parse_and_filter_by_label(
    df: DataFrame,
    label_col: str,
    first: int | None = None,
    last: int | None = None,
    season: str = "season_year",
) -> DataFrame:
    """Replace ``label_col`` with the parsed season and keep the rows in the given season range."""
    return filter_seasons(
        with_season_from_label(df, label_col, season), season, first, last
    )
