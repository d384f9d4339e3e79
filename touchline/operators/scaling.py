"""Feature scaling. A scaler is fitted on one table and can be applied to any other."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from touchline.functions.sql_text import double, quoted
from touchline.operators.profiling import compute_moments, compute_column_ranges


@dataclass(frozen=True)
class Scaler:
    """Maps each column to ``(value - offset) / unit``, or to 0 if it was constant when fitted."""

    names: list[str]
    offsets: list[float]
    units: list[float]

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns of ``df`` with their scaled values."""
        return df.withColumns(dict(zip(self.names, map(expr, self._scaled()))))

    def vector(self) -> Column:
        """Return the scaled values of the fitted columns as a single array column."""
        return expr(f"array({', '.join(self._scaled())})")

    def neutral(self) -> "Scaler":
        """Return a scaler that maps the same constant columns to 0 and leaves the rest unscaled."""
        units = [1.0 if unit else 0.0 for unit in self.units]
        return Scaler(self.names, [0.0] * len(units), units)

    def _scaled(self) -> list[str]:
        return [
            f"({quoted(name)} - {double(offset)}) / {double(unit)}" if unit else "0D"
            for name, offset, unit in zip(
                self.names, self.offsets, self.units, strict=True
            )
        ]


def fit_standard_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler that gives each column mean 0 and population standard deviation 1."""
    moments = compute_moments(df, columns).values()
    return Scaler(
        list(columns),
        [stats.mean or 0.0 for stats in moments],
        [math.sqrt(stats.variance or 0.0) for stats in moments],
    )


def fit_minmax_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler that maps each column to the range [0, 1]."""
    ranges_by_column = compute_column_ranges(df, columns)
    ranges = [ranges_by_column.get(name, (0.0, 0.0)) for name in columns]
    return Scaler(
        list(columns), [low for low, _ in ranges], [high - low for low, high in ranges]
    )


def standardize(
    df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Standardise ``columns`` using statistics from ``fit_on`` if given, otherwise from ``df``."""
    return fit_standard_scaler(df if fit_on is None else fit_on, columns).apply(df)


def minmax_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale ``columns`` to the range [0, 1]."""
    return fit_minmax_scaler(df, columns).apply(df)
