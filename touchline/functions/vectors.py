"""Arithmetic on vectors stored as arrays of doubles.

Short sums are unrolled, because Spark generates code for plain arithmetic but interprets the
lambdas of higher-order array functions.
"""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, from_json, lit, transform, zip_with

from touchline.functions.sql_text import double, quoted

Vector = Sequence[float]

# With more terms than this, the generated method is too long for the JVM to compile.
MAX_UNROLLED_TERMS = 50


def _sum_of_squares(differences: Iterable[str]) -> str:
    return " + ".join(f"power({difference}, 2)" for difference in differences)


def _aggregate_squared_distance(left: Column | str, right: Column | str) -> Column:
    squares = zip_with(left, right, lambda x, y: (x - y) * (x - y))
    return aggregate(squares, lit(0.0), lambda acc, x: acc + x)


def squared_distance(left: str, right: str, n_dims: int) -> Column:
    """Return the squared Euclidean distance between two ``n_dims``-dimensional vector columns."""
    if 2 * n_dims > MAX_UNROLLED_TERMS:
        return _aggregate_squared_distance(left, right)
    return expr(
        _sum_of_squares(
            f"{quoted(left)}[{i}] - {quoted(right)}[{i}]" for i in range(n_dims)
        )
    )


def squared_distances(vector: str, centres: Sequence[Vector]) -> Column:
    """Return an array of squared Euclidean distances from a vector column to fixed centres."""
    if sum(map(len, centres)) > MAX_UNROLLED_TERMS:
        centres_col = from_json(lit(json.dumps(centres)), "array<array<double>>")
        return transform(
            centres_col, lambda centre: _aggregate_squared_distance(vector, centre)
        )

    def distance_sql(centre: Vector) -> str:
        return _sum_of_squares(
            f"{quoted(vector)}[{i}] - {double(x)}" for i, x in enumerate(centre)
        )

    return expr(f"array({', '.join(map(distance_sql, centres))})")


def projection(vector: str, origin: Vector, direction: Vector) -> Column:
    """Project a vector column onto a fixed direction, relative to ``origin``."""
    terms = [
        f"({quoted(vector)}[{i}] - {double(offset)}) * {double(weight)}"
        for i, (offset, weight) in enumerate(zip(origin, direction, strict=True))
    ]
    return expr(" + ".join(terms))


def mean_vector(vector: str, n_dims: int) -> Column:
    """Aggregate vectors to their element-wise mean, clamped so rounding cannot exceed min/max."""
    elements = [f"{quoted(vector)}[{i}]" for i in range(n_dims)]
    means = [f"least(greatest(avg({x}), min({x})), max({x}))" for x in elements]
    return expr(f"array({', '.join(means)})")


def log_scale(name: str) -> Column:
    """Apply a signed log1p transform to a long-tailed count, preserving zero and sign."""
    return expr(f"signum({quoted(name)}) * log1p(abs({quoted(name)}))")
