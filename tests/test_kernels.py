"""Test executor-side kernels, whose optimisations must not drop neighbours at any scale or tie."""

import numpy as np
import pyarrow as pa
from hypothesis import settings
from hypothesis import strategies as st
from touchline.kernels.matrices import uniform_draws

HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@st.composite
def clouds(draw) -> np.ndarray:
    """Generate points at varying scales and offsets, optionally on a grid or with an outlier."""
    rng = np.random.default_rng(draw(st.integers(0, 2**32)))
    points = rng.normal(size=(draw(st.integers(8, 200)), draw(st.integers(1, 40))))
    if draw(st.booleans()):
        points = points.round() / 3
    points[0] *= draw(st.sampled_from([1, 1e7]))
    return points * 10.0 ** draw(st.integers(-9, 9)) + draw(
        st.sampled_from([0, 1, 1e9])
    )


def to_arrow_table(points: np.ndarray, **columns) -> pa.Table:
    extra_columns = {
        name: np.broadcast_to(value, len(points)).tolist()
        for name, value in columns.items()
    }
    return pa.table(
        {"id": np.arange(len(points)), "features": points.tolist(), **extra_columns}
    )


def test_draws_from_consecutive_ids_are_uniform_and_independent_across_salts():
    ids = np.arange(-10_000, 10_000)
    first = uniform_draws(ids, 1)
    second = uniform_draws(ids, 2**64 - 1)
    assert np.abs(np.sort(first) - np.linspace(0, 1, len(ids))).max() < 0.015
    assert np.abs(np.corrcoef([ids, first, second]) - np.eye(3)).max() < 0.03
