"""Texts inside a task: many rows as one byte buffer, so that NumPy does the looping."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Texts are worked on in chunks of about this size, which bounds memory and suits the CPU's cache.
CHUNK_BYTES = 2**18
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each row starts, and the last one ends, if the rows hold ``counts`` items."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each start, the ``count`` numbers from it on, all in one array."""
    bounds = counts_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def positions_to_rows(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The row in which each position lies."""
    return np.searchsorted(bounds, positions, "right") - 1


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """For each position, the eight bytes from there on as one number. Zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=1)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """An Arrow column of structs."""
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )


def make_list_array(bounds: np.ndarray, items: np.ndarray | pa.Array) -> pa.ListArray:
    """An Arrow column of arrays."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(items))


def flatten_list_array(column: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """The row of each item in a column of arrays, and the items. A null array has none."""
    counts = column.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(column)), counts), column.flatten()


@dataclass(frozen=True)
class Texts:
    """Byte strings end to end. Row ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """A view of a binary column without nulls."""
        wide = column.cast(pa.large_binary())
        _, offsets, data = wide.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def without(self, removed: np.ndarray) -> pa.Array:
        """A binary column of the texts, less the bytes that ``removed`` marks."""
        bounds = (self.bounds - counts_to_offsets(removed)[self.bounds]).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data[~removed])]
        return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """A binary column of the given stretches of the buffer."""
        data = self.data.tobytes()
        return pa.array(
            [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
        )


@dataclass(frozen=True)
class Spans:
    """Disjoint ascending stretches of a buffer whose rows start at ``row_bounds``."""

    starts: np.ndarray
    ends: np.ndarray
    row_bounds: np.ndarray

    @classmethod
    def of(cls, marked: np.ndarray, row_bounds: np.ndarray) -> "Spans":
        """The maximal runs of marked positions. No run goes on into the next row."""
        padded = np.concatenate([[False], marked, [False]])
        before, after = padded[:-1], padded[1:]
        breaks = before != after
        breaks[row_bounds] = True
        return cls(
            np.flatnonzero(breaks & after), np.flatnonzero(breaks & before), row_bounds
        )

    @property
    def bounds(self) -> np.ndarray:
        """The number of spans before each row, and of all spans."""
        return np.searchsorted(self.starts, self.row_bounds)

    def sizes(self) -> np.ndarray:
        """The number of positions that the spans cover in each row."""
        return np.diff(counts_to_offsets(self.ends - self.starts)[self.bounds])

    def to_arrow(self) -> pa.ListArray:
        """A column of type :data:`SPANS`, counted from the start of each row."""
        bounds = self.bounds
        origins = np.repeat(self.row_bounds[:-1], np.diff(bounds))
        return make_list_array(
            bounds,
            make_struct_array(start=self.starts - origins, end=self.ends - origins),
        )


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any of the stretches, which may overlap."""
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, starts, np.int32(1))
    np.add.at(steps, ends, np.int32(-1))
    return np.cumsum(steps[:-1], dtype=np.int32) > 0


def span_positions(
    column: pa.ListArray, row_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the ends in a column of type :data:`SPANS`, as positions in the buffer."""
    rows, spans = flatten_list_array(column)
    origins = row_bounds[rows]
    return (
        origins + spans.field("start").to_numpy(),
        origins + spans.field("end").to_numpy(),
    )


def iter_chunks(column: pa.Array) -> Iterator[tuple[slice, Texts]]:
    """Cut a binary column between rows, into chunks of about :data:`CHUNK_BYTES`."""
    bounds = Texts.of(column).bounds
    _, firsts = np.unique(bounds[:-1] // CHUNK_BYTES, return_index=True)
    for first, stop in zip(firsts.tolist(), [*firsts[1:].tolist(), len(column)]):
        yield slice(first, stop), Texts.of(column[first:stop])


def text_udf(
    kernel: Callable[..., pa.Array], returns: str, **settings
) -> Callable[..., Column]:
    """An Arrow UDF of a binary column and any others. ``kernel`` gets them chunk by chunk."""

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            column, *others = batch if isinstance(batch, tuple) else [batch]
            for rows, texts in iter_chunks(column):
                yield kernel(texts, *(other[rows] for other in others), **settings)

    apply.__name__ = kernel.__name__.lstrip("_")
    return arrow_udf(apply, returns)
