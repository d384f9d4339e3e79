"""Executor-side kernels for the depth-limited suffix sort: signature bucketing and radix sort."""

import numpy as np
import pyarrow as pa

from touchline.llm.batches import (
    Texts,
    sliding_uint64,
    make_list_array,
    make_struct_array,
    positions_to_rows,
)
from touchline.llm.tokens import GOLDEN, mix

RUNS_TYPE = (
    "array<struct<signature: bigint, offset: int, length: int, periodic: boolean>>"
)
DIGIT_BYTES = 8


def _ngram_hashes(data: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Hash the ``size``-byte n-gram at each position using prefix doubling."""
    width = min(size, 8)
    prefixes = sliding_uint64(data)[: len(data) - width + 1] << np.uint64(
        64 - 8 * width
    )
    hashes = mix(prefixes + np.uint64(seed + 1))
    while width < size:
        step = min(width, size - width)
        hashes = hashes[:-step] * np.uint64(GOLDEN) + hashes[step:]
        hashes ^= hashes >> 29
        width += step
    return hashes


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def signature_runs(pieces: Texts, depth: int, slack: int, seed: int) -> pa.Array:
    """Split chunks of at least ``depth`` bytes into runs of suffixes with the same signature.

    A suffix's signature is its minimizer: the smallest hash of any ``depth - slack`` consecutive
    bytes within its first ``depth`` bytes. Suffixes with equal ``depth``-byte prefixes share a
    signature, as do about ``slack / 2`` adjacent suffixes. A run is the ``length`` bytes from
    ``offset`` that cover its suffixes' prefixes. It is ``periodic`` if the minimizer recurs within
    it, which is a necessary condition for two of its suffixes to match.
    """
    ngram_hashes = _ngram_hashes(pieces.data, depth - slack, seed)
    signatures = _sliding_minimum(ngram_hashes, slack + 1)
    change_points = np.flatnonzero(signatures[1:] != signatures[:-1]) + 1
    recurrences = np.flatnonzero(ngram_hashes[slack + 1 :] == signatures[:-1]) + 1

    chunk_starts = pieces.bounds[:-1]
    suffix_stops = pieces.bounds[1:] - depth + 1
    boundaries = np.unique(np.concatenate([change_points, chunk_starts, suffix_stops]))
    rows = positions_to_rows(boundaries[:-1], pieces.bounds)
    in_bounds = boundaries[:-1] < suffix_stops[rows]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]
    rows = rows[in_bounds]
    runs = make_struct_array(
        signature=signatures[starts].view(np.int64),
        offset=(starts - chunk_starts[rows]).astype(np.int32),
        length=(ends - starts + depth - 1).astype(np.int32),
        periodic=np.searchsorted(recurrences, ends)
        > np.searchsorted(recurrences, starts, "right"),
    )
    return make_list_array(np.searchsorted(starts, pieces.bounds), runs)


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` bytes using a stable MSD radix sort.

    Each pass reads the next eight bytes of the suffixes that are still tied, and reorders only the
    groups that those bytes split. Returns the suffix array, with ties in input order, and a mask
    marking the first entry in each group of equal suffixes.
    """
    digits = sliding_uint64(data, ">")
    suffix_array = starts.copy()
    tied = np.arange(len(starts))
    is_first = tied == 0
    for offset in range(0, depth, DIGIT_BYTES):
        if not len(tied):
            break
        excess_bytes = max(offset + DIGIT_BYTES - depth, 0)
        digit = digits[suffix_array[tied] + offset] >> np.uint64(8 * excess_bytes)
        is_boundary = is_first[tied]
        group_ids = np.cumsum(is_boundary)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[1:][(digit[1:] != digit[:-1]) & ~is_boundary[1:]]] = True

        sort_idx = np.flatnonzero(needs_sort[group_ids])
        source_idx = sort_idx[np.lexsort((digit[sort_idx], group_ids[sort_idx]))]
        suffix_array[tied[sort_idx]], digit[sort_idx] = (
            suffix_array[tied[source_idx]],
            digit[source_idx],
        )
        is_boundary[1:] |= digit[1:] != digit[:-1]
        is_first[tied] = is_boundary
        tied = tied[~(is_boundary & np.append(is_boundary[1:], True))]
    return suffix_array, is_first
