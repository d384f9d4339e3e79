"""Order MinHash sketches (Marcais et al. 2019) and edit distance checks for candidate pairs."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from touchline.llm.batches import Texts, counts_to_offsets, make_list_array
from touchline.llm.tokens import mix, shingle_hashes, hash_with_tags

# Maximum number of hash values held in memory at once for a single text.
MAX_CELLS = 2**20
# A band of this many diagonals costs about the same to compute as a narrower one.
INITIAL_BAND_WIDTH = 512
# Distances from a leader are exact up to this multiple of the edits allowed for a matching pair.
LEADER_DISTANCE_FACTOR = 3


def _label_occurrences(kmers: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Make duplicate k-mers within a text unique by hashing each with its occurrence index."""
    text_kmers = pd.Series(hash_with_tags(kmers, np.arange(len(counts)).repeat(counts)))
    duplicates = text_kmers[text_kmers.duplicated()]
    occurrence_index = np.zeros(len(kmers), np.int64)
    occurrence_index[duplicates.index] = (
        duplicates.groupby(duplicates, sort=False).cumcount() + 1
    )
    return hash_with_tags(kmers, occurrence_index)


def _argmin_positions(
    labelled: np.ndarray, permutations: np.ndarray, n_minima: int
) -> np.ndarray:
    """Return the positions of the ``n_minima`` smallest items, with one column per permutation.

    If there are fewer items, each column is padded with the last position.
    """
    positions = np.full((n_minima, len(permutations)), len(labelled) - 1)
    chunk_size = max(MAX_CELLS // len(labelled), 1)
    for start in range(0, len(permutations), chunk_size):
        ranks = permutations[start : start + chunk_size, None] * labelled
        rows = np.arange(len(ranks))
        for min_positions in positions[: len(labelled), start : start + chunk_size]:
            ranks[rows, ranks.argmin(axis=1, out=min_positions)] = 2**64 - 1
    return positions


def sketch_sequences(
    kmers: np.ndarray, counts: np.ndarray, permutations: np.ndarray, n_minima: int
) -> np.ndarray:
    """Hash the ``n_minima`` smallest labelled k-mers in text order, per text and permutation.

    ``kmers`` holds the concatenated k-mers of all texts, and ``counts`` the number per text, which
    must be at least one. Each permutation is a multiplication by an odd number. A text with fewer
    than ``n_minima`` k-mers uses all of them.
    """
    labelled = _label_occurrences(kmers, counts)
    offsets = counts_to_offsets(counts)
    positions = np.empty((n_minima, len(counts), len(permutations)), np.int64)
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        positions[:, row] = _argmin_positions(
            labelled[start:end], permutations, n_minima
        )
    keys = permutations
    for index, selected in enumerate(
        kmers[np.sort(positions, axis=0) + offsets[:-1, None]]
    ):
        keys = np.where(index < counts[:, None], mix(keys + selected), keys)
    return keys


def sketch_texts(
    texts: Texts, shingle: int, n_sketches: int, n_minima: int, seed: int
) -> pa.Array:
    """Return a list of sketches for each text. A text with no words gets an empty list."""
    permutations = (
        hash_with_tags(np.full(n_sketches, seed, np.uint64), np.arange(n_sketches)) | 1
    )
    kmers, offsets = shingle_hashes(texts, shingle)
    counts = np.diff(offsets)
    keys = sketch_sequences(kmers, counts[counts > 0], permutations, n_minima)
    return make_list_array(
        counts_to_offsets(n_sketches * (counts > 0)), keys.ravel().view(np.int64)
    )


def _match_masks(
    longer: list[int], shorter: list[int], above: int, below: int
) -> Iterator[int]:
    """For each item of ``shorter``, yield a bitmask of the band rows where ``longer`` matches."""
    # Maps each item in the band to a base row and a bitmask of its positions from that row onward.
    item_masks: dict[int, tuple[int, int]] = {}
    for column in range(-below, len(shorter)):
        top, bottom = column - above, column + below
        if top > 0:
            base_row, mask = item_masks[longer[top - 1]]
            if base_row + mask.bit_length() <= top:
                del item_masks[longer[top - 1]]
        if bottom < len(longer):
            base_row, mask = item_masks.get(longer[bottom], (bottom, 0))
            if base_row < top:
                base_row, mask = top, mask >> (top - base_row)
            item_masks[longer[bottom]] = base_row, mask | (1 << (bottom - base_row))
        if column >= 0:
            base_row, mask = item_masks.get(shorter[column], (top, 0))
            yield (
                mask << (base_row - top)
                if base_row >= top
                else mask >> (top - base_row)
            )


def banded_edit_distance(left: list[int], right: list[int], limit: int) -> int:
    """Return the Levenshtein distance of two sequences, or ``limit + 1`` if it exceeds ``limit``.

    Only the band of diagonals reachable within ``limit`` edits is computed. Each column of the band
    is stored as two bit vectors, marking the positive and negative vertical deltas (Hyyro 2003).
    The distance is tracked along the diagonal that ends in the last cell, where it never decreases.
    """
    shorter, longer = sorted((left, right), key=len)
    distance = len(longer) - len(shorter)
    if distance > limit:
        return limit + 1
    above = (limit - distance) // 2
    below = above + distance
    band_mask = (2 << (above + below)) - 1
    last_diagonal = 1 << below
    v_pos = band_mask >> above << above
    v_neg = (1 << above) - 1
    for match_mask in _match_masks(longer, shorter, above, below):
        diag_zero = (
            (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        ) & band_mask
        if not diag_zero & last_diagonal:
            distance += 1
            if distance > limit:
                break
        h_pos = v_neg | (band_mask ^ (diag_zero | v_pos))
        h_neg = diag_zero & v_pos
        v_pos = h_neg | (band_mask ^ ((diag_zero >> 1) | h_pos))
        v_neg = (diag_zero >> 1) & h_pos
    return distance


def bounded_edit_distance(left: list[int], right: list[int], limit: int) -> int:
    """Compute :func:`banded_edit_distance`, trying a narrower band first where possible.

    Each item missing from the other sequence costs one edit, which gives a lower bound. For long
    sequences, the first attempt uses a band sized from that bound.
    """
    shorter, longer = sorted((left, right), key=len)
    n_missing = len(longer) - sum(map(set(shorter).__contains__, longer))
    if n_missing > limit:
        return limit + 1
    band_width = 2 * n_missing + INITIAL_BAND_WIDTH
    if (
        band_width < limit
        and (distance := banded_edit_distance(left, right, band_width)) <= band_width
    ):
        return distance
    return banded_edit_distance(left, right, limit)


def is_similar(left: list[int], right: list[int], similarity: float) -> bool:
    """Return whether ``1 - edit_distance / max_length`` is at least ``similarity``."""
    limit = int(max(len(left), len(right)) * (1 - similarity) + 1e-9)
    return bounded_edit_distance(left, right, limit) <= limit


def distance_from(leader: list[int], other: list[int], similarity: float) -> int:
    """Return the edit distance from ``leader``, capped at a limit independent of ``other``.

    The triangle inequality still holds: the results for two sequences differ by at most the edit
    distance between them.
    """
    return bounded_edit_distance(
        leader, other, int(LEADER_DISTANCE_FACTOR * len(leader) * (1 - similarity))
    )
