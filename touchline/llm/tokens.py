"""Word tokenization and hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from touchline.llm.batches import (
    Spans,
    Texts,
    counts_to_offsets,
    sliding_uint64,
    make_list_array,
    concat_ranges,
    text_udf,
)
from touchline.llm.expressions import encode_utf8

SPACE = ord(" ")
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
MIX_A = 0xBF58476D1CE4E5B9
MIX_B = 0x94D049BB133111EB

# Byte translation tables that map word delimiters to spaces. WHITESPACE_TRANSLATION splits on ASCII
# whitespace only. NORMALIZE_TRANSLATION also splits on ASCII punctuation and lowercases ASCII
# letters.
WHITESPACE_TRANSLATION = bytes.maketrans(b"\t\n\v\f\r", b"     ")
NORMALIZE_TRANSLATION = bytes(
    b if b > 127 or chr(b).isalnum() else SPACE for b in range(256)
).lower()


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(MIX_A)
    values = (values ^ (values >> 27)) * np.uint64(MIX_B)
    return values ^ (values >> 31)


def hash_with_tags(hashes: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Combine each hash with a small integer tag to produce a new hash."""
    return mix(hashes + tags.astype(np.uint64) * np.uint64(GOLDEN))


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts. Row ``i`` has word indices ``bounds[i]:bounds[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, translation: bytes) -> "Words":
        """Tokenize texts using :data:`WHITESPACE_TRANSLATION` or :data:`NORMALIZE_TRANSLATION`."""
        data = np.frombuffer(texts.data.tobytes().translate(translation), np.uint8)
        spans = Spans.of(data != SPACE, texts.bounds)
        return cls(Texts(data, texts.bounds), spans.starts, spans.ends, spans.bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        lengths = self.ends - self.starts
        n_blocks = (lengths + 7) // 8
        offsets = 8 * concat_ranges(np.zeros_like(n_blocks), n_blocks)
        remaining = np.repeat(lengths, n_blocks) - offsets
        blocks = sliding_uint64(self.texts.data)[
            np.repeat(self.starts, n_blocks) + offsets
        ]
        blocks <<= (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
        return np.add.reduceat(
            hash_with_tags(mix(blocks), remaining), counts_to_offsets(n_blocks)[:-1]
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``size``-word window within a text, and counts per text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts


def rolling_hashes(
    tokens: np.ndarray, starts: np.ndarray, size: int | np.ndarray, base: int = GOLDEN
) -> np.ndarray:
    """Compute the Rabin-Karp hash, modulo 2**64, of the ``size`` tokens at each start index.

    The polynomial hash of a window is derived from the difference of two prefix sums, so each
    window costs O(1) regardless of its size. ``base`` must be odd.
    """
    powers = np.cumprod(np.full(len(tokens) + 1, base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(tokens), pow(base, -1, 2**64), np.uint64))
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(tokens * inverse_powers)]
    )
    ends = starts + size
    return (prefix_sums[ends] - prefix_sums[starts]) * powers[ends]


def shingle_hashes(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the word shingles in text order, and the offsets for each text.

    Texts are tokenized with :data:`NORMALIZE_TRANSLATION`. A text with at least one word but fewer
    than ``size`` produces a single shingle.
    """
    words = Words.of(texts, NORMALIZE_TRANSLATION)
    sizes = np.clip(words.counts, 1, size)
    counts = words.counts - sizes + 1
    starts = concat_ranges(words.bounds[:-1], counts)
    return rolling_hashes(
        words.hashes(), starts, np.repeat(sizes, counts)
    ), counts_to_offsets(counts)


def _list_shingles(texts: Texts, size: int) -> pa.Array:
    hashes, offsets = shingle_hashes(texts, size)
    return make_list_array(offsets, hashes.view(np.int64))


def hashed_shingles(text: Column | str, size: int) -> Column:
    """Return the result of :func:`shingle_hashes` as an array column."""
    return text_udf(_list_shingles, "array<bigint>", size=size)(encode_utf8(text))


def _count_words(texts: Texts, translation: bytes) -> pa.Array:
    return pa.array(Words.of(texts, translation).counts)


def word_count(
    text: Column | str, translation: bytes = WHITESPACE_TRANSLATION
) -> Column:
    """Count the words in a text without materializing them as strings."""
    return text_udf(_count_words, "bigint", translation=translation)(encode_utf8(text))
