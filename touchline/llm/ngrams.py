"""Hashed character n-gram features, represented as sparse vectors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from touchline.llm.batches import Texts
from touchline.llm.tokens import GOLDEN, SPACE

FEATURE_BITS = 18
N_FEATURES = 2**FEATURE_BITS
LONGEST_NGRAM = 3
# Longer texts are hashed in chunks of this many characters to bound memory usage.
PART_CHARS = 2**18

# Translation table that maps every non-letter ASCII character to a space.
_LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else SPACE for b in range(256))


def _to_code_points(text: np.ndarray) -> np.ndarray:
    """Convert a text to lowercase code points, with one space before and after each word."""
    padded = (
        f" {text.tobytes().translate(_LETTERS_ONLY).decode(errors='replace').lower()} "
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    return code_points[
        np.append(True, (code_points[1:] != SPACE) | (code_points[:-1] != SPACE))
    ]


def _extract_ngram_features(code_points: np.ndarray) -> np.ndarray:
    """Return the feature index of each n-gram starting in the first :data:`PART_CHARS` chars."""
    hashes = np.zeros(min(len(code_points), PART_CHARS), np.uint64)
    features = []
    for offset in range(LONGEST_NGRAM):
        last_chars = code_points[offset : offset + PART_CHARS]
        hashes = (hashes[: len(last_chars)] + last_chars) * np.uint64(GOLDEN)
        features.append(hashes >> np.uint64(64 - FEATURE_BITS))
    return np.concatenate(features).view(np.int64)


def count_ngrams(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct feature indices of each text and their counts."""
    counts = np.zeros(N_FEATURES, np.int64)
    last_index = np.empty(N_FEATURES, np.int64)

    def deduplicate(features: np.ndarray) -> np.ndarray:
        indices = np.arange(len(features))
        last_index[features] = indices
        return features[last_index[features] == indices]

    for start, end in pairwise(texts.bounds.tolist()):
        code_points = _to_code_points(texts.data[start:end])
        seen = np.empty(0, np.int64)
        for chunk_start in range(0, len(code_points), PART_CHARS):
            features = _extract_ngram_features(code_points[chunk_start:])
            np.add.at(counts, features, 1)
            seen = deduplicate(np.concatenate([seen, features]))
        yield seen, counts[seen]
        counts[seen] = 0


def tf_idf(texts: Texts, idf: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the feature indices of each text and their L2-normalised sublinear TF-IDF values."""
    for features, counts in count_ngrams(texts):
        values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
        yield features, values / np.linalg.norm(values)
