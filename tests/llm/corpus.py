"""Synthetic test documents and pure-Python reference implementations for the operators."""

import hashlib
import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import groupby

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from touchline.runtime import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = "ka lo mi ne su ta ré ñu ßo vi 語 da pe".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate a sequence of synthetic words that is unique to ``seed``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], suffix: str = "x") -> str:
    """Return ``text`` with ``suffix`` appended to the words at ``positions``."""
    position_set = set(positions)
    return " ".join(
        word + suffix * (i in position_set) for i, word in enumerate(text.split())
    )


# Nulls, blanks, special characters, a duplicate ID, null IDs, a duplicate row and a very long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\v\f "),
    (4, "one"),
    (5, "no break \x00nul \U0001f600 A-Z,az\x7f"),
    (6, generate_text(1, 60)),
    (6, generate_text(2, 30) + "\n" + generate_text(1, 60)),
    (None, generate_text(1, 60)),
    (None, None),
    (7, generate_text(3, 60)),
    (7, generate_text(3, 60)),
    (-8, "echo " * 120),
    (2**62, generate_text(4, 40_000) + " " + generate_text(2, 30)),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return df.toArrow().to_pylist()


def read_table(sf_dir: str, name: str) -> list[dict]:
    """Read all rows of a Parquet table as dictionaries."""
    return pq.read_table(f"{sf_dir}/{name}.parquet").to_pylist()


def physical_plan(df: DataFrame, capsys) -> str:
    """Return the DataFrame's physical plan as a string."""
    df.explain()
    return capsys.readouterr().out


def sha256(content: str | bytes) -> str:
    """Return the SHA-256 digest as lowercase hex."""
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalize_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters and dropping ASCII punctuation."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def windows(items: Sequence, size: int) -> list:
    """Return all sliding windows of ``size`` items."""
    sequence = items if isinstance(items, bytes) else tuple(items)
    return [sequence[i : i + size] for i in range(len(sequence) - size + 1)]


def get_window_positions(starts: Iterable[int], size: int) -> set[int]:
    """Return the positions covered by the windows that begin at ``starts``."""
    return {pos for start in starts for pos in range(start, start + size)}


def spans(positions: set[int]) -> list[dict]:
    """Merge consecutive positions into maximal half-open ranges."""
    groups = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    runs = [[pos for _, pos in group] for _, group in groups]
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def find_repeated_positions(sequences: Sequence[Sequence], size: int) -> list[set[int]]:
    """Return each sequence's positions covered by a window that occurs more than once overall."""
    counts = Counter(
        window for sequence in sequences for window in windows(sequence, size)
    )
    return [
        get_window_positions(
            (
                i
                for i, window in enumerate(windows(sequence, size))
                if counts[window] > 1
            ),
            size,
        )
        for sequence in sequences
    ]
