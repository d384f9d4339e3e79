"""Deterministic pseudo-random values derived from a seed and a row's key columns.

Results are stable across task retries and independent of input order and partitioning.
``salt`` keeps the values generated for different steps independent of each other.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def seeded_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    """Hash the keys to a uniformly distributed 64-bit integer."""
    return xxhash64(xxhash64(lit(f"{seed}:{salt}"), *keys))


def seeded_uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Hash the keys to a uniformly distributed double in the open interval (0, 1)."""
    return (shiftrightunsigned(seeded_hash(seed, salt, *keys), 12) + 0.5) / float(2**52)
