"""Deterministic random values derived from a seed, a salt and the row key.

Unlike `rand`, they do not depend on partitioning, so they are reproducible across task retries and clusters.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def random_bits(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return 64 random bits. Different salts produce independent values."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *keys)


def random_int(
    upper_bound: int | Column, seed: int, salt: str, *keys: Column | str
) -> Column:
    """Return a uniform random integer in [0, `upper_bound`)."""
    return F.pmod(random_bits(seed, salt, *keys), F.lit(upper_bound))


def random_uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform random double in [0, 1)."""
    return F.shiftrightunsigned(random_bits(seed, salt, *keys), 11) / float(2**53)


def random_choice(
    values: Sequence[str], seed: int, salt: str, *keys: Column | str
) -> Column:
    """Sample one element uniformly from a small list of `values`."""
    return F.get(
        F.lit(list(values)), random_int(len(values), seed, salt, *keys).cast("int")
    )


def derive_hash_seeds(
    spark: SparkSession, seed: int, salts: Sequence[str]
) -> list[int]:
    """Derive one hash seed per salt, for use with `hash_ids` and `uniform_from_ids` inside a task."""
    return list(
        spark.range(1, numPartitions=1)
        .select([random_bits(seed, salt) for salt in salts])
        .first()
    )


def hash_ids(ids: np.ndarray, hash_seed: int = 42) -> np.ndarray:
    """Return the unsigned `xxhash64` of 64-bit ids. Matches `random_bits` given a seed from `derive_hash_seeds`."""
    p1, p2, p3, p4, p5 = _XXH64_PRIMES
    bits = ids.astype(np.int64, copy=False).view(np.uint64) * p2
    bits = ((bits << 31) | (bits >> 33)) * p1 ^ (hash_seed + p5 + 8) % 2**64
    bits = ((bits << 27) | (bits >> 37)) * p1 + p4
    bits = (bits ^ (bits >> 33)) * p2
    bits = (bits ^ (bits >> 29)) * p3
    return bits ^ (bits >> 32)


def uniform_from_ids(ids: np.ndarray, hash_seed: int) -> np.ndarray:
    """Compute `random_uniform` for 64-bit ids in NumPy, given a seed from `derive_hash_seeds`."""
    return (hash_ids(ids, hash_seed) >> 11) / float(2**53)
