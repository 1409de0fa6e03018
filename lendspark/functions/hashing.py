"""Reproducible per-key randomness.

A row's draw depends on the seed, a salt naming the purpose and the row key only,
so it is unchanged by row order, partitioning, retries and reruns. The hash is the
first 13 hex digits (52 bits) of md5('<seed>:<salt>:<key>').
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 52


def key_hash(key, seed: int, salt: str) -> Column:
    """A 52-bit integer hash of the key as a bigint."""
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:{salt}:"), k.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")


def hash_uniform(key, seed: int, salt: str) -> Column:
    """A uniform draw in [0, 1) from the key hash."""
    return key_hash(key, seed, salt) / F.lit(float(2 ** HASH_BITS))
