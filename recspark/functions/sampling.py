"""Repeatable Bernoulli sampling by hashing the key with a seed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SPACE = 4294967296  # 2^32: the first 8 hex digits of an MD5 digest


def seeded_hash32(key: Column | str, seed: int) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') read as an unsigned integer."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keep_fraction(key: Column | str, fraction: float, seed: int) -> Column:
    """True for roughly ``fraction`` of keys; the same key always gets the same answer."""
    return seeded_hash32(key, seed) < F.lit(fraction * HASH_SPACE)
