"""Seeded, portable hashing of keys.

Random splits must not depend on partitioning or on the engine, so membership is
derived from the key alone: the first 8 hex digits of ``md5('<seed>:<key>')``,
read as an unsigned 32-bit integer. DuckDB computes the same value with
``CAST('0x' || substr(md5('<seed>:' || key), 1, 8) AS BIGINT)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 4294967296.0


def seeded_hash(seed, *keys) -> Column:
    """Unsigned 32-bit hash of the seed and the keys joined by ':'."""
    parts = [F.lit(str(seed))] + [F.col(k).cast("string") if isinstance(k, str) else k.cast("string")
                                   for k in keys]
    text = F.concat_ws(":", *parts)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def seeded_uniform(seed, *keys) -> Column:
    """The seeded hash scaled to [0, 1)."""
    return seeded_hash(seed, *keys) / F.lit(HASH_RANGE)
