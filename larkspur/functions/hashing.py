"""Seeded hashes that make row selection repeatable.

A row's hash depends only on the seed and its key, never on partitioning or
row order, so a split is the same however the input is laid out.  The hash is
the first 15 hex digits (60 bits) of the MD5 digest of ``"<seed>:<k1>:<k2>..."``
read as a non-negative integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60


def key_string(seed: int | str, *keys: Column | str) -> Column:
    """``"<seed>:<k1>:<k2>..."`` with numbers in plain decimal."""
    parts = [F.lit(str(seed))] + [F.col(k).cast("string") if isinstance(k, str) else k.cast("string")
                                  for k in keys]
    return F.concat_ws(":", *parts)


def seeded_hash(seed: int | str, *keys: Column | str) -> Column:
    """The 60-bit integer hash of the seed and key columns (a ``bigint``)."""
    digest = F.md5(key_string(seed, *keys))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
