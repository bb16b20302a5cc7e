"""Seeded, partition-independent pseudo-random values.

Randomness comes from an md5 of the seed and the row's key, so a rerun or a
recomputed partition after an executor loss draws exactly the same values,
whatever the partitioning. ``rand()`` would not.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def seeded_hash(seed: int, *keys: Column) -> Column:
    """A 32-bit unsigned integer from md5(seed|key1|key2...)."""
    text = F.concat_ws("|", F.lit(str(seed)), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def seeded_uniform(seed: int, *keys: Column) -> Column:
    """A uniform double in [0, 1) from :func:`seeded_hash`."""
    return seeded_hash(seed, *keys) / F.lit(float(2 ** 32))


def text_digest(*parts: object) -> str:
    """A short name for values whose ``repr`` tells them apart."""
    return hashlib.sha1(repr(parts).encode()).hexdigest()[:16]


def table_digest(*tables: DataFrame) -> str:
    """A short name for the rows of tables, whatever their order."""
    sums = [t.agg(F.count("*"), F.sum(F.xxhash64(*t.columns).cast("decimal(38,0)"))).first() for t in tables]
    return text_digest(*(tuple(row) for row in sums))
