"""Repeatable train/test assignment from a seed and a row key.

``randomSplit`` depends on how rows are partitioned and ordered; these
expressions depend only on the key, so a split survives repartitioning, reruns
and executor loss, and the same rule can be written in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_fraction(seed: int | str, key: Column | str) -> Column:
    """First 8 hex digits of ``md5('<seed>:<key>')`` as an unsigned integer over 2^32, in [0, 1)."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def in_training(seed: int | str, key: Column | str, ratio: float) -> Column:
    """True for rows on the training side of a ``ratio`` split seeded by ``seed``."""
    return hash_fraction(seed, key) < F.lit(ratio)


def side(seed: int | str, key: Column | str, ratio: float) -> Column:
    """``'train'`` or ``'test'`` for a ``ratio`` split seeded by ``seed``."""
    return F.when(in_training(seed, key, ratio), F.lit("train")).otherwise(F.lit("test"))
