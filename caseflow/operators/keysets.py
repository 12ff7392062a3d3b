"""Joins against a small key set without moving the large side.

When one side of a join is a set of keys whose size is measured first (a
count, one number to the driver), and that size is within a bound, the key set
is broadcast and the large side is filtered where it lies: no shuffle of the
large side. Beyond the bound the same join runs as a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Key sets up to this many keys (8 bytes each plus overhead) are broadcast.
BROADCAST_KEYS = 5_000_000


def small_enough(keys: DataFrame, limit: int = BROADCAST_KEYS) -> bool:
    """True when ``keys`` has at most ``limit`` rows; stops counting past it."""
    return keys.limit(limit + 1).count() <= limit


def _side(keys: DataFrame, limit: int, bound: int | None) -> DataFrame:
    fits = bound <= limit if bound is not None else small_enough(keys, limit)
    return F.broadcast(keys) if fits else keys


def keep_keys(
    big: DataFrame, keys: DataFrame, key: str = "case_id", limit: int = BROADCAST_KEYS, bound: int | None = None
) -> DataFrame:
    """Rows of ``big`` whose key is in ``keys`` (distinct keys).

    ``bound``, when known, is an upper bound on the number of keys (such as the
    row count of the table they come from) and saves counting them.
    """
    return big.join(_side(keys, limit, bound), key, "left_semi")


def drop_keys(
    big: DataFrame, keys: DataFrame, key: str = "case_id", limit: int = BROADCAST_KEYS, bound: int | None = None
) -> DataFrame:
    """Rows of ``big`` whose key is not in ``keys`` (distinct keys)."""
    return big.join(_side(keys, limit, bound), key, "left_anti")
