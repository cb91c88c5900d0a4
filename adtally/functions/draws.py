"""Deterministic pseudorandom values derived from a hash of the row key.

Unlike ``rand``, they are independent of partitioning and stable across task retries. ``salt``
distinguishes values generated for the same row and seed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.schemas import LONG, MONEY


def random_long(key: str, salt: str, seed: int) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return F.xxhash64(F.lit(seed).cast(LONG), F.lit(salt), key)


def random_int_between(
    key: str, salt: str, seed: int, bounds: tuple[int, int]
) -> Column:
    """Return a random integer within ``bounds``, inclusive."""
    low, high = bounds
    return F.pmod(random_long(key, salt, seed), F.lit(high - low + 1)) + low


def random_amount(
    key: str, salt: str, seed: int, bounds_cents: tuple[int, int]
) -> Column:
    """Return a random monetary amount within ``bounds_cents``, inclusive."""
    return (
        random_int_between(key, salt, seed, bounds_cents).cast("decimal(10,0)") / 100
    ).cast(MONEY)
