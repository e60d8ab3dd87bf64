"""Reproducible random draws keyed by row content, independent of partitioning.

A draw is a function of (key, seed) only, computed with Spark's built-in
``xxhash64``, so the same input gives the same draws whatever the partitioning,
retry or executor placement.  ``stream`` separates independent draws for the
same key (angle, scale, shift ...).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO53 = float(2**53)


def uniform(key: Column | str, seed: int, stream: int = 0) -> Column:
    """A double uniform on the open interval (0, 1)."""
    key = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(int(seed)), F.lit(int(stream)), key)
    bits = F.pmod(h, F.lit(2**53).cast("long"))
    return (bits.cast("double") + F.lit(0.5)) / F.lit(_TWO53)


def uniform_range(key: Column | str, seed: int, lo: float, hi: float, stream: int = 0) -> Column:
    """A double uniform on the open interval (lo, hi)."""
    return F.lit(lo) + (F.lit(hi) - F.lit(lo)) * uniform(key, seed, stream)


def uniform_int(key: Column | str, seed: int, lo: int, hi: int, stream: int = 0) -> Column:
    """An integer uniform on lo..hi inclusive."""
    span = hi - lo + 1
    return (F.lit(lo) + F.floor(uniform(key, seed, stream) * F.lit(span))).cast("int")


def order_key(key: Column | str, seed: int) -> Column:
    """A seeded pseudo-random sort key (a long); ties are broken by the caller."""
    key = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(int(seed)), key)
