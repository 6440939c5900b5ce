"""Numeric expressions: half-even rounding, finiteness and seeded draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = 2**53


def round_half_even(x: Column) -> Column:
    """Round to a whole number, ties to even (2.5 -> 2, -0.5 -> 0), as BIGINT."""
    return F.bround(x, 0).cast("long")


def is_finite(x: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def seeded_uniform(seed: int, name: str, *keys: str | Column) -> Column:
    """A uniform draw on (0, 1) fixed by seed, draw name and row keys.

    The value is a hash of its inputs, so it does not depend on partitioning,
    row order or the cluster layout, unlike ``F.rand``.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(name), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return (F.pmod(h, F.lit(_MANTISSA)).cast("double") + F.lit(0.5)) / F.lit(float(_MANTISSA))
