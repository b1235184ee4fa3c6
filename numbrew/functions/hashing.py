"""Stateless pseudo-random draws from a hash of (seed, stream, position).

A draw depends only on its inputs, never on partitioning or task order, so a
seeded data set is identical on every run and every cluster size, and the
same position of a seeded sequence always gets the same value.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = 53
_SCALE = 1.0 / float(1 << _MANTISSA)


def uniform(*parts: Column) -> Column:
    """A double in [0, 1) from the 64-bit xxHash of ``parts`` (53 random bits)."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 64 - _MANTISSA).cast("double") * F.lit(_SCALE)


def uniform_open(*parts: Column) -> Column:
    """A double in (0, 1], safe for ``log``."""
    return F.lit(1.0) - uniform(*parts)


def uniform_int(lo: Column, hi: Column, *parts: Column) -> Column:
    """A uniform integer in [lo, hi] (inclusive)."""
    width = (hi.cast("double") - lo.cast("double")) + F.lit(1.0)
    # Counted from the nearer bound: the offset from one bound may not fit 64 bits.
    at = uniform(*parts) * width
    below, above = lo + F.floor(at), hi - F.greatest(F.ceil(width - F.lit(1.0) - at), F.lit(0))
    return F.when(at < width / 2.0, below).otherwise(above)


def standard_normal(*parts: Column) -> Column:
    """A standard normal draw (Box-Muller over two independent uniforms)."""
    u1 = uniform_open(*parts, F.lit("normal-radius"))
    u2 = uniform(*parts, F.lit("normal-angle"))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def bernoulli(p: float, *parts: Column) -> Column:
    """True with probability p, decided by the hash of ``parts``."""
    return uniform(*parts) < F.lit(float(p))
