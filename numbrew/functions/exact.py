"""Exact integer sums and correctly rounded means.

Values may reach 2^63-1, so per-key sums can exceed 64 bits.  Summing a
DECIMAL(38,0) column would be exact but runs big-decimal arithmetic for every
row.  Instead each value is cut into three 21-bit limbs,

    v = hi * 2^42 + mid * 2^21 + lo,   hi = v >> 42 (signed), 0 <= mid, lo < 2^21,

and each limb is summed as a plain 64-bit long.  Those sums are exact for up
to 2^42 rows per group (about 4.4 trillion), stay inside whole-stage code
generation, and merge through Spark's partial/final aggregation like any
``sum``.  Under ANSI mode a long overflow raises instead of wrapping, so
results are never silently wrong.  The limbs are recombined into one
DECIMAL(38,0) once per group.
"""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

TOTAL_TYPE = "decimal(38,0)"
_LIMB_BITS = 21
_LIMB_MASK = (1 << _LIMB_BITS) - 1
_TWO_POW_53 = float(2**53)

LIMB_COLUMNS = ("_sum_hi", "_sum_mid", "_sum_lo")


def limb_sums(value: Column) -> list[Column]:
    """Three aggregate Columns whose combination is the exact sum of ``value``."""
    hi = F.shiftright(value, 2 * _LIMB_BITS)
    mid = F.shiftright(value, _LIMB_BITS).bitwiseAND(F.lit(_LIMB_MASK))
    lo = value.bitwiseAND(F.lit(_LIMB_MASK))
    return [F.sum(hi).alias(LIMB_COLUMNS[0]), F.sum(mid).alias(LIMB_COLUMNS[1]), F.sum(lo).alias(LIMB_COLUMNS[2])]


def limb_total(hi: Column, mid: Column, lo: Column) -> Column:
    """Recombine summed limbs into an exact DECIMAL(38,0) total (0 for no rows)."""
    def dec(c: Column) -> Column:
        return F.coalesce(c, F.lit(0)).cast(TOTAL_TYPE)

    total = (
        dec(hi) * F.lit(Decimal(2 ** (2 * _LIMB_BITS)))
        + dec(mid) * F.lit(Decimal(2**_LIMB_BITS))
        + dec(lo)
    )
    return total.cast(TOTAL_TYPE)


def combined_total(prefix: str = "") -> Column:
    """``limb_total`` over the default limb column names."""
    return limb_total(*(F.col(prefix + c) for c in LIMB_COLUMNS))


@F.pandas_udf(DoubleType())
def _ratio_of_big_integers(total: pd.Series, cnt: pd.Series) -> pd.Series:
    # Python's int / int is correctly rounded to the nearest double.
    return pd.Series([int(t) / int(c) for t, c in zip(total, cnt)], dtype="float64")


def exact_mean(total: Column, cnt: Column) -> Column:
    """Nearest double to total / cnt for an exact DECIMAL(38,0) total.

    While |total| <= 2^53 both operands are exact doubles and IEEE division
    is correctly rounded, so the JVM computes the result.  Larger totals only
    arise with values near 2^63; they are divided exactly in Python.  The
    expression is meant for aggregated rows (one per key), never raw lines.
    """
    small = F.abs(total) <= F.lit(Decimal(2**53))
    fast = total.cast("double") / cnt.cast("double")
    slow = _ratio_of_big_integers(total.cast("string"), cnt)
    return F.when(cnt > 0, F.when(small, fast).otherwise(slow))


def round_half_even_2(x: Column) -> Column:
    """Round a double to two decimals the way Python's ``round(x, 2)`` does.

    The nearest two-place decimal to the exact binary value, exact ties to the
    even digit (2.675 -> 2.67 because the double lies below the tie; 0.125 ->
    0.12).  ``round``/``bround`` work on the decimal text instead and differ;
    the ``0.00`` pattern of ``format_number`` rounds the binary value half-even.
    """
    return F.call_function("format_number", x, F.lit("0.00")).cast("double")


@F.pandas_udf(StringType())
def _python_float_text(x: pd.Series) -> pd.Series:
    return pd.Series([None if v is None or v != v else repr(float(v)) for v in x], dtype="object")


def float_text(x: Column) -> Column:
    """Shortest round-trip decimal text of a double, as Python prints it.

    Python keeps plain notation for 1e-4 <= |x| < 1e16 and always shows a
    fraction digit ('5001.0').  Spark's cast agrees on digits in the common
    range [1e-3, 1e7) but switches to 'E' notation outside it; those rare
    values (per aggregated row, never per input line) are formatted in Python.
    """
    a = F.abs(x)
    common = (a >= F.lit(1e-3)) & (a < F.lit(1e7)) | (x == F.lit(0.0))
    return F.when(common, x.cast("string")).otherwise(_python_float_text(x))
