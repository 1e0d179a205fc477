"""Correctly rounded decimal text for doubles, computed on the JVM.

``format_string('%.3f', x)`` rounds the shortest decimal form of ``x`` half up,
so 0.1235 (stored just below 0.1235) prints as 0.124.  Labels here must be the
correct rounding of the stored binary value, so the scaled value is formed as an
exact sum of two doubles (Dekker's product) and rounded half to even on that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves


def _split(a: Column) -> tuple[Column, Column]:
    t = F.lit(_SPLIT) * a
    hi = t - (t - a)
    return hi, a - hi


def scaled_round_half_even(x: Column, decimals: int) -> Column:
    """round(x * 10**decimals) to an integer, exact for |x * 10**d| < 2**52."""
    scale = float(10**decimals)
    p = x * F.lit(scale)
    a_hi, a_lo = _split(x)
    b_hi, b_lo = _split(F.lit(scale))
    err = ((a_hi * b_hi - p) + a_hi * b_lo + a_lo * b_hi) + a_lo * b_lo
    q = F.rint(p)
    d = p - q  # exact
    half = F.lit(0.5)
    up = (d > half) | ((d == half) & ((err > 0) | ((err == 0) & (F.pmod(q, F.lit(2.0)) != 0))))
    down = (d < -half) | ((d == -half) & ((err < 0) | ((err == 0) & (F.pmod(q, F.lit(2.0)) != 0))))
    return (F.when(up, q + 1).when(down, q - 1).otherwise(q)).cast("bigint")


def fixed_decimals(x: Column, decimals: int) -> Column:
    """Text of a non-negative double with ``decimals`` places, correctly rounded."""
    q = scaled_round_half_even(x, decimals)
    if decimals == 0:
        return q.cast("string")
    scale = 10**decimals
    whole = F.floor(q / F.lit(scale)).cast("bigint").cast("string")
    frac = F.lpad(F.pmod(q, F.lit(scale)).cast("string"), decimals, "0")
    return F.concat(whole, F.lit("."), frac)
