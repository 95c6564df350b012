"""Exact decimal rounding of doubles with built-in expressions.

``bround`` rounds the shortest decimal spelling of a double, so 2.675 (stored
as 2.67499999999999982236431605997495353221893310546875) becomes 2.68.
``round_exact`` looks at the exact binary value instead, as Python's
``round`` does, and gives 2.67.  It stays JVM-side: the double is scaled by a
power of two into an exact integer, and the rounding decision is made in
38-digit decimal integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_exact(x: Column, digits: int = 2) -> Column:
    """``x`` rounded to ``digits`` decimals by its exact binary value, exact halves to even."""
    scale = 10**digits
    a = F.abs(x)
    # p makes a * 2^p an exact integer below 2^55 (one spare bit guards log2 errors).
    p = (F.lit(53) - F.floor(F.log2(a))).cast("int")
    pow2 = F.pow(F.lit(2.0), p)
    # a * 2^p is an integral double below 2^55: exact as a long, then as a decimal.
    n = (a * pow2).cast("bigint").cast("decimal(38,0)")
    # 2^p exactly: powers of two up to 2^62 are exact as doubles and as longs,
    # and the product of two of them is exact in a 38-digit decimal.
    low = F.pow(F.lit(2.0), F.least(p, F.lit(62))).cast("bigint").cast("decimal(38,0)")
    high = F.pow(F.lit(2.0), F.greatest(F.least(p, F.lit(100)) - 62, F.lit(0))).cast("bigint").cast("decimal(38,0)")
    den = low * high
    scaled = n * F.lit(scale).cast("decimal(38,0)")
    k = F.floor(scaled / den).cast("decimal(38,0)")
    # the quotient is rounded to a few decimals; step k back if it overshot
    k = F.when(k * den > scaled, k - 1).otherwise(k)
    rem = scaled - k * den
    up = (rem * 2 > den) | ((rem * 2 == den) & (F.pmod(k, F.lit(2)) == 1))
    k_final = (k + F.when(up, 1).otherwise(0)).cast("double") / scale
    small = p > 100  # below 2^-47: rounds to zero at any sensible precision
    big = p < 0  # above 2^53: already an integer
    result = F.when(a == 0, F.lit(0.0)).when(small, F.lit(0.0)).when(big, a).otherwise(k_final)
    return F.when(x.isNull() | F.isnan(x), x).otherwise(F.when(x < 0, -result).otherwise(result))
