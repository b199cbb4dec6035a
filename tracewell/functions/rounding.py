"""The three rounding rules the reports use.

Each report keeps the rule its readers already see, so the same ratio can print
differently in two reports. All are pure Column arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _dbl(c: Column) -> Column:
    return c.cast("double")


def share(n: Column, d: Column) -> Column:
    """n / d * 100 as a double, or null when d is 0 or null."""
    return F.when(_dbl(d) != 0, _dbl(n) / _dbl(d) * F.lit(100.0))


def round1_exact(x: Column) -> Column:
    """Round to the multiple of 0.1 nearest the exact binary value of x; exact
    ties go to even.

    y = 10x is computed as 8x + 2x so that e recovers the rounding error of y
    exactly; a representable half is then broken by the sign of e.
    """
    x = _dbl(x)
    y = x * 8.0 + x * 2.0
    e = x * 2.0 - (y - x * 8.0)
    f = F.floor(y).cast("double")
    frac = y - f
    up = (
        F.when(frac > 0.5, F.lit(1.0))
        .when(frac < 0.5, F.lit(0.0))
        .when(e > 0, F.lit(1.0))
        .when(e < 0, F.lit(0.0))
        .when(F.pmod(f, F.lit(2.0)) == 0, F.lit(0.0))
        .otherwise(F.lit(1.0))
    )
    return F.when(x.isNull(), F.lit(None)).otherwise((f + up) / 10.0)


def round1_rint(x: Column) -> Column:
    """x * 10 rounded half to even as a double, divided by 10."""
    y = _dbl(x) * 10.0
    f = F.floor(y).cast("double")
    frac = y - f
    up = (
        F.when(frac > 0.5, F.lit(1.0))
        .when(frac < 0.5, F.lit(0.0))
        .when(F.pmod(f, F.lit(2.0)) == 0, F.lit(0.0))
        .otherwise(F.lit(1.0))
    )
    return F.when(y.isNull(), F.lit(None)).otherwise((f + up) / 10.0)


def pct_half_up(n: Column, d: Column) -> Column:
    """floor(n / d * 1000 + 0.5) / 10, and 0.0 when d is 0."""
    return F.coalesce(
        F.when(_dbl(d) != 0, F.floor(_dbl(n) / _dbl(d) * 1000.0 + 0.5) / 10.0), F.lit(0.0)
    )


def pct_exact(n: Column, d: Column) -> Column:
    """n / d * 100 rounded with round1_exact, and 0.0 when d is 0."""
    return F.coalesce(round1_exact(share(n, d)), F.lit(0.0))


def pct_rint(n: Column, d: Column) -> Column:
    """n / d * 100 rounded with round1_rint, and 0.0 when d is 0."""
    return F.coalesce(round1_rint(share(n, d)), F.lit(0.0))
