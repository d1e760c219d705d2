"""Exact money handling.

Prices and totals arrive as doubles.  They are stored as decimals after two
half-away-from-zero roundings: first to 8 decimals, then to cents.  Going
through ``decimal(24,8)`` makes the double's shortest decimal text the value
that is rounded, so 10.005 becomes 10.01.  Values that do not fit the target
type become NULL (``try_cast``) so that range checks can report them.

Percentages are computed from exact integers or decimals and rounded half away
from zero, never through binary floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_money(c: Column | str, precision: int, scale: int = 2) -> Column:
    """Round a double to ``decimal(precision, scale)`` in two steps; NULL if it does not fit."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast("decimal(24,8)").try_cast(f"decimal({precision},{scale})")


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """A single rounding cast to ``decimal(precision, scale)``; NULL if it does not fit."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast(f"decimal({precision},{scale})")


def percent(numerator: Column, denominator: Column, digits: int) -> Column:
    """``100 * numerator / denominator`` rounded half away from zero to ``digits`` decimals.

    Both inputs are exact (integers or decimals).  The quotient is formed on
    values scaled by ``10**(digits + 2)`` with ``round(x / y) = floor((2|x| + |y|) / 2|y|)``
    and the sign restored; the floor is taken with the exact remainder, so no
    intermediate rounding can move a half.  A zero denominator gives NULL.
    """
    x = numerator.cast("decimal(38,2)") * F.lit(10 ** (digits + 2))
    y = denominator.cast("decimal(38,2)")
    a = F.abs(x) * 2 + F.abs(y)
    b = F.abs(y) * 2
    q = ((a - a % b) / b).cast("long")
    signed = F.when((x < 0) != (y < 0), -q).otherwise(q)
    return F.when(y != 0, signed.cast("double") / F.lit(float(10**digits)))
