"""Price arithmetic on integer points.

A *point* is the smallest price step of a symbol (10^-digits) and a *pip* is
ten points.  Decisions (thresholds, crossings, directions) are taken on
integer points so they never depend on float noise; doubles are produced only
for output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POINTS_PER_PIP = 10


def to_points(price: Column, pts_per_unit: Column) -> Column:
    """Price as a whole number of points, rounded to nearest."""
    return F.round(price * pts_per_unit).cast("bigint")



def round_even(x: Column, digits: Column | int) -> Column:
    """Round half to even to ``digits`` places (NumPy's rule).

    Spark's ``round`` and ``bround`` work on the decimal text of a double and
    so round 130.015 up; ``rint(x * 10^d) / 10^d`` rounds the binary value as
    NumPy does.
    """
    scale = F.pow(F.lit(10.0), digits if isinstance(digits, Column) else F.lit(digits))
    return F.rint(x * scale) / scale



def divide_half_even(amount: Column, by: int) -> Column:
    """Whole number nearest to ``amount / by``, halves to the even one."""
    rest = F.pmod(amount, F.lit(by))
    down = ((amount - rest) / by).cast("bigint")
    odd = F.pmod(down, F.lit(2)) == 1
    return down + F.when((2 * rest > by) | ((2 * rest == by) & odd), 1).otherwise(0)


def price_text(x: Column, digits: Column) -> Column:
    """Price text with exactly ``digits`` decimals, e.g. ``130.180``.

    ``format_number`` would add thousands separators, so a ``%.Nf`` format
    is built per row from the symbol's digits.
    """
    fmt = F.concat(F.lit("%."), digits.cast("string"), F.lit("f"))
    return F.call_function("format_string", fmt, x)
