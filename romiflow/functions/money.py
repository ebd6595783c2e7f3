"""Exact money arithmetic.

Money arrives as double with at most 7 decimals. It is summed as
``decimal(20,7)`` so totals are exact and independent of partition order, and
only turned into double at the end. Ratios are divided as decimals with enough
scale that rounding to 4 places, halves to even, is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,7)"
_NUM = "decimal(24,7)"
_DEN = "decimal(22,7)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A per-row money value as an exact decimal."""
    return _col(c).cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Exact sum skipping NULLs; NULL when every value is NULL."""
    return F.sum(money(c))


def money_total(c: Column | str) -> Column:
    """Exact sum skipping NULLs; 0 when every value is NULL."""
    return F.coalesce(money_sum(c), F.lit(0).cast(MONEY))


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(0))


def div_exact(num: Column, den: Column, factor: int = 1) -> Column:
    """``factor * num / den`` as a decimal with 14 places; NULL when ``den`` is 0."""
    n = (num * F.lit(factor)).cast(_NUM)
    d = den.cast(_DEN)
    return F.when(d != 0, n / d)


def round4(c: Column) -> Column:
    """Round to 4 decimals, exact halves to even, and return a double.

    On a decimal input the rounding is exact; on a double it rounds the value's
    shortest decimal form.
    """
    return F.bround(c, 4).cast("double")


def as_double(c: Column) -> Column:
    return c.cast("double")
