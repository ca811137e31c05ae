"""Money and ratio arithmetic in exact decimals."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents_to_dollars(c: str | Column, scale: int = 2) -> Column:
    """Integer cents as ``decimal(18, scale)`` dollars; NULL stays NULL."""
    return (_col(c).cast("decimal(20,0)") / F.lit(100)).cast(f"decimal(18,{scale})")


def round_half_up(c: str | Column, places: int) -> Column:
    """Round half away from zero (Spark's ``round`` on decimals)."""
    return F.round(_col(c), places)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a decimal; NULL when the denominator is 0 or NULL.

    Operands are narrowed to ``decimal(22,4)`` (amounts up to 10^18), so the
    quotient keeps 16 decimal places; wider operands would leave Spark only 6
    and a later rounding to 4 places would round twice.
    """
    n, d = _col(num), _col(den)
    return F.when(d != 0, F.try_divide(n.cast("decimal(22,4)"), d.cast("decimal(22,4)")))


def ratio_4(num: str | Column, den: str | Column) -> Column:
    """A ratio rounded half away from zero to four places, as ``decimal(10,4)``."""
    return F.round(safe_ratio(num, den), 4).cast("decimal(10,4)")
