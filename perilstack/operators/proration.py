"""Day-based proration of an amount over calendar months.

An amount covering ``[start, end)`` is earned pro rata by day up to an
exclusive earning end.  ``E(x)`` is the amount earned by day ``x``, rounded
half away from zero to cents; a month earns ``E(next month start) -
E(month start)`` clipped to the coverage, so the months always add up to the
rounded total and no cent is lost or created.

The arithmetic runs on integer cents in 64-bit longs: ``E`` is
``(2 |cents| days + n) div (2 n)`` with the amount's sign, which is exact
half-away-from-zero rounding and stays inside generated code (wide decimals
would fall back to BigDecimal on every row).  ANSI mode raises instead of
overflowing; that needs amounts beyond about 10^13 currency units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _earned_cents_sql(upto: str, start: str, earn_end: str) -> str:
    """SQL for ``E(upto)`` in cents over the helper columns ``_cents`` and ``_n``."""
    days = f"CAST(greatest(datediff(least({upto}, {earn_end}), {start}), 0) AS BIGINT)"
    return (f"(CASE WHEN _cents < 0 THEN -1 ELSE 1 END) * "
            f"((2 * abs(_cents) * {days} + _n) div (2 * _n))")


def prorate_monthly(df: DataFrame, amount: str, start: str, end: str, earn_end: str,
                    month_col: str = "calendar_month",
                    written_col: str = "written_premium",
                    earned_col: str = "earned_premium") -> DataFrame:
    """One row per input row and calendar month of its coverage.

    ``amount`` is a ``decimal(18,2)``.  ``written_col`` carries the whole
    amount in the start month and 0.00 later; ``earned_col`` is the month's
    earned share.  A row with an empty or negative coverage (or a missing
    date) gives one start-month row with the whole amount written and a NULL
    earned share.  All other input columns are kept.
    """
    s, e = F.col(start), F.col(end)
    n_days = F.datediff(e, s)
    valid = F.coalesce(n_days > 0, F.lit(False))
    months = F.when(
        valid,
        F.sequence(F.trunc(s, "month"), F.trunc(F.date_sub(e, 1), "month"),
                   F.expr("INTERVAL 1 MONTH")),
    ).otherwise(F.array(F.trunc(s, "month")))
    exploded = (df.withColumn("_n", n_days.cast("bigint"))
                .withColumn("_valid", valid)
                .withColumn("_cents", (F.col(amount) * 100).cast("bigint"))
                .withColumn(month_col, F.explode(months)))
    m = F.col(month_col)
    lower = f"greatest({month_col}, {start})"
    upper = f"least(add_months({month_col}, 1), {end})"
    earned_cents = F.expr(f"{_earned_cents_sql(upper, start, earn_end)} - "
                          f"{_earned_cents_sql(lower, start, earn_end)}")
    earned = F.when(F.col("_valid"),
                    (earned_cents.cast("decimal(18,0)") / F.lit(100)).cast("decimal(18,2)"))
    # The whole amount is written in the start month, and in the single row of
    # a coverage that is empty or has a missing date.
    written = F.when(~F.col("_valid") | (m == F.trunc(s, "month")), F.col(amount)) \
        .otherwise(F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)")
    # Both shares are computed in one projection, from the input amount, so an
    # output column may share the amount column's name.
    kept = [c for c in df.columns if c not in (written_col, earned_col)]
    return exploded.select(*kept, m, written.alias(written_col), earned.alias(earned_col))
