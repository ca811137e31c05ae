"""Loss ratio metrics under one definition for any mix of dimensions and periods."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, functions as F

from perilstack.functions.calendar import month_starts
from perilstack.plans.reserving import MONEY

DIMENSIONS = ("product_line_code", "sales_channel", "state_code", "customer_type")
SUMS = ("written_premium", "earned_premium", "paid_loss", "incurred_loss")


def _policy_months(premium: DataFrame, payments: DataFrame, claims: DataFrame) -> DataFrame:
    """Premium, losses and claims per policy and month, each fact in its own month."""
    zero = F.lit(0)

    def part(df: DataFrame, month: str, count: Column = zero, **sums: str) -> DataFrame:
        return df.select("policy_id", "product_line_code", F.col(month).alias("month"),
                         *[(F.col(sums[name]) if name in sums else zero).cast(MONEY).alias(name) for name in SUMS],
                         count.cast("long").alias("claim_count"))

    facts = [part(premium, "calendar_month", written_premium="written_premium", earned_premium="earned_premium"),
             part(payments, "payment_month", paid_loss="payment_amount"),
             part(claims, "accident_month", F.lit(1), incurred_loss="incurred_loss")]
    return _summed(reduce(DataFrame.union, facts).groupBy("policy_id", "product_line_code", "month"))


def _summed(grouped) -> DataFrame:
    return grouped.agg(*[F.coalesce(F.sum(name), F.lit(0)).cast(MONEY).alias(name) for name in SUMS],
                       F.sum("claim_count").alias("claim_count"))


def _periods(month: Column, end: dt.date) -> Column:
    """The periods that a month belongs to; a trailing year ends with each of 12 months."""
    quarter = F.add_months(F.trunc(month, "quarter"), 2)
    year = F.add_months(F.trunc(month, "year"), 11)
    single = [F.struct(F.lit(grain).alias("time_grain"), last.alias("last_month"))
              for grain, last in (("month", month), ("quarter", quarter), ("year", year))]
    ends = F.sequence(month, F.least(F.add_months(month, 11), F.lit(end)), F.expr("interval 1 month"))
    trailing = F.transform(ends, lambda last: F.struct(F.lit("trailing_12m").alias("time_grain"),
                                                       last.alias("last_month")))
    return F.concat(F.array(*single), trailing)


def loss_ratio_metrics(premium: DataFrame, payments: DataFrame, claims: DataFrame, policies: DataFrame,
                       customers: DataFrame, lines: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Loss ratios per period for every subset of ``DIMENSIONS``.

    ``split_by`` names the subset; dimensions outside it are NULL, and NULLs inside it form
    a group.  Facts are summed to policy-months before they meet policies and customers,
    and to months and dimensions before they are spread to periods and subsets, so that
    the costly steps see few rows.  Ratios are NULL without earned premium.
    """
    months = month_starts(start, as_of)
    reported = lines.select("product_line_code").distinct()
    cells = _summed(
        _policy_months(premium, payments, claims).where(F.col("month").between(F.lit(months[0]), F.lit(months[-1])))
        .join(reported, "product_line_code", "left_semi")
        .join(policies.select("policy_id", "sales_channel", "customer_id"), "policy_id", "left")
        .join(customers.select("customer_id", "state_code", "customer_type"), "customer_id", "left")
        .groupBy("month", *DIMENSIONS))
    periods = _summed(cells.select("*", F.inline(_periods(F.col("month"), months[-1])))
                      .groupBy("time_grain", "last_month", *DIMENSIONS))
    keys = [F.col("time_grain"), F.col("last_month")]
    subsets = [keys + [F.col(name) for name in subset]
               for size in range(len(DIMENSIONS) + 1) for subset in combinations(DIMENSIONS, size)]
    split_by = F.concat_ws(",", *[F.when(F.grouping(name) == 0, name) for name in DIMENSIONS])
    totals = (periods.groupingSets(subsets, *keys, *[F.col(name) for name in DIMENSIONS])
              .agg(split_by.alias("split_by"), *[F.sum(name).cast(MONEY).alias(name) for name in SUMS],
                   F.sum("claim_count").alias("claim_count")))
    earned = F.col("earned_premium").cast("double")
    return totals.select(
        "time_grain", "last_month", "split_by", *DIMENSIONS, *SUMS, "claim_count",
        F.try_divide(F.col("paid_loss").cast("double"), earned).alias("paid_loss_ratio"),
        F.try_divide(F.col("incurred_loss").cast("double"), earned).alias("incurred_loss_ratio"))


# DuckDB statement of the metrics, used to test them: periods are joined, not spread.
LOSS_RATIO_METRICS_SQL = """
WITH facts AS (
  SELECT policy_id, product_line_code, calendar_month AS m, written_premium AS w, earned_premium AS e,
         0 AS p, 0 AS i, 0 AS n FROM fct_premium_earned
  UNION ALL SELECT policy_id, product_line_code, payment_month, 0, 0, payment_amount, 0, 0 FROM fct_claim_payments
  UNION ALL SELECT policy_id, product_line_code, accident_month, 0, 0, 0, incurred_loss, 1 FROM fct_claims),
months AS (SELECT CAST(g AS DATE) AS m
           FROM generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS t(g)),
periods AS (
  SELECT 'month' AS time_grain, m AS last_month, m AS first_month FROM months
  UNION ALL SELECT 'quarter', m, CAST(m - INTERVAL 2 MONTH AS DATE) FROM months WHERE month(m) % 3 = 0
  UNION ALL SELECT 'year', m, CAST(m - INTERVAL 11 MONTH AS DATE) FROM months WHERE month(m) = 12
  UNION ALL SELECT 'trailing_12m', m, CAST(m - INTERVAL 11 MONTH AS DATE) FROM months)
SELECT *, CAST(paid_loss AS DOUBLE) / nullif(CAST(earned_premium AS DOUBLE), 0) AS paid_loss_ratio,
       CAST(incurred_loss AS DOUBLE) / nullif(CAST(earned_premium AS DOUBLE), 0) AS incurred_loss_ratio
FROM (SELECT time_grain, last_month,
             concat_ws(',', CASE WHEN grouping(f.product_line_code) = 0 THEN 'product_line_code' END,
                       CASE WHEN grouping(sales_channel) = 0 THEN 'sales_channel' END,
                       CASE WHEN grouping(state_code) = 0 THEN 'state_code' END,
                       CASE WHEN grouping(customer_type) = 0 THEN 'customer_type' END) AS split_by,
             f.product_line_code, sales_channel, state_code, customer_type,
             coalesce(sum(w), 0) AS written_premium, coalesce(sum(e), 0) AS earned_premium,
             coalesce(sum(p), 0) AS paid_loss, coalesce(sum(i), 0) AS incurred_loss,
             CAST(sum(n) AS BIGINT) AS claim_count
      FROM facts f JOIN periods ON f.m BETWEEN first_month AND last_month AND f.m >= DATE '2024-01-01'
      LEFT JOIN stg_policies p ON p.policy_id = f.policy_id
      LEFT JOIN stg_customers c ON c.customer_id = p.customer_id
      WHERE f.product_line_code IN (SELECT product_line_code FROM stg_product_lines)
      GROUP BY time_grain, last_month, CUBE (f.product_line_code, sales_channel, state_code, customer_type))"""
