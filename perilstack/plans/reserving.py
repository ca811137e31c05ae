"""Claim reserves over time: the reserving extract, calendar-month losses and tests
of past reserves.

Changes of state are summed per line and month before anything else is done with
them: a reserve adds to the month in which it became known and is taken off in the
month in which another replaced it, so a running sum gives what was known at each
month-end without a row per claim and month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from perilstack.functions.calendar import month_starts
from perilstack.operators.dedupe import dedupe_latest
from perilstack.plans.actuarial import months_between
from perilstack.plans.marts import earned_by_month, paid_by_month, with_each

MONEY = "decimal(38,2)"


def money(column: Column | str) -> Column:
    """An amount, zero when there is none."""
    return F.coalesce(column, F.lit(0)).cast(MONEY)


def reserving_extract(claims: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Payments of each claim by development month, with policy terms at the loss.

    ``claims`` is the claims fact with the ``sales_channel`` of its policy version.
    Payments are reduced to one row per claim and month before they meet the claims.
    Claims without payments have one row of zeros.
    """
    def of_type(kind: str) -> Column:
        return F.sum(F.when(F.col("payment_type") == kind, F.col("payment_amount")))

    monthly = (payments.where(F.col("payment_amount").isNotNull() & (F.col("payment_date") <= F.lit(as_of)))
               .groupBy("claim_id", "payment_month")
               .agg(of_type("INDEMNITY").alias("indemnity"), of_type("EXPENSE").alias("expense"),
                    of_type("RECOVERY").alias("recovery"), F.sum("payment_amount").alias("paid")))
    terms = ["policy_id", "product_line_code", "sales_channel", "accident_month", "is_open",
             "coverage_limit_at_loss", "deductible_at_loss", "case_reserve"]
    month = F.when(F.col("accident_month").isNotNull(), F.greatest(F.lit(0), F.coalesce(
        months_between(F.col("payment_month"), F.col("accident_month")), F.lit(0))))
    known = claims.select("claim_id", *[c for c in terms if c != "case_reserve"],
                          F.col("case_reserve").cast("decimal(18,2)").alias("case_reserve"))
    developed = (known.join(monthly, "claim_id", "left").withColumn("development_month", month.cast("int"))
                 .groupBy("claim_id", "development_month", *terms)
                 .agg(money(F.sum("indemnity")).alias("paid_indemnity"),
                      money(F.sum("expense")).alias("paid_expense"),
                      money(F.sum("recovery")).alias("recoveries"),
                      money(F.sum("paid")).alias("incremental_paid")))
    so_far = (Window.partitionBy("claim_id").orderBy("development_month")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return developed.select(
        "claim_id", "development_month", *terms, "paid_indemnity", "paid_expense", "recoveries",
        "incremental_paid", F.sum("incremental_paid").over(so_far).cast(MONEY).alias("cumulative_paid"))


def calendar_month_incurred(premium: DataFrame, payments: DataFrame, reserves: DataFrame,
                            claims: DataFrame, lines: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Paid in each month plus the change in known reserves, against earned premium.

    ``reserves`` is the claim reserve history; ``claims`` gives each claim's line.
    """
    months = month_starts(start, as_of)
    before = months[0] - dt.timedelta(days=1)
    changes = (reserves.join(claims.select("claim_id", "product_line_code"), "claim_id")
               .select("product_line_code", F.inline(F.array(
                   F.struct(F.col("valid_from").alias("at"), F.col("case_reserve").alias("change")),
                   F.struct(F.col("valid_to").alias("at"), (-F.col("case_reserve")).alias("change")))))
               .where(F.col("at").isNotNull())
               .groupBy("product_line_code", F.greatest(F.trunc("at", "month"), F.trunc(F.lit(before), "month"))
                        .alias("calendar_month"))
               .agg(F.sum("change").alias("reserve_change")))
    keys = ["product_line_code", "calendar_month"]
    grid = with_each(lines.select("product_line_code"), "calendar_month", [before.replace(day=1), *months])
    line = Window.partitionBy("product_line_code").orderBy("calendar_month")
    # The month before the first only carries its reserve forward.
    known = (grid.join(changes, keys, "left").withColumn("reserve_change", money("reserve_change"))
             .withColumn("case_reserve", F.sum("reserve_change").over(
                 line.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(MONEY))
             .where(F.col("calendar_month") >= F.lit(months[0])))
    year = line.rowsBetween(-11, 0)

    def ratio(loss: Column, earned: Column) -> Column:
        return F.when(earned != 0, loss.cast("double") / earned.cast("double"))

    return (known.join(earned_by_month(premium), keys, "left").join(paid_by_month(payments), keys, "left")
            .select(*keys, money("earned_premium").alias("earned_premium"), money("paid_loss").alias("paid_loss"),
                    "case_reserve", "reserve_change",
                    (money("paid_loss") + F.col("reserve_change")).cast(MONEY).alias("incurred_loss"))
            .withColumn("incurred_ratio", ratio(F.col("incurred_loss"), F.col("earned_premium")))
            .withColumn("rolling_12m_incurred_ratio", ratio(F.sum("incurred_loss").over(year),
                                                            F.sum("earned_premium").over(year))))


def reserve_adequacy_by_line(claims: DataFrame, headers: DataFrame) -> DataFrame:
    """Paid on closed claims against the reserve of their last open header.

    ``claims`` are the enriched claims, ``headers`` all cleaned headers.  A ratio
    above 1 means that reserves were too low.
    """
    last_open = (dedupe_latest(headers.where(F.col("claim_status") == "OPEN"), "claim_id")
                 .select("claim_id", F.lit(True).alias("tested"), F.col("case_reserve").alias("reserve")))
    return (claims.where(F.col("claim_status") == "CLOSED").join(last_open, "claim_id", "left")
            .groupBy("product_line_code", F.trunc("loss_date", "quarter").alias("accident_quarter"))
            .agg(F.count(F.lit(1)).alias("closed_claims"), F.count("tested").alias("tested_claims"),
                 money(F.sum(F.when(F.col("tested"), F.col("net_paid")))).alias("net_paid"),
                 money(F.sum("reserve")).alias("last_open_reserve"))
            .withColumn("paid_to_reserve", F.when(
                F.col("last_open_reserve") != 0,
                F.col("net_paid").cast("double") / F.col("last_open_reserve").cast("double"))))


# DuckDB statements of these models, used to test them.
_HEADER_TIES = ", ".join(f"{c} ASC NULLS LAST" for c in [
    "claim_number", "policy_id", "loss_date", "reported_date", "closed_date", "cause_of_loss", "case_reserve"])

RESERVE_ADEQUACY_BY_LINE_SQL = f"""
SELECT c.product_line_code, CAST(date_trunc('quarter', c.loss_date) AS DATE) AS accident_quarter,
       count(*) AS closed_claims, count(h.claim_id) AS tested_claims,
       coalesce(sum(c.net_paid) FILTER (WHERE h.claim_id IS NOT NULL), 0) AS net_paid,
       coalesce(sum(h.case_reserve), 0) AS last_open_reserve,
       CASE WHEN sum(h.case_reserve) <> 0
            THEN CAST(coalesce(sum(c.net_paid) FILTER (WHERE h.claim_id IS NOT NULL), 0) AS DOUBLE)
                 / CAST(sum(h.case_reserve) AS DOUBLE) END AS paid_to_reserve
FROM claims_enriched c
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY claim_id
                  ORDER BY _loaded_at DESC NULLS LAST, {_HEADER_TIES}) AS place
           FROM claim_headers WHERE claim_status = 'OPEN') h
  ON h.claim_id = c.claim_id AND h.place = 1
WHERE c.claim_status = 'CLOSED' GROUP BY ALL"""

CALENDAR_MONTH_INCURRED_SQL = """
SELECT product_line_code, calendar_month, earned_premium, paid_loss, case_reserve, reserve_change,
       paid_loss + reserve_change AS incurred_loss,
       CASE WHEN earned_premium <> 0
            THEN CAST(paid_loss + reserve_change AS DOUBLE) / CAST(earned_premium AS DOUBLE) END AS incurred_ratio,
       CASE WHEN sum(earned_premium) OVER year <> 0
            THEN CAST(sum(paid_loss + reserve_change) OVER year AS DOUBLE)
                 / CAST(sum(earned_premium) OVER year AS DOUBLE) END AS rolling_12m_incurred_ratio
FROM (SELECT k.product_line_code, k.calendar_month, k.case_reserve,
             k.case_reserve - lag(k.case_reserve) OVER (PARTITION BY k.product_line_code
                                                        ORDER BY k.calendar_month) AS reserve_change,
             coalesce((SELECT sum(p.earned_premium) FROM fct_premium_earned p
                       WHERE p.product_line_code = k.product_line_code
                         AND p.calendar_month = k.calendar_month), 0) AS earned_premium,
             coalesce((SELECT sum(f.payment_amount) FROM fct_claim_payments f
                       WHERE f.product_line_code = k.product_line_code
                         AND f.payment_month = k.calendar_month), 0) AS paid_loss
      FROM (SELECT g.product_line_code, g.calendar_month,
                   CAST(coalesce(sum(h.case_reserve), 0) AS DECIMAL(38,2)) AS case_reserve
            FROM (SELECT product_line_code, CAST(d AS DATE) AS calendar_month FROM stg_product_lines,
                         generate_series(DATE '2023-12-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS t(d)) g
            LEFT JOIN (SELECT r.*, e.product_line_code FROM claim_reserve_history r
                       JOIN claims_enriched e ON r.claim_id = e.claim_id) h
              ON h.product_line_code = g.product_line_code
             AND h.valid_from < g.calendar_month + INTERVAL 1 MONTH
             AND (h.valid_to IS NULL OR h.valid_to >= g.calendar_month + INTERVAL 1 MONTH)
            GROUP BY ALL) k)
WHERE calendar_month >= DATE '2024-01-01'
WINDOW year AS (PARTITION BY product_line_code ORDER BY calendar_month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)"""

RESERVING_EXTRACT_SQL = """
SELECT *, sum(incremental_paid) OVER (PARTITION BY claim_id ORDER BY development_month) AS cumulative_paid
FROM (SELECT c.claim_id,
             CASE WHEN c.accident_month IS NOT NULL
                  THEN greatest(coalesce(date_diff('month', c.accident_month, p.payment_month), 0), 0) END
                 AS development_month,
             c.policy_id, c.product_line_code, v.sales_channel, c.accident_month, c.is_open,
             c.coverage_limit_at_loss, c.deductible_at_loss, c.case_reserve,
             coalesce(sum(p.payment_amount) FILTER (WHERE p.payment_type = 'INDEMNITY'), 0) AS paid_indemnity,
             coalesce(sum(p.payment_amount) FILTER (WHERE p.payment_type = 'EXPENSE'), 0) AS paid_expense,
             coalesce(sum(p.payment_amount) FILTER (WHERE p.payment_type = 'RECOVERY'), 0) AS recoveries,
             coalesce(sum(p.payment_amount), 0) AS incremental_paid
      FROM fct_claims c
      LEFT JOIN dim_policy v ON v.policy_id = c.policy_id
                            AND c.loss_date >= v.effective_from AND c.loss_date < v.effective_to
      LEFT JOIN fct_claim_payments p ON p.claim_id = c.claim_id AND p.payment_amount IS NOT NULL
                                    AND p.payment_date <= DATE '2025-12-31'
      GROUP BY ALL)"""
