"""Portfolio analytics over the marts: sketches, portfolio views, the
month-end aging series and the volume monitor."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from perilstack.functions.calendar import month_ends
from perilstack.plans.marts import (
    aging_aggregates, mean_1, open_claim_bands, with_bands, with_each,
)

MONEY = "decimal(38,2)"


def open_claim_days_quantiles(claims: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days open per line.

    ``percentile_approx`` keeps a mergeable sketch per line and task, so a
    line with most of the claims is still combined on the map side.  With
    ``accuracy`` a the rank error is at most n / a.
    """
    values = (claims.where(F.col("is_open") & F.col("days_open").isNotNull())
              .select("claim_id", "product_line_code", "days_open")
              .dropDuplicates(["claim_id"]))
    q = F.percentile_approx("days_open", [0.5, 0.9, 0.99], accuracy)
    return (values.groupBy("product_line_code")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("product_line_code", "n",
                    F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"),
                    F.col("_q")[2].cast("int").alias("p99")))


def distinct_customers_by_line_month_approx(premium: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers with premium activity per line and month
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    return (premium.groupBy("product_line_code", "calendar_month")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double")
                 .alias("approx_customers")))


def customer_portfolio_by_line(policies: DataFrame, premium: DataFrame, claims: DataFrame,
                               customers: DataFrame) -> DataFrame:
    """Policies, premium, claims and incurred loss per customer and line.

    Premium and claims are reduced to one row per policy first, then joined to
    the policies on the policy id (never NULL) and grouped once; a NULL line
    code is a group of its own.
    """
    prem = (premium.groupBy("policy_id")
            .agg(F.sum("written_premium").alias("_written"),
                 F.sum("earned_premium").alias("_earned")))
    clm = (claims.select("claim_id", "policy_id", "incurred_loss").dropDuplicates(["claim_id"])
           .groupBy("policy_id")
           .agg(F.count(F.lit(1)).alias("_claims"), F.sum("incurred_loss").alias("_incurred")))
    zero = F.lit(0).cast(MONEY)
    per_customer = (policies.select("policy_id", "customer_id", "product_line_code")
                    .join(prem, "policy_id", "left").join(clm, "policy_id", "left")
                    .groupBy("customer_id", "product_line_code")
                    .agg(F.count(F.lit(1)).alias("policy_count"),
                         F.coalesce(F.sum("_written"), zero).cast(MONEY).alias("written_premium"),
                         F.coalesce(F.sum("_earned"), zero).cast(MONEY).alias("earned_premium"),
                         F.coalesce(F.sum("_claims"), F.lit(0)).cast("bigint")
                         .alias("claim_count"),
                         F.coalesce(F.sum("_incurred"), zero).cast(MONEY).alias("incurred_loss")))
    names = customers.select("customer_id", "customer_type", "customer_name")
    return per_customer.join(names, "customer_id", "left").select(
        "customer_id", "product_line_code", "customer_type", "customer_name", "policy_count",
        "written_premium", "earned_premium", "claim_count", "incurred_loss")


def claims_aging_month_end_series(claims_at_end: DataFrame, payments: DataFrame,
                                  lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The aging report at every month-end from ``start`` to ``end``, in one job.

    ``claims_at_end`` are the fact claims as of ``end`` (each linked to its
    version); a claim enters month-end M once it is reported by M.  Paid to
    date at M sums payments dated by M: payments are summed per claim and
    month first, and each monthly sum is spread to the month-ends at or after
    its month (at most the number of month-ends).  Status, reserve and close
    date are the latest header's at every M.
    """
    ends = month_ends(start, end)
    first_me, last_me = F.lit(ends[0]), F.lit(ends[-1])
    pay_month_end = F.greatest(F.last_day("payment_date"), first_me)
    monthly = (payments.where(F.col("payment_date").isNotNull()
                              & (F.col("payment_date") <= last_me))
               .groupBy("claim_id", pay_month_end.alias("_from"))
               .agg(F.sum("payment_amount").alias("_paid"), F.count(F.lit(1)).alias("_n")))
    spread = (monthly.withColumn("_m", F.explode(F.sequence(
        F.trunc("_from", "month"), F.trunc(last_me, "month"), F.expr("INTERVAL 1 MONTH"))))
        .groupBy("claim_id", F.last_day("_m").alias("as_of_date"))
        .agg(F.sum("_paid").alias("_paid_to_date"), F.sum("_n").alias("_n_to_date")))
    reported_from = F.greatest(F.last_day("reported_date"), first_me)
    per_month = (claims_at_end.where(F.col("reported_date") <= last_me)
                 .select("claim_id", "product_line_code", "reported_date", "closed_date",
                         "is_open", "case_reserve")
                 .withColumn("_m", F.explode(F.sequence(
                     F.trunc(reported_from, "month"), F.trunc(last_me, "month"),
                     F.expr("INTERVAL 1 MONTH"))))
                 .withColumn("as_of_date", F.last_day("_m"))
                 .join(spread, ["claim_id", "as_of_date"], "left"))
    zero = F.lit(0).cast("decimal(28,2)")
    # Without payments the total is zero; with NULL amounts only it is unknown.
    net_paid = F.when(F.col("_n_to_date").isNull(), zero).otherwise(
        F.col("_paid_to_date")).cast("decimal(28,2)")
    at_m = (per_month.withColumn("net_paid", net_paid)
            .withColumn("incurred_loss", (net_paid + F.col("case_reserve")).cast("decimal(28,2)"))
            .withColumn("days_open", F.datediff(F.coalesce("closed_date", "as_of_date"),
                                                F.col("reported_date"))))
    agg = aging_aggregates(open_claim_bands(at_m), ["as_of_date"])
    grid = with_bands(with_each(lines.select("product_line_code"), "as_of_date", ends))
    zero38 = F.lit(0).cast(MONEY)
    return grid.join(agg, ["as_of_date", "product_line_code", "bucket_order"], "left").select(
        "as_of_date", "product_line_code", "bucket_order", "aging_bucket",
        F.coalesce("open_claim_count", F.lit(0).cast("bigint")).alias("open_claim_count"),
        F.coalesce("case_reserve", zero38).alias("case_reserve"),
        F.coalesce("net_paid_to_date", zero38).alias("net_paid_to_date"),
        F.coalesce("incurred_loss", zero38).alias("incurred_loss"),
        F.when(F.col("_days_n") > 0, mean_1(F.col("_days_total"), F.col("_days_n")))
        .alias("avg_days_open"),
        "max_days_open")


def volume_anomaly_monitor(installments: DataFrame, payments: DataFrame, lines: DataFrame,
                           start: dt.date, end: dt.date, window_days: int = 28,
                           threshold: float = 3.0, min_history: int = 14) -> DataFrame:
    """Flag unusual daily premium and payment volumes per product line.

    Daily volumes (written premium by coverage start, paid amount by payment
    date) are zero-filled over every day from ``start`` to ``end`` and
    compared with the mean and standard deviation of the previous
    ``window_days`` days of the same line and metric.  A day is flagged when
    it lies more than ``threshold`` standard deviations from that mean, once
    ``min_history`` days of history exist.
    """
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    prem = (installments.select("product_line_code", F.col("_day").alias("activity_date"),
                                F.col("written_premium").alias("_amount"))
            .groupBy("product_line_code", "activity_date")
            .agg(F.sum("_amount").alias("value"), F.count(F.lit(1)).alias("n_items"))
            .withColumn("metric", F.lit("written_premium")))
    paid = (payments.select("product_line_code", F.col("payment_date").alias("activity_date"),
                            F.col("payment_amount").alias("_amount"))
            .groupBy("product_line_code", "activity_date")
            .agg(F.sum("_amount").alias("value"), F.count(F.lit(1)).alias("n_items"))
            .withColumn("metric", F.lit("paid_loss")))
    volumes = prem.unionByName(paid)
    grid = with_each(with_each(lines.select("product_line_code"), "activity_date", days),
                     "metric", ["written_premium", "paid_loss"])
    keys = ["metric", "product_line_code", "activity_date"]
    daily = (grid.join(volumes, keys, "left")
             .withColumn("value", F.coalesce(F.col("value").cast("double"), F.lit(0.0)))
             .withColumn("n_items", F.coalesce("n_items", F.lit(0).cast("bigint"))))
    w = (Window.partitionBy("metric", "product_line_code").orderBy("activity_date")
         .rowsBetween(-window_days, -1))
    stats = (daily.withColumn("trailing_mean", F.avg("value").over(w))
             .withColumn("trailing_stddev", F.stddev_samp("value").over(w))
             .withColumn("_history", F.count("value").over(w)))
    z = F.when(F.col("trailing_stddev") > 0,
               (F.col("value") - F.col("trailing_mean")) / F.col("trailing_stddev"))
    return stats.select(
        *keys, "value", "n_items", "trailing_mean", "trailing_stddev", z.alias("z_score"),
        F.coalesce((F.col("_history") >= min_history) & (F.abs(z) > threshold), F.lit(False))
        .alias("is_anomaly"))


# DuckDB statement of the portfolio view, used to test it.
CUSTOMER_PORTFOLIO_BY_LINE_SQL = """
SELECT p.customer_id, p.product_line_code, c.customer_type, c.customer_name,
       count(*) AS policy_count,
       CAST(coalesce(sum(pr.w), 0) AS DECIMAL(38,2)) AS written_premium,
       CAST(coalesce(sum(pr.e), 0) AS DECIMAL(38,2)) AS earned_premium,
       CAST(coalesce(sum(cl.n), 0) AS BIGINT) AS claim_count,
       CAST(coalesce(sum(cl.inc), 0) AS DECIMAL(38,2)) AS incurred_loss
FROM stg_policies p
LEFT JOIN (SELECT policy_id, sum(written_premium) AS w, sum(earned_premium) AS e
           FROM fct_premium_earned GROUP BY policy_id) pr ON p.policy_id = pr.policy_id
LEFT JOIN (SELECT policy_id, count(*) AS n, sum(incurred_loss) AS inc
           FROM (SELECT DISTINCT claim_id, policy_id, incurred_loss FROM fct_claims)
           GROUP BY policy_id) cl ON p.policy_id = cl.policy_id
LEFT JOIN dim_customer c ON p.customer_id = c.customer_id
GROUP BY p.customer_id, p.product_line_code, c.customer_type, c.customer_name"""
