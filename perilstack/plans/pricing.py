"""Exposure, claim frequency and severity, and premium written past a cancellation."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from perilstack.functions.calendar import month_starts
from perilstack.plans.marts import incurred_by_accident_month, with_each
from perilstack.plans.reserving import MONEY, money

YEAR_DAYS = 365.25


def first_cancellations(events: DataFrame) -> DataFrame:
    """Earliest cancellation date of every cancelled policy."""
    return (events.where(F.col("cancellation_date").isNotNull())
            .groupBy("policy_id").agg(F.min("cancellation_date").alias("cancelled_on")))


def exposure_by_month(policies: DataFrame, events: DataFrame, lines: DataFrame, start: dt.date,
                      as_of: dt.date) -> DataFrame:
    """Days on which policies of each line were in force, per month, zero-filled.

    The days before a date X are the sum of X minus each earlier start, less the sum of
    X minus each earlier end.  So starts and ends are counted and their days summed per
    line and month; running sums of these give the exposure up to each month's end, and
    no policy is spread over its days or months.
    """
    ends = F.least("expiration_date", "cancelled_on", F.date_add(F.lit(as_of), 1))
    months = month_starts(start, as_of)
    before = (months[0] - dt.timedelta(days=1)).replace(day=1)
    turns = (policies.join(first_cancellations(events), "policy_id", "left")
             .select("product_line_code", F.col("effective_date").alias("begin"), ends.alias("end"))
             .where(F.col("begin") < F.col("end"))
             .select("product_line_code", F.inline(F.array(
                 F.struct(F.col("begin").alias("day"), F.lit(1).alias("sign")),
                 F.struct(F.col("end").alias("day"), F.lit(-1).alias("sign")))))
             .groupBy("product_line_code",
                      F.greatest(F.trunc("day", "month"), F.lit(before)).alias("calendar_month"))
             .agg(F.sum("sign").alias("n"), F.sum(F.col("sign") * F.unix_date("day")).alias("days")))
    line = Window.partitionBy("product_line_code").orderBy("calendar_month")
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def running(name: str) -> Column:
        return F.sum(F.coalesce(name, F.lit(0))).over(so_far)

    month_end = F.unix_date(F.add_months("calendar_month", 1))
    return (with_each(lines.select("product_line_code"), "calendar_month", [before, *months])
            .join(turns, ["product_line_code", "calendar_month"], "left")
            .withColumn("until_end", month_end * running("n") - running("days"))
            .withColumn("exposure_days", F.col("until_end") - F.lag("until_end").over(line))
            .where(F.col("calendar_month") >= F.lit(months[0]))
            .select("product_line_code", "calendar_month", "exposure_days"))


def claim_frequency_severity(exposure: DataFrame, claims: DataFrame) -> DataFrame:
    """Claims per policy-year, loss per claim and loss per policy-year, by line and accident month."""
    years = F.col("exposure_days") / YEAR_DAYS
    loss = F.col("incurred_loss").cast("double")
    return (exposure.join(incurred_by_accident_month(claims), ["product_line_code", "calendar_month"], "left")
            .select("product_line_code", F.col("calendar_month").alias("accident_month"), "exposure_days",
                    F.coalesce("claim_count", F.lit(0)).alias("claim_count"),
                    money("incurred_loss").alias("incurred_loss"))
            .withColumns({
                "frequency": F.when(F.col("exposure_days") != 0, F.col("claim_count") / years),
                "severity": F.when(F.col("claim_count") != 0, loss / F.col("claim_count")),
                "loss_cost": F.when(F.col("exposure_days") != 0, loss / years)}))


FACTORS = ("product_line_code", "sales_channel", "state_code", "age_band")


def exposure_cells(policies: DataFrame, events: DataFrame, customers: DataFrame, claims: DataFrame,
                   as_of: dt.date) -> DataFrame:
    """Exposed days and claims per combination of ``FACTORS``, over policies with exposed days."""
    end = F.least("expiration_date", "cancelled_on", F.date_add(F.lit(as_of), 1))
    terms = (policies.join(first_cancellations(events), "policy_id", "left")
             .join(customers.select("customer_id", "state_code", "age_band"), "customer_id", "left")
             .select("policy_id", *FACTORS, F.col("effective_date").alias("begin"), end.alias("end"))
             .where(F.col("begin") < F.col("end")))
    # Claims are counted per policy and day first, so that a policy with very many meets the join as few rows.
    losses = (claims.groupBy("policy_id", "loss_date").agg(F.count(F.lit(1)).alias("claim_count"))
              .join(terms, "policy_id").where((F.col("loss_date") >= F.col("begin")) & (F.col("loss_date") < F.col("end")))
              .select(*FACTORS, F.lit(0).alias("exposure_days"), "claim_count"))
    return (terms.select(*FACTORS, F.datediff("end", "begin").alias("exposure_days"), F.lit(0).alias("claim_count"))
            .union(losses).groupBy(*FACTORS)
            .agg(F.sum("exposure_days").alias("exposure_days"), F.sum("claim_count").alias("claim_count")))


def fit_relativities(levels: np.ndarray, n_levels: int, years: np.ndarray, claims: np.ndarray) -> np.ndarray:
    """Logarithms of the base and of each level's relativity, by Newton's method.

    ``levels`` has the numbers of each cell's levels.  They minimise the Poisson deviance
    plus half the sum of squared logarithms of the relativities, which is convex.
    """
    design = np.zeros((len(years), n_levels + 1))
    design[:, 0] = 1
    np.put_along_axis(design, levels + 1, 1, axis=1)
    penalty = np.r_[0.0, np.ones(n_levels)]

    def loss(at: np.ndarray) -> float:
        return years @ np.exp(design @ at) - claims @ (design @ at) + penalty @ at**2 / 2

    logs = np.r_[np.log(claims.sum() / years.sum()), np.zeros(n_levels)]
    for _ in range(100):
        expected = years * np.exp(design @ logs)
        slope = design.T @ (expected - claims) + penalty * logs
        step = np.linalg.solve((design * expected[:, None]).T @ design + np.diag(penalty), slope)
        while loss(logs - step) > loss(logs) + 1e-9 and np.abs(step).max() > 1e-12:
            step /= 2
        logs = logs - step
        if np.abs(step).max() < 1e-12:
            break
    return logs


def claim_frequency_relativities(cells: DataFrame) -> DataFrame:
    """How much each level of each factor raises or lowers claim frequency, the others held equal.

    A policy's expected claims are its exposed years x base x its levels' relativities.
    ``cells`` (see ``exposure_cells``) are as many as the factors have combinations, however
    many policies there are, so the fit itself is a small local step.  Returns one row per
    level (NULL is one) and one for the base; without claims it is 0, and relativities are 1.
    """
    rows = cells.collect()
    names = sorted({(factor, row[factor]) for row in rows for factor in FACTORS}, key=lambda n: (n[0], n[1] or ""))
    number = {name: i for i, name in enumerate(names)}
    days = np.array([row["exposure_days"] for row in rows], dtype=np.int64)
    claims = np.array([row["claim_count"] for row in rows], dtype=np.int64)
    values = np.r_[0.0, np.ones(len(names))]
    levels = np.array([[number[factor, row[factor]] for factor in FACTORS] for row in rows], dtype=np.int64)
    if claims.sum():
        values = np.exp(fit_relativities(levels, len(names), days / YEAR_DAYS, claims))
    result = [("base", None, int(days.sum()), int(claims.sum()), float(values[0]))]
    for i, (factor, level) in enumerate(names):
        held = (levels == i).any(axis=1)
        result.append((factor, level, int(days[held].sum()), int(claims[held].sum()), float(values[i + 1])))
    return cells.sparkSession.createDataFrame(
        result, "factor string, level string, exposure_days long, claim_count long, relativity double")


def premium_leakage(premiums: DataFrame, earned: DataFrame, events: DataFrame, as_of: dt.date) -> DataFrame:
    """Premium written for days after a policy's first cancellation, per line and month written.

    ``earned`` has the written and earned premium of each installment per month; what an
    installment never earns is its refund exposure.
    """
    cancelled = first_cancellations(events).where(F.col("cancelled_on") <= F.lit(as_of))
    affected = (premiums.where(F.col("coverage_end_date") > F.col("coverage_start_date"))
                .join(cancelled, "policy_id").where(F.col("cancelled_on") < F.col("coverage_end_date"))
                .select("premium_id", F.trunc("coverage_start_date", "month").alias("month")))
    installments = (earned.join(affected, "premium_id")
                    .groupBy("premium_id", "policy_id", "product_line_code", F.col("month").alias("calendar_month"))
                    .agg(F.sum("written_premium").alias("written"), F.sum("earned_premium").alias("earned")))
    return (installments.groupBy("product_line_code", "calendar_month")
            .agg(F.count(F.lit(1)).alias("installment_count"), F.count_distinct("policy_id").alias("policy_count"),
                 F.sum("written").cast(MONEY).alias("written_premium"),
                 F.sum(F.col("written") - F.coalesce("earned", F.lit(0))).cast(MONEY).alias("refund_exposure")))


# DuckDB statements of these models, used to test them; exposure is counted day by day.
CLAIM_FREQUENCY_SEVERITY_SQL = """
SELECT product_line_code, accident_month, exposure_days, claim_count, incurred_loss,
       CASE WHEN exposure_days <> 0 THEN claim_count / (exposure_days / 365.25::DOUBLE) END AS frequency,
       CASE WHEN claim_count <> 0 THEN CAST(incurred_loss AS DOUBLE) / claim_count END AS severity,
       CASE WHEN exposure_days <> 0
            THEN CAST(incurred_loss AS DOUBLE) / (exposure_days / 365.25::DOUBLE) END AS loss_cost
FROM (SELECT l.product_line_code, CAST(m AS DATE) AS accident_month,
             (SELECT count(*) FROM generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS d(day)
              JOIN (SELECT p.product_line_code, p.effective_date, p.expiration_date, min(e.cancellation_date) AS ended
                    FROM stg_policies p LEFT JOIN policy_events e ON e.policy_id = p.policy_id
                    GROUP BY p.policy_id, p.product_line_code, p.effective_date, p.expiration_date) t
                ON day >= t.effective_date AND (t.expiration_date IS NULL OR day < t.expiration_date)
               AND (t.ended IS NULL OR day < t.ended)
              WHERE t.product_line_code = l.product_line_code AND date_trunc('month', day) = m) AS exposure_days,
             (SELECT count(*) FROM fct_claims c
              WHERE c.product_line_code = l.product_line_code AND c.accident_month = m) AS claim_count,
             coalesce((SELECT sum(c.incurred_loss) FROM fct_claims c
                       WHERE c.product_line_code = l.product_line_code AND c.accident_month = m), 0)
                 AS incurred_loss
      FROM stg_product_lines l,
           generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS g(m))"""

PREMIUM_LEAKAGE_SQL = """
SELECT product_line_code, calendar_month, count(*) AS installment_count,
       count(DISTINCT policy_id) AS policy_count, sum(written) AS written_premium,
       sum(written - coalesce(earned, 0)) AS refund_exposure
FROM (SELECT p.premium_id, p.policy_id, CAST(date_trunc('month', p.coverage_start_date) AS DATE) AS calendar_month,
             any_value(i.product_line_code) AS product_line_code, any_value(p.written_premium) AS written,
             sum(i.earned_premium) AS earned
      FROM stg_premiums p
      JOIN (SELECT policy_id, min(cancellation_date) AS ended FROM policy_events GROUP BY policy_id) c
        ON c.policy_id = p.policy_id AND c.ended <= DATE '2025-12-31' AND c.ended < p.coverage_end_date
      JOIN premium_earned_installments i ON i.premium_id = p.premium_id
      WHERE p.coverage_end_date > p.coverage_start_date GROUP BY ALL)
GROUP BY ALL"""
