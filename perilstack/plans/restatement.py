"""What loss ratios were reported at past month-ends, from the arrival times of all rows.

A report at month-end C saw the latest arrival of each key by then.  Each arrival that
was the latest at some month-end is in force there until another one replaces it, so
one pass gives every feed as it was known at all cut-offs (``known_at``).  Ids then
start with their cut-off, which keeps the cut-offs apart in the same models that build
today's tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from perilstack.functions import month_start, safe_ratio
from perilstack.functions.calendar import month_ends
from perilstack.operators.dedupe import dedupe_latest
from perilstack.plans import staging
from perilstack.plans.intermediate import (claim_payment_totals, claims_enriched,
                                           premium_earned_installments)
from perilstack.plans.marts import with_each
from perilstack.plans.reserving import MONEY, money


def known_at(cleaned: DataFrame, key: str, cut_offs: list[dt.date], ids: list[str]) -> DataFrame:
    """The latest arrival of each key by each month-end, its ``ids`` starting with the month-end.

    Arrivals of one month are reduced to the latest first, so a key has at most one row
    per cut-off in the window that follows, however often it was sent.  Spark's size
    estimate leaves out the copies per cut-off, so joins are told not to broadcast them.
    """
    month = F.greatest(F.trunc(F.to_date("_loaded_at"), "month"), F.trunc(F.lit(cut_offs[0]), "month"))
    arrived = (cleaned.withColumn("_since", month)
               .where(F.col("_since") <= F.lit(cut_offs[-1])))
    following = F.lead("_since").over(Window.partitionBy(key).orderBy("_since"))
    last = F.coalesce(F.add_months(following, -1), F.trunc(F.lit(cut_offs[-1]), "month"))
    months = F.sequence(F.col("_since"), F.col("_last"), F.expr("INTERVAL 1 MONTH"))
    latest = dedupe_latest(arrived, [key, "_since"]).withColumn("_last", last)
    return (latest.withColumn("_month", F.explode(months))
            .withColumns({c: F.concat(F.last_day("_month").cast("string"), F.lit("|"), c) for c in ids})
            .drop("_since", "_last", "_month").hint("merge"))


def cut_off(key: str) -> Column:
    """The month-end that an id of ``known_at`` starts with."""
    return F.substring(key, 1, 10).cast("date")


def loss_ratio_restatement(feeds: dict[str, DataFrame], restated: DataFrame, lines: DataFrame,
                           report_start: dt.date, start: dt.date, end: dt.date) -> DataFrame:
    """Trailing loss ratios as reported at each month-end from ``start`` to ``end``, and as known now.

    ``restated`` is the monthly loss ratio of today.  Rows that arrive after a month-end
    never change what was reported there.
    """
    ends = month_ends(start, end)
    policies = known_at(staging.clean_policies(feeds["policies"]), "policy_id", ends, ["policy_id"])
    changes = known_at(staging.clean_policy_changes(feeds["policy_changes"]), "change_id", ends, ["policy_id"])
    premiums = known_at(staging.clean_premiums(feeds["premiums"]), "premium_id", ends, ["premium_id", "policy_id"])
    headers = known_at(staging.claim_headers(feeds["claims"]), "claim_id", ends, ["claim_id", "policy_id"])
    payments = known_at(staging.clean_claim_payments(feeds["claim_payments"]), "payment_id", ends, ["claim_id"])

    cancellations = changes.where(F.col("change_type") == "CANCELLATION").select(
        "policy_id", F.col("change_effective_date").alias("cancellation_date"))
    earned = premium_earned_installments(premiums, policies, cancellations, cut_off("policy_id"))
    claims = claims_enriched(headers, policies, claim_payment_totals(payments, cut_off("claim_id")),
                             cut_off("claim_id"))

    def trailing(rows: DataFrame, month: Column, amount: str, name: str) -> DataFrame:
        """Sum over the twelve months up to each cut-off, per line."""
        at = F.col("month_end")
        first = F.greatest(F.add_months(F.trunc(at, "month"), -11), F.lit(report_start))
        return (rows.select(cut_off("policy_id").alias("month_end"), "product_line_code", month.alias("month"), amount)
                .where(F.col("month").between(first, at))
                .groupBy("month_end", "product_line_code").agg(F.sum(amount).alias(name)))

    def ratio(loss: str, premium: str) -> Column:
        return F.round(safe_ratio(loss, premium), 4).cast("decimal(10,4)")

    keys = ["month_end", "product_line_code"]
    now = restated.select(
        F.last_day("calendar_month").alias("month_end"), "product_line_code",
        F.col("rolling_12m_earned_premium").alias("restated_earned_premium"),
        F.col("rolling_12m_incurred_loss").alias("restated_incurred_loss"),
        F.col("rolling_12m_loss_ratio").alias("restated_loss_ratio"))
    return (with_each(lines.select("product_line_code"), "month_end", ends)
            .join(trailing(earned, F.col("calendar_month"), "earned_premium", "premium"), keys, "left")
            .join(trailing(claims, month_start("loss_date"), "incurred_loss", "loss"), keys, "left")
            .join(now, keys, "left")
            .withColumns({"reported_earned_premium": money("premium"), "reported_incurred_loss": money("loss")})
            .withColumn("reported_loss_ratio", ratio("reported_incurred_loss", "reported_earned_premium"))
            .select(*keys, "reported_earned_premium", F.col("restated_earned_premium").cast(MONEY),
                    "reported_incurred_loss", F.col("restated_incurred_loss").cast(MONEY),
                    "reported_loss_ratio", "restated_loss_ratio",
                    (F.col("restated_loss_ratio") - F.col("reported_loss_ratio")).cast("decimal(10,4)")
                    .alias("ratio_change")))
