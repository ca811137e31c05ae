"""Accounting for every raw premium, claim and payment row on its way to the reports.

A raw row is 'superseded' when the staged feed keeps another row of its key,
'excluded' when its policy or claim is unknown, 'outside_report' when its product line
or month is not in the reports, and 'reported' otherwise.  All but the first follow from
the row alone, so only rows whose key may come again are compared with each other.  Of
these, exact repeats are counted first and carried as one, so neither they nor the many
re-sends of one key meet in a single task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, functions as F

from perilstack.functions import clean_text
from perilstack.operators.dedupe import order_struct
from perilstack.plans import staging
from perilstack.plans.reserving import MONEY
from perilstack.sqltext import parse_date_sql

REPORTED = "reported"


class TracedFeed(NamedTuple):
    """Raw rows with the outcome each has if the staged feed keeps it, and how to tell whether it does."""

    rows: DataFrame
    clean: Callable[..., DataFrame]
    key: str


def _traced(raw: DataFrame, clean: Callable[..., DataFrame], key: str, parents: DataFrame, parent: str,
            date: str, amount: str, lines: DataFrame, start: dt.date, as_of: dt.date) -> TracedFeed:
    """``_raw`` (the row), ``_again`` (whether its key may come again), ``_outcome``, ``_month`` of arrival and ``_amount``.

    ``parents`` has the policies or claims that the reports know, with their product line.
    ``_raw`` is NULL for a reported row whose key comes once: nothing asks for it again.
    """
    # Hashes are far smaller to count than keys; keys that share one are only compared in vain.
    key_hash = F.xxhash64(clean_text(key))
    again = (raw.groupBy(key_hash.alias("_hash")).agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") > 1).select("_hash", F.lit(True).alias("_again")))
    known = (parents.join(F.broadcast(lines.select("product_line_code").distinct().withColumn("_line", F.lit(True))),
                          "product_line_code", "left")
             .select(F.col(parent).alias("_parent"), F.coalesce("_line", F.lit(False)).alias("_line")))
    # The rows stream past both tables, so those of one large policy are never sorted in one
    # task, and are cleaned only then: the shuffles carry nothing beside the raw columns.
    met = (raw.join(again.hint("shuffle_hash"), key_hash == F.col("_hash"), "left")
           .join(known.hint("shuffle_hash"), clean_text(parent) == F.col("_parent"), "left"))
    in_report = F.col("_line") & F.coalesce(F.trunc(date, "month").between(F.lit(start), F.lit(as_of)), F.lit(False))
    outcome = F.when(F.col("_line").isNull(), "excluded").when(in_report, REPORTED).otherwise("outside_report")
    traced = clean(met.withColumn("_raw", F.struct(*raw.columns)), ("_raw", "_again", "_line")).select(
        "_raw", F.coalesce("_again", F.lit(False)).alias("_again"), outcome.alias("_outcome"),
        F.trunc("_loaded_at", "month").alias("_month"), F.coalesce(F.col(amount), F.lit(0)).alias("_amount"))
    needed = F.col("_again") | (F.col("_outcome") != REPORTED)
    return TracedFeed(traced.withColumn("_raw", F.when(needed, F.col("_raw"))), clean, key)


def source_outcomes(feeds: dict[str, DataFrame], policies: DataFrame, claims: DataFrame, lines: DataFrame,
                    start: dt.date, as_of: dt.date) -> dict[str, TracedFeed]:
    """Traced rows of each feed; ``policies`` and ``claims`` are those that reports know."""
    report = (lines, start, as_of)
    return {
        "premiums": _traced(feeds["premiums"], staging.clean_premiums, "premium_id", policies, "policy_id",
                            "coverage_start_date", "written_premium", *report),
        "claims": _traced(feeds["claims"], staging.claim_headers, "claim_id", claims, "claim_id",
                          "loss_date", "case_reserve", *report),
        "claim_payments": _traced(feeds["claim_payments"], staging.clean_claim_payments, "payment_id", claims,
                                  "claim_id", "payment_date", "payment_amount", *report),
    }


def _settled(traced: TracedFeed) -> DataFrame:
    """Final outcomes: ``_raw``, ``_outcome``, ``_month``, ``_amount`` and the number ``_n`` of equal rows."""
    columns = ["_raw", "_outcome", "_month", "_amount"]
    once = traced.rows.where(~F.col("_again")).select(*columns, F.lit(1).cast("long").alias("_n"))
    counted = traced.rows.where("_again").groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    rows = traced.clean(counted.select("_raw.*", *columns, "_n"), (*columns, "_n"))
    staged = rows.drop(*columns, "_n")
    order = [("_loaded_at", "desc")] + [(c, "asc") for c in staged.columns if c != "_loaded_at"]
    kept = (rows.groupBy(traced.key).agg(F.min_by("_raw", F.struct(order_struct(staged, order), "_raw")).alias("_kept"))
            .select("_kept"))
    # Whole rows are compared, so that the re-sends of one key are spread over tasks.
    compared = rows.join(kept, F.col("_raw").eqNullSafe(F.col("_kept")), "left")
    superseded = F.col("_n") - F.when(F.col("_kept").isNull(), 0).otherwise(1)
    parts = F.array(F.struct(F.lit("superseded").alias("_outcome"), superseded.alias("_n")),
                    F.struct(F.col("_outcome"), (F.col("_n") - superseded).alias("_n")))
    repeated = compared.select("_raw", "_month", "_amount", F.inline(parts)).where(F.col("_n") > 0)
    return once.unionByName(repeated)


def reconcile_sources(outcomes: dict[str, TracedFeed], root: str) -> DataFrame:
    """Rows and amounts per feed, arrival month and outcome.

    Every row that is not reported is written unchanged, with its ``outcome``, to
    ``root``/unreported/<feed>.
    """
    totals = None
    for feed, traced in outcomes.items():
        path = f"{root}/outcomes/{feed}"
        traced.rows.write.option("compression", "zstd").parquet(path)
        rows = _settled(traced._replace(rows=traced.rows.sparkSession.read.parquet(path)))
        copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n")))
        (rows.where(F.col("_outcome") != REPORTED)
         .select("_raw.*", F.col("_outcome").alias("outcome"), copies.alias("_copy")).drop("_copy")
         .write.parquet(f"{root}/unreported/{feed}"))
        part = (rows.groupBy(F.lit(feed).alias("feed"), F.col("_month").alias("arrival_month"),
                             F.col("_outcome").alias("outcome"))
                .agg(F.sum("_n").alias("row_count"), F.sum(F.col("_amount") * F.col("_n")).cast(MONEY).alias("amount")))
        totals = part if totals is None else totals.union(part)
    return totals


# DuckDB statement of the reconciliation, used to test it: rows are numbered per key.
_PREMIUM_ROWS_SQL = f"""SELECT trim(premium_id) AS premium_id, trim(policy_id) AS policy_id, installment_number,
    {parse_date_sql('coverage_start_date')} AS coverage_start_date,
    {parse_date_sql('coverage_end_date')} AS coverage_end_date,
    CAST(written_premium_cents * 0.01 AS DECIMAL(18,2)) AS written_premium, _loaded_at FROM premiums"""

_PAYMENT_ROWS_SQL = f"""SELECT trim(payment_id) AS payment_id, trim(claim_id) AS claim_id,
    {parse_date_sql('payment_date')} AS payment_date, upper(trim(payment_type)) AS payment_type,
    CAST(amount_cents * 0.01 AS DECIMAL(18,2)) AS payment_amount, _loaded_at FROM claim_payments"""


def _feed_sql(feed: str, rows: str, columns: list[str], parents: str, parent: str, date: str, amount: str) -> str:
    order = ", ".join(f"{column} NULLS LAST" for column in columns[1:])
    return f"""
SELECT '{feed}' AS feed, CAST(date_trunc('month', r._loaded_at) AS DATE) AS arrival_month,
       CASE WHEN rn > 1 THEN 'superseded' WHEN t.{parent} IS NULL THEN 'excluded'
            WHEN t.product_line_code IN (SELECT product_line_code FROM stg_product_lines)
             AND r.{date} BETWEEN DATE '2024-01-01' AND DATE '2025-12-31' THEN 'reported'
            ELSE 'outside_report' END AS outcome, coalesce(r.{amount}, 0) AS amount
FROM (SELECT *, row_number() OVER (PARTITION BY {columns[0]} ORDER BY _loaded_at DESC NULLS LAST, {order}) AS rn
      FROM ({rows})) r LEFT JOIN {parents} t ON t.{parent} = r.{parent}"""


SOURCE_TO_MART_RECONCILIATION_SQL = (
    "SELECT feed, arrival_month, outcome, count(*) AS row_count, sum(amount) AS amount FROM ("
    + " UNION ALL ".join([
        _feed_sql("premiums", _PREMIUM_ROWS_SQL,
                  ["premium_id", "policy_id", "installment_number", "coverage_start_date", "coverage_end_date",
                   "written_premium"], "stg_policies", "policy_id", "coverage_start_date", "written_premium"),
        _feed_sql("claims", "SELECT * FROM claim_headers",
                  ["claim_id", "claim_number", "policy_id", "loss_date", "reported_date", "closed_date",
                   "claim_status", "cause_of_loss", "case_reserve", "is_reported_date_corrected",
                   "is_reserve_corrected"], "claims_enriched", "claim_id", "loss_date", "case_reserve"),
        _feed_sql("claim_payments", _PAYMENT_ROWS_SQL,
                  ["payment_id", "claim_id", "payment_date", "payment_type", "payment_amount"],
                  "claims_enriched", "claim_id", "payment_date", "payment_amount")])
    + ") GROUP BY ALL")
