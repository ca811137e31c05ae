"""Paid loss per product line and payment month, maintained from the
stream of payment arrivals.

Every micro-batch turns into a set of signed deltas: for each payment whose
latest version changes, the old version's contribution is subtracted and
the new one's added.  Deltas are written under the batch id (a replayed
batch rewrites the same folder) and the aggregate is their sum, so a
corrected re-send replaces its earlier version instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from perilstack.functions import month_start
from perilstack.operators.dedupe import dedupe_latest
from perilstack.plans.staging import clean_claim_payments
from perilstack.streaming.latest import read_log, run_to_log

DELTA_SCHEMA = ("product_line_code string, payment_month date, d_amount decimal(38,2), "
                "d_nonnull bigint, d_count bigint")


def _contributions(rows: DataFrame, claims: DataFrame, sign: int) -> DataFrame:
    counted = rows.join(claims, "claim_id", "inner")
    return counted.select(
        "product_line_code", month_start("payment_date").alias("payment_month"),
        (F.col("payment_amount") * F.lit(sign)).cast("decimal(38,2)").alias("d_amount"),
        F.when(F.col("payment_amount").isNotNull(), F.lit(sign)).otherwise(F.lit(0))
        .cast("bigint").alias("d_nonnull"),
        F.lit(sign).cast("bigint").alias("d_count"))


def paid_loss_from_stream(spark: SparkSession, stream: DataFrame, claims: DataFrame,
                          root: str) -> DataFrame:
    """Run the stream to the end and return paid loss per line and month.

    ``claims`` maps ``claim_id`` to ``product_line_code`` for the claims whose
    payments count.
    """
    latest_log, delta_log = f"{root}/latest", f"{root}/deltas"
    claims = claims.select("claim_id", "product_line_code")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = dedupe_latest(clean_claim_payments(batch), "payment_id")
        previous_rows = read_log(spark, latest_log, incoming.schema)
        if "batch_id" in previous_rows.columns:
            previous_rows = previous_rows.where(F.col("batch_id") < batch_id).drop("batch_id")
        touched = previous_rows.join(incoming.select("payment_id"), "payment_id", "left_semi")
        before = dedupe_latest(touched, "payment_id")
        after = dedupe_latest(before.unionByName(incoming), "payment_id")
        # Payments whose kept version changes: the old one leaves, the new one enters.
        changed = after.join(before, after.columns, "left_anti")
        left = before.join(changed.select("payment_id"), "payment_id", "left_semi")
        deltas = (_contributions(changed, claims, 1)
                  .unionByName(_contributions(left, claims, -1))
                  .groupBy("product_line_code", "payment_month")
                  .agg(F.sum("d_amount").cast("decimal(38,2)").alias("d_amount"),
                       F.sum("d_nonnull").alias("d_nonnull"), F.sum("d_count").alias("d_count")))
        deltas.write.mode("overwrite").parquet(f"{delta_log}/batch_id={batch_id:012d}")
        changed.write.mode("overwrite").parquet(f"{latest_log}/batch_id={batch_id:012d}")

    run_to_log(stream, write_batch, f"{root}/_checkpoint")
    deltas = read_log(spark, delta_log, DELTA_SCHEMA)
    totals = (deltas.groupBy("product_line_code", "payment_month")
              .agg(F.sum("d_amount").alias("_amount"), F.sum("d_nonnull").alias("_nonnull"),
                   F.sum("d_count").alias("payment_count")))
    return totals.where(F.col("payment_count") > 0).select(
        "product_line_code", "payment_month",
        F.when(F.col("_nonnull") > 0, F.col("_amount")).cast("decimal(38,2)").alias("paid_loss"),
        F.col("payment_count").cast("bigint").alias("payment_count"))
