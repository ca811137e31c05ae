import os
import tempfile

import pyarrow.parquet as pq

from perilstack.plans import staging
from perilstack.session import scratch_path
from perilstack.sources.feeds import scan_raw_table
from perilstack.streaming.latest import feed_stream, latest_table_from_stream


def split_feed(src: str, feed: str, parts: int) -> str:
    """Copy a feed into ``parts`` files in reversed arrival order."""
    table = pq.read_table(f"{src}/{feed}.parquet")
    table = table.sort_by([("_loaded_at", "descending")])
    out = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    os.makedirs(f"{out}/{feed}.parquet")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{out}/{feed}.parquet/part-{i:03d}.parquet")
    return out


def test_stream_upsert_is_independent_of_batching_and_restarts(spark, small_dir):
    src = split_feed(small_dir, "claim_payments", 4)
    root = scratch_path(spark, "stream-test")
    stream = feed_stream(spark, src, "claim_payments", max_files_per_trigger=1)
    first = latest_table_from_stream(spark, stream, staging.clean_claim_payments, "payment_id",
                                     root)
    expected = {tuple(r) for r in staging.stg_claim_payments(
        scan_raw_table(spark, "claim_payments", small_dir)).collect()}
    assert {tuple(r) for r in first.collect()} == expected
    again = feed_stream(spark, src, "claim_payments", max_files_per_trigger=1)
    rerun = latest_table_from_stream(spark, again, staging.clean_claim_payments, "payment_id",
                                     root)
    assert {tuple(r) for r in rerun.collect()} == expected


def test_paid_loss_stream_equals_fact_aggregate(spark, small_dir):
    from pyspark.sql import functions as F

    from perilstack.plans.warehouse import Warehouse
    from perilstack.streaming.paid_loss import paid_loss_from_stream

    w = Warehouse.from_path(spark, small_dir)
    src = split_feed(small_dir, "claim_payments", 3)
    root = scratch_path(spark, "paid-stream-test")
    stream = feed_stream(spark, src, "claim_payments", max_files_per_trigger=1)
    got = {tuple(r) for r in paid_loss_from_stream(spark, stream, w.claims_enriched, root)
           .collect()}
    expected = {tuple(r) for r in w.fct_claim_payments
                .groupBy("product_line_code", "payment_month")
                .agg(F.sum("payment_amount").cast("decimal(38,2)").alias("paid_loss"),
                     F.count(F.lit(1)).alias("payment_count")).collect()}
    assert got == expected
    again = feed_stream(spark, src, "claim_payments", max_files_per_trigger=1)
    rerun = {tuple(r) for r in paid_loss_from_stream(spark, again, w.claims_enriched, root)
             .collect()}
    assert rerun == expected
