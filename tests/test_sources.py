import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from perilstack import catalog
from perilstack.plans.build import land_feeds
from perilstack.session import scratch_path
from perilstack.sources.feeds import SchemaMismatch, conform, feed_schema, scan_raw_table


def test_landing_is_an_exact_round_trip(spark, small_dir):
    root = scratch_path(spark, "landed-test")
    counts = {r.feed: (r.row_count, r.column_count) for r in land_feeds(spark, small_dir, root)
              .collect()}
    assert counts["claims"][1] == 10
    for feed in ["claims", "premiums"]:
        source = scan_raw_table(spark, feed, small_dir)
        landed = spark.read.parquet(f"{root}/{feed}")
        assert source.exceptAll(landed).count() == 0 and landed.exceptAll(source).count() == 0
        assert counts[feed][0] == source.count()


def test_schema_mismatch_fails(spark):
    wrong = spark.createDataFrame([("x", 1)], "payment_id string, amount_cents int")
    with pytest.raises(SchemaMismatch):
        conform(wrong, "claim_payments")


def test_undeclared_column_is_left_out_or_fails(spark):
    more = spark.createDataFrame([], feed_schema("product_lines")).withColumn("extra", F.lit(1))
    assert "extra" not in conform(more, "product_lines").columns
    with pytest.raises(SchemaMismatch, match="extra"):
        conform(more, "product_lines", allow_more=False)
    with pytest.raises(FileNotFoundError):
        scan_raw_table(spark, "claims", "/nonexistent-folder")


def test_marts_export_counts_match_extracts(spark, small_dir):
    written = {r.extract: (r.row_count, r.header) for r in catalog.marts_export(spark, small_dir)
               .collect()}
    recent = catalog.loss_ratio_recent(spark, small_dir)
    assert written["loss_ratio_recent"] == (recent.count(), ",".join(recent.columns))
    assert set(written) == {"loss_ratio_by_product_line", "loss_ratio_recent",
                            "claims_aging_nonempty", "policy_history_example"}
