"""Jobs without a SQL statement, checked against exact or brute-force results."""

import math

from pyspark.sql import functions as F

from perilstack import catalog
from perilstack.plans import staging
from perilstack.plans.warehouse import Warehouse
from perilstack.session import scratch_path
from perilstack.sources.feeds import scan_raw_table
from perilstack.streaming.latest import feed_stream, latest_table_from_stream
from tests.test_streams import split_feed


def test_approx_distinct_customers_within_five_percent(spark, small_dir):
    w = Warehouse.from_path(spark, small_dir)
    exact = {(r.product_line_code, r.calendar_month): r.n for r in w.fct_premium_earned
             .groupBy("product_line_code", "calendar_month")
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    approx = {(r.product_line_code, r.calendar_month): r.approx_customers for r in
              catalog.distinct_customers_by_line_month_approx(spark, small_dir).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_quantile_ranks_within_one_percent(spark, small_dir):
    w = Warehouse.from_path(spark, small_dir)
    values = {}
    for r in (w.fct_claims.where(F.col("is_open") & F.col("days_open").isNotNull())
              .select("claim_id", "product_line_code", "days_open").distinct().collect()):
        values.setdefault(r.product_line_code, []).append(r.days_open)
    got = {r.product_line_code: r for r in catalog.open_claim_days_quantiles(spark, small_dir)
           .collect()}
    assert set(got) == set(values)
    for line, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[line].n == n
        for q, v in [(0.5, got[line].p50), (0.9, got[line].p90), (0.99, got[line].p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(rank - target) <= 0.01 * n + 1e-9 for rank in ranks)


def test_schema_evolving_merge_matches_plain_load(spark, small_dir):
    plain = catalog.claim_payments_incremental_load(spark, small_dir)
    evolved = catalog.claim_payments_merge_new_columns(spark, small_dir)
    assert evolved.columns == plain.columns
    cols = [c for c in plain.columns if c not in ("is_recovery", "processed_at")]
    assert {tuple(r) for r in plain.select(*cols).collect()} == \
        {tuple(r) for r in evolved.select(*cols).collect()}
    replaced = evolved.where(F.col("processed_at") == F.lit("2026-03-01").cast("timestamp_ntz"))
    assert replaced.where(F.col("is_recovery").isNull()).count() == 0
    kept = evolved.where(F.col("processed_at") != F.lit("2026-03-01").cast("timestamp_ntz"))
    assert kept.where(F.col("is_recovery").isNotNull()).count() == 0


def test_claims_stream_equals_staged_claims(spark, small_dir):
    src = split_feed(small_dir, "claims", 3)
    stream = feed_stream(spark, src, "claims", max_files_per_trigger=1)
    got = latest_table_from_stream(spark, stream, staging.claim_headers, "claim_id",
                                   scratch_path(spark, "claims-stream-test"))
    expected = staging.stg_claims(scan_raw_table(spark, "claims", small_dir))
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in expected.collect()}


def test_warehouse_build_counts_match_jobs(spark, small_dir):
    built = {r.mart: (r.status, r.row_count) for r in catalog.warehouse_build(spark, small_dir)
             .collect()}
    assert len(built) == 21
    for name in ["stg_claims", "dim_customer", "claims_aging", "dim_date"]:
        status, count = built[name]
        if status == "built":
            assert count == getattr(catalog, name)(spark, small_dir).count()
        else:
            assert count is None
    assert built["dim_date"] == ("built", 1461)
