"""A build publishes only what no failed check stands before."""

import pytest
from pyspark.sql import functions as F

from perilstack.plans import build, checks
from perilstack.plans.warehouse import Warehouse
from perilstack.session import scratch_path


@pytest.fixture
def warehouse(spark, small_dir):
    return lambda: Warehouse.from_path(spark, small_dir, shared_root=scratch_path(spark, "models"))


def fail(monkeypatch, *names):
    """Let exactly these checks fail."""
    def report(spark, violations):
        return spark.createDataFrame([(n, 1, "error", "fail") for n in names] or [("none__stg_claims__x", 0, "error", "pass")],
                                     "check_name string, failures bigint, severity string, status string")
    monkeypatch.setattr(checks, "quality_report", report)


def test_tables_after_a_failed_check_keep_their_last_publication(spark, warehouse, monkeypatch):
    root = scratch_path(spark, "warehouse")
    fail(monkeypatch, "unique__stg_claims__claim_id")
    first = {r.mart: r.status for r in build.build_warehouse(warehouse(), root).collect()}
    skipped = {"claims_enriched", "fct_claims", "fct_claim_payments", "loss_ratio_monthly", "claims_aging"}
    assert {name for name, status in first.items() if status == "skipped"} == skipped
    published = build.published_tables(spark, root)
    assert set(published) == set(build.BUILD_GRAPH) - skipped | {"quality_report"}

    fail(monkeypatch)
    build.build_warehouse(warehouse(), root)
    complete = build.published_tables(spark, root)
    assert set(complete) == {*build.BUILD_GRAPH, "quality_report"}
    fail(monkeypatch, "unique__stg_policies__policy_id")
    rows = build.build_warehouse(warehouse(), root).where(F.col("status") == "skipped").collect()
    after = build.published_tables(spark, root)
    assert rows and {r.mart for r in rows} == {name for name in build.BUILD_GRAPH if after[name] == complete[name]}
    assert spark.read.parquet(after["fct_claims"]).count() > 0


def test_shared_models_are_written_once(spark, small_dir):
    models, root = scratch_path(spark, "models"), scratch_path(spark, "marts")
    w = Warehouse.from_path(spark, small_dir, shared_root=models).materialized(root)
    files = [f for name in w.SHARED_MODELS for f in getattr(w, name).inputFiles()]
    assert files and all(f"{root}/" in f or root.removeprefix("file:") in f for f in files)
    assert not w.fct_premium_earned.isEmpty()
