"""Reported ratios equal those of a warehouse built from what had arrived by then."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from perilstack import catalog
from perilstack.plans.restatement import known_at
from perilstack.plans.warehouse import Warehouse
from perilstack.session import cut_lineage
from perilstack.sources.feeds import load_feeds


@pytest.fixture(scope="module")
def restatement(spark, small_dir):
    return cut_lineage(catalog.loss_ratio_restatement(spark, small_dir))


@pytest.mark.parametrize("day", [dt.date(2025, 1, 31), dt.date(2025, 8, 31)])
def test_reported_values_are_those_of_a_build_at_that_time(spark, small_dir, restatement, day):
    known = F.col("_loaded_at") < F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")
    feeds = {name: df.where(known) if "_loaded_at" in df.columns else df
             for name, df in load_feeds(spark, small_dir).items()}
    then = Warehouse(spark, feeds).with_params(as_of=day).loss_ratio_monthly
    expected = {(r.product_line_code, r.rolling_12m_earned_premium, r.rolling_12m_incurred_loss,
                 r.rolling_12m_loss_ratio) for r in then.where(F.col("calendar_month") == day.replace(day=1)).collect()}
    found = {(r.product_line_code, r.reported_earned_premium, r.reported_incurred_loss, r.reported_loss_ratio)
             for r in restatement.where(F.col("month_end") == F.lit(day)).collect()}
    assert found == expected


def test_changes_compare_with_the_ratio_of_today(restatement):
    rows = restatement.collect()
    assert len(rows) == 12 * 7 and any(r.ratio_change for r in rows)
    for r in rows:
        known = r.reported_loss_ratio is not None and r.restated_loss_ratio is not None
        assert r.ratio_change == (r.restated_loss_ratio - r.reported_loss_ratio if known else None)


def test_copies_per_month_end_are_not_broadcast(spark):
    sent = spark.range(3).select(F.col("id").cast("string").alias("claim_id"),
                                 F.lit(dt.datetime(2025, 1, 5)).cast("timestamp_ntz").alias("_loaded_at"))
    known = known_at(sent, "claim_id", [dt.date(2025, 1, 31), dt.date(2025, 2, 28)], ["claim_id"])
    joined = known.join(known.select("claim_id", F.lit(1).alias("one")), "claim_id")
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 6
