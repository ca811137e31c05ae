from pyspark.sql import functions as F

from perilstack import catalog
from perilstack.plans.warehouse import Warehouse
from perilstack.session import scratch_path
from perilstack.sources.feeds import load_feeds


def test_every_row_is_accounted_for(spark, small_dir):
    feeds = load_feeds(spark, small_dir)
    root = scratch_path(spark, "reconciliation-test")
    w = Warehouse(spark, feeds, shared_root=f"{root}/models")
    rows = w.source_to_mart_reconciliation(root).collect()
    for feed in ("premiums", "claims", "claim_payments"):
        raw = feeds[feed]
        assert sum(r.row_count for r in rows if r.feed == feed) == raw.count()
        left = spark.read.parquet(f"{root}/unreported/{feed}")
        assert left.columns == [*raw.columns, "outcome"]
        assert left.count() == sum(r.row_count for r in rows if r.feed == feed and r.outcome != "reported")
        assert left.drop("outcome").exceptAll(raw).count() == 0
    totals = w.loss_ratio_monthly.selectExpr("sum(written_premium) w", "sum(paid_loss) p").first()
    reported = {r.feed: 0 for r in rows}
    for r in rows:
        reported[r.feed] += r.amount if r.outcome == "reported" else 0
    assert (reported["premiums"], reported["claim_payments"]) == (totals.w, totals.p)


def test_all_subsets_of_dimensions_have_equal_totals(spark, small_dir):
    metrics = catalog.loss_ratio_metrics(spark, small_dir)
    totals = (metrics.groupBy("time_grain", "last_month", "split_by")
              .agg({"written_premium": "sum", "incurred_loss": "sum", "claim_count": "sum"}).collect())
    assert len({r.split_by for r in totals}) == 16
    assert len({tuple(r[:2]) for r in totals}) == len({(*r[:2], *r[3:]) for r in totals}) == 24 + 8 + 2 + 24


def test_only_rows_that_may_be_asked_for_again_are_kept(spark, small_dir):
    feeds = load_feeds(spark, small_dir)
    root = scratch_path(spark, "reconciliation-test")
    # Made up: each payment is sent twice more, once as an exact copy and once a day later.
    later = feeds["claim_payments"].withColumn("_loaded_at", F.expr("_loaded_at + interval 1 day"))
    sent = feeds["premiums"], feeds["claim_payments"].union(feeds["claim_payments"]).union(later)
    feeds = feeds | dict(zip(("premiums", "claim_payments"), sent))
    rows = Warehouse(spark, feeds).source_to_mart_reconciliation(root).collect()
    kept = sum(r.row_count for r in rows if r.feed == "claim_payments" and r.outcome != "superseded")
    assert kept == feeds["claim_payments"].selectExpr("count(distinct trim(payment_id))").first()[0]
    premiums = spark.read.parquet(f"{root}/outcomes/premiums")
    assert premiums.where("_raw is null and _outcome = 'reported'").count() > premiums.count() / 2
    assert premiums.where("_raw is null and (_again or _outcome <> 'reported')").count() == 0
