from pyspark.sql import functions as F

from perilstack.operators.dedupe import dedupe_latest, spread_arrivals
from perilstack.plans.policy_history import policy_history
from perilstack.plans.staging import stg_claims
from perilstack.plans.warehouse import Warehouse
from perilstack.sources.feeds import feed_schema


def arrivals(spark, rows, keys):
    return spark.range(rows).select((F.col("id") % keys).cast("string").alias("k"), F.col("id").alias("v"),
                                    F.timestamp_seconds("id").alias("_loaded_at"))


def test_large_feeds_are_dealt_by_key_before_they_are_sorted(spark):
    df = arrivals(spark, 4000, 2000)
    spread = spread_arrivals(df, "k", rows_per_task=100)
    assert spread.rdd.getNumPartitions() == 40
    latest = dedupe_latest(spread, "k")
    assert latest.exceptAll(dedupe_latest(df, "k")).count() == 0 and latest.count() == 2000
    assert spread_arrivals(df, "k", rows_per_task=4000).rdd.getNumPartitions() == df.rdd.getNumPartitions()


def test_a_flood_of_one_key_is_still_reduced_where_it_is_read(spark):
    flood = arrivals(spark, 4000, 2000).withColumn("k", F.when(F.col("v") < 400, "hot").otherwise(F.col("k")))
    for df in (flood, flood.withColumn("k", F.nullif("k", F.lit("hot")))):
        assert spread_arrivals(df, "k", rows_per_task=100).rdd.getNumPartitions() == df.rdd.getNumPartitions()


def test_states_of_many_policies_are_dealt_by_rows(spark, small_dir):
    w = Warehouse.from_path(spark, small_dir)
    p = w.params
    many = policy_history(w.policy_events, p.history_start, p.history_end, policies=10**6)
    assert "REPARTITION_BY_NUM" in many._jdf.queryExecution().executedPlan().toString()
    assert many.exceptAll(w.policy_history).count() == 0


def test_every_large_feed_is_dealt_by_key(spark):
    claim = {"claim_id": F.col("id").cast("string"), "_loaded_at": F.lit("2025-01-01").cast("timestamp_ntz"),
             "case_reserve_cents": F.lit(100).cast("bigint")}
    raw = spark.range(260_000).select(*[
        claim.get(field.name, F.lit(None).cast(field.dataType)).alias(field.name) for field in feed_schema("claims")])
    staged = stg_claims(raw)
    assert "REPARTITION_BY_NUM" in staged._jdf.queryExecution().executedPlan().toString()
    assert staged.count() == 260_000
