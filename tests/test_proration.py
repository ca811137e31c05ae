import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from perilstack.operators.proration import prorate_monthly

D = dt.date


def run(spark, rows):
    df = spark.createDataFrame(rows, "id string, amount decimal(18,2), s date, e date, ee date")
    out = prorate_monthly(df, "amount", "s", "e", "ee")
    return sorted((r["id"], r["calendar_month"], r["written_premium"], r["earned_premium"])
                  for r in out.collect())


def test_installment_across_two_months(spark):
    got = run(spark, [("A", Decimal("310.00"), D(2025, 1, 15), D(2025, 2, 15), D(2025, 2, 15))])
    assert got == [("A", D(2025, 1, 1), Decimal("310.00"), Decimal("170.00")),
                   ("A", D(2025, 2, 1), Decimal("0.00"), Decimal("140.00"))]


def test_cancelled_installment_stops_earning(spark):
    got = run(spark, [("B", Decimal("310.00"), D(2025, 3, 1), D(2025, 4, 1), D(2025, 3, 10))])
    assert got == [("B", D(2025, 3, 1), Decimal("310.00"), Decimal("90.00"))]


def test_half_cent_rounds_half_up(spark):
    got = run(spark, [("H", Decimal("2.01"), D(2025, 4, 16), D(2025, 5, 16), D(2025, 5, 16))])
    assert got == [("H", D(2025, 4, 1), Decimal("2.01"), Decimal("1.01")),
                   ("H", D(2025, 5, 1), Decimal("0.00"), Decimal("1.00"))]


def test_empty_coverage_gives_one_row_without_earning(spark):
    got = run(spark, [("Z", Decimal("50.00"), D(2025, 3, 5), D(2025, 3, 5), D(2025, 3, 5)),
                      ("N", Decimal("20.00"), None, D(2025, 3, 5), D(2025, 3, 5))])
    assert got == [("N", None, Decimal("20.00"), None),
                   ("Z", D(2025, 3, 1), Decimal("50.00"), None)]


def test_long_coverage_months_sum_to_rounded_total(spark):
    rows = [(f"L{i}", Decimal(f"{1000 + 37 * i}.{i % 100:02d}"), D(2024, 1, 1 + i % 28),
             D(2024, 7, 1 + i % 28), D(2024, 5, 3)) for i in range(40)]
    df = spark.createDataFrame(rows, "id string, amount decimal(18,2), s date, e date, ee date")
    sums = {r["id"]: r["t"] for r in prorate_monthly(df, "amount", "s", "e", "ee")
            .groupBy("id").agg(F.sum("earned_premium").alias("t")).collect()}
    for rid, amount, s, e, ee in rows:
        n, days = (e - s).days, (min(e, ee) - s).days
        expected = (2 * int(amount * 100) * days + n) // (2 * n)
        assert sums[rid] == Decimal(expected) / 100


def test_installments_of_a_large_policy_are_not_sorted(spark, small_dir):
    """They stream past the policies; a sort would hold all of one policy in a task."""
    from perilstack.plans.warehouse import Warehouse

    plan = Warehouse.from_path(spark, small_dir).fct_premium_earned._jdf.queryExecution().sparkPlan().toString()
    assert re.search(r"\w+Join", plan[plan.index("Generate explode"):]).group() == "ShuffledHashJoin"


def test_large_tables_are_dealt_by_rows(spark):
    from perilstack.operators.joins import spread_by_key

    df = spark.range(100)
    assert spread_by_key(df, "id", 100, rows_per_task=5).rdd.getNumPartitions() == 20
    assert spread_by_key(df, "id", 100) is df
