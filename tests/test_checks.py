import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from perilstack.operators import quality as q


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_unique_ignores_nulls_combination_groups_them(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("b", None), (None, 2),
                                (None, 2)], "k string, n int")
    assert rows(q.check_unique(df, "k", "u")) == [("u", "a", 2), ("u", "b", 2)]
    assert rows(q.check_unique_combination(df, ["k", "n"], "c")) == [
        ("c", "_null_|2", 2), ("c", "a|1", 2), ("c", "b|_null_", 2)]
    clean = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n int")
    assert rows(q.check_unique(clean, "k", "u")) == []


def test_not_null_counts_per_column(spark):
    df = spark.createDataFrame([(None, 1), (None, None), ("x", 3)], "a string, b int")
    assert rows(q.check_not_null(df, ["a", "b"], "t")) == [
        ("not_null__t__a", None, 2), ("not_null__t__b", None, 1)]


def test_value_range_expression_and_sign_checks(spark):
    df = spark.createDataFrame(
        [("k1", "OPEN", Decimal("-12.50"), 5, None), ("k2", "Bad", Decimal("3.00"), 9, None),
         ("k3", None, None, None, None)],
        "k string, s string, amt decimal(18,2), n int, d date")
    assert rows(q.check_accepted_values(df, "s", ["OPEN", "CLOSED"], "v")) == [("v", "Bad", 1)]
    assert rows(q.check_accepted_range(df, "n", "r", 1, 7)) == [("r", "9", 1)]
    assert rows(q.check_non_negative(df, "amt", "nn")) == [("nn", "-12.50", 1)]
    rule = (F.col("s") == "OPEN") & F.col("d").isNull()
    assert rows(q.check_expression(df, rule, "k", "e")) == [("e", "k2", 1)]


def test_relationships_count_child_rows(spark):
    child = spark.createDataFrame([("p1",), ("p9",), ("p9",), (None,)], "p string")
    parent = spark.createDataFrame([("p1",), ("p2",)], "p string")
    assert rows(q.check_relationships(child, "p", parent, "p", "rel")) == [("rel", "p9", 2)]


def test_freshness_grades(spark):
    now = dt.datetime(2026, 1, 3)
    def grade(latest):
        df = spark.createDataFrame([(latest,)], "t timestamp_ntz")
        return q.freshness(df, "f", "t", now, dt.timedelta(days=1),
                           dt.timedelta(days=3)).first()
    assert grade(dt.datetime(2026, 1, 2, 12)).status == "pass"
    assert grade(dt.datetime(2026, 1, 1, 12)).status == "warn"
    late = grade(dt.datetime(2025, 12, 30))
    assert (late.status, late.age_seconds) == ("error", 4 * 86400)
    assert grade(dt.datetime(2025, 12, 30, 23, 59, 59, 500_000)).status == "error"
    assert grade(None).status == "error"
    assert grade(dt.datetime(2026, 1, 4)).age_seconds == -86400


def test_keys_and_references_are_counted_together(spark):
    digest, other = "0123456789abcdef" * 2, "f" * 32
    tables = {
        "p": spark.createDataFrame([(digest, 1), (digest, 2), ("Ab", 3), (None, 3)], "sk string, n int"),
        "c": spark.createDataFrame([(digest, 1), (other, 9), (other, None), ("AB", 3)], "sk string, n int"),
        "d": spark.createDataFrame([("Ab",), (other,), (None,)], "sk string")}
    found = q.check_keys(tables, [("u", "p", "sk"), ("v", "p", "n")], [
        ("c_sk", "c", "sk", "p", "sk"), ("d_sk", "d", "sk", "p", "sk"), ("c_n", "c", "n", "p", "n"),
        ("p_sk", "p", "sk", "d", "sk")])
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert rows(found) == [("c_n", "9", 1), ("c_sk", "AB", 1), ("c_sk", other, 2), ("d_sk", other, 1),
                           ("p_sk", digest, 2), ("u", digest, 2), ("v", "3", 2)]
