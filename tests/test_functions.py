import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from perilstack.functions import cents_to_dollars, floor_and_flag, md5_key, parse_text_date


def test_parse_text_date_layouts_and_junk(spark):
    cases = {
        "2024-01-05": dt.date(2024, 1, 5), "2024-1-5": dt.date(2024, 1, 5),
        "2024/11/26": dt.date(2024, 11, 26), "01/09/2025": dt.date(2025, 1, 9),
        "1/9/2025": dt.date(2025, 1, 9), " 2024-02-29 ": dt.date(2024, 2, 29),
        "24-01-05": None, "05.01.2024": None, "2024-13-01": None, "2024-02-30": None,
        "2023-02-29": None, "": None, "   ": None, "2024-001-05": None, "12024-01-05": None,
        "2024-01-05x": None, "13/01/2024": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r["s"]: r["d"] for r in df.select("s", parse_text_date("s").alias("d")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_md5_key_marks_nulls(spark):
    df = spark.createDataFrame([("a", None, dt.date(2024, 1, 5))], "a string, b string, c date")
    got = df.select(md5_key("a", "b", "c").alias("k")).first()["k"]
    assert got == hashlib.md5(b"a|_null_|2024-01-05").hexdigest()


def test_cents_to_dollars_is_exact(spark):
    df = spark.createDataFrame([(12345,), (-1250,), (None,), (1,)], "c bigint")
    got = [r["d"] for r in df.select(cents_to_dollars("c").alias("d")).collect()]
    assert got == [Decimal("123.45"), Decimal("-12.50"), None, Decimal("0.01")]


def test_floor_and_flag_keeps_nulls(spark):
    rows = [(dt.date(2025, 1, 3), dt.date(2025, 1, 5)), (dt.date(2025, 1, 9), dt.date(2025, 1, 5)),
            (None, dt.date(2025, 1, 5)), (dt.date(2025, 1, 3), None)]
    df = spark.createDataFrame(rows, "v date, f date")
    value, flag = floor_and_flag(F.col("v"), F.col("f"))
    got = [(r[0], r[1]) for r in df.select(value, flag).collect()]
    assert got == [(dt.date(2025, 1, 5), True), (dt.date(2025, 1, 9), False), (None, None),
                   (dt.date(2025, 1, 3), None)]


def test_dedupe_order_ignores_session_time_zone(spark):
    from perilstack.operators.dedupe import dedupe_latest

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 2024-03-10 does not exist in New York; as a wall-clock time
        # without zone it is still earlier than 03:10.
        df = spark.createDataFrame(
            [("k", dt.datetime(2024, 3, 10, 2, 30), "early"),
             ("k", dt.datetime(2024, 3, 10, 3, 10), "late")],
            "k string, t timestamp_ntz, v string")
        assert dedupe_latest(df, "k", latest="t").first()["v"] == "late"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
