"""CSV feeds: exact round trips and files that must fail (all values are made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from perilstack.session import scratch_path
from perilstack.sources.feeds import CSV_FORMAT, column_profile, feed_schema, load_csv_feed

HEADER = "payment_id,claim_id,payment_date,payment_type,amount_cents,_loaded_at\n"
ROW = "P1,C1,2025-01-02,EXPENSE,100,2025-01-03 00:00:00.000001\n"


def test_texts_come_back_as_they_were(spark):
    texts = ['a,b', 'say "hi"', '"', '""', "back\\slash", "\\", 'end\\"', "two\nlines", "cr\rlf\r\n", "  padded ", " ",
             "Zoë", "#no comment", "\t", "'", None, None, "NULL"]
    rows = [(t, "C1", t, "x", 2**60 - i, dt.datetime(2025, 1, 2, 3, 4, 5, i)) for i, t in enumerate(texts)]
    feed = spark.createDataFrame([*rows, rows[0]], feed_schema("claim_payments"))
    path = scratch_path(spark, "csv")
    feed.repartition(3).write.options(**CSV_FORMAT).option(
        "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path)
    loaded = load_csv_feed(spark, "claim_payments", path)
    assert loaded.exceptAll(feed).count() == 0 and feed.exceptAll(loaded).count() == 0
    found = {r.column_name: tuple(r)[3:] for r in column_profile({"claim_payments": loaded}).collect()}
    assert found["payment_id"] == (len(rows) + 1, len(rows) - 1, len(set(texts)) - 1)
    assert found["claim_id"] == (len(rows) + 1, len(rows) + 1, 1)


@pytest.mark.parametrize("text", [
    HEADER.replace("payment_id,claim_id", "claim_id,payment_id") + ROW,
    HEADER.replace(",_loaded_at", "") + ROW,
    HEADER + ROW.replace("100", "1.5"),
    HEADER + ROW.replace("2025-01-03", "soon"),
    HEADER + ROW.replace("\n", ",more\n"),
])
def test_wrong_headers_and_values_fail(spark, tmp_path, text):
    (tmp_path / "feed.csv").write_text(text)
    loaded = load_csv_feed(spark, "claim_payments", str(tmp_path))
    with pytest.raises(Exception):
        loaded.collect()


def test_a_swapped_header_fails_a_job_that_reads_one_column(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(HEADER.replace("payment_id,claim_id", "claim_id,payment_id") + ROW)
    with pytest.raises(Exception, match="header"):
        load_csv_feed(spark, "claim_payments", str(tmp_path)).agg(F.max("payment_id")).collect()


def test_missing_and_empty_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_csv_feed(spark, "claims", f"{tmp_path}/none")
    (tmp_path / "feed.csv").write_text(HEADER)
    empty = load_csv_feed(spark, "claim_payments", str(tmp_path))
    assert {tuple(r)[3:] for r in column_profile({"claim_payments": empty}).collect()} == {(0, 0, 0)}
