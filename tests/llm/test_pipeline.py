"""The corpus pipeline on small made-up tables."""

import random

import pytest

import corpus_pipeline

WORDS = ["".join(random.Random(i).choices("abcdefghijklm", k=6)) for i in range(400)]
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, kept string, n_spans string, "
          "rate string, copies string, removed_spans string, row string")


def prose(seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture
def folder(spark, tmp_path):
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(90)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(900, 20))], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def documents(spark, texts: list):
    return spark.createDataFrame(
        [(i, t, "en", "web", len(t or ""), *["own"] * 6) for i, t in texts], SCHEMA)


def test_stages_treat_odd_rows_as_stated(spark, folder):
    """Good texts are prose, bad ones symbols; ids repeat or are missing."""
    texts = [(i, prose(i) if i % 3 else "&&& ### " * 30) for i in range(90)]
    texts += [(1, prose(1)), (200, prose(1)), (201, prose(3, 40) + " " + prose(900, 20)), (None, prose(902)),
              (None, prose(902)), (202, prose(4, 20) + " " + prose(903, 40)), (203, None), (204, "")]
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    ids = [r.doc_id for r in rows]
    assert set(range(90)) & set(ids) == {i for i in range(90) if i % 3}
    assert ids.count(1) == 1 and ids.count(None) == 1
    assert not {200, 201} & set(ids)
    assert all(r.rate >= 1 and r.copies >= 1 and r.kept == r.n_spans == r.removed_spans == r.row == "own" for r in rows)
    [cut] = [r for r in rows if r.doc_id == 202]
    assert prose(903, 40) in cut.text and cut.n_chars == len(cut.text) < len(texts[-3][1])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns


def test_an_empty_table_stays_empty(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
