import random

from pyspark.sql import Window, functions as F

from perilstack.operators.scan import ordered_scan


def test_ordered_scan_equals_plain_window_with_a_hot_key_and_a_null_key(spark):
    rng = random.Random(3)
    rows = []
    for i in range(4000):
        key = "HOT" if i % 2 == 0 else rng.choice([None, f"k{rng.randint(0, 40)}"])
        rows.append((key, i, rng.choice([None, rng.randint(0, 99)]),
                     rng.choice([None, True, False]), rng.choice([None, rng.randint(0, 9)])))
    df = spark.createDataFrame(rows, "k string, pos int, v int, flag boolean, m int")
    got = ordered_scan(df, "k", [F.col("pos").asc()], F.floor(F.col("pos") / 300), fill=["v"], running_max=["flag"],
                       running_min=["m"], lead=["pos"], lag=["v"])
    w = Window.partitionBy("k").orderBy("pos")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expected = df.select("k", "pos", F.last("v", ignorenulls=True).over(run).alias("v"),
                         F.max("flag").over(run).alias("flag"), F.min("m").over(run).alias("m"),
                         F.lead("pos").over(w).alias("next_pos"),
                         F.lag("v").over(w).alias("prev_v"),
                         (F.row_number().over(w) == 1).alias("is_first"))
    cols = ["k", "pos", "v", "flag", "m", "next_pos", "prev_v", "is_first"]
    assert {tuple(r) for r in got.select(*cols).collect()} == \
        {tuple(r) for r in expected.select(*cols).collect()}
