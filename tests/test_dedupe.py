import datetime as dt
import random
import re

from perilstack.operators.dedupe import dedupe_latest


def brute_force_latest(rows):
    """Latest row per key: greatest time (NULL loses), then the smallest remaining
    columns with NULLs last."""
    def order(row):
        key, ts, a, b = row
        return ((ts is None, -(ts.timestamp() if ts else 0)),
                (a is None, a or ""), (b is None, b or 0))
    best = {}
    for row in rows:
        if row[0] not in best or order(row) < order(best[row[0]]):
            best[row[0]] = row
    return sorted(best.values(), key=lambda r: (r[0] is None, r[0] or ""))


def test_dedupe_matches_brute_force_with_ties_nulls_and_a_hot_key(spark):
    rng = random.Random(7)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(3000):
        key = "HOT" if i % 3 == 0 else rng.choice(["k1", "k2", "k3", None, f"k{i % 50}"])
        ts = rng.choice([None, base + dt.timedelta(hours=rng.randint(0, 5))])
        a = rng.choice([None, "x", "y"])
        b = rng.choice([None, 1, 2])
        rows.append((key, ts, a, b))
    rows += [("dup", base, "x", 1)] * 3
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, a string, b int")
    got = sorted((tuple(r) for r in dedupe_latest(df, "k", latest="t").collect()),
                 key=lambda r: (r[0] is None, r[0] or ""))
    assert got == brute_force_latest(rows)


def test_each_value_is_sorted_and_shuffled_once(spark):
    rows = spark.createDataFrame([("k", dt.datetime(2025, 1, 1), "x")], "k string, t timestamp_ntz, note string")
    plan = dedupe_latest(rows, "k", latest="t")._jdf.queryExecution().optimizedPlan().toString()
    aggregate = next(line for line in plan.splitlines() if "Aggregate [" in line)
    assert len(re.findall(r"(?<!isnull\()note#", aggregate)) == 1
