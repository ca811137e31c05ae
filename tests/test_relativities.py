import datetime as dt
from math import exp, log

import pytest

from perilstack.plans.pricing import FACTORS, claim_frequency_relativities, exposure_cells
from tests.builders import POLICY_SCHEMA, policy

D = dt.date
CELLS = "product_line_code string, sales_channel string, state_code string, age_band string, " \
        "exposure_days long, claim_count long"


def test_cells_count_exposed_days_and_claims_on_them(spark):
    policies = spark.createDataFrame(
        [policy("P1", D(2025, 1, 1), D(2026, 1, 1), 1, 1, 1), policy("P2", D(2025, 12, 1), D(2026, 12, 1), 1, 1, 1),
         policy("P3", D(2025, 5, 1), D(2025, 5, 1), 1, 1, 1, line="AUTO")], POLICY_SCHEMA)
    events = spark.createDataFrame([("P1", D(2025, 3, 1)), ("P1", None)], "policy_id string, cancellation_date date")
    customers = spark.createDataFrame([("C9", "XX", "60+")], "customer_id string, state_code string, age_band string")
    claims = spark.createDataFrame([("P1", D(2025, 2, 28)), ("P1", D(2025, 2, 28)), ("P1", D(2025, 3, 1)),
                                    ("P3", D(2025, 5, 1)), ("P2", None)], "policy_id string, loss_date date")
    cells = exposure_cells(policies, events, customers, claims, D(2025, 12, 31))
    assert [tuple(r) for r in cells.collect()] == [("HOUSE", "AGENT", None, None, 59 + 31, 2)]


def test_relativities_are_the_optimum(spark):
    cells = [("A", "X", "S", None, 40_000, 30), ("A", "Y", "S", "old", 90_000, 20), ("B", "X", "T", "old", 70_000, 90),
             ("B", "Y", None, None, 10_000, 0)]
    found = {(r.factor, r.level): r for r in
             claim_frequency_relativities(spark.createDataFrame(cells, CELLS)).collect()}
    slope = {name: log(r.relativity) for name, r in found.items() if name[0] != "base"}
    total = 0.0
    for *levels, days, count in cells:
        names = list(zip(FACTORS, levels, strict=True))
        expected = days / 365.25 * found["base", None].relativity * exp(sum(log(found[n].relativity) for n in names))
        total += expected
        for name in names:
            slope[name] += expected - count
    assert total == pytest.approx(140)
    assert all(abs(s) < 1e-6 for s in slope.values())
    assert found["product_line_code", "B"][2:4] == (80_000, 90)


def test_without_claims_or_policies(spark):
    quiet = spark.createDataFrame([("A", "X", "S", None, 400, 0)], CELLS)
    assert {r.factor: r.relativity for r in claim_frequency_relativities(quiet).collect()} == {
        "base": 0.0, **dict.fromkeys(FACTORS, 1.0)}
    assert [tuple(r) for r in claim_frequency_relativities(quiet.where("false")).collect()] == [
        ("base", None, 0, 0, 0.0)]
