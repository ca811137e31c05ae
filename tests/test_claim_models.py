"""Staging, claim facts and the customer dimension on a small hand-written portfolio.

All names, ids and amounts are made up.
"""

import datetime as dt
from decimal import Decimal

import pytest

from perilstack.plans.warehouse import Warehouse
from perilstack.sources.feeds import FEED_DDL, feed_schema

AT, LATER = dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 2)

ROWS = {
    "product_lines": [(" barn ", "Barns ", "Commercial", Decimal("0.600"), True)],
    "customers": [("K7", " Ida ", "Moss", "IDA@X.EXAMPLE", " ny", "1990/02/28", "2020-1-5", "individual", AT),
                  ("K7 ", "Old", "Moss", None, "CA", None, None, "individual", dt.datetime(2024, 1, 1))],
    "policies": [("P7", "N7", "K7", "barn", "2025-01-10", "01/10/2026", 120050, 9000000, 50000, "active ",
                  None, AT)],
    "claims": [("C1", "X1", "P7", "2025-02-01", "2025-01-20", "open", "HAIL", -500, "", AT),
               ("C2", "X2", "P7", "2025-02-03", "2025-02-10", "OPEN", "FIRE", 70000, None, AT),
               ("C3", "X3", "NOPE", "2025-02-03", "2025-02-10", "OPEN", None, 100, None, AT)],
    "claim_payments": [("Y1", "C1", "2025-02-20", "indemnity", 1000, AT),
                       (" Y1", "C1", "2025-02-20", "indemnity", 2575, LATER),
                       ("Y2", "C1", "2025-02-21", "RECOVERY", -75, AT),
                       ("Y3", "C1", "13.13.2025", "EXPENSE", 999, AT),
                       ("Y4", "C3", "2025-02-21", "EXPENSE", 10, AT)],
}


@pytest.fixture(scope="module")
def warehouse(spark):
    return Warehouse(spark, {name: spark.createDataFrame(ROWS.get(name, []), feed_schema(name))
                             for name in FEED_DDL})


def test_customer_keeps_latest_cleaned_arrival(warehouse):
    [row] = warehouse.dim_customer.collect()
    assert (row.customer_id, row.customer_name, row.email, row.state_code, row.age_years,
            row.policy_count) == ("K7", "Ida Moss", "ida@x.example", "NY", 35, 1)


def test_claims_are_repaired_and_totalled(warehouse):
    rows = {r.claim_id: r for r in warehouse.claims_enriched.collect()}
    assert set(rows) == {"C1", "C2"}
    assert rows["C1"].reported_date == dt.date(2025, 2, 1) and rows["C1"].case_reserve == 0
    assert (rows["C1"].payment_count, rows["C1"].net_paid) == (2, Decimal("25.00"))
    assert (rows["C2"].payment_count, rows["C2"].net_paid, rows["C2"].incurred_loss) == (
        0, Decimal("0.00"), Decimal("700.00"))


def test_null_totals_of_paid_claims_stay_null(spark, warehouse):
    payments = spark.createDataFrame([("Y1", "C2", "2025-02-20", "INDEMNITY", None, AT)],
                                     feed_schema("claim_payments"))
    feeds = {name: spark.createDataFrame(ROWS.get(name, []), feed_schema(name)) for name in FEED_DDL}
    changed = Warehouse(spark, feeds | {"claim_payments": payments})
    row = changed.claims_enriched.where("claim_id = 'C2'").first()
    assert row.payment_count == 1 and row.net_paid is None and row.incurred_loss is None


def test_facts_carry_policy_terms_and_payment_month(warehouse):
    claims = {r.claim_id: r for r in warehouse.fct_claims.collect()}
    assert claims["C2"].coverage_limit_at_loss == Decimal("90000.00")
    payments = {r.payment_id: r for r in warehouse.fct_claim_payments.collect()}
    assert payments["Y1"].payment_amount == Decimal("25.75") and payments["Y2"].is_recovery
    assert payments["Y1"].payment_month == dt.date(2025, 2, 1) and "Y4" not in payments
