"""Each warehouse check finds a planted defect and passes clean input.

The tables are tiny stand-ins with only the columns a check reads.
"""

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

from perilstack.config import DEFAULT_PARAMS
from perilstack.plans import checks

D, M = dt.date, Decimal


def names(df):
    return sorted((r.check_name, r.failing_value, r.n_rows) for r in df.collect())


def test_earned_le_written(spark):
    fact = spark.createDataFrame(
        [("P1", D(2025, 1, 1), M("10.00"), M("10.01")), ("P2", D(2025, 1, 1), M("10.00"),
                                                         M("10.02")),
         ("P3", D(2025, 2, 1), None, M("99.00"))],
        "policy_id string, calendar_month date, cumulative_written_premium decimal(38,2), "
        "cumulative_earned_premium decimal(38,2)")
    w = SimpleNamespace(fct_premium_earned=fact)
    assert names(checks.earned_le_written_checks(w)) == [
        ("earned_le_written", "P2|2025-01-01", 1)]


def test_loss_ratio_bounds_only_when_credible(spark):
    mart = spark.createDataFrame(
        [("HOUSE", D(2025, 1, 1), M("30000"), M("3.5000")),
         ("HOUSE", D(2025, 2, 1), M("1000"), M("9.0000")),
         ("MOTOR", D(2025, 1, 1), M("30000"), M("-0.1000")),
         ("MOTOR", D(2025, 2, 1), M("30000"), None)],
        "product_line_code string, calendar_month date, rolling_12m_earned_premium "
        "decimal(38,2), rolling_12m_loss_ratio decimal(10,4)")
    w = SimpleNamespace(loss_ratio_monthly=mart, params=DEFAULT_PARAMS)
    assert names(checks.loss_ratio_bounds_checks(w)) == [
        ("loss_ratio_bounds", "HOUSE|2025-01-01", 1), ("loss_ratio_bounds", "MOTOR|2025-01-01", 1)]


def test_orphaned_claims(spark):
    facts = spark.createDataFrame(
        [("c1", "P1", "v1", "k1"), ("c2", "P1", None, "k1"), ("c3", "P1", "v2", "k1"),
         ("c4", "P1", "v1", "k9")],
        "claim_id string, policy_id string, policy_version_sk string, customer_sk string")
    versions = spark.createDataFrame([("v1", "P1"), ("v2", "P2")],
                                     "policy_version_sk string, policy_id string")
    customers = spark.createDataFrame([("k1",)], "customer_sk string")
    w = SimpleNamespace(fct_claims=facts, dim_policy=versions, dim_customer=customers)
    assert names(checks.orphaned_claim_checks(w)) == [
        ("orphaned_claims", "c2", 1), ("orphaned_claims", "c3", 1), ("orphaned_claims", "c4", 1)]


def test_scd2_integrity(spark):
    dim = spark.createDataFrame(
        [("P1", 1, D(2024, 1, 1), D(2024, 6, 1), False), ("P1", 2, D(2024, 6, 1), D(9999, 12, 31),
                                                           True),
         ("P2", 1, D(2024, 1, 1), D(2024, 5, 1), False), ("P2", 2, D(2024, 6, 1), D(9999, 12, 31),
                                                           False)],
        "policy_id string, version_number int, effective_from date, effective_to date, "
        "is_current boolean")
    w = SimpleNamespace(dim_policy=dim)
    assert names(checks.scd2_integrity_checks(w)) == [
        ("scd2_current_version_count", "P2", 1), ("scd2_gap_or_overlap", "P2|2", 1)]


def test_premium_reconciles(spark):
    fact = spark.createDataFrame([(M("10.00"),), (M("5.00"),)], "written_premium decimal(28,2)")
    premiums = spark.createDataFrame([("P1", M("10.00")), ("P9", M("7.00")), ("P1", M("5.02"))],
                                     "policy_id string, written_premium decimal(18,2)")
    policies = spark.createDataFrame([("P1",)], "policy_id string")
    w = SimpleNamespace(fct_premium_earned=fact, stg_premiums=premiums, stg_policies=policies)
    assert names(checks.premium_reconciles_checks(w)) == [
        ("premium_reconciles", "15.00|15.02", 1)]
    even = spark.createDataFrame([("P1", M("15.00"))], "policy_id string, written_premium "
                                 "decimal(18,2)")
    w = SimpleNamespace(fct_premium_earned=fact, stg_premiums=even, stg_policies=policies)
    assert names(checks.premium_reconciles_checks(w)) == []


def test_quality_report_grades_every_check(spark):
    violations = spark.createDataFrame(
        [("unique__stg_claims__claim_id", "c1", 2), ("unique__stg_claims__claim_id", "c2", 3),
         ("relationships__stg_claims__policy_id", "P9", 4),
         ("not_null__stg_customers__state_code", None, 13)],
        "check_name string, failing_value string, n_rows bigint")
    report = {r.check_name: (r.failures, r.severity, r.status)
              for r in checks.quality_report(spark, violations).collect()}
    assert len(report) == len(checks.all_check_names())
    assert report["unique__stg_claims__claim_id"] == (2, "error", "fail")
    assert report["relationships__stg_claims__policy_id"] == (4, "warn", "warn")
    assert report["not_null__stg_customers__state_code"] == (13, "error", "fail")
    assert report["premium_reconciles"] == (0, "error", "pass")
