"""The warehouse's data checks and the quality report.

Each ``*_checks`` function applies one kind of generic check to the tables
of a ``Warehouse`` and returns the violations; ``quality_report`` runs them
all and grades each check.  A check with no violations still appears in the
report, so a silently dead check is visible as a pass, not as a gap.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from perilstack.functions.dates import date_text
from perilstack.operators import quality as q
from perilstack.plans.marts import AGING_BANDS

CENT = Decimal("0.01")

# Checks reported as warnings instead of errors: claims on unknown policies
# are expected from the claim system and are only surfaced.
WARN_CHECKS = {"relationships__stg_claims__policy_id"}

UNIQUE_KEYS = [
    ("stg_product_lines", "product_line_code"), ("stg_customers", "customer_id"),
    ("stg_policies", "policy_id"), ("stg_policy_changes", "change_id"),
    ("stg_premiums", "premium_id"), ("stg_claims", "claim_id"),
    ("stg_claim_payments", "payment_id"), ("policy_versions", "policy_event_sk"),
    ("policy_state_as_of", "policy_id"), ("policy_history_backfill", "scd_id"),
    ("claim_payment_totals", "claim_id"), ("claims_enriched", "claim_id"),
    ("dim_date", "date_key"), ("dim_date", "date_day"), ("dim_customer", "customer_sk"),
    ("dim_customer", "customer_id"), ("dim_policy", "policy_version_sk"),
    ("fct_premium_earned", "premium_month_sk"), ("fct_claims", "claim_sk"),
    ("fct_claims", "claim_id"), ("fct_claim_payments", "payment_sk"),
    ("fct_claim_payments", "payment_id"), ("loss_ratio_monthly", "loss_ratio_month_sk"),
    ("claims_aging", "aging_sk"),
]

NOT_NULL = [
    ("stg_product_lines", ["product_line_code"]),
    ("stg_customers", ["customer_id", "state_code"]),
    ("stg_policies", ["policy_id", "customer_id", "product_line_code", "effective_date",
                      "expiration_date", "bound_annual_premium"]),
    ("stg_policy_changes", ["change_id"]),
    ("stg_premiums", ["premium_id", "written_premium"]),
    ("stg_claims", ["claim_id", "loss_date", "reported_date", "case_reserve"]),
    ("stg_claim_payments", ["payment_id"]),
    ("policy_versions", ["policy_event_sk", "annual_premium"]),
    ("policy_state_as_of", ["policy_id", "state_updated_at"]),
    ("premium_earned_installments", ["earned_premium"]),
    ("claims_enriched", ["claim_id", "incurred_loss"]),
    ("dim_customer", ["customer_sk"]),
    ("dim_policy", ["policy_version_sk", "annual_premium", "effective_from", "is_current"]),
    ("fct_claims", ["claim_sk", "policy_version_sk", "case_reserve", "incurred_loss"]),
    ("fct_claim_payments", ["payment_sk", "payment_amount"]),
    ("fct_premium_earned", ["premium_month_sk", "written_premium", "earned_premium"]),
    ("claims_aging", ["open_claim_count"]),
]

# Allowed values of each coded column.
PRODUCT_LINE_CODES = ["MOTOR", "HOUSE", "TENANT", "FLEET", "BIZPROP", "LIAB", "MARINE"]
POLICY_STATUSES = ["ACTIVE", "CANCELLED", "EXPIRED"]
ACCEPTED_VALUES = [
    ("stg_product_lines", "product_line_code", PRODUCT_LINE_CODES),
    ("stg_product_lines", "line_of_business", ["Personal", "Commercial"]),
    ("stg_customers", "customer_type", ["INDIVIDUAL", "BUSINESS"]),
    ("stg_policies", "sales_channel", ["AGENT", "DIRECT", "BROKER"]),
    ("stg_policy_changes", "change_type", ["ENDORSEMENT", "CANCELLATION"]),
    ("stg_claims", "claim_status", ["OPEN", "CLOSED"]),
    ("fct_claims", "claim_status", ["OPEN", "CLOSED"]),
    ("stg_claim_payments", "payment_type", ["INDEMNITY", "EXPENSE", "RECOVERY"]),
    ("fct_claim_payments", "payment_type", ["INDEMNITY", "EXPENSE", "RECOVERY"]),
    ("policy_versions", "event_type", ["BIND", "ENDORSEMENT", "CANCELLATION"]),
    ("policy_state_as_of", "policy_status", POLICY_STATUSES),
    ("dim_policy", "policy_status", POLICY_STATUSES),
    ("dim_customer", "age_band", ["18-29", "30-44", "45-59", "60+", "N/A (business)"]),
    ("claims_aging", "aging_bucket", [label for _, label, _, _ in AGING_BANDS]),
]

RELATIONSHIPS = [
    ("stg_policies", "customer_id", "stg_customers", "customer_id"),
    ("stg_policies", "product_line_code", "stg_product_lines", "product_line_code"),
    ("stg_policy_changes", "policy_id", "stg_policies", "policy_id"),
    ("stg_premiums", "policy_id", "stg_policies", "policy_id"),
    ("stg_claims", "policy_id", "stg_policies", "policy_id"),
    ("stg_claim_payments", "claim_id", "stg_claims", "claim_id"),
    ("dim_policy", "customer_sk", "dim_customer", "customer_sk"),
    ("fct_claims", "customer_sk", "dim_customer", "customer_sk"),
    ("fct_premium_earned", "customer_sk", "dim_customer", "customer_sk"),
    ("fct_claims", "policy_version_sk", "dim_policy", "policy_version_sk"),
    ("fct_claims", "loss_date_key", "dim_date", "date_key"),
    ("fct_premium_earned", "calendar_month", "dim_date", "date_day"),
    ("fct_claim_payments", "claim_id", "fct_claims", "claim_id"),
    ("loss_ratio_monthly", "product_line_code", "stg_product_lines", "product_line_code"),
]

ACCEPTED_RANGES = [
    ("stg_product_lines", "target_loss_ratio", 0, 1.5),
    ("dim_date", "iso_day_of_week", 1, 7),
]

NON_NEGATIVE = [
    ("stg_policies", "bound_annual_premium"), ("stg_premiums", "written_premium"),
    ("stg_claims", "case_reserve"), ("policy_versions", "annual_premium"),
    ("premium_earned_installments", "earned_premium"), ("dim_customer", "policy_count"),
    ("dim_policy", "annual_premium"), ("fct_claims", "case_reserve"),
    ("fct_premium_earned", "written_premium"), ("fct_premium_earned", "earned_premium"),
    ("loss_ratio_monthly", "written_premium"), ("loss_ratio_monthly", "earned_premium"),
    ("claims_aging", "open_claim_count"), ("claims_aging", "case_reserve"),
]

UNIQUE_COMBINATIONS = [
    ("premium_earned_installments", ["premium_id", "calendar_month"]),
    ("dim_policy", ["policy_id", "version_number"]),
    ("fct_premium_earned", ["policy_id", "calendar_month"]),
    ("loss_ratio_monthly", ["product_line_code", "calendar_month"]),
    ("claims_aging", ["product_line_code", "aging_bucket"]),
]


def _expression_rules():
    c = F.col
    return [
        ("stg_customers", F.length(c("state_code")) == 2, "customer_id"),
        ("stg_policies", c("expiration_date") > c("effective_date"), "policy_id"),
        ("stg_premiums", c("coverage_end_date") > c("coverage_start_date"), "premium_id"),
        ("stg_claims", c("reported_date") >= c("loss_date"), "claim_id"),
        ("stg_claim_payments",
         ((c("payment_type") == "RECOVERY") & (c("payment_amount") <= 0))
         | ((c("payment_type") != "RECOVERY") & (c("payment_amount") >= 0)), "payment_id"),
        ("dim_policy", c("effective_to") > c("effective_from"), "policy_version_sk"),
        ("fct_claims",
         ((c("claim_status") == "OPEN") & c("closed_date").isNull())
         | ((c("claim_status") == "CLOSED") & (c("closed_date") >= c("reported_date"))),
         "claim_id"),
    ]


# Row rules of each family: (table, check name, whether a row violates it, failing value).
def _not_null_rules():
    return [(t, f"not_null__{t}__{c}", F.col(c).isNull(), F.lit(None)) for t, cols in NOT_NULL for c in cols]


def _accepted_value_rules():
    return [(t, f"accepted_values__{t}__{c}", q.not_accepted(c, values), F.col(c))
            for t, c, values in ACCEPTED_VALUES]


def _accepted_range_rules():
    return [(t, f"accepted_range__{t}__{c}", q.out_of_range(c, low, high), F.col(c))
            for t, c, low, high in ACCEPTED_RANGES]


def _broken_expression_rules():
    return [(t, f"expression__{t}", ~rule, F.col(key)) for t, rule, key in _expression_rules()]


def _non_negative_rules():
    return [(t, f"non_negative__{t}__{c}", F.col(c) < 0, F.col(c)) for t, c in NON_NEGATIVE]


def table_checks(w, rules) -> DataFrame:
    """All given row rules, with one pass over each table."""
    return q.union_checks([
        q.check_table(getattr(w, table), [rule[1:] for rule in rules if rule[0] == table])
        for table in dict.fromkeys(rule[0] for rule in rules)])


def key_checks(w, unique_keys=(), relationships=()) -> DataFrame:
    """All given unique keys and relationships, with one pass over each table."""
    tables = {t for t, _ in unique_keys} | {t for child, _, parent, _ in relationships for t in (child, parent)}
    return q.check_keys({t: getattr(w, t) for t in sorted(tables)},
                        [(f"unique__{t}__{c}", t, c) for t, c in unique_keys],
                        [(f"relationships__{child}__{col}", child, col, parent, field)
                         for child, col, parent, field in relationships])


def unique_key_checks(w) -> DataFrame:
    """Staging leaves the rows of a key in one task, where they are counted without a shuffle."""
    staged = [(t, c) for t, c in UNIQUE_KEYS if t.startswith("stg_")]
    return q.union_checks([
        *[q.check_unique(getattr(w, t), c, f"unique__{t}__{c}") for t, c in staged],
        key_checks(w, [key for key in UNIQUE_KEYS if key not in staged])])


def not_null_checks(w) -> DataFrame:
    return table_checks(w, _not_null_rules())


def accepted_values_checks(w) -> DataFrame:
    return table_checks(w, _accepted_value_rules())


def relationship_checks(w) -> DataFrame:
    return key_checks(w, relationships=RELATIONSHIPS)


def accepted_range_checks(w) -> DataFrame:
    return table_checks(w, _accepted_range_rules())


def expression_checks(w) -> DataFrame:
    return table_checks(w, _broken_expression_rules())


def non_negative_checks(w) -> DataFrame:
    return table_checks(w, _non_negative_rules())


def unique_combination_checks(w) -> DataFrame:
    return q.union_checks([
        q.check_unique_combination(getattr(w, t), cols, f"unique_combination__{t}")
        for t, cols in UNIQUE_COMBINATIONS])


def same_day_change_checks(w) -> DataFrame:
    """Policy events that tie on policy, start date and event order."""
    versions = w.policy_versions.select(
        "policy_id", date_text("version_start_date").alias("version_start_date"),
        "event_order")
    return q.check_unique_combination(versions, ["policy_id", "version_start_date", "event_order"],
                                      "unique_combination__policy_versions")


def earned_le_written_checks(w) -> DataFrame:
    """Policy months whose cumulative earned exceeds cumulative written by over a cent."""
    f = w.fct_premium_earned
    rule = F.col("cumulative_earned_premium") > F.col("cumulative_written_premium") + F.lit(CENT)
    return q.row_violations(f, rule == F.lit(True), "earned_le_written",
                            F.concat_ws("|", "policy_id", date_text("calendar_month")))


def loss_ratio_bounds_checks(w) -> DataFrame:
    """Credible line-months with a trailing loss ratio outside [0, 3]."""
    m = w.loss_ratio_monthly
    ratio = F.col("rolling_12m_loss_ratio")
    credible = F.col("rolling_12m_earned_premium") >= F.lit(w.params.credible_premium)
    rule = credible & ((ratio < 0) | (ratio > 3))
    return q.row_violations(m, rule == F.lit(True), "loss_ratio_bounds",
                            F.concat_ws("|", "product_line_code", date_text("calendar_month")))


def orphaned_claim_checks(w) -> DataFrame:
    """Fact claims whose version, customer or version's policy cannot be resolved."""
    versions = w.dim_policy.select("policy_version_sk",
                                   F.col("policy_id").alias("_version_policy_id"),
                                   F.lit(True).alias("_has_version")).distinct()
    customers = w.dim_customer.select("customer_sk", F.lit(True).alias("_has_customer"))
    joined = (w.fct_claims.select("claim_id", "policy_id", "policy_version_sk", "customer_sk")
              .join(versions, "policy_version_sk", "left")
              .join(customers, "customer_sk", "left"))
    bad = (joined.where(F.col("_has_version").isNull() | F.col("_has_customer").isNull()
                        | ~F.col("_version_policy_id").eqNullSafe(F.col("policy_id"))))
    return (bad.groupBy("claim_id").agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit("orphaned_claims").alias("check_name"),
                    F.col("claim_id").alias("failing_value"), "n_rows"))


def scd2_integrity_checks(w) -> DataFrame:
    """Gaps or overlaps between consecutive versions; policies without
    exactly one current version."""
    d = w.dim_policy
    win = Window.partitionBy("policy_id").orderBy("version_number")
    gaps = (d.select("policy_id", "version_number", "effective_from",
                     F.lag("effective_to").over(win).alias("_prev_to"),
                     F.lag("version_number").over(win).alias("_prev_n"))
            .where(F.col("_prev_n").isNotNull()
                   & ~F.col("_prev_to").eqNullSafe(F.col("effective_from"))))
    gap_rows = gaps.select(F.lit("scd2_gap_or_overlap").alias("check_name"),
                           F.concat_ws("|", "policy_id", F.col("version_number").cast("string"))
                           .alias("failing_value"),
                           F.lit(1).cast("bigint").alias("n_rows"))
    current = (d.groupBy("policy_id")
               .agg(F.count(F.when(F.col("is_current"), 1)).alias("_n"))
               .where(F.col("_n") != 1)
               .select(F.lit("scd2_current_version_count").alias("check_name"),
                       F.col("policy_id").alias("failing_value"),
                       F.lit(1).cast("bigint").alias("n_rows")))
    return gap_rows.unionByName(current)


def premium_reconciles_checks(w) -> DataFrame:
    """One row of totals when the premium fact and the staged premium of
    known policies differ by more than a cent."""
    zero = F.lit(0).cast("decimal(38,2)")
    none = F.lit(None).cast("decimal(18,2)")
    known = w.stg_premiums.join(w.stg_policies.select("policy_id"), "policy_id", "left_semi")
    amounts = (w.fct_premium_earned.select(F.col("written_premium").alias("_fact"),
                                           none.alias("_source"))
               .unionByName(known.select(none.alias("_fact"),
                                         F.col("written_premium").alias("_source"))))
    totals = amounts.agg(
        F.coalesce(F.sum("_fact"), zero).cast("decimal(38,2)").alias("fact_total"),
        F.coalesce(F.sum("_source"), zero).cast("decimal(38,2)").alias("source_total"))
    return (totals.where(F.abs(F.col("fact_total") - F.col("source_total")) > F.lit(CENT))
            .select(F.lit("premium_reconciles").alias("check_name"),
                    F.concat_ws("|", F.col("fact_total").cast("string"),
                                F.col("source_total").cast("string")).alias("failing_value"),
                    F.lit(1).cast("bigint").alias("n_rows")))


def all_check_names() -> list[tuple[str, bool]]:
    """Every defined check name with whether its failures count rows."""
    names = [(f"unique__{t}__{c}", True) for t, c in UNIQUE_KEYS]
    names += [(f"not_null__{t}__{c}", False) for t, cols in NOT_NULL for c in cols]
    names += [(f"accepted_values__{t}__{c}", True) for t, c, _ in ACCEPTED_VALUES]
    names += [(f"relationships__{c}__{col}", False) for c, col, _, _ in RELATIONSHIPS]
    names += [(f"accepted_range__{t}__{c}", False) for t, c, _, _ in ACCEPTED_RANGES]
    names += [(f"expression__{t}", False) for t, _, _ in _expression_rules()]
    names += [(f"non_negative__{t}__{c}", False) for t, c in NON_NEGATIVE]
    names += [(f"unique_combination__{t}", True) for t, _ in UNIQUE_COMBINATIONS]
    names += [("unique_combination__policy_versions", True), ("earned_le_written", False),
              ("loss_ratio_bounds", False), ("orphaned_claims", False),
              ("scd2_gap_or_overlap", False), ("scd2_current_version_count", False),
              ("premium_reconciles", False)]
    return names


def all_violations(w) -> DataFrame:
    """Violations of every check.  Rules on single rows share a pass per table, and so do keys."""
    rules = (_not_null_rules() + _accepted_value_rules() + _accepted_range_rules() + _broken_expression_rules()
             + _non_negative_rules())
    others = [unique_combination_checks, same_day_change_checks, earned_le_written_checks,
              loss_ratio_bounds_checks, orphaned_claim_checks, scd2_integrity_checks, premium_reconciles_checks]
    return q.union_checks([table_checks(w, rules), key_checks(w, UNIQUE_KEYS, RELATIONSHIPS),
                           *[check(w) for check in others]])


def quality_report(spark: SparkSession, violations: DataFrame) -> DataFrame:
    """One row per defined check: failures, severity and status.

    Failures are the number of violation rows for uniqueness, accepted-value
    and combination checks and the sum of ``n_rows`` otherwise.
    """
    names = spark.createDataFrame(all_check_names(), "check_name string, counts_rows boolean")
    per_check = (violations.groupBy("check_name")
                 .agg(F.count(F.lit(1)).alias("_rows"), F.sum("n_rows").alias("_sum")))
    joined = F.broadcast(names).join(per_check, "check_name", "left")
    failures = F.coalesce(F.when(F.col("counts_rows"), F.col("_rows")).otherwise(F.col("_sum")),
                          F.lit(0)).cast("bigint")
    severity = F.when(F.col("check_name").isin(list(WARN_CHECKS)), F.lit("warn")) \
        .otherwise(F.lit("error"))
    status = (F.when(failures == 0, F.lit("pass"))
              .when(severity == "warn", F.lit("warn")).otherwise(F.lit("fail")))
    return joined.select("check_name", failures.alias("failures"), severity.alias("severity"),
                         status.alias("status"))
