"""DuckDB statements of the jobs whose result plain SQL can state.

They are written independently of the Spark jobs (for example ``row_number``
dedupe instead of an aggregate, a month-end join instead of an explode,
integer-cent rounding) and run over views named like the tables they read.  Tests
compare each job with its statement.
"""

from __future__ import annotations

import re

from perilstack.plans import actuarial as a
from perilstack import catalog as c
from perilstack.plans import analytics as n
from perilstack.plans import metrics as x
from perilstack.plans import policy_history as h
from perilstack.plans import pricing as p
from perilstack.plans import reconciliation as rc
from perilstack.plans import reserving as r
from perilstack.plans import staging as s
from perilstack.sqltext import statement

# Every model's statement over the tables it reads.
MODEL_SQL = {
    "parse_feed_dates": s.PARSE_FEED_DATES_SQL,
    "month_end_states": h.MONTH_END_STATES_SQL,
    "policy_month_end_states": h.POLICY_MONTH_END_STATES_SQL,
    "policy_history_backfill": h.POLICY_HISTORY_BACKFILL_SQL,
    "in_force_by_line_month": h.IN_FORCE_BY_LINE_MONTH_SQL,
    "triangle_cohort": a.TRIANGLE_COHORT_SQL,
    "paid_loss_triangle": a.PAID_LOSS_TRIANGLE_SQL,
    "incurred_loss_triangle": a.INCURRED_LOSS_TRIANGLE_SQL,
    "claim_reserve_history": a.CLAIM_RESERVE_HISTORY_SQL,
    "customer_portfolio_by_line": n.CUSTOMER_PORTFOLIO_BY_LINE_SQL,
    "reserve_development_by_line": a.RESERVE_DEVELOPMENT_BY_LINE_SQL,
    "reserve_adequacy_by_line": r.RESERVE_ADEQUACY_BY_LINE_SQL,
    "calendar_month_incurred": r.CALENDAR_MONTH_INCURRED_SQL,
    "reserving_extract": r.RESERVING_EXTRACT_SQL,
    "claim_frequency_severity": p.CLAIM_FREQUENCY_SEVERITY_SQL,
    "premium_leakage": p.PREMIUM_LEAKAGE_SQL,
    "loss_ratio_metrics": x.LOSS_RATIO_METRICS_SQL,
    "source_to_mart_reconciliation": rc.SOURCE_TO_MART_RECONCILIATION_SQL,
    "events_freshness": c.EVENTS_FRESHNESS_SQL,
    "source_freshness": c.source_freshness_sql(),
}

# Tables that the statements read and that have no statement themselves.
GIVEN_TABLES = ["stg_product_lines", "stg_customers", "stg_policies", "stg_policy_changes",
                "stg_premiums", "claim_headers", "stg_claims", "stg_claim_payments",
                "claim_payment_totals", "claims_enriched", "dim_customer", "fct_premium_earned", "fct_claims",
                "fct_claim_payments", "loss_ratio_monthly"]

# Jobs tested against a statement (the internal models are left out).
TESTED_JOBS = [name for name in MODEL_SQL if name not in (
    "policy_events", "month_end_states", "triangle_cohort")]


def oracle_queries() -> dict[str, str]:
    """Job name -> full DuckDB statement over the raw feed views and ``GIVEN_TABLES``."""
    return {name: statement(name, MODEL_SQL) for name in TESTED_JOBS}


def raw_table_queries() -> dict[str, str]:
    """The statements that need the raw tables only."""
    return {name: sql for name, sql in oracle_queries().items()
            if not any(re.search(rf"\b{table}\b", sql) for table in GIVEN_TABLES)}
