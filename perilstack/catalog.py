"""Named jobs over a folder of raw feeds.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the landed
Parquet feeds (``<feed>.parquet``), and returns a ``DataFrame``.  Jobs that
write tables (loads, snapshots, streams, exports, the warehouse build) put
them below the session's shared checkpoint folder (``spark.checkpoint.dir``)
in a fresh folder per run.

The reporting parameters are the defaults of ``RunParams`` (reporting date
2025-12-31, three-day payment lookback, reports from 2024-01, credible
premium 25,000).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from perilstack.config import DEFAULT_PARAMS
from perilstack.functions.dates import ntz_literal
from perilstack.operators.quality import freshness, freshness_sql
from perilstack.plans import actuarial, analytics, checks, extracts, loads, policy_history
from perilstack.plans import staging
from perilstack.plans.build import build_warehouse, compare_by_key, land_feeds, materialize_all
from perilstack.plans.marts import FCT_CLAIM_PAYMENTS_COLUMNS
from perilstack.plans.refresh import MART_KEYS, refresh_marts
from perilstack.plans.replay import snapshot_replay
from perilstack.plans.warehouse import Warehouse
from perilstack.session import scratch_path
from perilstack.sources.feeds import load_feeds, scan_raw_table
from perilstack.sources.keyed import KeyedTable
from perilstack.sources.sinks import VersionedTable, export_csv_parts
from perilstack.sources.storage import resumable
from perilstack.streaming.latest import feed_stream, latest_table_from_stream
from perilstack.streaming.paid_loss import paid_loss_from_stream


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse over ``data_dir``; its shared models are written once
    below a fresh folder of the shared checkpoint location."""
    return Warehouse.from_path(spark, data_dir, shared_root=scratch_path(spark, "models"))


# Staging ---------------------------------------------------------------------

def stg_product_lines(spark, data_dir):
    """Cleaned product line reference data."""
    return _wh(spark, data_dir).stg_product_lines


def stg_customers(spark, data_dir):
    """Latest arrival of each customer, cleaned."""
    return _wh(spark, data_dir).stg_customers


def stg_policies(spark, data_dir):
    """Latest arrival of each bound policy, amounts in dollars."""
    return _wh(spark, data_dir).stg_policies


def stg_policy_changes(spark, data_dir):
    """Endorsements and cancellations without re-sent copies."""
    return _wh(spark, data_dir).stg_policy_changes


def stg_premiums(spark, data_dir):
    """Latest arrival of each premium installment."""
    return _wh(spark, data_dir).stg_premiums


def stg_claims(spark, data_dir):
    """Latest header of each claim, repaired and flagged."""
    return _wh(spark, data_dir).stg_claims


def stg_claim_payments(spark, data_dir):
    """Latest arrival of each claim payment, signed dollars."""
    return _wh(spark, data_dir).stg_claim_payments


def parse_feed_dates(spark, data_dir):
    """Every distinct raw date text of every feed with its parsed date."""
    return _wh(spark, data_dir).parse_feed_dates


# Intermediate ------------------------------------------------------------------

def policy_versions(spark, data_dir):
    """One row per policy event with carried-forward amounts."""
    return _wh(spark, data_dir).policy_versions


def policy_state_as_of(spark, data_dir):
    """State of every policy at the reporting date."""
    return _wh(spark, data_dir).policy_state_as_of


def premium_earned_installments(spark, data_dir):
    """Written and earned premium per installment and calendar month."""
    return _wh(spark, data_dir).premium_earned_installments


def claim_payment_totals(spark, data_dir):
    """Paid-to-date totals per claim at the reporting date."""
    return _wh(spark, data_dir).claim_payment_totals


def claims_enriched(spark, data_dir):
    """Valid claims with totals, incurred loss and day counts."""
    return _wh(spark, data_dir).claims_enriched


# Policy history -------------------------------------------------------------------

def policy_month_end_states(spark, data_dir):
    """Every policy's state at every month-end of the history range."""
    return _wh(spark, data_dir).policy_month_end_states


def policy_history_backfill(spark, data_dir):
    """The Type 2 policy history of monthly snapshots, built in one job."""
    return _wh(spark, data_dir).policy_history_backfill


def in_force_by_line_month(spark, data_dir):
    """Policies in force and their premium per line at each month-end."""
    return _wh(spark, data_dir).in_force_by_line_month


def policy_snapshot_step(spark, data_dir):
    """Apply the last month-end snapshot to the history of the months before
    it, writing the result as a new table version."""
    w = _wh(spark, data_dir)
    p = w.params
    prior_end = p.history_end.replace(day=1) - dt.timedelta(days=1)
    history = policy_history.policy_history_backfill(w.policy_events, p.history_start, prior_end)
    table = VersionedTable(spark, scratch_path(spark, "policy-history"))
    table.write(history)
    state = w.policy_state_at(p.history_end)
    return table.write(policy_history.policy_snapshot_step(table.read(), state))


def policy_snapshot_replay(spark, data_dir):
    """Replay one snapshot per month-end, resumable, ending in the full history."""
    w = _wh(spark, data_dir)
    return resumable(spark, "policy-replay", data_dir, lambda folder: snapshot_replay(w, folder))


# Marts ------------------------------------------------------------------------------

def dim_date(spark, data_dir):
    """Calendar dimension, one row per day of 2023 to 2026."""
    return _wh(spark, data_dir).dim_date


def dim_customer(spark, data_dir):
    """Customer dimension at the reporting date."""
    return _wh(spark, data_dir).dim_customer


def dim_policy(spark, data_dir):
    """Type 2 policy dimension."""
    return _wh(spark, data_dir).dim_policy


def fct_premium_earned(spark, data_dir):
    """Written and earned premium per policy and month with running totals."""
    return _wh(spark, data_dir).fct_premium_earned


def fct_claims(spark, data_dir):
    """Claims linked to the policy version in force at the loss."""
    return _wh(spark, data_dir).fct_claims


def fct_claim_payments(spark, data_dir):
    """Payments fact, full refresh."""
    return _wh(spark, data_dir).fct_claim_payments


def loss_ratio_monthly(spark, data_dir):
    """Monthly loss ratio per product line, zero-filled."""
    return _wh(spark, data_dir).loss_ratio_monthly


def claims_aging(spark, data_dir):
    """Open-claim aging per product line and band at the reporting date."""
    return _wh(spark, data_dir).claims_aging


# Extracts ----------------------------------------------------------------------------

def loss_ratio_by_product_line(spark, data_dir):
    """Whole-period loss ratio per product line."""
    return extracts.loss_ratio_by_product_line(_wh(spark, data_dir).loss_ratio_monthly)


def loss_ratio_recent(spark, data_dir):
    """The last three months of the loss ratio mart."""
    return extracts.loss_ratio_recent(_wh(spark, data_dir).loss_ratio_monthly)


def claims_aging_nonempty(spark, data_dir):
    """Aging bands that hold open claims."""
    return extracts.claims_aging_nonempty(_wh(spark, data_dir).claims_aging)


def policy_history_example(spark, data_dir):
    """All versions of the first policy that reached a third version."""
    return extracts.policy_history_example(_wh(spark, data_dir).dim_policy)


def _marts(w: Warehouse) -> dict[str, DataFrame]:
    return {name: getattr(w, name) for name in extracts.REQUIRED_MARTS}


def mart_row_counts(spark, data_dir):
    """Row count of each required mart."""
    return extracts.mart_row_counts(_marts(_wh(spark, data_dir)))


def marts_export(spark, data_dir):
    """Write the four extracts as CSV files; one row per extract written."""
    w = _wh(spark, data_dir)
    # Shared models are written when first read, so before the marts that read them side by side.
    for name in w.SHARED_MODELS:
        getattr(w, name)
    materialize_all(w, scratch_path(spark, "marts"), [m for m in extracts.REQUIRED_MARTS if m not in w.SHARED_MODELS])
    written = extracts.export_marts(_marts(w), scratch_path(spark, "export"))
    return spark.createDataFrame(written, "extract string, row_count bigint, header string")


# Reserving and pricing -----------------------------------------------------------------

def reserving_extract(spark, data_dir):
    """Payments of each claim by development month; also written as ordered CSV files."""
    table = VersionedTable(spark, scratch_path(spark, "reserving")).write(_wh(spark, data_dir).reserving_extract)
    export_csv_parts(table, scratch_path(spark, "reserving-csv"), ["claim_id", "development_month"])
    return table


def calendar_month_incurred(spark, data_dir):
    """Paid loss and reserve changes per line and calendar month."""
    return _wh(spark, data_dir).calendar_month_incurred


def loss_ratio_restatement(spark, data_dir):
    """Trailing loss ratios as reported at each month-end of the year, and as known now."""
    return _wh(spark, data_dir).loss_ratio_restatement


def reserve_adequacy_by_line(spark, data_dir):
    """Paid on closed claims against their last open reserve."""
    return _wh(spark, data_dir).reserve_adequacy_by_line


def claim_frequency_severity(spark, data_dir):
    """Claim frequency, severity and loss cost per line and accident month."""
    return _wh(spark, data_dir).claim_frequency_severity


def premium_leakage(spark, data_dir):
    """Premium written for days after a cancellation."""
    return _wh(spark, data_dir).premium_leakage


# Data checks ---------------------------------------------------------------------------

def check_unique_keys(spark, data_dir):
    """Repeated non-NULL keys of staged, intermediate and mart tables."""
    return checks.unique_key_checks(_wh(spark, data_dir))


def check_not_null(spark, data_dir):
    """NULL counts of columns that must be filled."""
    return checks.not_null_checks(_wh(spark, data_dir))


def check_accepted_values(spark, data_dir):
    """Coded values outside their allowed lists."""
    return checks.accepted_values_checks(_wh(spark, data_dir))


def check_relationships(spark, data_dir):
    """Child keys without a parent row."""
    return checks.relationship_checks(_wh(spark, data_dir))


def check_accepted_range(spark, data_dir):
    """Values outside inclusive numeric bounds."""
    return checks.accepted_range_checks(_wh(spark, data_dir))


def check_expression_rules(spark, data_dir):
    """Rows that break a row-level business rule."""
    return checks.expression_checks(_wh(spark, data_dir))


def check_non_negative(spark, data_dir):
    """Negative amounts and counts."""
    return checks.non_negative_checks(_wh(spark, data_dir))


def check_unique_combination(spark, data_dir):
    """Repeated column combinations (NULLs together)."""
    return checks.unique_combination_checks(_wh(spark, data_dir))


def check_same_day_changes(spark, data_dir):
    """Policy events tied on policy, start date and event order."""
    return checks.same_day_change_checks(_wh(spark, data_dir))


def check_earned_le_written(spark, data_dir):
    """Policy months earning more than written."""
    return checks.earned_le_written_checks(_wh(spark, data_dir))


def check_loss_ratio_bounds(spark, data_dir):
    """Credible line-months with a trailing loss ratio outside [0, 3]."""
    return checks.loss_ratio_bounds_checks(_wh(spark, data_dir))


def check_orphaned_claims(spark, data_dir):
    """Fact claims whose version, customer or policy cannot be resolved."""
    return checks.orphaned_claim_checks(_wh(spark, data_dir))


def check_scd2_integrity(spark, data_dir):
    """Gaps, overlaps and current-version counts of the policy dimension."""
    return checks.scd2_integrity_checks(_wh(spark, data_dir))


def check_premium_reconciles(spark, data_dir):
    """Premium fact against staged premium of known policies."""
    return checks.premium_reconciles_checks(_wh(spark, data_dir))


def quality_report(spark, data_dir):
    """Every check with its failure count, severity and status; written as a table."""
    w = _wh(spark, data_dir).materialized(scratch_path(spark, "marts"))
    report = checks.quality_report(spark, checks.all_violations(w))
    return VersionedTable(spark, scratch_path(spark, "quality-report")).write(report)


# Freshness --------------------------------------------------------------------------------

# Freshness rules of the raw feeds: (warn after, error after) in days; the
# product line reference data has none.
FEED_FRESHNESS = {
    "customers": (2, 7), "policies": (2, 7), "policy_changes": (2, 7), "premiums": (2, 7),
    "claims": (1, 3), "claim_payments": (1, 3),
}
FRESHNESS_CLOCK = dt.datetime(2026, 1, 3)
EVENTS_FRESHNESS_CLOCK = dt.datetime(2024, 2, 3)


def source_freshness_sql() -> str:
    """DuckDB statement of ``source_freshness``, used to test it."""
    return " UNION ALL ".join(
        freshness_sql(feed, feed, "_loaded_at", FRESHNESS_CLOCK, dt.timedelta(days=warn),
                      dt.timedelta(days=err))
        for feed, (warn, err) in FEED_FRESHNESS.items())


EVENTS_FRESHNESS_SQL = freshness_sql("events", "events", "ts", EVENTS_FRESHNESS_CLOCK,
                                     dt.timedelta(days=2), dt.timedelta(days=7))


def source_freshness(spark, data_dir):
    """Staleness grade of each raw feed at the freshness clock time."""
    graded = [freshness(scan_raw_table(spark, feed, data_dir), feed, "_loaded_at",
                        FRESHNESS_CLOCK, dt.timedelta(days=warn), dt.timedelta(days=err))
              for feed, (warn, err) in FEED_FRESHNESS.items()]
    out = graded[0]
    for g in graded[1:]:
        out = out.unionByName(g)
    return out


def events_freshness(spark, data_dir):
    """Staleness grade of the shared event table."""
    events = spark.read.parquet(f"{data_dir.rstrip('/')}/events.parquet")
    return freshness(events, "events", "ts", EVENTS_FRESHNESS_CLOCK,
                     dt.timedelta(days=2), dt.timedelta(days=7))


# Events -----------------------------------------------------------------------------------

EVENTS_FIRST_LOAD_BEFORE = dt.datetime(2024, 1, 20)


def events_dedupe_latest(spark, data_dir):
    """Latest row of each event id."""
    events = spark.read.parquet(f"{data_dir.rstrip('/')}/events.parquet")
    return loads.events_dedupe_latest(events)


def events_incremental_merge(spark, data_dir):
    """Two incremental runs of the deduplicated event table (3-day lookback)."""
    events = spark.read.parquet(f"{data_dir.rstrip('/')}/events.parquet")
    table = KeyedTable(spark, scratch_path(spark, "events"), "event_id")
    lookback = dt.timedelta(days=3)
    loads.load_events(events.where(F.col("ts") < ntz_literal(EVENTS_FIRST_LOAD_BEFORE)), table,
                      lookback)
    return loads.load_events(events, table, lookback)


# Incremental payments ------------------------------------------------------------------------

FIRST_LOAD_BEFORE = dt.datetime(2025, 7, 1)
SECOND_LOAD_AT = dt.datetime(2026, 3, 1)


def _two_payment_runs(spark, data_dir, evolve_schema: bool) -> DataFrame:
    feeds = load_feeds(spark, data_dir)
    first = Warehouse(spark, loads.feeds_arrived_before(feeds, FIRST_LOAD_BEFORE),
                      DEFAULT_PARAMS.with_(processed_at=FIRST_LOAD_BEFORE))
    table = KeyedTable(spark, scratch_path(spark, "payments"), "payment_id")
    if evolve_schema:
        table.replace(first.fct_claim_payments.drop("is_recovery"))
    else:
        loads.load_payments(first, table)
    second = Warehouse(spark, feeds, DEFAULT_PARAMS.with_(processed_at=SECOND_LOAD_AT))
    return loads.load_payments(second, table, evolve_schema=evolve_schema)


def claim_payments_incremental_load(spark, data_dir):
    """Payments fact after a first load and an incremental run with lookback."""
    return _two_payment_runs(spark, data_dir, False).select(*FCT_CLAIM_PAYMENTS_COLUMNS)


def claim_payments_merge_new_columns(spark, data_dir):
    """As the incremental load, with the first target lacking ``is_recovery``."""
    return _two_payment_runs(spark, data_dir, True).select(*FCT_CLAIM_PAYMENTS_COLUMNS)


def incremental_vs_full_drift(spark, data_dir):
    """Payments missing, extra or different in the incremental fact."""
    inc = claim_payments_incremental_load(spark, data_dir)
    full = _wh(spark, data_dir).fct_claim_payments
    return compare_by_key(inc, full, "payment_id", ignore=["processed_at"])


# Loss development ------------------------------------------------------------------------------

def paid_loss_triangle(spark, data_dir):
    """Paid loss development triangle."""
    w = _wh(spark, data_dir)
    return w.paid_loss_triangle


def incurred_loss_triangle(spark, data_dir):
    """Incurred loss development triangle."""
    return _wh(spark, data_dir).incurred_loss_triangle


def chain_ladder_ibnr(spark, data_dir):
    """Chain-ladder ultimate paid loss and IBNR per line and accident month."""
    w = _wh(spark, data_dir)
    return actuarial.chain_ladder_ibnr(w.paid_loss_triangle, w.fct_claims)


def reserve_development_by_line(spark, data_dir):
    """Case reserve and open claims per product line at each month-end."""
    return _wh(spark, data_dir).reserve_development_by_line


def claim_reserve_history(spark, data_dir):
    """Type 2 history of claim status, reserve and close date."""
    return _wh(spark, data_dir).claim_reserve_history


# Analytics ---------------------------------------------------------------------------------------

def open_claim_days_quantiles(spark, data_dir):
    """Approximate quantiles of days open per product line."""
    return analytics.open_claim_days_quantiles(_wh(spark, data_dir).fct_claims)


def distinct_customers_by_line_month_approx(spark, data_dir):
    """Approximate distinct customers with premium per line and month."""
    return analytics.distinct_customers_by_line_month_approx(
        _wh(spark, data_dir).fct_premium_earned)


def customer_portfolio_by_line(spark, data_dir):
    """Policies, premium, claims and incurred loss per customer and line."""
    w = _wh(spark, data_dir)
    return analytics.customer_portfolio_by_line(w.stg_policies, w.fct_premium_earned,
                                                w.fct_claims, w.dim_customer)


def claims_aging_month_end_series(spark, data_dir):
    """The aging report at each month-end of the last report year."""
    return _wh(spark, data_dir).claims_aging_month_end_series


def volume_anomaly_monitor(spark, data_dir):
    """Unusual daily premium and payment volumes per product line."""
    return _wh(spark, data_dir).volume_anomaly_monitor


def claim_frequency_relativities(spark, data_dir):
    """Multiplicative claim frequency tariff by line, channel, state and age band."""
    return _wh(spark, data_dir).claim_frequency_relativities


def loss_ratio_metrics(spark, data_dir):
    """Loss ratios by line, channel, state and customer type in any mix, for four kinds of period."""
    return _wh(spark, data_dir).loss_ratio_metrics


def source_to_mart_reconciliation(spark, data_dir):
    """What became of every raw premium, claim and payment row, by arrival month."""
    return _wh(spark, data_dir).source_to_mart_reconciliation(scratch_path(spark, "reconciliation"))


# Streams ------------------------------------------------------------------------------------------

def claim_payments_stream_upsert(spark, data_dir):
    """Latest version of each payment maintained from a stream of arrivals."""
    stream = feed_stream(spark, data_dir, "claim_payments")
    return resumable(spark, "payments-stream", data_dir, lambda folder: latest_table_from_stream(
        spark, stream, staging.clean_claim_payments, "payment_id", folder))


def claims_stream_latest(spark, data_dir):
    """Latest header of each claim maintained from a stream of arrivals."""
    stream = feed_stream(spark, data_dir, "claims")
    return resumable(spark, "claims-stream", data_dir, lambda folder: latest_table_from_stream(
        spark, stream, staging.claim_headers, "claim_id", folder))


def paid_loss_stream_monthly(spark, data_dir):
    """Paid loss per line and payment month maintained from payment arrivals."""
    claims = _wh(spark, data_dir).claims_enriched
    stream = feed_stream(spark, data_dir, "claim_payments")
    return resumable(spark, "paid-stream", data_dir, lambda folder: paid_loss_from_stream(
        spark, stream, claims, folder))


# Landing and the full build -------------------------------------------------------------------------

def land_raw_feeds(spark, data_dir):
    """Land each raw feed as a table; one row per feed landed."""
    return land_feeds(spark, data_dir, scratch_path(spark, "landed"))


def warehouse_build(spark, data_dir):
    """Build every table, run the checks and report what was built or skipped."""
    return build_warehouse(_wh(spark, data_dir), scratch_path(spark, "warehouse"))


REFRESHED_FROM = dt.datetime(2025, 12, 1)


def warehouse_incremental_refresh(spark, data_dir):
    """Rows that a refresh with the last month's arrivals changes in the dimensions and facts."""
    feeds = load_feeds(spark, data_dir)
    built = Warehouse(spark, loads.feeds_arrived_before(feeds, REFRESHED_FROM),
                      shared_root=scratch_path(spark, "models"))
    root = scratch_path(spark, "marts")
    tables = {name: KeyedTable(spark, f"{root}/{name}", key) for name, key in MART_KEYS.items()}
    for name, table in tables.items():
        table.replace(getattr(built, name))
    arrived = ~F.coalesce(F.col("_loaded_at") < ntz_literal(REFRESHED_FROM), F.lit(False))
    return refresh_marts(tables, feeds, arrived, DEFAULT_PARAMS, f"{root}/refresh")
