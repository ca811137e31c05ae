"""Policy state at month-ends and the Type 2 policy history.

The history is what a monthly snapshot of policy states would have recorded.
Instead of replaying one snapshot per month-end, ``month_end_states`` gives
every event the month-ends at which it is the policy's latest event (an
``explode`` of a bounded month range, no join), and ``policy_history_backfill``
keeps the month-end rows whose checked columns changed.  The result equals the
replayed snapshots row for row; ``snapshot_replay`` offers the loop itself
for operational use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from perilstack.functions.calendar import month_ends
from perilstack.functions.dates import day_start
from perilstack.operators.history import scd2_from_samples, scd2_snapshot
from perilstack.operators.joins import spread_by_key
from perilstack.plans.intermediate import STATE_COLUMNS, policy_state_as_of

CHECK_COLUMNS = ["annual_premium", "coverage_limit", "deductible", "policy_status"]
HISTORY_COLUMNS = STATE_COLUMNS + ["scd_id", "valid_from", "valid_to"]


def event_spans(events: DataFrame) -> DataFrame:
    """Dated events, each in force until the policy's next one starts.  Undated ones come last
    in the order of events, so they end no other."""
    return events.where(F.col("version_start_date").isNotNull())


def changed_states(spans: DataFrame, since: dt.date | None, as_of: dt.date) -> DataFrame:
    """``policy_state_as_of`` for the policies whose state changed after ``since``.

    Only an event or the expiry changes a state.  The latest event by ``as_of`` is the
    one whose span holds that day, so no other event of the policy is needed.
    """
    start, following, expiry = (F.col(c) for c in ("version_start_date", "next_version_start_date", "expiration_date"))
    latest = spans.where((start <= F.lit(as_of)) & (following.isNull() | (following > F.lit(as_of))))
    if since is not None:
        latest = latest.where((start > F.lit(since)) | ((expiry > F.lit(since)) & (expiry <= F.lit(as_of))))
    return policy_state_as_of(latest.withColumn("cancellation_date", F.col("first_cancellation_by_now")), as_of)


def month_end_states(events: DataFrame, start: dt.date, end: dt.date, policies: int | None = None) -> DataFrame:
    """State of every policy at every month-end from ``start`` to ``end``.

    Same rules as ``policy_state_as_of`` at each month-end: the latest event
    by then, its carried amounts, the first cancellation by then, and the
    derived status.  Returns ``STATE_COLUMNS`` plus ``month_end``.

    With ``policies``, about their number, all states of a policy are in one task, which
    holds a bounded number of them.  Events are dealt to tasks, not the many more states.
    """
    ends = month_ends(start, end)
    first_me, last_me = F.lit(ends[0]), F.lit(ends[-1])
    dated = event_spans(events)
    start_d, next_d = F.col("version_start_date"), F.col("next_version_start_date")
    lo = F.greatest(F.last_day(start_d), first_me)
    hi = F.when(next_d.isNull(), last_me).otherwise(
        F.least(F.date_sub(F.trunc(next_d, "month"), 1), last_me))
    months = F.when(lo <= hi, F.sequence(F.trunc(lo, "month"), F.trunc(hi, "month"),
                                         F.expr("INTERVAL 1 MONTH")))
    if policies is not None:
        latest = dated.where(lo <= hi)
        dealt = spread_by_key(latest, "policy_id", policies * len(ends), rows_per_task=1_000_000)
        dated = latest.repartition("policy_id") if dealt is latest else dealt
    sampled = dated.withColumn("_month", F.explode(months)) \
        .withColumn("month_end", F.last_day("_month"))
    me = F.col("month_end")
    status = (F.when(F.col("is_cancelled"), F.lit("CANCELLED"))
              .when(F.col("expiration_date") <= me, F.lit("EXPIRED"))
              .otherwise(F.lit("ACTIVE")))
    return sampled.select(
        "month_end", "policy_id", "policy_number", "customer_id", "product_line_code",
        "sales_channel", "effective_date", "expiration_date",
        F.col("first_cancellation_by_now").alias("cancellation_date"),
        "annual_premium", "coverage_limit", "deductible",
        status.alias("policy_status"),
        F.when(status == "EXPIRED", day_start("expiration_date"))
        .otherwise(day_start("version_start_date")).alias("state_updated_at"),
    )


def policy_month_end_states(events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Month-end states in report form."""
    return month_end_states(events, start, end).select(
        "month_end", "policy_id", "product_line_code", "policy_status", "annual_premium",
        "coverage_limit", "deductible", "state_updated_at")


def policy_history(events: DataFrame, start: dt.date, end: dt.date, policies: int = 0) -> DataFrame:
    """``policy_history_backfill`` with the ``month_end`` that added each version.

    ``policies`` is about the number of policies; if there are many, their states are
    dealt to tasks by rows.
    """
    samples = month_end_states(events, start, end, policies)
    return scd2_from_samples(samples, "policy_id", "month_end", CHECK_COLUMNS,
                             "state_updated_at").select(*HISTORY_COLUMNS, "month_end")


def policy_history_backfill(events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The Type 2 history of month-end snapshots from ``start`` to ``end``, in one job."""
    return policy_history(events, start, end).select(*HISTORY_COLUMNS)


def policy_snapshot_step(history: DataFrame | None, state: DataFrame) -> DataFrame:
    """Apply one month-end snapshot of policy states to the history.

    Columns that the state has besides those of ``policy_state_as_of`` are kept; the
    history must have them too.
    """
    more = [c for c in state.columns if c not in (*STATE_COLUMNS, "as_of_date")]
    return scd2_snapshot(history, state.select(*STATE_COLUMNS, *more), "policy_id", CHECK_COLUMNS,
                         "state_updated_at").select(*HISTORY_COLUMNS, *more)


def in_force_by_line_month(states: DataFrame) -> DataFrame:
    """Active, cancelled and expired policies and active annual premium per
    product line at each month-end."""
    status = F.col("policy_status")
    zero = F.lit(0).cast("decimal(18,2)")
    return (states.groupBy("month_end", "product_line_code")
            .agg(F.count(F.when(status == "ACTIVE", 1)).alias("active_policies"),
                 F.count(F.when(status == "CANCELLED", 1)).alias("cancelled_policies"),
                 F.count(F.when(status == "EXPIRED", 1)).alias("expired_policies"),
                 F.coalesce(F.sum(F.when(status == "ACTIVE", F.col("annual_premium"))),
                            zero).cast("decimal(38,2)").alias("active_annual_premium")))



# DuckDB statements of these models, used to test them: every event is joined
# to every month-end on or after its start and the latest one is kept.
MONTH_END_STATES_SQL = """
SELECT month_end, policy_id, policy_number, customer_id, product_line_code, sales_channel,
       effective_date, expiration_date, first_cancel AS cancellation_date, annual_premium,
       coverage_limit, deductible, status AS policy_status,
       CASE WHEN status = 'EXPIRED' THEN CAST(expiration_date AS TIMESTAMP)
            ELSE CAST(version_start_date AS TIMESTAMP) END AS state_updated_at
FROM (SELECT *, CASE WHEN is_cancelled THEN 'CANCELLED'
                     WHEN expiration_date <= month_end THEN 'EXPIRED' ELSE 'ACTIVE' END AS status
      FROM (SELECT e.*, m.month_end,
                   row_number() OVER (PARTITION BY e.policy_id, m.month_end
                       ORDER BY version_start_date DESC, event_order DESC,
                                change_id DESC NULLS FIRST) AS _rn,
                   min(cancellation_date) OVER (PARTITION BY e.policy_id, m.month_end)
                       AS first_cancel
            FROM policy_events e
            JOIN (SELECT CAST(last_day(CAST(d AS DATE)) AS DATE) AS month_end
                  FROM generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)
                       AS g(d)) m
              ON e.version_start_date <= m.month_end)
      WHERE _rn = 1)"""

POLICY_MONTH_END_STATES_SQL = """
SELECT month_end, policy_id, product_line_code, policy_status, annual_premium, coverage_limit,
       deductible, state_updated_at FROM month_end_states"""

POLICY_HISTORY_BACKFILL_SQL = """
SELECT policy_id, policy_number, customer_id, product_line_code, sales_channel, effective_date,
       expiration_date, cancellation_date, annual_premium, coverage_limit, deductible,
       policy_status, state_updated_at,
       md5(concat_ws('|', policy_id, strftime(state_updated_at, '%Y-%m-%d %H:%M:%S'))) AS scd_id,
       state_updated_at AS valid_from,
       lead(state_updated_at) OVER (PARTITION BY policy_id ORDER BY month_end) AS valid_to
FROM (SELECT *,
             lag(month_end) OVER w AS _prev_me,
             lag(annual_premium) OVER w AS _p1, lag(coverage_limit) OVER w AS _p2,
             lag(deductible) OVER w AS _p3, lag(policy_status) OVER w AS _p4
      FROM month_end_states WINDOW w AS (PARTITION BY policy_id ORDER BY month_end))
WHERE _prev_me IS NULL OR annual_premium IS DISTINCT FROM _p1
   OR coverage_limit IS DISTINCT FROM _p2 OR deductible IS DISTINCT FROM _p3
   OR policy_status IS DISTINCT FROM _p4"""

IN_FORCE_BY_LINE_MONTH_SQL = """
SELECT month_end, product_line_code,
       count(*) FILTER (WHERE policy_status = 'ACTIVE') AS active_policies,
       count(*) FILTER (WHERE policy_status = 'CANCELLED') AS cancelled_policies,
       count(*) FILTER (WHERE policy_status = 'EXPIRED') AS expired_policies,
       coalesce(sum(annual_premium) FILTER (WHERE policy_status = 'ACTIVE'), 0)
           AS active_annual_premium
FROM month_end_states GROUP BY month_end, product_line_code"""
