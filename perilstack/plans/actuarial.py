"""Loss development: paid and incurred triangles, chain ladder and the
claim reserve history.

Triangles are built from aggregates: payments are summed per claim cohort
(line, accident month) and development month before they meet the grid, so
the work after the first aggregation is proportional to lines x months, not
to claims.  The grid (accident month, development month) is an explode of a
list derived from the report dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from perilstack.functions.calendar import last_day, month_starts
from perilstack.operators.dedupe import dedupe_latest
from perilstack.operators.scan import ordered_scan

MONEY = "decimal(38,2)"


def months_between(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def development_grid(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every line x accident month x development month with month + k <= end."""
    months = month_starts(start, end)
    cells = [(a, k) for i, a in enumerate(months) for k in range(len(months) - i)]
    arr = F.array(*[F.struct(F.lit(a).alias("accident_month"),
                             F.lit(k).alias("development_month")) for a, k in cells])
    return (lines.select("product_line_code").withColumn("_cell", F.explode(arr))
            .select("product_line_code", "_cell.accident_month", "_cell.development_month"))


def triangle_claims(claims: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct claims with line and accident month inside the report months."""
    last = month_starts(start, end)[-1]
    return (claims.where(F.col("accident_month").between(F.lit(start), F.lit(last)))
            .select("claim_id", "product_line_code", "accident_month").distinct())


def paid_loss_triangle(claims: DataFrame, payments: DataFrame, lines: DataFrame,
                       start: dt.date, end: dt.date) -> DataFrame:
    """Incremental and cumulative paid per line, accident and development month.

    Payments before the accident month count in development month 0;
    payments after the last report month are left out.
    """
    last = month_starts(start, end)[-1]
    cohort = triangle_claims(claims, start, end)
    paid = (payments.where(F.col("payment_date").isNotNull()
                           & F.col("payment_amount").isNotNull()
                           & (F.col("payment_month") <= F.lit(last)))
            .select("claim_id", "payment_month", "payment_amount")
            .join(cohort, "claim_id", "inner")
            .withColumn("development_month",
                        F.greatest(months_between(F.col("payment_month"),
                                                  F.col("accident_month")), F.lit(0)))
            .groupBy("product_line_code", "accident_month", "development_month")
            .agg(F.sum("payment_amount").cast(MONEY).alias("incremental_paid")))
    keys = ["product_line_code", "accident_month", "development_month"]
    w = (Window.partitionBy("product_line_code", "accident_month").orderBy("development_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (development_grid(lines, start, end).join(paid, keys, "left")
            .withColumn("incremental_paid",
                        F.coalesce("incremental_paid", F.lit(0).cast(MONEY)))
            .withColumn("cumulative_paid", F.sum("incremental_paid").over(w).cast(MONEY)))


def incurred_loss_triangle(paid_triangle: DataFrame, claims: DataFrame,
                           headers: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Cumulative paid plus the case reserve known at each development month-end.

    The reserve of a claim at month-end E is that of its latest header that
    arrived before E + 1 day.  Headers are first reduced to the last header
    of each arrival day (in dedupe order); each such header then covers the
    month-ends from its arrival day up to the next arrival day, an explode of
    at most the number of report months.
    """
    last_me = F.last_day(F.lit(month_starts(start, end)[-1]))
    cohort = triangle_claims(claims, start, end)
    day = F.to_date("_loaded_at")
    per_day = (headers.join(cohort.select("claim_id"), "claim_id", "left_semi")
               .withColumn("_day", day))
    latest_per_day = dedupe_latest(per_day, ["claim_id", "_day"])
    w = Window.partitionBy("claim_id").orderBy("_day")
    spans = (latest_per_day.select("claim_id", "_day", "case_reserve")
             .withColumn("_next_day", F.lead("_day").over(w))
             .join(cohort, "claim_id", "inner"))
    lo = F.greatest(F.last_day("_day"), F.last_day("accident_month"))
    hi = F.when(F.col("_next_day").isNull(), last_me).otherwise(
        F.least(F.date_sub(F.trunc("_next_day", "month"), 1), last_me))
    reserve = (spans.withColumn("_m", F.explode(F.when(lo <= hi, F.sequence(
        F.trunc(lo, "month"), F.trunc(hi, "month"), F.expr("INTERVAL 1 MONTH")))))
        .withColumn("development_month", months_between(F.col("_m"), F.col("accident_month")))
        .groupBy("product_line_code", "accident_month", "development_month")
        .agg(F.sum("case_reserve").cast(MONEY).alias("case_reserve")))
    keys = ["product_line_code", "accident_month", "development_month"]
    return (paid_triangle.join(reserve, keys, "left")
            .select(*keys, "cumulative_paid",
                    F.coalesce("case_reserve", F.lit(0).cast(MONEY)).alias("case_reserve"))
            .withColumn("cumulative_incurred",
                        (F.col("cumulative_paid") + F.col("case_reserve")).cast(MONEY)))


def chain_ladder_ibnr(paid_triangle: DataFrame, claims: DataFrame) -> DataFrame:
    """Chain-ladder ultimate paid per line and accident month, and IBNR.

    Development factor f_k = sum C(a, k+1) / sum C(a, k) over the line's
    accident months with both cells (1 when the sum is 0); the ultimate of
    an accident month is its latest cumulative times the factors from its
    latest development month to the end of the triangle.  IBNR is the
    ultimate minus the incurred reported on the cohort's claims.
    """
    cohort_w = Window.partitionBy("product_line_code", "accident_month") \
        .orderBy("development_month")
    c = paid_triangle.select("product_line_code", "accident_month", "development_month",
                             F.col("cumulative_paid").cast("double").alias("c"))
    pairs = c.withColumn("c_next", F.lead("c").over(cohort_w)).where(F.col("c_next").isNotNull())
    factors = (pairs.groupBy("product_line_code", "development_month")
               .agg(F.sum("c_next").alias("_num"), F.sum("c").alias("_den"))
               .select("product_line_code", "development_month",
                       F.when(F.col("_den") != 0, F.col("_num") / F.col("_den"))
                       .otherwise(F.lit(1.0)).alias("f")))
    tail_w = (Window.partitionBy("product_line_code").orderBy(F.col("development_month").desc())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tails = factors.withColumn(
        "_tail", F.aggregate(F.collect_list("f").over(tail_w), F.lit(1.0),
                             lambda acc, x: acc * x))
    latest = (c.groupBy("product_line_code", "accident_month")
              .agg(F.max_by(F.struct("development_month", "c"), "development_month").alias("l"))
              .select("product_line_code", "accident_month",
                      F.col("l.development_month").alias("latest_development_month"),
                      F.col("l.c").alias("cumulative_paid")))
    incurred = (claims.select("claim_id", "product_line_code", "accident_month", "incurred_loss")
                .dropDuplicates(["claim_id"])
                .groupBy("product_line_code", "accident_month")
                .agg(F.sum("incurred_loss").cast("double").alias("reported_incurred")))
    joined = (latest.join(tails.withColumnRenamed("development_month", "latest_development_month"),
                          ["product_line_code", "latest_development_month"], "left")
              .join(incurred, ["product_line_code", "accident_month"], "left"))
    ultimate = F.col("cumulative_paid") * F.coalesce(F.col("_tail"), F.lit(1.0))
    reported = F.coalesce(F.col("reported_incurred"), F.lit(0.0))
    return joined.select(
        "product_line_code", "accident_month",
        F.col("latest_development_month").cast("int").alias("latest_development_month"),
        "cumulative_paid", ultimate.alias("ultimate_paid"), reported.alias("reported_incurred"),
        (ultimate - reported).alias("ibnr"))


STATE = ["claim_status", "case_reserve", "closed_date"]


def claim_reserve_history(headers: DataFrame) -> DataFrame:
    """Type 2 history of each claim's status, reserve and close date.

    Headers are ordered by arrival; among headers of the same arrival time
    the one the latest-arrival dedupe keeps comes last, so the current
    version always equals the staged claim.  Consecutive equal states
    collapse into one version.  Both passes are chunked ordered scans, so a
    claim with a huge number of headers is not sorted in one task.
    """
    order = [F.col("_loaded_at").asc_nulls_first()] + [
        F.col(c).desc_nulls_first() for c in headers.columns if c != "_loaded_at"]
    day = F.coalesce(F.to_date("_loaded_at"), F.to_date(F.lit("0001-01-01")))
    scanned = ordered_scan(headers, "claim_id", order, day, lag=STATE)
    changed = F.col("is_first")
    for c in STATE:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    versions = scanned.where(changed).drop("is_first")
    closed = ordered_scan(versions, "claim_id", order, day, lead=["_loaded_at"])
    return closed.select(
        "claim_id", *STATE, F.col("_loaded_at").alias("valid_from"),
        F.col("next__loaded_at").alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


# DuckDB statements of the triangles and the reserve history, used to test
# them; the incurred reserve is found by joining every claim to every
# development month-end and keeping its latest header by then.
_TRIANGLE_CELLS_SQL = """
SELECT l.product_line_code, CAST(a.d AS DATE) AS accident_month, k.k AS development_month
FROM stg_product_lines l
CROSS JOIN generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS a(d)
CROSS JOIN range(0, 24) AS k(k)
WHERE CAST(a.d + k.k * INTERVAL 1 MONTH AS DATE) <= DATE '2025-12-01'"""

TRIANGLE_COHORT_SQL = """
SELECT DISTINCT claim_id, product_line_code, accident_month FROM fct_claims
WHERE accident_month BETWEEN DATE '2024-01-01' AND DATE '2025-12-01'"""

PAID_LOSS_TRIANGLE_SQL = f"""
SELECT g.product_line_code, g.accident_month, g.development_month,
       CAST(coalesce(p.paid, 0) AS DECIMAL(38,2)) AS incremental_paid,
       CAST(sum(coalesce(p.paid, 0)) OVER (PARTITION BY g.product_line_code, g.accident_month
            ORDER BY g.development_month) AS DECIMAL(38,2)) AS cumulative_paid
FROM ({_TRIANGLE_CELLS_SQL}) g
LEFT JOIN (SELECT c.product_line_code, c.accident_month,
                  greatest(date_diff('month', c.accident_month, f.payment_month), 0) AS k,
                  sum(f.payment_amount) AS paid
           FROM fct_claim_payments f JOIN triangle_cohort c ON f.claim_id = c.claim_id
           WHERE f.payment_date IS NOT NULL AND f.payment_amount IS NOT NULL
             AND f.payment_month <= DATE '2025-12-01'
           GROUP BY ALL) p
  ON g.product_line_code = p.product_line_code AND g.accident_month = p.accident_month
 AND g.development_month = p.k"""

_HEADER_ORDER = ", ".join(f"h.{c} ASC NULLS LAST" for c in [
    "claim_id", "claim_number", "policy_id", "loss_date", "reported_date", "closed_date",
    "claim_status", "cause_of_loss", "case_reserve", "is_reported_date_corrected",
    "is_reserve_corrected"])

INCURRED_LOSS_TRIANGLE_SQL = f"""
SELECT t.product_line_code, t.accident_month, t.development_month, t.cumulative_paid,
       CAST(coalesce(r.reserve, 0) AS DECIMAL(38,2)) AS case_reserve,
       CAST(t.cumulative_paid + coalesce(r.reserve, 0) AS DECIMAL(38,2)) AS cumulative_incurred
FROM paid_loss_triangle t
LEFT JOIN (
  SELECT product_line_code, accident_month, development_month, sum(case_reserve) AS reserve
  FROM (SELECT c.product_line_code, c.accident_month, g.development_month, h.case_reserve,
               row_number() OVER (PARTITION BY c.claim_id, g.development_month
                   ORDER BY h._loaded_at DESC NULLS LAST, {_HEADER_ORDER}) AS _rn
        FROM triangle_cohort c
        JOIN ({_TRIANGLE_CELLS_SQL}) g
          ON c.product_line_code = g.product_line_code AND c.accident_month = g.accident_month
        JOIN claim_headers h ON h.claim_id = c.claim_id
         AND h._loaded_at < CAST(last_day(CAST(g.accident_month
             + g.development_month * INTERVAL 1 MONTH AS DATE)) + INTERVAL 1 DAY AS TIMESTAMP))
  WHERE _rn = 1 GROUP BY ALL) r
  ON t.product_line_code = r.product_line_code AND t.accident_month = r.accident_month
 AND t.development_month = r.development_month"""

_DESC_HEADER_ORDER = ", ".join(f"{c} DESC NULLS FIRST" for c in [
    "claim_id", "claim_number", "policy_id", "loss_date", "reported_date", "closed_date",
    "claim_status", "cause_of_loss", "case_reserve", "is_reported_date_corrected",
    "is_reserve_corrected"])

CLAIM_RESERVE_HISTORY_SQL = f"""
SELECT claim_id, claim_status, case_reserve, closed_date, _loaded_at AS valid_from,
       lead(_loaded_at) OVER (PARTITION BY claim_id ORDER BY _pos) AS valid_to,
       lead(_loaded_at) OVER (PARTITION BY claim_id ORDER BY _pos) IS NULL AS is_current
FROM (SELECT *, lag(claim_status) OVER w AS _s, lag(case_reserve) OVER w AS _r,
             lag(closed_date) OVER w AS _c, row_number() OVER w AS _pos
      FROM claim_headers
      WINDOW w AS (PARTITION BY claim_id ORDER BY _loaded_at ASC NULLS FIRST, {_DESC_HEADER_ORDER}))
WHERE _pos = 1 OR claim_status IS DISTINCT FROM _s OR case_reserve IS DISTINCT FROM _r
   OR closed_date IS DISTINCT FROM _c"""


def reserve_development_by_line(history: DataFrame, claims: DataFrame, lines: DataFrame,
                                start: dt.date, end: dt.date) -> DataFrame:
    """Case reserve per product line at every month-end, with its movement.

    The reserve of a claim at month-end M is that of its header version in
    force at the end of day M (from the claim reserve history); open claims
    count the versions whose status is OPEN.  Each version is spread to the
    month-ends it covers (an explode bounded by the number of months), summed
    per line and month-end, and zero-filled over lines x month-ends.
    ``claims`` maps claim ids to product lines (the enriched claims: known
    policies, reported by the reporting date).
    """
    first_me = F.last_day(F.lit(month_starts(start, end)[0]))
    last_me = F.last_day(F.lit(month_starts(start, end)[-1]))
    valid_day = F.to_date("valid_from")
    # Month-ends M with valid_from < M + 1 day <= valid_to, i.e. from the
    # version's first day to the day before it ends.
    lo = F.greatest(F.last_day(valid_day), first_me)
    until = F.date_sub(F.to_date("valid_to"), 1)
    hi = F.when(F.col("valid_to").isNull(), last_me).otherwise(
        F.least(F.when(F.last_day(until) == until, until)
                .otherwise(F.date_sub(F.trunc(until, "month"), 1)), last_me))
    months = F.when(lo <= hi, F.sequence(F.trunc(lo, "month"), F.trunc(hi, "month"),
                                         F.expr("INTERVAL 1 MONTH")))
    per_month = (history.join(claims.select("claim_id", "product_line_code"), "claim_id", "inner")
                 .withColumn("_m", F.explode(months))
                 .groupBy("product_line_code", F.last_day("_m").alias("month_end"))
                 .agg(F.count(F.when(F.col("claim_status") == "OPEN", 1)).alias("open_claims"),
                      F.sum("case_reserve").cast(MONEY).alias("case_reserve")))
    grid = lines.select("product_line_code").withColumn(
        "month_end", F.explode(F.array(*[F.lit(last_day(m)) for m in month_starts(start, end)])))
    w = Window.partitionBy("product_line_code").orderBy("month_end")
    zero = F.lit(0).cast(MONEY)
    filled = (grid.join(per_month, ["product_line_code", "month_end"], "left")
              .select("product_line_code", "month_end",
                      F.coalesce("open_claims", F.lit(0).cast("bigint")).alias("open_claims"),
                      F.coalesce("case_reserve", zero).alias("case_reserve")))
    return filled.withColumn(
        "reserve_movement",
        (F.col("case_reserve") - F.coalesce(F.lag("case_reserve").over(w), zero)).cast(MONEY))


RESERVE_DEVELOPMENT_BY_LINE_SQL = """
SELECT product_line_code, month_end, open_claims, case_reserve,
       CAST(case_reserve - coalesce(lag(case_reserve) OVER (PARTITION BY product_line_code
            ORDER BY month_end), 0) AS DECIMAL(38,2)) AS reserve_movement
FROM (SELECT g.product_line_code, g.month_end,
             count(*) FILTER (WHERE h.claim_status = 'OPEN') AS open_claims,
             CAST(coalesce(sum(h.case_reserve), 0) AS DECIMAL(38,2)) AS case_reserve
      FROM (SELECT l.product_line_code, CAST(last_day(CAST(d AS DATE)) AS DATE) AS month_end
            FROM stg_product_lines l
            CROSS JOIN generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)
                 AS t(d)) g
      LEFT JOIN (SELECT r.*, e.product_line_code FROM claim_reserve_history r
                 JOIN claims_enriched e ON r.claim_id = e.claim_id) h
        ON h.product_line_code = g.product_line_code
       AND h.valid_from < CAST(g.month_end + INTERVAL 1 DAY AS TIMESTAMP)
       AND (h.valid_to IS NULL OR h.valid_to >= CAST(g.month_end + INTERVAL 1 DAY AS TIMESTAMP))
      GROUP BY g.product_line_code, g.month_end)"""
