"""Staged feeds: one cleaned row per entity from each raw feed.

Every staged feed trims text, folds case of codes, parses text dates and
converts cents to dollars, then keeps the latest arrival of each key
(ties broken on the output columns).  Only row-local rules run before the
dedupe, so no filter can remove the row that should have won.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from perilstack.functions import (
    blank_to_null, cents_to_dollars, clean_code, clean_text, floor_and_flag, parse_text_date,
)
from perilstack.operators.dedupe import dedupe_latest, spread_arrivals
from perilstack.sources.feeds import FEED_DATE_COLUMNS
from perilstack.sqltext import parse_date_sql


def _latest(cleaned: DataFrame, key: str) -> DataFrame:
    """Latest arrival of each key; large feeds are dealt to tasks by key before they are sorted."""
    return dedupe_latest(spread_arrivals(cleaned, key), key)


def stg_product_lines(raw: DataFrame) -> DataFrame:
    """Product line lookup data: trimmed, typed, not deduplicated."""
    return raw.select(
        clean_code("product_line_code").alias("product_line_code"),
        clean_text("product_line_name").alias("product_line_name"),
        clean_text("line_of_business").alias("line_of_business"),
        F.col("target_loss_ratio").cast("decimal(5,3)").alias("target_loss_ratio"),
        F.col("is_active").cast("boolean").alias("is_active"),
    )


def stg_customers(raw: DataFrame) -> DataFrame:
    """Latest arrival of each customer; a padded id is the same customer."""
    cleaned = raw.select(
        clean_text("customer_id").alias("customer_id"),
        blank_to_null("first_name").alias("first_name"),
        clean_text("last_name").alias("last_name"),
        F.lower(clean_text("email")).alias("email"),
        clean_code("state_code").alias("state_code"),
        parse_text_date("date_of_birth").alias("date_of_birth"),
        parse_text_date("customer_since").alias("customer_since_date"),
        clean_code("customer_type").alias("customer_type"),
        F.col("_loaded_at"),
    )
    return _latest(cleaned, "customer_id")


def clean_policies(raw: DataFrame) -> DataFrame:
    """Bound policies cleaned, not deduplicated."""
    return raw.select(
        clean_text("policy_id").alias("policy_id"),
        clean_text("policy_number").alias("policy_number"),
        clean_text("customer_id").alias("customer_id"),
        clean_code("product_line_code").alias("product_line_code"),
        parse_text_date("effective_date").alias("effective_date"),
        parse_text_date("expiration_date").alias("expiration_date"),
        cents_to_dollars("annual_premium_cents").alias("bound_annual_premium"),
        cents_to_dollars("coverage_limit_cents").alias("bound_coverage_limit"),
        cents_to_dollars("deductible_cents").alias("bound_deductible"),
        clean_code("policy_status").alias("bound_status"),
        clean_code("sales_channel").alias("sales_channel"),
        F.col("_loaded_at"),
    )


def stg_policies(raw: DataFrame) -> DataFrame:
    """Latest arrival of each bound policy, amounts in dollars."""
    return _latest(clean_policies(raw), "policy_id")


def clean_policy_changes(raw: DataFrame) -> DataFrame:
    """Policy changes cleaned, not deduplicated."""
    return raw.select(
        clean_text("change_id").alias("change_id"),
        clean_text("policy_id").alias("policy_id"),
        parse_text_date("change_effective_date").alias("change_effective_date"),
        clean_code("change_type").alias("change_type"),
        cents_to_dollars("new_annual_premium_cents").alias("new_annual_premium"),
        cents_to_dollars("new_coverage_limit_cents").alias("new_coverage_limit"),
        cents_to_dollars("new_deductible_cents").alias("new_deductible"),
        F.col("_loaded_at"),
    )


def stg_policy_changes(raw: DataFrame) -> DataFrame:
    """Endorsements and cancellations; a NULL amount means 'unchanged'."""
    return _latest(clean_policy_changes(raw), "change_id")


def clean_premiums(raw: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Premium installments cleaned, not deduplicated; ``more`` names raw columns to keep."""
    return raw.select(
        clean_text("premium_id").alias("premium_id"),
        clean_text("policy_id").alias("policy_id"),
        F.col("installment_number").cast("int").alias("installment_number"),
        parse_text_date("coverage_start_date").alias("coverage_start_date"),
        parse_text_date("coverage_end_date").alias("coverage_end_date"),
        cents_to_dollars("written_premium_cents").alias("written_premium"),
        F.col("_loaded_at"),
        *more,
    )


def stg_premiums(raw: DataFrame) -> DataFrame:
    """Latest arrival of each installment; zero-length and negative ones stay."""
    return _latest(clean_premiums(raw), "premium_id")


def claim_headers(raw: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Every claim header cleaned and repaired, not deduplicated.

    A report date before the loss date is moved to the loss date and a
    negative reserve to zero; both repairs are flagged (NULL in, NULL flag).
    ``more`` names raw columns to keep.
    """
    loss_date = parse_text_date("loss_date")
    reported_raw = parse_text_date("reported_date")
    reported, reported_fixed = floor_and_flag(reported_raw, loss_date)
    cents = F.col("case_reserve_cents")
    return raw.select(
        clean_text("claim_id").alias("claim_id"),
        clean_text("claim_number").alias("claim_number"),
        clean_text("policy_id").alias("policy_id"),
        loss_date.alias("loss_date"),
        reported.alias("reported_date"),
        parse_text_date("closed_date").alias("closed_date"),
        clean_code("claim_status").alias("claim_status"),
        clean_code("cause_of_loss").alias("cause_of_loss"),
        cents_to_dollars(F.when(cents < 0, F.lit(0)).otherwise(cents)).alias("case_reserve"),
        reported_fixed.alias("is_reported_date_corrected"),
        (cents < 0).alias("is_reserve_corrected"),
        F.col("_loaded_at"),
        *more,
    )


def stg_claims(raw: DataFrame) -> DataFrame:
    """Latest header of each claim, repaired and flagged; orphans are kept."""
    return _latest(claim_headers(raw), "claim_id")


def clean_claim_payments(raw: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Payment rows cleaned, not deduplicated (signed dollar amounts); ``more`` names raw columns to keep."""
    return raw.select(
        clean_text("payment_id").alias("payment_id"),
        clean_text("claim_id").alias("claim_id"),
        parse_text_date("payment_date").alias("payment_date"),
        clean_code("payment_type").alias("payment_type"),
        cents_to_dollars("amount_cents").alias("payment_amount"),
        F.col("_loaded_at"),
        *more,
    )


def stg_claim_payments(raw: DataFrame) -> DataFrame:
    """Latest arrival of each payment; a corrected re-send replaces the original."""
    return _latest(clean_claim_payments(raw), "payment_id")


def parse_feed_dates(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every distinct raw date text of every feed with its parsed date."""
    texts = [
        feeds[feed].select(F.col(col).alias("raw_text"))
        for feed, cols in FEED_DATE_COLUMNS.items() if feed in feeds
        for col in cols
    ]
    distinct = reduce(DataFrame.unionAll, texts).where(F.col("raw_text").isNotNull()).distinct()
    return distinct.select("raw_text", parse_text_date("raw_text").alias("parsed"))


# DuckDB statement of the date parsing, used to test it.
_d = parse_date_sql

PARSE_FEED_DATES_SQL = "SELECT raw_text, " + _d("raw_text") + " AS parsed FROM (" + \
    " UNION ".join(f"SELECT {c} AS raw_text FROM {feed} WHERE {c} IS NOT NULL"
                   for feed, cols in FEED_DATE_COLUMNS.items() for c in cols) + ")"
