"""The warehouse: every model of one build, wired from the raw feeds.

``Warehouse`` holds the raw feeds and the run parameters and exposes each
model as a lazily built ``DataFrame``.  Models are plain compositions of the
operators, so Spark plans each requested model end to end (pruning columns
and pushing filters to the scans); ``Warehouse.materialized`` swaps the
shared models for written tables when many reports read them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from perilstack.config import DEFAULT_PARAMS, RunParams
from perilstack.plans.build import materialize_all
from perilstack.plans import (actuarial, analytics, intermediate, marts, metrics, policy_history, pricing,
                              reconciliation, reserving, restatement, staging)
from perilstack.sources.feeds import FEED_NAMES, load_feeds


class Warehouse:
    """All models of one build.  Each property is a lazy ``DataFrame``."""

    # Models that several downstream models read.  With a ``shared_root`` each
    # is written once as Parquet and read back, so a plan that needs it in many
    # places (loss ratio reads staged policies through seven paths) computes
    # it once, and readers still get column pruning and filter pushdown.
    SHARED_MODELS = ("stg_policies", "stg_claim_payments", "policy_events", "dim_policy",
                     "claims_enriched")

    def __init__(self, spark: SparkSession, feeds: dict[str, DataFrame],
                 params: RunParams = DEFAULT_PARAMS, shared_root: str | None = None):
        self.spark = spark
        self.feeds = feeds
        self.params = params
        self.shared_root = shared_root.rstrip("/") if shared_root else None
        self._overrides: dict[str, DataFrame] = {}

    @classmethod
    def from_path(cls, spark: SparkSession, location: str, params: RunParams = DEFAULT_PARAMS,
                  shared_root: str | None = None) -> "Warehouse":
        """Warehouse over the raw feeds landed below ``location``."""
        return cls(spark, load_feeds(spark, location, FEED_NAMES), params, shared_root)

    def with_params(self, **changes) -> "Warehouse":
        """A warehouse over the same feeds with other parameters."""
        return Warehouse(self.spark, self.feeds, self.params.with_(**changes))

    def _shared(self, name: str, df: DataFrame) -> DataFrame:
        if self.shared_root is None:
            return df
        path = f"{self.shared_root}/{name}"
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    def override(self, name: str, df: DataFrame) -> "Warehouse":
        """Use ``df`` (for example a written table) in place of model ``name``."""
        self.__dict__.pop(name, None)
        self._overrides[name] = df
        self.__dict__[name] = df
        return self

    def materialized(self, root: str) -> "Warehouse":
        """This warehouse with every built table written below ``root`` and
        read back, so that many reports share one computation of each."""
        return materialize_all(self, root)

    # Staging ---------------------------------------------------------------
    @cached_property
    def stg_product_lines(self) -> DataFrame:
        return staging.stg_product_lines(self.feeds["product_lines"])

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.feeds["customers"])

    @cached_property
    def stg_policies(self) -> DataFrame:
        return self._shared("stg_policies", staging.stg_policies(self.feeds["policies"]))

    @cached_property
    def stg_policy_changes(self) -> DataFrame:
        return staging.stg_policy_changes(self.feeds["policy_changes"])

    @cached_property
    def stg_premiums(self) -> DataFrame:
        return staging.stg_premiums(self.feeds["premiums"])

    @cached_property
    def stg_claims(self) -> DataFrame:
        return staging.stg_claims(self.feeds["claims"])

    @cached_property
    def stg_claim_payments(self) -> DataFrame:
        return self._shared("stg_claim_payments",
                            staging.stg_claim_payments(self.feeds["claim_payments"]))

    @cached_property
    def parse_feed_dates(self) -> DataFrame:
        return staging.parse_feed_dates(self.feeds)

    # Intermediate ----------------------------------------------------------
    @cached_property
    def policy_events(self) -> DataFrame:
        return self._shared("policy_events", intermediate.policy_events(
            self.stg_policies, self.stg_policy_changes))

    @cached_property
    def policy_versions(self) -> DataFrame:
        return self.policy_events.select(*intermediate.POLICY_VERSION_COLUMNS)

    @cached_property
    def policy_state_as_of(self) -> DataFrame:
        return intermediate.policy_state_as_of(self.policy_events, self.params.as_of)

    def policy_state_at(self, as_of) -> DataFrame:
        return intermediate.policy_state_as_of(self.policy_events, as_of)

    @cached_property
    def policy_month_end_states(self) -> DataFrame:
        return policy_history.policy_month_end_states(
            self.policy_events, self.params.history_start, self.params.history_end)

    @cached_property
    def policy_history(self) -> DataFrame:
        return policy_history.policy_history(self.policy_events, self.params.history_start,
                                             self.params.history_end, self.feeds["policies"].count())

    @cached_property
    def policy_history_backfill(self) -> DataFrame:
        return self.policy_history.select(*policy_history.HISTORY_COLUMNS)

    @cached_property
    def premium_earned_installments(self) -> DataFrame:
        return self._earned_by_policy()

    def _earned_by_policy(self) -> DataFrame:
        """Earned installments as the join leaves them, the rows of a policy in one task."""
        return intermediate.premium_earned_installments(
            self.stg_premiums, self.stg_policies, self.policy_events, self.params.as_of,
            self.feeds["premiums"].count())

    @cached_property
    def claim_payment_totals(self) -> DataFrame:
        return intermediate.claim_payment_totals(self.stg_claim_payments, self.params.as_of)

    @cached_property
    def claims_enriched(self) -> DataFrame:
        return self._shared("claims_enriched", intermediate.claims_enriched(
            self.stg_claims, self.stg_policies, self.claim_payment_totals, self.params.as_of))

    # Marts -----------------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.spark)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return marts.dim_customer(self.stg_customers, self.stg_policies, self.params.as_of)

    @cached_property
    def dim_policy(self) -> DataFrame:
        return self._shared("dim_policy", marts.dim_policy(self.policy_history, self.stg_product_lines))

    @cached_property
    def fct_premium_earned(self) -> DataFrame:
        # From the join, not from a written copy, whose rows would be shuffled twice more.
        return marts.fct_premium_earned(self._earned_by_policy(), self.stg_policies)

    @cached_property
    def fct_claims(self) -> DataFrame:
        return marts.fct_claims(self.claims_enriched, self.dim_policy)

    @cached_property
    def fct_claim_payments(self) -> DataFrame:
        return marts.fct_claim_payments(self.stg_claim_payments, self.claims_enriched,
                                        self.params.processed_at)

    @cached_property
    def loss_ratio_monthly(self) -> DataFrame:
        return marts.loss_ratio_monthly(self.spark, self.fct_premium_earned,
                                        self.fct_claim_payments, self.fct_claims,
                                        self.stg_product_lines, self.params.report_start,
                                        self.params.as_of)

    @cached_property
    def claims_aging(self) -> DataFrame:
        return marts.claims_aging(self.spark, self.fct_claims, self.stg_product_lines,
                                  self.params.as_of)

    @cached_property
    def in_force_by_line_month(self) -> DataFrame:
        return policy_history.in_force_by_line_month(
            policy_history.month_end_states(self.policy_events, self.params.history_start,
                                            self.params.history_end))

    # Loss development and analytics -----------------------------------------
    @cached_property
    def claim_headers(self) -> DataFrame:
        return staging.claim_headers(self.feeds["claims"])

    @cached_property
    def paid_loss_triangle(self) -> DataFrame:
        p = self.params
        return actuarial.paid_loss_triangle(self.fct_claims, self.fct_claim_payments,
                                            self.stg_product_lines, p.report_start, p.as_of)

    @cached_property
    def incurred_loss_triangle(self) -> DataFrame:
        p = self.params
        return actuarial.incurred_loss_triangle(self.paid_loss_triangle, self.fct_claims,
                                                self.claim_headers, p.report_start, p.as_of)

    @cached_property
    def claim_reserve_history(self) -> DataFrame:
        return actuarial.claim_reserve_history(self.claim_headers)

    @cached_property
    def reserve_development_by_line(self) -> DataFrame:
        p = self.params
        return actuarial.reserve_development_by_line(
            self.claim_reserve_history, self.claims_enriched, self.stg_product_lines,
            p.report_start, p.as_of)

    @cached_property
    def claims_aging_month_end_series(self) -> DataFrame:
        p = self.params
        start = p.as_of.replace(month=1, day=1)
        return analytics.claims_aging_month_end_series(
            self.fct_claims, self.stg_claim_payments, self.stg_product_lines, start, p.as_of)

    @cached_property
    def volume_anomaly_monitor(self) -> DataFrame:
        p = self.params
        installments = (self.stg_premiums
                        .join(self.stg_policies.select("policy_id", "product_line_code"),
                              "policy_id", "inner")
                        .withColumn("_day", F.col("coverage_start_date")))
        return analytics.volume_anomaly_monitor(installments, self.fct_claim_payments,
                                                self.stg_product_lines, p.report_start, p.as_of)

    # Reserving and pricing ---------------------------------------------------
    @cached_property
    def reserving_extract(self) -> DataFrame:
        claims = marts.fct_claims(self.claims_enriched, self.dim_policy, more=("sales_channel",))
        return reserving.reserving_extract(claims, self.fct_claim_payments, self.params.as_of)

    @cached_property
    def calendar_month_incurred(self) -> DataFrame:
        return reserving.calendar_month_incurred(
            self.fct_premium_earned, self.fct_claim_payments, self.claim_reserve_history,
            self.claims_enriched, self.stg_product_lines, self.params.report_start, self.params.as_of)

    @cached_property
    def reserve_adequacy_by_line(self) -> DataFrame:
        return reserving.reserve_adequacy_by_line(self.claims_enriched, self.claim_headers)

    @cached_property
    def loss_ratio_restatement(self) -> DataFrame:
        p = self.params
        return restatement.loss_ratio_restatement(
            self.feeds, self.loss_ratio_monthly, self.stg_product_lines, p.report_start,
            p.as_of.replace(month=1, day=1), p.as_of)

    @cached_property
    def claim_frequency_severity(self) -> DataFrame:
        exposure = pricing.exposure_by_month(self.stg_policies, self.policy_events, self.stg_product_lines,
                                             self.params.report_start, self.params.as_of)
        return pricing.claim_frequency_severity(exposure, self.fct_claims)

    @cached_property
    def claim_frequency_relativities(self) -> DataFrame:
        return pricing.claim_frequency_relativities(pricing.exposure_cells(
            self.stg_policies, self.policy_events, self.dim_customer, self.claims_enriched, self.params.as_of))

    @cached_property
    def premium_leakage(self) -> DataFrame:
        return pricing.premium_leakage(self.stg_premiums, self.premium_earned_installments,
                                       self.policy_events, self.params.as_of)

    @cached_property
    def loss_ratio_metrics(self) -> DataFrame:
        return metrics.loss_ratio_metrics(
            self.fct_premium_earned, self.fct_claim_payments, self.fct_claims, self.stg_policies,
            self.stg_customers, self.stg_product_lines, self.params.report_start, self.params.as_of)

    def source_to_mart_reconciliation(self, root: str) -> DataFrame:
        """Rows and amounts per feed and outcome; unreported rows are written below ``root``."""
        outcomes = reconciliation.source_outcomes(
            self.feeds, self.stg_policies, self.claims_enriched, self.stg_product_lines,
            self.params.report_start, self.params.as_of)
        return reconciliation.reconcile_sources(outcomes, root)
