"""Landing the raw feeds and the full warehouse build."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from perilstack.plans import checks
from perilstack.sources import storage
from perilstack.sources.feeds import FEED_NAMES, feed_schema, scan_raw_table
from perilstack.sources.sinks import publish_table, publish_view

# Folder of the records that name the published tables of a build.
PUBLISHED = "_PUBLISHED"

# Every table of a build, in an order where each table comes after the tables
# it reads, with the tables it reads directly.
BUILD_GRAPH: dict[str, list[str]] = {
    "stg_product_lines": [], "stg_customers": [], "stg_policies": [],
    "stg_policy_changes": [], "stg_premiums": [], "stg_claims": [], "stg_claim_payments": [],
    "policy_versions": ["stg_policies", "stg_policy_changes"],
    "policy_state_as_of": ["policy_versions"],
    "policy_history_backfill": ["policy_state_as_of"],
    "premium_earned_installments": ["stg_premiums", "stg_policies", "policy_versions"],
    "claim_payment_totals": ["stg_claim_payments"],
    "claims_enriched": ["stg_claims", "stg_policies", "claim_payment_totals"],
    "dim_date": [],
    "dim_customer": ["stg_customers", "stg_policies"],
    "dim_policy": ["policy_history_backfill", "stg_product_lines"],
    "fct_premium_earned": ["premium_earned_installments", "stg_policies"],
    "fct_claims": ["claims_enriched", "dim_policy"],
    "fct_claim_payments": ["stg_claim_payments", "claims_enriched"],
    "loss_ratio_monthly": ["fct_premium_earned", "fct_claim_payments", "fct_claims",
                           "stg_product_lines", "dim_date"],
    "claims_aging": ["fct_claims", "stg_product_lines"],
}

# Table checked by each singular check.
SINGULAR_CHECK_TABLES = {
    "earned_le_written": "fct_premium_earned", "loss_ratio_bounds": "loss_ratio_monthly",
    "orphaned_claims": "fct_claims", "scd2_gap_or_overlap": "dim_policy",
    "scd2_current_version_count": "dim_policy", "premium_reconciles": "fct_premium_earned",
}


def checked_table(check_name: str) -> str:
    """The table a check runs on, from its name."""
    if check_name in SINGULAR_CHECK_TABLES:
        return SINGULAR_CHECK_TABLES[check_name]
    parts = check_name.split("__")
    return parts[1]


def upstream(table: str, graph: dict[str, list[str]] = BUILD_GRAPH) -> set[str]:
    """Every table ``table`` reads, directly or through others."""
    seen: set[str] = set()
    todo = list(graph[table])
    while todo:
        t = todo.pop()
        if t not in seen:
            seen.add(t)
            todo.extend(graph.get(t, []))
    return seen


def build_levels(names: Sequence[str], graph: dict[str, list[str]] = BUILD_GRAPH
                 ) -> list[list[str]]:
    """``names`` grouped so that every table comes after the tables it reads."""
    levels: list[list[str]] = []
    placed: set[str] = set()
    todo = list(names)
    while todo:
        ready = [n for n in todo if all(d in placed or d not in todo for d in graph[n])]
        levels.append(ready)
        placed.update(ready)
        todo = [n for n in todo if n not in placed]
    return levels


def materialize_all(w, root: str, names: Sequence[str] = tuple(BUILD_GRAPH), threads: int = 8):
    """Write each table below ``root``, each computed from the tables already
    written (a full rebuild replaces earlier outputs).  Tables of one level of
    the build graph are independent and are submitted as concurrent Spark
    jobs.  Shared models, which are written when first read, go to ``root`` at
    once.  Returns the warehouse, its tables now reading the written copies."""
    spark = w.spark
    written = set()
    if w.shared_root is not None:
        w.shared_root = root.rstrip("/")
        written = {name for name in w.SHARED_MODELS if name not in vars(w)}

    def write(name: str) -> tuple[str, str]:
        path = f"{root.rstrip('/')}/{name}"
        table = getattr(w, name)
        if name not in written:
            table.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=threads) as pool:
        for level in build_levels(names):
            for name, path in pool.map(write, level):
                w.override(name, spark.read.parquet(path))
    return w


def build_warehouse(w, root: str) -> DataFrame:
    """Write every table, run all checks, then publish what may be used.

    The tables are written to a folder of their own, where no reader looks.  A table
    is 'skipped' (NULL row count) when an error-severity check failed on a table it
    reads, directly or through others; otherwise it is 'built' with its row count.
    Warnings never skip.  One record then publishes all built tables and the quality
    report at once, see ``published_tables``; skipped ones stay as published before.
    """
    spark = w.spark
    root = root.rstrip("/")
    folder = f"{root}/build-{uuid.uuid4().hex[:12]}"
    materialize_all(w, folder)
    checks.quality_report(spark, checks.all_violations(w)).write.parquet(f"{folder}/quality_report")
    failed = {checked_table(r["check_name"]) for r in spark.read.parquet(f"{folder}/quality_report")
              .where(F.col("status") == "fail").select("check_name").collect()}
    counts = table_row_counts(w, list(BUILD_GRAPH))
    built = [name for name in BUILD_GRAPH if not upstream(name) & failed]
    storage.commit(spark, f"{root}/{PUBLISHED}", json.dumps(
        published_tables(spark, root) | {name: f"{folder}/{name}" for name in [*built, "quality_report"]}))
    return spark.createDataFrame(
        [(name, "built", counts[name]) if name in built else (name, "skipped", None) for name in BUILD_GRAPH],
        "mart string, status string, row_count bigint")


def published_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Path of every table that builds below ``root`` have published."""
    return json.loads(storage.last_commit(spark, f"{root.rstrip('/')}/{PUBLISHED}") or "{}")


# Models published as views, in an order where each comes after those it reads.
VIEW_MODELS = (
    "stg_product_lines", "stg_customers", "stg_policies", "stg_policy_changes", "stg_premiums", "stg_claims",
    "stg_claim_payments", "policy_state_as_of", "premium_earned_installments", "claim_payment_totals",
    "claims_enriched")


def publish_models(w, root: str) -> dict[str, str]:
    """Publish staged and intermediate models under their names; returns each one's kind.

    Policy versions are costly and read often, so they are a table, and with them the
    events that the views on policies read; all others are views that show later
    arrivals at once.
    """
    w.override("policy_events", publish_table(w.policy_events, "policy_events", root))
    publish_table(w.policy_versions, "policy_versions", root)
    for name in VIEW_MODELS:
        publish_view(getattr(w, name), name)
    return {"policy_versions": "table"} | dict.fromkeys(VIEW_MODELS, "view")


def table_row_counts(w, names: list[str]) -> dict[str, int]:
    """Row counts of several tables in one job."""
    counts = [getattr(w, n).agg(F.count(F.lit(1)).alias("n")).select(F.lit(n).alias("t"), "n")
              for n in names]
    return {r["t"]: r["n"] for r in reduce(DataFrame.unionByName, counts).collect()}


def land_feeds(spark: SparkSession, location: str, root: str) -> DataFrame:
    """Land each raw feed unchanged as a Parquet table below ``root``.

    Each feed is read with its declared schema (a missing feed, an undeclared
    column or one of another name or type fails the job), written, and counted from the
    landed copy.
    """
    rows = []
    for feed in FEED_NAMES:
        df = scan_raw_table(spark, feed, location, allow_more=False)
        path = f"{root.rstrip('/')}/{feed}"
        df.write.mode("overwrite").parquet(path)
        landed = spark.read.parquet(path)
        rows.append((feed, landed.count(), len(feed_schema(feed).fields)))
    return spark.createDataFrame(rows, "feed string, row_count bigint, column_count int")


def compare_by_key(left: DataFrame, right: DataFrame, key: str,
                   ignore: Sequence[str] = ()) -> DataFrame:
    """Keys only in ``right`` ('missing_in_incremental'), only in ``left``
    ('extra_in_incremental') or in both with a differing column
    ('different'; NULL equals NULL).  ``left`` is the incremental table."""
    cols = [c for c in right.columns if c != key and c not in ignore]
    l_side = left.select(key, *[F.col(c).alias(f"_l_{c}") for c in cols],
                         F.lit(True).alias("_in_l"))
    r_side = right.select(key, *[F.col(c).alias(f"_r_{c}") for c in cols],
                          F.lit(True).alias("_in_r"))
    joined = l_side.join(r_side, key, "full_outer")
    differs = reduce(lambda a, b: a | b,
                     [~F.col(f"_l_{c}").eqNullSafe(F.col(f"_r_{c}")) for c in cols])
    issue = (F.when(F.col("_in_l").isNull(), F.lit("missing_in_incremental"))
             .when(F.col("_in_r").isNull(), F.lit("extra_in_incremental"))
             .when(differs, F.lit("different")))
    return joined.select(key, issue.alias("issue")).where(F.col("issue").isNotNull())
