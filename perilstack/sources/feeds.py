"""The seven raw insurance feeds: declared schemas and readers.

Feeds arrive with repeated keys and text dates; money is integer cents and
``_loaded_at`` is the arrival time.  Every reader selects the declared
columns in declared order, so Spark prunes the scan to them, and fails when a
column is missing or has another type.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from perilstack.sources import storage

# Declared schema of each raw feed, in file order (Spark DDL).
FEED_DDL: dict[str, str] = {
    "product_lines": (
        "product_line_code string, product_line_name string, line_of_business string, "
        "target_loss_ratio decimal(5,3), is_active boolean"),
    "customers": (
        "customer_id string, first_name string, last_name string, email string, "
        "state_code string, date_of_birth string, customer_since string, customer_type string, "
        "_loaded_at timestamp_ntz"),
    "policies": (
        "policy_id string, policy_number string, customer_id string, product_line_code string, "
        "effective_date string, expiration_date string, annual_premium_cents bigint, "
        "coverage_limit_cents bigint, deductible_cents bigint, policy_status string, "
        "sales_channel string, _loaded_at timestamp_ntz"),
    "policy_changes": (
        "change_id string, policy_id string, change_effective_date string, change_type string, "
        "new_annual_premium_cents bigint, new_coverage_limit_cents bigint, "
        "new_deductible_cents bigint, _loaded_at timestamp_ntz"),
    "premiums": (
        "premium_id string, policy_id string, installment_number int, "
        "coverage_start_date string, coverage_end_date string, written_premium_cents bigint, "
        "_loaded_at timestamp_ntz"),
    "claims": (
        "claim_id string, claim_number string, policy_id string, loss_date string, "
        "reported_date string, claim_status string, cause_of_loss string, "
        "case_reserve_cents bigint, closed_date string, _loaded_at timestamp_ntz"),
    "claim_payments": (
        "payment_id string, claim_id string, payment_date string, payment_type string, "
        "amount_cents bigint, _loaded_at timestamp_ntz"),
}

FEED_NAMES: tuple[str, ...] = tuple(FEED_DDL)

# Every feed whose text dates are parsed, with its date columns.
FEED_DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": ("date_of_birth", "customer_since"),
    "policies": ("effective_date", "expiration_date"),
    "policy_changes": ("change_effective_date",),
    "premiums": ("coverage_start_date", "coverage_end_date"),
    "claims": ("loss_date", "reported_date", "closed_date"),
    "claim_payments": ("payment_date",),
}


class SchemaMismatch(ValueError):
    """A feed lacks a declared column or carries it with another type."""


def feed_schema(name: str) -> StructType:
    return StructType.fromDDL(FEED_DDL[name])


def conform(df: DataFrame, name: str, allow_more: bool = True) -> DataFrame:
    """Check ``df`` against the declared schema of feed ``name`` and return
    exactly the declared columns, in declared order.

    Further columns are left out, or are a mismatch unless ``allow_more``.
    """
    declared = feed_schema(name)
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if not allow_more:
        problems += [f"undeclared column {c}" for c in df.columns if c not in declared.names]
    if problems:
        raise SchemaMismatch(f"feed {name}: " + "; ".join(problems))
    return df.select(*[field.name for field in declared.fields])


def feed_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def scan_raw_table(spark: SparkSession, name: str, location: str, allow_more: bool = True
                   ) -> DataFrame:
    """Read a landed feed (Parquet) and conform it to its declared schema."""
    path = feed_path(location, name)
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"feed {name} not found at {path}")
    return conform(spark.read.parquet(path), name, allow_more)


# Quotes are doubled inside quoted fields, so backslashes are ordinary text; fields keep
# their padding and line breaks; NULL is an empty field.
CSV_FORMAT = {
    "header": True, "quote": '"', "escape": '"', "lineSep": "\n", "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def load_csv_feed(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a headed CSV feed (a file or a folder of them) with its declared schema.

    Dates and codes stay text, cents are ``bigint`` and empty fields are NULL.  A
    missing file fails here; a header that differs from the declared columns and a
    value that does not fit its type fail the job that reads them.  Fields may hold
    line breaks, so each file is read by one task: land large feeds as many files.
    """
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"feed {name} not found at {path}")
    return (spark.read.schema(feed_schema(name)).options(**CSV_FORMAT)
            .option("multiLine", True)
            .option("mode", "FAILFAST")
            # The header is compared with all declared columns, whatever a job reads.
            .option("enforceSchema", False).option("columnPruning", False)
            .csv(path))


def column_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows, filled values and distinct values of every column of every feed.

    Values are counted as text per column and value first, so a value that fills
    a column is reduced before the shuffle.
    """
    profiles = []
    for name, df in feeds.items():
        values = F.explode(F.array(*[
            F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for i, c in enumerate(df.columns, 1)]))
        counted = df.select(values.alias("v")).groupBy("v.position", "v.column_name", "v.value").count()
        found = counted.groupBy("position", "column_name").agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("value").isNotNull(), F.col("count"))).alias("filled_count"),
            F.count("value").alias("distinct_count"))
        declared = df.sparkSession.createDataFrame(
            list(enumerate(df.columns, 1)), "position int, column_name string")
        profiles.append(declared.join(found, ["position", "column_name"], "left").select(
            F.lit(name).alias("feed"), "column_name", "position",
            *[F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "filled_count", "distinct_count")]))
    return reduce(DataFrame.unionByName, profiles)


def load_feeds(spark: SparkSession, location: str,
               names: tuple[str, ...] = FEED_NAMES) -> dict[str, DataFrame]:
    """All raw feeds found below ``location``, keyed by feed name."""
    return {name: scan_raw_table(spark, name, location) for name in names}
