"""Type 2 change history (slowly changing dimension, type 2).

A history holds one row per key and version with half-open validity
``[valid_from, valid_to)``; the open version has a NULL ``valid_to``.  Three
ways to build one:

* ``scd2_snapshot`` applies one snapshot of current states (a MERGE written
  as joins and a union, because plain Parquet has no MERGE);
* ``scd2_from_samples`` builds in one job the history that repeated
  snapshots over a series of sample times would have recorded;
* ``collapse_changes`` keeps only the rows whose tracked state differs from
  the previous row of the key.

Checked columns compare NULL as equal to NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from perilstack.functions import md5_key
from perilstack.functions.dates import timestamp_text


def _any_changed(left: str, right: str, cols: Sequence[str]) -> Column:
    """True when any checked column differs between two prefixes (NULL-safe)."""
    return reduce(lambda a, b: a | b,
                  [~F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}")) for c in cols])


def scd_id(key: str, valid_from: str) -> Column:
    """Version id: md5 of key and ``valid_from`` as ``YYYY-MM-DD HH:MM:SS``."""
    return md5_key(F.col(key), timestamp_text(valid_from))


def collapse_changes(rows: DataFrame, key: str, order: Sequence[Column],
                     check_cols: Sequence[str]) -> DataFrame:
    """Keep the first row of each key and every row whose checked columns
    differ from the previous row's (in ``order``)."""
    w = Window.partitionBy(key).orderBy(*order)
    prev = [F.lag(F.col(c)).over(w).alias(f"_prev_{c}") for c in check_cols]
    with_prev = rows.select("*", F.row_number().over(w).alias("_pos"), *prev)
    changed = _any_changed("", "_prev_", check_cols)
    return (with_prev.where((F.col("_pos") == 1) | changed)
            .drop("_pos", *[f"_prev_{c}" for c in check_cols]))


def scd2_from_samples(samples: DataFrame, key: str, sample_col: str,
                      check_cols: Sequence[str], updated_at: str) -> DataFrame:
    """History recorded by snapshots taken at each ``sample_col`` value.

    ``samples`` holds the state of each key at each sample time.  A version
    opens at the first sample of a key and at every sample whose checked
    columns differ from the previous sample's; it starts at ``updated_at`` and
    ends where the next version starts.  Unchecked columns keep the values of
    the sample that opened the version, ``sample_col`` among them.
    """
    kept = collapse_changes(samples, key, [F.col(sample_col).asc()], check_cols)
    w = Window.partitionBy(key).orderBy(F.col(sample_col).asc())
    return (kept.withColumn("valid_from", F.col(updated_at))
            .withColumn("valid_to", F.lead("valid_from").over(w))
            .withColumn("scd_id", scd_id(key, "valid_from")))


def scd2_snapshot(history: DataFrame | None, state: DataFrame, key: str,
                  check_cols: Sequence[str], updated_at: str) -> DataFrame:
    """Apply one snapshot of ``state`` to ``history``.

    New keys open a version at their ``updated_at``.  A key whose open
    version differs in a checked column is closed at the new state's
    ``updated_at`` and reopened with the new state.  Unchanged keys and keys
    absent from the snapshot stay open; closed versions never change.
    Returns every row of the new history, columns of ``state`` followed by
    ``scd_id``, ``valid_from`` and ``valid_to``.
    """
    opened = (state.withColumn("scd_id", scd_id(key, updated_at))
              .withColumn("valid_from", F.col(updated_at))
              .withColumn("valid_to", F.lit(None).cast("timestamp_ntz")))
    out_cols = opened.columns
    if history is None:
        return opened
    history = history.select(*out_cols)
    closed = history.where(F.col("valid_to").isNotNull())
    open_rows = history.where(F.col("valid_to").isNull())
    known = open_rows.select(F.col(key).alias("_key"), *[F.col(c).alias(f"_h_{c}") for c in check_cols])
    added = (opened.join(known, F.col(key) == F.col("_key"), "left")
             .where(F.col("_key").isNull() | _any_changed("", "_h_", check_cols))
             .select(*out_cols))
    # A version ends where the key's new one starts.
    reclosed = (open_rows.drop("valid_to").join(added.select(key, F.col("valid_from").alias("valid_to")), key, "left")
                .select(*out_cols))
    return closed.unionByName(reclosed).unionByName(added)
