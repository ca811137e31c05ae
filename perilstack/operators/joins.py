"""Joins the warehouse needs beyond plain equi-joins.

* ``point_in_time_join``: attach to each row the version of its key that was
  in force at the row's event date (half-open validity).  It is an
  equi-join on the key with a residual range condition, so Spark hashes or
  sorts on the key and adaptive execution can split a hot key on the
  streamed side; rows without a version are kept.
* ``assign_band``: the band (theta) join against a short list of inclusive
  ranges, written as a ``CASE`` expression so it needs no join at all.
* ``spread_by_key``: deal a large table to tasks by its number of rows, before a
  join on the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def point_in_time_join(facts: DataFrame, versions: DataFrame, key: str, event_date: str,
                       valid_from: str, valid_to: str) -> DataFrame:
    """Left join each fact to the version with ``valid_from <= event < valid_to``.

    ``versions`` must not share column names with ``facts`` except ``key``.
    """
    f, v = facts.alias("_f"), versions.alias("_v")
    cond = ((F.col(f"_f.{key}") == F.col(f"_v.{key}"))
            & (F.col(f"_v.{valid_from}") <= F.col(f"_f.{event_date}"))
            & (F.col(f"_f.{event_date}") < F.col(f"_v.{valid_to}")))
    other = [c for c in versions.columns if c != key]
    return f.join(v, cond, "left").select("_f.*", *[F.col(f"_v.{c}") for c in other])


def assign_band(value: Column, bands: Sequence[tuple[int, int, int]]) -> Column:
    """Order of the first band ``(order, low, high)`` with ``low <= value <= high``;
    NULL when none holds."""
    expr = None
    for order, low, high in bands:
        cond = (value >= low) & (value <= high)
        expr = F.when(cond, F.lit(order)) if expr is None else expr.when(cond, F.lit(order))
    return expr


def spread_by_key(df: DataFrame, key: str, rows: int, rows_per_task: int = 250_000) -> DataFrame:
    """Deal ``df``, of about ``rows`` rows, by ``key`` to tasks of about ``rows_per_task`` rows.

    Adaptive execution sizes tasks by compressed bytes; rows that compress well then need
    far more memory than others.  Smaller tables are left to it.
    """
    if rows <= rows_per_task:
        return df
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-rows // rows_per_task)), key)
