"""Ordered running scans per key that stay balanced when one key is huge.

A running window (``last(ignorenulls)``, running ``max``/``min``, ``lead``,
``lag``) partitioned by key sorts every row of a key in one task.
``ordered_scan`` computes the same values in chunks of the order, such as days:

1. the window runs inside each (key, chunk) segment, so a hot key is spread
   over as many tasks as it has chunks;
2. each segment is summarised (last non-NULL value, max, min, first and last row);
3. a window over the summaries (one row per key and chunk) gives each segment
   the values carried in from earlier chunks and the first row of the next one,
   which are joined back.

There is one path for keys of every size, and the results equal the plain
per-key window for any data, a NULL key included.  Rows are dealt by key and chunk
once: the join finds them where the windows left them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def ordered_scan(df: DataFrame, key: str, order: Sequence[Column], chunk: Column,
                 fill: Sequence[str] = (), running_max: Sequence[str] = (),
                 running_min: Sequence[str] = (), lead: Sequence[str] = (),
                 lag: Sequence[str] = ()) -> DataFrame:
    """Add running columns per ``key`` in ``order`` (sort orders, as for
    ``orderBy``).

    For each name ``c``: ``fill`` replaces ``c`` by its latest non-NULL value
    at or before the row; ``running_max`` / ``running_min`` replace ``c`` by
    the max / min at or before the row; ``lead`` adds ``next_<c>``, the next
    row's value (NULL on a key's last row); ``lag`` adds ``prev_<c>``, the
    previous row's value.  Every output gets ``is_first``, true on a key's
    first row.  ``order`` must make the rows of a key distinct (or identical
    where they tie).  ``chunk`` is never NULL and never falls along ``order``.
    ``key`` is text.
    """
    # A NULL key as two plain columns, which windows and join can share.
    at = ["_text", "_unkeyed"]
    seg = Window.partitionBy(*at, "_chunk").orderBy(*order)
    running = seg.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    across = Window.partitionBy(*at).orderBy("_chunk")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    pos = F.col("_pos")

    # Per output column: its value within the segment, what the segment passes
    # on, what reaches the segment from others, and how the two combine.
    local, passed, carried, combined = {}, [], [], {}

    def running_value(c: str, inside: Column, summary: Column, carry, combine) -> None:
        local[f"_l_{c}"] = inside
        passed.append(summary.alias(f"_s_{c}"))
        carried.append(carry(f"_s_{c}").over(before).alias(f"_c_{c}"))
        combined[c] = combine(f"_l_{c}", f"_c_{c}")

    for c in fill:
        running_value(c, F.last(c, ignorenulls=True).over(running),
                      F.max_by(c, F.when(F.col(c).isNotNull(), pos)),
                      lambda s: F.last(s, ignorenulls=True), F.coalesce)
    for c in running_max:
        running_value(c, F.max(c).over(running), F.max(c), F.max, F.greatest)
    for c in running_min:
        running_value(c, F.min(c).over(running), F.min(c), F.min, F.least)
    for c in lead:
        local[f"_l_next_{c}"] = F.lead(c).over(seg)
        passed.append(F.min_by(c, pos).alias(f"_first_{c}"))
        carried.append(F.lead(f"_first_{c}").over(across).alias(f"_c_next_{c}"))
        combined[f"next_{c}"] = (F.when(F.col("_is_last"), F.col(f"_c_next_{c}"))
                                 .otherwise(F.col(f"_l_next_{c}")))
    for c in lag:
        local[f"_l_prev_{c}"] = F.lag(c).over(seg)
        passed.append(F.max_by(c, pos).alias(f"_last_{c}"))
        carried.append(F.lag(f"_last_{c}").over(across).alias(f"_c_prev_{c}"))
        combined[f"prev_{c}"] = (F.when(pos == 1, F.col(f"_c_prev_{c}"))
                                 .otherwise(F.col(f"_l_prev_{c}")))

    rows = df.withColumns({"_text": F.coalesce(F.col(key), F.lit("")), "_unkeyed": F.col(key).isNull(),
                           "_chunk": chunk}).select(
        "*", F.row_number().over(seg).alias("_pos"),
        F.lead(F.lit(1)).over(seg).isNull().alias("_is_last"),
        *[value.alias(name) for name, value in local.items()])
    summaries = rows.groupBy(*at, "_chunk").agg(F.count(F.lit(1)).alias("_n"), *passed)
    carry = summaries.select(*at, "_chunk", F.lag("_chunk").over(across).isNull().alias("_starts"), *carried)
    joined = rows.join(carry, [*at, "_chunk"]).withColumn(key, F.when(~F.col("_unkeyed"), F.col("_text")))
    added = [c for c in combined if c not in df.columns]
    return joined.select(
        *[combined[c].alias(c) if c in combined else F.col(c) for c in df.columns],
        *[combined[c].alias(c) for c in added],
        ((pos == 1) & F.col("_starts")).alias("is_first"))
