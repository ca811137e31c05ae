"""Latest-arrival deduplication.

A feed re-sends records, so each key keeps the row that arrived last.  Ties
(the same arrival time) are broken on the remaining columns so the result is
deterministic.

The keep-one-row rule is written as an aggregate, the ``min`` of a struct,
instead of ``row_number()`` over a window: an aggregate is combined on the
map side before the shuffle, so a key that holds a large share of all rows
(a flood of re-sends) is reduced in every task instead of being sorted in a
single one.  The struct that orders the rows also carries their values, so
each value is sorted and shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import (
    BooleanType, DataType, DateType, DecimalType, NumericType, TimestampNTZType,
    TimestampType,
)

from perilstack.functions.dates import ntz_micros
from perilstack.operators.joins import spread_by_key

_FAR_DATE = "9999-12-31"


def _descending(col: Column, dtype: DataType) -> Column:
    """A value that sorts ascending in the opposite order of ``col``."""
    if isinstance(dtype, TimestampNTZType):
        return -ntz_micros(col)
    if isinstance(dtype, TimestampType):
        return -F.unix_micros(col)
    if isinstance(dtype, DateType):
        return F.datediff(F.lit(_FAR_DATE).cast("date"), col)
    if isinstance(dtype, BooleanType):
        return ~col
    if isinstance(dtype, (NumericType, DecimalType)):
        return -col
    raise TypeError(f"descending order is not supported for {dtype.simpleString()}")


def _order_fields(df: DataFrame, order: Sequence[tuple[str, str]]) -> list[Column]:
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = []
    for i, (name, direction) in enumerate(order):
        col = F.col(name)
        value = _descending(col, types[name]) if direction == "desc" else col
        fields += [col.isNull().alias(f"n{i}"), value.alias(f"v{i}")]
    return fields


def order_struct(df: DataFrame, order: Sequence[tuple[str, str]]) -> Column:
    """A struct whose ascending order is ``order`` with NULLs last everywhere.

    ``order`` lists ``(column, "asc" | "desc")``.  Each column contributes a
    NULL flag followed by its value (negated for descending), so struct
    comparison gives NULLS LAST in both directions.
    """
    return F.struct(*_order_fields(df, order))


def first_by_order(df: DataFrame, keys: Sequence[str],
                   order: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per key: the smallest under ``order`` (NULLs last), ties going to the
    smallest remaining columns.
    """
    order = [(name, direction) for name, direction in order if name not in keys]
    held = {name: f"v{i}" for i, (name, direction) in enumerate(order) if direction == "asc"}
    rest = {name: f"r{i}" for i, name in enumerate(df.columns) if name not in held and name not in keys}
    row = F.struct(*_order_fields(df, order), *[F.col(name).alias(field) for name, field in rest.items()])
    fields = held | rest
    return (df.groupBy(*keys).agg(F.min(row).alias("_kept"))
            .select(*[F.col(f"_kept.{fields[c]}").alias(c) if c in fields else F.col(c) for c in df.columns]))


def dedupe_latest(df: DataFrame, keys: Sequence[str] | str,
                  latest: str = "_loaded_at") -> DataFrame:
    """Keep the latest row of each key.

    Order: ``latest`` descending, then every column in output order ascending,
    NULLs last throughout.  Rows with a NULL ``latest`` lose to any other row;
    a NULL key is a group of its own.  Exact duplicates collapse to one row.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [(latest, "desc")] + [(c, "asc") for c in df.columns if c != latest]
    return first_by_order(df, keys, order)


def spread_arrivals(df: DataFrame, key: str, rows_per_task: int = 250_000) -> DataFrame:
    """Deal a large feed to tasks by ``key``, so that ``dedupe_latest`` sorts it there.

    Otherwise each task sorts all that it reads before the shuffle, which grows with the
    files.  Where one key has a flood of re-sends, that is still the better way: the
    flood is reduced in every task.
    """
    top = F.expr(f"approx_top_k({key}, 1)")
    seen = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(key).isNull()).alias("unkeyed"),
                  F.coalesce(F.get(top, F.lit(0))["count"], F.lit(0)).alias("most")).first()
    if max(seen["most"], seen["unkeyed"]) > rows_per_task // 4:
        return df
    return spread_by_key(df, key, seen["rows"], rows_per_task)
