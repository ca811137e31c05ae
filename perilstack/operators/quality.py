"""Data checks.

Every check returns its violations as rows of ``(check_name, failing_value,
n_rows)``, so an empty result is a pass and all checks union into one table.
Row checks group their violations by value, which Spark aggregates on the
map side before any shuffle.  Values print as text: dates as
``YYYY-MM-DD``, decimals at their scale.

NULL semantics follow the usual warehouse conventions: a NULL value passes
value checks; a rule that evaluates to NULL passes; ``check_unique`` ignores
NULLs while ``check_unique_combination`` groups NULLs together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from perilstack.functions.dates import ntz_literal, ntz_micros
from perilstack.functions.keys import KEY_SEPARATOR, NULL_TOKEN

CHECK_COLUMNS = ["check_name", "failing_value", "n_rows"]


def _as_text(c: Column) -> Column:
    return c.cast("string")


def _grouped(df: DataFrame, name: str, value: Column) -> DataFrame:
    return (df.groupBy(_as_text(value).alias("failing_value"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(name).alias("check_name"), "failing_value", "n_rows"))


def empty_checks(spark) -> DataFrame:
    return spark.createDataFrame([], "check_name string, failing_value string, n_rows bigint")


def union_checks(checks: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [c.select(*CHECK_COLUMNS) for c in checks])


def check_unique(df: DataFrame, col: str, name: str) -> DataFrame:
    """Non-NULL values of ``col`` that occur more than once, with counts."""
    return (_grouped(df.where(F.col(col).isNotNull()), name, F.col(col))
            .where(F.col("n_rows") > 1))


def check_not_null(df: DataFrame, cols: Sequence[str], table: str) -> DataFrame:
    """NULL counts of ``cols`` (one aggregate over the table for all columns);
    one row per column with at least one NULL."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(f"not_null__{table}__{c}").alias("check_name"),
                 F.col(c).cast("bigint").alias("n_rows")) for c in cols])).alias("r"))
    return (stacked.select("r.check_name", F.lit(None).cast("string").alias("failing_value"),
                           "r.n_rows")
            .where(F.col("n_rows") > 0))


def not_accepted(col: str, values: Sequence) -> Column:
    """Whether a value is outside ``values`` (exact match); NULL is not."""
    return F.col(col).isNotNull() & ~F.col(col).isin(list(values))


def check_accepted_values(df: DataFrame, col: str, values: Sequence, name: str) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact match), with counts."""
    return _grouped(df.where(not_accepted(col, values)), name, F.col(col))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str,
                        name: str) -> DataFrame:
    """Non-NULL child values with no equal parent value, with child row counts."""
    return check_keys({"child": child, "parent": parent}, [], [(name, "child", col, "parent", field)])


def _key_value(key: int, place: int, value: Column) -> Column:
    """A non-NULL value of a key; an md5 digest as its bytes, which are half as long as its text."""
    text = _as_text(value)
    digest = F.when(text.rlike("^[0-9a-f]{32}$"), F.unhex(text))
    return F.when(value.isNotNull(), F.struct(
        F.lit(key).alias("key"), F.lit(place).alias("place"), digest.alias("digest"),
        F.when(digest.isNull(), text).alias("text")))


def check_keys(tables: dict[str, DataFrame], unique: Sequence[tuple[str, str, str]],
               references: Sequence[tuple[str, str, str, str, str]] = ()) -> DataFrame:
    """Repeated keys and references without a parent, in one scan of each table and one shuffle.

    ``unique`` lists (check name, table, column) of non-NULL values that may stand once,
    ``references`` (check name, child, column, parent, its column).  The values of a key and
    those that refer to it meet as text and are counted by place: 0 is the key itself, each
    reference has one of the others.
    """
    keys = list(dict.fromkeys([(t, c) for _, t, c in unique] + [(t, c) for *_, t, c in references]))
    names = [[next((name for name, *held in unique if tuple(held) == key), None)] for key in keys]
    entries: dict[str, list[Column]] = {}
    for i, (table, col) in enumerate(keys):
        entries.setdefault(table, []).append(_key_value(i, 0, F.col(col)))
    for name, child, col, *parent in references:
        i = keys.index(tuple(parent))
        entries.setdefault(child, []).append(_key_value(i, len(names[i]), F.col(col)))
        names[i].append(name)
    places = range(max(map(len, names)))
    counted = (reduce(DataFrame.unionByName, [tables[table].select(F.inline(F.array_compact(F.array(*found))))
                                              for table, found in entries.items()])
               .groupBy("key", "digest", "text")
               .agg(*[F.count_if(F.col("place") == place).alias(f"n{place}") for place in places]))

    def violation(place: int) -> Column:
        name = F.get(F.array(*[F.lit(known[place] if place < len(known) else None).cast("string")
                               for known in names]), F.col("key"))
        n = F.col(f"n{place}")
        found = n > 1 if place == 0 else (F.col("n0") == 0) & (n > 0)
        return F.when(found & name.isNotNull(), F.struct(
            name.alias("check_name"), F.coalesce("text", F.lower(F.hex("digest"))).alias("failing_value"),
            n.alias("n_rows")))

    return counted.select(F.inline(F.array_compact(F.array(*map(violation, places)))))


def out_of_range(col: str, min_value=None, max_value=None) -> Column:
    """Whether a value is below ``min_value`` or above ``max_value``; NULL is not."""
    c, outside = F.col(col), F.lit(False)
    if min_value is not None:
        outside = outside | (c < F.lit(min_value))
    if max_value is not None:
        outside = outside | (c > F.lit(max_value))
    return c.isNotNull() & outside


def check_accepted_range(df: DataFrame, col: str, name: str, min_value=None, max_value=None,
                         where: Column | None = None) -> DataFrame:
    """Values below ``min_value`` or above ``max_value`` (both inclusive and
    optional), after the optional ``where`` filter; NULL passes."""
    rows = df if where is None else df.where(where)
    return _grouped(rows.where(out_of_range(col, min_value, max_value)), name, F.col(col))


def check_expression(df: DataFrame, rule: Column, key: str, name: str) -> DataFrame:
    """Rows where ``rule`` is false, grouped by ``key``; a NULL rule passes."""
    return _grouped(df.where(rule == F.lit(False)), name, F.col(key))


def check_non_negative(df: DataFrame, col: str, name: str) -> DataFrame:
    """Distinct values below zero, with counts; NULL and zero pass."""
    c = F.col(col)
    return _grouped(df.where(c < 0), name, c)


def check_table(df: DataFrame, rules: Sequence[tuple[str, Column, Column]]) -> DataFrame:
    """Many row checks of one table in one scan and one shuffle.

    ``rules`` lists (check name, whether a row violates it, failing value).  A row is
    spread to the rules it breaks, mostly none; all are counted together.
    """
    entries = [F.when(broken, F.struct(F.lit(name).alias("check_name"), _as_text(value).alias("failing_value")))
               for name, broken, value in rules]
    return (df.select(F.inline(F.array_compact(F.array(*entries))))
            .groupBy("check_name", "failing_value").agg(F.count(F.lit(1)).alias("n_rows")))


def combination_text(cols: Sequence[str | Column]) -> Column:
    """Values as text joined by '|', NULL written as '_null_'."""
    return F.concat_ws(KEY_SEPARATOR, *[
        F.coalesce(_as_text(F.col(c) if isinstance(c, str) else c), F.lit(NULL_TOKEN))
        for c in cols])


def check_unique_combination(df: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    """Column combinations occurring more than once; NULLs group together."""
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
    return counted.select(F.lit(name).alias("check_name"),
                          combination_text(cols).alias("failing_value"), "n_rows")


def row_violations(df: DataFrame, rule: Column, name: str, value: Column) -> DataFrame:
    """One row per row where ``rule`` is true, with ``n_rows`` 1."""
    return df.where(rule).select(F.lit(name).alias("check_name"),
                                 value.alias("failing_value"),
                                 F.lit(1).cast("bigint").alias("n_rows"))


# Freshness ------------------------------------------------------------------

def freshness(df: DataFrame, feed: str, loaded_at: str, now: dt.datetime,
              warn_after: dt.timedelta | None, error_after: dt.timedelta | None) -> DataFrame:
    """Grade a table's staleness at ``now`` from its latest arrival.

    One row: ``feed``, ``max_loaded_at``, ``age_seconds`` (whole seconds,
    negative when the latest arrival is after ``now``) and ``status``:
    'error' beyond ``error_after``, else 'warn' beyond ``warn_after``, else
    'pass'.  A table with no arrival time at all is an error.
    """
    latest = df.agg(F.max(loaded_at).alias("max_loaded_at"))
    # Whole seconds, truncated toward zero, from wall-clock fields (no zone).
    micros = ntz_micros(ntz_literal(now)) - ntz_micros("max_loaded_at")
    age = (micros / 1_000_000).cast("bigint")
    status = F.when(F.col("max_loaded_at").isNull(), F.lit("error"))
    if error_after is not None:
        status = status.when(micros > error_after // dt.timedelta(microseconds=1), F.lit("error"))
    if warn_after is not None:
        status = status.when(micros > warn_after // dt.timedelta(microseconds=1), F.lit("warn"))
    status = status.otherwise(F.lit("pass"))
    return latest.select(F.lit(feed).alias("feed"), "max_loaded_at", age.alias("age_seconds"),
                         status.alias("status"))


def freshness_sql(table: str, feed: str, loaded_at: str, now: dt.datetime,
                  warn_after: dt.timedelta | None, error_after: dt.timedelta | None) -> str:
    """DuckDB statement of ``freshness``, used to test it."""
    micros = f"(epoch_us(TIMESTAMP '{now.isoformat(sep=' ')}') - epoch_us(m))"
    age = f"CAST(trunc({micros} / 1000000) AS BIGINT)"
    grades = "WHEN m IS NULL THEN 'error' "
    if error_after is not None:
        grades += f"WHEN {micros} > {error_after // dt.timedelta(microseconds=1)} THEN 'error' "
    if warn_after is not None:
        grades += f"WHEN {micros} > {warn_after // dt.timedelta(microseconds=1)} THEN 'warn' "
    return (f"SELECT '{feed}' AS feed, m AS max_loaded_at, {age} AS age_seconds, "
            f"CASE {grades}ELSE 'pass' END AS status "
            f"FROM (SELECT max({loaded_at}) AS m FROM {table})")
