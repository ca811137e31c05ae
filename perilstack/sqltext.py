"""Helpers that write DuckDB SQL text for the statements that test the jobs.

Each model's statement is a query over the tables it reads, named as in the
warehouse; ``statement`` inlines every model it needs as a common table
expression, in dependency order, so the result runs over the raw tables
alone.
"""

from __future__ import annotations

import re


def parse_date_sql(col: str) -> str:
    """DuckDB text of the date parsing rule: three layouts, else NULL."""
    t = f"trim({col}, ' ')"
    ymd = (f"try_cast(printf('%04d-%02d-%02d', split_part({t}, '{{s}}', 1)::int, "
           f"split_part({t}, '{{s}}', 2)::int, split_part({t}, '{{s}}', 3)::int) AS DATE)")
    mdy = (f"try_cast(printf('%04d-%02d-%02d', split_part({t}, '/', 3)::int, "
           f"split_part({t}, '/', 1)::int, split_part({t}, '/', 2)::int) AS DATE)")
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN {ymd.format(s='-')} "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') "
            f"THEN {ymd.format(s='/')} "
            f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN {mdy} END")


def md5_sql(*exprs: str) -> str:
    parts = ", ".join(f"coalesce(CAST({e} AS VARCHAR), '_null_')" for e in exprs)
    return f"md5(concat_ws('|', {parts}))"


def latest_sql(source: str, key: str, cols: list[str], latest: str = "_loaded_at") -> str:
    """Latest row per key with ties broken on the columns, NULLs last."""
    tie = ", ".join(f"{c} ASC NULLS LAST" for c in cols if c != latest)
    return (f"SELECT {', '.join(cols)} FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY {latest} DESC NULLS LAST, {tie}) AS _rn FROM {source}) WHERE _rn = 1")


_NAME = re.compile(r"\b([a-z_][a-z0-9_]*)\b")


def statement(name: str, bodies: dict[str, str], final: str | None = None) -> str:
    """A full statement for model ``name`` with every needed model inlined."""
    needed: list[str] = []

    def visit(n: str) -> None:
        for token in set(_NAME.findall(bodies[n])):
            if token in bodies and token != n and token not in needed:
                visit(token)
        if n not in needed:
            needed.append(n)

    visit(name)
    ctes = ",\n".join(f"{n} AS (\n{bodies[n]}\n)" for n in needed)
    return f"WITH {ctes}\nSELECT * FROM {final or name}"


def cents_sql(expr: str) -> str:
    """A 2-place decimal as integer cents."""
    return f"CAST({expr} * 100 AS HUGEINT)"
