"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

NULL_TOKEN = "_null_"
KEY_SEPARATOR = "|"


def md5_key(*cols: str | Column) -> Column:
    """Lower-case hex md5 of the values as text joined by '|', NULL as '_null_'.

    Each value is coalesced before joining because ``concat_ws`` would skip
    NULLs and shift the remaining values.  Dates print as ``YYYY-MM-DD`` and
    timestamps as ``YYYY-MM-DD HH:MM:SS``.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_TOKEN))
        for c in cols
    ]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))
