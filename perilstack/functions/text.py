"""Text normalisation: trimming, case folding and blank handling."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Trim leading and trailing spaces (other white space is kept)."""
    return F.trim(_col(c))


def clean_code(c: str | Column) -> Column:
    """Trimmed, upper-cased code."""
    return F.upper(F.trim(_col(c)))


def blank_to_null(c: str | Column) -> Column:
    """NULL when the trimmed text is empty, else the trimmed text."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed != F.lit(""), trimmed)
