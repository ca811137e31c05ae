"""Value repairs that keep a flag of what was changed."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def floor_and_flag(value: Column, floor: Column) -> tuple[Column, Column]:
    """Raise ``value`` to ``floor`` and flag the repair.

    Returns ``(repaired, flag)``.  NULL on either side keeps the value and
    gives a NULL flag; ``greatest`` is not used because it skips NULLs.
    """
    below = value < floor
    return F.when(below, floor).otherwise(value), below
