"""The month-end snapshot loop, resumable after a stop.

Each step applies the policy states at one month-end to the history that the
steps before it wrote.  A version ends where the policy's next one starts, so a
step adds the versions it opens to the written history and rewrites none.  A
progress record names the last completed month-end and the table versions that
hold its history.  A rerun resumes after that month-end, so no completed step is
applied twice and a step that stopped halfway (an unrecorded version) is simply
redone.

The loop is inherently sequential; ``policy_history_backfill`` builds the
same history in one job and is the way to rebuild it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from perilstack.functions.calendar import month_ends
from perilstack.plans.policy_history import HISTORY_COLUMNS, changed_states, event_spans, policy_snapshot_step
from perilstack.sources import storage
from perilstack.sources.sinks import VersionedTable

PROGRESS = "_PROGRESS"


def read_progress(spark, root: str) -> tuple[dt.date, list[int]] | None:
    """The last completed month-end and the table versions that hold its history."""
    text = storage.last_commit(spark, f"{root}/{PROGRESS}")
    if not text:
        return None
    day, *versions = text.split()
    return dt.date.fromisoformat(day), [int(version) for version in versions]


def _history(table: VersionedTable, written: list[int]) -> DataFrame | None:
    """The history after the steps that wrote these table versions."""
    if not written:
        return None
    later = Window.partitionBy("policy_id").orderBy("month_end")
    return table.read_version(*written).withColumn("valid_to", F.lead("valid_from").over(later))


def snapshot_replay(w, root: str, stop_after: int | None = None) -> DataFrame | None:
    """Run (or resume) the snapshot loop over the history month-ends.

    ``stop_after`` ends the run after that many steps, as a stop would; a
    later call resumes.  Returns the history after the last completed step.
    """
    spark = w.spark
    root = root.rstrip("/")
    table = VersionedTable(spark, f"{root}/history")
    done, written = read_progress(spark, root) or (None, [])
    left = [day for day in month_ends(w.params.history_start, w.params.history_end) if done is None or day > done]
    left = left[:stop_after]
    if left:
        spans = VersionedTable(spark, f"{root}/events").write(event_spans(w.policy_events))
    for month_end in left:
        state = changed_states(spans, done, month_end).withColumns(
            {"month_end": F.lit(month_end), "_added": F.lit(True)})
        history = _history(table, written)
        if history is not None:
            history = history.withColumn("_added", F.lit(False))
        stepped = policy_snapshot_step(history, state)
        table.write(stepped.where("_added").drop("_added", "valid_to"))
        written = [*written, table.current_version()]
        storage.commit(spark, f"{root}/{PROGRESS}", " ".join(map(str, [month_end.isoformat(), *written])))
        done = month_end
    history = _history(table, written)
    return None if history is None else history.select(*HISTORY_COLUMNS)
