import datetime as dt

from perilstack.functions.calendar import month_ends
from perilstack.plans import  policy_history
from perilstack.plans.warehouse import Warehouse
from perilstack.session import cut_lineage
from tests.builders import  policy

D = dt.date
HISTORY_COLS = ["policy_id", "annual_premium", "coverage_limit", "deductible", "policy_status",
                "state_updated_at", "scd_id", "valid_from", "valid_to"]


def test_month_ends():
    assert month_ends(D(2024, 1, 31), D(2024, 4, 30)) == [
        D(2024, 1, 31), D(2024, 2, 29), D(2024, 3, 31), D(2024, 4, 30)]
    assert month_ends(D(2024, 12, 1), D(2025, 1, 5)) == [D(2024, 12, 31), D(2025, 1, 31)]


def test_backfill_equals_snapshot_fold(spark, small_dir):
    w = Warehouse.from_path(spark, small_dir)
    start, end = D(2024, 1, 31), D(2024, 8, 31)
    history = None
    for month_end in month_ends(start, end):
        history = policy_history.policy_snapshot_step(history, w.policy_state_at(month_end))
        history = cut_lineage(history)
    folded = {tuple(r) for r in history.select(*HISTORY_COLS).collect()}
    backfill = {tuple(r) for r in policy_history.policy_history_backfill(
        w.policy_events, start, end).select(*HISTORY_COLS).collect()}
    assert folded == backfill


def test_month_end_states_match_state_as_of(spark, small_dir):
    w = Warehouse.from_path(spark, small_dir)
    cols = ["policy_id", "product_line_code", "policy_status", "annual_premium",
            "coverage_limit", "deductible", "state_updated_at"]
    for month_end in [D(2024, 7, 31), D(2025, 2, 28)]:
        states = {tuple(r) for r in w.policy_month_end_states
                  .where(f"month_end = '{month_end}'").select(*cols).collect()}
        as_of = {tuple(r) for r in w.policy_state_at(month_end).select(*cols).collect()}
        assert states == as_of


def test_replay_resumes_and_equals_backfill(spark, small_dir):
    from perilstack.plans.replay import read_progress, snapshot_replay
    from perilstack.session import scratch_path

    w = Warehouse.from_path(spark, small_dir).with_params(
        history_start=D(2024, 1, 31), history_end=D(2024, 5, 31))
    root = scratch_path(spark, "replay-test")
    snapshot_replay(w, root, stop_after=2)
    assert read_progress(spark, root)[0] == D(2024, 2, 29)
    final = snapshot_replay(w, root)
    assert read_progress(spark, root)[0] == D(2024, 5, 31)
    written = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet") \
        .parquet(f"{root}/history")
    assert written.count() == final.count(), "each policy version is written once"
    backfill = policy_history.policy_history_backfill(w.policy_events, D(2024, 1, 31),
                                                      D(2024, 5, 31))
    assert {tuple(r) for r in final.select(*HISTORY_COLS).collect()} == \
        {tuple(r) for r in backfill.select(*HISTORY_COLS).collect()}
