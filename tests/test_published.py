"""Published views follow their inputs, published tables keep their rows."""

import pytest

from perilstack import catalog
from perilstack.plans import replay
from perilstack.session import scratch_path
from perilstack.sources.storage import resumable


def test_a_job_finds_its_folder_again_until_it_ends(spark):
    folders = []

    def job(folder, stop=False):
        folders.append(folder)
        if stop:
            raise InterruptedError
        return spark.range(1)

    source = scratch_path(spark, "feeds")
    for stop in (True, True, False, False):
        try:
            resumable(spark, "job", source, lambda folder, stop=stop: job(folder, stop))
        except InterruptedError:
            pass
    assert folders[0] == folders[1] == folders[2] != folders[3]


def test_the_replay_goes_on_after_a_stop(spark, small_dir, monkeypatch):
    """The first call stops after 22 of 24 month-ends."""
    steps = []
    whole = replay.policy_snapshot_step

    def step(history, state):
        steps.append(1)
        if len(steps) == 23:
            raise InterruptedError
        return whole(history, state)

    monkeypatch.setattr(replay, "policy_snapshot_step", step)
    with pytest.raises(InterruptedError):
        catalog.policy_snapshot_replay(spark, small_dir)
    history = catalog.policy_snapshot_replay(spark, small_dir)
    assert len(steps) == 25
    assert history.exceptAll(catalog.policy_history_backfill(spark, small_dir)).count() == 0
