"""Periodic runs against trying every start and period (all texts are made up)."""

import random
import re

import numpy as np
import pytest

from perilstack.llm.periods import PRIME, collapse_runs, find_runs, squared_differences


def runs_by_brute_force(words: list) -> list[tuple[int, int, int]]:
    runs, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q) and (i, j - i + q) not in runs:
                runs[i, j - i + q] = q
            i = j + 1
    return sorted((i, length, q) for (i, length), q in runs.items())


def collapsed_by_brute_force(words: list) -> str:
    gone = {j for i, length, q in runs_by_brute_force(words) for j in range(i + q, i + length)}
    return " ".join(w for j, w in enumerate(words) if j not in gone)


def repetitive(rng: random.Random) -> list[str]:
    words = []
    for _ in range(rng.randrange(6)):
        part = rng.choices("abc", k=rng.choice([1, 1, 2, 3, 5, 8, 13, 31]))
        words += (part * rng.randrange(1, 8))[:rng.randrange(1, 160)] + rng.choices("abcd", k=rng.randrange(3))
    return words


@pytest.mark.parametrize("size", [1, 2, 8, 64])
def test_squared_differences_are_exact(size):
    rng = np.random.default_rng(size)
    top = int((PRIME // (size + 1))**0.5)
    blocks, following = rng.integers(0, top, (size, 5)), rng.integers(0, top, (2 * size, 5))
    expected = [((blocks - following[t:t + size])**2).sum(axis=0) for t in range(size)]
    assert (squared_differences(blocks, following) == np.array(expected)).all()


def test_runs_equal_brute_force():
    rng = random.Random(5)
    for _ in range(500):
        words = repetitive(rng)
        assert find_runs(np.array([ord(w) for w in words], np.uint64)) == runs_by_brute_force(words)


def test_long_runs_take_no_quadratic_work():
    assert find_runs(np.ones(300_000, np.uint64)) == [(0, 300_000, 1)]
    block = np.random.default_rng(1).integers(0, 2**60, 30_000).astype(np.uint64)
    assert find_runs(np.tile(block, 5)) == [(0, 150_000, 30_000)]


def test_documents_lose_repetitions_only(spark):
    rng = random.Random(6)
    texts = {i: rng.choice([" ", "\n", " \t "]).join(repetitive(rng)) for i in range(300)}
    texts |= {400: None, 401: "", 402: " \n", 403: " a b\x0b", 404: "é\x1fx " * 9, 405: "A a " * 3 + "a a a a a a"}
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()],
                                 "doc_id long, text string, runs string, collapsed int")
    found = {r.doc_id: r for r in collapse_runs(docs.union(docs)).collect()}
    assert collapse_runs(docs.union(docs)).count() == 2 * len(texts)
    for i, text in texts.items():
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        assert [tuple(run) for run in found[i].runs] == runs_by_brute_force(words)
        assert found[i].collapsed == collapsed_by_brute_force(words)
    assert collapse_runs(docs.limit(0)).count() == 0
