"""Periodic runs of words, and texts with each run cut down to its first period.

A run is a stretch of words that repeats with period q at least ``LEAST_PERIODS``
times and can't be extended.  Runs are found by scale.  A run whose period lies
between B and 2B, B a power of two, holds a whole block of B words (blocks start at
multiples of B) that stands again q words later.  The squared differences between a
block and the words at every distance from B to 2B - 1 come from one convolution, a
number-theoretic transform in exact integers; the distances where they add up to zero
are the seeds, and comparing words outward from a seed gives the run.

Two kinds of blocks need no transform, because no new run can hold them: those with a
word that doesn't come again within 2B words, and those inside a run found at a smaller
scale, whose period divides every other distance.  That leaves few blocks of ordinary
text, and keeps a text of one repeated word from matching at all distances.

Words are what stands between ASCII white space, compared by 64-bit hashes.  Defined
cases: NULL and blank texts have no words and no runs; repeated rows are treated alike;
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilstack.llm.arrays import range_hashes, text_chunks

LEAST_PERIODS = 4
LEAST_WORDS = 6
# Blocks whose words are transformed at a time.
TRANSFORMED_WORDS = 1 << 18

# A prime that leaves 1 when divided by 2^27, and a generator of its units.
PRIME = 2013265921
GENERATOR = 31

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def powers(root: int, n: int) -> np.ndarray:
    """The first n powers of a number, as a column."""
    out = np.ones(n, np.int64)
    size = 1
    while size < n:
        out[size:2 * size] = out[:min(size, n - size)] * pow(root, size, PRIME) % PRIME
        size *= 2
    return out[:, None]


def transform(values: np.ndarray, root: int) -> None:
    """Number-theoretic transform of every column, in place, its values in bit-reversed order.

    ``root`` has the order of the column length, a power of two.
    """
    n = len(values)
    while n > 1:
        low, high = np.split(values.reshape(-1, n, values.shape[1]), 2, axis=1)
        less = (low - high) % PRIME * powers(root, n // 2) % PRIME
        low += high
        low %= PRIME
        high[:] = less
        root = root * root % PRIME
        n //= 2


def transform_back(values: np.ndarray, root: int) -> None:
    """Undo ``transform`` with the same root."""
    size, n = len(values), 1
    back = pow(root, -1, PRIME)
    while n < size:
        n *= 2
        low, high = np.split(values.reshape(-1, n, values.shape[1]), 2, axis=1)
        turned = high * powers(pow(back, size // n, PRIME), n // 2) % PRIME
        high[:] = (low - turned) % PRIME
        low += turned
        low %= PRIME
    values *= pow(size, -1, PRIME)
    values %= PRIME


def squared_differences(blocks: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Sum of squared differences of each block to the words after it, at every offset.

    Blocks are columns of B words, followed by 2B words each.  Row t of the result is
    for the words from t to t + B - 1, t below B; sums are exact below ``PRIME``.
    """
    size = len(blocks)
    root = pow(GENERATOR, (PRIME - 1) // (2 * size), PRIME)
    turned = np.zeros_like(following)
    turned[0] = blocks[0]
    turned[size + 1:] = blocks[:0:-1]
    products = following.copy()
    transform(turned, root)
    transform(products, root)
    products *= turned
    products %= PRIME
    transform_back(products, root)
    squares = np.zeros((2 * size + 1, blocks.shape[1]), np.int64)
    np.cumsum(following**2, axis=0, out=squares[1:])
    return ((blocks**2).sum(axis=0) + squares[size:2 * size] - squares[:size]
            - 2 * products[:size]) % PRIME


def zero_distances(words: np.ndarray, start: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks (by start) and distances from ``size`` to twice it where the block stands again."""
    # Small codes keep the sums below the prime; words that share one are told apart later.
    codes = (words % np.uint64(1 + int((PRIME // (size + 1))**0.5))).astype(np.int64)
    at, distance = [], []
    step = max(1, TRANSFORMED_WORDS // size)
    for first in range(0, len(start), step):
        some = start[first:first + step]
        place = some + np.arange(3 * size)[:, None]
        offset, block = np.nonzero(squared_differences(codes[place[:size]], codes[place[size:]]) == 0)
        at.append(some[block])
        distance.append(size + offset)
    return np.concatenate(at), np.concatenate(distance)


def matching(left: np.ndarray, right: np.ndarray) -> int:
    """Length of the common prefix of two rows of one length, looking ever further ahead."""
    done, step = 0, 64
    while done < len(left):
        differ = left[done:done + step] != right[done:done + step]
        if differ.any():
            return done + int(differ.argmax())
        done += step
        step *= 2
    return len(left)


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in a row of word hashes."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = np.full(n + 1, n, np.int64)
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = np.diff(order)[same]
    runs: list[tuple[int, int, int]] = []
    # Where the run that covers each word ends; runs of smaller scales only.
    covered = np.zeros(n + 1, np.int64)
    size = 1
    while LEAST_PERIODS * size <= n:
        far = np.append(0, np.cumsum(again >= 2 * size))
        start = np.arange(0, n - 3 * size + 1, size)
        start = start[far[np.minimum(start + 2 * size + 1, n)] == far[start]]
        start = start[covered[start] < np.minimum(start + 3 * size, n)]
        found: dict[int, int] = {}
        new = []
        if len(start):
            at, distance = zero_distances(words, start, size)
            order = np.lexsort((at, distance))
            for i, q in zip(at[order].tolist(), distance[order].tolist(), strict=True):
                # Inside a run of a smaller period, or inside the stretch just looked at.
                if covered[i] >= i + size + q or found.get(q, 0) >= i + size:
                    continue
                ahead = matching(words[i:n - q], words[i + q:])
                if ahead < size:
                    continue
                behind = matching(words[:i][::-1], words[q:i + q][::-1])
                found[q] = i + ahead
                length = behind + ahead + q
                if length >= max(LEAST_WORDS, LEAST_PERIODS * q):
                    new.append((i - behind, length, q))
        for begin, length, _ in new:
            covered[begin:begin + length] = np.maximum(covered[begin:begin + length], begin + length)
        runs += new
        size *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def cut_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of all texts, and the texts with each run cut down to its first period.

    Returns text index, first word, length and period of every run, and the remaining
    bytes with the new bounds.
    """
    inside = np.append(~_SPACE[data], False)
    after = np.append(False, inside[:-1])
    cut = np.zeros(len(inside), bool)
    cut[bounds] = True
    start, end = np.flatnonzero(inside & (~after | cut)), np.flatnonzero(after & (~inside | cut))
    text = np.searchsorted(bounds, start, side="right") - 1
    first = np.searchsorted(start, bounds)
    # A mark of its own after each text keeps runs within it.
    n_texts = len(bounds) - 1
    words = np.insert(range_hashes(data, start, end), first[1:], np.arange(n_texts, dtype=np.uint64))
    runs = np.array(find_runs(words), np.int64).reshape(-1, 3)
    begin, length, period = runs.T
    owner = np.searchsorted(first[1:] + np.arange(n_texts), begin)
    begin = begin - owner

    gone = np.zeros(len(start) + 1, np.int64)
    np.add.at(gone, begin + period, 1)
    np.add.at(gone, begin + length, -1)
    kept = np.flatnonzero(np.cumsum(gone)[:-1] == 0)
    # Each word that stays brings the white space after it, but for the last of a text.
    last = np.append(text[kept][1:] != text[kept][:-1], True)[:len(kept)]
    stays = np.zeros(len(data) + 1, np.int8)
    stays[start[kept]] += 1
    np.subtract.at(stays, end[kept] + ~last, 1)
    stays = np.cumsum(stays[:-1], dtype=np.int8).astype(bool)
    rest = np.where(inside[:-1], data, np.uint8(32))[stays]
    return owner, begin - first[owner], length, period, rest, np.append(0, np.cumsum(stays))[bounds]


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Runs of every document and its text without their repetitions.

    ``documents`` has ``doc_id`` and ``text``.  Returns ``doc_id``, ``runs`` (``start``
    and ``length`` in words, and ``period``, by start and period) and ``collapsed``, the
    words outside of runs or in the first period of each that holds them, with single
    spaces between.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column(1)):
                owner, *runs, rest, ends = cut_runs(data, bounds)
                size = len(bounds) - 1
                listed = pa.StructArray.from_arrays([pa.array(part) for part in runs],
                                                    names=["start", "length", "period"])
                places = np.searchsorted(owner, np.arange(size + 1))
                yield pa.record_batch(
                    [batch.column(0).slice(row, size),
                     pa.ListArray.from_arrays(pa.array(places, pa.int32()), listed),
                     pa.Array.from_buffers(pa.large_string(), size, [
                         None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(rest)]).cast(pa.string())],
                    names=["doc_id", "runs", "collapsed"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
