"""Benchmark items that occur in documents, up to a few edits.

An item may differ from its occurrence by a budget of ``ERROR_SHARE`` edits per
byte.  Cut into one piece more than the budget allows, at least one piece of it
must occur unchanged, so every text is scanned for exact hits of pieces (their
first ``PIECE_BYTES`` bytes, by hash), and the text around each hit is verified
with Myers' bit-parallel edit distance.  Texts and items are compared in lower
case with every run of other characters than letters and digits as one space.

The items travel to every task in groups of at most ``GROUP_BYTES``; each group
costs one pass over the documents.

An item shorter than one piece has no budget: it counts where it stands as whole words.

Defined cases: NULL and empty texts hold nothing; items without a letter or digit or
with a NULL id are ignored; documents with a NULL ``doc_id`` count as one; repeated rows
count once; other columns are ignored; an empty benchmark gives no rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilstack.llm.arrays import fold_case, mix, text_chunks

ERROR_SHARE = 0.06
PIECE_BYTES = 12
GROUP_BYTES = 16 << 20
TABLE_BITS = 20

_BYTES = np.arange(256)
_KEPT = ((_BYTES >= 97) & (_BYTES <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57)) | (_BYTES >= 128)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def plain_bytes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters and digits with single spaces between, and the new bounds."""
    low = fold_case(data)
    word = _KEPT[low]
    keep = word.copy()
    keep[1:] |= word[:-1]
    low = np.where(word, low, 32).astype(np.uint8)
    kept = np.concatenate([[0], np.cumsum(keep)])
    return low[keep], kept[bounds]


def piece_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``PIECE_BYTES`` bytes from every position on."""
    if len(data) < PIECE_BYTES:
        return np.zeros(0, np.uint64)
    one = data.astype(np.uint64)
    two = one[:-1] + one[1:] * _FACTOR
    four = two[:-2] + two[2:] * _FACTOR**np.uint64(2)
    eight = four[:-4] + four[4:] * _FACTOR**np.uint64(4)
    return mix(eight[:-4] + four[8:] * _FACTOR**np.uint64(8))


def cut_item(length: int) -> tuple[int, list[int]]:
    """Edit budget of an item and the starts of its pieces, one more than the budget."""
    budget = min(int(length * ERROR_SHARE), length // PIECE_BYTES - 1)
    return budget, [i * length // (budget + 1) for i in range(budget + 1)]


def closest(pattern: dict[int, int], length: int, text: bytes) -> int:
    """Least edit distance between the pattern and any part of the text (Myers, 1999).

    ``pattern`` maps each byte to the bit set of its places in the pattern.
    """
    full, last = (1 << length) - 1, 1 << (length - 1)
    up, down, distance = full, 0, length
    best = length
    for byte in text:
        equal = pattern.get(byte, 0)
        zero = (((equal & up) + up) ^ up) | equal | down
        plus = down | ~(zero | up) & full
        minus = up & zero
        if plus & last:
            distance += 1
        elif minus & last:
            distance -= 1
            best = min(best, distance)
        plus = plus << 1 & full
        up = (minus << 1 | ~(zero | plus)) & full
        down = plus & zero
    return best


class ItemSearch:
    """A group of items prepared for scanning texts."""

    def __init__(self, items: pa.Table):
        self.ids, self.patterns, self.lengths, self.budgets = [], [], [], []
        self.short: dict[int, dict[bytes, list[int]]] = defaultdict(dict)
        hashes, owners, offsets = [], [], []
        texts = items["text"].combine_chunks()
        for first, data, bounds in text_chunks(texts):
            data, bounds = plain_bytes(data, bounds)
            for i in range(len(bounds) - 1):
                item = data[bounds[i]:bounds[i + 1]]
                item = item[:-1] if len(item) and item[-1] == 32 else item
                if len(item) < PIECE_BYTES:
                    if len(item):
                        self.short[len(item)].setdefault(item.tobytes(), []).append(
                            items["item_id"][first + i].as_py())
                    continue
                budget, starts = cut_item(len(item))
                hashes.append(piece_hashes(item)[starts])
                owners += [len(self.ids)] * len(starts)
                offsets += starts
                self.ids.append(items["item_id"][first + i].as_py())
                self.lengths.append(len(item))
                self.budgets.append(budget)
                self.patterns.append({int(b): sum(1 << int(p) for p in np.flatnonzero(item == b))
                                      for b in np.unique(item)})
        hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.owners = np.array(owners, dtype=np.int64)[order]
        self.offsets = np.array(offsets, dtype=np.int64)[order]
        self.present = np.zeros(1 << TABLE_BITS, dtype=bool)
        self.present[self.hashes >> np.uint64(64 - TABLE_BITS)] = True

    def search_short(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
        """Text and item id wherever an item shorter than a piece stands as whole words."""
        border = np.append(data == 32, True)
        border[bounds] = True
        begins = np.append(True, data == 32)
        begins[bounds] = True
        for length, items in self.short.items():
            at = np.flatnonzero(begins[:max(len(data) - length + 1, 0)])
            at = at[border[at + length]]
            text = np.searchsorted(bounds, at, side="right") - 1
            whole = at + length <= bounds[text + 1]
            at, text = at[whole], text[whole]
            windows = np.ascontiguousarray(data[at[:, None] + np.arange(length)])
            found, one = np.unique(windows.view(f"V{length}")[:, 0], return_inverse=True)
            known = [items.get(bytes(window), []) for window in found]
            hit = np.array([bool(ids) for ids in known], dtype=bool)[one]
            for i, window in set(zip(text[hit].tolist(), one[hit].tolist(), strict=True)):
                yield from ((i, item) for item in known[window])

    def search(self, data: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], int]:
        """Edit distance of every text and item id whose distance is within the item's budget."""
        data, bounds = plain_bytes(data, bounds)
        found = piece_hashes(data)
        at = np.flatnonzero(self.present[found >> np.uint64(64 - TABLE_BITS)])
        low = np.searchsorted(self.hashes, found[at], side="left")
        count = np.searchsorted(self.hashes, found[at], side="right") - low
        at, low, count = at[count > 0], low[count > 0], count[count > 0]
        piece = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        at = np.repeat(at, count)
        text = np.searchsorted(bounds, at, side="right") - 1
        owner = self.owners[piece]
        begin = at - self.offsets[piece]
        hits = np.unique(np.column_stack([text, owner, begin]), axis=0)
        results: dict[tuple[int, int], int] = {}
        checked: tuple[int, int, int] = (-1, -1, -1)
        for i, item, start in hits.tolist():
            budget = self.budgets[item]
            # A hit that lies at most the budget further on is inside the text just checked.
            if checked[:2] == (i, item) and start <= checked[2]:
                continue
            checked = (i, item, start + budget)
            if results.get((i, item)) == 0:
                continue
            first = max(int(bounds[i]), start - budget)
            last = min(int(bounds[i + 1]), start + self.lengths[item] + 2 * budget)
            distance = closest(self.patterns[item], self.lengths[item], data[first:last].tobytes())
            if distance <= budget:
                results[i, item] = min(distance, results.get((i, item), distance))
        return ({(i, self.ids[item]): distance for (i, item), distance in results.items()}
                | dict.fromkeys(self.search_short(data, bounds), 0))


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in each document.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Returns ``doc_id``, ``item_id`` and ``distance``, the least number
    of edits between the item and a part of the document.
    """
    items = (benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull())
             .select(F.col("item_id").cast("long"), "text").distinct())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, ceil(size / GROUP_BYTES))
    texts = documents.select(F.col("doc_id").cast("long"), "text")

    def scan(group: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).toArrow()
        shared = documents.sparkSession.sparkContext.broadcast(part)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            search = ItemSearch(shared.value)
            for batch in batches:
                for first, data, bounds in text_chunks(batch.column(1)):
                    results = search.search(data, bounds)
                    yield pa.record_batch(
                        [batch.column(0).take(pa.array([first + i for i, _ in results], pa.int64())),
                         pa.array([item for _, item in results], pa.int64()),
                         pa.array(list(results.values()), pa.int32())],
                        names=["doc_id", "item_id", "distance"])

        return texts.mapInArrow(find, "doc_id long, item_id long, distance int")

    return (reduce(DataFrame.union, [scan(group) for group in range(groups)])
            .groupBy("doc_id", "item_id").agg(F.min("distance").alias("distance")))
