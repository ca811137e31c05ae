"""Byte strings that repeat anywhere in a corpus, by suffix arrays.

Every byte covered by a string of ``LENGTH`` bytes that also starts earlier
(in a document with a smaller id, or earlier in the same one) is removed.

Equal strings must meet in one task.  Each window of ``LENGTH`` bytes therefore
picks an anchor, the ``ANCHOR`` bytes in it with the smallest hash; equal windows
pick equal anchors at equal places.  Neighbouring windows mostly share theirs and
form a slice.  Slices are brought together by anchor:

1. Of identical slices only the earliest keeps its bytes.  Copies are settled
   inside each task first, so a passage that fills a third of the corpus
   shuffles one row per task.
2. Where different slices share an anchor, their texts are fetched and a suffix
   array with common-prefix lengths is built over their windows.  One scan with a
   stack walks the tree of common-prefix intervals; each interval is a repeated
   string with all its occurrences, and all but the earliest are removed.
   Intervals whose occurrences all follow the same byte are part of a longer
   repeat and are skipped.
3. An anchor with more than ``SLICES`` different slices (a phrase that is common
   in ever new surroundings) is split: its windows are dealt out by the hash of
   their bytes, so no task gathers an unbounded group.

Anchors and slices are told apart by 64-bit hashes each, 128 bits together.

Defined cases: NULL texts count as empty; texts shorter than ``LENGTH`` keep all
their bytes; rows with a NULL ``doc_id`` keep theirs too and are not compared;
rows that repeat a ``doc_id`` are one document to others and each lose what any
of them would; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from perilstack.llm.arrays import mix, range_hashes, text_chunks
from perilstack.session import scratch_path

LENGTH = 100
ANCHOR = 32
SLICES = 20_000
PLACE_BITS = 28

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
SETTLED, OPEN = 1, 0


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``ANCHOR`` bytes from every position on."""
    value, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < ANCHOR:
        value = value[:-size] + value[size:] * _FACTOR**np.uint64(size)
        size *= 2
    return mix(value)


def find_slices(data: np.ndarray, bounds: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text index, first window, number of windows and anchor place of every slice."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none
    hashes = anchor_hashes(data)
    low = np.uint64((1 << PLACE_BITS) - 1)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    span, size = LENGTH - ANCHOR + 1, 1
    while size * 2 <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < span:
        least = np.minimum(least[:size - span], least[span - size:])
    place = (least & low).astype(np.int64)
    text = np.searchsorted(bounds, np.arange(len(place)), side="right") - 1
    inside = np.arange(len(place)) + LENGTH <= bounds[text + 1]
    begins = inside.copy()
    begins[1:] &= (place[1:] != place[:-1]) | ~inside[:-1] | (text[1:] != text[:-1])
    first = np.flatnonzero(begins)
    total = np.concatenate([[0], np.cumsum(inside)])
    count = total[np.append(first[1:], len(place))] - total[first]
    return text[first], first, count, hashes[place[first]].view(np.int64)


def _later_copies(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort order by the keys, and which sorted rows repeat all but the last two keys.

    Rows that are alike in all keys are the same occurrence and appear once.
    """
    order = np.lexsort(keys[::-1])
    if len(order) == 0:
        return order, np.zeros(0, dtype=bool)
    same = [np.append(False, k[order][1:] == k[order][:-1]) for k in keys]
    once = ~np.logical_and.reduce(same)
    return order[once], np.logical_and.reduce(same[:-2])[once]


SLICE_NAMES = ["key", "slice", "doc_id", "start", "windows", "state"]
SLICE_TYPES = "key long, slice long, doc_id long, start long, windows int, state int"


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        parts = []
        for row, data, bounds in text_chunks(batch.column(1)):
            text, first, count, anchor = find_slices(data, bounds)
            content = range_hashes(data, first, first + count + LENGTH - 1).view(np.int64)
            parts.append((anchor, content, ids[row + text], first - bounds[text], count))
        if not parts:
            continue
        columns = [np.concatenate(part) for part in zip(*parts, strict=True)]
        order, copy = _later_copies(*columns[:4])
        key, content, doc, start, count = (column[order] for column in columns)
        # Settled slices need no company and are dealt out by document.
        key = np.where(copy, mix(doc.view(np.uint64) + np.uint64(1)).view(np.int64), key)
        yield pa.record_batch([pa.array(key), pa.array(content), pa.array(doc), pa.array(start),
                               pa.array(count.astype(np.int32)), pa.array(copy.astype(np.int32))],
                              names=SLICE_NAMES)


def whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by their first column so that no key is split."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column(0).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut > 0 or held[-1].column(0)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut > 0:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _settle_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle identical slices; keep different ones that share an anchor, with their number."""
    for table in whole_keys(batches):
        key, content, doc, start, count, state = (column.to_numpy() for column in table.columns)
        known = state == SETTLED
        content = np.where(known, 0, content)
        order, copy = _later_copies(key, content, doc, start)
        key, doc, start, count, known = key[order], doc[order], start[order], count[order], known[order]
        settled = copy | known
        alive = np.flatnonzero(~settled)
        if len(alive):
            begins = np.flatnonzero(np.append(True, key[alive][1:] != key[alive][:-1]))
            rivals = np.repeat(np.diff(np.append(begins, len(alive))),
                               np.diff(np.append(begins, len(alive))))
        else:
            rivals = np.zeros(0, np.int64)
        contested = alive[rivals > 1]
        keep = np.concatenate([np.flatnonzero(settled), contested])
        number = np.concatenate([np.zeros(settled.sum(), np.int64), rivals[rivals > 1]])
        yield pa.record_batch(
            [pa.array(key[keep]), pa.array(doc[keep]), pa.array(start[keep]),
             pa.array(count[keep]), pa.array(number)],
            names=["key", "doc_id", "start", "windows", "rivals"])


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes of contested slices; windows of crowded anchors are dealt out one by one."""
    for batch in batches:
        for row in range(batch.num_rows):
            data = np.frombuffer(batch.column(1)[row].as_buffer(), dtype=np.uint8)
            wanted = batch.column(2)[row].values
            key, start, count, rivals = (
                wanted.field(name).to_numpy() for name in ("key", "start", "windows", "rivals"))
            inside = start + count + LENGTH - 1 <= len(data)
            key, start, count, rivals = (x[inside] for x in (key, start, count, rivals))
            crowded = rivals > SLICES
            if crowded.any():
                times = np.where(crowded, count, 1)
                at = np.repeat(np.arange(len(key)), times)
                shift = np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
                key, start, crowded = key[at], start[at] + shift, crowded[at]
                count = np.where(crowded, 1, count[at])
                window = range_hashes(data, start, start + LENGTH)
                key = np.where(crowded, mix(key.view(np.uint64) ^ window).view(np.int64), key)
            pieces = [data[s:s + n + LENGTH - 1].tobytes()
                      for s, n in zip(start.tolist(), count.tolist(), strict=True)]
            yield pa.record_batch(
                [pa.array(key), pa.array(np.full(len(key), batch.column(0)[row].as_py())),
                 pa.array(start), pa.array(pieces, pa.binary())],
                names=["key", "doc_id", "start", "bytes"])


def scan_intervals(common: np.ndarray, order: np.ndarray, before: np.ndarray
                   ) -> tuple[list[int], list[int]]:
    """Walk the tree of common-prefix intervals of a suffix array.

    ``common[i]`` is the common prefix of suffixes i and i + 1 of the array,
    ``order`` ranks suffixes by first occurrence, and ``before`` is the byte in
    front of each (-1 where unknown).  Returns the suffixes that have an earlier
    occurrence in a maximal repeat and the length of the longest such repeat.
    """
    later, lengths = [], []
    earliest, joined, left = [0], [0], [int(before[0])]
    for i, depth in enumerate([*common.tolist(), 0], start=1):
        while len(earliest) > 1 and joined[-1] > depth:
            one, length, byte = earliest.pop(), joined.pop(), left.pop()
            other = earliest[-1]
            earliest[-1], loser = (one, other) if order[one] < order[other] else (other, one)
            if left[-1] != byte:
                left[-1] = -1
            if left[-1] == -1 and order[one] != order[other]:
                later.append(loser)
                lengths.append(length)
        if depth < LENGTH:
            earliest, joined, left = [], [], []
        if i < len(order):
            earliest.append(i)
            joined.append(depth)
            left.append(int(before[i]))
    return later, lengths


def _scan_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_keys(batches):
        for part in _portions(table):
            doc, start, size = repeats_in_slices(
                part["doc_id"].to_numpy(), part["start"].to_numpy(), part["bytes"])
            yield pa.record_batch([pa.array(doc), pa.array(start), pa.array(size)],
                                  names=["doc_id", "start", "size"])


def _portions(table: pa.Table, most: int = 4000) -> Iterator[pa.Table]:
    """Portions of whole keys, of about ``most`` rows unless a key has more."""
    keys = table["key"].to_numpy()
    ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys))
    first = 0
    while first < len(keys):
        last = int(ends[min(np.searchsorted(ends, first + most), len(ends) - 1)])
        yield table.slice(first, last - first)
        first = last


def repeats_in_slices(doc: np.ndarray, start: np.ndarray, slices: pa.ChunkedArray
                      ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and size of every string in the slices that has an earlier copy."""
    column = slices.combine_chunks().cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    # One added to each byte leaves zero for the end of a slice; UTF-8 has no byte 255.
    data = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0]:bounds[-1]] + np.uint8(1)
    bounds = bounds - bounds[0]
    windows = np.diff(bounds) - LENGTH + 1
    owner = np.repeat(np.arange(len(doc)), windows)
    shift = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = bounds[owner] + shift
    width = int(np.diff(bounds).max(initial=LENGTH))
    rest = bounds[owner + 1] - at
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, width)[at]
    suffixes[np.arange(width) >= rest[:, None]] = 0
    array = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    suffixes = suffixes[array]
    differs = suffixes[1:] != suffixes[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    common = np.minimum(common, np.minimum(rest[array][1:], rest[array][:-1]))
    place = start[owner] + shift
    by_place = np.lexsort((place, doc[owner]))
    moved = (np.diff(place[by_place]) != 0) | (np.diff(doc[owner][by_place]) != 0)
    order = np.zeros(len(array), dtype=np.int64)
    order[by_place[1:]] = np.cumsum(moved)
    before = np.where(shift > 0, data[np.maximum(at - 1, 0)].astype(np.int64), -1)
    if len(array) == 0:
        return doc[:0], start[:0], start[:0]
    later, lengths = scan_intervals(common, order[array], before[array])
    later = array[np.array(later, dtype=np.int64)]
    return doc[owner[later]], place[later], np.array(lengths, dtype=np.int64)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``size`` of byte ranges that have an earlier copy.

    The ranges may overlap.  ``texts`` has ``doc_id`` (not NULL) and ``text``.
    """
    spark = texts.sparkSession
    found = (texts.mapInArrow(_slices, SLICE_TYPES)
             .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "key")
             .sortWithinPartitions("key")
             .mapInArrow(_settle_copies,
                         "key long, doc_id long, start long, windows int, rivals long"))
    path = scratch_path(spark, "slices")
    found.write.parquet(path)
    found = spark.read.schema(found.schema).parquet(path)
    settled = found.where("rivals = 0").select(
        "doc_id", "start", (F.col("windows") + LENGTH - 1).cast("long").alias("size"))
    contested = (found.where("rivals > 0").groupBy("doc_id")
                 .agg(F.collect_list(F.struct("key", "start", "windows", "rivals")).alias("wanted")))
    compared = (texts.join(contested, "doc_id")
                .select("doc_id", F.col("text").cast("binary"), "wanted")
                .mapInArrow(_cut_texts, "key long, doc_id long, start long, bytes binary")
                .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "key")
                .sortWithinPartitions("key")
                .mapInArrow(_scan_suffixes, "doc_id long, start long, size long"))
    return settled.union(compared)


def _without_spans(text: pa.Scalar, spans: pa.Scalar) -> tuple[bytes, int]:
    """Remaining bytes of a text, and the number of runs removed."""
    data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)
    if not spans.is_valid or len(data) == 0:
        return data.tobytes(), 0
    start = spans.values.field("start").to_numpy()
    end = start + spans.values.field("size").to_numpy()
    edge = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(edge, np.minimum(start, len(data)), 1)
    np.add.at(edge, np.minimum(end, len(data)), -1)
    gone = np.cumsum(edge[:-1]) > 0
    return data[~gone].tobytes(), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Every document without its repeated strings.

    Adds to the columns of ``documents`` the remaining bytes ``kept``, which may
    start or end inside a character, and the number of runs removed, ``n_spans``.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    spans = (repeated_spans(texts.where("doc_id is not null")).groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "size")).alias("removed_spans")))
    place = documents.columns.index("text")

    def keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(place).cast(pa.binary()), batch.column(batch.num_columns - 1),
                        strict=True)
            kept, runs = [], []
            for text, ranges in pairs:
                rest, count = _without_spans(text, ranges)
                kept.append(rest)
                runs.append(count)
            yield pa.record_batch(
                [*batch.columns[:-1], pa.array(kept, pa.binary()), pa.array(runs, pa.int64())],
                names=[*batch.schema.names[:-1], "kept", "n_spans"])

    schema = StructType([*documents.schema.fields, StructField("kept", BinaryType()),
                         StructField("n_spans", LongType())])
    return (documents.join(spans, "doc_id", "left").select(*documents.columns, "removed_spans")
            .mapInArrow(keep_rest, schema))
