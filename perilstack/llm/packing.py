"""Training sequences of a fixed length, packed from documents with next to no padding.

Each document becomes token ids with an end id.  What fills whole windows of
``capacity`` ids is cut off as such; the rests are packed by minimum bin slack: the
longest rest left opens a window, and a subset-sum search over the lengths of all
others finds the multiset that comes closest to filling it.  The sums that can be
reached are the bits of one integer, so a length with many rests costs a few shifts,
and going back through the search gives how many rests of each length to take.  If
they leave a gap, the next rest is cut to fill it.

Every task packs the documents it reads, ``BLOCK_TOKENS`` at a time, so there is no
shuffle, and neither many documents of one length nor very long ones burden a single
task beyond its input.  What a task has left at its end, less than one window, goes
into sequences whose lengths are powers of two, which need no padding.

Defined cases: NULL and empty texts are the end id alone; repeated rows and rows with
a NULL ``doc_id`` are packed like others; other columns are ignored; an empty table
gives no rows.  A ``sequence_id`` follows from the partition that a document is read
in, so it is the same when a lost task runs again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilstack.llm.arrays import text_chunks
from perilstack.llm.tokens import SLAB_BYTES, WordTokens

CAPACITY = 2048
BLOCK_TOKENS = 1 << 22


@dataclass
class Piece:
    """A stretch of a document's ids that stays together."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, size: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc_id, self.start, self.ids[:size], self.doc_tokens),
                Piece(self.doc_id, self.start + size, self.ids[size:], self.doc_tokens))


def closest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best, given how many there are.

    Bit s of ``reached`` tells whether some of the pieces seen so far add up to s.
    """
    reached, seen = 1, []
    within = (1 << room + 1) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        seen.append((length, reached))
        left, step = min(counts[length], room // length), 1
        while left:
            step = min(step, left)
            reached |= reached << step * length & within
            left -= step
            step *= 2
        if reached >> room:
            break
    total, taken = reached.bit_length() - 1, {}
    for length, before in reversed(seen):
        while not before >> total & 1:
            total -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


def fill_windows(rests: list[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows from pieces shorter than one, and the pieces left, too few for another."""
    pool: dict[int, list[Piece]] = defaultdict(list)
    for piece in rests:
        pool[len(piece.ids)].append(piece)
    counts = {length: len(pieces) for length, pieces in pool.items()}

    def take(length: int) -> Piece:
        counts[length] -= 1
        if not counts[length]:
            del counts[length]
        return pool[length].pop()

    windows = []
    while counts:
        window = [take(max(counts))]
        room = capacity - len(window[0].ids)
        for length, n in closest_fill(counts, room).items():
            window += [take(length) for _ in range(n)]
            room -= n * length
        if room and not counts:
            return windows, window
        if room:
            # All others are longer than the gap, or they would be in it.
            filler, rest = take(min(counts)).cut(room)
            window.append(filler)
            pool[len(rest.ids)].append(rest)
            counts[len(rest.ids)] = len(pool[len(rest.ids)])
        windows.append(window)
    return windows, []


def powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """The pieces, cut into sequences whose lengths are powers of two."""
    left = sum(len(piece.ids) for piece in pieces)
    pieces = pieces[::-1]
    while left:
        room = 1 << left.bit_length() - 1
        left -= room
        window = []
        while room:
            piece = pieces.pop()
            if len(piece.ids) > room:
                piece, rest = piece.cut(room)
                pieces.append(rest)
            window.append(piece)
            room -= len(piece.ids)
        yield window


def pack_pieces(documents: Iterator[Piece], capacity: int) -> Iterator[list[list[Piece]]]:
    """Sequences of all documents, in blocks."""
    done: list[list[Piece]] = []
    rests: list[Piece] = []
    held = 0
    for piece in documents:
        held += len(piece.ids)
        while len(piece.ids) >= capacity:
            whole, piece = piece.cut(capacity)
            done.append([whole])
        if len(piece.ids):
            rests.append(piece)
        if held >= BLOCK_TOKENS:
            windows, rests = fill_windows(rests, capacity)
            yield done + windows
            done, held = [], 0
    windows, rests = fill_windows(rests, capacity)
    yield done + windows + list(powers_of_two(rests))


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY
                   ) -> DataFrame:
    """All documents as pieces of sequences of at most ``capacity`` ids.

    ``tokenizer_file`` is read here and travels with the tasks.  Returns, per piece,
    ``doc_id``, ``start`` (ids of its document before it), ``ids`` (little-endian
    32-bit values), ``doc_tokens`` (ids of the document with ``end_id``), and the
    ``sequence_id`` and ``offset`` where it stands.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(WordTokens(file.read()))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            names = batch.column(0).to_pylist()
            for first, data, bounds in text_chunks(batch.column(1), SLAB_BYTES):
                ids, ends = shared.value.encode(data, bounds)
                for i, (begin, end) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
                    own = np.append(ids[begin:end], np.uint32(end_id))
                    yield Piece(names[first + i], 0, own, len(own))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for sequences in pack_pieces(encoded(batches), capacity):
            pieces = [piece for sequence in sequences for piece in sequence]
            lengths = [[len(piece.ids) for piece in sequence] for sequence in sequences]
            offsets = [np.cumsum([0, *sizes[:-1]]) for sizes in lengths]
            numbers = np.repeat(number + np.arange(len(sequences)), [len(x) for x in lengths])
            number += len(sequences)
            yield pa.record_batch(
                [pa.array([piece.doc_id for piece in pieces], pa.int64()),
                 pa.array([piece.start for piece in pieces], pa.int64()),
                 pa.array([piece.ids.astype("<u4").tobytes() for piece in pieces], pa.binary()),
                 pa.array([piece.doc_tokens for piece in pieces], pa.int64()),
                 pa.array(numbers, pa.int64()),
                 pa.array(np.concatenate(offsets) if offsets else [], pa.int64())],
                names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")
