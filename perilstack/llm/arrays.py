"""Word and byte arithmetic over whole columns of text.

Tasks receive text as Arrow columns.  These helpers view a column as one byte
array and find and hash its words with numpy, so that no per-word Python runs.
A column is worked on in chunks of whole texts, which bounds memory by the
chunk size or the longest single text.

A word is a run of ASCII letters, digits and non-ASCII characters.  Case is
folded for ASCII and Latin-1 letters; byte positions stay those of the input.
NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
SHINGLE_WORDS = 5

_U = np.uint64
_PRIME = _U(0x9E3779B97F4A7C15)
_MIX = (_U(0xFF51AFD7ED558CCD), _U(0xC4CEB9FE1A85EC53))

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_IN_WORD = ((_BYTES >= 97) & (_BYTES <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57)) | (_BYTES >= 128)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240611)).integers(
    1, 2**63, size=256, dtype=np.uint64)
_SHINGLE_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(
    1, 2**63, size=64, dtype=np.uint64) | _U(1)


@dataclass
class Words:
    """Words of a chunk: text index, byte range and 64-bit hash of each."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> _U(33))
    x = x * _MIX[0]
    x ^= x >> _U(33)
    x *= _MIX[1]
    x ^= x >> _U(33)
    return x


def text_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, bounds)``; text i is ``bytes[bounds[i]:bounds[i + 1]]``."""
    if len(column) == 0:
        return
    column = pc.fill_null(column, "").cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[
        column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def fold_case(data: np.ndarray) -> np.ndarray:
    """Lower-case ASCII and two-byte Latin-1 letters without moving a byte."""
    low = _LOWER[data]
    if len(data) > 1:
        wide = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
        low[1:][wide] += 0x20
    return low


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = _U(pow(int(_PRIME), -1, 2**64))
    up, down = np.full(size, _PRIME), np.full(size, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of every byte range; equal strings have equal hashes."""
    up, down = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def find_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Find and hash the words of a chunk; words never cross texts."""
    low = fold_case(data)
    inside = np.zeros(len(low) + 1, dtype=bool)
    inside[:-1] = _IN_WORD[low]
    before = np.zeros(len(low) + 1, dtype=bool)
    before[1:] = inside[:-1]
    cut = bounds[1:-1]
    cut = cut[(cut > 0) & (cut < len(low))]
    begins = inside & ~before
    begins[cut] = inside[cut]
    start = np.flatnonzero(begins)
    ends = before & ~inside
    ends[cut] = before[cut]
    end = np.flatnonzero(ends)
    text = np.searchsorted(bounds, start, side="right") - 1
    return Words(text, start, end, range_hashes(low, start, end))


def shingles(words: Words, n_texts: int, size: int = SHINGLE_WORDS
             ) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every run of ``size`` words.

    A text with fewer words has one shingle of all its words; a text without
    words has none.
    """
    counts = np.bincount(words.text, minlength=n_texts)
    first = np.concatenate([[0], np.cumsum(counts)[:-1]])
    n = len(words.hash)
    if n >= size:
        value = np.zeros(n - size + 1, dtype=np.uint64)
        for i in range(size):
            value += words.hash[i:n - size + 1 + i] * _SHINGLE_FACTORS[i]
        whole = words.text[:n - size + 1] == words.text[size - 1:]
        text, value = words.text[:n - size + 1][whole], value[whole]
    else:
        text, value = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        extra = np.zeros(len(short), dtype=np.uint64)
        for i in range(size - 1):
            has = counts[short] > i
            extra[has] += words.hash[first[short[has]] + i] * _SHINGLE_FACTORS[i]
        text, value = np.concatenate([text, short]), np.concatenate([value, extra])
        order = np.argsort(text, kind="stable")
        text, value = text[order], value[order]
    return text, mix(value)
