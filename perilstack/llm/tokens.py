"""Token ids of whole columns of text, word by word.

A vocabulary with word ends drops white space, so a text's ids are those of its
words in a row.  Words are found and hashed with numpy, and only words that the
worker has not met yet go through the tokenizer.  What a worker remembers is bounded
by ``REMEMBERED`` words; past that it starts anew.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from perilstack.llm.arrays import range_hashes

REMEMBERED = 1 << 21
SLAB_BYTES = 1 << 21

_BYTES = np.arange(256)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_STOP = np.isin(_BYTES, list(b'.,;:!?()"'))
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) & (_BYTES < 128) | (_BYTES >= 48) & (_BYTES <= 57)
_LATIN = (_BYTES >= 0x80) & (_BYTES <= 0xBF) & (_BYTES != 0x97) & (_BYTES != 0xB7)


def find_parts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every part of the texts that is tokenized on its own.

    Parts end at ASCII white space, at the end of a text, and before a punctuation
    mark that follows a letter or digit, where tokens never cross.
    """
    inside = np.append(~_SPACE[data], False)
    after = np.append(False, inside[:-1])
    letter = np.append(False, _LETTER[data])
    letter[2:] |= (data[:-1] == 0xC3) & _LATIN[data[1:]]
    cut = np.append(_STOP[data], False) & letter[:len(data) + 1]
    cut[bounds] = True
    return np.flatnonzero(inside & (~after | cut)), np.flatnonzero(after & (~inside | cut))


class WordTokens:
    """A tokenizer, given as the JSON text of its file, with a memory of words.

    Broadcast it, so that all tasks of a worker share the memory.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.tokenizer = None
        self._forget()

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    def __setstate__(self, state: dict) -> None:
        self.__init__(state["definition"])

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Remember new words, whose hashes come in ascending order."""
        if self.tokenizer is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
            self.tokenizer = Tokenizer.from_str(self.definition)
        found = [word.ids for word in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        count = np.fromiter(map(len, found), np.int64, len(found))
        first = len(self.ids) + np.cumsum(count) - count
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.first = np.insert(self.first, at, first)
        self.count = np.insert(self.count, at, count)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.uint32))

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the bounds of each text in them."""
        if len(bounds) == 2 and len(data) > SLAB_BYTES:
            ids = np.concatenate([self._encode(slab, np.array([0, len(slab)]))[0]
                                  for slab in cut_slabs(data)])
            return ids, np.array([0, len(ids)])
        return self._encode(data, bounds)

    def _encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start, end = find_parts(data, bounds)
        hashes, one, which = np.unique(range_hashes(data, start, end),
                                       return_index=True, return_inverse=True)
        new = ~np.isin(hashes, self.hashes, assume_unique=True)
        if len(self.hashes) + new.sum() > REMEMBERED:
            self._forget()
            new[:] = True
        if new.any():
            raw = data.tobytes()
            self._learn(hashes[new], [raw[start[i]:end[i]].decode("utf-8", "replace") for i in one[new]])
        at = np.searchsorted(self.hashes, hashes)
        first, count = self.first[at][which], self.count[at][which]
        ends = np.append(0, np.cumsum(count))
        ids = self.ids[np.repeat(first - ends[:-1], count) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(start, bounds)]


def cut_slabs(text: np.ndarray) -> Iterator[np.ndarray]:
    """One long text in slabs of about ``SLAB_BYTES`` that end at white space."""
    spaces = np.flatnonzero(_SPACE[text])
    begin = 0
    while begin < len(text):
        at = np.searchsorted(spaces, begin + SLAB_BYTES)
        end = int(spaces[at]) if at < len(spaces) else len(text)
        yield text[begin:end]
        begin = end
