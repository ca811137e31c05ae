"""Packed sequences against the tokenizer itself (all texts are made up)."""

import os
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from perilstack.llm import packing, tokens
from perilstack.llm.arrays import text_chunks
from perilstack.llm.packing import Piece, closest_fill, pack_documents, pack_pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["don't", "'s", ",'s", "x.'ll", "É", "é.", "×,", "÷;", "ä", ".̸", "≮", "…,", "3.14",
       "<|endoftext|>", "a,<|endoftext|>.", " ", " ", "\n", "\t", " ", "ﬁ", "漢字。", "🙂!", "(a)", "Σας", "_x_"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


@pytest.mark.parametrize("slab", [16, tokens.SLAB_BYTES])
def test_ids_equal_those_of_whole_texts(tokenizer, monkeypatch, slab):
    monkeypatch.setattr(tokens, "SLAB_BYTES", slab)
    monkeypatch.setattr(tokens, "REMEMBERED", 60)
    rng = random.Random(1)
    texts = ["".join(rng.choices(ODD, k=rng.randrange(12))) for _ in range(300)] + [None, "", "  "]
    words = tokens.WordTokens(tokenizer.to_str())
    for first, data, bounds in text_chunks(pa.array(texts), slab):
        ids, ends = words.encode(data, bounds)
        for i in range(len(bounds) - 1):
            expected = tokenizer.encode(texts[first + i] or "", add_special_tokens=False).ids
            assert ids[ends[i]:ends[i + 1]].tolist() == expected, texts[first + i]


def test_closest_fill_equals_trying_all_subsets():
    rng = random.Random(2)
    for _ in range(200):
        pieces = [rng.randrange(1, 12) for _ in range(rng.randrange(1, 8))]
        room = rng.randrange(30)
        counts = {x: pieces.count(x) for x in pieces}
        taken = closest_fill(counts, room)
        best = max(sum(c) for n in range(len(pieces) + 1) for c in combinations(pieces, n) if sum(c) <= room)
        assert sum(x * n for x, n in taken.items()) == best
        assert all(n <= counts[x] for x, n in taken.items())


@pytest.mark.parametrize("lengths", [[], [1], [5] * 40, [3, 9, 16, 16, 33], list(range(1, 60))])
def test_all_sequences_are_full_or_a_power_of_two(monkeypatch, lengths):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 100)
    pieces = [Piece(i, 0, np.arange(n, dtype=np.uint32), n) for i, n in enumerate(lengths)]
    sequences = [s for block in pack_pieces(iter(pieces), 16) for s in block]
    sizes = [sum(len(p.ids) for p in s) for s in sequences]
    assert all(size == 16 or size < 16 and size.bit_count() == 1 for size in sizes)
    assert sum(size < 16 for size in sizes) <= 4
    for i, n in enumerate(lengths):
        own = sorted((p.start, p.ids.tolist()) for s in sequences for p in s if p.doc_id == i)
        assert [x for _, ids in own for x in ids] == list(range(n))


def test_pieces_give_back_all_documents(spark, tokenizer):
    words = ["alpha", "beta,", "Gamma.", "über"]
    texts = {i: " ".join(random.Random(i).choices(words, k=i * 9 % 700)) for i in range(60)}
    texts |= {70: None, 71: "", 72: "word " * 5000}
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in texts.items()],
                                 "doc_id long, text string, ids string, offset int")
    rows = pack_documents(docs, FILE, end_id=1, capacity=256).collect()
    for i, text in texts.items():
        own = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == i)
        ids = np.frombuffer(b"".join(part for _, part in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [start for start, _ in own] == [sum(len(p) // 4 for _, p in own[:k]) for k in range(len(own))]
    places = sorted((r.sequence_id, r.offset, len(r.ids) // 4) for r in rows)
    for before, after in zip(places, places[1:], strict=False):
        assert after[1] == (before[1] + before[2] if after[0] == before[0] else 0)
    twice = pack_documents(docs.union(docs), FILE, 1).collect()
    assert sum(len(r.ids) for r in twice) == 2 * sum(len(r.ids) for r in rows)
    assert pack_documents(docs.limit(0), FILE, 1).count() == 0
