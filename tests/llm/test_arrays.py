"""Word arithmetic and the chain field against plain Python (texts are made up)."""

import itertools

import numpy as np
import pyarrow as pa

from perilstack.llm.arrays import find_words, shingles, text_chunks
from perilstack.llm.contamination import closest
from perilstack.llm.crf import forward_backward
from perilstack.llm.topk import top_in_block


def test_words_fold_case_and_stay_inside_texts():
    texts = pa.array(["Été été", None, "", "a b", "b", "?!"])
    [(_, data, bounds)] = text_chunks(texts)
    words = find_words(data, bounds)
    assert words.text.tolist() == [0, 0, 3, 3, 4]
    assert words.hash[0] == words.hash[1] and words.hash[3] == words.hash[4]
    assert shingles(words, len(texts))[0].tolist() == [0, 3, 4]


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(5)
    scores, moves = rng.normal(size=(4, 2)), rng.normal(size=(2, 2))
    weight = {}
    for path in itertools.product((0, 1), repeat=4):
        weight[path] = np.exp(sum(scores[i, s] for i, s in enumerate(path))
                              + sum(moves[a, b] for a, b in itertools.pairwise(path)))
    total = sum(weight.values())
    expected = [sum(w for path, w in weight.items() if path[i]) / total for i in range(4)]
    found, _ = forward_backward(scores, moves, np.array([0, 4]))
    assert np.allclose(found, expected)


def _edits(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        above, row = row, [i]
        for j, t in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (p != t)))
    return min(row)


def test_closest_equals_dynamic_programming():
    rng = np.random.default_rng(1)
    for _ in range(60):
        pattern = "".join(rng.choice(list("abc"), rng.integers(1, 12)))
        text = "".join(rng.choice(list("abc"), rng.integers(0, 25)))
        places = {ord(c): sum(1 << i for i, p in enumerate(pattern) if p == c) for c in set(pattern)}
        assert closest(places, len(pattern), text.encode()) == _edits(pattern, text)


def test_top_in_block_breaks_ties_by_id():
    rng = np.random.default_rng(2)
    rows = rng.integers(-3, 4, size=(300, 6))
    ids = rng.permutation(300)
    query, row, score = top_in_block(rows[:20], ids[:20], rows, ids, 5)
    for q in range(20):
        scores = rows @ rows[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        assert row[query == q].tolist() == best
        assert score[query == q].tolist() == scores[best].tolist()
