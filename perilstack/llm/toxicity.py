"""Toxicity by weak supervision.

Many weak voters look at a document: lexicon voters fire on a whole word and
pattern voters on the beginning of a word, both mined from labelled documents.
A generative label model then estimates, without using the labels, how often
each voter fires in toxic and in clean documents and how voters depend on each
other (a tree of the strongest correlations, so that two voters that always
fire together do not count twice).  Its posterior labels train a linear
classifier over a wider vocabulary, which scores every whole text in one pass
without a shuffle.

Training uses a bounded sample of labelled documents (see ``labelled``).

Defined cases: a NULL or empty text has no words and gets the score of the
classifier's constant alone; repeated rows are scored each; other columns are
ignored.  Without labelled documents of both classes every score is the share
of toxic labels, or 0 when there are none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilstack.llm.arrays import Words, find_words, fold_case, mix, range_hashes, text_chunks
from perilstack.llm.labelled import fit_logistic, labelled_sample, sigmoid

TOXIC_FROM = 0.3
VOTERS = 192
VOTER_PRECISION = 0.9
TERMS = 768
PATTERN_BYTES = (3, 4, 5, 6)


def document_terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every lexicon word and pattern (word beginning) of a chunk."""
    words: Words = find_words(data, bounds)
    low = fold_case(data)
    text, terms = [words.text], [words.hash]
    for size in PATTERN_BYTES:
        longer = words.end - words.start > size
        start = words.start[longer]
        text.append(words.text[longer])
        terms.append(mix(range_hashes(low, start, start + size) + np.uint64(size)))
    return np.concatenate(text), np.concatenate(terms)


def term_matrix(column: pa.Array, terms: np.ndarray) -> np.ndarray:
    """Which of the given (sorted) terms each text contains."""
    out = np.zeros((len(column), len(terms)), dtype=bool)
    for first, data, bounds in text_chunks(column):
        text, found = document_terms(data, bounds)
        at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
        hit = terms[at] == found
        out[first + text[hit], at[hit]] = True
    return out


def mine_terms(column: pa.Array, y: np.ndarray, most: int, least: int = 3,
               precision: float = 0.0) -> np.ndarray:
    """Terms that mark documents of class 1, strongest first.

    Strength is the signed likelihood-ratio statistic of a term's document
    counts in the two classes.  A term needs ``least`` documents of class 1 and a
    strength beyond twice the logarithm of the number of terms, which chance
    alone hardly gives to any of them.
    """
    keys, marks = [], []
    for first, data, bounds in text_chunks(column):
        text, found = document_terms(data, bounds)
        order = np.lexsort((found, text))
        text, found = text[order], found[order]
        new = np.ones(len(text), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (found[1:] != found[:-1])
        keys.append(found[new])
        marks.append(y[first + text[new]])
    keys, marks = np.concatenate(keys), np.concatenate(marks)
    terms, at = np.unique(keys, return_inverse=True)
    yes = np.bincount(at, weights=marks)
    no = np.bincount(at, weights=1 - marks)
    all_yes, all_no = y.sum(), (1 - y).sum()
    strength = _likelihood_ratio(yes, no, all_yes, all_no)
    strength[(yes < least) | (yes * all_no <= no * all_yes)] = 0
    strength[yes < precision * (yes + no)] = 0
    order = np.lexsort((terms, -strength))[:most]
    return terms[order[strength[order] > 2 * np.log(len(terms))]]


def _likelihood_ratio(yes, no, all_yes, all_no):
    def part(seen, total, share):
        return seen * np.log(np.maximum(seen, 1e-9) / (total * share)) + (total - seen) * np.log(
            np.maximum(total - seen, 1e-9) / (total * (1 - share)))
    share = np.clip((yes + no) / (all_yes + all_no), 1e-12, 1 - 1e-12)
    return 2 * (part(yes, all_yes, share) + part(no, all_no, share))


@dataclass
class LabelModel:
    """Voter behaviour per class, with each voter depending on one other voter.

    ``fires[y, j, u]`` is the probability that voter j fires in class y when
    the voter it depends on (``parent[j]``, -1 for none) shows u.  A silent
    voter abstains: most voters know one language only, so silence of single
    voters says nothing.  That all are silent does, with ``silent[y]`` as the
    probability of it in class y.
    """

    prior: float
    silent: np.ndarray
    parent: np.ndarray
    fires: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of class 1 given every voter's behaviour."""
        above = np.where(self.parent >= 0, votes[:, self.parent], False).astype(np.int64)
        voters = np.arange(votes.shape[1])
        gain = np.log(self.fires[1, voters, above] / self.fires[0, voters, above])
        spoke = np.log((1 - self.silent[1]) / (1 - self.silent[0]))
        odds = np.where(votes.any(axis=1), spoke + np.where(votes, gain, 0).sum(axis=1),
                        np.log(self.silent[1] / self.silent[0]))
        return sigmoid(odds + np.log(self.prior / (1 - self.prior)))

    def accuracies(self) -> np.ndarray:
        """Probability of class 1 when a voter fires, its parent being silent."""
        yes = self.prior * self.fires[1, :, 0]
        return yes / (yes + (1 - self.prior) * self.fires[0, :, 0])


def _dependence_tree(votes: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Parent of each voter in the tree of strongest correlations within the classes."""
    m = votes.shape[1]
    v = votes.astype(np.float64)
    strength = np.zeros((m, m))
    for weight in (p, 1 - p):
        total = weight.sum() + 1e-9
        both = (v * weight[:, None]).T @ v / total
        mean = np.diag(both)
        spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
        strength += total / len(p) * ((both - np.outer(mean, mean)) / np.outer(spread, spread))**2
    parent = np.full(m, -1)
    best, via = strength[0].copy(), np.zeros(m, dtype=np.int64)
    waiting = np.ones(m, dtype=bool)
    waiting[0] = False
    while waiting.any():
        j = int(np.argmax(np.where(waiting, best, -1)))
        parent[j] = via[j] if best[j] > 1e-3 else -1
        waiting[j] = False
        closer = strength[j] > best
        best[closer], via[closer] = strength[j][closer], j
    return parent


def fit_label_model(votes: np.ndarray, prior: float, rounds: int = 25) -> LabelModel:
    """Expectation maximisation over votes alone, starting from any vote at all."""
    spoke = votes.any(axis=1)
    p = np.where(spoke, 0.95, 0.02)
    v = votes.astype(np.float64)
    for _ in range(rounds):
        parent = _dependence_tree(votes, p)
        above = np.where(parent >= 0, v[:, parent], 0.0)
        fires = np.zeros((2, votes.shape[1], 2))
        for y, weight in ((1, p[:, None]), (0, 1 - p[:, None])):
            base = ((v * weight).sum(0) + 0.05) / (weight.sum() + 1)
            for u in (0, 1):
                at = weight * (above == u)
                fires[y, :, u] = ((v * at).sum(0) + base) / (at.sum(0) + 1)
        silent = np.array([((~spoke * w).sum() + 0.5) / (w.sum() + 1) for w in (1 - p, p)])
        model = LabelModel(prior, silent, parent, np.clip(fires, 1e-5, 1 - 1e-5))
        now = model.posterior(votes)
        moved = np.abs(now - p).max()
        p, prior = now, float(np.clip(now.mean(), 1e-3, 0.999))
        if moved < 1e-4:
            break
    return model


@dataclass
class ToxicityModel:
    """Linear classifier over sorted term hashes."""

    terms: np.ndarray
    weights: np.ndarray
    constant: float

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        odds = np.full(len(bounds) - 1, self.constant)
        if len(self.terms):
            text, found = document_terms(data, bounds)
            at = np.minimum(np.searchsorted(self.terms, found), len(self.terms) - 1)
            hit = self.terms[at] == found
            once = np.unique(text[hit] * len(self.terms) + at[hit])
            odds += np.bincount(once // len(self.terms), minlength=len(odds),
                                weights=self.weights[once % len(self.terms)])
        return sigmoid(odds)


def fit_toxicity(column: pa.Array, y: np.ndarray) -> ToxicityModel:
    none = np.zeros(0, np.uint64), np.zeros(0)
    if len(y) == 0 or y.min() == y.max():
        share = float(np.clip(y.mean(), 1e-6, 1 - 1e-6)) if len(y) else 1e-9
        return ToxicityModel(*none, float(np.log(share / (1 - share))))
    voters = np.sort(mine_terms(column, y, VOTERS, precision=VOTER_PRECISION))
    if len(voters) == 0:
        return ToxicityModel(*none, float(np.log(y.mean() / (1 - y.mean()))))
    votes = term_matrix(column, voters)
    posterior = fit_label_model(votes, float(y.mean())).posterior(votes)
    terms = np.sort(mine_terms(column, (posterior > 0.5).astype(float), TERMS))
    if len(terms) == 0:
        terms = voters
    x = term_matrix(column, terms).astype(np.float64)
    weights = fit_logistic(np.column_stack([np.ones(len(x)), x]), posterior, 3e-4)
    return ToxicityModel(terms, weights[1:], float(weights[0]))


def score_toxicity(documents: DataFrame, labels: DataFrame, learnable: Column) -> DataFrame:
    """Score every document; learn from the rows of ``labels`` that ``learnable`` admits.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``toxic`` (1 for toxic).  Returns ``doc_id`` and ``score`` (0 to 1).
    """
    sample = labelled_sample(documents, labels, "toxic", learnable)
    model = fit_toxicity(sample["text"].combine_chunks(), sample["y"].to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, data, bounds in text_chunks(batch.column(1)):
                found = model.score(data, bounds)
                yield pa.record_batch([ids.slice(first, len(found)), pa.array(found)],
                                      names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, score double")
