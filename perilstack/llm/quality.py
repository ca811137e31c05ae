"""Document quality from good and bad lines.

A linear-chain conditional random field labels every line of a document good
or bad from the shape of the line and of its neighbours.  The forward-backward
marginals, weighted by line length, give the document's share of good text and
its amount of bad text, and a logistic curve fitted on the same training rows
turns the two into the probability that a reader marks the document as good.

Training uses a bounded sample of labelled documents (see ``labelled``).
Scoring covers every whole text in one pass and shuffles nothing.

Defined cases: a NULL or blank text has no lines and gets the score of an
empty document, which is 0; rows with a NULL id are scored like any other;
repeated rows are scored each; other columns of the input are ignored.
Without labelled documents of both classes every score is the share of good
labels, or 0.5 when there are none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilstack.llm.arrays import find_words, text_chunks
from perilstack.llm.crf import ChainField, fit_chain
from perilstack.llm.labelled import fit_logistic, labelled_sample, sigmoid

CHUNK_BYTES = 1 << 20
GOOD_FROM = 0.3

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_STOPS = np.isin(_BYTES, list(b".,;:'\"?()-"))
_SPACE = np.isin(_BYTES, list(b" \t\r\n"))
_SYMBOL = ~(_LETTER | _DIGIT | _STOPS | _SPACE)
CLASSES = [_UPPER, _DIGIT, _STOPS, _SYMBOL, _SPACE]


def line_shapes(data: np.ndarray, bounds: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Non-blank lines of a chunk: text index, bytes, and shape features of each line."""
    is_break = data == 10
    cuts = np.unique(np.concatenate([bounds[:-1], np.flatnonzero(is_break) + 1]))
    cuts = cuts[cuts < len(data)]
    if len(cuts) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 14))
    text = np.searchsorted(bounds, cuts, side="right") - 1
    size = np.diff(np.append(cuts, len(data)))
    counts = np.stack([np.add.reduceat(kind[data], cuts, dtype=np.int64) for kind in CLASSES], 1)
    words = find_words(data, bounds)
    line = np.searchsorted(cuts, words.start, side="right") - 1
    n_words = np.bincount(line, minlength=len(cuts))
    word_bytes = np.bincount(line, weights=words.end - words.start, minlength=len(cuts))
    again = np.zeros(len(line), dtype=bool)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (line[1:] == line[:-1])
    again = np.bincount(line, weights=again, minlength=len(cuts))
    order = np.lexsort((words.hash, line))
    new = np.ones(len(line), dtype=bool)
    new[1:] = (words.hash[order][1:] != words.hash[order][:-1]) | (line[order][1:] != line[order][:-1])
    distinct = np.bincount(line[order], weights=new, minlength=len(cuts))
    keep = size > counts[:, 4]
    per_word = 1.0 / np.maximum(n_words, 1)
    shares = counts[:, :4] / np.maximum(size - counts[:, 4], 1)[:, None]
    shapes = np.column_stack([
        shares, np.sqrt(shares), again * per_word, distinct * per_word, word_bytes * per_word / 10,
        np.log1p(n_words) / 5, n_words <= 2, counts[:, 2] * per_word])
    return text[keep], size[keep], shapes[keep]


def with_neighbours(text: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    """Features of each line: a constant, its shape and those of the lines around it."""
    before, after = np.zeros_like(shapes), np.zeros_like(shapes)
    joined = text[1:] == text[:-1]
    before[1:][joined] = shapes[:-1][joined]
    after[:-1][joined] = shapes[1:][joined]
    alone = np.zeros((len(text), 2))
    alone[1:, 0] = joined
    alone[:-1, 1] = joined
    return np.column_stack([np.ones(len(text)), shapes, before, after, alone])


def _bounds(text: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(np.diff(text, prepend=-1)), len(text))


@dataclass
class QualityModel:
    """Line field and the curve from share of good text to probability."""

    field: ChainField | None
    curve: np.ndarray
    prior: float

    def good_shares(self, data: np.ndarray, bounds: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per text: length-weighted share of good text, bytes, lines, likelier bad lines."""
        n = len(bounds) - 1
        text, size, shapes = line_shapes(data, bounds)
        if self.field is None:
            lines = np.bincount(text, minlength=n)
            return (np.full(n, self.prior), np.bincount(text, weights=size, minlength=n), lines,
                    np.zeros(n, np.int64))
        good, _ = self.field.marginals(with_neighbours(text, shapes), _bounds(text))
        total = np.bincount(text, weights=size, minlength=n)
        share = np.bincount(text, weights=size * good, minlength=n) / np.maximum(total, 1)
        return (share, total, np.bincount(text, minlength=n),
                np.bincount(text, weights=good < 0.5, minlength=n).astype(np.int64))

    def score(self, share: np.ndarray, size: np.ndarray) -> np.ndarray:
        if self.field is None:
            return np.full(len(share), self.prior)
        odds = _curve_inputs(share, size) @ self.curve
        return np.where(size > 0, sigmoid(odds), 0.0)


def _curve_inputs(share: np.ndarray, size: np.ndarray) -> np.ndarray:
    bounded = np.clip(share, 1e-3, 1 - 1e-3)
    return np.column_stack([np.ones(len(share)), np.log(bounded / (1 - bounded)),
                            np.log1p((1 - share) * size)])


def fit_quality(text: np.ndarray, size: np.ndarray, shapes: np.ndarray, label: np.ndarray
                ) -> QualityModel:
    """Fit on lines in document order; ``label`` is the document's, repeated per line.

    A bad document may hold good lines.  Lines first take their document's
    label; those of bad documents that a model of single lines finds good are
    then relabelled, except the most suspicious line of each document.
    """
    bounds = _bounds(text)
    y = label[bounds[:-1]] if len(text) else np.zeros(0)
    if len(y) == 0 or y.min() == y.max():
        return QualityModel(None, np.zeros(3), float(y.mean()) if len(y) else 0.5)
    x = np.column_stack([np.ones(len(text)), shapes])
    weight = fit_logistic(x, label, 1e-4)
    looks = sigmoid(x @ weight)
    worst = np.repeat(np.minimum.reduceat(looks, bounds[:-1]), np.diff(bounds))
    states = np.where((label == 0) & (looks > 0.5) & (looks > worst), 1, label).astype(np.int64)
    features = with_neighbours(text, shapes)
    field = fit_chain(features, bounds, states)
    good, _ = field.marginals(features, bounds)
    total = np.add.reduceat(size, bounds[:-1])
    share = np.add.reduceat(good * size, bounds[:-1]) / total
    curve = fit_logistic(_curve_inputs(share, total), y, 1e-5)
    return QualityModel(field, curve, float(y.mean()))


def fit_quality_texts(sample: pa.Table) -> QualityModel:
    """Fit on a labelled sample with columns ``text`` and ``y`` (1 for good)."""
    label = sample["y"].to_numpy()
    parts = [(first + text, size, shapes)
             for first, data, bounds in text_chunks(sample["text"].combine_chunks(), CHUNK_BYTES)
             for text, size, shapes in [line_shapes(data, bounds)]]
    if not parts:
        return fit_quality(np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 14)), label)
    text, size, shapes = (np.concatenate(column) for column in zip(*parts, strict=True))
    return fit_quality(text, size, shapes, label[text])


def score_quality(documents: DataFrame, labels: DataFrame, learnable: Column) -> DataFrame:
    """Score every document; learn from the rows of ``labels`` that ``learnable`` admits.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality`` (1 for good).  Returns per document ``doc_id``, ``score`` (0 to
    1), ``good_share`` of its text, ``n_lines`` and ``n_bad_lines``.
    """
    model = fit_quality_texts(labelled_sample(documents, labels, "quality", learnable))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, data, bounds in text_chunks(batch.column(1), CHUNK_BYTES):
                share, size, lines, bad = model.good_shares(data, bounds)
                yield pa.record_batch(
                    [ids.slice(first, len(share)), pa.array(model.score(share, size)),
                     pa.array(share), pa.array(lines), pa.array(bad)],
                    names=["doc_id", "score", "good_share", "n_lines", "n_bad_lines"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, score double, good_share double, n_lines long, n_bad_lines long")


def keep_good(documents: DataFrame, labels: DataFrame, learnable: Column,
              threshold: float = GOOD_FROM) -> DataFrame:
    """The documents that score ``threshold`` or more, with their columns, in one pass."""
    model = fit_quality_texts(labelled_sample(documents, labels, "quality", learnable))
    place = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_chunks(batch.column(place), CHUNK_BYTES):
                share, size, _, _ = model.good_shares(data, bounds)
                good = pa.array(model.score(share, size) >= threshold)
                yield batch.slice(first, len(share)).filter(good)

    return documents.mapInArrow(keep, documents.schema)
