"""Bounded samples of labelled documents, and logistic regression on them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DOCUMENTS = 10_000
MAX_CHARS = 10_000


def id_hash(column: str = "doc_id") -> Column:
    """CRC-32 of an id written as text, the basis of train and held-out folds."""
    return F.crc32(F.col(column).cast("string"))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, learnable: Column,
                    max_documents: int = MAX_DOCUMENTS, max_chars: int = MAX_CHARS) -> pa.Table:
    """Texts (``text``) and labels (``y``) of labelled documents, on the driver.

    Takes the ``max_documents`` labels with the smallest hash of their id among
    rows that ``learnable`` admits, and of those documents the texts of at most
    ``max_chars`` characters; the two parameters bound the result.  A label row
    that is NULL is ignored, repeated ids count once with the smallest label.
    """
    picked = (labels.where(learnable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min(label).cast("double").alias("y"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    return texts_of(documents, picked, max_chars)


def texts_of(documents: DataFrame, picked: DataFrame, max_chars: int = MAX_CHARS) -> pa.Table:
    """Texts of at most ``max_chars`` characters of the few documents in ``picked``."""
    texts = documents.select("doc_id", "text").where(F.length("text") <= max_chars)
    return (texts.join(F.broadcast(picked), "doc_id").toArrow()
            .sort_by([("doc_id", "ascending"), ("text", "ascending")]))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, rounds: int = 50
                 ) -> np.ndarray:
    """Weights of a penalised logistic regression, by Newton steps; ``y`` may be soft."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = sigmoid(x @ w)
        slope = x.T @ (y - p) / len(y) - penalty * w
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(y) + penalty * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
