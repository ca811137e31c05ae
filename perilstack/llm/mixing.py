"""Document rates that give each domain its target share of the tokens.

A document belongs to domains softly: a classifier trained on labelled documents
gives its probability of each domain.  A document that is used ``rate`` times adds
``rate * tokens * probability`` expected tokens to each domain.  The rates are the
least-squares fit of these totals to the targets, found by projected gradient steps
from one use of everything.  Mixing repeats documents and drops none, so a step
projects rates onto 1 to ``MOST_USES``, and the goal is the least total at which no domain
has too much.  Misses are weighed by the inverse of how the domains' totals move
together, so that a step of full length is exact unless a rate meets its bound, and
never overshoots.  A step needs only the total per domain, which tasks add up from the
shares and the slopes so far, so nothing is written between steps.

Domains are languages here; any column with labels will do.  Defined cases: a
text without words has no tokens, belongs to the domains evenly and is used
once; a domain without tokens cannot be filled and is left out of the targets;
a domain without a target takes no part in the fit; targets that no rates reach,
as when the classifier can't tell domains apart, are met as closely as ``MOST_USES``
of a document allow; repeated rows are rated alike; without labelled documents, and
for an empty table, every rate is 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilstack.llm.arrays import text_chunks
from perilstack.llm.language import fit_text_model, text_features
from perilstack.session import cut_lineage

TARGETS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
SHARPNESS = 0.5
STEPS = 60
MOST_USES = 100
TOLERANCE = 1e-4


def domain_shares(documents: DataFrame, label: str) -> tuple[list[str], DataFrame]:
    """Domains, and ``doc_id``, ``tokens`` and ``shares`` (probability per domain)."""
    domains, table = fit_text_model(documents, label)
    shared = documents.sparkSession.sparkContext.broadcast(table)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        n = len(weights)
        for batch in batches:
            for first, data, bounds in text_chunks(batch.column(1)):
                text, slot, words = text_features(data, bounds)
                size = len(bounds) - 1
                odds = np.column_stack([np.bincount(text, weights=row[slot], minlength=size)
                                        for row in weights]) if n else np.zeros((size, 0))
                # Features repeat each other's evidence, less so than their number.
                odds *= SHARPNESS / np.sqrt(np.maximum(np.bincount(text, minlength=size), 1))[:, None]
                shares = np.exp(odds - odds.max(axis=1, keepdims=True, initial=-np.inf))
                shares /= shares.sum(axis=1, keepdims=True)
                yield pa.record_batch(
                    [batch.column(0).slice(first, size), pa.array(words),
                     pa.ListArray.from_arrays(pa.array(np.arange(size + 1) * n, pa.int32()),
                                              pa.array(shares.ravel()))],
                    names=["doc_id", "tokens", "shares"])

    return domains, (documents.select(F.col("doc_id").cast("long"), "text")
                     .mapInArrow(classify, "doc_id long, tokens long, shares array<double>"))


def rates_of(shares: np.ndarray, slopes: list[np.ndarray]) -> np.ndarray:
    """Rates of documents (rows) after the given steps."""
    rate = np.ones(len(shares))
    for slope in slopes:
        rate = np.clip(rate - shares @ slope, 1, MOST_USES)
    return rate


def _shares(batch: pa.RecordBatch, n: int) -> np.ndarray:
    return batch["shares"].flatten().to_numpy().reshape(len(batch), n)


def _add_up(shares: DataFrame, n: int, width: int, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over documents of tokens times shares times ``values``, a table of n rows."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n, width))
        for batch in batches:
            own = _shares(batch, n)
            total += (own * batch["tokens"].to_numpy()[:, None]).T @ values(own)
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "total"])

    out = np.zeros(n * width)
    for place, total in (shares.mapInArrow(add, "place long, total double")
                         .groupBy("place").agg(F.sum("total")).collect()):
        out[place] = total
    return out.reshape(n, width)


def fit_rates(shares: DataFrame, domains: list[str], targets: dict[str, float]) -> list[np.ndarray]:
    """The steps whose ``rates_of`` fit the targets, from ``tokens`` and ``shares``."""
    n = len(domains)
    wanted = np.array([targets.get(domain, 0.0) for domain in domains])
    if not wanted.any():
        return []
    together = _add_up(shares, n, n, lambda own: own)
    tokens = together.sum(axis=1)
    wanted[tokens <= 0] = 0
    filled = np.flatnonzero(wanted)
    if not len(filled):
        return []
    wanted = wanted[filled]
    weights = np.linalg.pinv(together[np.ix_(filled, filled)], rcond=1e-9, hermitian=True)
    slopes: list[np.ndarray] = []
    while len(slopes) < STEPS:
        excess = tokens[filled] - wanted * (tokens[filled] / wanted).max()
        if np.abs(excess).max() <= TOLERANCE * tokens[filled].sum():
            break
        slope = np.zeros(n)
        slope[filled] = weights @ excess
        slopes.append(slope)
        tokens = _add_up(shares, n, 1, lambda own: rates_of(own, slopes)[:, None])[:, 0]
    return slopes


def mixing_rates(documents: DataFrame, targets: dict[str, float] = TARGETS, label: str = "lang"
                 ) -> DataFrame:
    """How often to use each document.

    Returns ``doc_id``, ``tokens``, ``shares`` by domain, ``rate``, and ``copies``:
    the rate as a whole number, at least one, rounded up or down by the hash of the id
    so that totals hold on average.
    """
    domains, shares = domain_shares(documents, label)
    shares = cut_lineage(shares)
    slopes = fit_rates(shares, domains, targets)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.where(batch["tokens"].to_numpy() > 0, rates_of(_shares(batch, len(domains)), slopes), 1)
            yield batch.append_column("rate", pa.array(found.round(6)))

    chance = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003, F.lit(0.0))
    named = F.map_from_arrays(F.array(*map(F.lit, domains)).cast("array<string>"), "shares")
    return (shares.mapInArrow(rate, "doc_id long, tokens long, shares array<double>, rate double")
            .select("doc_id", "tokens", named.alias("shares"), "rate",
                    F.floor(F.col("rate") + chance).alias("copies")))
