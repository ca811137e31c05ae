"""Rates against a plain least-squares solution (all documents are made up)."""

import numpy as np
import pytest

from perilstack.llm.mixing import MOST_USES, fit_rates, mixing_rates, rates_of

SHARES = "doc_id long, tokens long, shares array<double>"


def documents(top: float, n: int = 300, domains: int = 4):
    """Documents with ``top`` as the largest share, in unequal domains."""
    rng = np.random.default_rng(int(top * 100))
    own = rng.choice(domains, n, p=[0.1, 0.5, 0.2, 0.2])
    shares = np.full((n, domains), (1 - top) / (domains - 1))
    shares[np.arange(n), own] = top
    return rng.integers(1, 900, n), shares


@pytest.mark.parametrize("top, targets", [(0.3, [0.26, 0.25, 0.25, 0.24]), (0.6, [0.4, 0.2, 0.2, 0.2]),
                                          (0.97, [0.4, 0.2, 0.2, 0.2]), (1.0, [0.1, 0.1, 0.1, 0.7])])
def test_rates_meet_targets_and_drop_nothing(spark, top, targets):
    tokens, shares = documents(top)
    table = spark.createDataFrame([(i, int(t), s.tolist()) for i, (t, s) in
                                   enumerate(zip(tokens, shares, strict=True))], SHARES).repartition(3)
    rates = rates_of(shares, fit_rates(table, list("abcd"), dict(zip("abcd", targets, strict=True))))
    total = (tokens * rates) @ shares
    assert np.allclose(total / total.sum(), targets, atol=1e-3)
    assert rates.min() >= 1


def test_rates_off_their_bound_are_those_of_least_squares(spark):
    """Where one step is enough, rates are the smallest change, weighed by tokens, that meets the goal."""
    tokens, shares = documents(0.9)
    table = spark.createDataFrame([(i, int(t), s.tolist()) for i, (t, s) in
                                   enumerate(zip(tokens, shares, strict=True))], SHARES)
    now = tokens @ shares
    goal = now * [1.5, 1.0, 1.5, 1.5]
    slopes = fit_rates(table, list("abcd"), dict(zip("abcd", goal / goal.sum(), strict=True)))
    root = np.sqrt(tokens)
    change, *_ = np.linalg.lstsq((shares * root[:, None]).T, goal - now, rcond=None)
    rates = 1 + change / root
    free = rates_of(shares, slopes[:1]) > 1
    assert free.any() and np.allclose(rates_of(shares, slopes[:1])[free], rates[free])


def test_targets_out_of_reach_end_with_bounded_rates(spark):
    tokens, shares = documents(0.3)
    table = spark.createDataFrame([(i, int(t), s.tolist()) for i, (t, s) in
                                   enumerate(zip(tokens, shares, strict=True))], SHARES)
    rates = rates_of(shares, fit_rates(table, list("abcd"), {"a": 0.7, "b": 0.1, "c": 0.1, "d": 0.1}))
    total = (tokens * rates) @ shares
    assert rates.min() >= 1 and rates.max() <= MOST_USES
    assert total[0] / total.sum() > 0.25 > (tokens @ shares / tokens.sum())[0]


def test_tables_without_labels_or_rows_are_used_once(spark):
    docs = spark.createDataFrame([(1, "some words", None), (None, "more words", None), (2, None, None)],
                                 "doc_id long, text string, lang string")
    assert {(r.rate, r.copies) for r in mixing_rates(docs).collect()} == {(1.0, 1)}
    assert mixing_rates(docs.limit(0)).count() == 0
