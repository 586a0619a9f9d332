"""Estimate match probabilities for candidate pairs without labelled data (Fellegi and Sunter, 1969; Winkler, 1988).

Pairs are modelled as a mixture of matches and non-matches. Within each class the comparisons are independent, each with
its own agreement probability, and the mixture is fitted by expectation maximisation (EM). EM needs only the frequency
of each agreement pattern, so the pairs are counted once and the iteration runs on that small table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, when

from hearthline.execution import collect_summary

MAX_PATTERNS = 100_000
_MAX_ITERATIONS = 2000
_TOLERANCE = 1e-10
# Prior agreement probabilities for matches and non-matches, weighted by a pseudocount of pairs. The prior determines
# which class represents matches, and keeps every probability strictly between 0 and 1.
_PRIOR_PROBABILITIES = np.array([[0.9], [0.1]])
_PRIOR_PSEUDOCOUNT = 2.0


@dataclass(frozen=True)
class MatchWeights:
    """The share of pairs that match, and each comparison's m-probability (``if_match``) and u-probability (``if_not``)."""

    match_share: float
    if_match: dict[str, float]
    if_not: dict[str, float]

    def probability(self) -> Column:
        """Return a pair's match probability from its boolean comparison columns. Nulls count as disagreement."""
        log_odds = lit(log(self.match_share / (1 - self.match_share)))
        for name, m_prob in self.if_match.items():
            agree_weight = log(m_prob / self.if_not[name])
            disagree_weight = log((1 - m_prob) / (1 - self.if_not[name]))
            log_odds += when(col(name), agree_weight).otherwise(disagree_weight)
        return 1 / (1 + exp(-log_odds))


def fit_match_weights(pairs: DataFrame, comparisons: Sequence[str]) -> MatchWeights:
    """Fit the mixture model to the boolean ``comparisons`` columns. At least three are needed for identifiability."""
    patterns = pairs.fillna(False, list(comparisons)).groupBy(*comparisons).count()
    rows = sorted(collect_summary(patterns, MAX_PATTERNS, "patterns of comparisons"))
    frequency_table = np.array(rows, float).reshape(-1, len(patterns.columns))
    agreements = frequency_table[:, :-1]
    counts = frequency_table[:, -1]
    class_shares, probs = np.array([0.1, 0.9]), np.repeat(
        _PRIOR_PROBABILITIES, len(comparisons), axis=1
    )
    for _ in range(_MAX_ITERATIONS):
        joint = class_shares[:, None] * np.where(
            agreements, probs[:, None], 1 - probs[:, None]
        ).prod(axis=2)
        expected_counts = counts * joint / joint.sum(axis=0)
        class_sizes = expected_counts.sum(axis=1) + _PRIOR_PSEUDOCOUNT
        previous_probs = probs
        class_shares, probs = (
            class_sizes / class_sizes.sum(),
            (expected_counts @ agreements + _PRIOR_PSEUDOCOUNT * _PRIOR_PROBABILITIES)
            / class_sizes[:, None],
        )
        if np.abs(probs - previous_probs).max() < _TOLERANCE:
            break
    m_probs, u_probs = (
        dict(zip(comparisons, row, strict=True)) for row in probs.tolist()
    )
    return MatchWeights(float(class_shares[0]), m_probs, u_probs)
