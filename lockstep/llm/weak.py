"""Weak supervision: several labelers vote or abstain, and their votes are weighed by reliability.

Spark counts how often each combination of votes occurs (at most ``3 ** labelers`` rows, whatever
the corpus size). Expectation-maximisation on that small table estimates, for both classes, how
often each labeler says yes, no or nothing. The result goes back to Spark as a plain expression,
so every row is scored inside the query.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

YES, NO, ABSTAIN = 1, -1, 0
# Assumed shares of each vote among positive and among negative rows, and their weight.
EXPECTED = {YES: (0.6, 0.4), NO: (0.005, 0.2), ABSTAIN: (0.395, 0.4)}
BELIEF = 0.1


@dataclass(frozen=True)
class VoteModel:
    """Share of the positive class, and log-likelihood ratios per labeler and vote."""

    prior: float
    weights: dict[str, dict[int, float]]

    def log_odds(self) -> Column:
        total = F.lit(math.log(self.prior / (1 - self.prior)))
        for name, by_vote in self.weights.items():
            total = total + F.when(F.col(name) == YES, by_vote[YES]).when(
                F.col(name) == NO, by_vote[NO]
            ).otherwise(by_vote[ABSTAIN])
        return total

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.log_odds()))


def vote_counts(votes: DataFrame, labelers: Sequence[str]) -> list[tuple[tuple[int, ...], int]]:
    """Rows per combination of votes, in a fixed order."""
    rows = votes.groupBy(*labelers).agg(F.count(F.lit(1)).alias("rows_with_votes")).collect()
    return sorted((tuple(int(r[name]) for name in labelers), int(r["rows_with_votes"])) for r in rows)


def fit_votes(
    counts: Sequence[tuple[tuple[int, ...], int]], labelers: Sequence[str], rounds: int = 100
) -> VoteModel:
    """Estimate labeler reliabilities by expectation-maximisation.

    Labelers are assumed to be better than chance, which tells the two classes apart and keeps the
    estimate from settling on some other split of the rows. ``EXPECTED`` states the assumption as
    shares of votes per class, and it weighs as much as ``BELIEF`` times the rows. The first guess
    takes a combination as negative on any objection. Without rows the model answers one half for
    everything.
    """
    total = sum(n for _, n in counts)
    if not total:
        return VoteModel(0.5, {name: {YES: 0.0, NO: 0.0, ABSTAIN: 0.0} for name in labelers})
    belief = [0.01 if NO in v else 0.99 if YES in v else 0.5 for v, _ in counts]
    prior, weights = 0.5, {}
    for _ in range(rounds):
        positive = sum(p * n for p, (_, n) in zip(belief, counts))
        prior = (positive + 1) / (total + 2)
        assumed = BELIEF * total + 1
        weights = {}
        for k, name in enumerate(labelers):
            weights[name] = {}
            for vote, (if_positive, if_negative) in EXPECTED.items():
                yes = sum(p * n for p, (v, n) in zip(belief, counts) if v[k] == vote)
                no = sum((1 - p) * n for p, (v, n) in zip(belief, counts) if v[k] == vote)
                weights[name][vote] = math.log((yes + if_positive * assumed) / (positive + assumed)) - math.log(
                    (no + if_negative * assumed) / (total - positive + assumed)
                )
        start = math.log(prior / (1 - prior))
        new = [sigmoid(start + sum(weights[name][v[k]] for k, name in enumerate(labelers))) for v, _ in counts]
        moved = max(abs(a - b) for a, b in zip(new, belief))
        belief = new
        if moved < 1e-6:
            break
    return VoteModel(prior, weights)


def sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, x))))
