"""Estimate the accuracy of labelling rules from their agreement, without ground-truth labels.

Implements the Dawid-Skene model (1979): rules vote independently given the document's true class,
each with one accuracy on good documents and another on bad ones. Abstentions carry no information.
Expectation-maximisation (EM) needs only the count of each vote combination.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

# Each rule triples the number of vote combinations that may be collected to the driver.
MAX_RULES = 12

# Priors for the model parameters, and their weight as a pseudo-count of documents.
_PRIOR_GOOD_SHARE = 0.7
_PRIOR_ON_GOOD = 0.95
_PRIOR_ON_BAD = 0.6
_PRIOR_DOCUMENTS = 10
_TOLERANCE = 1e-7

Votes = tuple[int, ...]


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and bad documents."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, votes: Sequence[Column]) -> LabelModel:
        """Fit the model to the votes on all rows of ``df`` in a single scan."""
        if not 0 < len(votes) <= MAX_RULES:
            raise ValueError(f"there must be 1 to {MAX_RULES} rules")
        vote_counts = sorted(df.groupBy(*votes).count().collect())
        return cls.from_counts(
            {tuple(row[:-1]): row[-1] for row in vote_counts}, len(votes)
        )

    @classmethod
    def from_counts(cls, counts: Mapping[Votes, int], n_rules: int) -> LabelModel:
        """Fit the model to vote combination counts, running EM until convergence."""
        model = cls(
            _PRIOR_GOOD_SHARE, (_PRIOR_ON_GOOD,) * n_rules, (_PRIOR_ON_BAD,) * n_rules
        )
        while True:
            previous, model = model, model._improved(counts)
            if math.dist(previous._parameters, model._parameters) < _TOLERANCE:
                return model

    def probability(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability that a document with these votes is good."""
        log_odds = F.lit(_logit(self.good_share))
        for rule, vote in enumerate(votes):
            log_ratio = F.when(vote == GOOD, self._evidence(rule, GOOD))
            log_odds += log_ratio.when(
                vote == BAD, self._evidence(rule, BAD)
            ).otherwise(0.0)
        return 1 / (1 + F.exp(-log_odds))

    @property
    def _parameters(self) -> tuple[float, ...]:
        return self.good_share, *self.on_good, *self.on_bad

    def _evidence(self, rule: int, vote: int) -> float:
        """Return the log-likelihood ratio of a vote, good versus bad."""
        if vote == GOOD:
            return math.log(self.on_good[rule] / (1 - self.on_bad[rule]))
        if vote == BAD:
            return math.log((1 - self.on_good[rule]) / self.on_bad[rule])
        return 0.0

    def _improved(self, counts: Mapping[Votes, int]) -> LabelModel:
        """Run one EM step, clamping rules to at least chance accuracy to avoid label switching."""
        good_counts, bad_counts = {}, {}
        for votes, count in counts.items():
            log_ratio = sum(
                self._evidence(rule, vote) for rule, vote in enumerate(votes)
            )
            good_counts[votes] = count / (
                1 + math.exp(-_logit(self.good_share) - log_ratio)
            )
            bad_counts[votes] = count - good_counts[votes]
        rules = range(len(self.on_good))
        sensitivity = [
            max(_accuracy(good_counts, rule, GOOD, _PRIOR_ON_GOOD), 0.5)
            for rule in rules
        ]
        specificity = [
            max(_accuracy(bad_counts, rule, BAD, _PRIOR_ON_BAD), 1 - sensitivity[rule])
            for rule in rules
        ]
        good_share = _smoothed_rate(
            sum(good_counts.values()), sum(counts.values()), _PRIOR_GOOD_SHARE
        )
        return LabelModel(good_share, tuple(sensitivity), tuple(specificity))


def _accuracy(
    expected_counts: Mapping[Votes, float], rule: int, label: int, prior: float
) -> float:
    n_correct = sum(
        count for votes, count in expected_counts.items() if votes[rule] == label
    )
    n_votes = sum(
        count for votes, count in expected_counts.items() if votes[rule] != ABSTAIN
    )
    return _smoothed_rate(n_correct, n_votes, prior)


def _smoothed_rate(count: float, total: float, prior: float) -> float:
    return (count + prior * _PRIOR_DOCUMENTS) / (total + _PRIOR_DOCUMENTS)


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
