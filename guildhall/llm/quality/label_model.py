"""Estimate rule accuracies from their agreement alone, using expectation-maximisation (EM).

The model follows Ratner et al., "Data Programming" (2016): a document is good with some prior
probability and, given the true label, each non-abstaining rule is correct with its own probability.
Documents with the same votes are interchangeable, so fitting needs only a count per vote pattern.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from guildhall.llm.quality.rules import ABSTAIN, GOOD

# Priors, and their strength as a pseudo-count of documents.
ASSUMED_ACCURACY = 0.8
ASSUMED_GOOD_SHARE = 0.6
ASSUMED_TEXTS = 10
# Clamp accuracies so that no rule is worse than chance (which would flip the labels) or certain.
LOWEST_ACCURACY, HIGHEST_ACCURACY = 0.5, 0.99
MOST_ITERATIONS, TOLERANCE = 200, 1e-8

VotePatternCounts = Mapping[tuple[int, ...], int]


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: tuple[float, ...]

    @classmethod
    def fit(cls, pattern_counts: VotePatternCounts, rule_count: int) -> Self:
        """Fit the model to the document count of each vote pattern."""
        model = cls(ASSUMED_GOOD_SHARE, (ASSUMED_ACCURACY,) * rule_count)
        for _ in range(MOST_ITERATIONS):
            model, previous_model = model._improved(pattern_counts), model
            if math.dist(model._weights(), previous_model._weights()) < TOLERANCE:
                break
        return model

    def probability(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability that a document with these votes is good."""
        return 1 / (1 + F.exp(-F.lit(self._log_odds(votes))))

    def _weights(self) -> list[float]:
        return [math.log(p / (1 - p)) for p in (self.good_share, *self.accuracies)]

    def _log_odds(self, votes: Sequence[Column] | Sequence[int]) -> Column | float:
        prior, *weights = self._weights()
        return sum(
            (vote * weight for vote, weight in zip(votes, weights, strict=True)), prior
        )

    def _improved(self, pattern_counts: VotePatternCounts) -> Self:
        """Run one EM step: compute each pattern's expected good count, then refit the model."""
        total_good = 0.0
        correct_counts = [0.0] * len(self.accuracies)
        vote_counts = [0] * len(self.accuracies)
        for votes, doc_count in sorted(pattern_counts.items()):
            expected_good = doc_count / (1 + math.exp(-self._log_odds(votes)))
            total_good += expected_good
            for rule_idx, vote in enumerate(votes):
                if vote != ABSTAIN:
                    correct_counts[rule_idx] += (
                        expected_good if vote == GOOD else doc_count - expected_good
                    )
                    vote_counts[rule_idx] += doc_count
        accuracies = (
            max(
                _smoothed_accuracy(successes, trials, ASSUMED_ACCURACY), LOWEST_ACCURACY
            )
            for successes, trials in zip(correct_counts, vote_counts, strict=True)
        )
        good_share = _smoothed_accuracy(
            total_good, sum(pattern_counts.values()), ASSUMED_GOOD_SHARE
        )
        return type(self)(good_share, tuple(accuracies))


def _smoothed_accuracy(successes: float, trials: int, prior: float) -> float:
    return min(
        (successes + prior * ASSUMED_TEXTS) / (trials + ASSUMED_TEXTS), HIGHEST_ACCURACY
    )
