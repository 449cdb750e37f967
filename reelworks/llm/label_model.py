"""Estimate how accurate rules are from their votes alone, by expectation-maximisation (Dawid and Skene, 1979).

A rule votes ``GOOD`` or ``BAD``, or abstains, which says nothing. It has one accuracy on good documents and another on
bad ones, because most rules notice only one kind of junk. Votes are taken to be independent given the truth.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

# Before any data, rules are believed to pass nearly all good documents and to catch half of the bad ones. The belief
# counts like the square root of the corpus: too little to bias estimates, enough not to take noise for a class of junk.
_BELIEF_ON_GOOD = 0.98
_BELIEF_ON_BAD = 0.5
_BELIEF_GOOD_SHARE = 0.8
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    good_share: float
    accuracy_on_good: list[float]
    accuracy_on_bad: list[float]

    @classmethod
    def fit(cls, counts: Mapping[tuple[int, ...], int], rules: int) -> LabelModel:
        """Fit to the number of documents that got each pattern of votes."""
        patterns = sorted(counts.items())
        model = cls(
            _BELIEF_GOOD_SHARE, [_BELIEF_ON_GOOD] * rules, [_BELIEF_ON_BAD] * rules
        )
        for _ in range(_MAX_ITERATIONS):
            earlier, model = model, model._improved(patterns)
            if math.dist(earlier._parameters(), model._parameters()) < _TOLERANCE:
                break
        return model

    def probability(self, votes: Sequence[int]) -> float:
        """The posterior probability that a document with these votes is good."""
        evidence = sum(
            self._evidence(rule)[vote + 1] for rule, vote in enumerate(votes)
        )
        return 1 / (1 + math.exp(-self._prior_log_odds() - evidence))

    def probability_column(self, votes: Column) -> Column:
        """``probability`` for a column of vote arrays."""
        evidence = sum(
            F.lit(self._evidence(rule))[votes[rule] + 1]
            for rule in range(len(self.accuracy_on_good))
        )
        return 1 / (1 + F.exp(-self._prior_log_odds() - evidence))

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _evidence(self, rule: int) -> list[float]:
        """The log-odds that the votes ``BAD``, ``ABSTAIN`` and ``GOOD`` add."""
        on_good = self.accuracy_on_good[rule]
        on_bad = self.accuracy_on_bad[rule]
        return [math.log((1 - on_good) / on_bad), 0.0, math.log(on_good / (1 - on_bad))]

    def _parameters(self) -> list[float]:
        return [self.good_share, *self.accuracy_on_good, *self.accuracy_on_bad]

    def _improved(self, patterns: list[tuple[tuple[int, ...], int]]) -> LabelModel:
        total = sum(count for _, count in patterns)
        good = [(votes, count * self.probability(votes)) for votes, count in patterns]
        bad = [
            (votes, count - share)
            for (votes, count), (_, share) in zip(patterns, good, strict=True)
        ]
        belief_count = 2 + math.sqrt(total)

        def rate(hits: float, trials: float, belief: float) -> float:
            return (hits + belief * belief_count) / (trials + belief_count)

        def accuracy(
            weighted: list[tuple[tuple[int, ...], float]],
            rule: int,
            right: int,
            belief: float,
        ) -> float:
            cast = [
                (votes[rule], count)
                for votes, count in weighted
                if votes[rule] != ABSTAIN
            ]
            return rate(
                sum(count for vote, count in cast if vote == right),
                sum(count for _, count in cast),
                belief,
            )

        rules = range(len(self.accuracy_on_good))
        return LabelModel(
            rate(sum(count for _, count in good), total, _BELIEF_GOOD_SHARE),
            [accuracy(good, rule, GOOD, _BELIEF_ON_GOOD) for rule in rules],
            [accuracy(bad, rule, BAD, _BELIEF_ON_BAD) for rule in rules],
        )
