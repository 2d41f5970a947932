"""Recursive reference implementation of interpolated modified Kneser-Ney for testing the models."""

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from statistics import fmean

from barloom.llm.kneser_ney import END, START


class ReferenceModel:
    """An n-gram language model fitted on symbol sequences."""

    def __init__(
        self, sequences: Sequence[Sequence[int]], order: int, alphabet_size: int
    ):
        self.order, self.alphabet = order, alphabet_size
        counts = Counter(
            ngram for symbols in sequences for ngram in self.grams(symbols)
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[length] = [
                0,
                *(_discount(Counter(counts.values()), n) for n in (1, 2, 3)),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, symbols: Sequence[int]) -> list[tuple]:
        """Return the n-grams ending at each symbol and at the end marker."""
        padded = [START] * (self.order - 1) + [*map(int, symbols), END]
        return [tuple(padded[n : n + self.order]) for n in range(len(symbols) + 1)]

    def probability(self, ngram: tuple) -> float:
        """Return the probability of the n-gram's last symbol given its context."""
        lower_order_prob = (
            self.probability(ngram[1:]) if ngram[1:] else 1 / self.alphabet
        )
        if not (successor_counts := self.followers.get(ngram[:-1])):
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = successor_counts.get(ngram[-1], 0)
        backoff_mass = sum(
            discounts[min(frequency, 3)] for frequency in successor_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(successor_counts.values())

    def cross_entropy(self, symbols: Sequence[int]) -> float:
        """Return the cross-entropy in nats per predicted symbol."""
        return -fmean(
            math.log(self.probability(ngram)) for ngram in self.grams(symbols)
        )


def _discount(count_of_counts: Counter, count: int) -> float:
    if not count_of_counts[1] or not count_of_counts[count]:
        return count / 2
    ratio = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
    estimate = (
        count
        - (count + 1) * ratio * count_of_counts[count + 1] / count_of_counts[count]
    )
    return estimate if 0 < estimate < count else count / 2
