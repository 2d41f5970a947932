"""Boosting hyperparameters and level-wise tree growth from aggregated histograms."""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from barloom.models.histograms import BINS, FINE_UNITS, Routes

# A gain below this fraction of the unsplit score is treated as rounding error.
_MIN_RELATIVE_GAIN = 1e-6


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for boosting one step with squared error loss, starting from the target mean.

    Each tree subsamples rows and features independently. A leaf whose n sampled rows have the
    residual sum G gets the value ``rate * sign(G) * max(|G| - l1, 0) / (n + l2)``.
    """

    trees: int
    depth: int
    rate: float
    row_share: float = 1.0
    input_share: float = 1.0
    l1: float = 0.0
    l2: float = 0.0
    seed: int = 42

    def __post_init__(self):
        fractions_valid = 0 < self.row_share <= 1 and 0 < self.input_share <= 1
        signs_valid = (
            min(self.trees, self.rate) > 0 and min(self.depth, self.l1, self.l2) >= 0
        )
        if not (fractions_valid and signs_valid):
            raise ValueError(f"these settings are out of range: {self}")

    def shrunk(self, sums: np.ndarray, unit: float = 1.0) -> np.ndarray:
        """Apply L1 soft thresholding to residual sums expressed in multiples of ``unit``."""
        return (
            sums - np.clip(sums, -self.l1 / unit, self.l1 / unit) if self.l1 else sums
        )

    def weight(self, counts: np.ndarray) -> np.ndarray:
        """Add the L2 penalty to row counts. The result is never zero."""
        return counts + (self.l2 or float(np.finfo(np.float32).tiny))


# Presets selected by the 'regularized' experiment factor.
REGULARIZED = BoostingParams(
    trees=100, depth=6, rate=0.05, row_share=0.8, input_share=0.8, l1=0.01, l2=1
)
UNREGULARIZED = BoostingParams(trees=500, depth=10, rate=0.05)


class Splits(NamedTuple):
    """A level's best splits. ``nodes`` and ``inputs`` index the open nodes and sampled features."""

    nodes: np.ndarray
    inputs: np.ndarray
    cuts: np.ndarray
    child_rows: np.ndarray
    child_units: np.ndarray


def find_best_splits(
    params: BoostingParams, unit: float, count_hist: np.ndarray, sum_hist: np.ndarray
) -> Splits:
    """Find each open node's best split from its feature histograms, skipping nodes with no gain."""

    def score(counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
        thresholded = params.shrunk(sums.astype(np.float32), unit)
        return thresholded**2 / params.weight(counts.astype(np.float32))

    (num_bins, num_features, num_nodes), left_counts, left_sums = (
        count_hist.shape,
        _cumulative_sums(count_hist),
        _cumulative_sums(sum_hist),
    )
    right_counts = left_counts[-1] - left_counts
    right_sums = left_sums[-1] - left_sums
    scores = (score(left_counts, left_sums) + score(right_counts, right_sums)).reshape(
        num_bins * num_features, num_nodes
    )

    # The last threshold leaves the right child empty, so it gives the score of the unsplit node.
    split_nodes = np.flatnonzero(
        scores.max(axis=0) > scores[-1] * (1 + _MIN_RELATIVE_GAIN)
    )
    split_bins, split_features = np.divmod(
        scores.argmax(axis=0)[split_nodes], num_features
    )
    best_idx = (split_bins, split_features, split_nodes)
    child_counts = np.column_stack(
        [left_counts[best_idx], right_counts[best_idx]]
    ).ravel()
    child_units = np.column_stack([left_sums[best_idx], right_sums[best_idx]]).ravel()
    return Splits(split_nodes, split_features, split_bins, child_counts, child_units)


class GrowingTree:
    """A tree that grows by one level per call to ``split`` and is finalized by ``finish``."""

    def __init__(
        self, params: BoostingParams, number: int, step: int, inputs: int, unit: float
    ):
        self._boosting, self._unit = params, unit
        rng = np.random.default_rng([params.seed, step, number])
        sampled_features = rng.permutation(inputs)[
            : max(1, int(params.input_share * inputs))
        ]
        self.routes = Routes(
            **_make_leaves(np.arange(1), np.zeros(1)),
            levels=(),
            open=np.arange(1),
            drawn=np.sort(sampled_features),
            salt=rng.integers(1 << 64, dtype=np.uint64) | 1,
        )

    def split(self, splits: Splits) -> None:
        """Add one level to the tree. Open nodes without a split remain leaves."""
        routes, (split_nodes, split_features, split_bins, child_counts, child_units) = (
            self.routes,
            splits,
        )
        parents = routes["open"][split_nodes]
        child_sums = child_units * self._unit

        children = len(routes["lefts"]) + np.arange(len(child_counts))
        leaves = _make_leaves(children, self._value(child_counts, child_sums))
        updates = {
            name: np.concatenate([routes[name], values])
            for name, values in leaves.items()
        }
        updates["inputs"][parents], updates["cuts"][parents] = (
            routes["drawn"][split_features],
            split_bins,
        )
        updates["lefts"][parents] = children[::2]
        levels = (
            *routes["levels"],
            parents.astype(np.min_scalar_type(len(routes["lefts"]))),
        )
        self.routes = (
            routes | updates | {"levels": levels, "open": children[child_counts > 1]}
        )

    def finish(self, *leaf_sums: np.ndarray) -> dict[str, np.ndarray]:
        """Set the leaf values from their exact sums and return statistics for every node."""
        stats = np.stack(leaf_sums)
        lefts = self.routes["lefts"]
        for parents in reversed(self.routes["levels"]):
            stats[:, parents] = stats[:, lefts[parents]] + stats[:, lefts[parents] + 1]
        train_counts, sampled_counts, whole_units, fine_units = stats
        sums = (whole_units + fine_units / FINE_UNITS) * self._unit
        self.routes = self.routes | {
            "values": self._value(sampled_counts, sums),
            "open": np.arange(0),
        }
        return {
            "train_rows": train_counts,
            "sampled_rows": sampled_counts,
            "residual_sum": sums,
        }

    def _value(self, counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
        return (
            self._boosting.rate
            * self._boosting.shrunk(sums)
            / self._boosting.weight(counts)
        )


def _cumulative_sums(histogram: np.ndarray) -> np.ndarray:
    """Compute prefix sums over bins. Adding whole slices is several times faster than ``cumsum``."""
    sums = histogram.astype(np.int32 if histogram.itemsize < 4 else np.int64)
    for previous, current in pairwise(sums):
        current += previous
    return sums


def _make_leaves(node_ids: np.ndarray, values: np.ndarray) -> dict[str, np.ndarray]:
    """Create leaf nodes, which point to themselves and have a threshold that no bin exceeds."""
    return {
        "inputs": np.zeros(len(node_ids), np.int16),
        "cuts": np.full(len(node_ids), BINS, np.uint8),
        "lefts": node_ids.astype(np.int32),
        "values": values,
    }
