"""Executor-side work for one boosting pass: route rows through the trees and aggregate by node.

Residuals are quantized to integer multiples of a small unit. Their sums are exact, so they don't
depend on row order or partitioning.
"""

from collections.abc import Callable, Mapping
from functools import lru_cache
from typing import NamedTuple, TypedDict

import numpy as np

BINS = 32
BLOCK_ROWS = 1 << 16
# The quantization unit is about this fraction of a target's stddev. Leaves need a finer unit.
UNIT, FINE_UNITS = 2.0**-8, 1 << 36

# One double packs a bin's residual sum (integer part) and its row count (fractional bits).
_COUNT_BITS = 17
_MAX_UNITS = 1 << 18
# Two features are aggregated together if their joint histogram has at least this many rows per cell.
_ROWS_PER_JOINT_CELL = 1.5
_MAX_CACHED_PAIRS = 64
# Up to this many splits per level, evaluating each on all rows is faster than a per-row lookup.
_MAX_SEQUENTIAL_SPLITS = 20

# (tree index, step index), both zero-based.
TreeKey = tuple[int, int]
Sums = dict[TreeKey, list[np.ndarray]]


class Block(TypedDict):
    """A block of rows as of a given pass: key hashes, bins by feature and residuals by step."""

    keys: np.ndarray
    bins: np.ndarray
    residuals: dict[int, np.ndarray]
    # For each unfinished tree, the node that each row has reached.
    places: dict[TreeKey, np.ndarray]
    now: int


class Routes(TypedDict):
    """A tree's current structure. Rows go to ``lefts``, or ``lefts + 1`` if their bin exceeds ``cuts``."""

    inputs: np.ndarray
    cuts: np.ndarray
    lefts: np.ndarray
    values: np.ndarray
    # The nodes that were split at each level.
    levels: tuple[np.ndarray, ...]
    # The nodes to split next, the sampled features, and the hash salt for row sampling.
    open: np.ndarray
    drawn: np.ndarray
    salt: np.uint64


class TrainingPass(NamedTuple):
    """The plan for pass ``now``, in which each step's tree ``now - level`` has ``level`` split levels."""

    now: int
    depth: int
    row_share: float
    units: list[float]
    trees: Mapping[TreeKey, Routes]


def advance_block(block: Block, plan: TrainingPass) -> Block:
    """Advance a block to the given pass, subtracting finished trees' predictions from the residuals."""
    residuals = dict(block["residuals"])
    node_ids_by_tree = {}
    roots = np.zeros(len(block["keys"]), np.uint8)
    for (tree_idx, step), tree in plan.trees.items():
        if step not in residuals:
            continue
        node_ids = block["places"].get((tree_idx, step), roots)
        node_ids = node_ids.astype(np.min_scalar_type(len(tree["lefts"])))
        for parents in tree["levels"][
            max(block["now"] - tree_idx, 0) : plan.now - tree_idx
        ]:
            _descend(block["bins"], tree, parents, node_ids)
        if plan.now - tree_idx > plan.depth:
            leaf_values = _take_clipped(tree["values"], node_ids)
            residuals[step] = np.subtract(residuals[step], leaf_values, out=leaf_values)
        else:
            node_ids_by_tree[tree_idx, step] = node_ids
    return block | {"residuals": residuals, "places": node_ids_by_tree, "now": plan.now}


def measured(block: Block, plan: TrainingPass) -> Sums:
    """Compute histograms for growing trees and leaf sums for fully grown trees.

    Each tree's residuals account for all earlier trees, using unfinished ones at their current depth.
    """
    bins, sums = block["bins"], {}
    sample_threshold = np.uint64(int(plan.row_share * 2**64) - 1)

    @lru_cache(_MAX_CACHED_PAIRS)
    def get_joint_bins(feature_a: int, feature_b: int) -> np.ndarray:
        return bins[feature_a] * np.uint16(BINS) + bins[feature_b]

    for step, residuals in block["residuals"].items():
        # The unit is a power of two, so scaling introduces no rounding error.
        scaled_residuals = residuals * (1 / plan.units[step])
        for tree_idx in sorted(
            tree_idx for tree_idx, tree_step in block["places"] if tree_step == step
        ):
            tree = plan.trees[tree_idx, step]
            node_ids = block["places"][tree_idx, step]
            is_sampled = block["keys"] * tree["salt"] <= sample_threshold
            if plan.now - tree_idx == plan.depth:
                sums[tree_idx, step] = _leaf_sums(
                    len(tree["lefts"]), node_ids, is_sampled, scaled_residuals
                )
            else:
                sums[tree_idx, step] = _histograms(
                    bins, get_joint_bins, tree, node_ids, is_sampled, scaled_residuals
                )
            if tree["levels"]:
                scaled_residuals -= _take_clipped(
                    tree["values"] / plan.units[step], node_ids
                )
    return sums


def add_sums(left: list[np.ndarray], right: list[np.ndarray]) -> list[np.ndarray]:
    """Add two sets of partial sums for the same tree."""

    def add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        total = np.add(a, b, dtype=f"i{min(2 * max(a.itemsize, b.itemsize), 8)}")
        # Histograms of deep levels are large and rarely need 64-bit integers.
        return _downcast(total) if total.ndim > 1 and total.itemsize == 8 else total

    return list(map(add, left, right))


def _descend(
    bins: np.ndarray, tree: Routes, parents: np.ndarray, node_ids: np.ndarray
) -> None:
    """Route rows from one level's split nodes to their children, updating ``node_ids`` in place."""
    features = tree["inputs"]
    split_bins = tree["cuts"]
    lefts = tree["lefts"].astype(node_ids.dtype)
    if len(parents) <= _MAX_SEQUENTIAL_SPLITS:
        for node in parents.tolist():
            goes_right = (bins[features[node]] > split_bins[node]).view(np.uint8)
            node_ids += (goes_right + (lefts[node] - node)) * (node_ids == node).view(
                np.uint8
            )
        return
    nodes = node_ids.astype(np.intp)
    offsets = _take_clipped(features.astype(np.intp) * len(node_ids), nodes)
    offsets += np.arange(len(node_ids))
    np.add(
        _take_clipped(lefts, nodes),
        _take_clipped(bins, offsets) > _take_clipped(split_bins, nodes),
        out=node_ids,
    )


def _histograms(
    bins: np.ndarray,
    get_joint_bins: Callable[[int, int], np.ndarray],
    tree: Routes,
    node_ids: np.ndarray,
    is_sampled: np.ndarray,
    scaled_residuals: np.ndarray,
) -> list[np.ndarray]:
    """Compute row counts and quantized residual sums by bin, sampled feature and open node."""
    open_nodes = tree["open"]
    features = tree["drawn"].tolist()
    if len(open_nodes) == 0:
        return [np.zeros((BINS, len(features), 0), np.int8)] * 2
    packed = np.rint(scaled_residuals)
    packed.clip(-_MAX_UNITS, _MAX_UNITS, out=packed)
    packed += 2.0**-_COUNT_BITS

    # Slot 0 collects excluded rows and is discarded.
    first_node = int(open_nodes[0])
    num_slots = len(tree["lefts"]) - int(open_nodes[0]) + 1
    slots = (node_ids - first_node + 1) * (is_sampled & (node_ids >= first_node)).view(
        np.uint8
    )
    num_cells = BINS * num_slots
    index_type = np.min_scalar_type(BINS * num_cells).type

    # Pair adjacent features when both are sampled, so that trees share most cached pairs.
    order = sorted(range(len(features)), key=lambda i: features[i] ^ 1 not in features)
    num_paired = (
        len(features) // 2 * 2
        if len(node_ids) >= _ROWS_PER_JOINT_CELL * BINS * num_cells
        else 0
    )
    totals = np.empty((len(features), num_slots, BINS))
    ones = np.ones(BINS)
    offsets = slots * index_type(BINS)
    joint_offsets = offsets * index_type(BINS)
    for idx_a, idx_b in zip(order[:num_paired:2], order[1:num_paired:2], strict=True):
        cells = joint_offsets + get_joint_bins(features[idx_a], features[idx_b])
        joint_hist = np.bincount(cells, packed, BINS * num_cells)
        totals[idx_a] = (joint_hist.reshape(num_cells, BINS) @ ones).reshape(
            num_slots, BINS
        )
        totals[idx_b] = ones @ joint_hist.reshape(num_slots, BINS, BINS)
    for i in order[num_paired:]:
        totals[i] = np.bincount(offsets + bins[features[i]], packed, num_cells).reshape(
            num_slots, BINS
        )

    totals = totals.take(open_nodes - first_node + 1, axis=1, mode="clip")
    totals *= 1 << _COUNT_BITS
    totals = totals.transpose(2, 0, 1).astype(np.int64, order="C")
    return [
        _downcast(totals & ((1 << _COUNT_BITS) - 1)),
        _downcast(totals >> _COUNT_BITS),
    ]


def _leaf_sums(
    num_nodes: int,
    node_ids: np.ndarray,
    is_sampled: np.ndarray,
    scaled_residuals: np.ndarray,
) -> list[np.ndarray]:
    """Compute each node's total and sampled row counts, and sampled residual sum in whole and fine units."""
    cells = (node_ids * np.min_scalar_type(2 * num_nodes).type(2) + is_sampled).astype(
        np.intp
    )
    whole_units = np.rint(scaled_residuals)
    counts, whole_units, fine_units = (
        np.bincount(cells, weights, 2 * num_nodes)
        .astype(np.int64)
        .reshape(num_nodes, 2)
        .T
        for weights in (
            None,
            whole_units,
            np.rint((scaled_residuals - whole_units) * FINE_UNITS),
        )
    )
    return [
        counts.sum(axis=0),
        counts[1],
        whole_units[1] + fine_units[1] // FINE_UNITS,
        fine_units[1] % FINE_UNITS,
    ]


def _take_clipped(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take values at indices known to be in range. Clipping is much faster than bounds checking."""
    return values.take(indices, mode="clip")


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(
        np.min_scalar_type(min(values.min(initial=0), ~values.max(initial=0)))
    )
