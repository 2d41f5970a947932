"""Array representation of a model bundle's trees, and vectorized inference on a feature batch."""

from collections.abc import Iterable, Iterator, Mapping
from typing import TypedDict

import numpy as np
import pyarrow as pa

# Evaluating a split on a row bitset costs less than 1/128 of traversing one level for all rows.
_SPLITS_PER_LEVEL = 128
# Only pad a tree to a perfect binary tree if that does not increase its size by much.
_MAX_PATHS_PER_NODE = 4

# (feature index, threshold, result for missing values) of the test ``feature < threshold``.
SplitCondition = tuple[int, float, bool]


class Tree(TypedDict):
    """A decision tree with its nodes reindexed contiguously from 0."""

    # One row per split, children before parents: node, feature, yes node, no node, missing node.
    splits: np.ndarray
    thresholds: np.ndarray
    # One value per node; only leaf values are read.
    values: np.ndarray
    depth: int


class FullTree(TypedDict):
    """A perfect binary tree. Bit L of a path index is the split result at level L."""

    # The split condition index of each internal node, ordered by level and then by path prefix.
    asked: np.ndarray
    values: np.ndarray


class Ensemble(TypedDict):
    """Consecutive trees of one forecast step, with the features and split conditions they use."""

    inputs: list[str]
    questions: np.ndarray
    trees: list[Tree | FullTree]


def build_chain(nodes: pa.Table) -> list[Ensemble]:
    """Build one ensemble per step from a bundle's node table, in step order."""
    steps = nodes["step"].to_numpy()
    return [_build_ensemble(nodes.filter(steps == step)) for step in np.unique(steps)]


def predict_chain(
    chain: list[list[Ensemble]], columns: Mapping[str, np.ndarray], num_rows: int
) -> list[np.ndarray]:
    """Predict each step in order, passing earlier predictions on as ``y_step_K`` features."""
    features, predictions = dict(columns), []
    for step, ensembles in enumerate(chain, start=1):
        predictions.append(sum(leaf_values(ensembles, features, num_rows)))
        features[f"y_step_{step}"] = predictions[-1]
    return predictions


def leaf_values(
    ensembles: Iterable[Ensemble], columns: Mapping[str, np.ndarray], num_rows: int
) -> Iterator[np.ndarray]:
    """Yield each tree's leaf value for every row. Absent features and NaN count as missing."""
    for ensemble in ensembles:
        yield from _ensemble_leaf_values(ensemble, columns, num_rows)


def _ensemble_leaf_values(
    ensemble: Ensemble, columns: Mapping[str, np.ndarray], num_rows: int
) -> Iterator[np.ndarray]:
    features = np.array(
        [columns.get(name, np.full(num_rows, np.nan)) for name in ensemble["inputs"]]
    )
    missing_masks = [mask if mask.any() else None for mask in np.isnan(features)]
    has_missing = any(mask is not None for mask in missing_masks)
    condition_bits = np.empty(
        (len(ensemble["questions"]), (num_rows + 7) // 8), np.uint8
    )
    for condition_id, (feature_id, threshold, missing_is_yes) in enumerate(
        ensemble["questions"].tolist()
    ):
        is_below = features[feature_id] < threshold
        if missing_is_yes and missing_masks[feature_id] is not None:
            is_below |= missing_masks[feature_id]
        condition_bits[condition_id] = np.packbits(is_below)

    for tree in ensemble["trees"]:
        is_full = "asked" in tree
        leaves = (
            _compute_paths(tree, condition_bits, num_rows)
            if is_full
            else _descend(tree, features, has_missing)
        )
        yield tree["values"].take(leaves, mode="clip")


def _compute_paths(
    tree: FullTree, condition_bits: np.ndarray, num_rows: int
) -> np.ndarray:
    """Compute each row's path index one level at a time, storing each node's rows as a bitset."""
    num_leaves = len(tree["values"])
    split_bits = condition_bits.take(tree["asked"], axis=0)
    row_bits = np.empty((num_leaves, condition_bits.shape[1]), np.uint8)
    paths = np.zeros(num_rows, np.min_scalar_type(num_leaves - 1))
    row_bits[0] = 0xFF
    for level in range(num_leaves.bit_length() - 1):
        width = 1 << level
        level_bits = row_bits[:width]
        yes_bits = row_bits[width : 2 * width]
        level_bits ^= np.bitwise_and(
            level_bits, split_bits[width - 1 : 2 * width - 1], out=yes_bits
        )
        paths += np.unpackbits(
            np.bitwise_or.reduce(yes_bits), count=num_rows
        ) * paths.dtype.type(width)
    return paths


def _descend(tree: Tree, features: np.ndarray, has_missing: bool) -> np.ndarray:
    """Traverse the tree level by level and return each row's leaf. Leaves point to themselves."""
    num_nodes = len(tree["values"])
    num_rows = features.shape[1]
    split_nodes = tree["splits"][:, 0]
    feature_offsets = np.zeros(num_nodes, np.intp)
    thresholds = np.zeros(num_nodes)
    feature_offsets[split_nodes], thresholds[split_nodes] = (
        tree["splits"][:, 1] * num_rows,
        tree["thresholds"],
    )
    # Each node has three branches: no, yes and missing.
    children = np.repeat(np.arange(num_nodes), 3).reshape(num_nodes, 3)
    children[split_nodes] = tree["splits"][:, [3, 2, 4]]

    row_indices = np.arange(num_rows)
    current_nodes = np.zeros(num_rows, np.intp)
    for _ in range(tree["depth"]):
        values = features.take(feature_offsets.take(current_nodes) + row_indices)
        branches = current_nodes * 3 + (values < thresholds.take(current_nodes))
        current_nodes = children.take(
            branches + 2 * np.isnan(values) if has_missing else branches
        )
    return current_nodes


def _build_ensemble(nodes: pa.Table) -> Ensemble:
    feature = nodes["feature"].combine_chunks().dictionary_encode()
    names = ("tree", "node", "threshold", "yes_node", "no_node", "missing_node", "leaf")
    columns = {name: nodes[name].fill_null(0).to_numpy() for name in names}
    columns["input"] = feature.indices.fill_null(-1).to_numpy()

    order = np.lexsort((columns["node"], columns["tree"]))
    tree_boundaries = np.flatnonzero(np.diff(columns["tree"][order])) + 1
    condition_ids: dict[SplitCondition, int] = {}
    trees = [
        _to_full_tree(
            _build_tree({name: column[indices] for name, column in columns.items()}),
            condition_ids,
        )
        for indices in np.split(order, tree_boundaries)
    ]
    conditions = np.array(list(condition_ids), "i4, f8, ?")
    return Ensemble(
        inputs=feature.dictionary.to_pylist(), questions=conditions, trees=trees
    )


def _to_full_tree(
    tree: Tree, condition_ids: dict[SplitCondition, int]
) -> Tree | FullTree:
    """Pad a tree to a perfect binary tree, adding new split conditions to ``condition_ids``.

    The tree is returned unchanged if it is too deep or sparse, or routes missing values to a
    separate third child.
    """
    num_nodes = len(tree["values"])
    depth = tree["depth"]
    split_nodes, feature_ids, yes, no, missing = tree["splits"].T
    max_paths = min(_SPLITS_PER_LEVEL * depth + 1, _MAX_PATHS_PER_NODE * num_nodes)
    if 2**depth > max_paths or ((missing != yes) & (missing != no)).any():
        return tree

    # A leaf above the last level gets a placeholder condition; both branches point back to it.
    node_conditions = np.zeros(num_nodes, np.int32)
    children = np.tile(np.arange(num_nodes), (2, 1))
    conditions = zip(
        feature_ids.tolist(),
        tree["thresholds"].tolist(),
        (missing == yes).tolist(),
        strict=True,
    )
    node_conditions[split_nodes] = [
        condition_ids.setdefault(condition, len(condition_ids))
        for condition in conditions
    ]
    children[:, split_nodes] = no, yes
    levels = [np.array([0])]
    for _ in range(depth):
        levels.append(children[:, levels[-1]].ravel())
    internal_nodes, leaves = np.split(np.concatenate(levels), [2**depth - 1])
    return FullTree(
        asked=node_conditions[internal_nodes], values=tree["values"][leaves]
    )


def _build_tree(nodes: Mapping[str, np.ndarray]) -> Tree:
    child_ids = np.column_stack(
        [nodes["yes_node"], nodes["no_node"], nodes["missing_node"]]
    )
    splits = np.flatnonzero(nodes["input"] >= 0)
    children = np.searchsorted(nodes["node"], child_ids)
    child_exists = (
        nodes["node"].take(children[splits], mode="clip") == child_ids[splits]
    )
    if nodes["node"][0] != 0 or not child_exists.all():
        raise ValueError("a tree of the model lacks a node")

    depths = np.zeros(len(children), dtype=int)
    frontier = np.array([0])
    while (frontier := frontier[nodes["input"][frontier] >= 0]).size:
        child_depth = depths[frontier[0]] + 1
        if child_depth > len(splits):
            raise ValueError("a tree of the model contains a cycle")
        frontier = np.unique(children[frontier])
        depths[frontier] = child_depth

    splits = splits[np.argsort(-depths[splits])]
    return Tree(
        splits=np.column_stack(
            [splits, nodes["input"][splits], children[splits]]
        ).astype(np.int32),
        thresholds=nodes["threshold"][splits],
        values=nodes["leaf"],
        depth=int(depths.max()),
    )
