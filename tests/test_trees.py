"""Test evaluation of randomly shaped trees against a reference traversal."""

import numpy as np
import pyarrow as pa
import pytest

from barloom.models.trees import leaf_values, build_chain


def random_nodes(rng, tree_id, depth, node_id=0):
    children = {"yes_node": 2 * node_id + 1, "no_node": 2 * node_id + 2}
    is_split = depth > 0 and rng.random() < 0.85
    yield children | {
        **{"step": 1, "tree": tree_id, "node": node_id, "leaf": rng.random()},
        "feature": "ab"[rng.integers(2)] if is_split else None,
        "threshold": float(rng.integers(4)),
        "missing_node": 2 * node_id + int(rng.integers(1, 3)),
    }
    for child_id in children.values() if is_split else ():
        yield from random_nodes(rng, tree_id, depth - 1, child_id)


@pytest.mark.parametrize("depth", [2, 6, 9, 11])
def test_split_conditions_are_deduplicated_and_leaf_values_match_reference(depth):
    rng = np.random.default_rng(depth)
    trees = [
        {row["node"]: row for row in random_nodes(rng, n, depth)} for n in range(12)
    ]
    columns = {name: rng.choice([0, 1, 1.5, 3, np.inf, np.nan], 75) for name in "ab"}

    def traverse_tree(tree, row_idx):
        node = tree[0]
        while node["feature"]:
            value = columns[node["feature"]][row_idx]
            branch = (
                "missing"
                if np.isnan(value)
                else "yes" if value < node["threshold"] else "no"
            )
            node = tree[node[f"{branch}_node"]]
        return node["leaf"]

    chain = build_chain(
        pa.Table.from_pylist([node for tree in trees for node in tree.values()])
    )
    assert len(chain[0]["questions"]) <= 2 * 4 * 2
    actual = [values.tolist() for values in leaf_values(chain, columns, 75)]
    assert actual == [
        [traverse_tree(tree, row_idx) for row_idx in range(75)] for tree in trees
    ]
