"""Test scoring against a reference tree traversal and fitted models on held-out data."""

import math
from dataclasses import replace
from unittest import mock

import pytest
from pyspark.sql import functions as F
from barloom.models.bundles import build_bundle
from barloom.models.growth import REGULARIZED
from barloom.models.scoring import predict, predict_by_row
from barloom.models.trees import build_chain
from barloom.operators.cleaning import clean_panel
from barloom.operators.targets import build_supervised, prediction_names
from barloom.session import checkpoint_dataframe, create_literal_dataframe
from barloom.sources.schemas import TREE_NODES
from tests.builders import make_feed, random_walk, collect_sorted

FAST_BOOSTING_PARAMS = replace(REGULARIZED, trees=4, depth=3)


@pytest.fixture(scope="module")
def rows(spark):
    bars = make_feed(
        spark, {"train": random_walk(1500, 1), "test": random_walk(400, 2)}
    )
    return checkpoint_dataframe(
        build_supervised(clean_panel(bars)).withColumn("side", F.col("ticker"))
    )


def traverse_trees(nodes, features):
    feature_values = {
        name: value for name, value in features.items() if not name.startswith("y_step")
    }
    nodes_by_key = {(node.step, node.tree, node.node): node for node in nodes}
    for step in range(1, 6):
        total = 0.0
        for node in [root for root in nodes if (root.step, root.node) == (step, 0)]:
            while node.feature is not None:
                value = feature_values.get(node.feature)
                if value is None:
                    child_id = node.missing_node
                else:
                    child_id = node.yes_node if value < node.threshold else node.no_node
                node = nodes_by_key[step, node.tree, child_id]
            total += node.leaf
        feature_values[f"y_step_{step}"] = total
        yield total


def make_stump(spark, feature, threshold=1.0, missing_node=30):
    leaves = [
        (1, 7, node, None, None, None, None, None, float(node)) for node in (30, 10, 20)
    ]
    split = (1, 7, 0, feature, threshold, 10, 20, missing_node, None)
    single_leaf_tree = (1, 9, 0, None, None, None, None, None, 0.5)
    return create_literal_dataframe(
        spark, [*leaves, split, single_leaf_tree], TREE_NODES
    )


def test_batched_bundle_scoring_matches_reference_traversal(rows, bundles):
    nodes_by_model = dict(bundles.select("model_id", "nodes").collect())
    subset_df = rows.filter("bar_date < '2024-03-01'")
    input_df = subset_df.withColumn("model_id", F.explode(F.lit(list(nodes_by_model))))
    max_nodes = max(map(len, nodes_by_model.values()))
    for row in predict_by_row(
        input_df, bundles, list(nodes_by_model), max_nodes=max_nodes
    ).collect():
        expected = list(traverse_trees(nodes_by_model[row.model_id], row.asDict()))
        assert [row[name] for name in prediction_names()] == pytest.approx(
            expected, abs=1e-15
        )


@pytest.mark.parametrize("splits_per_level", [0, 12], ids=["descending", "choosing"])
def test_split_uses_strict_inequality_and_only_feature_columns(spark, splits_per_level):
    values = [(0, 0.5), (1, 1.0), (2, None), (3, math.nan)]
    input_df = create_literal_dataframe(spark, values, "place int, rsi_14 double")
    input_df = input_df.withColumn("daily_return", F.lit(0.0))

    def get_predictions(feature):
        with mock.patch("barloom.models.trees._SPLITS_PER_LEVEL", splits_per_level):
            scored_df = predict(
                input_df,
                build_bundle(make_stump(spark, feature), "default", [feature]),
                steps=1,
            )
        return [value for _, value in collect_sorted(scored_df, "place", "pred_step_1")]

    assert get_predictions("rsi_14") == [10.5, 20.5, 30.5, 30.5]
    assert get_predictions("daily_return") == [30.5] * 4


@pytest.mark.parametrize(
    ("missing_node", "complaint"), [(0, "cycle"), (99, "lacks a node")]
)
def test_rejects_malformed_trees(spark, missing_node, complaint):
    nodes = make_stump(spark, "rsi_14", missing_node=missing_node).toArrow()
    with pytest.raises(ValueError, match=complaint):
        build_chain(nodes)


def test_rejects_unknown_and_oversized_models(rows, bundles):
    with pytest.raises(LookupError, match="absent"):
        predict(rows, bundles, "absent")
    with pytest.raises(ValueError, match="limit"):
        predict_by_row(rows, bundles, ["default"], max_nodes=10)
