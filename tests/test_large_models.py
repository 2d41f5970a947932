"""Models that are too large to pass through the driver as one table."""

from dataclasses import replace
from unittest import mock

import pytest

from barloom.models.boosting import fit_bundle, fit_trees
from barloom.models.growth import REGULARIZED
from barloom.models.scoring import predict
from barloom.operators.cleaning import clean_panel
from barloom.operators.features import feature_names
from barloom.operators.targets import build_supervised
from barloom.session import checkpoint_dataframe
from tests.builders import make_feed, random_walk, collect_sorted

BOOSTING_PARAMS = replace(REGULARIZED, trees=4, depth=2)


@pytest.fixture(scope="module")
def rows(spark):
    return checkpoint_dataframe(
        build_supervised(clean_panel(make_feed(spark, {"A": random_walk(300, 1)})))
    )


def test_finished_trees_leave_the_driver_a_few_at_a_time(spark, rows):
    expected = collect_sorted(
        fit_trees(rows, feature_names(), BOOSTING_PARAMS, steps=2)
    )
    with (
        mock.patch("barloom.models.boosting._NODES_PER_WRITE", 1),
        mock.patch.object(
            spark, "createDataFrame", wraps=spark.createDataFrame
        ) as created,
    ):
        assert (
            collect_sorted(fit_trees(rows, feature_names(), BOOSTING_PARAMS, steps=2))
            == expected
        )
    assert [len(call.args[0]) for call in created.call_args_list] == [1] * 8


def test_a_large_model_predicts_the_same_without_its_node_rows_on_the_driver(rows):
    bundle = checkpoint_dataframe(fit_bundle(rows, BOOSTING_PARAMS, steps=2))
    expected = collect_sorted(predict(rows, bundle, steps=2))
    with (
        mock.patch.multiple(
            "barloom.models.scoring", _MOST_COLLECTED_NODES=10, _TREES_PER_PART=3
        ),
        mock.patch.object(
            type(rows), "toArrow", side_effect=AssertionError("collected whole")
        ),
    ):
        scored = predict(rows, bundle, steps=2)
    assert collect_sorted(scored) == expected


def test_a_large_model_is_broadcast_a_few_trees_at_a_time(spark, rows):
    bundle = checkpoint_dataframe(fit_bundle(rows, BOOSTING_PARAMS, steps=2))
    context = spark.sparkContext
    with (
        mock.patch.multiple(
            "barloom.models.scoring", _MOST_COLLECTED_NODES=10, _TREES_PER_PART=3
        ),
        mock.patch.object(context, "broadcast", wraps=context.broadcast) as sent,
    ):
        predict(rows, bundle, steps=2)
    assert [len(call.args[0]["trees"]) for call in sent.call_args_list] == [3, 1, 3, 1]
