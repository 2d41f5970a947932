"""The boosted trees against their own rows, walked node by node."""

import pickle
from dataclasses import replace
from unittest import mock

import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from barloom.models.boosting import fit_bundle, fit_trees
from barloom.models.growth import REGULARIZED, UNREGULARIZED
from barloom.models.scoring import predict
from barloom.operators.cleaning import clean_panel
from barloom.operators.features import feature_names
from barloom.operators.targets import build_supervised
from barloom.session import checkpoint_dataframe
from tests.builders import make_feed, random_walk, collect_sorted
from tests.comparing import replay_trees


@pytest.fixture(scope="module")
def rows(spark):
    bars = make_feed(spark, {"A": random_walk(900, 1), "B": random_walk(900, 2)})
    return checkpoint_dataframe(build_supervised(clean_panel(bars)))


def test_deep_trees_follow_their_rows_and_a_bundle_predicts_like_them(rows):
    boosting = replace(UNREGULARIZED, trees=4)
    train = rows.orderBy("ticker", "bar_date").toPandas()
    nodes = fit_trees(rows, feature_names(), boosting, steps=1).toPandas()
    assert nodes.groupby("tree").size().min() > 250
    scored = predict(rows, fit_bundle(rows, boosting, steps=1), steps=1)
    predicted = [
        value
        for *_, value in collect_sorted(scored, "ticker", "bar_date", "pred_step_1")
    ]
    assert predicted == pytest.approx(replay_trees(nodes, train, boosting), abs=1e-15)


def test_row_order_and_partitioning_do_not_change_the_model(rows):
    boosting = replace(REGULARIZED, trees=7, depth=3)
    first = collect_sorted(fit_trees(rows, feature_names(), boosting, steps=2))
    shuffled = rows.repartition(3).sortWithinPartitions(F.rand(1))
    with mock.patch.multiple(
        "barloom.models.boosting", _MOST_LOAD_PER_TASK=600, BLOCK_ROWS=150
    ):
        with mock.patch("barloom.models.boosting._SUMS_MERGED_AT_ONCE", 2):
            assert (
                collect_sorted(fit_trees(shuffled, feature_names(), boosting, steps=2))
                == first
            )


def test_the_best_split_is_found_and_a_constant_target_needs_none(rows):
    stepped = rows.withColumns(
        {"y_step_1": F.signum("roc_10"), "y_step_2": F.lit(0.25)}
    )
    stepped = stepped.where("roc_10 != 0").withColumn("macd", F.signum("roc_10"))
    nodes = fit_trees(
        stepped, feature_names(), replace(UNREGULARIZED, trees=1, depth=2), steps=2
    )
    assert collect_sorted(nodes, "step", "node", "feature", "threshold") == [
        (1, 0, "macd", 1.0),
        (1, 1, None, None),
        (1, 2, None, None),
        (2, 0, None, None),
    ]


@pytest.mark.parametrize("depth", [7, 10])
def test_the_deepest_level_finds_every_cut(spark, depth):
    # The flags use up all levels but the last, where each group has a step at a cut of its own.
    flags = {
        f"flag_{n}": F.getbit("group", F.lit(n)).cast("double")
        for n in range(depth - 1)
    }
    groups = 2 ** len(flags)
    train = (
        spark.range(groups * 32)
        .selectExpr(
            "string(id) ticker", "date'2025-01-02' bar_date", "id div 32 group", "id"
        )
        .withColumns(flags | {"x": (F.col("id") % 32).cast("double")})
        .withColumn("y_step_1", F.expr("bit_count(group) + double(x > group % 31) / 4"))
    )
    nodes = fit_trees(
        train, [*flags, "x"], replace(UNREGULARIZED, trees=1, depth=depth), steps=1
    )
    found = [
        round(below)
        for (below,) in collect_sorted(nodes.where("feature = 'x'"), "threshold")
    ]
    assert found == sorted(group % 31 + 1 for group in range(groups))


def test_the_histograms_of_many_tasks_stay_off_the_driver(rows):
    boosting = replace(UNREGULARIZED, trees=2, depth=7)
    collect = RDD.collect
    sizes = []

    def measured_collect(rdd):
        collected = collect(rdd)
        sizes.append(len(pickle.dumps(collected)))
        return collected

    expected = collect_sorted(fit_trees(rows, feature_names(), boosting, steps=2))
    with (
        mock.patch.multiple(
            "barloom.models.boosting",
            _MOST_LOAD_PER_TASK=900,
            _MOST_COLLECTED_CELLS=1000,
        ),
        mock.patch.object(RDD, "collect", measured_collect),
    ):
        assert (
            collect_sorted(fit_trees(rows, feature_names(), boosting, steps=2))
            == expected
        )
    assert 0 < max(sizes) < 30_000


def test_rows_are_binned_before_they_are_shuffled(rows):
    partition, sizes = RDD.partitionBy, []

    def measured_partition(rdd, *args):
        sizes.append(len(pickle.dumps(rdd.collect())))
        return partition(rdd, *args)

    with mock.patch.object(RDD, "partitionBy", measured_partition):
        fit_trees(
            rows, feature_names(), replace(REGULARIZED, trees=1, depth=1), steps=1
        )
    (size,) = sizes
    assert size < 40 * rows.count()
