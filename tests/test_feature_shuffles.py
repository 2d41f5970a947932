"""Test that wide feature rows are written without being shuffled."""

from unittest import mock

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from barloom.operators.cleaning import clean_panel
from barloom.operators.features import build_features, build_features_since
from tests.builders import day, make_feed, random_walk, collect_sorted


def capture_feature_write_plans(job) -> list[str]:
    original_save, plans = DataFrameWriter.save, []

    def spy_save(writer, *args, **options):
        if "sma_50" in writer._df.columns:
            plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_save(writer, *args, **options)

    with mock.patch.object(DataFrameWriter, "save", spy_save):
        job()
    return plans


def test_latest_features_sort_full_history_only_twice(spark):
    clean_df = clean_panel(
        make_feed(spark, {"A": random_walk(1100, 1), "B": random_walk(70, 2)})
    )
    latest_df = build_features_since(clean_df, F.lit(day(1020)))
    plan = latest_df._jdf.queryExecution().executedPlan().toString().splitlines()
    (filter_index,) = [
        i for i, line in enumerate(plan) if "Filter" in line and "_too_early" in line
    ]
    assert sum("- Sort [" in line for line in plan[filter_index:]) == 2
    assert sum("- Exchange" in line for line in plan) == 2
    assert collect_sorted(latest_df) == collect_sorted(
        build_features(clean_df).filter(F.col("bar_date") >= day(1020))
    )
