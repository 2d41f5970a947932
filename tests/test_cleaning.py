"""Test data cleaning, ordering of large groups, quantiles and the train/test split."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from barloom.operators.cleaning import clean_observations, clean_panel
from barloom.operators.joins import salted_join
from barloom.operators.matrices import build_matrices
from barloom.operators.quantiles import compute_exact_quantiles, build_percentile_table
from barloom.operators.sampling import (
    filter_latest_days,
    filter_by_split,
    find_split_boundary,
)
from barloom.plans.cleaning import winsor_bounds_approx
from barloom.plans.inputs_sql import TRAIN_BARS, clean_bars_sql
from barloom.session import create_literal_dataframe
from barloom.sources.tables import SchemaError
from tests.builders import (
    make_bar,
    day,
    feed,
    make_feed,
    random_walk,
    setting,
    collect_sorted,
)
from tests.comparing import assert_within_rank_error, run_sql


def make_single_column_df(spark, values):
    return create_literal_dataframe(spark, [(value,) for value in values], "x double")


def test_later_duplicate_never_replaces_first_record(spark):
    rows = [
        make_bar(1, "A", 0, 10.0),
        make_bar(3, "A", 1, 99.0),
        make_bar(2, "A", 1, None),
        make_bar(4, "A", 2, 15.0),
    ]
    assert collect_sorted(clean_panel(feed(spark, rows))) == [("A", day(2), 15.0, 0.5)]


def test_returns_skip_missing_closes_and_never_divide_by_zero(spark):
    bars_df = make_feed(
        spark, {"A": [2.0, math.nan, math.inf, 0.0, 4.0, -2.0], "a": [1.0], "A ": [1.0]}
    )
    assert collect_sorted(clean_panel(bars_df), "bar_date", "daily_return") == [
        (day(3), -1.0),
        (day(5), -1.5),
    ]


def test_missing_required_columns_raise_schema_error(spark):
    with pytest.raises(SchemaError, match="close_price, ticker"):
        clean_panel(make_feed(spark, {"A": [1.0]}).drop("ticker", "close_price"))


def test_clean_observations_deduplicates_and_computes_returns_across_partitions(spark):
    rows = [("s", datetime(2024, 1, 1, 0, 0, 0, n), n, float(2**n)) for n in range(40)]
    first_ts = rows[0][1]
    rows += [
        ("s", first_ts, 0, math.nan),
        ("s", first_ts, 0, 7.0),
        ("s", first_ts, 9, 0.5),
    ]
    rows += [(None, first_ts, 0, 1.0), ("s", None, 0, 1.0), ("alone", first_ts, 0, 1.0)]
    input_df = create_literal_dataframe(
        spark, rows, "name string, at timestamp_ntz, id int, level double"
    )
    clean_df = clean_observations(
        input_df, series="name", time="at", price="level", arrival="id"
    )
    assert collect_sorted(clean_df, "price", "step_return") == [
        (2.0**n, 1.0) for n in range(1, 40)
    ]


@pytest.mark.parametrize("how", ["left", "semi"])
def test_salted_join_matches_unsalted_join_and_splits_hot_key(spark, how):
    skewed_df = spark.range(3000).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 50, 1)) AS key"
    )
    lookup_df = spark.range(30).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df.hint("merge"), "key", how, row_id="id")
    assert collect_sorted(joined_df) == collect_sorted(
        skewed_df.join(lookup_df, "key", how)
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        partition_ids_df = (
            joined_df.withColumn("task", F.spark_partition_id())
            .filter("key = 0")
            .select("task")
        )
        assert partition_ids_df.distinct().count() > 3


@pytest.mark.parametrize(
    ("size", "max_collected"), [(1, 100), (7, 100), (5000, 1000), (5000, 0)]
)
def test_exact_quantiles_match_numpy(spark, size, max_collected):
    values = np.random.default_rng(size).standard_cauchy(size)
    values[::3] = -0.0
    probabilities = [0.0, 0.01, 0.5, 0.99]
    count, quantiles = compute_exact_quantiles(
        make_single_column_df(spark, [*values, None]), "x", probabilities, max_collected
    )
    assert count == size
    assert quantiles == pytest.approx(
        np.quantile(values, probabilities).tolist(), rel=1e-12
    )


def test_empty_or_all_null_input_has_no_quantiles(spark):
    assert compute_exact_quantiles(
        make_single_column_df(spark, [None]), "x", [0.5]
    ) == (0, [None])
    assert build_percentile_table(
        make_single_column_df(spark, []), ["x"], 0.01
    ).isEmpty()


def test_approximate_winsor_bounds_are_within_rank_error(spark, data_dir):
    returns = run_sql(data_dir, clean_bars_sql(TRAIN_BARS))["daily_return"].to_numpy()
    bounds = winsor_bounds_approx(spark, data_dir).first()
    assert bounds.row_count == len(returns)
    assert_within_rank_error(returns, 0.01, bounds.low_cap, 1e-4)
    assert_within_rank_error(returns, 0.99, bounds.high_cap, 1e-4)


def test_split_boundary_uses_distinct_dates_and_rejects_empty_splits(spark):
    bars_df = make_feed(spark, {"A": [1.0] * 10, "B": [1.0] * 3, "C": [1.0]})
    assert find_split_boundary(bars_df) == day(7)
    for ratio in (0.0, 0.05, 1.0):
        with pytest.raises(ValueError, match="empty"):
            find_split_boundary(bars_df, ratio)


def test_latest_days_are_selected_across_all_tickers(spark):
    latest_df = filter_latest_days(
        make_feed(spark, {"A": [1.0] * 9, "B": [1.0] * 8, "ended": [1.0] * 3}), 2
    )
    assert collect_sorted(latest_df, "ticker", "bar_date") == [
        ("A", day(7)),
        ("A", day(8)),
        ("B", day(7)),
    ]


def test_held_out_closes_do_not_leak_into_winsor_bounds_or_train_rows(spark):
    closes = random_walk(300)
    baseline = build_matrices(make_feed(spark, {"A": closes}))
    perturbed = build_matrices(
        make_feed(spark, {"A": closes[:240] + random_walk(60, 5, 9000.0)})
    )
    assert baseline.caps == perturbed.caps
    assert collect_sorted(filter_by_split(baseline.rows, "train")) == collect_sorted(
        filter_by_split(perturbed.rows, "train")
    )
    assert filter_by_split(perturbed.rows, "test").count() == 60 - 54
