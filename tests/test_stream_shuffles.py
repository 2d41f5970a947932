"""Test that reading a table updated by a stream does not shuffle its historical data."""

import json
from unittest import mock

from pyspark.sql import functions as F

from barloom.operators.joins import salted_join
from barloom.session import create_literal_dataframe
from barloom.sources.store import Batch
from barloom.streaming.forecasts import ForecastOutcomes
from tests.builders import make_bar, day, feed, collect_sorted


def test_unchanged_partitions_bypass_join(spark, workspace):
    table = workspace.revised_table("rows", ["key"], F.col("key") % 2)
    ddl = "key int, value int"
    table.revise(create_literal_dataframe(spark, [(1, 10), (2, 20), (3, 30)], ddl))
    table.revise(create_literal_dataframe(spark, [(3, 31)], ddl))
    assert table.read()._jdf.queryExecution().optimizedPlan().children().size() == 3
    assert collect_sorted(table.read(revision_as="revision")) == [
        (1, 10, 1),
        (2, 20, 1),
        (3, 31, 2),
    ]


def test_outcomes_join_close_prices_only_for_forecast_dates(spark, workspace):
    forecast_step = {"index": "Wed, 03 Jan 2024 00:00:00 GMT", "Close": 5.0}
    body = json.dumps({"meta": {"ticker": "A"}, "forecast": [forecast_step]})
    responses_df = create_literal_dataframe(
        spark, [(1, body)], "response_no long, body string"
    )
    bars_df = feed(spark, [make_bar(10 + n, "A", n, 10.0 + n) for n in range(5)])
    duplicates_df = feed(
        spark,
        [make_bar(1, "A", 2, 7.0), make_bar(99, "A", 2, 8.0), make_bar(2, "A", 3, 9.0)],
    )
    job = ForecastOutcomes(workspace)
    with mock.patch(
        "barloom.streaming.forecasts.salted_join", wraps=salted_join
    ) as join_spy:
        job.write_batch(job.prepare(responses_df, bars_df), Batch(job.name, "query", 0))
        assert collect_sorted(job.table.read(), "actual_close") == [(12.0,)]
        job.write_batch(
            job.prepare(responses_df.limit(0), duplicates_df),
            Batch(job.name, "query", 1),
        )
    assert collect_sorted(job.table.read(), "actual_close") == [(7.0,)]
    joined_dates = {
        row.forecast_date
        for call in join_spy.call_args_list
        for row in call.args[1].collect()
    }
    assert joined_dates == {day(2)}
