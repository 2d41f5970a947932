"""Test the column expression helpers."""

import math
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barloom.functions import dates, documents, numbers, tails
from barloom.session import create_literal_dataframe
from tests.builders import day


def evaluate(spark, column_func, data_type, values):
    df = create_literal_dataframe(
        spark, enumerate(values), f"place int, value {data_type}"
    )
    return [
        row[0]
        for row in df.orderBy("place").select(column_func(F.col("value"))).collect()
    ]


def assert_maps(spark, column_func, data_type, expected):
    assert evaluate(spark, column_func, data_type, list(expected)) == list(
        expected.values()
    )


def test_finite_or_null_replaces_nan_and_infinities(spark):
    expected = {
        0.0: 0.0,
        -2.0: -2.0,
        math.nan: None,
        math.inf: None,
        -math.inf: None,
        None: None,
    }
    assert_maps(spark, numbers.finite_or_null, "double", expected)


def test_clip_keeps_nulls_and_ignores_missing_bounds(spark):
    expected = {-5.0: -1.0, 0.5: 0.5, 5.0: 1.0, None: None}
    assert_maps(spark, lambda value: numbers.clip(value, -1.0, 1.0), "double", expected)
    assert_maps(
        spark, lambda value: numbers.clip(value, None, None), "double", {9.0: 9.0}
    )


def test_round_to_cents_rounds_half_to_even(spark):
    assert_maps(
        spark, numbers.round_to_cents, "double", {0.125: 0.12, 0.375: 0.38, None: None}
    )


def test_format_percent(spark):
    expected = {
        0.00634: "0.63%",
        -0.012: "-1.2%",
        0.02: "2.0%",
        -1e-9: "0.0%",
        None: None,
    }
    assert_maps(
        spark, numbers.format_percent, "double", expected | {1e6: "100000000.0%"}
    )


def test_add_business_days_matches_pandas(spark):
    cases = [
        (day(offset), num_days) for offset in range(14) for num_days in range(1, 12)
    ]
    input_df = create_literal_dataframe(spark, cases, "start date, count int")
    result_df = input_df.withColumn(
        "end", dates.add_business_days(F.col("start"), F.col("count"))
    )
    for start, num_days, end in result_df.collect():
        assert end == (start + pd.offsets.BDay(num_days)).date()


def test_iso_date_parsing_is_strict(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-09 ",
        "2024-02-09\n",
        "0000-01-01",
        "",
        None,
    ]
    expected = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_dates)
    assert_maps(spark, dates.parse_iso_date, "string", expected)


def test_parse_and_format_http_date(spark):
    expected = {
        "Mon, 02 Jun 2025 00:00:00 GMT": date(2025, 6, 2),
        "Fri, 02 Jun 2025 13:14:15 GMT": date(2025, 6, 2),
        "Mon, 31 Jun 2025 00:00:00 GMT": None,
        "2025-06-02": None,
    }
    assert_maps(spark, dates.parse_http_date, "string", expected)
    assert_maps(
        spark,
        dates.format_http_date,
        "date",
        {date(2025, 6, 2): "Mon, 02 Jun 2025 00:00:00 GMT"},
    )


def test_mondays_between_is_inclusive(spark):
    expected = {day(0): [day(0), day(7)], day(1): [day(7)], day(8): None, None: None}
    assert_maps(
        spark,
        lambda start: dates.mondays_between(start, F.lit(day(7))),
        "date",
        expected,
    )


def test_cyclical_month_encoding_handles_leap_years(spark):
    days = [date(2024, 2, 15), date(2023, 2, 15)]
    sines = evaluate(
        spark, lambda value: dates.seasonal_terms(value)["month_sin"], "date", days
    )
    assert sines == pytest.approx([math.sin(math.tau * 14 / 29), 0.0])


def test_parse_json_object_requires_a_single_complete_object(spark):
    # The malformed documents are synthetic test data.
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1}, "b": 2',
        '{"a": 1}}]',
    ]
    unsupported = ['[{"a": 1}]', "{'a': 1}", '{"a": NaN}', '"text"', "null", "", None]
    expected = {' {"a": 1, "z": []}\n': (1, None), '{"a": [], "b": "x"}': (None, "x")}
    expected |= {
        '{"a": 1, "z": {"é": 1, "é": 2}, "a": 2}': (2, None),
        '{"a": 1, "a": 2} x': None,
    }
    assert_maps(
        spark,
        lambda text: documents.parse_json_object(text, "a int, b string"),
        "string",
        expected | dict.fromkeys(malformed + unsupported),
    )


def test_json_values_keep_their_types(spark):
    values = ["1.5", "2", "1e2", '"3"', "true", "null", "[1]"]

    def extract_values(extractor):
        return evaluate(
            spark, lambda text: extractor(F.parse_json(text)), "string", values
        )

    assert extract_values(documents.json_number) == [
        1.5,
        2.0,
        100.0,
        None,
        None,
        None,
        None,
    ]
    assert extract_values(documents.json_string) == [
        None,
        None,
        None,
        "3",
        None,
        None,
        None,
    ]


def test_merge_maps_gives_overrides_precedence(spark):
    base = documents.build_map(a=F.lit("1"), b=F.lit("2"))
    merged = documents.merge_maps(base, documents.build_map(b=F.lit("3")))
    assert spark.range(1).select(merged).first()[0] == {"a": "1", "b": "3"}


def test_p_values_match_statistical_tables(spark):
    def chi_square_p_value(statistic):
        return tails.chi_square_p_value(statistic, F.lit(10))

    assert evaluate(
        spark, chi_square_p_value, "double", [0.0, 18.307038053275146, None]
    ) == pytest.approx([1.0, 0.05, None])
    normal_p_values = evaluate(
        spark, tails.normal_two_sided_p_value, "double", [0.0, -1.959963984540054, None]
    )
    assert normal_p_values == pytest.approx([1.0, 0.05, None])
    kolmogorov_p_values = evaluate(
        spark, tails.kolmogorov_p_value, "double", [0.1, 0.2, 1.3580986393225507]
    )
    assert kolmogorov_p_values == pytest.approx([1.0, 1.0, 0.05])
