"""Format logged forecasts as report rows and chart series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.dates import mondays_between
from barloom.functions.numbers import format_percent, round_to_cents


def format_report_rows(records: DataFrame) -> DataFrame:
    """Format dated records with ISO dates, closes rounded to cents and returns as percentages."""
    return records.filter(F.col("record_date").isNotNull()).select(
        "response_no",
        "section",
        "record_no",
        "ticker",
        F.col("record_date").cast("string").alias("day_text"),
        round_to_cents(F.col("close_price")).alias("rounded_close"),
        format_percent(F.col("predicted_return")).alias("return_text"),
    )


def build_chart_series(parsed_responses: DataFrame) -> DataFrame:
    """Build each response's history line, a forecast line continuing it, and Monday axis ticks.

    Each response still holds its records in array columns, so no regrouping is needed.
    """

    def drop_null_dates(section: str) -> Column:
        return F.filter(section, lambda record: record.record_date.isNotNull()).alias(
            section
        )

    def build_line(
        name: str, records: Column | str, get_point_no=lambda record: record.record_no
    ) -> Column:
        return F.transform(
            records,
            lambda record: _build_chart_point(
                name, get_point_no(record), record.record_date, record.close_price
            ),
        )

    def build_tick(monday: Column, index: Column) -> Column:
        return _build_chart_point(
            "tick", index + 1, monday, label=F.date_format(monday, "MMM dd")
        )

    mondays = mondays_between(
        F.array_min("past.record_date"), F.array_max("forecast.record_date")
    )
    points = F.concat(
        build_line("past", "past"),
        build_line("forecast", F.slice("past", -1, 1), get_point_no=lambda _: F.lit(0)),
        build_line("forecast", "forecast"),
        F.ifnull(F.transform(mondays, build_tick), F.array()),
    )
    charts = parsed_responses.select(
        "response_no", drop_null_dates("past"), drop_null_dates("forecast")
    )
    return charts.select("response_no", F.inline(points))


def _build_chart_point(
    line_name: str,
    point_no: Column,
    day: Column,
    close: Column | None = None,
    label: Column | None = None,
) -> Column:
    return F.struct(
        F.lit(line_name).alias("line_name"),
        point_no.alias("point_no"),
        day.alias("point_date"),
        F.lit(close).cast("double").alias("close_price"),
        F.lit(label).cast("string").alias("tick_label"),
    )
