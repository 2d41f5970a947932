"""Queries over the forecast service's requests, responses and response log."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs import inference
from barloom.models.bundles import LINEAGE_COLUMNS, model_lineage
from barloom.operators import presentation, requests, responses
from barloom.operators.joins import prepare_lookup_table
from barloom.plans import RUN_DATE, RUN_TIME
from barloom.plans.inputs import load_clean_bars, model_bundles, price_bars
from barloom.sources.tables import read_table
from barloom.workspace import Workspace


def decode_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw bodies into typed requests with defaults; malformed ones get an error status."""
    raw_requests_df = read_table(spark, data_dir, "request_bodies")
    return inference.decode_and_quarantine(
        Workspace.fresh(spark), raw_requests_df
    ).select(
        "call_no",
        "status",
        "outcome",
        "signature_name",
        *requests.REQUEST_DEFAULTS,
        "has_series",
        "dates",
        "closes",
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with defaults applied, its route and its validation status."""
    validated_df = requests.validate(
        _read_request_queue(spark, data_dir), model_bundles(spark, data_dir)
    )
    return validated_df.select(
        "request_no", *requests.REQUEST_DEFAULTS, "route", "status", "outcome"
    )


def explode_request_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the price series in valid requests into bars numbered in date order."""
    validated_df = requests.validate(
        _read_request_queue(spark, data_dir), model_bundles(spark, data_dir)
    )
    return requests.number_by_date(requests.series_elements(validated_df)).drop(
        "model_id"
    )


def request_past_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recent closes within each valid request's ``past_horizon``."""
    bars_df = price_bars(spark, data_dir)
    bundles = model_bundles(spark, data_dir)
    return requests.past_price_rows(
        _read_request_queue(spark, data_dir), bars_df, bundles
    )


def response_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request ID and model lineage for each request that references a stored model."""
    requests_df = requests.with_request_ids(
        requests.distinct_requests(_read_request_queue(spark, data_dir))
    )
    lineage_df = prepare_lookup_table(model_lineage(model_bundles(spark, data_dir)))
    return requests_df.join(lineage_df, "model_id").select(
        "request_no", "request_id", "id_generated", "ticker", *LINEAGE_COLUMNS
    )


def forecast_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five forecast steps or a failure reason for every queued request."""
    ledger = inference.RequestLedger(Workspace.fresh(spark))
    bars_df = price_bars(spark, data_dir)
    bundles = model_bundles(spark, data_dir)
    ledger.answer(_read_request_queue(spark, data_dir), bars_df, bundles)
    return ledger.read().drop("origin_date")


def serve_request_bodies(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Run the service end to end as one job, from raw request bodies to JSON responses."""
    workspace = Workspace.fresh(spark)
    raw_requests_df = read_table(spark, data_dir, "request_bodies")
    bars_df = price_bars(spark, data_dir)
    bundles = model_bundles(spark, data_dir)
    return inference.serve_calls(
        workspace, raw_requests_df, bars_df, bundles, now
    ).drop("request_id")


def build_request_payloads(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build a request payload with the last 14 weeks of closes for every ticker."""
    return inference.export_payloads(
        Workspace.fresh(spark), price_bars(spark, data_dir), run_date
    )


def normalize_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract past and forecast records from logged responses in flat or envelope format."""
    raw_responses_df = read_table(spark, data_dir, "response_bodies")
    return inference.read_response_log(Workspace.fresh(spark), raw_responses_df)


def forecast_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round and format the logged records for display."""
    return presentation.format_report_rows(
        responses.explode_logged_records(_read_response_log(spark, data_dir))
    )


def forecast_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chart series and axis ticks for each logged forecast."""
    return presentation.build_chart_series(_read_response_log(spark, data_dir))


def realized_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of served forecasts against actuals, per model and step."""
    return responses.compute_realized_errors(
        _read_response_log(spark, data_dir), load_clean_bars(spark, data_dir)
    )


def _read_request_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_requests")


def _read_response_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.parse_logged_responses(
        read_table(spark, data_dir, "response_bodies")
    )
