"""Serialize responses to JSON and parse logged responses back into records."""

import json
from datetime import datetime
from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom import __version__
from barloom.functions.dates import to_utc, format_http_date, parse_http_date
from barloom.functions.documents import (
    json_number,
    json_string,
    build_map,
    merge_maps,
    parse_json_object,
    with_column_evaluated_once,
)
from barloom.models.bundles import LINEAGE_COLUMNS, NOT_AVAILABLE, model_lineage
from barloom.operators.decoding import LEGACY_PREFIX, to_forecast_requests
from barloom.operators.evaluation import rmse
from barloom.operators.joins import prepare_lookup_table, salted_join
from barloom.operators.requests import (
    OK,
    OUTCOMES,
    RequestBatch,
    status_of,
    with_request_ids,
)
from barloom.session import checkpoint_dataframe

SERVICE_VERSION = f"barloom@{__version__}"

_RECORDS_TYPE = "array<struct<index: variant, Close: variant, Returns: variant>>"
_RECORD_LISTS_SCHEMA = f"past {_RECORDS_TYPE}, forecast {_RECORDS_TYPE}"
_LOGGED_RESPONSE_SCHEMA = f"""
    data struct<{_RECORD_LISTS_SCHEMA}>, {_RECORD_LISTS_SCHEMA}, meta struct<ticker: variant, model_run_id: variant>,
    status string"""


def build_responses(
    decoded_calls: DataFrame, bars: DataFrame, bundles: DataFrame, now: datetime
) -> DataFrame:
    """Return one row per decoded call, with its final status, shape and JSON ``response``."""
    forecasts = (
        RequestBatch(to_forecast_requests(decoded_calls), bars, bundles)
        .with_forecasts(and_past=True)
        .join(prepare_lookup_table(model_lineage(bundles)), "model_id", "left")
        .select(
            F.col("request_no").alias("call_no"),
            F.col("outcome").alias("answer_outcome"),
            "past",
            "forecast",
            build_map(**{name: F.col(name) for name in LINEAGE_COLUMNS}).alias(
                "model_meta"
            ),
        )
    )
    outcome = F.coalesce("answer_outcome", "outcome")
    shape = (
        F.when(outcome != OK, "problem")
        .when(F.col("endpoint").startswith(LEGACY_PREFIX), "flat")
        .otherwise("envelope")
    )
    calls = with_request_ids(decoded_calls, "call_no").join(
        forecasts, "call_no", "left"
    )
    calls = calls.withColumns(
        {"shape": shape, "status": status_of(outcome), "outcome": outcome}
    )
    last_step = F.try_element_at("forecast", F.lit(-1))
    return calls.select(
        "call_no",
        "request_id",
        "status",
        "shape",
        F.when(F.col("outcome") == OK, F.size("past")).alias("past_rows"),
        last_step["forecast_date"].alias("last_date"),
        last_step["predicted_close"].alias("last_close"),
        _build_response_json(now).alias("response"),
    )


def parse_logged_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate logged responses and parse their ``shape``, metadata and typed record arrays.

    The shape is one of 'envelope', 'flat', 'error', 'no_lists' or 'unreadable'.
    """
    deduped = responses.dropDuplicates(["response_no"])
    parsed = with_column_evaluated_once(
        deduped, "doc", parse_json_object(F.col("body"), _LOGGED_RESPONSE_SCHEMA)
    )
    has_envelope = F.col("doc.data").isNotNull()

    def get_section(section: str) -> Column:
        return F.when(has_envelope, F.col(f"doc.data.{section}")).otherwise(
            F.col(f"doc.{section}")
        )

    def parse_section(section: str) -> Column:
        records = F.transform(
            get_section(section),
            lambda record, index: _parse_record(record, index, section),
        )
        return F.ifnull(records, F.array()).alias(section)

    has_lists = get_section("past").isNotNull() | get_section("forecast").isNotNull()
    shape = (
        F.when(F.col("doc").isNull(), "unreadable")
        .when(has_lists, F.when(has_envelope, "envelope").otherwise("flat"))
        .when(F.col("doc.status").isNotNull(), "error")
        .otherwise("no_lists")
    )
    return parsed.select(
        *responses.columns,
        shape.alias("shape"),
        json_string(F.col("doc.meta.ticker")).alias("ticker"),
        json_string(F.col("doc.meta.model_run_id")).alias("model_run_id"),
        parse_section("past"),
        parse_section("forecast"),
    )


def explode_logged_records(parsed: DataFrame, *sections: str) -> DataFrame:
    """Explode the given sections ('past' and 'forecast' by default) into one row per record."""
    records = F.inline(F.concat(*(sections or ("past", "forecast"))))
    response_columns = ["shape", "ticker", "model_run_id"]
    value_columns = ["record_date", "close_price", "predicted_return"]
    return parsed.select("response_no", *response_columns, records).select(
        "response_no", "section", "record_no", *response_columns, *value_columns
    )


def get_unusable_responses(parsed: DataFrame) -> DataFrame:
    """Return error, unreadable and record-less responses, with their shape as ``reason``."""
    return parsed.filter(~F.col("shape").isin("envelope", "flat")).select(
        "response_no", "logged_at", F.col("shape").alias("reason"), "body"
    )


def compute_realized_errors(parsed: DataFrame, clean_bars: DataFrame) -> DataFrame:
    """Compute the errors of served forecasts against the actual bars, per model and step."""
    forecasts = checkpoint_dataframe(
        explode_logged_records(parsed, "forecast").fillna(
            {"model_run_id": NOT_AVAILABLE}
        )
    )
    actuals = clean_bars.filter(F.col("close_price") > 0).select(
        "ticker",
        F.col("bar_date").alias("record_date"),
        F.col("close_price").alias("actual_close"),
        "daily_return",
    )
    is_complete = (
        F.col("close_price").isNotNull() & F.col("predicted_return").isNotNull()
    )
    actual_close = F.when(is_complete, F.col("actual_close"))
    return (
        salted_join(
            forecasts, actuals, ["ticker", "record_date"], "left", row_id="response_no"
        )
        .groupBy("model_run_id", F.col("record_no").alias("step"))
        .agg(
            F.count("*").alias("forecasts"),
            F.count(actual_close).alias("matched"),
            rmse(
                F.when(is_complete, F.col("daily_return")), F.col("predicted_return")
            ).alias("return_rmse"),
            F.avg(F.abs(F.col("close_price") - actual_close) / actual_close).alias(
                "close_mape"
            ),
        )
    )


def _parse_record(record: Column, index: Column, section: str) -> Column:
    return F.struct(
        F.lit(section).alias("section"),
        (index + 1).alias("record_no"),
        parse_http_date(record["index"].try_cast("string")).alias("record_date"),
        json_number(record["Close"]).alias("close_price"),
        json_number(record["Returns"]).alias("predicted_return"),
    )


def _build_response_json(now: datetime) -> Column:
    service_meta = build_map(
        generated_at=F.lit(f"{to_utc(now):%Y-%m-%dT%H:%M:%S}Z"),
        service_version=F.lit(SERVICE_VERSION),
        request_id=F.col("request_id"),
        api_endpoint=F.col("endpoint"),
        api_signature_name=F.col("signature_name"),
        ticker=F.col("ticker"),
    )
    meta = merge_maps(service_meta, F.col("model_meta")).alias("meta")
    past = F.transform(
        "past",
        lambda bar: F.struct(
            format_http_date(bar.bar_date).alias("index"),
            bar.close_price.alias("Close"),
        ),
    ).alias("past")
    forecast = F.transform(
        "forecast",
        lambda step: F.struct(
            format_http_date(step.forecast_date).alias("index"),
            step.predicted_return.alias("Returns"),
            step.predicted_close.alias("Close"),
        ),
    ).alias("forecast")
    problem_details = {
        outcome: F.lit(_build_problem_details(status, detail))
        for outcome, (status, detail) in OUTCOMES.items()
    }
    shape = F.col("shape")
    data = F.struct(past, forecast).alias("data")
    return (
        F.when(shape == "flat", F.to_json(F.struct(past, forecast, meta)))
        .when(shape == "envelope", F.to_json(F.struct(meta, data)))
        .otherwise(build_map(**problem_details)[F.col("outcome")])
    )


def _build_problem_details(status: HTTPStatus, detail: str) -> str:
    """Build an RFC 9457 problem details JSON document."""
    return json.dumps(
        {
            "type": "about:blank",
            "title": status.phrase,
            "status": status.value,
            "detail": detail,
        }
    )
