"""Test request decoding, validation and serving, and parsing of logged responses."""

import gzip
import json
from datetime import datetime

import pytest
from barloom.models.bundles import model_lineage
from barloom.operators.decoding import decode_calls
from barloom.operators.presentation import build_chart_series
from barloom.operators.responses import explode_logged_records, parse_logged_responses
from barloom.plans import serving
from barloom.session import create_literal_dataframe
from barloom.sources.schemas import FORECAST_REQUESTS, REQUEST_BODIES
from barloom.sources.tables import read_table
from tests.builders import day, make_feed, random_walk, collect_sorted

NOW = datetime(2024, 4, 10, 12)
DATES = [day(number).isoformat() for number in range(60)]
CLOSES = random_walk(60)

# The malformed bodies are synthetic test data.
BODIES = [
    (None, None, "ok"),
    ("gzip", b"", "ok"),
    ("GZIP", gzip.compress(b""), "ok"),
    ("", b'{"ticker": 1, "ticker": "last", "other": [], "model_id": null}', "ok"),
    ("br", b"{}", "bad_encoding"),
    ("gzip", b"{}", "bad_gzip"),
    ("gzip", gzip.compress(b"{}")[:-3], "bad_gzip"),
    (None, gzip.compress(b"{}"), "bad_json"),
    (None, "{}".encode("utf-16"), "bad_json"),
    (None, b"[{}]", "bad_json"),
    (None, b"{} {}", "bad_json"),
    (None, b'{"other": NaN}', "bad_json"),
    (None, b"[" * 100_000, "bad_json"),
    (None, b'{"past_horizon": true}', "bad_field"),
    (None, b'{"past_horizon": 2.5}', "bad_field"),
    (None, b'{"past_horizon": 2147483648}', "bad_field"),
    (None, b'{"ticker": "\\ud800"}', "bad_field"),
    (None, b'{"series": []}', "bad_field"),
    (None, b'{"series": {"close": ["1"]}}', "bad_field"),
    (None, b'{"series": {"close": [1.5, true]}}', "bad_field"),
    (None, b'{"series": {"date": [null, "\\ud800"]}}', "bad_field"),
    (None, b'{"series": {"close": [9007199254740993, null, 0.5]}}', "ok"),
]


def make_request_bodies_df(spark, *bodies, endpoint="/v2/forecast"):
    rows = [
        (call_no, None, NOW, endpoint, *body) for call_no, body in enumerate(bodies)
    ]
    return create_literal_dataframe(spark, rows, REQUEST_BODIES)


def make_request(
    signature="from_data", series=(DATES, CLOSES), horizon=None, model=None, ticker="A"
):
    series_struct = series and dict(zip(("dates", "closes"), series, strict=True))
    return (None, NOW, signature, ticker, series_struct, horizon, model)


def make_requests_df(spark, *requests):
    return create_literal_dataframe(
        spark, [(i, *fields) for i, fields in enumerate(requests)], FORECAST_REQUESTS
    )


def make_response_log(spark, *bodies):
    return create_literal_dataframe(
        spark, enumerate(bodies), "response_no bigint, body string"
    )


@pytest.fixture(scope="module")
def bars(spark):
    return make_feed(spark, {"A": random_walk(110), "SHORT": random_walk(20)})


def test_decoding_assigns_first_matching_outcome(spark):
    bodies_df = make_request_bodies_df(spark, *[case[:2] for case in BODIES])
    decoded = decode_calls(bodies_df).orderBy("call_no").collect()
    assert [row.outcome for row in decoded] == [case[2] for case in BODIES]
    fields = [
        (row.status, row.ticker, row.past_horizon, row.has_series) for row in decoded
    ]
    assert fields[2:5] == [
        (200, "NA", 1, False),
        (200, "last", 1, False),
        (415, None, None, None),
    ]


def test_legacy_endpoint_overrides_body_signature(spark):
    body = b'{"signature_name": "from_symbol", "series": {"close": [1, null]}}'
    row = decode_calls(
        make_request_bodies_df(spark, (None, body), endpoint="/v1/forecast/from_data")
    ).first()
    assert (row.signature_name, row.dates, row.closes) == (
        "from_data",
        None,
        [1.0, None],
    )


def test_lineage_uses_defaults_for_missing_metadata(spark):
    partial_metadata = json.dumps(
        {"version": 3, "tags": None, "params": {"b": "2", "a": "x"}}
    )
    metadata_rows = [
        ("cut", '{"version": "1"'),
        ("none", None),
        ("partial", partial_metadata),
    ]
    lineage_df = model_lineage(
        create_literal_dataframe(
            spark, metadata_rows, "model_id string, metadata string"
        )
    )
    assert collect_sorted(
        lineage_df, "model_id", "model_version", "model_trained_at", "params"
    ) == [
        ("cut", "NA", "NA", "NA"),
        ("none", "NA", "NA", "NA"),
        ("partial", "3", "NA", "a=x,b=2"),
    ]


def test_generated_request_ids_are_unique_and_stable(spark, data_dir):
    first, second = (
        serving.response_meta(spark, data_dir).toPandas() for _ in range(2)
    )
    generated = first[first.id_generated].request_id
    assert len(generated) > 0 and first.request_id.isin(
        generated
    ).sum() == generated.nunique() == len(generated)
    assert sorted(first.request_id) == sorted(second.request_id)


def test_handles_malformed_and_error_responses(spark):
    monday = "Mon, 01 Jan 2024 00:00:00 GMT"
    body = {
        "past": [7, {"index": monday, "Close": "9"}],
        "forecast": [],
        "meta": {"ticker": 5},
    }
    parsed_df = parse_logged_responses(
        make_response_log(spark, json.dumps(body), '{"status": 400}', "{}", "{", None)
    )
    shapes = [shape for _, shape in collect_sorted(parsed_df, "response_no", "shape")]
    assert shapes == ["flat", "error", "no_lists", "unreadable", "unreadable"]
    records = collect_sorted(
        explode_logged_records(parsed_df),
        "record_no",
        "ticker",
        "record_date",
        "close_price",
    )
    assert records == [(1, None, None, None), (2, None, day(0), None)]
    assert collect_sorted(build_chart_series(parsed_df), "line_name", "point_no") == [
        ("forecast", 0),
        ("past", 2),
    ]


def test_duplicate_json_keys_use_last_value_in_responses_and_metadata(spark):
    body = '{"meta": {"ticker": "A", "ticker": "B"}, "forecast": [{"Close": 1, "Close": 2.5}]}'
    records_df = explode_logged_records(
        parse_logged_responses(make_response_log(spark, body))
    )
    assert collect_sorted(records_df, "ticker", "close_price") == [("B", 2.5)]
    metadata_rows = [
        ("m", '{"version": "1", "unread": 1, "unread": 2, "version": "2"}')
    ]
    lineage_df = model_lineage(
        create_literal_dataframe(
            spark, metadata_rows, "model_id string, metadata string"
        )
    )
    assert collect_sorted(lineage_df, "model_version") == [("2",)]


def test_all_input_requests_are_decoded_and_served(spark, data_dir):
    status_by_call = dict(
        collect_sorted(
            serving.decode_request_bodies(spark, data_dir), "call_no", "status"
        )
    )
    responses = serving.serve_request_bodies(spark, data_dir).collect()
    assert (
        len(status_by_call)
        == len(responses)
        == read_table(spark, data_dir, "request_bodies").count()
    )
    assert {row.shape for row in responses} == {"envelope", "flat", "problem"}
    for row in responses:
        document = json.loads(row.response)
        assert status_by_call[row.call_no] in (200, row.status)
        assert document.get("status", 200) == row.status
        if row.status == 200:
            assert (
                document.get("data", document)["forecast"][-1]["Close"]
                == row.last_close
            )


def test_request_payload_series_are_sorted_by_date(spark, data_dir):
    payloads = serving.build_request_payloads(spark, data_dir).collect()
    assert payloads
    for row in payloads:
        series = {"date": sorted(set(row.dates)), "close": row.closes}
        assert json.loads(row.payload)["series"] == series and row.points == len(
            row.closes
        )
