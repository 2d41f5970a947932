"""Decode raw request bodies into typed requests.

Spark has no gzip decompression function, so bodies are processed in Python as Arrow batches. They
are parsed there too, since the service is stricter about JSON types than Spark's reader.
"""

import gzip
import json
import zlib
from types import NoneType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

from barloom.functions.documents import with_column_evaluated_once
from barloom.models.bundles import NOT_AVAILABLE
from barloom.operators.requests import OK, REQUEST_DEFAULTS, status_of

LEGACY_PREFIX = "/v1/"

BODY_SCHEMA = """
    signature_name string, ticker string, past_horizon int, model_id string,
    series struct<date: array<string>, close: array<double>>"""

_JSON_TYPES = {
    StructType: {dict},
    ArrayType: {list},
    StringType: {str},
    IntegerType: {int},
    DoubleType: {int, float},
}


def decode_calls(calls: DataFrame) -> DataFrame:
    """Add ``outcome``, ``status`` and the request fields, which are null for failed calls."""
    body_schema = StructType.fromDDL(BODY_SCHEMA)
    result_schema = StructType.fromDDL(
        f"outcome string, has_series boolean, {BODY_SCHEMA}"
    )
    result_type = to_arrow_type(result_schema)

    @F.arrow_udf(result_schema)
    def decode(encodings: pa.Array, bodies: pa.Array) -> pa.Array:
        pairs = zip(encodings.to_pylist(), bodies, strict=True)
        results = (
            _decode(encoding, body.as_py(), body_schema) for encoding, body in pairs
        )
        return pa.array(results, result_type, size=len(bodies))

    is_ok = F.col("decoded.outcome") == OK
    endpoint = F.col("endpoint")
    signature = F.coalesce(
        F.when(
            endpoint.startswith(LEGACY_PREFIX), F.substring_index(endpoint, "/", -1)
        ),
        "decoded.signature_name",
        F.lit(NOT_AVAILABLE),
    )
    fields_with_defaults = {
        name: F.when(is_ok, F.ifnull(F.col(f"decoded.{name}"), F.lit(default)))
        for name, default in REQUEST_DEFAULTS.items()
    }
    return (
        with_column_evaluated_once(calls, "decoded", decode("content_encoding", "body"))
        .withColumns(
            {
                "status": status_of(F.col("decoded.outcome")),
                "outcome": F.col("decoded.outcome"),
                "signature_name": F.when(is_ok, signature),
                **fields_with_defaults,
                "has_series": F.col("decoded.has_series"),
                "dates": F.col("decoded.series.date"),
                "closes": F.col("decoded.series.close"),
            }
        )
        .drop("decoded")
    )


def get_failed_calls(decoded: DataFrame) -> DataFrame:
    """Return the calls that failed to decode, with their raw payload and outcome."""
    return decoded.where(F.col("outcome") != OK).select(
        "call_no",
        "request_id",
        "received_at",
        "endpoint",
        "content_encoding",
        "body",
        "outcome",
    )


def to_forecast_requests(decoded: DataFrame) -> DataFrame:
    """Convert successfully decoded calls to forecast requests, numbered by ``call_no``."""
    return decoded.where(F.col("outcome") == OK).select(
        F.col("call_no").alias("request_no"),
        "request_id",
        "received_at",
        "signature_name",
        "ticker",
        F.when(F.col("has_series"), F.struct("dates", "closes")).alias("series"),
        "past_horizon",
        "model_id",
    )


def _decode(encoding: str | None, body: bytes | None, schema: StructType) -> dict:
    if encoding and encoding.lower() != "gzip":
        return {"outcome": "bad_encoding"}
    try:
        content = gzip.decompress(body) if encoding and body else body
    except (OSError, EOFError, MemoryError, zlib.error):
        return {"outcome": "bad_gzip"}
    try:
        document = (
            json.loads(content.decode(), parse_constant=_raise_unexpected_type)
            if content
            else {}
        )
    except (ValueError, RecursionError):
        document = None
    if not isinstance(document, dict):
        return {"outcome": "bad_json"}
    try:
        fields = _conform_to_schema(document, schema)
    except (ValueError, OverflowError):
        return {"outcome": "bad_field"}
    return {"outcome": OK, "has_series": bool(document.get("series")), **fields}


def _conform_to_schema(value, schema: DataType):
    """Project a JSON value onto the schema, raising ValueError if it does not conform."""
    expected_type = type(schema)
    if value is None:
        return None
    if type(value) not in _JSON_TYPES[expected_type]:
        _raise_unexpected_type(value)
    if expected_type is StringType:
        # A lone surrogate is valid JSON but not valid Unicode text, so encoding it raises.
        return value if value.isascii() else value.encode().decode()
    if expected_type is IntegerType:
        return value if -(2**31) <= value < 2**31 else _raise_unexpected_type(value)
    if expected_type is ArrayType:
        return _conform_list(value, type(schema.elementType))
    return {
        field.name: _conform_to_schema(value.get(field.name), field.dataType)
        for field in schema
    }


def _conform_list(values: list, element_type: type) -> list | pa.Array:
    """Validate and convert a list of strings or numbers in bulk rather than per element."""
    actual_types = set(map(type, values)) - {NoneType}
    if not actual_types <= _JSON_TYPES[element_type]:
        _raise_unexpected_type(values)
    if element_type is StringType:
        _conform_to_schema("".join(filter(None, values)), StringType())
    # Arrow rejects integers that a double cannot represent exactly, so round with NumPy first.
    return (
        pa.array(np.array(values, float), from_pandas=True)
        if int in actual_types
        else values
    )


def _raise_unexpected_type(value):
    raise ValueError(f"unexpected JSON value of type {type(value).__name__}")
