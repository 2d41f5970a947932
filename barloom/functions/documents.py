"""Expressions for JSON documents that may be truncated or contain values of the wrong type."""

import json

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_END_SENTINEL = "barloom:end-of-document"


def parse_json_object(text: Column, ddl: str) -> Column:
    """Parse exactly one complete JSON object into a struct, returning null for any other input.

    A field that doesn't match its declared type becomes null without affecting other fields.
    Duplicate keys resolve to the last value. Spark's parser rejects duplicate keys, so only the
    documents it rejects fall back to parsing in Python.

    Spark's parser also stops after the first value. To detect trailing content, the input is
    wrapped in an array ending in a sentinel, which is only reached if nothing follows the object.
    """

    def parse_with_sentinel(body: Column) -> Column:
        return F.try_parse_json(
            F.concat(F.lit('[{"body":'), body, F.lit(f'}},"{_END_SENTINEL}"]'))
        )

    deduplicated = F.arrow_udf(_deduplicate_json_keys, "string")(
        F.when(parse_with_sentinel(text).isNull(), text)
    )
    wrapped = parse_with_sentinel(F.coalesce(deduplicated, text))

    def unwrap(envelope: Column) -> Column:
        members = F.try_variant_get(envelope, "$[0]", f"map<string, struct<{ddl}>>")
        has_sentinel = F.try_variant_get(envelope, "$[1]", "string") == _END_SENTINEL
        return F.when(
            has_sentinel,
            _evaluate_once(members, lambda obj: F.when(F.size(obj) == 1, obj["body"])),
        )

    return _evaluate_once(wrapped, unwrap)


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_number(value: Column) -> Column:
    """Return a variant's value if it is a JSON number, otherwise null."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def build_map(**entries: Column) -> Column:
    """Build a map column from keyword arguments."""
    return F.create_map(
        *[part for key, value in entries.items() for part in (F.lit(key), value)]
    )


def merge_maps(base: Column, overrides: Column) -> Column:
    """Merge two maps, with ``overrides`` taking precedence on duplicate keys."""
    base_only = F.map_filter(base, lambda key, _: ~F.map_contains_key(overrides, key))
    return F.map_concat(base_only, overrides)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Predicate pushdown inlines a projected expression into every filter that references it.
    Those filters cannot be pushed through a generator, so the column is added with ``explode``.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def _deduplicate_json_keys(texts: pa.Array) -> pa.Array:
    def reserialize(raw_json: bytes) -> str | None:
        try:
            return json.dumps(json.loads(raw_json.decode()), allow_nan=False)
        except (ValueError, RecursionError):
            return None

    non_null = texts.drop_null().cast(pa.binary()).to_pylist()
    return pc.replace_with_mask(
        texts, texts.is_valid(), pa.array(map(reserialize, non_null), texts.type)
    )


def _evaluate_once(value: Column, func) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]
