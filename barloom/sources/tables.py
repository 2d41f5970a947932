"""Input table readers that validate schemas before any processing starts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from barloom.sources.files import FORMAT_OPTIONS
from barloom.sources.schemas import INPUT_TABLES, REQUEST_FILES

_COMPATIBLE_TYPE_GROUPS = (
    IntegralType,
    FractionalType,
    (TimestampType, TimestampNTZType),
)


class SchemaError(ValueError):
    """Raised when an input column is missing or has an incompatible type."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory on any Hadoop file system."""
    return conform_to_schema(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), INPUT_TABLES[name], name
    )


def read_request_files(spark: SparkSession, path: str) -> DataFrame:
    """Read forecast requests from plain or gzipped JSON Lines files."""
    return spark.read.schema(REQUEST_FILES).options(**FORMAT_OPTIONS["json"]).json(path)


def conform_to_schema(df: DataFrame, ddl: str, input_name: str) -> DataFrame:
    """Select the declared columns and cast them to their types, or raise ``SchemaError``."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors, select_exprs = [], []
    for field in StructType.fromDDL(ddl):
        actual = actual_types.get(field.name)
        expected = field.dataType.simpleString()
        if actual is None:
            errors.append(f"column {field.name} is missing")
        elif actual.simpleString() == expected:
            select_exprs.append(f"`{field.name}`")
        elif _are_compatible_types(actual, field.dataType):
            select_exprs.append(f"CAST(`{field.name}` AS {expected}) AS `{field.name}`")
        else:
            errors.append(
                f"column {field.name} is {actual.simpleString()}, not {expected}"
            )
    if errors:
        raise SchemaError(f"{input_name}: {'; '.join(errors)}")
    return df.selectExpr(*select_exprs)


def _are_compatible_types(left: DataType, right: DataType) -> bool:
    return any(
        isinstance(left, group) and isinstance(right, group)
        for group in _COMPATIBLE_TYPE_GROUPS
    )
