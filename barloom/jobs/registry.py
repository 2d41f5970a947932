"""Persistent model registry: runs, versions, exported bundles and promotion status."""

from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.functions.dates import to_utc
from barloom.operators.registry import (
    CANDIDATE,
    build_alias_lineage,
    reassign_aliases,
    register_runs,
    select_winning_runs,
)
from barloom.session import (
    checkpoint_dataframe,
    map_concurrently,
    create_literal_dataframe,
)
from barloom.settings import DEFAULT_MODEL
from barloom.sources.files import Folder
from barloom.sources.schemas import EXPERIMENT_RUNS, MODEL_VERSIONS
from barloom.sources.store import StoredTable
from barloom.workspace import Workspace

_STATUS_COPY_SCHEMA = "registry_name string, body string"


def _rows(table: StoredTable, ddl: str) -> DataFrame:
    return table.read_or_empty(StructType.fromDDL(ddl))


def _filter_by_registry_name(df: DataFrame, registry_name: str | None) -> DataFrame:
    return (
        df
        if registry_name is None
        else df.filter(F.col("registry_name") == registry_name)
    )
