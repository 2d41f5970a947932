"""Queries that register, promote and resolve model versions."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from barloom.operators.registry import alias_text
from barloom.plans import RUN_TIME
from barloom.sources.tables import read_table
from barloom.workspace import Workspace


def _read_versions_and_runs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("model_versions", "experiment_runs")
    ]
