"""Queries on experiment parameter grids and their runs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.operators import experiments
from barloom.session import checkpoint_dataframe
from barloom.sources.tables import read_table
from barloom.workspace import Workspace

log = logging.getLogger(__name__)


def experiment_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each config's parameter grid. Write configs without a grid to a separate table."""
    configs = _read_configs(spark, data_dir)
    invalid_configs = configs.filter(F.col("problem").isNotNull()).select(
        "config_name", "problem"
    )
    report = (
        Workspace.fresh(spark).table("configs_without_grid").replace(invalid_configs)
    )
    log.info("configs that give no grid are listed in %s", report.folder.path)
    return experiments.expand_grids(configs).drop("levels", "grid_size")


def pending_grid_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameter combinations still pending from stopped or failed training jobs."""
    return experiments.get_pending_combinations(
        _read_runs(spark, data_dir), _read_configs(spark, data_dir)
    )


def run_metric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train RMSE, test RMSE and their difference per run and scope."""
    return experiments.get_errors_by_scope(_read_runs(spark, data_dir))


def best_run_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered model's top two runs per day, along with its best run overall."""
    return experiments.rank_daily_runs(_read_runs(spark, data_dir))


def factor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect of each factor level on train and test RMSE."""
    return experiments.compute_factor_effects(_read_runs(spark, data_dir))


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "experiment_runs")


def _read_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint_dataframe(
        experiments.parse_configs(read_table(spark, data_dir, "experiment_configs"))
    )
