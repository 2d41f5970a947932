"""Queries that monitor the default model and its inputs for drift."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs.ingest import Sample, archive_sample
from barloom.jobs.monitoring import (
    MonitoredModel,
    backfill_from_sample,
    baseline_from_sample,
)
from barloom.operators import drift
from barloom.operators.cleaning import clean_panel
from barloom.operators.evaluation import daily_errors
from barloom.operators.quantiles import build_percentile_table
from barloom.operators.sampling import (
    get_history_start,
    filter_latest_days,
    filter_train_bars,
)
from barloom.operators.targets import build_supervised
from barloom.plans import RUN_DATE
from barloom.plans.inputs import load_history_bars, model_bundles, price_bars
from barloom.session import materialize, run_concurrently
from barloom.settings import MONITORED_DAYS
from barloom.workspace import Workspace


def establish_baseline(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, env: str = "prod"
) -> DataFrame:
    """Store and return the baseline: features, target and prediction for the train split."""
    sample = Sample("feed", run_date, start=get_history_start(run_date))
    return _archive_and_establish_baseline(
        Workspace.fresh(spark), data_dir, env, sample
    )


def monitoring_backfill(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    env: str = "prod",
    backfill_days: int = MONITORED_DAYS,
) -> DataFrame:
    """Establish the baseline, then backfill and return drift metrics for the most recent days."""
    workspace = Workspace.fresh(spark)
    full_sample = Sample("feed", run_date)
    _archive_and_establish_baseline(workspace, data_dir, env, full_sample)
    metrics = backfill_from_sample(workspace, env, full_sample.name, backfill_days)
    return metrics.select("bar_date", "num_tickers", *drift.METRIC_COLUMNS)


def dashboard_panels(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the monitoring dashboard data from the stored metrics table."""
    return drift.dashboard(monitoring_backfill(spark, data_dir, run_date))


def drift_column_scores(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute drift scores per column and day in the monitoring window."""
    return drift.column_scores(*_build_baseline_and_latest(spark, data_dir, run_date))


def drift_category_tests(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Test for recent drift in the ticker distribution and the share of positive predictions."""
    columns = ("ticker", "prediction")
    return drift.category_tests(
        *_build_baseline_and_latest(spark, data_dir, run_date, columns)
    )


def drift_by_ticker(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Test each ticker's recent returns for drift against its returns in the train split."""

    def build_first_step_targets(bars: DataFrame) -> DataFrame:
        return build_supervised(clean_panel(bars)).select(
            "ticker", "bar_date", "y_step_1"
        )

    baseline = build_first_step_targets(
        filter_train_bars(load_history_bars(spark, data_dir, run_date))
    )
    current = filter_latest_days(
        build_first_step_targets(price_bars(spark, data_dir)), MONITORED_DAYS
    )
    return drift.ticker_tests(baseline, current, "y_step_1")


def drift_history_approx(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Approximate daily drift scores for the numeric columns over the full history."""
    model = MonitoredModel(model_bundles(spark, data_dir))
    baseline, current = run_concurrently(
        spark,
        lambda: materialize(_build_baseline_rows(spark, data_dir, run_date, model)),
        lambda: materialize(model.all_rows(price_bars(spark, data_dir))),
    )
    return drift.score_history(baseline, current)


def baseline_quantiles_approx(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Approximate 99 percentiles per baseline column, within a relative rank error of 0.001."""
    model = MonitoredModel(model_bundles(spark, data_dir))
    baseline = _build_baseline_rows(spark, data_dir, run_date, model)
    return build_percentile_table(baseline, drift.NUMERIC_COLUMNS, rank_error=0.001)


def daily_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default model's daily first-step error, bias and hit rate over all history."""
    model = MonitoredModel(model_bundles(spark, data_dir))
    return daily_errors(model.all_rows(price_bars(spark, data_dir)))


def _archive_and_establish_baseline(
    workspace: Workspace, data_dir: str, env: str, sample: Sample
) -> DataFrame:
    archive_sample(workspace, env, sample, price_bars(workspace.spark, data_dir))
    model = MonitoredModel(model_bundles(workspace.spark, data_dir))
    start_date = get_history_start(sample.access_date)
    return baseline_from_sample(workspace, env, sample.name, model, start_date)


def _build_baseline_rows(
    spark: SparkSession, data_dir: str, run_date: date, model: MonitoredModel
) -> DataFrame:
    return model.all_rows(
        filter_train_bars(load_history_bars(spark, data_dir, run_date))
    )


def _build_baseline_and_latest(
    spark: SparkSession,
    data_dir: str,
    run_date: date,
    columns: tuple[str, ...] = ("*",),
) -> list[DataFrame]:
    model = MonitoredModel(model_bundles(spark, data_dir))
    return run_concurrently(
        spark,
        lambda: materialize(
            _build_baseline_rows(spark, data_dir, run_date, model).select(*columns)
        ),
        lambda: model.latest_rows(price_bars(spark, data_dir)),
    )
