"""CLI for the barloom jobs. Each job reads the input tables and writes results to a workspace."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs import cycles, inference, ingest, monitoring
from barloom.jobs.registry import Registry
from barloom.jobs.stores import BarStore, FeatureStore
from barloom.jobs.training import Training, TrainingRequest
from barloom.operators.promotion import PromotionRules
from barloom.operators.sampling import get_history_start
from barloom.session import build_session, create_literal_dataframe
from barloom.settings import DEFAULT_MODEL, ENVIRONMENTS, MONITORED_DAYS, SOURCES
from barloom.sources import schemas
from barloom.sources.bulk_csv import read_csv_lines
from barloom.sources.providers import TableProvider
from barloom.sources.tables import read_request_files, read_table
from barloom.streaming.bars import BarTable, BulkFiles, DailyCoverage
from barloom.streaming.features import LiveFeatures
from barloom.streaming.forecasts import ForecastOutcomes, LatestForecasts, RequestScorer
from barloom.streaming.monitoring import LiveDrift
from barloom.streaming.runner import file_stream
from barloom.workspace import Workspace

_STREAMS = (
    "bars",
    "coverage",
    "bulk",
    "features",
    "drift",
    "forecasts",
    "requests",
    "outcomes",
)
_ENABLED_BY_DEFAULT = {"action": argparse.BooleanOptionalAction, "default": True}

# Each command's options are looked up here by the parameter names of its method.
_OPTIONS = {
    "run_date": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "default: today",
    },
    "env": {"choices": ENVIRONMENTS, "default": "prod"},
    "source": {"choices": SOURCES, "default": "feed"},
    "config": {"default": TrainingRequest.config_name, "help": "the experiment grid"},
    "line": {
        "default": TrainingRequest.registry_name,
        "help": "the model line to train",
    },
    "sample_tickers": {
        **_ENABLED_BY_DEFAULT,
        "help": "in env test, train on the sample tickers alone",
    },
    "only_latest": {
        **_ENABLED_BY_DEFAULT,
        "help": "register the day's best run, not the best ever",
    },
    "candidate": {**_ENABLED_BY_DEFAULT, "help": "offer each Candidate as Challenger"},
    "challenger": {**_ENABLED_BY_DEFAULT, "help": "offer each Challenger as Champion"},
    "require_better": {
        **_ENABLED_BY_DEFAULT,
        "help": "promote only with a lower test error",
    },
    "model_id": {"default": DEFAULT_MODEL},
    "served_by": {
        "metavar": "LINE",
        "help": "offer the exported runs; this line sets 'default'",
    },
    "sample": {"required": True, "help": "the name of an archived sample"},
    "tickers": {"nargs": "+", "help": "default: all"},
    "horizon": {
        "type": int,
        "default": MONITORED_DAYS,
        "help": "the number of days to monitor",
    },
    "files": {"help": "read these files instead of the input table"},
    "job": {"required": True, "choices": _STREAMS},
    "landing": {
        "required": True,
        "help": "a folder with one subfolder per arriving table",
    },
    "interval": {"help": "such as '5 minutes'; default: catch up and stop"},
    "name": {"required": True},
}


class Commands:
    """CLI subcommands. Each returns a DataFrame to display, or None if it has no output."""

    def __init__(self, workspace: Workspace, data_dir: str):
        self._workspace = workspace
        self._spark = workspace.spark
        self._data_dir = data_dir
        self._read = partial(read_table, workspace.spark, data_dir)

    def ingest_bulk(self, files: str | None) -> DataFrame:
        """Load bulk CSV downloads into the raw bar table."""
        lines = (
            read_csv_lines(self._spark, files) if files else self._read("dump_lines")
        )
        return ingest.ingest_lines(
            self._workspace, ingest.land_lines(self._workspace, lines)
        )

    def fetch(self, env: str, run_date: date) -> DataFrame:
        """Fetch the ticker universe into a raw snapshot."""
        universe = self._read("ticker_universe")
        provider = TableProvider(self._read("price_bars"))
        result = ingest.fetch_universe(
            self._workspace, env, universe, provider, run_date
        )
        if result.snapshot is None:
            raise SystemExit(
                f"refused: {result.fail_percent:.1f}% of the tickers failed"
            )
        return result.report

    def archive(
        self, env: str, source: str, run_date: date, tickers: list | None
    ) -> DataFrame:
        """Archive five years of a source's bars as a named sample."""
        selected_tickers = tuple(tickers) if tickers else None
        sample = ingest.Sample(
            source, run_date, selected_tickers, get_history_start(run_date)
        )
        bars = ingest.source_bars(self._spark, self._data_dir, source)
        bar_count = ingest.archive_sample(self._workspace, env, sample, bars).count()
        return create_literal_dataframe(
            self._spark, [(sample.name, bar_count)], "sample string, bars bigint"
        )

    def refresh_stores(self) -> None:
        """Merge the input bars into the bar store and the feature store."""
        bars = self._read("price_bars")
        BarStore(self._workspace).merge(bars)
        FeatureStore(self._workspace).refresh(bars)

    def adopt_registry(self) -> None:
        """Initialize the workspace's registry from existing versions, runs and status files."""
        tables = map(self._read, ("model_versions", "experiment_runs", "status_files"))
        Registry(self._workspace).adopt(*tables)

    def train(
        self,
        run_date: date,
        env: str,
        source: str,
        config: str,
        line: str,
        sample_tickers: bool,
        only_latest: bool,
    ) -> DataFrame:
        """Fit an experiment grid, then register and export the best run."""
        request = TrainingRequest(
            run_date, env, source, config, line, sample_tickers, only_latest
        )
        training = Training(self._workspace, request)
        fetch_bars = partial(ingest.source_bars, self._spark, self._data_dir, source)
        return training.report(
            training.run(fetch_bars, self._read("experiment_configs"))
        )

    def promote(
        self, candidate: bool, challenger: bool, require_better: bool
    ) -> DataFrame:
        """Promote Candidates to Challengers and Challengers to Champions."""
        rules = PromotionRules(candidate, challenger, require_better)
        return Registry(self._workspace).promote(datetime.now(UTC), rules)

    def export_lineage(self) -> DataFrame:
        """Write the lineage document for every alias in the registry."""
        return Registry(self._workspace).export_lineage()

    def forecast(
        self, run_date: date, model_id: str, served_by: str | None, env: str
    ) -> DataFrame:
        """Forecast every ticker over the model's horizon."""
        bars = self._read("price_bars")
        bundles = self._bundles(served_by, env)
        return inference.forecast_universe(
            self._workspace, bars, bundles, run_date, model_id
        )

    def answer(self, files: str | None, served_by: str | None, env: str) -> DataFrame:
        """Process pending forecast requests."""
        ledger = inference.RequestLedger(self._workspace)
        if files:
            requests = ledger.set_unreadable_aside(
                read_request_files(self._spark, files)
            )
        else:
            requests = self._read("forecast_requests")
        ledger.answer(requests, self._read("price_bars"), self._bundles(served_by, env))
        return ledger.read()

    def serve(self, served_by: str | None, env: str) -> DataFrame:
        """Generate JSON responses for raw request bodies."""
        requests = self._read("request_bodies")
        bars = self._read("price_bars")
        bundles = self._bundles(served_by, env)
        return inference.serve_calls(
            self._workspace, requests, bars, bundles, datetime.now(UTC)
        )

    def baseline(
        self, env: str, sample: str, model_id: str, served_by: str | None
    ) -> DataFrame:
        """Compute the monitoring baseline from a sample's training split."""
        model = monitoring.MonitoredModel(self._bundles(served_by, env), model_id)
        return monitoring.baseline_from_sample(self._workspace, env, sample, model)

    def monitor(self, env: str, sample: str, horizon: int) -> DataFrame:
        """Rebuild the drift metrics table from the latest days of a sample."""
        return monitoring.backfill_from_sample(self._workspace, env, sample, horizon)

    def weekly_cycle(
        self, run_date: date, env: str, config: str, line: str
    ) -> DataFrame:
        """Fetch, train, register, promote, refresh the baseline and monitor."""
        stage_log = cycles.weekly_cycle(
            self._workspace,
            TrainingRequest(run_date, env, "feed", config, line),
            self._read("ticker_universe"),
            TableProvider(self._read("price_bars")),
            self._read("experiment_configs"),
        )
        if failure := stage_log.filter("outcome = 'refused'").first():
            raise SystemExit(f"stage {failure.stage} refused: {failure.detail}")
        return stage_log

    def retrain_on_drift(
        self, run_date: date, env: str, config: str, line: str
    ) -> DataFrame:
        """Retrain if drift is detected, and replace the model if the new one performs better."""
        request = TrainingRequest(run_date, env, "feed", config, line)
        bars = self._read("price_bars")
        configs = self._read("experiment_configs")
        return cycles.retrain_on_drift(self._workspace, request, bars, configs)

    def stream(
        self,
        job: str,
        landing: str,
        interval: str | None,
        served_by: str | None,
        env: str,
    ) -> None:
        """Run a streaming job on the files in a landing directory."""
        workspace = self._workspace
        load_bundles = partial(self._bundles, served_by, env)
        bars = ("price_bars", schemas.PRICE_BARS, "parquet")
        lines = ("dump_lines", schemas.DUMP_LINES, "json")
        requests = ("forecast_requests", schemas.REQUEST_FILES, "json")
        responses = ("response_bodies", schemas.RESPONSE_BODIES, "parquet")
        job_factory, *sources = {
            "bars": (BarTable, bars),
            "coverage": (DailyCoverage, bars),
            "bulk": (BulkFiles, lines),
            "features": (LiveFeatures, bars),
            "drift": (partial(LiveDrift, env=env), bars),
            "forecasts": (lambda ws: LatestForecasts(ws, load_bundles()), bars),
            "requests": (
                lambda ws: RequestScorer(ws, self._read(bars[0]), load_bundles()),
                requests,
            ),
            "outcomes": (ForecastOutcomes, responses, bars),
        }[job]
        streams = [
            file_stream(self._spark, f"{landing}/{name}", *read_args)
            for name, *read_args in sources
        ]
        job_factory(workspace).start(*streams, interval=interval).awaitTermination()

    def query(self, name: str) -> DataFrame:
        """Run a predefined query by name, e.g. 'features.feature_panel'."""
        module_name, _, function_name = name.partition(".")
        query = getattr(
            importlib.import_module(f"barloom.plans.{module_name}"), function_name
        )
        return query(self._spark, self._data_dir)

    def table(self, name: str) -> DataFrame:
        """Read a table of the workspace, named like 'prod/monitoring/metrics'."""
        return self._workspace.table(name).read()

    def _bundles(self, served_by: str | None, env: str) -> DataFrame:
        if served_by:
            return Registry(self._workspace).bundles_on_offer(served_by, env)
        return self._read("model_bundles")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per public method of ``Commands``."""
    parser = argparse.ArgumentParser("barloom", description=__doc__)
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument(
        "--workspace", required=True, help="the folder for results and state"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--output", help="a new folder for the result; default: show some rows"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, method in vars(Commands).items():
        if not name.startswith("_"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=method.__doc__
            )
            subparser.set_defaults(method=method)
            for option in _get_option_names(method):
                subparser.add_argument(
                    f"--{option.replace('_', '-')}", **_OPTIONS[option]
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("barloom").setLevel(logging.INFO)

    workspace = Workspace(spark or build_session(args.master), args.workspace)
    options = {name: getattr(args, name) for name in _get_option_names(args.method)}
    result = args.method(Commands(workspace, args.data), **options)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=80)


def _get_option_names(method: Callable) -> list[str]:
    return list(inspect.signature(method).parameters)[1:]
