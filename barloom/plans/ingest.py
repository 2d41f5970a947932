"""Queries that load, store, sample and reconcile raw bars."""

from datetime import date, timedelta
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.numbers import finite_or_null
from barloom.jobs import ingest
from barloom.jobs.stores import BarStore
from barloom.operators.quality import missing_values, reconcile_sources
from barloom.operators.sampling import get_history_start, split_by_date
from barloom.plans import RUN_DATE
from barloom.plans.inputs import price_bars
from barloom.session import (
    checkpoint_dataframe,
    map_concurrently,
    create_literal_dataframe,
)
from barloom.settings import ENVIRONMENTS, SAMPLE_TICKERS, SOURCES
from barloom.sources.providers import TableProvider
from barloom.sources.snapshots import Snapshot
from barloom.sources.tables import read_table
from barloom.workspace import Workspace


def ingest_bulk_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse bulk downloads into typed bars with UTC timestamps and quarantine malformed lines."""
    workspace = Workspace.fresh(spark)
    landed = ingest.land_lines(workspace, read_table(spark, data_dir, "dump_lines"))
    return ingest.ingest_lines(workspace, landed)


def ingest_ticker_fetch(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Fetch the ticker universe; report per-ticker results and whether the fetch was accepted."""
    workspace = Workspace.fresh(spark)
    provider = TableProvider(price_bars(spark, data_dir))
    universe = read_table(spark, data_dir, "ticker_universe")
    return ingest.fetch_universe(workspace, "prod", universe, provider, run_date).report


def prepare_base_data(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Archive the five-year training history and assign each bar to the train or test split."""
    workspace = Workspace.fresh(spark)
    bars = price_bars(spark, data_dir)
    sample = ingest.Sample("feed", run_date, start=get_history_start(run_date))
    archived = ingest.archive_sample(workspace, "prod", sample, bars)
    return split_by_date(archived).select(
        "bar_id", "ticker", "bar_date", "close_price", "side"
    )


def archive_ticker_sample(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Archive the sample tickers' bars as Parquet and as CSV, and read both copies back."""
    workspace = Workspace.fresh(spark)
    bars = price_bars(spark, data_dir)
    sample = ingest.Sample(
        "feed", run_date, SAMPLE_TICKERS, get_history_start(run_date)
    )

    def write_and_read(file_format: str) -> DataFrame:
        archived = ingest.archive_sample(workspace, "test", sample, bars, file_format)
        return archived.select(
            F.lit(file_format).alias("file_format"),
            "bar_id",
            F.lit(sample.name).alias("sample_name"),
            *archived.drop("bar_id").columns,
        )

    return reduce(
        DataFrame.union, map_concurrently(spark, write_and_read, ingest.SAMPLE_FORMATS)
    )


def load_raw_cached(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    source_names: tuple[str, ...] = (*SOURCES, "other"),
) -> DataFrame:
    """Load each source through the cache on two consecutive days and summarize each load."""
    workspace = Workspace.fresh(spark)
    summary_schema = "source_name string, run_date date, outcome string"

    def load_and_summarize(source: str, day: date) -> DataFrame:
        try:
            cache = workspace.raw_cache("prod", source)
        except ValueError:
            return create_literal_dataframe(
                spark, [(source, day, "unknown_source")], summary_schema
            )
        snapshot = cache.load(partial(ingest.source_bars, spark, data_dir, source), day)
        return cache.read(snapshot).agg(
            F.lit(source).alias("source_name"),
            F.lit(day).alias("run_date"),
            F.lit("fetched" if snapshot.fetched_now else "cached").alias("outcome"),
            F.lit(snapshot.access_date).alias("access_date"),
            F.count("*").alias("bars"),
            F.count_distinct("ticker").alias("tickers"),
            F.count_if(finite_or_null("close_price").isNull()).alias("missing_closes"),
            F.min("bar_date").alias("first_date"),
            F.max("bar_date").alias("last_date"),
        )

    summaries = []
    for day in (run_date, run_date + timedelta(1)):
        summaries += map_concurrently(
            spark, partial(load_and_summarize, day=day), source_names
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), summaries)


def merge_bar_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge feed and bulk bars into one panel and report close price discrepancies."""
    feed, bulk = (
        ingest.source_bars(spark, data_dir, source) for source in ("feed", "bulk")
    )
    return reconcile_sources(feed, bulk)


def missing_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing value counts and rates in the raw bars per date and column."""
    return missing_values(price_bars(spark, data_dir))


def upsert_bar_store(
    spark: SparkSession, data_dir: str, merge_from: date = date(2025, 6, 7)
) -> DataFrame:
    """Load bars fetched before ``merge_from`` into a store; upsert the rest in weekly batches."""
    bars = price_bars(spark, data_dir)
    store = BarStore(Workspace.fresh(spark))
    fetch_date = F.col("fetched_at").cast("date")
    store.merge(bars.filter(fetch_date < merge_from))
    initial_bars = store.table.read().select(
        "ticker", "bar_date", F.col("bar_id").alias("filled_id")
    )

    week_start = F.date_sub(fetch_date, F.datediff(fetch_date, F.lit(merge_from)) % 7)
    batch_starts = (
        bars.filter(fetch_date >= merge_from).select(week_start).distinct().collect()
    )
    for (batch_start,) in sorted(batch_starts):
        store.merge(
            bars.filter(fetch_date.between(batch_start, batch_start + timedelta(6)))
        )

    change_kind = (
        F.when(F.col("filled_id").isNull(), "inserted")
        .when(F.col("filled_id") != F.col("bar_id"), "updated")
        .otherwise("kept")
    )
    joined = store.table.read().join(initial_bars, ["ticker", "bar_date"], "left")
    return joined.withColumn("change_kind", change_kind).drop("filled_id")


def expire_raw_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store bulk snapshots in each environment and count rows before and after training cleanup."""
    workspace = Workspace.fresh(spark)
    bars = checkpoint_dataframe(ingest.source_bars(spark, data_dir, "bulk"))
    access_dates = sorted(
        day for (day,) in bars.select("access_date").distinct().collect()
    )

    def store_and_release(env: str) -> list[tuple]:
        cache = workspace.raw_cache(env, "bulk")

        def store_snapshot(day: date) -> Snapshot:
            return cache.store(bars.filter(F.col("access_date") == day), day)

        snapshots = map_concurrently(spark, store_snapshot, access_dates)
        counts_before = cache.row_counts()
        if snapshots:
            ingest.release_snapshot(workspace, env, "bulk", used=snapshots[-1])
        counts_after = cache.row_counts()
        return [
            (env, day, counts_before[day], counts_after[day]) for day in access_dates
        ]

    counts = chain.from_iterable(
        map_concurrently(spark, store_and_release, ENVIRONMENTS)
    )
    return create_literal_dataframe(
        spark,
        counts,
        "env string, access_date date, rows_before bigint, rows_after bigint",
    )
