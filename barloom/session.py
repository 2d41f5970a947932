"""SparkSession setup and general-purpose Spark utilities."""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.sources.files import FORMAT_OPTIONS

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# About half a million bars in Parquet.
_INPUT_BYTES_PER_TASK = 8 << 20

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The feature windows alone generate about half as many classes as the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Boosting sends three small broadcasts per tree level, and each one allocates a block.
    "spark.broadcast.blockSize": "512k",
}
# Unix domain sockets save about 50 ms per Python job. Cluster paths may exceed their length limit.
_LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName("barloom")
    if master:
        builder = builder.master(master).config(
            map=_LOCAL_SETTINGS if _is_local(master) else {}
        )
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not _is_local(sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="barloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path on shared storage."""
    return f"{get_shared_root(spark)}/barloom/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the data survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and immediately clean up the upstream shuffle files.

    Spark otherwise keeps them until garbage collection runs on the driver.
    """
    checkpointed_df = checkpoint_dataframe(rows)
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate lineage.

    Prefer this to ``checkpoint_dataframe`` for wide DataFrames that benefit from column pruning.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.options(**FORMAT_OPTIONS["parquet"]).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within a ``with`` block; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total input size of ``rows`` in bytes, from the logical plan's leaf statistics."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the task count for compute-intensive work: one per core, more for larger inputs.

    The result is capped at the configured number of shuffle partitions.
    """
    spark = rows.sparkSession
    target_tasks = max(
        spark.sparkContext.defaultParallelism,
        get_input_bytes(rows) // _INPUT_BYTES_PER_TASK,
    )
    max_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return min(
        target_tasks,
        int(max_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` so that compute-intensive work uses all cores.

    Adaptive query execution coalesces partitions by size and would leave too few tasks, but it
    respects an explicit partition count. Data already partitioned this way is not shuffled again.
    """
    return rows.repartition(estimate_task_count(rows), *keys)


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from joins and unions."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).limit(0)


def create_literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame of literal rows, such as a job report, without Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def map_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, width: int = 8
) -> list:
    """Apply ``func`` to each item, with up to ``width`` threads submitting Spark jobs at once.

    The threads inherit the caller's job group. After a failure or an interrupt, pending items are
    skipped and the Spark jobs of running items are cancelled repeatedly until those calls exit.
    """
    sc = spark.sparkContext
    job_tag = f"barloom-{uuid.uuid4().hex}"
    failures: list[BaseException] = []

    def process_item(item):
        sc.addJobTag(job_tag)
        try:
            return None if failures else func(item)
        except BaseException as exc:
            failures.append(exc)
            raise

    with ThreadPoolExecutor(width) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(process_item), item)
            for item in items
        ]
        try:
            wait(futures, return_when=FIRST_EXCEPTION)
        except BaseException as interrupt:
            failures.append(interrupt)
        while wait(futures, timeout=0.1).not_done:
            sc.cancelJobsWithTag(job_tag)
    if failures:
        raise failures[0]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
