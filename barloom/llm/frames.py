"""DataFrame and column helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.session import checkpoint_dataframe, get_input_bytes

ROW = "_row"
MAX_BROADCAST_BYTES = 32 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = 4 << 20

_ROW_OVERHEAD_BYTES = 32
_MIN_INPUT_BYTES_PER_CORE = 4 << 20


def nest_input_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions, and add the working columns."""
    aliased_cols = [column.alias(name) for name, column in working_cols.items()]
    return df.select(F.struct("*").alias(ROW), *aliased_cols)


def unnest_input_columns(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the input columns and append the results, replacing columns of the same name."""
    passthrough = [
        name
        for name in df.schema[ROW].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *[F.col(ROW).getField(name).alias(name) for name in passthrough],
        *[column.alias(name) for name, column in result_cols.items()],
    )


def document_key() -> Column:
    """Return a non-null join key that is equal for documents with the same id and text."""
    return F.xxhash64("doc_id", "text")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join and add a broadcast hint if its measured size allows.

    Larger inputs use a sort-merge join. Checkpointing lets adaptive query execution split skewed
    keys on the other side, which an aggregation on the join key would prevent.
    """
    checkpointed = checkpoint_dataframe(df)
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    (size,) = checkpointed.agg(F.zeroifnull(F.sum(row_bytes))).first()
    return (
        F.broadcast(checkpointed)
        if size <= MAX_BROADCAST_BYTES
        else checkpointed.hint("merge")
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input too small for Spark to split across cores; larger ones skip the shuffle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if get_input_bytes(df) >= num_cores * _MIN_INPUT_BYTES_PER_CORE:
        return df
    return df.repartition(num_cores)


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the Arrow batches that carry full texts to Python to a few megabytes.

    Each batch is copied several times, off-heap and in the worker, so Spark's 64 MB default is
    expensive. This sets the limit for the whole session unless the user has already configured it.
    """
    if df.sparkSession.conf.get(BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_SETTING, TEXT_BATCH_BYTES)
    return df


def sample_texts(df: DataFrame, group_col: str, limit: int) -> DataFrame:
    """Sample the ``limit`` distinct texts with the lowest hashes in each group.

    Returns the group column, ``rank`` and ``text``. Only hashes are shuffled to select the sample,
    and each group is prefiltered to about twice the limit before ranking.
    """
    keyed = df.select(group_col, "text", F.xxhash64("text").alias("text_key"))
    keys = checkpoint_dataframe(keyed.select(group_col, "text_key").distinct())
    normalized_hash = F.col("text_key") / 2.0**64 + 0.5
    sampled = (
        keys.join(broadcast_if_small(keys.groupBy(group_col).count()), group_col)
        .filter(normalized_hash * F.col("count") <= 2 * limit + 100)
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy(group_col).orderBy("text_key")),
        )
        .filter(F.col("rank") <= limit)
    )
    texts = keyed.join(broadcast_if_small(sampled), [group_col, "text_key"]).select(
        group_col, "rank", "text"
    )
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return limit_arrow_batch_size(
        checkpoint_dataframe(texts.distinct().repartition(num_cores))
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that is exact for all 64-bit integers."""
    return F.call_function("div", dividend.cast("long"), F.lit(divisor).cast("long"))


def long_array(values: Iterable[int]) -> Column:
    """Build an array literal, sending it to the JVM in one call instead of one per element."""
    return F.from_json(F.lit(str(list(values))), "array<long>")


def count_below(sorted_array: Column, bound: Column) -> Column:
    """Count the elements of an ascending array that are less than ``bound``, by binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) < bound, candidate).otherwise(
            count
        )

    highest_bit = F.log2(F.size(sorted_array) + 1).cast("int")
    return F.aggregate(F.sequence(highest_bit, F.lit(0)), F.lit(0), search_step)
