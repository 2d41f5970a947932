"""Distributed row numbering and prefix sums for tables of any size.

Rows are range-partitioned by the sort key. Each range is numbered or summed independently, and only
the per-range totals are used to compute global offsets.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.frames import long_array
from barloom.session import checkpoint_dataframe

RANGE, PLACE = "_range", "_place"

# monotonically_increasing_id uses this many low bits for the row index, below the partition ID.
_ROW_BITS = 33
_HASH_RANGES_PER_PARTITION = 4


def sort_into_ranges(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Sort and checkpoint, adding a partition ID (``RANGE``) and increasing row ID (``PLACE``)."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    checkpointed_df = checkpoint_dataframe(
        sorted_df.withColumn(PLACE, F.monotonically_increasing_id())
    )
    return checkpointed_df.withColumn(RANGE, F.shiftright(PLACE, _ROW_BITS).cast("int"))


def with_row_numbers(
    df: DataFrame, output_col: str, *order_by: str
) -> tuple[DataFrame, int]:
    """Return ``df`` numbered consecutively from 0 in the given order, and its row count."""
    partitioned_df = sort_into_ranges(df, *order_by)
    sizes = dict(partitioned_df.groupBy(RANGE).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(n, 0) for n in range(max(sizes, default=0) + 1)),
    ]
    row_number = F.get(long_array(offsets), RANGE) + F.col(PLACE) % (1 << _ROW_BITS)
    return (
        partitioned_df.withColumn(output_col, row_number).drop(RANGE, PLACE),
        offsets[-1],
    )


class PrefixSums:
    """Running sums of ``value`` within each ``group``, ordered by the 64-bit hash ``key``.

    Hashes are uniformly distributed, so their leading bits split even the largest group into
    balanced ranges without sampling. The input is read twice and shuffled once.
    """

    def __init__(self, df: DataFrame, group: str, key: str, value: Column):
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        bits = (num_partitions * _HASH_RANGES_PER_PARTITION).bit_length()
        self._group = group
        self._key = key
        self._value = value
        self._rows = df.withColumn(RANGE, F.shiftright(key, 64 - bits))
        self._ranges = checkpoint_dataframe(
            self._rows.groupBy(group, RANGE).agg(F.sum(value).alias("_sum"))
        )

    def totals(self, output_col: str) -> DataFrame:
        """Return one row per group with its total."""
        return self._ranges.groupBy(self._group).agg(F.sum("_sum").alias(output_col))

    def with_sum_before(self, output_col: str) -> DataFrame:
        """Add each row's exclusive prefix sum: the total of the preceding rows in its group."""
        range_keys = [self._group, RANGE]
        group_window = Window.partitionBy(self._group).orderBy(RANGE)
        offset = F.sum("_sum").over(group_window) - F.col("_sum")
        offsets_df = self._ranges.select(*range_keys, offset.alias("_start"))

        range_window = Window.partitionBy(*range_keys).orderBy(self._key)
        running_sum = F.sum(self._value).over(
            range_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        joined_df = self._rows.join(offsets_df, range_keys)
        return joined_df.withColumn(
            output_col, F.col("_start") + running_sum - self._value
        ).drop(RANGE, "_start")
