"""Pack each daily series into one row and run vectorized operations on batches of series.

A series has at most one row per calendar day, so a packed row stays small even for a hot ticker.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.session import spread

DAYS_COLUMN = "days"

_ROWS_PER_BATCH = 1 << 14


class SeriesBatch(NamedTuple):
    """A batch of complete series: keys, concatenated daily rows, and each row's series index."""

    keys: pa.RecordBatch
    days: pa.RecordBatch
    owner: np.ndarray

    def numbers(self, name: str) -> np.ndarray:
        """Return a column of ``days`` as a float array, with nulls converted to NaN."""
        return self.days[name].to_numpy(zero_copy_only=False).astype(float, copy=False)

    def columns_at(self, indices: np.ndarray) -> dict[str, pa.Array]:
        """Return the key columns and all daily columns at the given row indices."""
        batches = self.keys.take(self.owner[indices]), self.days.take(indices)
        return {name: batch[name] for batch in batches for name in batch.column_names}


def pack_series(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per series, with its non-key columns in the array ``days``, oldest first."""
    value_columns = [name for name in df.columns if name not in (*by, "bar_date")]
    days = F.sort_array(F.collect_list(F.struct("bar_date", *value_columns)))
    return spread(df, *by).groupBy(*by).agg(days.alias(DAYS_COLUMN))


def map_series(
    packed: DataFrame, func: Callable[[SeriesBatch], dict], added_ddl: str
) -> DataFrame:
    """Apply ``func`` to batches of packed series.

    The output has the original unpacked columns plus those declared in ``added_ddl``.
    """
    key_schema = packed.drop(DAYS_COLUMN).schema
    day_schema = packed.schema[DAYS_COLUMN].dataType.elementType
    schema = StructType(
        [*key_schema, *day_schema, *StructType.fromDDL(added_ddl)]
    ).toNullable()
    column_names = schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for series_batch in _split_batch(batch):
                columns = func(series_batch)
                yield pa.record_batch({name: columns[name] for name in column_names})

    return packed.mapInArrow(process_batches, schema)


def rows_before(series_ids: np.ndarray) -> np.ndarray:
    """Count the preceding rows in each row's series. ``series_ids`` must be sorted ascending."""
    sizes = np.bincount(series_ids)
    return np.arange(len(series_ids)) - (sizes.cumsum() - sizes)[series_ids]


def rows_after(series_ids: np.ndarray) -> np.ndarray:
    """Count the following rows in each row's series. ``series_ids`` must be sorted ascending."""
    return np.bincount(series_ids).cumsum()[series_ids] - np.arange(len(series_ids)) - 1


def _split_batch(batch: pa.RecordBatch) -> Iterator[SeriesBatch]:
    sizes = batch[DAYS_COLUMN].value_lengths().to_numpy()
    _, starts = np.unique(
        (sizes.cumsum() - sizes) // _ROWS_PER_BATCH, return_index=True
    )
    for start, end in pairwise([*starts.tolist(), len(batch)]):
        chunk = batch[start:end]
        series_ids = np.repeat(np.arange(end - start), sizes[start:end])
        days = pa.RecordBatch.from_struct_array(chunk[DAYS_COLUMN].flatten())
        yield SeriesBatch(chunk.drop_columns(DAYS_COLUMN), days, series_ids)
