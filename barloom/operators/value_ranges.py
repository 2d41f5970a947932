"""Sort many numeric columns at once without creating a Spark row per value.

Each column is partitioned into ranges with roughly equal counts. A task sorts rows in batches and
emits one packed array per range. A very frequent value becomes the start of a range, and values
equal to a range's start are counted rather than shuffled, so they do not cause skew.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.session import estimate_task_count

_RANGES_PER_TASK = 16
_VALUES_PER_RANGE = 500_000
_SAMPLE_SIZE_PER_RANGE = 200
_SORT_BATCH_SIZE = 4_000_000
_SORTED_RUNS_SCHEMA = (
    "column_no int, range_no int, counts binary, owners binary, values binary"
)


class ValueRange(NamedTuple):
    """A column's values in the interval ``[start, end)``, sorted in ascending order.

    Each entry represents ``weight`` equal values, and its ``owner`` is the index of its sample.
    ``below`` holds each sample's count of values less than ``start``.
    """

    column: int
    start: float
    end: float
    below: np.ndarray
    owner: np.ndarray
    value: np.ndarray
    weight: np.ndarray


def map_ranges(
    df: DataFrame,
    columns: Sequence[str],
    samples: np.ndarray,
    row_count: int,
    func: Callable[[ValueRange], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to every range of every column. Nulls are excluded, and ranges may be empty.

    ``samples`` lists the values of the ``sample`` column in ascending order, and ``row_count`` is
    the approximate number of rows. ``df`` is scanned twice.
    """
    numeric_df = df.select(
        "sample", *[F.col(f"`{name}`").cast("double") for name in columns]
    )
    num_tasks = estimate_task_count(df)
    batch_size = _SORT_BATCH_SIZE // len(columns)
    boundaries = _compute_range_boundaries(numeric_df, columns, row_count, num_tasks)
    id_dtype = np.min_scalar_type(len(samples))

    def pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, batch_size):
            sample_ids = samples.searchsorted(table["sample"].to_numpy()).astype(
                id_dtype
            )
            for column_no, values in enumerate(table.columns[1:]):
                non_null = (
                    sample_ids[values.is_valid().to_numpy()],
                    values.drop_null().to_numpy(),
                )
                runs = _build_sorted_runs(
                    column_no, *non_null, boundaries[column_no][:-1], len(samples)
                )
                yield pa.RecordBatch.from_pylist(list(runs))

    def merge_and_apply(runs: pa.Table) -> pa.Table:
        def concat_buffers(name: str, dtype: type) -> np.ndarray:
            return np.frombuffer(b"".join(runs[name].to_pylist()), dtype)

        column_no = runs["column_no"][0].as_py()
        range_no = runs["range_no"][0].as_py()
        start, end = boundaries[column_no][range_no : range_no + 2]
        counts_below, counts_at_start = (
            concat_buffers("counts", np.int32).reshape(len(runs), 2, -1).sum(axis=0)
        )
        values = concat_buffers("values", np.float64)
        tied_samples = np.flatnonzero(counts_at_start)
        order = np.argsort(values)
        sample_ids = np.append(
            tied_samples.astype(id_dtype), concat_buffers("owners", id_dtype)[order]
        )
        sorted_values = np.append(np.full(len(tied_samples), start), values[order])
        weights = np.append(
            counts_at_start[tied_samples], np.ones(len(order), np.int64)
        )
        return func(
            ValueRange(
                column_no, start, end, counts_below, sample_ids, sorted_values, weights
            )
        )

    shuffled_runs = numeric_df.mapInArrow(pack_runs, _SORTED_RUNS_SCHEMA).repartition(
        num_tasks, "column_no", "range_no"
    )
    return shuffled_runs.groupBy("column_no", "range_no").applyInArrow(
        merge_and_apply, schema
    )


def _compute_range_boundaries(
    df: DataFrame, columns: Sequence[str], row_count: int, num_tasks: int
) -> list[np.ndarray]:
    """Compute each column's range boundaries. Sampling affects load balance, not the result."""
    num_ranges = 2 + max(
        _RANGES_PER_TASK * num_tasks // len(columns), row_count // _VALUES_PER_RANGE
    )
    sampled = df.sample(
        min(1.0, num_ranges * _SAMPLE_SIZE_PER_RANGE / max(row_count, 1)), seed=0
    )
    probabilities = [range_no / num_ranges for range_no in range(1, num_ranges)]
    quantiles = sampled.approxQuantile(list(columns), probabilities, 0.1 / num_ranges)
    inner_boundaries = (
        starts[np.isfinite(starts)] for starts in map(np.unique, quantiles)
    )
    return [np.array([-np.inf, *starts, np.inf]) for starts in inner_boundaries]


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine record batches into tables of about ``target_rows`` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _build_sorted_runs(
    column_no: int,
    sample_ids: np.ndarray,
    values: np.ndarray,
    starts: np.ndarray,
    num_samples: int,
) -> Iterator[dict]:
    """Yield each range's per-sample counts below and at its start, and its other values sorted."""
    order = np.argsort(values)
    sample_ids, values, counts_below = (
        sample_ids[order],
        values[order],
        np.zeros(num_samples, np.int64),
    )
    offsets, tie_ends = (
        values.searchsorted(starts, side) for side in ("left", "right")
    )
    ends = [*offsets[1:], len(values)]
    for range_no, (offset, tie_end, end) in enumerate(
        zip(offsets, tie_ends, ends, strict=True)
    ):
        counts_at_start = np.bincount(sample_ids[offset:tie_end], minlength=num_samples)
        yield {
            "column_no": np.int32(column_no),
            "range_no": np.int32(range_no),
            "counts": np.array([counts_below, counts_at_start], np.int32).tobytes(),
            "owners": sample_ids[tie_end:end].tobytes(),
            "values": values[tie_end:end].tobytes(),
        }
        counts_below += counts_at_start + np.bincount(
            sample_ids[tie_end:end], minlength=num_samples
        )
