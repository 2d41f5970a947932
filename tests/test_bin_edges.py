"""Test that bin edges from per-task pre-aggregated counts match those from raw values."""

from unittest import mock

import numpy as np
import pyarrow as pa

from barloom.models import boosting


def test_pre_aggregation_preserves_total_count_and_bin_edges(spark):
    rng, num_rows = np.random.default_rng(3), 60_000
    boundaries = [
        0.0,
        *(2.0 ** np.arange(-3, 4)),
        np.nextafter(8, 0),
        np.nextafter(0.5, 1),
        5e-324,
    ]
    edge_cases = [*boundaries, *(-value for value in boundaries), np.inf, np.nan, None]
    table = pa.table(
        {
            "wide": rng.normal(0, 5, num_rows),
            "odd": [edge_cases[i % len(edge_cases)] for i in range(num_rows)],
            "absent": pa.nulls(num_rows, pa.float64()),
        }
    )
    value_counts = pa.Table.from_batches(
        boosting._counted_cells(iter(table.to_batches()))
    )
    assert len(value_counts) < num_rows / 20
    assert (
        value_counts["count"].to_numpy().sum()
        == np.isfinite(table.to_pandas().to_numpy()).sum()
    )

    def emit_unaggregated_values(batches):
        for batch in batches:
            values = batch.to_pandas().to_numpy()
            row_indices, col_indices = np.nonzero(np.isfinite(values))
            finite_values = values[row_indices, col_indices]
            ones = np.ones_like(row_indices)
            yield pa.record_batch(
                {"column": col_indices, "value": finite_values, "count": ones}
            )

    df = spark.createDataFrame(table).coalesce(2)
    with mock.patch.object(boosting, "_counted_cells", emit_unaggregated_values):
        expected = boosting._compute_bin_edges(df, df.columns)
    assert np.array_equal(boosting._compute_bin_edges(df, df.columns), expected)
