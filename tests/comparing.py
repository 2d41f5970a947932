"""Helpers for running DuckDB queries over a directory of tables and comparing results."""

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from barloom.models.growth import BoostingParams
from barloom.sources.schemas import INPUT_TABLES

TOLERANCE = 1e-9
# Disable spilling so that a runaway query fails instead of filling the disk.
_NO_SPILL_CONFIG = {"memory_limit": "8GB", "temp_directory": ""}


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with each input table registered as a view of the same name."""
    with duckdb.connect(config=_NO_SPILL_CONFIG) as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match within ``TOLERANCE``, ignoring row order."""
    assert actual.column_names == expected.column_names, "the columns differ"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)

    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, not {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col, expected_col, rtol=1e-13, atol=TOLERANCE, equal_nan=True
            )
            matches &= np.equal(actual_col.is_null(), expected_col.is_null())
        else:
            matches = np.array(actual_col.to_pylist(), object) == np.array(
                expected_col.to_pylist(), object
            )
        mismatches = np.flatnonzero(~matches)
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows, first in "
            f"{actual.slice(mismatches[0], 1).to_pylist()} against {expected_col[mismatches[0]]}"
        )


def assert_within_rank_error(
    values: np.ndarray, quantile: float, estimate: float, relative_error: float
) -> None:
    """Assert that a quantile estimate is within ``relative_error * n + 2`` ranks of the target."""
    rank = quantile * len(values)
    rank_tolerance = relative_error * len(values) + 2
    assert np.sum(values <= estimate + TOLERANCE) >= rank - rank_tolerance
    assert np.sum(values < estimate - TOLERANCE) <= rank + rank_tolerance


def normalized_wasserstein_distance(baseline: pd.Series, current: pd.Series) -> float:
    """Return the area between two empirical CDFs, divided by the baseline's standard deviation."""
    baseline_values, current_values = (
        np.sort(values.dropna()) for values in (baseline, current)
    )
    points = np.sort(np.concatenate([baseline_values, current_values]))
    cdfs = [
        values.searchsorted(points[:-1], "right") / len(values)
        for values in (baseline_values, current_values)
    ]
    return np.sum(np.abs(cdfs[0] - cdfs[1]) * np.diff(points)) / max(
        baseline_values.std(), 0.001
    )


def replay_trees(
    nodes: pd.DataFrame, train: pd.DataFrame, params: BoostingParams
) -> np.ndarray:
    """Validate the step 1 tree nodes against the rows routed to them and return the predictions."""
    columns = {name: train[name].to_numpy() for name in train}
    predictions = np.full(len(train), nodes.base_value.iloc[0])
    assert abs(predictions[0] - train.y_step_1.mean()) < TOLERANCE
    for _, tree in nodes.groupby("tree"):
        residuals = columns["y_step_1"] - predictions
        nodes_by_id = {node.node: node for node in tree.itertuples()}
        queue = [(nodes_by_id[0], np.arange(len(train)), 0)]
        for node, rows, depth in queue:
            assert (
                node.train_rows == len(rows) >= node.sampled_rows > 0
                and depth <= params.depth
            )
            if node.sampled_rows == len(rows):
                assert abs(node.residual_sum - residuals[rows].sum()) < TOLERANCE
            if node.feature is None:
                thresholded_sum = np.sign(node.residual_sum) * max(
                    abs(node.residual_sum) - params.l1, 0
                )
                assert np.isclose(
                    node.leaf,
                    params.rate * thresholded_sum / (node.sampled_rows + params.l2),
                )
                predictions[rows] += node.leaf
                continue
            left = nodes_by_id[node.yes_node]
            right = nodes_by_id[node.no_node]
            assert node.sampled_rows == left.sampled_rows + right.sampled_rows
            assert (
                abs(node.residual_sum - left.residual_sum - right.residual_sum)
                < TOLERANCE
            )
            left_mask = columns[node.feature][rows] < node.threshold
            queue += [
                (left, rows[left_mask], depth + 1),
                (right, rows[~left_mask], depth + 1),
            ]
        assert len(queue) == len(tree)
    return predictions
