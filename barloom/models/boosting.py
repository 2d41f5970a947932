"""Distributed histogram-based gradient boosting for a regressor chain.

Step K is trained on the features and the true targets of the preceding steps. The steps are
therefore independent: rows are binned once, and each pass over the data trains all steps.

Tree growth is pipelined. Each pass starts a new tree and adds one level to every unfinished tree,
which takes ``trees + depth`` passes instead of ``trees * depth``. As a result, splits are chosen
before the deepest levels of the previous few trees are known. Leaf values are not affected: they
are computed from the exact residuals once all earlier trees are finished.

Sampling is based on row key hashes and all sums are exact, so the model does not depend on row order
or partitioning. Unless a pass produces few sums, they are shuffled by tree and the driver collects
only the chosen splits. The driver writes finished trees to shared storage in batches.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.models.bundles import build_bundle
from barloom.models.growth import (
    REGULARIZED,
    BoostingParams,
    GrowingTree,
    find_best_splits,
)
from barloom.models.histograms import (
    BINS,
    BLOCK_ROWS,
    UNIT,
    Block,
    TrainingPass,
    add_sums,
    advance_block,
    measured,
)
from barloom.operators.features import feature_names
from barloom.operators.targets import NoTrainingRows, target_names
from barloom.operators.value_ranges import coalesce_batches
from barloom.session import checkpoint_dataframe, new_scratch_path
from barloom.settings import DEFAULT_MODEL, STEPS

# Task load is rows times steps. It must justify the overhead of launching the task on every pass.
_MIN_LOAD_PER_TASK = 30_000
_MOST_LOAD_PER_TASK = 6_000_000
# Maximum number of tasks and histogram cells for which a pass is aggregated on the driver.
_SUMS_MERGED_AT_ONCE = 16
_MOST_COLLECTED_CELLS = 4_000_000
_NODES_PER_WRITE = 200_000
# Between persisted states, tasks replay the tree updates made since the last one.
_PASSES_PER_STATE = 6
_PASSES_PER_CHECKPOINT = 4 * _PASSES_PER_STATE
# Bin edges are chosen on a logarithmic grid, which bounds the number of counts collected.
_GRID_PER_DOUBLING = 64
# Within this distance of a grid boundary, rounding in the logarithm may change a value's cell.
_GRID_MARGIN = 1e-6

_NODE_STATS = ("train_rows", "sampled_rows", "residual_sum")


def fit_trees(
    train: DataFrame, inputs: Sequence[str], params: BoostingParams, steps: int = STEPS
) -> DataFrame:
    """Fit a regressor chain on labeled rows and return its nodes with their training statistics.

    A step predicts its ``base_value`` plus the leaf values reached. ``train_rows`` counts the rows
    that reach a node. ``sampled_rows`` and ``residual_sum`` cover only those sampled for its tree.
    """
    targets = target_names(steps)
    columns = [*inputs, *targets[:-1]]
    keyed_df = checkpoint_dataframe(
        train.select(F.xxhash64("ticker", "bar_date").alias("key"), *inputs, *targets)
    )
    scales = _Scales.of(keyed_df, targets)
    edges = _compute_bin_edges(keyed_df, columns)
    edges_by_name = dict(zip(columns, edges, strict=True))
    dataset = _build_binned_dataset(
        keyed_df, edges_by_name, targets, scales, params.depth
    )
    trees_df = _persist_trees(
        train.sparkSession,
        _grow_trees(dataset, params, len(inputs), scales.units),
        edges,
    )

    nodes = F.posexplode(F.arrays_zip(*trees_df.columns[2:])).alias("node", "own")
    step = F.col("step").cast("int")
    left = F.col("own.lefts")
    is_split = left != F.col("node")
    return trees_df.select("step", "tree", nodes).select(
        step,
        F.col("tree").cast("int"),
        "node",
        F.when(is_split, F.get(F.lit(columns), "own.inputs")).alias("feature"),
        F.when(is_split, F.col("own.below")).alias("threshold"),
        F.when(is_split, left).alias("yes_node"),
        F.when(is_split, left + 1).alias("no_node"),
        F.when(is_split, left + 1).alias("missing_node"),
        F.when(~is_split, F.col("own.values")).alias("leaf"),
        *[F.col("own")[name].alias(name) for name in _NODE_STATS],
        F.get(F.lit(scales.means), step - 1).alias("base_value"),
    )


def fit_nodes(
    train: DataFrame, inputs: Sequence[str], params: BoostingParams, steps: int = STEPS
) -> DataFrame:
    """Fit a chain and return bundle nodes, with the base value added to the first tree's leaves."""
    leaf = F.col("leaf") + F.when(F.col("tree") == 0, F.col("base_value")).otherwise(
        0.0
    )
    nodes_df = fit_trees(train, inputs, params, steps)
    return nodes_df.withColumn("leaf", leaf).drop(*_NODE_STATS, "base_value")


def fit_bundle(
    train: DataFrame, params: BoostingParams = REGULARIZED, steps: int = STEPS
) -> DataFrame:
    """Fit a chain on the standard features and return it as the default bundle."""
    inputs = feature_names()
    return build_bundle(fit_nodes(train, inputs, params, steps), DEFAULT_MODEL, inputs)


class _Scales(NamedTuple):
    """The row count, plus each step's target mean and residual quantization unit."""

    rows: int
    means: list[float]
    units: list[float]

    @classmethod
    def of(cls, df: DataFrame, targets: Sequence[str]) -> "_Scales":
        moments = [F.array(F.avg(name), F.stddev_pop(name)) for name in targets]
        count, *moments = df.agg(F.count("*"), *moments).first()
        if count == 0:
            raise NoTrainingRows(len(targets))
        mean, stddev = np.array(moments, float).T
        if not np.isfinite(stddev).all():
            raise ValueError("the targets must be finite")
        units = np.ldexp(UNIT, np.frexp(stddev)[1])
        # Round the means, because their last digits depend on the summation order.
        resolution = units * 2.0**-30
        return cls(
            count, (np.rint(mean / resolution) * resolution).tolist(), units.tolist()
        )


class _BinnedDataset(NamedTuple):
    """An RDD of binned row blocks and the number of partitions that each step's rows span."""

    rdd: RDD
    shares: int


def _compute_bin_edges(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Compute the ascending lower edges of approximately equal-frequency bins for each column."""
    value, sign = F.col("value"), F.col("sign")
    exponent = F.floor(F.signum(value) * F.log2(F.abs(value)) * _GRID_PER_DOUBLING)
    rounded_down = sign * F.pow(2, sign * F.col("exponent") / _GRID_PER_DOUBLING)
    cells = (
        df.select([F.col(name).cast("double") for name in columns])
        .mapInArrow(_counted_cells, "column long, value double, count long")
        .groupBy(
            "column",
            F.signum(value).cast("int").alias("sign"),
            exponent.alias("exponent"),
        )
        .agg(F.sum("count").alias("count"))
        .groupBy("column", F.zeroifnull(rounded_down).alias("start"))
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("start")
    )
    edges = np.full((len(columns), BINS - 1), np.inf)
    for col_idx, col_edges in enumerate(edges):
        col_cells = cells.filter(cells["column"].to_numpy() == col_idx)
        starts = col_cells["start"].to_numpy()
        cum_counts = np.cumsum(col_cells["count"].to_numpy())
        if len(starts) > BINS:
            ends = np.unique(
                np.searchsorted(cum_counts, np.arange(1, BINS) / BINS * cum_counts[-1])
            )
            starts = starts[np.unique([0, *np.minimum(ends + 1, len(starts) - 1)])]
        col_edges[: len(starts[1:])] = starts[1:]
    return edges


def _counted_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count finite values using one representative per grid cell, except near cell boundaries."""
    for table in coalesce_batches(batches, BLOCK_ROWS):
        for col_idx, column in enumerate(table.columns):
            values = column.to_numpy()
            with np.errstate(all="ignore"):
                grid_positions = np.log2(np.abs(values)) * _GRID_PER_DOUBLING
                is_interior = (
                    np.abs(grid_positions - np.rint(grid_positions)) > _GRID_MARGIN
                )
            boundary_values, boundary_counts = np.unique_counts(
                values[~is_interior & np.isfinite(values)]
            )
            values = values[is_interior]
            cells = np.floor(grid_positions[is_interior]).astype(np.intp) * 2 + (
                values < 0
            )
            cells -= cells.min(initial=0)
            counts = np.bincount(cells)
            representatives = np.zeros(len(counts))
            representatives[cells] = values
            values = np.append(representatives[counts > 0], boundary_values)
            counts = np.append(counts[counts > 0], boundary_counts)
            col_indices = np.full(len(values), col_idx)
            yield pa.record_batch(
                {"column": col_indices, "value": values, "count": counts}
            )


def _build_binned_dataset(
    df: DataFrame,
    edges: dict[str, np.ndarray],
    targets: Sequence[str],
    scales: _Scales,
    depth: int,
) -> _BinnedDataset:
    """Bin the rows into blocks, using an RDD because query planning would cost more than a pass.

    Rows are binned before they are partitioned by key, so each feature is shuffled as one byte.
    Every task emits full histograms. When deep trees make these larger than its input, each task
    processes a single step over more rows instead of all steps.
    """
    means = dict(zip(targets, scales.means, strict=True))

    load = scales.rows * len(targets)
    cores = df.sparkSession.sparkContext.defaultParallelism
    # Every pass waits for its last task, so round large task counts up to full waves.
    waves = math.ceil(load / _MOST_LOAD_PER_TASK / cores)
    max_tasks = load // min(_MIN_LOAD_PER_TASK, _MOST_LOAD_PER_TASK)
    num_tasks = max(2, min(waves * cores, max_tasks))
    num_cells = 2**depth * BINS * len(edges) * len(targets)
    split_by_step = num_tasks > 2 and num_cells > max(
        load / num_tasks, _MOST_COLLECTED_CELLS / 2
    )
    num_partitions = (
        max(2, math.ceil(num_tasks / len(targets))) if split_by_step else num_tasks
    )
    bin_rows = partial(_bin_batches, edges=edges, means=means, shares=num_partitions)
    chunks = df.mapInArrow(bin_rows, "share long, piece binary").rdd.map(tuple)
    blocks = (
        chunks.partitionBy(num_partitions, int)
        .values()
        .map(pickle.loads)
        .mapPartitions(_assemble_blocks)
    )
    if split_by_step:
        step_rdds = [
            blocks.map(partial(_select_step, step=step)) for step in range(len(targets))
        ]
        blocks = blocks.context.union(step_rdds)
    return _BinnedDataset(blocks, num_partitions)


def _bin_batches(
    batches: Iterator[pa.RecordBatch],
    edges: dict[str, np.ndarray],
    means: dict[str, float],
    shares: int,
) -> Iterator[pa.RecordBatch]:
    """Bin rows in batches, pickling keys, bins and residuals into one chunk per output partition."""
    slices = (
        batch.slice(offset, BLOCK_ROWS)
        for batch in batches
        for offset in range(0, len(batch), BLOCK_ROWS)
    )
    for group in _batch_by_block_size(slices, len):
        table = pa.Table.from_batches(group)
        keys = table["key"].to_numpy().view(np.uint64)
        # With so few edges, comparing against all of them is much faster than a binary search.
        below_masks = (
            table[name].to_numpy() < col_edges[:, None]
            for name, col_edges in edges.items()
        )
        bins = (
            BINS
            - 1
            - np.array([mask.view(np.uint8).sum(0, np.uint8) for mask in below_masks])
        )
        residuals = np.array(
            [table[name].to_numpy() - mean for name, mean in means.items()]
        )

        partition_ids = (keys % shares).astype(np.min_scalar_type(shares))
        order = np.argsort(partition_ids, kind="stable")
        unique_ids, starts = np.unique(partition_ids[order], return_index=True)
        chunks = [
            pickle.dumps(
                [
                    array.take(order[start:end], axis=-1)
                    for array in (keys, bins, residuals)
                ]
            )
            for start, end in pairwise([*starts, len(order)])
        ]
        yield pa.record_batch({"share": unique_ids.astype(np.int64), "piece": chunks})


def _assemble_blocks(pieces: Iterator[list[np.ndarray]]) -> Iterator[Block]:
    for group in _batch_by_block_size(pieces, lambda chunk: len(chunk[0])):
        arrays = [np.concatenate(parts, axis=-1) for parts in zip(*group, strict=True)]
        # Sort by hash: adjacent days share bins, and consecutive updates to one cell are slow.
        order = np.argsort(arrays[0])
        keys, bins, residuals = (array.take(order, axis=-1) for array in arrays)
        yield Block(
            keys=keys, bins=bins, residuals=dict(enumerate(residuals)), places={}, now=0
        )


def _batch_by_block_size(chunks: Iterable, count_rows: Callable) -> Iterator[list]:
    buffer, num_rows = [], 0
    for chunk in chunks:
        if num_rows + count_rows(chunk) > BLOCK_ROWS:
            yield buffer
            buffer, num_rows = [], 0
        buffer.append(chunk)
        num_rows += count_rows(chunk)
    if buffer:
        yield buffer


def _select_step(block: Block, step: int) -> Block:
    return block | {"residuals": {step: block["residuals"][step]}}


def _grow_trees(
    dataset: _BinnedDataset, params: BoostingParams, inputs: int, units: list[float]
) -> Iterator[tuple]:
    """Run all training passes, yielding each tree's key, routes and node statistics as it finishes."""
    blocks = dataset.rdd
    trees: dict[tuple[int, int], GrowingTree] = {}
    try:
        for pass_idx in range(params.trees + params.depth):
            if pass_idx < params.trees:
                for step, unit in enumerate(units):
                    trees[pass_idx, step] = GrowingTree(
                        params, pass_idx, step, inputs + step, unit
                    )
            routes = {key: tree.routes for key, tree in trees.items()}
            plan, prev_blocks = (
                TrainingPass(pass_idx, params.depth, params.row_share, units, routes),
                blocks,
            )

            if pass_idx % _PASSES_PER_STATE == 0:
                blocks = blocks.map(partial(advance_block, plan=plan))
                blocks.persist(StorageLevel.MEMORY_AND_DISK)
                if pass_idx % _PASSES_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
                trees = {
                    key: tree
                    for key, tree in trees.items()
                    if pass_idx - key[0] <= params.depth
                }
                plan = plan._replace(trees={key: routes[key] for key in trees})
            results = _run_pass(blocks, dataset.shares, plan, params)
            if blocks is not prev_blocks:
                prev_blocks.unpersist()

            for key, result in sorted(results.items()):
                if pass_idx - key[0] < params.depth:
                    trees[key].split(result)
                else:
                    stats = trees[key].finish(*result)
                    yield key, trees[key].routes, stats
    finally:
        blocks.unpersist()


def _run_pass(
    blocks: RDD, shares: int, plan: TrainingPass, params: BoostingParams
) -> dict:
    """Run one pass, returning splits for growing trees and leaf sums for fully grown trees."""
    pass_idx, units = plan.now, plan.units

    def evaluate_tree(tree_sums: tuple) -> tuple:
        (tree_idx, step), arrays = tree_sums
        if pass_idx - tree_idx == params.depth:
            return tree_sums
        return (tree_idx, step), find_best_splits(params, units[step], *arrays)

    sums = blocks.mapPartitions(partial(_partition_sums, plan=plan))
    num_cells = BINS * sum(
        len(tree["open"]) * len(tree["drawn"]) for tree in plan.trees.values()
    )
    if shares <= _SUMS_MERGED_AT_ONCE and shares * num_cells <= _MOST_COLLECTED_CELLS:
        return dict(map(evaluate_tree, _merge_sums_by_tree(sums.collect())))

    # Trees with the same index are equally large, so partition them round-robin.
    num_tasks = min(
        2 * len(units), max(2, math.ceil(shares * num_cells / _MOST_COLLECTED_CELLS))
    )
    shuffled = sums.partitionBy(num_tasks, lambda key: key[0] * len(units) + key[1])
    results = (
        shuffled.mapPartitions(_merge_sums_by_tree).map(evaluate_tree).collectAsMap()
    )
    shuffled.cleanShuffleDependencies()
    return results


def _partition_sums(blocks: Iterator[Block], plan: TrainingPass) -> Iterator[tuple]:
    block_sums = (measured(advance_block(block, plan), plan) for block in blocks)
    return _merge_sums_by_tree(chain.from_iterable(sums.items() for sums in block_sums))


def _merge_sums_by_tree(sums: Iterable[tuple]) -> Iterator[tuple]:
    """Reduce ``(tree key, sums)`` pairs to one total per tree."""
    totals = {}
    for key, arrays in sums:
        totals[key] = add_sums(totals[key], arrays) if key in totals else arrays
    return iter(totals.items())


def _persist_trees(
    spark: SparkSession, trees: Iterator[tuple], edges: np.ndarray
) -> DataFrame:
    """Write finished trees to shared storage in batches and return one row per tree."""

    def iter_tables() -> Iterator[pa.Table]:
        buffer, num_nodes = [], 0
        for (tree_idx, step), routes, stats in trees:
            if num_nodes >= _NODES_PER_WRITE:
                yield pa.Table.from_pylist(buffer)
                buffer, num_nodes = [], 0
            splits = {name: routes[name] for name in ("inputs", "lefts", "values")}
            thresholds = edges[routes["inputs"], np.minimum(routes["cuts"], BINS - 2)]
            buffer.append(
                {
                    "step": step + 1,
                    "tree": tree_idx,
                    "below": thresholds,
                    **splits,
                    **stats,
                }
            )
            num_nodes += len(thresholds)
        yield pa.Table.from_pylist(buffer)

    path = new_scratch_path(spark, "trees")
    for table in iter_tables():
        spark.createDataFrame(table).write.parquet(path, "append")
    return spark.read.parquet(path)
