"""Score feature rows with stored model bundles.

Scoring needs no shuffle: the trees are broadcast after a size check, and each task evaluates them
on its Arrow batches. Large models are broadcast in parts, so the driver's Python process never
holds the entire model in memory.
"""

import logging
import pickle
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.documents import build_map
from barloom.functions.numbers import nan_to_null
from barloom.models.trees import leaf_values, build_chain, predict_chain
from barloom.operators.features import get_feature_columns
from barloom.operators.targets import prediction_names
from barloom.session import checkpoint_dataframe
from barloom.settings import DEFAULT_MODEL, STEPS

log = logging.getLogger(__name__)

# A node takes 6 to 48 bytes. The deepest preset produces at most 5.2 million nodes per bundle.
MAX_BROADCAST_NODES = 8_000_000

# Node rows are several times larger than assembled trees, so executors assemble all but small models.
_MOST_COLLECTED_NODES = 200_000
_TREES_PER_PART = 50


class _Chain(NamedTuple):
    """The first step's input features, and the broadcast ensembles that are summed for each step."""

    inputs: set[str]
    steps: list[list[Broadcast]]


def predict(
    df: DataFrame,
    bundles_df: DataFrame,
    model_id: str = DEFAULT_MODEL,
    steps: int = STEPS,
    extra_features: Sequence[str] = (),
) -> DataFrame:
    """Add one bundle's ``pred_step_1`` to ``pred_step_<steps>``, using standard and extra features."""
    (chains,) = _load_chains(bundles_df, [model_id], MAX_BROADCAST_NODES)
    return _with_predictions(df, model_id, chains[model_id], steps, extra_features)


def predict_from_nodes(
    df: DataFrame, nodes_df: DataFrame, steps: int, extra_features: Sequence[str] = ()
) -> DataFrame:
    """Add the same columns as ``predict`` directly from a chain's nodes, without building a bundle."""
    num_nodes = nodes_df.count()
    _check_size(DEFAULT_MODEL, num_nodes, MAX_BROADCAST_NODES)
    return _with_predictions(
        df, DEFAULT_MODEL, _build_chain(nodes_df, num_nodes), steps, extra_features
    )


def predict_by_row(
    df: DataFrame,
    bundles_df: DataFrame,
    model_ids: Sequence[str],
    steps: int = STEPS,
    max_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Score each row with the bundle identified by its ``model_id`` column.

    Steps beyond a bundle's horizon are null. Bundles that together exceed the broadcast limit are
    applied in successive groups.
    """
    scored_df = df.withColumn("_predicted", F.lit(None).cast("array<double>"))
    for group_idx, chains in enumerate(_load_chains(bundles_df, model_ids, max_nodes)):
        scored_df = checkpoint_dataframe(scored_df) if group_idx else scored_df
        predictions = _predictions(df, chains, steps, F.col("model_id"))
        scored_df = scored_df.withColumn(
            "_predicted", F.coalesce("_predicted", predictions)
        )
    return _expand_step_columns(scored_df, steps)


def predict_with_each_bundle(
    df: DataFrame, bundles_df: DataFrame, model_ids: Sequence[str]
) -> DataFrame:
    """Return each input row once per bundle, with ``model_id`` and that bundle's predictions.

    Features are serialized to Python workers once per group of bundles within the broadcast limit.
    """
    scored_dfs = []
    for chains in _load_chains(bundles_df, model_ids, MAX_BROADCAST_NODES):
        predictions = {
            model_id: _predictions(df, {model_id: chain}, STEPS, F.lit(model_id))
            for model_id, chain in chains.items()
        }
        by_model = F.explode(build_map(**predictions)).alias("model_id", "_predicted")
        scored_dfs.append(df.select("*", by_model))
    return _expand_step_columns(reduce(DataFrame.union, scored_dfs), STEPS)


def predict_staged(df: DataFrame, bundles_df: DataFrame, model_id: str) -> DataFrame:
    """Add a ``staged`` column with the first step's cumulative prediction after each tree."""
    (chains,) = _load_chains(bundles_df, [model_id], MAX_BROADCAST_NODES)
    broadcasts = chains[model_id].steps[0]
    feature_cols = get_feature_columns(df)

    @F.arrow_udf("array<double>")
    def predict_stages(*features: pa.Array) -> pa.Array:
        ensembles = [part.value for part in broadcasts]
        leaves = leaf_values(
            ensembles, _to_numpy(feature_cols, features), len(features[0])
        )
        return _to_list_array(np.array(list(accumulate(leaves))).T)

    return df.withColumn("staged", predict_stages(*feature_cols))


def _load_chains(
    bundles_df: DataFrame, model_ids: Sequence[str], max_nodes: int
) -> Iterator[dict[str, _Chain]]:
    """Load the requested bundles in groups of at most ``max_nodes`` nodes."""
    selected_df = bundles_df.filter(F.col("model_id").isin(list(model_ids)))
    node_counts = dict(
        selected_df.groupBy("model_id").agg(F.sum(F.size("nodes.node"))).collect()
    )
    if missing_ids := set(model_ids).difference(node_counts):
        raise LookupError(f"no model bundle named {', '.join(sorted(missing_ids))}")

    groups, capacity = [], -1
    for model_id, num_nodes in sorted(node_counts.items()):
        _check_size(model_id, num_nodes, max_nodes)
        if num_nodes > capacity:
            groups, capacity = [*groups, []], max_nodes
        groups[-1].append(model_id)
        capacity -= num_nodes

    def select_nodes(model_id: str) -> DataFrame:
        return selected_df.filter(F.col("model_id") == model_id).select(
            F.inline("nodes")
        )

    for group in groups:
        if sum(node_counts[name] for name in group) > _MOST_COLLECTED_NODES:
            yield {
                name: _build_chain(select_nodes(name), node_counts[name])
                for name in group
            }
            continue
        table = (
            selected_df.filter(F.col("model_id").isin(group))
            .select("model_id", "nodes")
            .toArrow()
        )
        nodes_by_model = {
            name: table.filter(pc.equal(table["model_id"], name))["nodes"]
            for name in group
        }
        yield {
            name: _broadcast_chain(
                bundles_df.sparkSession,
                pa.Table.from_struct_array(pc.list_flatten(nodes)),
            )
            for name, nodes in nodes_by_model.items()
        }


def _broadcast_chain(spark: SparkSession, nodes: pa.Table) -> _Chain:
    """Build a small chain on the driver, with one broadcast per step."""
    steps = build_chain(nodes)
    inputs = {name for first_step in steps[:1] for name in first_step["inputs"]}
    return _Chain(inputs, [[spark.sparkContext.broadcast(step)] for step in steps])


def _build_chain(nodes_df: DataFrame, num_nodes: int) -> _Chain:
    """Build a chain from node rows. For large chains, the driver only broadcasts executor-built parts."""
    if num_nodes <= _MOST_COLLECTED_NODES:
        return _broadcast_chain(nodes_df.sparkSession, nodes_df.toArrow())

    def build_ensemble(part: pa.Table) -> pa.Table:
        (ensemble,) = build_chain(part)
        return part.select(["step", "part"])[:1].append_column(
            "linked", [[pickle.dumps(ensemble)]]
        )

    partition_keys = {
        "step": F.col("step").cast("int"),
        "part": F.floor(F.col("tree") / _TREES_PER_PART),
    }
    parts_df = (
        nodes_df.withColumns(partition_keys)
        .repartitionByRange(num_nodes // _MOST_COLLECTED_NODES + 1, *partition_keys)
        .groupBy(*partition_keys)
        .applyInArrow(build_ensemble, "step int, part long, linked binary")
        .sortWithinPartitions(*partition_keys)
    )
    chain = _Chain(set(), [])
    for _, step_parts in groupby(
        parts_df.toLocalIterator(prefetchPartitions=True), lambda part: part.step
    ):
        chain.steps.append([])
        for ensemble in (pickle.loads(part.linked) for part in step_parts):
            chain.steps[-1].append(
                nodes_df.sparkSession.sparkContext.broadcast(ensemble)
            )
            if len(chain.steps) == 1:
                chain.inputs.update(ensemble["inputs"])
    return chain


def _check_size(model_id: str, num_nodes: int, max_nodes: int) -> None:
    if num_nodes > max_nodes:
        raise ValueError(
            f"model {model_id} has {num_nodes} nodes; the limit is {max_nodes}"
        )


def _with_predictions(
    df: DataFrame,
    model_id: str,
    chain: _Chain,
    steps: int,
    extra_features: Sequence[str],
) -> DataFrame:
    if len(chain.steps) < steps:
        raise ValueError(f"model {model_id} predicts fewer than {steps} steps")
    predictions = _predictions(
        df, {model_id: chain}, steps, F.lit(model_id), extra_features
    )
    return _expand_step_columns(df.withColumn("_predicted", predictions), steps)


def _predictions(
    df: DataFrame,
    chains: dict[str, _Chain],
    steps: int,
    model_id: Column,
    extra_features: Sequence[str] = (),
) -> Column:
    """Build an array column of ``steps`` predictions, null for rows whose model is not in ``chains``."""
    broadcasts = [chain.steps[:steps] for chain in chains.values()]
    feature_cols = list(dict.fromkeys([*get_feature_columns(df), *extra_features]))
    for name, chain in chains.items():
        if missing_features := chain.inputs.difference(feature_cols):
            log.warning(
                "model %s gets no %s and treats them as missing",
                name,
                sorted(missing_features),
            )

    @F.arrow_udf("array<double>")
    def predict_batch(model_positions: pa.Array, *features: pa.Array) -> pa.Array:
        columns = _to_numpy(feature_cols, features)
        model_by_row = model_positions.to_numpy()
        result = np.full((len(model_positions), steps), np.nan)
        for model_pos in np.unique(model_by_row[model_by_row > 0]):
            row_indices = np.flatnonzero(model_by_row == model_pos)
            model_columns = {
                name: values[row_indices] for name, values in columns.items()
            }
            chain = [
                [part.value for part in step] for step in broadcasts[model_pos - 1]
            ]
            result[row_indices, : len(chain)] = np.column_stack(
                predict_chain(chain, model_columns, len(row_indices))
            )
        return _to_list_array(result, absent=model_by_row == 0)

    return predict_batch(
        F.zeroifnull(F.array_position(F.lit(list(chains)), model_id)), *feature_cols
    )


def _expand_step_columns(scored_df: DataFrame, steps: int) -> DataFrame:
    indexed_names = enumerate(prediction_names(steps))
    columns = {name: nan_to_null(F.col("_predicted")[i]) for i, name in indexed_names}
    return scored_df.withColumns(columns).drop("_predicted")


def _to_numpy(
    names: Sequence[str], arrays: Sequence[pa.Array]
) -> dict[str, np.ndarray]:
    return {
        name: array.to_numpy(zero_copy_only=False)
        for name, array in zip(names, arrays, strict=True)
    }


def _to_list_array(matrix: np.ndarray, absent: np.ndarray | None = None) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    null_mask = None if absent is None else pa.array(absent)
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=null_mask)
