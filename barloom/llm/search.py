"""Exact top-k search by inner product, with distributed histogram selection.

Each tile pairs a query block with a candidate block and scores all pairs by matrix multiplication.
The score matrix is never stored or shuffled. Instead, tiles emit score histograms, the merged
histograms identify the bin containing each query's k-th score, and the next round subdivides that
bin. Once each bin is a single value, a final pass selects candidates at or above the k-th score.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.session import checkpoint_dataframe

_MAX_BIN_BITS = 10
_QUERY_BLOCK_VALUES = 1 << 19
_CANDIDATE_BLOCK_VALUES = 1 << 21
_SCORES_AT_ONCE = 1 << 20
_MAX_SCORE = 1 << 60
# Sentinel below every score and bin, with enough headroom to subtract without overflow.
_NO_SCORE = -(1 << 62)


def quantize_vectors(
    df: DataFrame, id_col: str, vector_col: str, scale: int
) -> DataFrame:
    """Return ``id`` and ``vector``, quantizing each component x to the integer floor(scale * x).

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    values = F.col(vector_col).cast("array<double>")
    return df.filter(F.forall(values, lambda x: F.abs(x) < math.inf)).select(
        F.col(id_col).alias("id"),
        F.transform(values, lambda x: F.floor(x * scale)).alias("vector"),
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, skip_own: bool = True
) -> DataFrame:
    """Return the ``k`` highest-scoring candidates per query, or all of them if there are fewer.

    Both inputs need an ``id`` and an integer ``vector``. The result has ``query_id``, a 1-based
    ``rank``, ``id`` and ``score``. Ties go to the smaller id. With ``skip_own``, candidates that
    have the same id as the query are excluded.

    Rows with a null id, vector or component are dropped, and shorter vectors are zero-padded.
    Duplicate candidates are ranked separately. Queries are deduplicated by id, keeping the
    lexicographically greatest vector. The result is empty if either input is empty, and other
    columns are ignored. Raises ``ValueError`` if scores could exceed 2**60.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    candidates = checkpoint_dataframe(_filter_valid_vectors(candidates))
    queries = checkpoint_dataframe(
        _filter_valid_vectors(queries)
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    tiles = _Tiles.covering(queries, candidates, skip_own)

    # Invariant: a query's k-th score is its ``needed``-th highest in [floor, floor + 2**bits).
    bits = (2 * tiles.bound).bit_length()
    bits_per_round = math.ceil(bits / math.ceil(bits / _MAX_BIN_BITS))
    state = queries.withColumns(
        {"floor": F.lit(-tiles.bound).cast("long"), "needed": F.lit(k)}
    )
    while bits:
        shift = max(bits - bits_per_round, 0)
        build_histograms = partial(_histograms, bins=1 << (bits - shift), shift=shift)
        counts = tiles.apply(state, build_histograms, "id", "bin", "count")
        state = checkpoint_dataframe(_narrow_score_range(state, counts, shift))
        bits = shift

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        tiles.apply(state, _select_top_candidates, "query_id", "id", "score")
        .select(
            "query_id", F.row_number().over(rank_window).alias("rank"), "id", "score"
        )
        .filter(F.col("rank") <= k)
    )


@dataclass(frozen=True)
class _Tiles:
    """Block partitioning of queries and candidates, with an upper bound on absolute scores."""

    candidates: DataFrame
    query_blocks: int
    candidate_blocks: int
    width: int
    bound: int
    skip_own: bool

    @classmethod
    def covering(
        cls, queries: DataFrame, candidates: DataFrame, skip_own: bool
    ) -> "_Tiles":
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
        )
        agg_exprs = [
            F.count("*").alias("rows"),
            F.zeroifnull(F.max(F.size("vector"))).alias("width"),
            F.zeroifnull(F.max(F.sqrt(squared_norm))).alias("norm"),
        ]
        query_stats, candidate_stats = (
            df.agg(*agg_exprs).first() for df in (queries, candidates)
        )
        bound = math.ceil(query_stats.norm * candidate_stats.norm * (1 + 1e-9)) + 1
        if bound > _MAX_SCORE:
            raise ValueError(
                "the vectors are too long for exact scores; quantize more coarsely"
            )

        width = max(min(query_stats.width, candidate_stats.width), 1)
        query_blocks = query_stats.rows * width // _QUERY_BLOCK_VALUES + 1
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        min_candidate_blocks = (
            candidate_stats.rows * width // _CANDIDATE_BLOCK_VALUES + 1
        )
        candidate_blocks = max(min_candidate_blocks, parallelism // query_blocks)
        return cls(candidates, query_blocks, candidate_blocks, width, bound, skip_own)

    def apply(self, queries: DataFrame, summarize: Callable, *names: str) -> DataFrame:
        """Score every tile and return the output of ``summarize`` as the columns ``names``."""
        # Doubles multiply much faster and are exact as long as all sums stay below 2**53.
        dtype = np.float64 if self.bound < 1 << 53 else np.int64
        score_fn = partial(
            _score_batches, width=self.width, dtype=dtype, skip_own=self.skip_own
        )

        def process_tile(asked: pa.Table, offered: pa.Table) -> pa.Table:
            parts = [summarize(*batch) for batch in score_fn(asked, offered)]
            return pa.table(
                list(np.hstack([np.empty((len(names), 0), np.int64), *parts])), names
            )

        num_rows = self.query_blocks
        num_cols = self.candidate_blocks
        left = queries.withColumns(
            {"row": _block_id(num_rows), "column": _explode_block_ids(num_cols)}
        )
        right = self.candidates.withColumns(
            {"row": _explode_block_ids(num_rows), "column": _block_id(num_cols)}
        )
        tiles = left.groupBy("row", "column").cogroup(right.groupBy("row", "column"))
        return tiles.applyInArrow(
            process_tile, ", ".join(f"{name} long" for name in names)
        )


def _narrow_score_range(state: DataFrame, counts: DataFrame, shift: int) -> DataFrame:
    """Narrow each query's score range to the lowest bin that contributes to its top k."""
    bins_desc_window = Window.partitionBy("id").orderBy(F.desc("bin"))
    threshold_bins = (
        counts.groupBy("id", "bin")
        .agg(F.sum("count").alias("count"))
        .withColumn("above", F.sum("count").over(bins_desc_window) - F.col("count"))
        .join(state.select("id", "needed"), "id")
        .filter(F.col("above") < F.col("needed"))
        .groupBy("id")
        .agg(F.min("bin").alias("bin"), F.max("above").alias("above"))
    )
    return state.join(threshold_bins, "id").select(
        "id",
        "vector",
        (F.col("floor") + F.shiftleft("bin", shift)).alias("floor"),
        (F.col("needed") - F.col("above")).alias("needed"),
    )


def _score_batches(
    asked: pa.Table, offered: pa.Table, width: int, dtype: type, skip_own: bool
) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Yield the query state, sorted candidate ids and score matrix for each batch of queries."""
    if not offered.num_rows:
        return
    offered = offered.sort_by("id")
    ids = offered["id"].to_numpy()
    matrix = _to_matrix(offered["vector"].combine_chunks(), width, dtype)
    for batch in asked.to_batches(
        _SCORES_AT_ONCE // max(len(ids), 1 << _MAX_BIN_BITS) + 1
    ):
        state = {
            name: batch[name].to_numpy()[:, None] for name in ("id", "floor", "needed")
        }
        scores = (_to_matrix(batch["vector"], width, dtype) @ matrix.T).astype(np.int64)
        if skip_own:
            scores[state["id"] == ids] = _NO_SCORE
        yield state, ids, scores


def _histograms(
    state: dict, _: np.ndarray, scores: np.ndarray, bins: int, shift: int
) -> tuple:
    """Return per-query score histograms as (query id, bin, count) arrays.

    Bins below the tile's top ``needed`` scores are pruned, as they can't contain the k-th score.
    """
    bin_indices = np.clip((scores - state["floor"]) >> shift, -1, bins) + 1
    bin_indices += np.arange(len(scores))[:, None] * (bins + 2)
    counts = np.bincount(bin_indices.ravel(), minlength=len(scores) * (bins + 2))
    counts = counts.reshape(-1, bins + 2)[:, 1:-1]
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bin_idx = np.nonzero((counts > 0) & (counts_above < state["needed"]))
    return state["id"][query_idx, 0], bin_idx, counts[query_idx, bin_idx]


def _select_top_candidates(state: dict, ids: np.ndarray, scores: np.ndarray) -> tuple:
    """Return (query id, candidate id, score) arrays for candidates at or above the k-th score.

    Only the first ``needed`` candidates tied with the k-th score are included.
    """
    is_tied = scores == state["floor"]
    mask = (scores > state["floor"]) | is_tied & (
        is_tied.cumsum(axis=1) <= state["needed"]
    )
    query_idx, candidate_idx = np.nonzero(mask)
    return (
        state["id"][query_idx, 0],
        ids[candidate_idx],
        scores[query_idx, candidate_idx],
    )


def _to_matrix(vectors: pa.ListArray, width: int, dtype: type) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(F.col("id").cast("long"), F.col("vector").cast("array<long>"))
    return typed.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _block_id(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("id"), num_blocks).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
