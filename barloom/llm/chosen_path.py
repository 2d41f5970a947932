"""Chosen Path set similarity search (Christiani, Pagh and Sivertsen, 2018).

Each bucket of sets is split recursively on a few tokens sampled from their MinHash sketches, with
one child per shared token, until it is small enough for pairwise comparison. A bucket samples
1 / threshold positions on average, so a similar pair is expected to collide in one child at every
depth, while dissimilar pairs separate quickly. Independent repetitions reach the target recall.

Buckets are split with shuffles until they fit in a single task, then split locally in that task.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.components import find_local_roots
from barloom.llm.frames import broadcast_if_small
from barloom.llm.shingles import SKETCH_TOKENS
from barloom.llm.words import mix64, span_indices, unpack_arrays
from barloom.session import checkpoint_dataframe


@dataclass(frozen=True)
class ChosenPath:
    """Similarity search that finds a pair at ``threshold`` similarity with probability ``recall``.

    Recall is higher for more similar pairs. Buckets of up to ``leaf_size`` sets are compared
    pairwise by sketch. A bucket that is still larger at ``max_depth`` is considered dense, and all
    its pairs become candidates. ``task_size`` is the largest bucket processed in a single task.
    """

    threshold: float = 0.8
    recall: float = 0.99
    seed: int = 0
    leaf_size: int = 32
    task_size: int = 20_000
    max_depth: int = 8

    def __post_init__(self):
        if not (0.3 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must be from 0.3 to 1, and the recall between 0 and 1"
            )

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching sketch tokens. Uses a tenth of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 10)
        )

    @property
    def runs(self) -> int:
        """Number of repetitions to reach ``recall``, even if a pair must collide to ``max_depth``."""
        min_samples, extra_sample_prob = divmod(1 / self.threshold, 1)
        match_rate = np.linspace(0, 1, SKETCH_TOKENS + 1)
        miss_prob = 0.0
        for _ in range(self.max_depth):
            child_miss_prob = 1 - match_rate + match_rate * miss_prob
            miss_prob = child_miss_prob**min_samples * (
                1 - extra_sample_prob + extra_sample_prob * child_miss_prob
            )
        miss_prob[: self.least_agreement] = 1

        num_runs, match_pmf = 1, self._agreement_odds()
        while match_pmf @ miss_prob**num_runs > 1 - self.recall:
            num_runs += 1
        return num_runs

    def candidate_links(self, sets: DataFrame) -> DataFrame:
        """Return edges (``node``, ``other``) that connect every candidate pair found.

        ``sets`` is a materialized table of ``set_id`` and ``sketch``. Pairs may be connected only
        transitively, so the edge count never exceeds the number of bucket memberships. All
        repetitions share the same shuffles.
        """
        sketches = sets.select("set_id", "sketch")
        root_paths = F.array(
            *[F.xxhash64(F.lit(self.seed), F.lit(run)) for run in range(self.runs)]
        )
        buckets = sketches.withColumn("path", F.explode(root_paths))
        edge_dfs = []
        size = F.col("size")
        fits_in_task = F.col("size") <= self.task_size

        for depth in range(1, self.max_depth + 1):
            children = self._split(buckets)
            bucket_aggs = F.count("*").alias("size"), F.min("set_id").alias("least")
            bucket_stats = broadcast_if_small(
                children.groupBy("path").agg(*bucket_aggs).filter(size > 1)
            )
            total_aggs = F.sum(F.when(fits_in_task, size)), F.count_if(~fits_in_task)
            small_row_count, large_bucket_count = bucket_stats.agg(*total_aggs).first()
            members = children.join(bucket_stats, "path")
            small_buckets = (
                members.filter(fits_in_task)
                .select("set_id", "path")
                .join(sketches, "set_id")
            )
            edge_dfs.append(self._finish(small_buckets, small_row_count or 0, depth))
            if not large_bucket_count:
                return reduce(DataFrame.union, edge_dfs)
            members = checkpoint_dataframe(members.filter(~fits_in_task))
            buckets = members.join(sketches, "set_id")
        return reduce(DataFrame.union, [*edge_dfs, members.select("set_id", "least")])

    def _split(self, buckets: DataFrame) -> DataFrame:
        uniform_draw = F.col("path") / 2.0**64 + 0.5
        sample_ids = F.sequence(
            F.lit(1), F.floor(1 / self.threshold + uniform_draw).cast("int")
        )
        position = F.pmod(F.xxhash64("path", "sample"), SKETCH_TOKENS).cast("int")
        token = F.substring("sketch", position * 4 + 1, F.lit(4))
        sampled = buckets.withColumn("sample", F.explode(sample_ids))
        return sampled.select(
            "set_id", F.xxhash64("path", "sample", token).alias("path")
        )

    def _finish(self, buckets: DataFrame, row_count: int, depth: int) -> DataFrame:
        """Finish the search locally for buckets that fit in a task, batching many per UDF call."""

        def search_batch(table: pa.Table) -> pa.Table:
            ids, first_indices, members = np.unique(
                table["set_id"].to_numpy(), True, True
            )
            tokens, _ = unpack_arrays(
                table["sketch"].take(first_indices).combine_chunks(), np.uint32
            )
            paths = table["path"].to_numpy().view(np.uint64)
            pairs = self._descend(tokens.reshape(len(ids), -1), members, paths, depth)
            roots = ids[find_local_roots(len(ids), *pairs)]
            return pa.table({"node": ids, "other": roots}).filter(ids != roots)

        parallelism = buckets.sparkSession.sparkContext.defaultParallelism
        batches = buckets.withColumn(
            "pack", F.pmod("path", max(row_count // self.task_size, 4 * parallelism))
        )
        return batches.groupBy("pack").applyInArrow(
            search_batch, "node long, other long"
        )

    def _descend(
        self, sketches: np.ndarray, members: np.ndarray, paths: np.ndarray, depth: int
    ) -> np.ndarray:
        """Split the buckets breadth-first and return the candidate pairs."""
        pairs = [np.empty((2, 0), np.int64)]
        min_matches = self.least_agreement
        while len(members):
            order = np.argsort(paths)
            members, paths = members[order], paths[order]
            _, starts, sizes = np.unique(paths, return_index=True, return_counts=True)
            starts = np.repeat(starts, sizes)
            sizes = np.repeat(sizes, sizes)

            leaf_idx = np.flatnonzero(sizes <= self.leaf_size)
            for offset in range(1, self.leaf_size):
                leaf_idx = leaf_idx[
                    leaf_idx + offset < starts[leaf_idx] + sizes[leaf_idx]
                ]
                leaf_pairs = np.stack([members[leaf_idx], members[leaf_idx + offset]])
                match_counts = np.count_nonzero(
                    sketches[leaf_pairs[0]] == sketches[leaf_pairs[1]], axis=1
                )
                pairs.append(leaf_pairs[:, match_counts >= min_matches])

            large_idx = np.flatnonzero(sizes > self.leaf_size)
            if depth >= self.max_depth:
                return np.hstack(
                    [*pairs, np.stack([members[large_idx], members[starts[large_idx]]])]
                )
            sample_counts = (1 / self.threshold + paths[large_idx] / 2.0**64).astype(
                np.int64
            )
            members = np.repeat(members[large_idx], sample_counts)
            paths = np.repeat(paths[large_idx], sample_counts)
            paths = mix64(
                paths + span_indices(0 * sample_counts, sample_counts).astype(np.uint64)
            )
            paths = mix64(paths + sketches[members, paths % SKETCH_TOKENS])
            depth = depth + 1
        return np.hstack(pairs)

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching tokens for a pair at the threshold."""
        matches = np.arange(SKETCH_TOKENS + 1)
        match_prob = float(self.threshold)
        coefficients = np.array(
            [math.comb(SKETCH_TOKENS, count) for count in matches], float
        )
        return (
            coefficients
            * match_prob**matches
            * (1 - match_prob) ** (SKETCH_TOKENS - matches)
        )
