"""Count exact Jaccard links within candidate groups without materializing the pairs.

Each group is partitioned into blocks. Each pair of blocks forms a tile, which returns a link count
and one spanning edge per set. On its own, this is quadratic for large clusters of near duplicates.
However, Jaccard distance is a metric, so sets within half the maximum distance of a common center
are all linked to each other. These sets form the core of a large group and only need to be counted.
Tiles are needed only for comparisons involving the remaining sets, called the fringe.

When only the classes are needed, the core radius doubles: every set linked to a central member is
in that member's class, whether or not those sets are linked to each other.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.components import find_local_roots
from barloom.llm.frames import broadcast_if_small
from barloom.llm.shingles import shingle_sets
from barloom.llm.words import pack_arrays, iter_text_blocks, unpack_arrays
from barloom.session import materialize

_BLOCK_SETS = 1000
_BLOCK_SHINGLES = 1_000_000
_COLUMNS_AT_ONCE = 4096
# Sets this close to the core boundary are compared in tiles, so rounding can't affect the result.
_ROUNDING_TOLERANCE = 1e-9


def find_exact_links(
    texts: DataFrame,
    candidates: DataFrame,
    threshold: float,
    width: int,
    counting: bool = True,
) -> DataFrame:
    """Return spanning edges (``node``, ``other``) of linked sets with partial ``links`` counts.

    ``candidates`` is a materialized table of ``group``, ``set_id``, ``size``, ``copies`` and the
    ``doc_key`` of a row in ``texts`` with that set. A link counts once per copy of the neighboring
    set. If ``counting`` is false, the connected components are the same, but ``links`` only
    indicates whether ``node`` has any links.
    """
    block_counts = candidates.groupBy("group").agg(
        _count_blocks(F.lit(True)).alias("blocks")
    )
    candidate_lookup = broadcast_if_small(
        candidates.join(broadcast_if_small(block_counts), "group")
    )
    members = materialize(
        texts.join(candidate_lookup, "doc_key").dropDuplicates(["set_id"])
    )
    core = broadcast_if_small(
        _find_core_sets(members.where(F.col("blocks") > 1), threshold, width, counting)
    )
    members = members.join(core, "set_id", "left")

    in_core = F.ifnull(F.col("in_core"), F.lit(False))
    group_stats = members.groupBy("group").agg(
        _count_blocks(~in_core).alias("fringe_blocks"),
        _count_blocks(in_core).alias("core_blocks"),
        F.min(F.when(in_core, F.col("set_id"))).alias("core_root"),
        F.sum(F.when(in_core, F.col("copies"))).alias("core_copies"),
    )
    members = members.join(broadcast_if_small(group_stats), "group")
    core_links = members.where(in_core).select(
        "set_id", "core_root", F.col("core_copies") - F.col("copies")
    )

    # Fringe blocks come first. Compare fringe sets with all blocks, core sets with fringe blocks only.
    fringe_blocks = F.col("fringe_blocks")
    core_blocks = F.col("core_blocks")
    block_id = F.when(in_core, fringe_blocks + F.pmod("set_id", core_blocks)).otherwise(
        F.pmod("set_id", fringe_blocks)
    )
    num_paired_blocks = F.when(in_core, fringe_blocks).otherwise(
        fringe_blocks + core_blocks
    )
    blocked_sets = members.where(fringe_blocks > 0).select(
        "group",
        "set_id",
        "copies",
        block_id.alias("own"),
        num_paired_blocks.alias("meets"),
        "text",
    )
    return _find_links_by_tile(_with_shingles(blocked_sets, width), threshold).union(
        core_links
    )


def _count_blocks(condition: Column) -> Column:
    """Return an aggregate for the number of blocks needed by the sets matching ``condition``."""
    effective_size = F.when(
        condition, F.greatest("size", F.lit(_BLOCK_SHINGLES // _BLOCK_SETS))
    )
    return F.ceil(F.zeroifnull(F.sum(effective_size)) / _BLOCK_SHINGLES)


def _with_shingles(df: DataFrame, width: int) -> DataFrame:
    """Replace the ``text`` column with a ``shingles`` column holding its shingle set."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingles = pack_arrays(*shingle_sets(block["text"], width))
            yield block.drop_columns("text").append_column("shingles", shingles)

    return df.mapInArrow(
        shingle_batches, df.drop("text").withColumn("shingles", F.lit(b"")).schema
    )


def _find_core_sets(
    members: DataFrame, threshold: float, width: int, counting: bool
) -> DataFrame:
    """Find the sets within the maximum distance of their group's center, or half if ``counting``.

    The center consists of the shingles found in a majority of the first block's sets. If
    ``counting`` is false, the member most similar to that set is used instead. The choice of center
    affects only performance, not the result.
    """

    def compute_center(block: pa.Table) -> pa.Table:
        shingles, offsets = unpack_arrays(block["shingles"].combine_chunks(), np.uint64)
        distinct, counts = np.unique(shingles, return_counts=True)
        center = distinct[2 * counts > len(block)]
        if not counting:
            center = max(
                np.split(shingles, offsets[1:-1]),
                key=partial(_jaccard_similarity, center),
            )
        return pa.table({"group": block["group"][:1], "centre": [center.tobytes()]})

    def filter_near_center(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingles, offsets = shingle_sets(block["text"], width)
            centers = (
                np.frombuffer(packed.as_buffer(), np.uint64)
                for packed in block["centre"]
            )
            similarities = map(
                _jaccard_similarity, np.split(shingles, offsets[1:-1]), centers
            )
            yield block.select(["set_id"]).filter(
                np.fromiter(similarities, float) >= min_similarity
            )

    min_similarity = (
        (1 + threshold) / 2 if counting else threshold
    ) + _ROUNDING_TOLERANCE
    first_block = members.where(F.pmod("set_id", F.col("blocks")) == 0).select(
        "group", "text"
    )
    by_group = _with_shingles(first_block, width).groupBy("group")
    centers = broadcast_if_small(
        by_group.applyInArrow(compute_center, "group long, centre binary")
    )
    # Much smaller sets can't qualify. Filter them so no row carries a center far larger than itself.
    size_filter = (
        F.col("size") >= min_similarity * F.length("centre") / np.uint64().itemsize
    )
    candidates = (
        members.join(centers, "group")
        .where(size_filter)
        .select("set_id", "text", "centre")
    )
    return candidates.mapInArrow(filter_near_center, "set_id long").withColumn(
        "in_core", F.lit(True)
    )


def _jaccard_similarity(one: np.ndarray, other: np.ndarray) -> float:
    overlap = len(np.intersect1d(one, other, assume_unique=True))
    return overlap / (len(one) + len(other) - overlap)


def _find_links_by_tile(sets: DataFrame, threshold: float) -> DataFrame:
    """Find links in the tiles that pair each set's ``own`` block with the first ``meets`` blocks."""
    block_id, paired_id = F.col("own"), F.col("met")
    tiles = sets.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("meets") - 1)))
    tiles = tiles.withColumns(
        {"low": F.least(block_id, paired_id), "high": F.greatest(block_id, paired_id)}
    )
    return tiles.groupBy("group", "low", "high").applyInArrow(
        lambda tile: _compare_tile(tile, threshold), "node long, other long, links long"
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare the sets of a tile's ``low`` and ``high`` blocks, which may be the same block."""
    ids, copies, block_ids = (
        tile[name].to_numpy() for name in ("set_id", "copies", "own")
    )
    in_low = block_ids == tile["low"][0].as_py()
    in_high = block_ids == tile["high"][0].as_py()
    low = np.flatnonzero(in_low)
    high = np.flatnonzero(in_high)
    shingles, offsets = unpack_arrays(tile["shingles"].combine_chunks(), np.uint64)
    sizes = np.diff(offsets)

    overlaps = _intersection_sizes(shingles, sizes, in_low, in_high)
    adjacency = overlaps / (sizes[low, None] + sizes[high] - overlaps) >= threshold
    adjacency &= low[:, None] != high
    link_counts = np.zeros(len(ids), np.int64)
    link_counts[low], link_counts[high] = (
        adjacency @ copies[high],
        copies[low] @ adjacency,
    )

    src, dst = np.nonzero(adjacency)
    id_order = np.argsort(ids)
    rank = np.argsort(id_order)
    roots = ids[id_order][find_local_roots(len(ids), rank[low[src]], rank[high[dst]])][
        rank
    ]
    return pa.table({"node": ids, "other": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, in_low: np.ndarray, in_high: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying binary matrices of the shared shingles."""
    set_indices = np.repeat(np.arange(len(sizes)), sizes)
    codes, distinct = pd.factorize(shingles)
    is_shared = np.bincount(codes) > 1
    for in_block in (in_low, in_high):
        is_shared &= (
            np.bincount(codes[in_block[set_indices]], minlength=len(distinct)) > 0
        )
    keep_mask = is_shared[codes]
    set_indices = set_indices[keep_mask]
    columns = (np.cumsum(is_shared) - 1)[codes[keep_mask]]

    overlaps = np.zeros((in_low.sum(), in_high.sum()))
    num_shared = is_shared.sum()
    for start in range(0, num_shared, _COLUMNS_AT_ONCE):
        matrix = np.zeros(
            (len(sizes), min(num_shared - start, _COLUMNS_AT_ONCE)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + _COLUMNS_AT_ONCE)
        matrix[set_indices[in_batch], columns[in_batch] - start] = 1
        overlaps += matrix[in_low] @ matrix[in_high].T
    return overlaps
