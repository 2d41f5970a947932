"""Bin-pack document pieces into as few training sequences as possible, without splitting them.

Packing is global. Spark counts the pieces by length and ranks them within each length. Bins are
planned from this histogram, whose size is bounded by the sequence capacity in tokens. Each piece's
length and rank then determine its sequence and offset.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.bins import BinPattern, plan_bins
from barloom.llm.frames import nest_input_columns, div, unnest_input_columns
from barloom.llm.ranges import PrefixSums
from barloom.session import materialize, create_literal_dataframe

_RUN_SCHEMA = "length long, first_rank long, end_rank long, repeats long, sequence long, offset long"


def pack_pieces(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Provably dominant combinations of pieces are assigned first, and the rest are packed by best
    fit. Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length
    are assigned in hash order, and duplicate rows and null ids are packed normally. Empty input
    gives empty output. Other columns pass through, except that results replace columns of the same
    name.

    Raises ``ValueError`` if any length is null or outside the range 1 to ``capacity``.
    """
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "piece")
    keyed = materialize(
        nest_input_columns(pieces, length=F.col("length").cast("long"), draw=sort_key)
    )
    ranks = PrefixSums(keyed, "length", "draw", F.lit(1))
    counts = dict(ranks.totals("count").limit(capacity + 1).collect())
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    runs = create_literal_dataframe(
        pieces.sparkSession, _generate_runs(plan_bins(counts, capacity)), _RUN_SCHEMA
    )
    rank = F.col("rank")
    first_rank = F.col("first_rank")
    with_runs = ranks.with_sum_before("rank").join(F.broadcast(runs), "length")
    return unnest_input_columns(
        with_runs.filter((rank >= first_rank) & (rank < F.col("end_rank"))),
        sequence_id=F.col("sequence") + div(rank - first_rank, F.col("repeats")),
        offset=F.col("offset")
        + (rank - first_rank) % F.col("repeats") * F.col("length"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _generate_runs(patterns: list[BinPattern]) -> Iterator[tuple[int, ...]]:
    """Yield rows mapping each length's rank ranges to a starting sequence and offset.

    The number of rows is bounded by the capacity alone, regardless of the number of pieces.
    """
    next_rank, sequence_id = Counter(), 0
    for runs, num_bins in patterns:
        offset = 0
        for length, repeats in runs:
            yield length, next_rank[length], next_rank[
                length
            ] + repeats * num_bins, repeats, sequence_id, offset
            next_rank[length] += repeats * num_bins
            offset += repeats * length
        sequence_id += num_bins
