"""Deterministic shuffling into equal-sized shards, using a Feistel permutation of row numbers.

A row's position depends only on its row number, the row count and the seed, and the mapping is
invertible. A data loader can therefore compute which row is in any slot without reading an index.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.feistel import RoundFunction, permute_range
from barloom.llm.frames import nest_input_columns, div, unnest_input_columns
from barloom.llm.ranges import with_row_numbers


def assign_shards(
    df: DataFrame, shards: int, seed: int = 0, key_col: str = "doc_id"
) -> DataFrame:
    """Add ``row_number`` (0-based, by ascending ``key_col``), ``shard`` and ``slot``.

    Shard sizes differ by at most one row, and each shard's slots are contiguous from 0. Null keys
    sort first. Rows with equal keys are ordered by a content hash, and each duplicate row gets its
    own slot. Empty input gives empty output. All other columns pass through regardless of type,
    except that the output columns overwrite any with the same name.
    """
    if shards < 1:
        raise ValueError(f"there must be at least one shard, not {shards}")
    keyed = nest_input_columns(
        df, key=F.col(key_col), content=F.xxhash64(F.struct("*").cast("string"))
    )
    numbered, row_count = with_row_numbers(keyed, "number", "key", "content")
    permuted = numbered.withColumn(
        "position",
        permute_range(F.col("number"), row_count, _seeded_round_function(seed)),
    )
    return unnest_input_columns(
        permuted,
        row_number=F.col("number"),
        shard=(F.col("position") % shards).cast("int"),
        slot=div(F.col("position"), shards),
    )


def row_number_at(
    shard: Column, slot: Column, row_count: int, shards: int, seed: int = 0
) -> Column:
    """Return the row number that ``assign_shards`` maps to a slot, given ``row_count`` rows."""
    return permute_range(
        slot * shards + shard, row_count, _seeded_round_function(seed), inverse=True
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with file names sorting in slot order.

    Multiple tasks can write each shard, so a shard does not have to fit on one machine.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _seeded_round_function(seed: int) -> RoundFunction:
    return lambda round_no, half: F.xxhash64(F.lit(seed), round_no, half)
