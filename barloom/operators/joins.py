"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.session import checkpoint_dataframe, estimate_task_count

MAX_BROADCAST_BYTES = 32 << 20

_ROW_OVERHEAD_BYTES = 32
_MAX_SALT_BUCKETS = 1000


def prepare_lookup_table(rows: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join, and broadcast it if its measured size allows.

    Larger tables use a sort-merge join. Checkpointing lets adaptive query execution (AQE) split
    skewed partitions on the other side, which an aggregation on the join key would prevent.
    """
    checkpointed = checkpoint_dataframe(rows)
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    (total_bytes,) = checkpointed.agg(F.zeroifnull(F.sum(row_bytes))).first()
    return (
        F.broadcast(checkpointed)
        if total_bytes <= MAX_BROADCAST_BYTES
        else checkpointed.hint("merge")
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str | Sequence[str], how: str, row_id: str
) -> DataFrame:
    """Join ``rows`` to a table with one row per ``key``; ``how`` is 'inner', 'left' or 'semi'.

    AQE can't split a hot key if the other side comes directly from an aggregation on that key.
    Instead, one pass finds the hot keys, whose count is bounded by the number of salt buckets.
    Their rows are salted by ``row_id``, and only their lookup rows are replicated.
    Keys containing nulls are salted in the same way.
    """
    num_buckets = min(max(estimate_task_count(rows), 2), _MAX_SALT_BUCKETS)
    join_keys = [key] if isinstance(key, str) else list(key)
    key_hash = F.xxhash64(*join_keys)
    (hot_key_hashes,) = (
        rows.select(key_hash.alias("hash")).freqItems(["hash"], 1 / num_buckets).first()
    )
    buckets_per_key = F.when(key_hash.isin(hot_key_hashes), num_buckets).otherwise(1)

    salted_rows = rows.withColumn("_salt", F.pmod(F.hash(row_id), buckets_per_key))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), buckets_per_key - 1))
    )
    return salted_rows.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")
