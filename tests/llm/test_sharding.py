"""Test that the Feistel shuffle is a reproducible, invertible permutation."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barloom.llm.feistel import permute_range
from barloom.llm.sharding import assign_shards, row_number_at, write_shards
from tests.builders import collect_sorted
from tests.llm.builders import (
    make_corpus,
    doc,
    edge_case_docs,
    with_conflicting_columns,
)


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 1025])
def test_cycle_walking_permutes_any_range(spark, size):
    permuted = permute_range(F.col("id"), size, F.xxhash64)
    restored = permute_range(F.col("there"), size, F.xxhash64, inverse=True)
    rows = (
        spark.range(size)
        .withColumn("there", permuted)
        .withColumn("back", restored)
        .collect()
    )
    assert (
        sorted(row.there for row in rows)
        == [row.back for row in rows]
        == list(range(size))
    )


def test_shard_assignment_is_balanced_contiguous_and_invertible(spark):
    rows = [doc(n * n - 500, "text") for n in range(993)] + edge_case_docs(10**12)
    sharded_df = assign_shards(
        with_conflicting_columns(make_corpus(spark, rows), "slot", "number"), 8
    )
    sharded_df = sharded_df.withColumn(
        "back", row_number_at(F.col("shard"), F.col("slot"), len(rows), 8)
    )
    actual = sharded_df.orderBy("row_number").collect()

    assert [row.doc_id for row in actual] == [
        None,
        *sorted(row[0] for row in rows[:-1]),
    ]
    assert [(row.row_number, row.back) for row in actual] == [
        (n, n) for n in range(len(rows))
    ]
    positions = [row.slot * 8 + row.shard for row in actual]
    assert sorted(positions) == list(range(len(rows))) and actual[0].number == "mine"
    assert abs(np.corrcoef(positions, range(len(rows)))[0, 1]) < 0.1
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.1


def test_shard_assignment_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_corpus(spark, [doc(n // 2, f"text {n}") for n in range(200)])
    baseline = collect_sorted(assign_shards(docs_df, 3))
    assert baseline == collect_sorted(assign_shards(docs_df.repartition(5), 3))
    assert baseline != collect_sorted(assign_shards(docs_df, 3, seed=1))


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(make_corpus(spark, [doc(n, "") for n in range(51)]), 2),
        f"{tmp_path}/out",
    )
    files = sorted(Path(tmp_path, "out/shard=0").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(26))


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(make_corpus(spark, []), 8).isEmpty()
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(make_corpus(spark, []), 0)
