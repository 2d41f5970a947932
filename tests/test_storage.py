"""Test stored tables, raw snapshots, schema validation and the shared directory."""

import math
from datetime import datetime
from pathlib import Path
from threading import Event
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from barloom.operators.features import build_features
from barloom.session import map_concurrently, get_shared_root, create_literal_dataframe
from barloom.sources.files import Folder
from barloom.sources.store import MAX_FOLDERS, Batch, StoredTable
from barloom.sources.tables import SchemaError, conform_to_schema
from barloom.workspace import Workspace
from tests.builders import day, feed, make_feed, fail_before_commit, collect_sorted


def pairs(spark, *rows):
    return create_literal_dataframe(spark, rows, "key int, value string")


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_data_round_trips_in_every_format(spark, workspace, file_format):
    texts = [
        "padded ",
        " lead",
        'say "hi", twice',
        "two\nlines",
        "",
        None,
        "東部",
        "a\\b",
        "#",
    ]
    timestamp = datetime(2024, 1, 1, 1, 2, 3, 456789)
    rows = [(i, text, math.pi / 10**i, timestamp) for i, text in enumerate(texts)]
    input_df = create_literal_dataframe(
        spark, rows, "place int, text string, price double, at timestamp_ntz"
    )
    workspace.table("t", file_format=file_format).replace(input_df)
    assert collect_sorted(StoredTable(spark, workspace.path("t")).read()) == rows


def test_failure_before_commit_leaves_table_unchanged(spark, workspace):
    table = workspace.table("t")
    with fail_before_commit("t"):
        table.replace(pairs(spark, (1, "lost")))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(pairs(spark, (1, "a")))
    with fail_before_commit("t"):
        table.replace(pairs(spark, (1, "lost")))
    assert collect_sorted(StoredTable(spark, table.folder.path).read()) == [(1, "a")]


def test_append_with_token_is_idempotent_across_runs(spark, workspace):
    workspace.table("t").append(pairs(spark, (1, "a")), token="first")
    reopened = StoredTable(spark, workspace.path("t"))
    reopened.append(pairs(spark, (1, "again")), token="first").append(
        pairs(spark, (2, "b"))
    )
    assert collect_sorted(reopened.read()) == [(1, "a"), (2, "b")]


def test_idempotency_tokens_are_never_evicted(spark, workspace):
    table = workspace.table("t").append(pairs(spark, (1, "a")), token="first")
    df = table.read()
    with mock.patch.object(StoredTable, "_write", return_value={}):
        for batch_id in range(120):
            table.append(df, f"other {batch_id}").append(
                df, Batch("job", "query", batch_id)
            )
    reopened = StoredTable(spark, workspace.path("t"))
    reopened.append(df, "first").append(df, Batch("job", "query", 0))
    assert collect_sorted(reopened.read()) == [(1, "a")] and not reopened.has(
        Batch("job", "query", 120)
    )


def test_compaction_limits_folder_count_and_skips_large_initial_folder(
    spark, workspace
):
    appended_table = workspace.table("a")
    revised_table = workspace.revised_table("r", ["key"], F.col("key") % 2)
    initial_df = spark.range(20_000, numPartitions=1).selectExpr(
        "int(id) key", "md5(string(id)) value"
    )
    initial_folders = [
        *appended_table.append(initial_df).paths(),
        *revised_table.revise(initial_df).paths(),
    ]
    expected = dict(initial_df.collect())
    for i in range(MAX_FOLDERS + 3):
        updated_row = (i % 3 * 2, str(i))
        deleted_row = (i % 5 * 2, None)
        appended_table.append(pairs(spark, updated_row))
        revised_table.revise(pairs(spark, updated_row), scope=pairs(spark, deleted_row))
        expected.pop(deleted_row[0], None)
        expected.update([updated_row])
        assert (
            len(appended_table.paths()) <= MAX_FOLDERS >= len(revised_table.paths()) - 1
        )
    assert appended_table.read().count() == 20_000 + MAX_FOLDERS + 3
    assert collect_sorted(Workspace(spark, workspace.root).table("r").read()) == sorted(
        expected.items()
    )
    assert set(initial_folders) < {*appended_table.paths(), *revised_table.paths()}


def count_written_rows(table) -> int:
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(table.folder.path).rglob("*.parquet")
    )


def test_upsert_rewrites_only_affected_partitions(spark, workspace):
    table = workspace.table("t", F.col("key") % 2)
    table.replace(pairs(spark, (1, "a"), (2, "b"), (3, "c"), (5, "d")))
    table.upsert(
        pairs(spark, (1, "new")), ["key"], scope=pairs(spark, (1, None), (3, None))
    )
    assert collect_sorted(table.read()) == [(1, "new"), (2, "b"), (5, "d")]
    assert len(list(Path(table.folder.path).glob("*/part=0"))) == 1


def test_discards_only_superseded_folders_from_current_run(spark, workspace):
    StoredTable(spark, workspace.path("t")).replace(pairs(spark, (0, "earlier run")))
    table = workspace.table("t")
    for key in (1, 2, 3):
        table.replace(pairs(spark, (key, "this run")))
    workspace.discard_superseded()
    assert collect_sorted(spark.read.parquet(workspace.path("t/data-*")), "key") == [
        (0,),
        (2,),
        (3,),
    ]


def test_folder_rejects_deleting_or_overwriting_preexisting_files(spark, tmp_path):
    (tmp_path / "input").write_text("kept")
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(PermissionError):
        folder.discard("input")
    with pytest.raises(FileExistsError):
        folder.create_text("input", "other")
    assert folder.read_text("input") == "kept"


def test_cache_fetches_once_and_preserves_access_date(spark, workspace):
    fetch = mock.Mock(return_value=make_feed(spark, {"A": [1.0, None]}))
    cache = workspace.raw_cache("test", "feed")
    first = cache.load(fetch, day(0))
    second = cache.load(fetch, day(1))
    assert (first.fetched_now, second.fetched_now, second.access_date) == (
        True,
        False,
        day(0),
    )
    assert fetch.call_count == 1
    assert collect_sorted(cache.read(second), "bar_id", "close_price") == [
        (0, 1.0),
        (1, None),
    ]


def test_snapshot_preserves_exact_ticker_strings(spark, workspace):
    tickers = ["", "A ", "\\N"]
    cache = workspace.raw_cache("test", "feed")
    snapshot = cache.store(make_feed(spark, dict.fromkeys(tickers, [1.0])), day(0))
    assert [
        ticker for (ticker,) in collect_sorted(cache.read(snapshot), "ticker")
    ] == tickers


def test_incomplete_snapshots_are_ignored(spark, workspace):
    incomplete_dir = Path(workspace.path("test/raw/feed/2024-01-01-stopped"))
    incomplete_dir.mkdir(parents=True)
    (incomplete_dir / "part-0.csv").write_text("bar_id,tic")
    cache = workspace.raw_cache("test", "feed")
    failing_df = make_feed(spark, {"A": [1.0]}).withColumn(
        "volume", F.raise_error("no").cast("bigint")
    )
    with pytest.raises(Exception, match="USER_RAISED"):
        cache.store(failing_df, day(1))
    assert cache.snapshots() == []
    assert list(incomplete_dir.parent.iterdir()) == [incomplete_dir]


def test_expiring_snapshot_from_another_run_preserves_files(spark, workspace):
    snapshot = workspace.raw_cache("dev", "feed").store(
        make_feed(spark, {"A": [1.0]}), day(0)
    )
    reopened_cache = Workspace(spark, workspace.root).raw_cache("dev", "feed")
    reopened_cache.expire(snapshot)
    reopened_cache.expire(snapshot)
    assert reopened_cache.snapshots() == []
    assert reopened_cache.read(snapshot).count() == 1


def test_conform_to_schema_widens_numeric_types_and_reports_all_errors(spark):
    df = pairs(spark, (1, "a"))
    assert conform_to_schema(df, "key bigint", "t").dtypes == [("key", "bigint")]
    with pytest.raises(
        SchemaError, match="value is string, not double; column other is missing"
    ):
        conform_to_schema(df, "value double, other int", "t")


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)
    cluster_session.conf.get.return_value = "hdfs:///shared/"
    assert get_shared_root(cluster_session) == "hdfs:///shared"


def test_map_concurrently_skips_pending_items_after_failure(spark):
    process_item = mock.Mock(side_effect=KeyError)
    with pytest.raises(KeyError):
        map_concurrently(spark, process_item, range(5), width=1)
    assert process_item.call_count == 1


def test_map_concurrently_cancels_running_jobs_on_failure(spark):
    started = Event()

    def process_item(item):
        if item == "failing":
            started.wait()
            raise KeyError(item)
        started.set()
        return (
            spark.range(0, 10**12, numPartitions=10**4).agg(F.max(F.hash("id"))).first()
        )

    with pytest.raises(KeyError, match="failing"):
        map_concurrently(spark, process_item, ["endless", "failing"])
