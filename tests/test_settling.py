"""Test that materializing a DataFrame with `settle` cleans up its shuffle files."""

from pathlib import Path

from pyspark.sql import functions as F

from barloom.session import settle
from tests.builders import collect_sorted


def test_materialized_dataframe_is_readable_after_shuffle_cleanup(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(str(local_dir)).rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    counts_df = settle(spark.range(100).groupBy((F.col("id") % 2).alias("odd")).count())
    assert list_shuffle_files() <= files_before
    assert collect_sorted(counts_df) == [(0, 50), (1, 50)]
