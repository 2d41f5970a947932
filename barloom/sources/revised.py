"""A merge-on-read table with keyed upserts whose cost scales with the size of the change.

Each change is appended with its commit number. Reads filter out superseded rows, and the
compaction shared by all tables removes them permanently.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barloom.session import cached
from barloom.sources.store import StoredTable, CommitToken

_REVISION, _REMOVED = "_revision", "_removed"


class RevisedTable(StoredTable):
    """A table where rows sharing a ``key`` are replaced together and must stay in one partition.

    Files are sorted by the key, so a filter on its first column skips most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition: Column | None = None,
    ):
        super().__init__(spark, path, partition, order=key)
        self._key = list(key)
        # Snappy barely compresses columns of doubles.
        self._options = self._options | {"compression": "zstd"}

    @staticmethod
    def key_of(table: StoredTable) -> list[str] | None:
        """Return a stored table's upsert key, or None if it has none."""
        return table.properties().get("revised_by") if table.exists() else None

    def revision(self) -> int:
        """Return the latest commit number."""
        return self._head().number

    def read(
        self, partitions: Collection[str] | None = None, revision_as: str | None = None
    ) -> DataFrame:
        """Read the current rows, with each row's revision in column ``revision_as`` if given.

        Partitions with a single write need only a scan. For the others, only the deltas are
        shuffled, provided they are small relative to the base data.
        """
        folders = self._folders(partitions)
        df = self._read_folders([names[0] for names in folders if len(names) == 1])
        if revised_folders := [names for names in folders if len(names) > 1]:
            base_df = self._read_folders([names[0] for names in revised_folders])
            delta_df = self._read_folders(
                [name for names in revised_folders for name in names[1:]]
            )
            unchanged_df = base_df.join(delta_df.select(self._key), self._key, "anti")
            df = df.unionByName(unchanged_df).unionByName(self._compacted(delta_df))
        current_df = df.filter(~F.col(_REMOVED)).drop(_REMOVED)
        if revision_as is None:
            return current_df.drop(_REVISION)
        return current_df.withColumnRenamed(_REVISION, revision_as)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return stored rows whose keys appear in ``df``, which must have the table's columns."""
        if not self.exists():
            return df.limit(0)
        stored_df = self.read(self.partitions_of(df))
        return stored_df.join(df.select(self._key), self._key, "semi").select(
            stored_df.columns
        )

    def revise(
        self,
        df: DataFrame,
        scope: DataFrame | None = None,
        token: CommitToken = None,
        rebalance: bool = True,
    ) -> "RevisedTable":
        """Upsert ``df``, replacing the stored rows with the same keys.

        ``scope`` optionally lists all recomputed keys; those missing from ``df`` are deleted.
        Disable ``rebalance`` to avoid a shuffle if ``df`` already has a few evenly sized partitions.
        """
        delta_df = df.withColumn(_REMOVED, F.lit(False))
        if scope is not None and self.exists():
            common_columns = [name for name in scope.columns if name in df.columns]
            tombstones = scope.select(common_columns).withColumn(_REMOVED, F.lit(True))
            delta_df = delta_df.unionByName(tombstones, allowMissingColumns=True)
        revision_df = delta_df.withColumn(_REVISION, F.lit(self.revision() + 1))
        return self._change(
            revision_df, [], token, {"revised_by": self._key}, rebalance
        )._compact()

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        token: CommitToken = None,
    ) -> "RevisedTable":
        """Upsert ``df``, using ``merge_fn`` to reduce stored and new rows to one row per key.

        Unchanged keys are not rewritten.
        """
        if self.has(token):
            return self
        if not self.exists():
            return self.revise(merge_fn(df), token=token)
        with cached(self.matching(df)) as stored_df:
            merged_df = merge_fn(stored_df.unionByName(df)).select(stored_df.columns)
            return self.revise(merged_df.subtract(stored_df), token=token)

    def _compacted(self, df: DataFrame) -> DataFrame:
        """Keep the latest rows for each key, or its latest tombstone if it was deleted."""
        newest_first = Window.partitionBy(*self._key).orderBy(
            F.desc(_REVISION), _REMOVED
        )
        return (
            df.withColumn("_age", F.rank().over(newest_first))
            .filter("_age = 1")
            .drop("_age")
        )
