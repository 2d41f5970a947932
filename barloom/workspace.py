"""The root directory where jobs store tables, snapshots, models and streaming checkpoints."""

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import Column, SparkSession

from barloom.session import new_scratch_path
from barloom.settings import ENVIRONMENTS, require_choice
from barloom.sources.revised import RevisedTable
from barloom.sources.snapshots import RawCache
from barloom.sources.store import StoredTable


class Workspace:
    """A per-run handle to a directory on shared storage. Jobs resume from the state saved there."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._opened: dict[str, StoredTable | RawCache] = {}
        self._lock = Lock()

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace under the session's shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "workspace"))

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.root}/{name}"

    def table(
        self, name: str, partition: Column | None = None, file_format: str = "parquet"
    ) -> StoredTable:
        """Open the named table, which may not exist yet."""
        path = self.path(name)

        def open_table() -> StoredTable:
            table = StoredTable(self.spark, path, partition, file_format)
            key = RevisedTable.key_of(table)
            return RevisedTable(self.spark, path, key, partition) if key else table

        return self._open(path, open_table)

    def revised_table(
        self, name: str, key: Sequence[str], partition: Column | None = None
    ) -> RevisedTable:
        """Open the named table for upserts by ``key``. The table may not exist yet."""
        path = self.path(name)
        return self._open(
            f"{path} by key", lambda: RevisedTable(self.spark, path, key, partition)
        )

    def raw_cache(self, env: str, source: str) -> RawCache:
        """Return the raw snapshot cache for an environment and source."""
        root = self.path(env_scoped_name(env, "raw"))
        return self._open(
            f"{root}/{source}", lambda: RawCache(self.spark, root, source)
        )

    def discard_superseded(self) -> None:
        """Vacuum the table versions written by this run that are at least two commits old."""
        with self._lock:
            tables = [
                entry
                for entry in self._opened.values()
                if isinstance(entry, StoredTable)
            ]
        for table in tables:
            table.discard_superseded()

    def _open(self, cache_key: str, factory: Callable):
        with self._lock:
            if cache_key not in self._opened:
                self._opened[cache_key] = factory()
            return self._opened[cache_key]


def env_scoped_name(env: str, name: str) -> str:
    """Prefix an entry name with its environment."""
    return f"{require_choice('env', env, ENVIRONMENTS)}/{name}"
