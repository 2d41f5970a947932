"""Raw CSV snapshots of a source's bars as of each access date."""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.session import map_concurrently
from barloom.settings import SOURCES, require_choice
from barloom.sources.files import CSV_NULL, FORMAT_OPTIONS, Folder
from barloom.sources.schemas import RAW_BARS
from barloom.sources.tables import conform_to_schema

_COMPLETE = "_COMPLETE"
_EXPIRED = "_EXPIRED"


@dataclass(frozen=True)
class Snapshot:
    """The stored result of one fetch from a source."""

    name: str
    fetched_now: bool = False

    @property
    def access_date(self) -> date:
        """The date on which the source was read."""
        return date.fromisoformat(self.name[:10])


class RawCache:
    """The snapshot cache for one source. Partially written snapshots are ignored."""

    def __init__(self, spark: SparkSession, root: str, source: str):
        self._spark = spark
        self._folder = Folder(
            spark, f"{root}/{require_choice('source', source, SOURCES)}"
        )

    def snapshots(self) -> list[Snapshot]:
        """List the complete, unexpired snapshots, oldest first."""
        return [
            Snapshot(name)
            for name in self._folder.names()
            if self._folder.has(f"{name}/{_COMPLETE}")
            and not self._folder.has(f"{name}/{_EXPIRED}")
        ]

    def load(self, fetch: Callable[[], DataFrame], run_date: date) -> Snapshot:
        """Return the latest snapshot. On a cache miss, call ``fetch`` and store its result."""
        snapshots = self.snapshots()
        return snapshots[-1] if snapshots else self.store(fetch(), run_date)

    def store(self, bars: DataFrame, access_date: date) -> Snapshot:
        """Write a new snapshot, cleaning up partial output if the write fails."""
        name = self._folder.new_name(access_date.isoformat())
        validated_df = conform_to_schema(bars, RAW_BARS, "raw bars")
        try:
            validated_df.write.options(**FORMAT_OPTIONS["csv"]).csv(self._folder / name)
        except Exception:
            self._folder.discard(name)
            raise
        self._folder.create_text(f"{name}/{_COMPLETE}", "")
        return Snapshot(name, fetched_now=True)

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read the bars in a snapshot."""
        reader = self._spark.read.schema(RAW_BARS).options(**FORMAT_OPTIONS["csv"])
        bars = reader.csv(self._folder / snapshot.name, mode="FAILFAST")
        # Every bar has a ticker, so a null means the original value equaled the CSV null marker.
        return bars.fillna({"ticker": CSV_NULL})

    def row_counts(self) -> Counter[date]:
        """Count the rows per access date by scanning the snapshot files."""
        snapshots = self.snapshots()
        counts = map_concurrently(
            self._spark, lambda snapshot: self.read(snapshot).count(), snapshots
        )
        counts_by_date = Counter()
        for snapshot, row_count in zip(snapshots, counts, strict=True):
            counts_by_date[snapshot.access_date] += row_count
        return counts_by_date

    def expire(self, snapshot: Snapshot) -> None:
        """Evict a snapshot from the cache. This is idempotent.

        Snapshots written by this run are deleted. Those from other runs are only marked as
        expired, and their files are left to the storage retention policy.
        """
        if self._folder.owns(snapshot.name):
            self._folder.discard(snapshot.name)
        elif Snapshot(snapshot.name) in self.snapshots():
            self._folder.create_text(f"{snapshot.name}/{_EXPIRED}", "")
