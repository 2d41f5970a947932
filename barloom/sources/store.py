"""Transactional tables on plain file storage.

Spark writes every change to a new data folder. A small commit file, created last, lists the
folders that make up the table. As a result, readers never see partial writes, an interrupted job
leaves the table unchanged, and a job can read the table it is about to modify. Small folders are
compacted as they accumulate, so the folder count stays bounded however often rows are appended.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from threading import RLock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.session import create_empty_dataframe
from barloom.sources.files import FORMAT_OPTIONS, Folder

_PART = "part"
_UNPARTITIONED = ""
MAX_FOLDERS = 12


class Batch(NamedTuple):
    """A streaming micro-batch. ``query_id`` comes from the checkpoint that assigned its number."""

    job: str
    query_id: str
    number: int


# Idempotency token that ensures a change is committed only once.
CommitToken = str | Batch | None


class CheckpointMismatchError(RuntimeError):
    """Raised when a table contains batches that the same job wrote from a different checkpoint."""


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: dict | None = None
    file_format: str = "parquet"
    folders: dict[str, list[str]] = field(default_factory=dict)
    tokens: list[str] = field(default_factory=list)
    # The last committed batch of each streaming job.
    batches: dict[str, list] = field(default_factory=dict)
    properties: dict = field(default_factory=dict)

    def all_folders(self) -> set[str]:
        return {name for names in self.folders.values() for name in names}


class StoredTable:
    """A table with atomic commits that supports one writing job at a time.

    ``partition`` is a low-cardinality expression, such as the quarter of a date, that defines the
    partitions to read or overwrite. A write may carry an idempotency ``token``: it is skipped if
    that token was already committed, which makes reruns and replayed micro-batches safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column | None = None,
        file_format: str = "parquet",
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._partition, self._order = partition, order
        self._format = file_format
        self._options = FORMAT_OPTIONS[file_format]
        self._lock = RLock()
        self._superseded: list[set[str]] = []
        commits = self.folder.names("commits")
        self._known = self._load(f"commits/{commits[-1]}") if commits else _Commit()

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self._head().number > 0

    def has(self, token: CommitToken) -> bool:
        """Return whether a change with this token has been committed."""
        if not isinstance(token, Batch):
            return token is not None and token in self._head().tokens
        if (committed := self._head().batches.get(token.job)) is None:
            return False
        last_batch = Batch(*committed)
        if last_batch.query_id != token.query_id:
            raise CheckpointMismatchError(
                f"{self.folder.path} was written from another checkpoint of {token.job}; "
                "restore that checkpoint, or start in a new workspace"
            )
        return token.number <= last_batch.number

    def properties(self) -> dict:
        """Return the table properties, a small JSON document stored in the commit."""
        return self._existing_head().properties

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later commits."""
        return self._read_folders(
            [name for names in self._folders(partitions) for name in names]
        )

    def paths(self) -> list[str]:
        """Return the paths of the table's current data folders."""
        return [self.folder / name for names in self._folders() for name in names]

    def read_or_empty(
        self, schema: StructType, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table doesn't exist yet."""
        return (
            self.read(partitions)
            if self.exists()
            else create_empty_dataframe(self.spark, schema)
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the existing partitions that the rows of ``df`` belong to."""
        stored_partitions = self._head().folders
        if self._partition is None or not stored_partitions:
            return list(stored_partitions)
        partition_values = (
            df.select(self._partition.cast("string")).distinct().collect()
        )
        return [part for (part,) in partition_values if part in stored_partitions]

    def replace(
        self, df: DataFrame, token: CommitToken = None, properties: dict | None = None
    ) -> "StoredTable":
        """Overwrite the whole table with ``df``."""
        return self._change(df, list(self._head().folders), token, properties)

    def append(self, df: DataFrame, token: CommitToken = None) -> "StoredTable":
        """Append ``df`` to the table."""
        return self._change(df, [], token)._compact()

    def append_new(
        self, df: DataFrame, *key: str, token: CommitToken = None
    ) -> "StoredTable":
        """Append the rows whose key is not in the table yet, using null-safe key comparison."""
        stored_keys = self.read_or_empty(df.schema).select(
            F.struct(*key).alias("_known")
        )
        return self.append(
            df.join(stored_keys, F.struct(*key) == F.col("_known"), "anti"), token
        )

    def replace_partitions(
        self, df: DataFrame, extra_partitions: Collection[str] = ()
    ) -> "StoredTable":
        """Overwrite the partitions present in ``df``, and truncate ``extra_partitions``."""
        new_folders = self._write(df)
        return self._commit(df.schema, new_folders, [*new_folders, *extra_partitions])

    def upsert(
        self,
        df: DataFrame,
        on: Sequence[str],
        scope: DataFrame | None = None,
        token: CommitToken = None,
    ) -> "StoredTable":
        """Upsert ``df`` by the key columns in ``on``, rewriting the affected partitions.

        ``scope`` optionally lists all recomputed keys; those missing from ``df`` are deleted.
        """
        if self.has(token):
            return self
        scope = df if scope is None else scope
        partitions = self.partitions_of(scope)
        stored_df = self.read_or_empty(df.schema, partitions)
        unchanged_df = stored_df.join(scope.select(*on), list(on), "left_anti")
        return self._change(
            unchanged_df.unionByName(df).select(*df.columns), partitions, token
        )

    def discard_superseded(self) -> None:
        """Vacuum the folders that this instance wrote and superseded before its latest commit.

        The previous version's folders are retained for in-flight readers.
        """
        with self._lock:
            stale_folders, self._superseded = (
                self._superseded[:-1],
                self._superseded[-1:],
            )
        for name in filter(self.folder.owns, set().union(*stale_folders)):
            self.folder.discard(name)

    def _folders(self, partitions: Collection[str] | None = None) -> list[list[str]]:
        """Return the data folders of each selected partition, oldest first."""
        folders = self._existing_head().folders
        return [
            names
            for part, names in folders.items()
            if partitions is None or part in partitions
        ]

    def _read_folders(self, names: Sequence[str]) -> DataFrame:
        head = self._existing_head()
        schema = StructType.fromJson(head.schema).toNullable()
        if not names:
            return create_empty_dataframe(self.spark, schema)
        paths = [self.folder / name for name in names]
        return self.spark.read.load(
            paths, head.file_format, schema, **FORMAT_OPTIONS[head.file_format]
        )

    def _compact(self) -> "StoredTable":
        """Compact the newest folders of each partition that exceeds ``MAX_FOLDERS``.

        A folder is rewritten only once the newer folders add up to its size, or to stay within the
        limit. Large old folders are left in place, which keeps write amplification low.
        """
        with self._lock:
            retained, to_compact = {}, []
            for part, names in self._head().folders.items():
                if len(names) > MAX_FOLDERS:
                    sizes = list(map(self.folder.size, names))
                    candidates = (
                        i
                        for i, size in enumerate(sizes[:-2])
                        if size <= sum(sizes[i + 1 :])
                    )
                    start = next(candidates, len(names) - 2)
                    retained[part], to_compact = (
                        names[:start],
                        to_compact + names[start:],
                    )
            if to_compact:
                df = self._compacted(self._read_folders(to_compact)).hint("rebalance")
                self._commit(
                    df.schema, self._write(df), dropped=retained, kept=retained
                )
        return self

    def _compacted(self, df: DataFrame) -> DataFrame:
        """Return the rows to retain when compacting consecutive folders."""
        return df

    def _change(
        self, df, dropped, token, properties=None, rebalance=True
    ) -> "StoredTable":
        if self.has(token):
            return self
        return self._commit(
            df.schema, self._write(df, rebalance), dropped, token, properties
        )

    def _write(self, df: DataFrame, rebalance: bool = True) -> dict[str, str]:
        """Write a new data folder and return a mapping from each partition to its folder."""
        name = self.folder.new_name("data")
        if self._partition is None:
            sorted_df = df.sortWithinPartitions(*self._order) if self._order else df
            sorted_df.write.save(self.folder / name, self._format, **self._options)
            return {_UNPARTITIONED: name}
        # Rebalancing coalesces small partitions and splits large ones into evenly sized files.
        output_df = df.withColumn(_PART, self._partition)
        clustered_df = (
            output_df.hint("rebalance", F.col(_PART)) if rebalance else output_df
        )
        sorted_df = clustered_df.sortWithinPartitions(_PART, *self._order)
        sorted_df.write.save(
            self.folder / name, self._format, partitionBy=_PART, **self._options
        )
        return {
            part.partition("=")[2]: f"{name}/{part}" for part in self.folder.names(name)
        }

    def _commit(
        self, schema, new_folders, dropped, token=None, properties=None, kept=None
    ) -> "StoredTable":
        with self._lock:
            head = self._head()
            folders = {
                part: names
                for part, names in head.folders.items()
                if part not in dropped
            }
            folders |= {part: names for part, names in (kept or {}).items() if names}
            for part, name in new_folders.items():
                folders[part] = [*folders.get(part, ()), name]
            commit = _Commit(
                number=head.number + 1,
                schema=schema.jsonValue(),
                file_format=self._format,
                folders=folders,
                tokens=[*head.tokens, token] if isinstance(token, str) else head.tokens,
                batches=head.batches
                | ({token.job: token} if isinstance(token, Batch) else {}),
                properties=head.properties if properties is None else properties,
            )
            self.folder.create_text(
                _commit_path(commit.number), json.dumps(asdict(commit))
            )
            self._superseded.append(head.all_folders() - commit.all_folders())
            self._known = commit
        return self

    def _head(self) -> _Commit:
        with self._lock:
            while self.folder.has(
                next_commit_path := _commit_path(self._known.number + 1)
            ):
                self._known = self._load(next_commit_path)
            return self._known

    def _existing_head(self) -> _Commit:
        if not self.exists():
            raise FileNotFoundError(f"no table has been stored at {self.folder.path}")
        return self._known

    def _load(self, name: str) -> _Commit:
        return _Commit(**json.loads(self.folder.read_text(name)))


def _commit_path(number: int) -> str:
    return f"commits/{number:010d}.json"
