"""Directory and marker file helpers for any Hadoop file system, and lossless format options."""

import uuid

from pyspark.sql import SparkSession

from barloom.sources.schemas import CORRUPT_RECORD_COLUMN

CSV_NULL = "\\N"
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}

# These options let rows round-trip through each format unchanged. The only exception is
# a string that equals the CSV null marker.
FORMAT_OPTIONS = {
    "parquet": {},
    "text": {},
    "json": {"columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN, **_TIMESTAMP_OPTIONS},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": CSV_NULL,
        # Multiline CSV files aren't splittable, so cap their size.
        "maxRecordsPerFile": "2000000",
        **_TIMESTAMP_OPTIONS,
    },
}


class Folder:
    """A directory that may not exist yet. Entry names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)
        self._own_names: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._system.exists(self._locate(name))

    def names(self, subdir: str = "") -> list[str]:
        """List the non-hidden entries of this directory or a subdirectory, in ascending order."""
        if not self.has(subdir):
            return []
        statuses = self._system.listStatus(self._locate(subdir))
        entry_names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under an entry."""
        return self._system.getContentSummary(self._locate(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        parent, separator, _ = name.rpartition("/")
        temp_name = f"{parent}{separator}_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._locate(temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry without overwriting an existing one."""
        if self.has(new_name) or not self._system.rename(
            *map(self._locate, (name, new_name))
        ):
            raise FileExistsError(f"could not create {self / new_name}")

    def make(self, name: str) -> str:
        """Create a subdirectory if it is missing, and return its path."""
        self._system.mkdirs(self._locate(name))
        return self / name

    def new_name(self, prefix: str) -> str:
        """Generate a unique name. Only entries under generated names can be deleted."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._own_names.add(name)
        return name

    def owns(self, name: str) -> bool:
        """Return whether the entry is under a name generated by this instance."""
        return name.partition("/")[0] in self._own_names and ".." not in name

    def discard(self, name: str) -> None:
        """Recursively delete an entry owned by this instance. This is idempotent."""
        if not self.owns(name):
            raise PermissionError(f"{self / name} was not made by this run")
        self._system.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._hadoop_path(self / name)
