"""Path utilities for any file system Spark is configured to use: local disk, HDFS or an object store."""

import re
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession


def unique_name() -> str:
    """Generate a name that is unique across runs and sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid4().hex[:12]}"


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\\[\]{}*?,]", r"\\\g<0>", path)


class SharedPath:
    """A file or folder accessible to every executor. Use only for marker files and listings, never for table data."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    @property
    def parent(self) -> "SharedPath":
        return SharedPath(self._spark, self._path.getParent().toString())

    @property
    def depth(self) -> int:
        """The number of path components below the file system root, including the last one."""
        return self._path.depth()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list["SharedPath"]:
        """Return the folder's entries sorted by name, or an empty list if it does not exist."""
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        return [
            SharedPath(self._spark, path)
            for path in sorted(status.getPath().toString() for status in statuses)
        ]

    def touch(self) -> None:
        self._fs.createNewFile(self._path)

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class ManagedFolder(SharedPath):
    """A uniquely named folder created by this run under ``parent``. A run may only delete managed folders."""

    def __init__(self, parent: SharedPath):
        super().__init__(parent._spark, f"{parent}/{unique_name()}")
        self._fs.mkdirs(self._path)

    def remove(self, name: str | None = None) -> None:
        """Recursively delete the folder, or only its child ``name`` if given."""
        self._fs.delete((self / name if name else self)._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
