"""File system operations that Spark's readers and writers don't provide.

These use the Hadoop FileSystem API, so they work with any storage the cluster can access.
"""

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._store = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def qualified_path(self) -> str:
        """Return the fully qualified path, including the URI scheme."""
        return self._store.makeQualified(self._location).toString()

    def overlaps(self, *paths: str) -> bool:
        """Return whether this directory equals, contains or is nested under any of the fully qualified ``paths``."""
        prefix = f"{self.qualified_path()}/"
        return any(
            prefix.startswith(f"{path}/") or f"{path}/".startswith(prefix)
            for path in paths
        )

    def exists(self) -> bool:
        return self._store.exists(self._location)

    def names(self) -> list[str]:
        """Return the names of the direct children, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._store.listStatus(self._location)
        ]

    def glob(self, pattern: str) -> list[str]:
        """Return the paths under this directory that match a glob pattern."""
        entries = self._store.globStatus(self._location.suffix(f"/{pattern}")) or []
        return [entry.getPath().toString() for entry in entries]

    def size_in_bytes(self) -> int:
        return self._store.getContentSummary(self._location).getLength()

    def create(self) -> None:
        self._store.mkdirs(self._location)

    def mark(self, name: str) -> None:
        """Create an empty marker file. Spark's readers ignore files whose names start with ``_``."""
        self._store.create(self._location.suffix(f"/{name}"), True).close()


class ScratchFolder(Folder):
    """A temporary directory created by this process, and therefore the only kind it may delete."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(
                f"{self.path} exists already and cannot serve as scratch space"
            )
        self.create()
        self._store.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately instead of on application exit."""
        self._store.delete(self._location, True)
        self._store.cancelDeleteOnExit(self._location)
