"""Folder operations using the session's Hadoop configuration, so any Spark path is supported."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr


class Folder:
    """A local, HDFS or object store folder. Operates on paths only, never on row data."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        raw_path = self._new_path(path)
        self._system = raw_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._system.makeQualified(raw_path)

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._path.toString()

    @property
    def depth(self) -> int:
        return self._path.depth()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def holds(self, relative_path: str) -> bool:
        return self._system.exists(self._new_path(self._path, relative_path))

    def child_names(self) -> list[str]:
        """Return the names of direct children, or an empty list if the folder does not exist."""
        children = self._system.listStatus(self._path) if self.exists() else []
        return [child.getPath().getName() for child in children]

    def move_to(self, path: str) -> None:
        if not self._system.rename(self._path, self._new_path(path)):
            raise OSError(f"cannot move {self.uri} to {path}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder under `parent`, deleted on `discard` or application exit.

    If `survives_a_stop` is true, it is not deleted on exit and must be discarded explicitly.
    """

    def __init__(self, spark: SparkSession, parent: str, survives_a_stop: bool = False):
        super().__init__(spark, f"{parent}/casewire-{uuid4().hex}")
        self.create()
        if not survives_a_stop:
            self._system.deleteOnExit(self._path)

    def discard(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


def list_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Recursively list non-empty files matching `pattern` as `file` (relative path) and `bytes`."""
    files = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    relative_path = substr("path", lit(len(Folder(spark, path).uri.rstrip("/")) + 2))
    return files.select(relative_path.alias("file"), col("length").alias("bytes"))
