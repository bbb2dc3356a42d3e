"""Directory operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory on the Hadoop file system resolved from the path's URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._as_path(path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._root)

    def holds(self, relative_path: str) -> bool:
        return self._system.exists(self._as_path(self._root, relative_path))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._root)
        )

    def create(self) -> None:
        if not self._system.mkdirs(self._root):
            raise OSError(f"cannot create {self.path}")

    def create_temporary(self) -> None:
        """Create the directory, which must not exist, and delete it when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._system.deleteOnExit(self._root)

    def move_to(self, target: str) -> None:
        if not self._system.rename(self._root, self._as_path(target)):
            raise OSError(f"cannot move {self.path} to {target}")
