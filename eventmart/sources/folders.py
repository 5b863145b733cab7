"""Directory operations using the same Hadoop file system clients as Spark."""

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Client for the file system at ``location``: a mounted disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the absolute path, including its scheme, as Spark's readers resolve it."""
        return self._files.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the :meth:`qualified` path as a percent-encoded URI for non-Hadoop clients."""
        return self._files.makeQualified(self._path(path)).toUri().toASCIIString()

    def names_in(self, path: str) -> list[str]:
        """Return the entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(path):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(path))
        ]

    def create(self, path: str) -> None:
        if not self._files.mkdirs(self._path(path)):
            raise OSError(f"Cannot create {path}")

    def move_data_files(self, source: str, target: str) -> None:
        """Move Parquet files from ``source`` to ``target``, preserving partition directories."""
        self.create(target)
        for name in self.names_in(source):
            src, dst = f"{source}/{name}", f"{target}/{name}"
            if "=" in name:
                self.move_data_files(src, dst)
            elif name.endswith(".parquet") and not self._files.rename(
                *map(self._path, (src, dst))
            ):
                raise OSError(f"Cannot move {src} to {target}")

    def discard(self, path: str) -> None:
        """Recursively delete a directory that the caller created during this run."""
        self._files.delete(self._path(path), True)
