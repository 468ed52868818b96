"""Small-file I/O and directory listing through the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        return self._system.isFile(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the directory entries that match the glob pattern."""
        statuses = self._system.globStatus(self._hadoop.Path(self._path, pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def read(self, max_bytes: int | None = None) -> bytes:
        """Read the whole file, or up to its first `max_bytes` bytes."""
        stream = self._system.open(self._path)
        try:
            return bytes(
                stream.readAllBytes()
                if max_bytes is None
                else stream.readNBytes(max_bytes)
            )
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create the file atomically. Fails if it already exists."""
        staging_path = self._hadoop.Path(
            self._path.getParent(), f".{uuid.uuid4().hex}.draft"
        )
        stream = self._system.create(staging_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._system.exists(self._path) or not self._system.rename(
            staging_path, self._path
        ):
            raise FileExistsError(self._path.toString())

    def move_to(self, target: "Location") -> None:
        """Rename the file or directory. Fails if the target exists."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(target._path.toString())

    def copy_to(self, target: "Location") -> None:
        """Copy the file. Fails if the target exists."""
        delete_source = False
        overwrite = False
        hadoop_conf = self._system.getConf()
        self._hadoop.FileUtil.copy(
            self._system,
            self._path,
            target._system,
            target._path,
            delete_source,
            overwrite,
            hadoop_conf,
        )
