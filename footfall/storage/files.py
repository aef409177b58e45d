"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the Hadoop FileSystem resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def entries(self) -> Iterator[str]:
        """Yield the entry names in the directory, if it exists. Subdirectories end in a slash."""
        for entry in self._system.listStatus(self._path) if self.exists() else ():
            yield entry.getPath().getName() + ("/" if entry.isDirectory() else "")

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_with_text(self, text: str) -> None:
        """Create a small file by renaming a hidden temp file, so readers never see a partial write."""
        temp_file = Location(
            self._spark, f"{self._path.getParent()}/.{self._path.getName()}.draft"
        )
        stream = self._system.create(temp_file._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_file._path, self._path):
            raise FileExistsError(f"{self.uri} was created by another writer")


class TemporaryFolder(Location):
    """A uniquely named temporary directory, deleted on application exit if not removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        if self.exists():
            raise FileExistsError(self.uri)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def __enter__(self) -> str:
        return self.uri

    def __exit__(self, *_: object) -> None:
        self.remove()

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
