"""List folders and read or write small marker files on any file system that Spark is configured for."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._folder = self._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._folder.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._system.exists(self._folder)

    def holds(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or the total size of a subfolder."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def uri(self) -> str:
        return self._system.makeQualified(self._folder).toUri().toASCIIString()

    def create(self) -> None:
        self._system.mkdirs(self._folder)

    def create_until_exit(self) -> None:
        """Create this folder, which must not exist, and delete it recursively when Spark's JVM exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._system.deleteOnExit(self._folder)

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Create a uniquely named subfolder, yield its path, and delete it recursively on exit."""
        name = f"step-{uuid.uuid4().hex}"
        self._system.mkdirs(self._child(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._system.delete(self._child(name), True)

    def names(self) -> list[str]:
        """Return the sorted names of the files and subfolders in this folder."""
        if not self.exists():
            return []
        # Transfer the listing as one string to avoid a Py4J call per entry, as a folder may have many thousands.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._folder)
        )
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing to a temporary file and renaming it."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._system.mkdirs(self._child(name).getParent())
        if not self._system.rename(temp_path, self._child(name)):
            raise OSError(f"could not create {self.path}/{name}")

    def move(self, name: str, destination: "Folder") -> None:
        destination.create()
        if not self._system.rename(self._child(name), destination._child(name)):
            raise OSError(f"could not move {self.path}/{name} to {destination.path}")

    def _child(self, name: str):
        return self._folder.suffix(f"/{name}")
