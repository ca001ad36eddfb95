"""Basic file operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk. Methods take paths relative to its root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def path(self, rel_path: str) -> str:
        """Return the full path of `rel_path`, for use with Spark readers and writers."""
        return f"{self.root}/{rel_path}"

    def exists(self, rel_path: str) -> bool:
        """Return whether a file or directory exists at `rel_path`."""
        return self._fs.exists(self._locate(rel_path))

    def subfolders(self, rel_path: str, depth: int = 1) -> list[str]:
        """List the directories exactly `depth` levels below `rel_path`, sorted by name."""
        if depth == 0:
            return [rel_path]
        statuses = self._fs.listStatus(self._locate(rel_path))
        children = [
            status.getPath().getName() for status in statuses if status.isDirectory()
        ]
        return [
            subfolder
            for child in sorted(children)
            for subfolder in self.subfolders(f"{rel_path}/{child}", depth - 1)
        ]

    def make(self, rel_path: str) -> None:
        """Create the directory `rel_path` and any missing parents."""
        self._fs.mkdirs(self._locate(rel_path))

    @contextmanager
    def temporary(self, rel_path: str) -> Iterator[None]:
        """Check that `rel_path` does not exist, then delete it recursively when the context exits."""
        if self.exists(rel_path):
            raise FileExistsError(self.path(rel_path))
        try:
            yield
        finally:
            self._fs.delete(self._locate(rel_path), True)

    def read_text(self, rel_path: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._fs.open(self._locate(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, rel_path: str, text: str) -> None:
        """Atomically create a small UTF-8 file. Raise `FileExistsError` if it already exists."""
        temp_path = f"{rel_path}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._locate(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, rel_path)

    def rename(self, src: str, dst: str) -> None:
        """Rename a file or directory. Raise `FileExistsError` if `dst` already exists."""
        if self.exists(dst):
            raise FileExistsError(self.path(dst))
        if not self._fs.rename(self._locate(src), self._locate(dst)):
            raise OSError(f"cannot rename {self.path(src)} to {self.path(dst)}")

    def _locate(self, rel_path: str):
        return self._hadoop_path(self.path(rel_path))
