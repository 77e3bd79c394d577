"""Hadoop FileSystem operations that DataFrame readers and writers do not provide."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A path on any file system that Spark can access. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def qualified(self) -> str:
        """Return the fully qualified absolute path, including its scheme."""
        return self._fs.makeQualified(self._at("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def is_file(self) -> bool:
        return self._fs.isFile(self._at(""))

    def is_mounted(self) -> bool:
        """Return whether the path is on a local or network mount, not HDFS or an object store."""
        return self._fs.getUri().getScheme() == "file"

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._fs.getContentSummary(self._at("")).getLength()

    def names_in(self, subfolder: str) -> list[str]:
        """List the entry names in ``subfolder``, or return an empty list if it does not exist."""
        entries = (
            self._fs.listStatus(self._at(subfolder)) if self.exists(subfolder) else []
        )
        return [entry.getPath().getName() for entry in entries]

    def create(self) -> None:
        self._fs.mkdirs(self._at(""))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, name: str, content: str | bytes) -> Callable[[], object]:
        """Atomically create a small file, which must not already exist.

        Returns a callback that deletes the file.
        """
        temp_path = self._at(f"{name}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self / name} was written by another job")
        return lambda: self._fs.delete(self._at(name), False)

    def move_up(self, subfolder: str) -> list[str]:
        """Move the data files of ``subfolder`` into this folder, preserving relative paths.

        Each file moves once, so an interrupted call is safe to retry. Moves run concurrently
        because object stores implement rename as a copy. Returns the relative paths moved.
        """

        def move(name: str) -> None:
            if not self._fs.rename(self._at(f"{subfolder}/{name}"), self._at(name)):
                raise OSError(f"could not move {subfolder}/{name} into {self.path}")

        names = list(self._to_move(subfolder)) if self.exists(subfolder) else []
        with ThreadPoolExecutor() as pool:
            list(pool.map(move, names))
        return names

    def _to_move(self, subfolder: str, prefix: str = "") -> Iterator[str]:
        """Yield paths to move: whole folders if absent from the destination, otherwise files."""
        for entry in self._fs.listStatus(self._at(f"{subfolder}/{prefix}")):
            name = entry.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if entry.isDirectory() and self.exists(prefix + name):
                yield from self._to_move(subfolder, f"{prefix}{name}/")
            else:
                yield prefix + name


class OwnedFolder(Folder):
    """A new, uniquely named path that its creator can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def discard(self) -> None:
        self._fs.delete(self._at(""), True)


class TemporaryFolder(OwnedFolder):
    """A new folder that is deleted on application exit, unless discarded earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, prefix)
        self.create()
        self._fs.deleteOnExit(self._at(""))

    def discard(self) -> None:
        super().discard()
        self._fs.cancelDeleteOnExit(self._at(""))
