"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_PEEK_BYTES = 64 * 1024


class StoredFile(NamedTuple):
    """File metadata. `key` is the path relative to the listing root; `uri` is the full path in Spark's format."""

    key: str
    uri: str
    size: int
    modified_ms: int


class Location:
    """A path such as `/data/x`, `hdfs://...` or `s3a://...`. Not used to read or write table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The path as it appears in Spark's `_metadata.file_path` column."""
        return _to_uri(self._path)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def files(self, folder: str = "") -> list[StoredFile]:
        """Recursively list the files in a subfolder, including hidden files, sorted by key."""
        start_dir, files = self / folder, []
        pending = (
            [(f"{folder.strip('/')}/".lstrip("/"), start_dir._path)]
            if start_dir.exists()
            else []
        )
        while pending:
            prefix, path = pending.pop()
            for entry in self._system.listStatus(path):
                entry_path = entry.getPath()
                key = prefix + entry_path.getName()
                if entry.isDirectory():
                    pending.append((f"{key}/", entry_path))
                else:
                    files.append(
                        StoredFile(
                            key,
                            _to_uri(entry_path),
                            entry.getLen(),
                            entry.getModificationTime(),
                        )
                    )
        return sorted(files)

    def first_lines(self) -> list[str]:
        """Read one or more complete lines from the start of a text file, without line feeds or a byte order mark."""
        stream = self._system.open(self._path)
        buffer = b""
        try:
            while b"\n" not in buffer and (chunk := stream.readNBytes(_PEEK_BYTES)):
                buffer += chunk
        finally:
            stream.close()
        lines = buffer.decode("utf-8-sig", errors="replace").split("\n")
        return lines[:-1] or lines

    def move_to(self, target: "Location") -> None:
        """Rename to a path that must not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read(self) -> bytes:
        """Read a small file into memory."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Write a small file that must not exist yet."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()


class RunFolder(Location):
    """A folder with a unique random name. This is the only type of location that is ever deleted."""

    def __init__(self, parent: Location, prefix: str = ""):
        self.name = prefix + uuid.uuid4().hex
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self) -> None:
        self._system.delete(self._path, True)


def _to_uri(path: JavaObject) -> str:
    return path.toUri().toString().replace(":///", ":/", 1)
