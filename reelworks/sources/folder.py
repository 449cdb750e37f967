"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._hadoop_path(str(location))
        self._file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._file_system.makeQualified(path).toString()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def child(self, name: str) -> Folder:
        return Folder(self.spark, self.path(name))

    def exists(self, name: str = "") -> bool:
        return self._file_system.exists(self._at(name))

    def create(self) -> None:
        self._file_system.mkdirs(self._at())

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding the hidden entries that Spark also ignores."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._at())
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size_in_bytes(self) -> int:
        return self._file_system.getContentSummary(self._at()).getLength()

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_bytes(self, max_bytes: int) -> bytes:
        """Read up to ``max_bytes`` decompressed bytes from this file or, for a directory, its first non-empty file."""
        if self._file_system.getFileStatus(self._at()).isDirectory():
            return next(
                filter(
                    None,
                    (self.child(name).first_bytes(max_bytes) for name in self.names()),
                ),
                b"",
            )
        codec_factory_cls = getattr(
            self.spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory_cls(self._file_system.getConf()).getCodec(self._at())
        stream = self._file_system.open(self._at())
        try:
            return bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(
                    max_bytes
                )
            )
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._file_system.create(self._at(name))
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        staging_name = f"_draft-{uuid.uuid4().hex}"
        self.write_text(staging_name, text)
        self.publish(self.path(staging_name), name)

    def publish(self, staging_path: str, name: str) -> None:
        """Rename a staged file or directory to ``name`` in this directory, never overwriting an existing entry."""
        self.create()
        if self.exists(name) or not self._file_system.rename(
            self._hadoop_path(staging_path), self._at(name)
        ):
            raise FileExistsError(self.path(name))

    def _at(self, name: str = ""):
        return self._hadoop_path(self.path(name))


class TemporaryFolder(Folder):
    """A uniquely named temporary directory. This is the only kind of directory the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/reelworks-{uuid.uuid4().hex}")
        self.create()

    def remove(self) -> None:
        self._file_system.delete(self._at(), True)

    def remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._at())
