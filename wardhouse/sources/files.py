"""Directory listing and small text file I/O on any file system accessible to the Spark session."""

import re
import uuid
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


class FolderEntry(NamedTuple):
    """A file or subdirectory in a non-recursive directory listing."""

    name: str
    is_folder: bool


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def scanned_file_name() -> Column:
    """Return the decoded name of each row's source file. Spark reports it percent-encoded."""
    name = F.col("_metadata.file_name")
    return F.when(
        name.contains("%"), F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    ).otherwise(name)


class Folder:
    """A directory on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._resolve("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _resolve(self, relative_path: str):
        return self._path_class(f"{self.path}/{relative_path}")

    def uri(self) -> str:
        """Return the directory's fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._resolve("")).toUri().toASCIIString()

    def exists(self, relative_path: str = "") -> bool:
        """Return whether a file or directory exists at the path."""
        return self._fs.exists(self._resolve(relative_path))

    def entries(self, relative_path: str = "") -> list[FolderEntry]:
        """List entries sorted by name, skipping hidden ones that Spark ignores. Return [] if the directory is missing."""
        if not self.exists(relative_path):
            return []
        statuses = self._fs.listStatus(self._resolve(relative_path))
        entries = (
            FolderEntry(status.getPath().getName(), status.isDirectory())
            for status in statuses
        )
        return sorted(
            entry for entry in entries if not entry.name.startswith(("_", "."))
        )

    def read_text(self, relative_path: str = "") -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._resolve(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @cached_property
    def _codecs(self):
        return self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._fs.getConf()
        )

    def read_head(self, full_path: str, num_bytes: int) -> bytes:
        """Read the first `num_bytes` of any file on this file system, decompressing it if its extension matches a codec."""
        path = self._path_class(full_path)
        stream = self._fs.open(path)
        try:
            if codec := self._codecs.getCodec(path):
                stream = codec.createInputStream(stream)
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        temp_path = f"{relative_path}.{uuid.uuid4().hex}.unfinished"
        stream = self._fs.create(self._resolve(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, relative_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file, creating the target's parent directories. An existing target is never overwritten."""
        if self.exists(target):
            raise FileExistsError(f"{self.path}/{target}")
        destination = self._resolve(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._resolve(source), destination):
            raise OSError(f"could not move {source} to {target} in {self.path}")


class UniqueFolder(Folder):
    """A directory with a randomly generated name. Only directories of this type are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "") -> None:
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self._created = self._resolve("")

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._fs.delete(self._created, True)
        self._fs.cancelDeleteOnExit(self._created)


class TemporaryFolder(UniqueFolder):
    """A temporary directory that is created immediately and deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, parent, f"{prefix}-")
        self._fs.mkdirs(self._created)
        self._fs.deleteOnExit(self._created)
