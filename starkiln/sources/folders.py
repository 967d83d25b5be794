"""Folder listing and small text file I/O on any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starkiln.session import get_checkpoint_dir

_HIDDEN_PREFIXES = ("_", ".")

_scoped_scratch_folders: ContextVar[list["OwnFolder"]] = ContextVar("scratch folders")


class FolderEntry(NamedTuple):
    name: str
    is_folder: bool


class Folder:
    """A handle to a folder that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(str(path))
        self._files = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(location).toString()

    def create(self) -> str:
        self._files.mkdirs(self._child("."))
        return self.path

    def entries(self) -> list[FolderEntry]:
        """List entries sorted by name, excluding the hidden files that Spark also ignores."""
        if not self.has("."):
            return []
        statuses = self._files.listStatus(self._child("."))
        entries = [
            FolderEntry(status.getPath().getName(), status.isDirectory())
            for status in statuses
        ]
        return sorted(
            entry for entry in entries if not entry.name.startswith(_HIDDEN_PREFIXES)
        )

    def has_files(self, name_pattern: re.Pattern) -> bool:
        """Check recursively for a matching non-hidden file, stopping at the first match."""
        files = self._files.listFiles(self._child("."), True)
        while files.hasNext():
            name = files.next().getPath().getName()
            if name_pattern.search(name) and not name.startswith(_HIDDEN_PREFIXES):
                return True
        return False

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._child("."))

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"_{uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(self.path, name)


class OwnFolder(Folder):
    """A folder with a unique random name. Only these folders support deletion."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = uuid4().hex
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._files.delete(self._child("."), True)

    def remove_at_exit(self) -> None:
        self.create()
        self._files.deleteOnExit(self._child("."))


class ScratchFolder(OwnFolder):
    """A temp folder on shared storage, deleted when its ``scratch_scope`` or application exits."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, get_checkpoint_dir(spark))
        self.remove_at_exit()
        _scoped_scratch_folders.get([]).append(self)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to this folder as Parquet and read it back."""
        path = f"{self.path}/rows"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created by this thread inside the block on exit, even on failure.

    This limits a long job's scratch space to one step's intermediate results. Data needed after
    the block must be written to a folder created before it.
    """
    created_folders: list[OwnFolder] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def create_scratch_folder(spark: SparkSession) -> str:
    return ScratchFolder(spark).path


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch folder and read it back to truncate lineage in iterative jobs.

    A checkpoint inherits its plan's size estimate, which each join in a loop would square.
    Reading from files gives the optimizer the actual size.
    """
    return ScratchFolder(df.sparkSession).store(df)
