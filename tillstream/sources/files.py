"""File system operations using the Hadoop file system that Spark resolves for a path (local, HDFS, cloud storage)."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileSystem:
    """Lists and moves files and writes marker files. Only deletes temporary directories that it created."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._is_local = self._fs.getUri().getScheme() == "file"
        # Bypass the local file system's checksum layer for marker files and concatenated files.
        self._plain = self._fs.getRawFileSystem() if self._is_local else self._fs

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def modified_at(self, path: str) -> float:
        """Return the file's modification time in seconds since the Unix epoch."""
        return self._fs.getFileStatus(self._path(path)).getModificationTime() / 1000

    def resolve(self, path: str) -> str:
        """Return the fully qualified path, resolving ``..`` and local symbolic links."""
        qualified_path = self._fs.makeQualified(self._path(path))
        if self._is_local:
            qualified_path = self._fs.makeQualified(
                self._path(self._plain.pathToFile(qualified_path).getCanonicalPath())
            )
        return qualified_path.toString()

    def names(self, directory: str) -> list[str]:
        """Return sorted entry names, excluding those Spark treats as hidden. Empty if the directory is missing."""
        return _filter_visible_names(
            status.getPath().getName() for status in self._entries(directory)
        )

    def file_sizes(self, directory: str) -> dict[str, int]:
        """Return the size in bytes of each non-hidden file in the directory, keyed by name."""
        sizes = {
            status.getPath().getName(): status.getLen()
            for status in self._entries(directory)
            if status.isFile()
        }
        return {name: sizes[name] for name in _filter_visible_names(sizes)}

    def size(self, path: str) -> int:
        """Return the total size in bytes of a file or directory tree, or 0 if the path does not exist."""
        return (
            self._fs.getContentSummary(self._path(path)).getLength()
            if self.exists(path)
            else 0
        )

    def make_folder(self, directory: str) -> None:
        if not self._fs.mkdirs(self._path(directory)):
            raise OSError(f"cannot create {directory}")

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Never overwrites an existing target."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"cannot move {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read the contents of a small marker file."""
        stream = self._plain.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a small marker file."""
        stream = self._plain.create(self._path(path))
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def can_join_files(self, directory: str) -> bool:
        return self._plain.hasPathCapability(
            self._path(directory), "fs.capability.paths.concat"
        )

    def join_files(self, part_paths: Sequence[str], target: str) -> None:
        """Concatenate files into a new file in the same directory. On HDFS this copies no data."""
        sources = self._jvm.java.lang.reflect.Array.newInstance(
            self._path(target).getClass(), len(part_paths)
        )
        for index, part_path in enumerate(part_paths):
            sources[index] = self._path(part_path)
        self.write_text(target, "")
        self._plain.concat(self._path(target), sources)

    @contextmanager
    def temporary_folder(
        self, parent: str, keep_if: Callable[[], bool] = lambda: False
    ) -> Iterator[str]:
        """Yield a new hidden directory under ``parent``. On exit, delete it unless ``keep_if`` returns True."""
        directory = self._new_folder(parent, "_staging")
        try:
            yield directory
        finally:
            if not keep_if():
                self._fs.delete(self._path(directory), True)

    def folder_until_exit(self, parent: str, prefix: str) -> str:
        """Create a directory under ``parent`` that is deleted when the JVM exits."""
        directory = self._new_folder(parent, prefix)
        self._fs.deleteOnExit(self._path(directory))
        return directory

    def _new_folder(self, parent: str, prefix: str) -> str:
        directory = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(directory)
        return directory

    def _entries(self, directory: str) -> Iterable[JavaObject]:
        return (
            self._fs.listStatus(self._path(directory)) if self.exists(directory) else ()
        )


def _filter_visible_names(names: Iterable[str]) -> list[str]:
    return sorted(name for name in names if not name.startswith(("_", ".")))
