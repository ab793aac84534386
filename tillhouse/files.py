"""File system utilities for any storage that Spark can access."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopFileSystem:
    """Wrapper for the Hadoop FileSystem API, which PySpark does not expose. Uses the session's configuration."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._utilities = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return ``path`` qualified with the scheme and authority of its file system."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        fs, hadoop_path = self._resolve(directory)
        return fs.getContentSummary(hadoop_path).getLength()

    def find(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob ``pattern`` under ``directory``."""
        fs, hadoop_path = self._resolve(f"{escape_glob(directory)}/{pattern}")
        depth = pattern.count("/") + 1
        matches = [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        ]
        return sorted("/".join(path.split("/")[-depth:]) for path in matches)

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def make_temporary_folder(self, path: str) -> None:
        """Create a directory that is deleted when the application exits. Fails if the path exists."""
        fs, hadoop_path = self._resolve(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def create(self, path: str, content: str | bytes) -> None:
        """Write a small file. Fails if the path exists."""
        fs, hadoop_path = self._resolve(path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        fs, hadoop_path = self._resolve(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def copy(self, source: str, target: str) -> None:
        """Copy a file or directory within one file system. ``target`` must not exist."""
        fs, source_path = self._resolve(source)
        self._utilities.copy(
            fs,
            source_path,
            fs,
            self._path_class(target),
            False,
            False,
            self._configuration,
        )

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``. Fails if ``target`` exists."""
        fs, target_path = self._resolve(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path_class(source), target_path):
            raise OSError(f"could not move {source} to {target}")


class ManagedFolder(HadoopFileSystem):
    """A uniquely named temporary directory owned by this application. Deletes are restricted to this directory."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark)
        self.path = f"{parent}/tillhouse-{uuid.uuid4().hex}"
        self.make_temporary_folder(self.path)

    def remove(self, *path_segments: str) -> None:
        """Recursively delete the subdirectory at ``path_segments``, or this directory if none are given."""
        if not all(re.fullmatch(r"\w+", segment) for segment in path_segments):
            raise ValueError(f"{path_segments} could lead out of {self.path}")
        fs, hadoop_path = self._resolve("/".join([self.path, *path_segments]))
        fs.delete(hadoop_path, True)
