"""File operations through the Hadoop FileSystem API, which works on any storage Spark can read."""

import re
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import SparkSession

_MAX_CONCURRENT_MOVES = 16


def join(folder: str, *names: str) -> str:
    """Join path segments onto `folder`, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


class FileSystem:
    """A wrapper around the Hadoop file system for `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(str(path)).getFileSystem(spark._jsc.hadoopConfiguration())
        self._glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def files(self, folder: str, mask: str = "*") -> list[str]:
        """Return the sorted names of files matching `mask`; empty if `folder` is missing."""
        return self._names(folder, mask, folders=False)

    def folders(self, folder: str, mask: str = "*") -> list[str]:
        """Return the sorted names of subfolders matching `mask`; empty if `folder` is missing."""
        return self._names(folder, mask, folders=True)

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the paths that match a multi-level glob pattern, relative to `folder`."""
        escaped_folder = re.sub(r"[][*?{}\\]", r"\\\g<0>", self.qualified(folder))
        statuses = self._fs.globStatus(self._path(join(escaped_folder, pattern))) or []
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def make_folder(self, path: str) -> None:
        if not self._fs.mkdirs(self._path(path)):
            raise OSError(f"could not create {path}")

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with closing(self._fs.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode())
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Never overwrites an existing target."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def move_all(self, targets_by_source: Mapping[str, str]) -> None:
        """Rename files concurrently, creating target folders as needed."""
        folders = {target.rpartition("/")[0] for target in targets_by_source.values()}
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(self.make_folder, folders))
            list(pool.map(self.move, targets_by_source, targets_by_source.values()))

    def remove(self, path: str) -> None:
        """Recursively delete a folder that the caller created in this run."""
        self._fs.delete(self._path(path), True)
        self._fs.cancelDeleteOnExit(self._path(path))

    def remove_on_exit(self, path: str) -> None:
        """Mark a folder that the caller created in this run for deletion on application exit."""
        self._fs.deleteOnExit(self._path(path))

    def _names(self, folder: str, mask: str, folders: bool) -> list[str]:
        if not self.exists(folder):
            return []
        statuses = self._fs.listStatus(self._path(folder), self._glob_filter(mask))
        return sorted(
            status.getPath().getName()
            for status in statuses
            if status.isDirectory() == folders
        )
