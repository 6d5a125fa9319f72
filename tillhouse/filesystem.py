"""File and folder operations on any Hadoop-compatible file system (``file:``, ``hdfs:``, ``s3a:``, ...)."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager
from urllib.parse import quote

from pyspark.sql import SparkSession

GLOB_METACHARACTER_PATTERN = r"[\\\[\]{}*?]"

_COPY_BUFFER_BYTES = 1 << 20


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(GLOB_METACHARACTER_PATTERN, r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._io = getattr(spark._jvm, "org.apache.hadoop.io.IOUtils")
        self._store = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._store.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, for use on any cluster node."""
        return self._store.makeQualified(self._path(path)).toString()

    def arrow_uri(self, path: str) -> str:
        """Return the path as a URI that PyArrow can open on an executor."""
        return quote(re.sub(r"^s3[an]:", "s3:", self.qualified(path)), safe=":/@")

    def find(self, folder: str, pattern: str = "*") -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to ``folder``."""
        depth = pattern.count("/") + 1
        matches = (
            self._store.globStatus(self._path(f"{literal_path(folder)}/{pattern}"))
            or []
        )
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def make_folder(self, path: str) -> None:
        self._store.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        with closing(self._store.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode("utf-8"))

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file. An existing file is never overwritten."""
        with closing(self._store.create(self._path(path), False)) as stream:
            stream.write(content)

    def concatenate(self, part_paths: Iterable[str], path: str) -> None:
        """Concatenate ``part_paths`` into a new file, streaming through a fixed-size buffer."""
        with closing(self._store.create(self._path(path), False)) as target:
            for part_path in part_paths:
                with closing(self._store.open(self._path(part_path))) as source:
                    self._io.copyBytes(source, target, _COPY_BUFFER_BYTES)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. An existing target is never overwritten."""
        if self.exists(target):
            raise FileExistsError(f"{target} already exists")
        if not self._store.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def own_folder(self, parent: str, prefix: str) -> tuple[str, Callable[[str], None]]:
        """Create a uniquely named folder under ``parent`` and return it with a delete function scoped to it."""
        folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(folder)

        def remove(path: str) -> None:
            if not f"{self.qualified(path)}/".startswith(f"{self.qualified(folder)}/"):
                raise ValueError(f"{path} lies outside the folder that this run made")
            self._store.delete(self._path(path), True)

        return folder, remove

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a uniquely named temporary folder under ``parent`` and delete it on exit."""
        folder, remove = self.own_folder(parent, "scratch")
        try:
            yield folder
        finally:
            remove(folder)
