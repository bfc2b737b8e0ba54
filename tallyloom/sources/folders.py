"""Small-file I/O and listings on any file system that Spark supports. Never deletes files."""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from contextlib import closing
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API, so any URI that Spark supports works."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(str(path))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(root).toString()

    def child(self, name: str) -> str:
        """Return the full path of ``name``, which may have multiple path segments."""
        return f"{self.path}/{name}"

    def relative(self, path: str) -> str:
        """Make ``path`` relative if it is inside this folder, so it stays valid if the folder moves."""
        return path.removeprefix(self.child(""))

    def absolute(self, path: str) -> str:
        """Resolve ``path`` against this folder. The inverse of ``relative``."""
        return path if urlsplit(path).scheme else self.child(path)

    def has(self, name: str) -> bool:
        """Return whether the file or folder ``name`` exists."""
        return self._files.exists(self._locate(name))

    def names(self, subfolder: str = ".") -> list[str]:
        """List the direct children of ``subfolder``, sorted by name. Empty if it does not exist."""
        if not self.has(subfolder):
            return []
        entries = self._files.listStatus(self._locate(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def count_numbered(self, pattern: str) -> int:
        """Count files named by ``pattern``, numbered consecutively from 1, by exponential search."""

        def is_absent(number: int) -> bool:
            return not self.has(pattern.format(number))

        upper_bound = 1
        while not is_absent(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_absent)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._files.open(self._locate(name))) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically, or raise ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        with closing(self._files.create(self._locate(temp_name), False)) as stream:
            stream.write(text.encode("utf-8"))
        self.move(temp_name, name)

    def move(self, src: str, dst: str) -> None:
        """Rename a file, or raise ``FileExistsError`` if the destination already exists."""
        if self.has(dst) or not self._files.rename(
            self._locate(src), self._locate(dst)
        ):
            raise FileExistsError(
                f"another writer has already published {self.child(dst)}"
            )

    def _locate(self, name: str):
        return self._path_class(self.child(name))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
