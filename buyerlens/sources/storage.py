"""Basic file operations on any Hadoop file system that Spark is configured for."""

import json
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from buyerlens.errors import StorageError

_STAGING_DIR = "_drafts"
# Glob matching the file names that Spark's readers ignore.
_HIDDEN_FILE_GLOB = "{[_.]*,*._COPYING_}"


class Location:
    """A file or directory, addressed by the same path or URI that Spark's readers accept."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        if name in ("", ".", "..") or "/" in name:
            raise StorageError(f"{name!r} cannot name an entry of {self.path}")
        return Location(self.spark, posixpath.join(self.path, name))

    def qualified(self) -> "Location":
        """Return the fully qualified location (scheme and absolute path), usable from any node."""
        return Location(self.spark, self._fs.makeQualified(self._path).toString())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, excluding those hidden from Spark."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def read_bytes(self) -> bytes:
        """Read a small file as bytes."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        return self.read_bytes().decode()

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        try:
            return json.loads(self.read_text())
        except ValueError as error:
            raise StorageError(f"{self.path} is not valid JSON: {error}") from None

    def write_bytes(self, content: bytes) -> None:
        """Write a small file."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        """Write a small JSON file."""
        text = json.dumps(content, indent=2, ensure_ascii=False, allow_nan=False)
        self.write_bytes(text.encode())

    def write_file_list(self, source_dir: "Location", scan_df: DataFrame) -> None:
        """Write a manifest of all files under ``source_dir``, one URI per line.

        ``scan_df`` must be a recursive scan of that directory. Its input files are written from
        the JVM, followed by the hidden files it skips, each suffixed with a tab and ``true``.
        """
        commons = self.spark._jvm.org.apache.commons
        stream = self._fs.create(self._path, True)
        try:
            iterator_utils = commons.collections4.IteratorUtils
            file_uris = iterator_utils.toList(
                iterator_utils.getIterator(scan_df._jdf.inputFiles())
            )
            commons.io.IOUtils.writeLines(file_uris, "\n", stream, "UTF-8")
            for uri in source_dir._hidden_files():
                stream.write(f"{uri}\ttrue\n".encode())
        finally:
            stream.close()

    def make_temporary_folder(self, prefix: str) -> "Location":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir._fs.mkdirs(temp_dir._path)
        temp_dir._fs.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def working_folder(self, prefix: str) -> Iterator["Location"]:
        """Create a uniquely named subdirectory that is deleted when the ``with`` block exits."""
        temp_dir = self.make_temporary_folder(prefix)
        try:
            yield temp_dir
        finally:
            temp_dir._fs.delete(temp_dir._path, True)

    def publish(self, write_fn: Callable[["Location"], object]) -> bool:
        """Make this location appear complete or not at all; return False if it exists already.

        ``write`` fills a hidden draft, which is then renamed. Like streaming checkpoints, this
        expects one writer at a time and a file system whose rename is atomic.
        """
        if self.exists():
            return False
        parent = Location(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )
        staging = parent / _STAGING_DIR / uuid.uuid4().hex
        try:
            write_fn(staging)
            if self.exists() or not self._fs.rename(staging._path, self._path):
                raise StorageError(
                    f"could not publish {self.path}; is another run writing it?"
                )
        except Exception:
            self._fs.delete(staging._path, True)
            raise
        return True

    def _hidden_files(self) -> Iterator[str]:
        dir_glob = self
        while self._fs.globStatus((dir_glob / "*")._path):
            for entry in self._fs.globStatus((dir_glob / _HIDDEN_FILE_GLOB)._path):
                files = self._fs.listFiles(entry.getPath(), True)
                while files.hasNext():
                    yield files.next().getPath().toUri().toString()
            dir_glob /= "*"
