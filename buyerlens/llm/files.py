"""Binary file I/O for Spark tasks, on storage shared by all executors.

Spark has no binary file sink, so tasks use PyArrow, which supports mounted directories, HDFS, S3,
Google Cloud Storage and Azure.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

_BUFFER_BYTES = 1 << 20


def open_file(location: str) -> pa.NativeFile:
    """Open a file for reading. ``location`` must have a URI scheme and not be percent-encoded."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Open an output stream whose file becomes visible only when the write completes.

    Each task attempt writes its own hidden temporary file and then moves it into place. A lost
    executor leaves no partial output, and a retried task overwrites its earlier output instead of
    appending to it.
    """
    filesystem, path = _resolve_filesystem(location)
    parent_dir = posixpath.dirname(path)
    filesystem.create_dir(parent_dir)
    temp_path = posixpath.join(parent_dir, f".draft-{uuid.uuid4().hex}")
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(location, safe="/:@"))
