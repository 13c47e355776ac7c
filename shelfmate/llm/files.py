"""File I/O for tasks that read and write a directory shared by all executors."""

from __future__ import annotations

import hashlib
import uuid
from collections import OrderedDict
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from shelfmate.sources.filesystem import require_absent, resolve

ReadRange = Callable[[str, int, int], bytes]

_BUFFER_BYTES = 1024 * 1024
_MAX_OPEN_FILES = 32
# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def folder_uri(spark: SparkSession, path: str) -> str:
    """Return a directory's fully qualified URI, so tasks resolve the same location as Spark."""
    filesystem, hadoop_path = resolve(spark, path)
    return arrow_uri(filesystem.makeQualified(hadoop_path).toUri().toASCIIString())


def arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI to use the equivalent Arrow scheme."""
    scheme, colon, rest = hadoop_uri.partition(":")
    return _ARROW_SCHEMES.get(scheme, scheme) + colon + rest


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a directory, which must not already exist, and return its fully qualified URI."""
    require_absent(spark, path)
    filesystem, hadoop_path = resolve(spark, path)
    filesystem.mkdirs(hadoop_path)
    return folder_uri(spark, path)


class AtomicFileWriter:
    """Writes to a hidden temporary file and renames it to its content hash once complete.

    A failed task leaves no partial file visible, and retries are idempotent: the same rows
    produce the same file.
    """

    def __init__(self, uri: str):
        self.size = 0
        self._filesystem, self._folder = FileSystem.from_uri(uri)
        self._draft = f"{self._folder}/.{uuid.uuid4().hex}.open"
        self._stream = self._filesystem.open_output_stream(
            self._draft, None, _BUFFER_BYTES
        )
        self._content = hashlib.sha256()

    def append(self, data: bytes) -> tuple[int, int]:
        """Write ``data`` and return its offset and length."""
        self._stream.write(data)
        self._content.update(data)
        self.size += len(data)
        return self.size - len(data), len(data)

    def publish(self, suffix: str) -> str:
        """Close and commit the file, returning its final name."""
        self._stream.close()
        filename = self._content.hexdigest()[:32] + suffix
        self._filesystem.move(self._draft, f"{self._folder}/{filename}")
        return filename


@contextmanager
def range_reader(uri: str) -> Iterator[ReadRange]:
    """Yield a ``read_range(filename, offset, length)`` function with an LRU cache of open files."""
    filesystem, base_dir = FileSystem.from_uri(uri)
    open_files: OrderedDict[str, pa.NativeFile] = OrderedDict()

    def read_range(filename: str, offset: int, length: int) -> bytes:
        if filename not in open_files:
            if len(open_files) == _MAX_OPEN_FILES:
                open_files.popitem(last=False)[1].close()
            open_files[filename] = filesystem.open_input_file(f"{base_dir}/{filename}")
        open_files.move_to_end(filename)
        return open_files[filename].read_at(length, offset)

    try:
        yield read_range
    finally:
        for file in open_files.values():
            file.close()
