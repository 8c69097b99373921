"""Streaming binary file I/O between Spark tasks and a shared file system."""

from __future__ import annotations

import io
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
# Keep chunks small: the rest of the chunk is copied each time a gzip member ends.
_GZIP_CHUNK_BYTES = 1 << 14


def resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and a path within it."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:(//)?", "", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access, using memory mapping on mounted file systems and range reads otherwise."""
    file_system, fs_path = resolve_path(path)
    return file_system.open_input_file(fs_path)


def open_stream(path: str) -> pa.NativeFile:
    """Open a file for sequential reading, decompressing it if its name ends in ``.gz``."""
    file_system, fs_path = resolve_path(path)
    return file_system.open_input_stream(fs_path)


def open_tolerant_stream(path: str) -> pa.NativeFile | io.RawIOBase:
    """Like ``open_stream``, but a truncated ``.gz`` file yields all recoverable data instead of raising."""
    file_system, fs_path = resolve_path(path)
    raw_stream = file_system.open_input_stream(
        fs_path, compression=None, buffer_size=1 << 20
    )
    return _GzipMemberReader(raw_stream) if fs_path.endswith(".gz") else raw_stream


class _GzipMemberReader(io.RawIOBase):
    """Read concatenated gzip members, tolerating truncation. A checksum mismatch raises ``zlib.error``."""

    def __init__(self, raw_stream: pa.NativeFile):
        self._stored = raw_stream
        self._member = zlib.decompressobj(_GZIP_FORMAT)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while True:
            pending_input = self._member.unconsumed_tail
            if self._member.eof:
                pending_input, self._member = (
                    self._member.unused_data,
                    zlib.decompressobj(_GZIP_FORMAT),
                )
            compressed = pending_input or self._stored.read(_GZIP_CHUNK_BYTES)
            content = self._member.decompress(compressed, len(buffer))
            if content or not compressed:
                buffer[: len(content)] = content
                return len(content)

    def close(self) -> None:
        self._stored.close()
        super().close()


@contextmanager
def create(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename it on success, so a failed task leaves no partial file at ``path``."""
    file_system, fs_path = resolve_path(path)
    temp_path = posixpath.join(
        posixpath.dirname(fs_path), f"_pending-{uuid.uuid4().hex}"
    )
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, fs_path)
