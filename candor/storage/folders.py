"""File and folder utilities for any file system that Spark can write to."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, so it resolves the same way on every node."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def mounted(spark: SparkSession, path: str) -> str | None:
    """Return ``path`` as a local OS path, or None if it is not on a locally mounted file system."""
    file_system, hadoop_path = _resolve(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a fingerprint that changes when a data file at or under any path is added, removed or rewritten.

    Paths may be glob patterns and do not have to exist.
    """

    def has_matches(path: str) -> bool:
        file_system, hadoop_path = _resolve(spark, path)
        return bool(file_system.globStatus(hadoop_path))

    files = spark.read.format("binaryFile").load(
        [*filter(has_matches, paths)], recursiveFileLookup=True
    )
    count, digest = files.selectExpr(
        "count(*)", "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()
    return f"{count}-files-{digest}"


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder is missing."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def create(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a new file."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def concatenate_files(spark: SparkSession, folder: str, path: str) -> None:
    """Stream a folder's files, sorted by name, into a single new file."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.create(hadoop_path, False)) as target:
        for name in list_children(spark, folder):
            source_file_system, part_path = _resolve(spark, f"{folder}/{name}")
            with closing(source_file_system.open(part_path)) as source:
                source.transferTo(target)


class TemporaryFolder:
    """A uniquely named temporary folder under ``parent``, deleted on application exit or by calling ``remove``."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/candor-scratch-{uuid.uuid4().hex}"
        self._file_system, self._made = _resolve(spark, self.path)
        self._file_system.mkdirs(self._made)
        self._file_system.deleteOnExit(self._made)

    def remove(self) -> None:
        self._file_system.cancelDeleteOnExit(self._made)
        self._file_system.delete(self._made, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not already exist."""
    require_paths_absent(spark, target)
    file_system, hadoop_path = _resolve(spark, source)
    if not file_system.rename(hadoop_path, _resolve(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def require_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if any path already exists, so that a job fails fast."""
    existing_paths = [path for path in paths if exists(spark, path)]
    if existing_paths:
        raise FileExistsError(f"refusing to overwrite {', '.join(existing_paths)}")


def write_atomically(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> bool:
    """Call ``write`` with a hidden staging path, then rename the output to ``path``.

    A failed run therefore never leaves partial output at ``path``. The write is skipped if ``path`` exists.
    If ``write`` fails or is interrupted, the staged output is deleted. Returns whether ``write`` ran.
    """
    if exists(spark, path):
        return False
    parent, name = posixpath.split(path.rstrip("/"))
    staging_path = f"{parent}/_pending/{name}-{uuid.uuid4().hex}"
    try:
        write(staging_path)
        move(spark, staging_path, path)
    except BaseException:
        file_system, hadoop_path = _resolve(spark, staging_path)
        file_system.delete(hadoop_path, True)
        raise
    return True
