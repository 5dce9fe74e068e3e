"""File listing and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """Metadata for a file or directory in a listing."""

    path: str
    size: int
    modified_ms: int
    is_folder: bool

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, since Spark readers treat paths as glob patterns."""
        return re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """List the files and directories matching a Hadoop glob pattern, sorted by path."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        FileEntry(
            status.getPath().toString(),
            status.getLen(),
            status.getModificationTime(),
            status.isDirectory(),
        )
        for status in fs.globStatus(hadoop_path) or ()
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether anything matches a path or glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def find(spark: SparkSession, pattern: str, what: str) -> list[str]:
    """Return the matching paths, escaped for Spark readers. If none match, raise an error naming the input ``what``."""
    paths = [entry.pattern for entry in glob(spark, pattern)]
    if not paths:
        raise FileNotFoundError(f"{what} not found: {pattern}")
    return paths


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, target_path = _resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_resolve_path(spark, source)[1], target_path):
        raise OSError(f"cannot rename {source} to {target}")


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path.rsplit('/', 1)[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    rename(spark, temp_path, path)


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Fail unless ``path`` is unused or contains only previous job output, to avoid overwriting unrelated files."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.isFile(hadoop_path):
        raise FileExistsError(f"{path} is a file, but a result is a folder")
    for entry in glob(spark, f"{path}/[!._]*"):
        if not (
            "=" in entry.name if entry.is_folder else entry.name.startswith("part-")
        ):
            raise FileExistsError(
                f"{path} is not replaced, because {entry.name} in it is no part of a result"
            )


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist and return its fully qualified URI."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def short_lived_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Like :func:`make_temporary_folder`, but delete the directory when the ``with`` block exits."""
    path = make_temporary_folder(spark, parent, label)
    fs, hadoop_path = _resolve_path(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
