"""File utilities for any Hadoop-compatible file system (HDFS, object store, local)."""

import hashlib
import re
from collections.abc import Iterable
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """A file's path relative to the listed directory, size in bytes and modification time."""

    name: str
    size: int
    changed: int


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark and Hadoop treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """List paths under `base_dir` that match a glob pattern; empty if the directory is missing."""
    return [status.getPath().toString() for status in _glob(spark, base_dir, pattern)]


def glob_sizes(spark: SparkSession, base_dir: str, pattern: str) -> dict[str, int]:
    """Like `glob_paths`, but map each path to its size in bytes using a single listing."""
    return {
        status.getPath().toString(): status.getLen()
        for status in _glob(spark, base_dir, pattern)
    }


def list_files(
    spark: SparkSession, path: str, recursive: bool = False
) -> list[FileInfo]:
    """List files sorted by name, including hidden ones. `path` may be a directory or a file."""
    file_system, hadoop_path = resolve(spark, path)
    files, pending_dirs = [], [("", hadoop_path)]
    while pending_dirs:
        prefix, directory = pending_dirs.pop()
        for status in file_system.listStatus(directory):
            name = prefix + status.getPath().getName()
            if status.isFile():
                files.append(
                    FileInfo(name, status.getLen(), status.getModificationTime())
                )
            elif recursive:
                pending_dirs.append((f"{name}/", status.getPath()))
    return sorted(files)


def listing_digest(files: Iterable[FileInfo]) -> str:
    """Hash a file listing to detect added, removed or rewritten files."""
    return hashlib.sha256(repr([tuple(file) for file in files]).encode()).hexdigest()


def file_starts_with(spark: SparkSession, path: str, prefix: bytes) -> bool:
    """Return whether a file starts with the given short byte prefix."""
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(len(prefix))) == prefix
    finally:
        stream.close()


def parse_partition_number(path: str, key: str) -> int:
    """Parse the partition value from the last `<key>=<number>` segment of a path."""
    return int(re.findall(rf"/{key}=(\d+)", path)[-1])


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it is missing."""
    file_system, hadoop_path = resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small new file to a temporary path, then rename it to `path` once complete."""
    file_system, hadoop_path = resolve(spark, path)
    temp_path = hadoop_path.suffix(".unfinished")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"Could not finish writing {path}.")


def _glob(spark: SparkSession, base_dir: str, pattern: str) -> Iterable[JavaObject]:
    file_system, hadoop_path = resolve(spark, f"{escape_glob(base_dir)}/{pattern}")
    return file_system.globStatus(hadoop_path) or []
