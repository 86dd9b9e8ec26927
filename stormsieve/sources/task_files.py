"""Direct binary file I/O from Spark tasks, on any file system that Arrow supports."""

import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from stormsieve.sources.files import resolve

BUFFER_BYTES = 2**20


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Return a path's fully qualified URI, which resolves identically on every executor."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path for a shared path, or None if its scheme is not `file`."""
    file_system, hadoop_path = resolve(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def create_shared_folder(spark: SparkSession, path: str) -> str:
    """Create a directory for task output and return its fully qualified URI."""
    file_system, hadoop_path = resolve(spark, path)
    file_system.mkdirs(hadoop_path)
    return qualify_uri(spark, path)


def repartition_by_file(files_df: DataFrame) -> DataFrame:
    """Repartition a DataFrame with one row per file so that each task gets about one file."""
    return files_df.repartition(max(files_df.count(), 1))


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file and rename it on success, so task retries are safe."""
    file_system, path = _resolve_filesystem(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.unfinished"
    with file_system.open_output_stream(temp_path, None, BUFFER_BYTES) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_file(uri: str, compression: str | None = None) -> pa.NativeFile:
    """Open an input stream. `compression="detect"` infers the codec from the file extension."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_stream(path, compression, BUFFER_BYTES)


def open_seekable(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path, mapping Hadoop's `s3a` scheme to Arrow's `s3`."""
    return FileSystem.from_uri(f"s3:{uri[4:]}" if uri.startswith("s3a:") else uri)


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
