"""Distribute the package to Spark's Python workers and limit the memory they retain.

Workers are reused across tasks, so one worker runs several operators of a pipeline in turn.
"""

import io
import zipfile
from collections.abc import Callable, Hashable
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import SparkSession

import stormsieve
from stormsieve.sources.files import write_bytes
from stormsieve.sources.scratch import new_scratch_path
from stormsieve.sources.task_files import qualify_uri

State = TypeVar("State")

_worker_cache: dict[Hashable, object] = {}
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, so they need not install it."""
    if spark.sparkContext in _contexts_with_package:
        return
    pkg_dir = Path(stormsieve.__file__).parent
    buffer = io.BytesIO()
    if pkg_dir.is_dir():
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in pkg_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(pkg_dir.parent).as_posix(), source.read_bytes()
                )
        zip_path = f"{new_scratch_path(spark, pkg_dir.name)}.zip"
        write_bytes(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(qualify_uri(spark, zip_path))
    _contexts_with_package.add(spark.sparkContext)


def get_or_build_cached(factory: Callable[..., State], *args: Hashable) -> State:
    """Return `factory(*args)`, cached across tasks. Each worker caches one entry at a time."""
    if (key := (factory, args)) not in _worker_cache:
        clear_worker_cache()
        _worker_cache[key] = factory(*args)
    return _worker_cache[key]


def clear_worker_cache() -> None:
    """Evict any state that a previous operator cached in this worker."""
    _worker_cache.clear()
    release_buffers()


def release_buffers() -> None:
    """Release unused Arrow memory to the OS. The allocator would otherwise retain whole batches."""
    pa.default_memory_pool().release_unused()
