"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stormsieve.errors import ConfigurationError
from stormsieve.session import is_local, setting
from stormsieve.sources.files import escape_glob, resolve

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names, made ready for checkpoints.

    Only a single-machine session may leave the setting out. It then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise ConfigurationError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="stormsieve-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage to avoid recomputation in later passes."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet in the checkpoint directory.

    Unlike a checkpoint, this allows column pruning in later passes and gives the planner size
    statistics.
    """
    return _write_and_reread(rows, new_scratch_path(rows.sparkSession, "table"))


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a scratch directory and delete it on exit."""
    temp_dir = new_scratch_path(spark, purpose)
    file_system, hadoop_path = resolve(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a materializer like `stored` whose tables are deleted on exit."""
    with temporary_folder(spark, purpose) as temp_dir:
        yield lambda rows: _write_and_reread(rows, f"{temp_dir}/{uuid.uuid4().hex}")


def _write_and_reread(rows: DataFrame, path: str) -> DataFrame:
    """Write Parquet and read it back. Shuffle files are not reused, so eager cleanup is enabled."""
    spark = rows.sparkSession
    with setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(escape_glob(path))
