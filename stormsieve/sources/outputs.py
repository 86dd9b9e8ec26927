"""Versioned output directories in which each run publishes its datasets atomically.

A run writes to `<output>/version=<n>` and adds a marker file on completion. Readers use the highest
version with a marker. A rerun therefore replaces all datasets at once, an interrupted run leaves
the previous version current, and no job ever deletes a file.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stormsieve.errors import MissingInputError
from stormsieve.sources.files import parse_partition_number, glob_paths, write_text
from stormsieve.sources.scratch import new_scratch_path

PUBLISHED_MARKER = "_PUBLISHED"
CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


@contextmanager
def publishing(spark: SparkSession, output: str | None) -> Iterator[str]:
    """Yield the directory for a new version, and publish it if the block succeeds.

    If `output` is not set, a scratch directory is used.
    """
    output = output or new_scratch_path(spark, "output")
    existing_versions = (
        parse_partition_number(path, "version")
        for path in glob_paths(spark, output, "version=*")
    )
    version_dir = f"{output}/version={max(existing_versions, default=0) + 1}"
    yield version_dir
    write_text(spark, f"{version_dir}/{PUBLISHED_MARKER}", "")


def get_current_version(spark: SparkSession, output: str) -> str | None:
    """Return the directory of the latest published version, or None if there is none."""
    return next(reversed(list_published_versions(spark, output)), None)


def list_published_versions(spark: SparkSession, output: str) -> list[str]:
    """List the directories of all published versions, oldest first."""
    markers = glob_paths(spark, output, f"version=*/{PUBLISHED_MARKER}")
    return [
        f"{output}/version={n}"
        for n in sorted(parse_partition_number(m, "version") for m in markers)
    ]


def read_published(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read the Parquet dataset `name` from the latest published version."""
    if version_dir := get_current_version(spark, output):
        return spark.read.parquet(f"{version_dir}/{name}")
    raise MissingInputError(f"No run has finished writing to {output}.")


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small ones do not leave executors idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def write_table(
    df: DataFrame, output_dir: str, name: str, *partition_by: str
) -> DataFrame:
    """Write the Parquet dataset `name` and read it back."""
    path = f"{output_dir}/{name}"
    df.write.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_tables(
    spark: SparkSession,
    output_dir: str,
    builders: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Build and write several datasets concurrently, and read them back."""
    written_dfs = run_concurrently(
        spark, lambda name: write_table(builders[name](), output_dir, name), builders
    )
    return dict(zip(builders, written_dfs))
