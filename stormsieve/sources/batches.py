"""Parquet tables written incrementally in numbered batches, for restartable jobs.

Batch n is published under `<base_dir>/<table>/batch=<n>`. Writes are atomic and idempotent: a
partial batch is invisible and a retry supersedes the previous attempt, so replaying a batch neither
loses nor duplicates rows. Each table supports only one writer at a time.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stormsieve.operators.sizing import collect_distinct_days
from stormsieve.sources.files import escape_glob, parse_partition_number, glob_paths
from stormsieve.sources.outputs import PUBLISHED_MARKER, publishing, run_concurrently
from stormsieve.sources.tables import create_literal_table

SNAPSHOT_EVERY = 16


@dataclass(frozen=True)
class AppendTable:
    """An append-only table. `schema` is a DDL string."""

    name: str
    schema: str

    def write(self, rows: DataFrame, base_dir: str, batch: int) -> DataFrame:
        """Write a batch, superseding any previous attempt, and read it back."""
        spark = rows.sparkSession
        with publishing(spark, f"{base_dir}/{self.name}/batch={batch}") as path:
            rows.to(StructType.fromDDL(self.schema)).write.parquet(path)
        return spark.read.schema(self.schema).parquet(escape_glob(path))

    def read(
        self, spark: SparkSession, base_dir: str, before: int | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to batch `before`."""
        return self.history(spark, base_dir, before).drop("batch")

    def history(
        self, spark: SparkSession, base_dir: str, before: int | None = None
    ) -> DataFrame:
        """Return all rows from published batches, with their `batch` number."""
        return self._scan(spark, base_dir, self.batches(spark, base_dir, before))

    def batches(
        self, spark: SparkSession, base_dir: str, before: int | None = None
    ) -> dict[int, int]:
        """Map each batch number to its latest published version."""
        markers = glob_paths(
            spark, f"{base_dir}/{self.name}", f"batch=*/version=*/{PUBLISHED_MARKER}"
        )
        versions = sorted(
            (parse_partition_number(m, "batch"), parse_partition_number(m, "version"))
            for m in markers
        )
        return {
            batch: version
            for batch, version in versions
            if before is None or batch < before
        }

    def _scan(
        self, spark: SparkSession, base_dir: str, batches: Mapping[int, int]
    ) -> DataFrame:
        schema = f"{self.schema}, batch long"
        root = f"{base_dir}/{self.name}"
        if not batches:
            return create_literal_table(spark, [], schema)
        paths = (f"{escape_glob(root)}/batch={n}/version={batches[n]}" for n in batches)
        return (
            spark.read.schema(schema)
            .option("basePath", root)
            .parquet(*paths)
            .drop("version")
        )


@dataclass(frozen=True)
class UpsertTable(AppendTable):
    """A merge-on-read table in which each batch upserts rows by `key`.

    A batch stores only its changes, and reads return the latest row per key. Every sixteenth batch
    stores a full snapshot, so readers skip older batches, which may then expire.
    """

    key: tuple[str, ...]

    def write(self, rows: DataFrame, base_dir: str, batch: int) -> DataFrame:
        """Upsert a batch and return the rows written: the changes or a full snapshot."""
        if batch > 0 and batch % SNAPSHOT_EVERY == 0:
            existing_df = self.read(rows.sparkSession, base_dir, before=batch)
            updates_df = rows.select(existing_df.columns).withColumn(
                "batch", F.lit(batch)
            )
            rows = self._latest(
                updates_df.unionByName(
                    existing_df.withColumn("batch", F.lit(batch - 1))
                )
            )
        return super().write(rows, base_dir, batch)

    def read(
        self, spark: SparkSession, base_dir: str, before: int | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to batch `before`."""
        batches = self.batches(spark, base_dir, before)
        snapshot_batch = max(
            (batch for batch in batches if batch % SNAPSHOT_EVERY == 0), default=0
        )
        active_batches = {
            batch: version
            for batch, version in batches.items()
            if batch >= snapshot_batch
        }
        return self._latest(self._scan(spark, base_dir, active_batches))

    def _latest(self, history: DataFrame) -> DataFrame:
        columns = history.drop("batch").columns
        latest_values = (
            F.max_by(name, "batch").alias(name)
            for name in columns
            if name not in self.key
        )
        return history.groupBy(*self.key).agg(*latest_values).select(columns)


@dataclass(frozen=True)
class DatedTable:
    """An append-only table partitioned by `cal_date` range, for reading a few days at a time.

    Rows are stored under `<name>/period=<p>/batch=<n>/version=<v>/whole=<0 or 1>`, where a period
    spans `period_days`, so readers list and scan only the requested periods. Once a period has
    sixteen parts, its next batch compacts them (`whole=1`) and readers skip the earlier parts.

    Only batches before the current one are safe to read, as their highest version is complete.
    """

    name: str
    schema: str
    period_days: int = 1

    def write(self, rows: DataFrame, base_dir: str, batch: int) -> None:
        """Write a batch, superseding any previous attempt. `rows` is evaluated twice."""
        spark = rows.sparkSession
        period = F.floor(F.unix_date("cal_date") / self.period_days)
        paths_by_period = self._parts(
            spark, base_dir, collect_distinct_days(rows, "cal_date"), batch
        )
        periods_to_compact = [
            period_id
            for period_id, paths in paths_by_period.items()
            if len(paths) >= SNAPSHOT_EVERY
        ]
        existing_df = self._scan(
            spark, (paths_by_period[period_id] for period_id in periods_to_compact)
        )
        with publishing(
            spark, f"{base_dir}/{self.name}_attempts/batch={batch}"
        ) as attempt_dir:
            partition_cols = {
                "period": period,
                "batch": F.lit(batch),
                "version": F.lit(parse_partition_number(attempt_dir, "version")),
                "whole": period.isin(periods_to_compact).cast("int"),
            }
            output_df = existing_df.union(rows.select(existing_df.columns)).withColumns(
                partition_cols
            )
            writer = output_df.hint("rebalance", "period").write.mode("append")
            writer.parquet(self._root(base_dir), partitionBy=list(partition_cols))

    def read(
        self, spark: SparkSession, base_dir: str, epoch_days: Iterable[int], before: int
    ) -> DataFrame:
        """Read the periods containing `epoch_days`, using only batches prior to `before`."""
        return self._scan(
            spark, self._parts(spark, base_dir, epoch_days, before).values()
        )

    def _parts(
        self, spark: SparkSession, base_dir: str, epoch_days: Iterable[int], before: int
    ) -> dict[int, list[str]]:
        def list_active_paths(period: int) -> list[str]:
            paths = glob_paths(
                spark, f"{self._root(base_dir)}/period={period}", "*/*/whole=?"
            )
            versions = sorted(
                (
                    parse_partition_number(p, "batch"),
                    parse_partition_number(p, "version"),
                    p,
                )
                for p in paths
            )
            latest_paths = list(
                {batch: path for batch, _, path in versions if batch < before}.values()
            )
            compacted_indices = [
                i
                for i, path in enumerate(latest_paths)
                if parse_partition_number(path, "whole")
            ]
            return latest_paths[max(compacted_indices, default=0) :]

        periods = sorted({day // self.period_days for day in epoch_days})
        return dict(zip(periods, run_concurrently(spark, list_active_paths, periods)))

    def _scan(self, spark: SparkSession, path_groups: Iterable[list[str]]) -> DataFrame:
        empty_df = create_literal_table(spark, [], self.schema)
        paths = [escape_glob(path) for group in path_groups for path in group]
        return spark.read.schema(self.schema).parquet(*paths) if paths else empty_df

    def _root(self, base_dir: str) -> str:
        return f"{base_dir}/{self.name}"
