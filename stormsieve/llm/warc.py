"""Read and write web archives (WARC, ISO 28500) as DataFrames with one row per record.

Each row has the record's `header`, as text from the version line through the last field, and its
`block` as bytes. `header_field` extracts a field with a native Spark expression, so filters on it
run before any parsing. Files are streamed one record at a time, one file per task.
"""

import base64
import hashlib
import io
import math
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormsieve.errors import MissingInputError, SchemaError
from stormsieve.llm.arrays import BATCH_BYTES, batch_ranges
from stormsieve.llm.workers import ship_package
from stormsieve.sources.files import exists, glob_sizes
from stormsieve.sources.tables import create_literal_table
from stormsieve.sources.task_files import (
    new_file,
    create_shared_folder,
    repartition_by_file,
    open_file,
    qualify_uri,
)

RECORDS_SCHEMA = "header string, block binary"
VERSION = "WARC/1.1"
BLANK_LINE = b"\r\n\r\n"
FILE_PATTERN = "*.{warc,warc.gz}"
GZIP_WINDOW = 31
# Crawlers rotate archives at about 1 GB. A much larger one would cause a straggler task.
LARGE_ARCHIVE_BYTES = 2 * 2**30
SPLITS_PER_LARGE_ARCHIVE = 16
FIELD_PATTERN = re.compile(r"^([^\s:]+)[ \t]*:[ \t]*([^\r\n]*)", re.MULTILINE)
LINE_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")


class Record(NamedTuple):
    """A single WARC record."""

    header: str
    block: bytes

    @classmethod
    def of(cls, fields: Mapping[str, str | None], block: bytes) -> "Record":
        """Build a record from the non-null `fields`, adding the block's digest and length.

        Line breaks in values are percent-encoded to prevent header injection.
        """
        fields = {
            **fields,
            "WARC-Block-Digest": digest(block),
            "Content-Length": str(len(block)),
        }
        lines = (
            f"{name}: {value}" for name, value in fields.items() if value is not None
        )
        escaped_lines = (
            line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
        )
        return cls("\r\n".join([VERSION, *escaped_lines]), block)


def digest(content: bytes) -> str:
    """Return the conventional WARC digest: a Base32-encoded SHA-1 hash."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def parse_fields(header: str) -> list[tuple[str, str]]:
    """Parse a WARC or HTTP header into ordered (name, value) pairs, skipping the first line."""
    lines = header.partition("\n")[2]
    if "\n " in lines or "\n\t" in lines:
        lines = LINE_FOLD_PATTERN.sub(" ", lines)
    return [(name, value.rstrip(" \t")) for name, value in FIELD_PATTERN.findall(lines)]


def header_field(name: str) -> Column:
    """Extract the first value of a `header` field by case-insensitive name, or null if absent."""
    pattern = rf"(?i)\n{re.escape(name)}[ \t]*:[ \t]*([^\r\n]*)"
    return F.get(F.regexp_extract_all("header", F.lit(pattern)), 0)


def read_warc(
    spark: SparkSession, folder: str, pattern: str = FILE_PATTERN
) -> DataFrame:
    """Read a folder's plain or gzipped archives. A corrupt archive raises an error that names it.

    Archives are not splittable without an index, so records from oversized archives are
    repartitioned after reading to spread downstream work across many tasks.
    """
    if not exists(spark, folder):
        raise MissingInputError(f"The archive folder {folder} does not exist.")
    ship_package(spark)
    file_sizes = glob_sizes(spark, folder, pattern)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            try:
                with io.BufferedReader(open_file(uri, "detect"), BATCH_BYTES) as stream:
                    yield from to_batches(_parse_records(stream))
            except (ValueError, OSError) as error:
                raise SchemaError(
                    f"The archive {uri} cannot be read: {error}"
                ) from error

    def read_archives(paths: Iterable[str]) -> DataFrame:
        uris = [(qualify_uri(spark, path),) for path in sorted(paths)]
        return repartition_by_file(
            create_literal_table(spark, uris, "uri string")
        ).mapInArrow(read_partition, RECORDS_SCHEMA)

    large_files = {
        path: size for path, size in file_sizes.items() if size > LARGE_ARCHIVE_BYTES
    }
    records = read_archives(file_sizes.keys() - large_files.keys())
    if not large_files:
        return records
    n_partitions = math.ceil(
        SPLITS_PER_LARGE_ARCHIVE * sum(large_files.values()) / LARGE_ARCHIVE_BYTES
    )
    return records.union(read_archives(large_files).repartition(n_partitions))


def write_warc(records: DataFrame, folder: str, compression_level: int = 1) -> None:
    """Write records to a new folder, with one `<type>-<task>.warc.gz` per record type and task.

    Each record is a separate gzip member, so an index can point into a file. Rows with a null
    header are not valid records and are dropped. A null block is written as empty.
    """
    if exists(records.sparkSession, folder):
        raise FileExistsError(f"The archive folder {folder} exists already.")
    ship_package(records.sparkSession)
    folder_uri = create_shared_folder(records.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        streams = {}
        with ExitStack() as stack:
            for batch in batches:
                for record_type, (header, block) in zip(
                    batch["kind"].to_pylist(), from_batches([batch])
                ):
                    if record_type not in streams:
                        name = f"{record_type or 'record'}-{partition_id:06d}.warc.gz"
                        streams[record_type] = stack.enter_context(
                            new_file(f"{folder_uri}/{name}")
                        )
                    record_bytes = b"".join(
                        [header.encode(), BLANK_LINE, block, BLANK_LINE]
                    )
                    streams[record_type].write(
                        zlib.compress(record_bytes, compression_level, GZIP_WINDOW)
                    )
        yield pa.record_batch({"n_files": [len(streams)]})

    record_type = F.regexp_extract(
        F.lower(header_field("WARC-Type")), "^[a-z]{1,20}", 0
    ).alias("kind")
    typed_records = records.filter(F.col("header").isNotNull()).select(
        "header", "block", record_type
    )
    typed_records.mapInArrow(write_partition, "n_files long").write.format("noop").mode(
        "append"
    ).save()


def from_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    """Yield records from Arrow batches, treating a null header or block as empty."""
    for batch in batches:
        for row_slice in batch_ranges(batch["block"]):
            headers = batch["header"][row_slice].fill_null("")
            blocks = batch["block"][row_slice].fill_null(b"")
            yield from map(Record, headers.to_numpy(False), blocks.to_numpy(False))


def to_batches(records: Iterable[Record]) -> Iterator[pa.RecordBatch]:
    """Group records into Arrow batches of bounded size."""
    records = iter(records)
    while True:
        headers, blocks, size = [], [], 0
        while size < BATCH_BYTES and (record := next(records, None)):
            headers.append(record.header)
            blocks.append(record.block)
            size += len(record.header) + len(record.block)
        if not headers:
            return
        yield pa.record_batch(
            {"header": headers, "block": pa.array(blocks, pa.binary())}
        )


def _parse_records(stream: BinaryIO) -> Iterator[Record]:
    for first_line in stream:
        if first_line.isspace():
            continue
        if not first_line.startswith(b"WARC/"):
            raise ValueError("a record does not start with a version line")
        lines, content_length = [first_line], -1
        while (line := stream.readline()).strip(b"\r\n"):
            lines.append(line)
            if line[:15].lower() == b"content-length:":
                content_length = int(line[15:])
        if (
            content_length < 0
            or len(block := stream.read(content_length)) < content_length
        ):
            raise ValueError("a record has no length or is cut short")
        yield Record(b"".join(lines).rstrip(b"\r\n").decode(errors="replace"), block)
