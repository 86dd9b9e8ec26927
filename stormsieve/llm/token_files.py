"""Store a corpus as binary token files in which the most frequent tokens take one byte.

Token ids are replaced by their frequency rank in the corpus, and ranks are encoded with `varbyte`.
A published version of the output folder contains:

- `ranks`: Parquet table mapping each `rank` to its `token_id`
- `index`: Parquet table with each `file`, its `n_docs` and `n_tokens`, and its `start` token offset
- `tokens/*.bin`: the documents sorted by id, with file names that sort in the same order

A file consists of `MAGIC` followed by blocks. Each block has a `BLOCK_HEADER`, one `DOCUMENT_DTYPE`
entry per document, the control bytes and the data bytes. All numbers are little-endian.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormsieve.errors import MissingInputError, SchemaError
from stormsieve.llm import varbyte
from stormsieve.llm.arrays import (
    batch_ranges,
    from_binary,
    sizes_to_offsets,
    iter_runs,
    to_binary,
)
from stormsieve.llm.columns import (
    ColumnValues,
    arrow_schema,
    select_id_and_text,
    with_computed_columns,
)
from stormsieve.llm.texts import Texts
from stormsieve.llm.tokenizer import encode, broadcast_tokenizer
from stormsieve.llm.workers import ship_package
from stormsieve.operators.ordered import with_running_totals
from stormsieve.sources.outputs import get_current_version, publishing, write_table
from stormsieve.sources.scratch import workspace
from stormsieve.sources.task_files import (
    new_file,
    create_shared_folder,
    repartition_by_file,
    open_file,
    qualify_uri,
)

MAGIC = b"TOKRANK1"
# Document count, token count, body size in bytes, and CRC-32 of the body.
BLOCK_HEADER = struct.Struct("<IQQI")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
FILES_SCHEMA = "file string, n_docs long, n_tokens long"
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame, tokenizer_path: Path | str, eos_id: int, output: str
) -> None:
    """Tokenize each document, append `eos_id`, and publish the files under `output`.

    A null or empty text produces only the EOS token. Null ids sort first, rows with the same id are
    ordered by Spark's `xxhash64` of their text, and duplicate rows are kept. Frequency ties are
    broken by token id. An empty table produces an empty index. Extra columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)

    def tokenize(column: pa.Array) -> ColumnValues:
        tokens = encode(tokenizer_bc.value, Texts.of(column)).closed_with(eos_id)
        return [to_binary(tokens.ids, tokens.offsets)]

    numbered = range_partition_documents(docs).withColumn(
        "place", F.monotonically_increasing_id()
    )
    with workspace(spark, "tokens") as materialize, publishing(spark, output) as folder:
        encoded = materialize(
            with_computed_columns(numbered, tokenize, "ids binary", F.col("text")).drop(
                "text"
            )
        )
        rank_to_id = _ids_by_frequency(encoded)
        ranks = pa.table({"rank": np.arange(len(rank_to_id)), "token_id": rank_to_id})
        write_table(spark.createDataFrame(ranks).coalesce(1), folder, "ranks")
        files = _write_files(
            encoded, rank_to_id, create_shared_folder(spark, f"{folder}/tokens")
        )
        index = with_running_totals(materialize(files), [], ["file"], ["n_tokens"])
        write_table(
            index.select(*files.columns, F.col("n_tokens_before").alias("start")),
            folder,
            "index",
        )


def read_token_files(spark: SparkSession, output: str) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the corpus, `n_tokens` and 32-bit `ids`.

    A corrupt or truncated file raises an error that names the file.
    """
    if not (folder := get_current_version(spark, output)):
        raise MissingInputError(f"No run has finished writing token files to {output}.")
    ship_package(spark)
    ranks = spark.read.parquet(f"{folder}/ranks").toArrow().sort_by("rank")
    rank_to_id_bc = spark.sparkContext.broadcast(
        ranks["token_id"].to_numpy().astype("<u4")
    )
    tokens_uri = qualify_uri(spark, f"{folder}/tokens")
    schema = arrow_schema(DOCUMENTS_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            start = file["start"]
            for entries, ranks in _read_blocks(
                f"{tokens_uri}/{file['file']}", file["n_docs"]
            ):
                offsets = sizes_to_offsets(entries["n_tokens"])
                doc_ids = pa.array(entries["doc_id"].copy(), mask=~entries["has_id"])
                ids = to_binary(rank_to_id_bc.value.take(ranks), offsets)
                yield pa.record_batch(
                    [doc_ids, start + offsets[:-1], np.diff(offsets), ids],
                    schema=schema,
                )
                start += len(ranks)

    return repartition_by_file(spark.read.parquet(f"{folder}/index")).mapInArrow(
        read_partition, DOCUMENTS_SCHEMA
    )


def range_partition_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `text` in sorted, balanced partitions, even with skewed ids or rows.

    The partition keys are kept small because range boundaries are sampled. The order of duplicate
    rows does not matter, so the source partition id is used as a salt to spread them out.
    """
    keys = {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    partitioned = (
        select_id_and_text(docs).withColumns(keys).repartitionByRange("doc_id", *keys)
    )
    return partitioned.sortWithinPartitions("doc_id", "text_hash").drop(*keys)


def _ids_by_frequency(encoded: DataFrame) -> np.ndarray:
    """Collect distinct token ids, most frequent first. The vocabulary size bounds the result."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            for row_slice in batch_ranges(batch["ids"]):
                counts = np.bincount(
                    from_binary(batch["ids"][row_slice], "<u4")[0],
                    minlength=len(totals),
                )
                counts[: len(totals)] += totals
                totals = counts
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "uses": totals[totals > 0]}
        )

    counts = encoded.select("ids").mapInArrow(count_tokens, "id long, uses long")
    totals = counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    return totals.sort_by([("uses", "descending"), ("id", "ascending")])[
        "id"
    ].to_numpy()


def _write_files(
    encoded: DataFrame, rank_to_id: np.ndarray, folder_uri: str
) -> DataFrame:
    """Write one file per run of consecutive `place` values in a task, and return the manifest."""
    id_to_rank = np.zeros(rank_to_id.max(initial=0) + 1, "<u4")
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))
    id_to_rank_bc = encoded.sparkSession.sparkContext.broadcast(id_to_rank)
    schema = arrow_schema(FILES_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run_start, blocks in groupby(
            _blocks_by_run(batches), key=lambda pair: pair[0]
        ):
            name = f"{run_start:016x}.bin"
            n_docs = 0
            n_tokens = 0
            with new_file(f"{folder_uri}/{name}") as stream:
                stream.write(MAGIC)
                for _, block in blocks:
                    ids, offsets = from_binary(block["ids"], "<u4")
                    stream.write(
                        _block_bytes(
                            block["doc_id"], offsets, id_to_rank_bc.value.take(ids)
                        )
                    )
                    n_docs, n_tokens = n_docs + len(block), n_tokens + len(ids)
            yield pa.record_batch([[name], [n_docs], [n_tokens]], schema=schema)

    return encoded.mapInArrow(write_partition, FILES_SCHEMA)


def _blocks_by_run(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield blocks of consecutive rows, each keyed by the first `place` value of its run."""
    run_start = expected_id = None
    for batch in batches:
        for run in iter_runs(batch["place"].to_numpy() - np.arange(len(batch))):
            rows = batch[run]
            row_id = rows["place"][0].as_py()
            run_start, expected_id = (
                run_start if row_id == expected_id else row_id
            ), row_id + len(rows)
            yield from (
                (run_start, rows[row_slice]) for row_slice in batch_ranges(rows["ids"])
            )


def _block_bytes(doc_ids: pa.Array, offsets: np.ndarray, ranks: np.ndarray) -> bytes:
    entries = np.zeros(len(doc_ids), DOCUMENT_DTYPE)
    entries["doc_id"] = doc_ids.fill_null(0).to_numpy()
    entries["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    entries["n_tokens"] = np.diff(offsets)
    body = b"".join([entries.tobytes(), *varbyte.encode(ranks)])
    return (
        BLOCK_HEADER.pack(len(entries), len(ranks), len(body), zlib.crc32(body)) + body
    )


def _read_blocks(uri: str, n_docs: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each block's document entries and ranks, validating checksums and document count."""
    with open_file(uri) as stream:
        is_valid = stream.read(len(MAGIC)) == MAGIC
        while (
            is_valid
            and len(header := stream.read(BLOCK_HEADER.size)) == BLOCK_HEADER.size
        ):
            n_entries, n_tokens, body_size, checksum = BLOCK_HEADER.unpack(header)
            body = stream.read(body_size)
            if is_valid := zlib.crc32(body) == checksum:
                control_start = n_entries * DOCUMENT_DTYPE.itemsize
                data_start = control_start + varbyte.control_size(n_tokens)
                entries = np.frombuffer(body, DOCUMENT_DTYPE, n_entries)
                yield entries, varbyte.decode(
                    body[control_start:data_start], body[data_start:], n_tokens
                )
                n_docs -= n_entries
    if n_docs or not is_valid:
        raise SchemaError(f"The token file {uri} is damaged or cut short.")
