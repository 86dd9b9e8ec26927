"""Corpus-wide counts of high-cardinality keys, joined back to the documents that contain them.

An explode, group and join would shuffle one row per occurrence and send all occurrences of a hot
key to one task. Instead, the documents are hash-partitioned into blocks of bounded size, and the
keys into the same number of shards:

1. Each block sends each shard its *partial counts*: its distinct keys for that shard with their
   counts, compressed into the `tally` column of one row.
2. Each shard sums its partial counts and sends each block a *lookup response* with the values of
   that block's keys.
3. Each block is read again and cogrouped with its responses.

A key therefore reaches its shard at most once per block, however frequent it is. No counts are
broadcast. A heavily duplicated row would skew its block, so it is collapsed into one row with a
`copies` count.

The number of block-to-shard rows grows quadratically with the corpus, and the rows shrink until
each holds one key. So above `MAX_DIRECT_SHARDS`, the n blocks form a square grid and send only to
the sqrt(n) *relays* (intermediate aggregators) in their grid row. A relay sums its input, forwards
it to the sqrt(n) shards in its grid column, and routes their responses back. At 100 TB a task then
emits about 3,000 partial count rows instead of millions.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from stormsieve.llm.arrays import batch_ranges, from_binary, iter_runs
from stormsieve.llm.columns import ColumnValues, arrow_schema
from stormsieve.llm.workers import clear_worker_cache, ship_package
from stormsieve.operators.joins import skew_join
from stormsieve.operators.sizing import get_rows_per_task
from stormsieve.sources.scratch import stored

BLOCK_BYTES = 12 * 2**20
MIN_BLOCK_BYTES = 2**18
ROW_BYTES = 64
# A row's duplicates are collapsed if their total size exceeds this.
MOST_REPEAT_BYTES = 2**20
MAX_DIRECT_SHARDS = 4096
KEY_COUNTS_SCHEMA = "sender int, receiver int, tally binary"
LOOKUP_RESPONSE_SCHEMA = "target int, keys binary, values binary"

# Signed 64-bit keys, which may repeat, and the count for each entry.
KeyCounts = tuple[np.ndarray, np.ndarray]
# Maps keys to their values, returning 0 for missing keys.
Lookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Blocks:
    """Rows with a `doc_id`, a non-null `text`, a `block` id below `count`, and a `copies` count.

    Each block sends partial counts to `fan_out` receivers: the shards if `fan_out` equals `count`,
    and relays otherwise.
    """

    rows: DataFrame
    count: int
    fan_out: int
    n_tasks: int
    has_copies: bool

    @classmethod
    def of(cls, texts: DataFrame) -> "Blocks":
        """Measure the texts and hash-partition them into blocks of up to about `BLOCK_BYTES`."""
        ship_package(texts.sparkSession)
        hashed = texts.withColumn("row_hash", F.xxhash64("doc_id", "text"))
        row_bytes = F.octet_length("text") + ROW_BYTES
        max_bytes = F.max(row_bytes)
        group_bytes = F.sum(row_bytes)
        is_hot = group_bytes - max_bytes > MOST_REPEAT_BYTES
        hash_stats = hashed.groupBy("row_hash").agg(
            is_hot.alias("heavy"),
            F.when(is_hot, max_bytes).otherwise(group_bytes).alias("size"),
        )
        total_bytes, has_copies = hash_stats.agg(
            F.coalesce(F.sum("size"), F.lit(1)), F.max("heavy")
        ).first()
        rows = hashed.withColumn("copies", F.lit(1).cast("long"))
        if has_copies:
            rows = _collapse_hot_duplicates(
                rows, stored(hash_stats.where("heavy").select("row_hash"))
            )

        shuffle_partitions = int(
            texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_tasks = min(shuffle_partitions, math.ceil(total_bytes / MIN_BLOCK_BYTES))
        n_blocks = fan_out = n_tasks * math.ceil(total_bytes / n_tasks / BLOCK_BYTES)
        if n_blocks > MAX_DIRECT_SHARDS:
            # An odd grid width also spreads keys that share their low-order bits.
            fan_out = math.ceil(math.sqrt(n_blocks)) | 1
            n_blocks = fan_out**2
        rows = rows.withColumn("block", F.pmod("row_hash", F.lit(n_blocks)).cast("int"))
        return cls(rows.drop("row_hash"), n_blocks, fan_out, n_tasks, bool(has_copies))

    def tallies(self, extract_keys: Callable[[pa.Table], KeyCounts]) -> DataFrame:
        """Compute each block's partial counts. `extract_keys` is called on batches of rows."""
        fan_out = self.fan_out
        schema = arrow_schema(KEY_COUNTS_SCHEMA)

        def count_block_keys(rows: pa.Table) -> pa.Table:
            key_counts = merge_key_counts(
                merge_key_counts([extract_keys(batch)]) for batch in _iter_batches(rows)
            )
            return _partition_key_counts(
                key_counts, rows["block"][0].as_py(), fan_out, schema
            )

        return self._by(self.rows, "block").applyInArrow(
            count_block_keys, KEY_COUNTS_SCHEMA
        )

    def totals(self, partial_counts: DataFrame) -> DataFrame:
        """Return each distinct `key` in the corpus with its total `count`."""
        n_shards = self.count

        def sum_counts(shard: pa.Table) -> pa.Table:
            return pa.table(
                list(merge_key_counts(_decompress_key_counts(shard, n_shards))),
                ["key", "count"],
            )

        return self._at_shards(partial_counts).applyInArrow(
            sum_counts, "key long, count long"
        )

    def answers(self, partial_counts: DataFrame, values: DataFrame) -> DataFrame:
        """Build lookup responses for each block's keys from a table with one `value` per `key`."""
        n_shards = self.count
        schema = arrow_schema(LOOKUP_RESPONSE_SCHEMA)

        def build_responses(shard: pa.Table, shard_values: pa.Table) -> pa.Table:
            lookup = _build_lookup(
                shard_values["key"].to_numpy(), shard_values["value"].to_numpy()
            )
            return _build_lookup_responses(shard, n_shards, lookup, schema)

        sharded = values.withColumn("shard", F.pmod("key", F.lit(n_shards)).cast("int"))
        cogrouped = self._at_shards(partial_counts).cogroup(self._by(sharded, "shard"))
        return self._passed_back(
            partial_counts,
            cogrouped.applyInArrow(build_responses, LOOKUP_RESPONSE_SCHEMA),
        )

    def repeat_counts(self, partial_counts: DataFrame) -> DataFrame:
        """Build lookup responses with the total count of each key that occurs more than once."""
        n_shards = self.count
        schema = arrow_schema(LOOKUP_RESPONSE_SCHEMA)

        def build_responses(shard: pa.Table) -> pa.Table:
            keys, counts = merge_key_counts(_decompress_key_counts(shard, n_shards))
            return _build_lookup_responses(
                shard,
                n_shards,
                _build_lookup(keys[counts > 1], counts[counts > 1]),
                schema,
            )

        return self._passed_back(
            partial_counts,
            self._at_shards(partial_counts).applyInArrow(
                build_responses, LOOKUP_RESPONSE_SCHEMA
            ),
        )

    def map_with(
        self,
        responses: DataFrame,
        compute: Callable[[pa.Table, Lookup], ColumnValues],
        schema: str,
    ) -> DataFrame:
        """Apply `compute` to each batch and its block's lookup to produce the columns of `schema`.

        `compute` returns one result per row, which is then repeated `copies` times.
        """
        schema = f"{schema}, copies long"
        output_schema = arrow_schema(schema)

        def process_block(rows: pa.Table, block_responses: pa.Table) -> pa.Table:
            lookup = _build_lookup_from_responses(block_responses)
            results = (
                pa.table(
                    [*compute(batch, lookup), batch["copies"]], schema=output_schema
                )
                for batch in _iter_batches(rows)
            )
            return pa.concat_tables([output_schema.empty_table(), *results])

        cogrouped = self._by(self.rows, "block").cogroup(self._by(responses, "target"))
        results = cogrouped.applyInArrow(process_block, schema)
        return (
            _expand_duplicates(results) if self.has_copies else results.drop("copies")
        )

    def _at_shards(self, partial_counts: DataFrame) -> GroupedData:
        """Group partial counts by shard, pre-aggregating them at the relays if there are any."""
        n_shards = self.count
        fan_out = self.fan_out
        schema = arrow_schema(KEY_COUNTS_SCHEMA)

        def merge_and_forward(relay_counts: pa.Table) -> pa.Table:
            key_counts = merge_key_counts(_decompress_key_counts(relay_counts, fan_out))
            return _partition_key_counts(
                key_counts, relay_counts["receiver"][0].as_py(), n_shards, schema
            )

        if fan_out < n_shards:
            partial_counts = self._by(partial_counts, "receiver").applyInArrow(
                merge_and_forward, KEY_COUNTS_SCHEMA
            )
        return self._by(partial_counts, "receiver")

    def _passed_back(
        self, partial_counts: DataFrame, responses: DataFrame
    ) -> DataFrame:
        """Route the shards' responses back to the blocks, through the relays if there are any."""
        if self.fan_out == self.count:
            return responses
        fan_out = self.fan_out
        schema = arrow_schema(LOOKUP_RESPONSE_SCHEMA)

        def forward_responses(
            relay_counts: pa.Table, relay_responses: pa.Table
        ) -> pa.Table:
            return _build_lookup_responses(
                relay_counts,
                fan_out,
                _build_lookup_from_responses(relay_responses),
                schema,
            )

        cogrouped = self._by(partial_counts, "receiver").cogroup(
            self._by(responses, "target")
        )
        return cogrouped.applyInArrow(forward_responses, LOOKUP_RESPONSE_SCHEMA)

    def _by(self, rows: DataFrame, id_col: str) -> GroupedData:
        """Group by block or shard id, partitioned round-robin as so few ids would hash unevenly."""
        return rows.repartitionById(self.n_tasks, id_col).groupBy(id_col)


def merge_key_counts(partial_counts: Iterable[KeyCounts]) -> KeyCounts:
    """Merge one or more partial counts into sorted distinct keys and their total counts.

    Most counts are 1, so only the keys are sorted and the other counts are applied afterwards.
    """
    all_keys, adjustments = [], []
    for keys, counts in partial_counts:
        all_keys.append(keys)
        adjustments.append((keys[counts != 1], counts[counts != 1] - np.int64(1)))
    distinct_keys, totals = np.unique(np.concatenate(all_keys), return_counts=True)
    for keys, deltas in adjustments:
        np.add.at(totals, np.searchsorted(distinct_keys, keys), deltas)
    return distinct_keys, totals


def _collapse_hot_duplicates(rows: DataFrame, hot_hashes: DataFrame) -> DataFrame:
    """Deduplicate rows with a hot hash, summing `copies`. Tasks pre-aggregate before shuffling."""
    other_rows, hot_rows = (
        skew_join(rows, hot_hashes, ["row_hash"], how=how)
        for how in ("left_anti", "left_semi")
    )
    collapsed = hot_rows.groupBy(rows.drop("copies").columns).agg(
        F.sum("copies").alias("copies")
    )
    return other_rows.unionByName(stored(collapsed))


def _expand_duplicates(rows: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, splitting large counts into chunks across tasks."""
    spark = rows.sparkSession
    one = F.lit(1)
    chunk_size = F.lit(get_rows_per_task(spark)).cast("long")
    chunks = rows.withColumn(
        "copies", F.explode(F.sequence("copies", one, -chunk_size))
    )
    chunks = chunks.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    copy_index = F.explode(F.sequence(one, F.least("copies", chunk_size)))
    return chunks.withColumn("copies", copy_index).drop("copies")


def _iter_batches(rows: pa.Table) -> Iterator[pa.Table]:
    """Iterate over a block in batches, first clearing the word cache to free memory for it."""
    clear_worker_cache()
    return (rows[batch] for batch in batch_ranges(rows["text"]))


def _partition_key_counts(
    whole: KeyCounts, sender: int, n_receivers: int, schema: pa.Schema
) -> pa.Table:
    """Partition sorted keys modulo `n_receivers` across the receivers in the sender's grid row."""
    keys, counts = whole
    partition_ids = (keys % n_receivers).astype(np.min_scalar_type(n_receivers))
    order = np.argsort(partition_ids, kind="stable")
    groups = [order[run] for run in iter_runs(partition_ids[order])]
    payloads = [
        _compress_key_counts(keys[group] // n_receivers, counts[group])
        for group in groups
    ]
    receivers = [
        sender - sender % n_receivers + int(partition_ids[group[0]]) for group in groups
    ]
    return pa.table([[sender] * len(groups), receivers, payloads], schema=schema)


def _compress_key_counts(sorted_keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Compress delta-encoded keys and counts. Both are small, so byte shuffling compresses well."""
    pairs = np.column_stack([np.diff(sorted_keys, prepend=0), counts]).astype(
        "<i8", copy=False
    )
    return zstandard.compress(pairs.view(np.uint8).T.tobytes(), 1)


def _decompress_key_counts(
    partial_counts: pa.Table, n_receivers: int
) -> Iterator[KeyCounts]:
    for receiver, payload in zip(
        partial_counts["receiver"].to_pylist(), partial_counts["tally"]
    ):
        byte_planes = np.frombuffer(
            zstandard.decompress(payload.as_py()), np.uint8
        ).reshape(16, -1)
        deltas, counts = np.ascontiguousarray(byte_planes.T).view("<i8").T
        yield np.cumsum(deltas) * n_receivers + receiver % n_receivers, counts


def _build_lookup(keys: np.ndarray, values: np.ndarray) -> Lookup:
    index = pd.Index(keys)
    values_with_default = np.append(values, 0).astype("<f8")
    return lambda query_keys: values_with_default[index.get_indexer(query_keys)]


def _build_lookup_from_responses(responses: pa.Table) -> Lookup:
    return _build_lookup(
        from_binary(responses["keys"], "<i8")[0],
        from_binary(responses["values"], "<f8")[0],
    )


def _build_lookup_responses(
    partial_counts: pa.Table, n_receivers: int, lookup: Lookup, schema: pa.Schema
) -> pa.Table:
    response_keys, response_values = [], []
    for keys, _ in _decompress_key_counts(partial_counts, n_receivers):
        values = lookup(keys)
        response_keys.append(keys[values != 0].astype("<i8").tobytes())
        response_values.append(values[values != 0].tobytes())
    return pa.table(
        [partial_counts["sender"], response_keys, response_values], schema=schema
    )
