"""Shared helpers for starting streaming queries and deduplicating streams."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stormsieve.session import is_local

# State is unbounded without a watermark, so keep it on disk and use changelog checkpointing.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` with each micro-batch and its ID.

    With a trigger `interval` such as "1 minute", the query runs until stopped. Without one, it
    processes the available data and stops, which suits scheduled jobs. State settings already
    configured on the session take precedence over the defaults.
    """
    spark = stream.sparkSession
    defaults = dict(STATE_DEFAULTS)
    if is_local(spark):
        # Each shuffle partition gets a state store, and the default 200 overload a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        return writer.option("checkpointLocation", f"{output_dir}/checkpoint").start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on `key_columns`, regardless of how late duplicates arrive.

    Streaming deduplication has no partial aggregation, so a hot key would overload one task. Each
    task therefore first deduplicates within each of its Arrow batches, which requires no state.
    """
    key_columns = list(key_columns)

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key_columns)).append_column(
                "place", pa.array(range(len(batch)))
            )
            first_indices = keys.group_by(key_columns, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_within_batches, stream.schema).dropDuplicates(
        key_columns
    )
