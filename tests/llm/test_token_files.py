"""Test token file layout and lossless round trips."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from stormsieve.errors import MissingInputError
from stormsieve.llm import varbyte
from stormsieve.llm.token_files import range_partition_documents, read_token_files
from stormsieve.session import setting


def file_sort_key(row):
    doc_id, text = row
    return (
        doc_id is not None,
        doc_id,
        int.from_bytes(xxh64_digest(text.encode(), 42), signed=True),
    )


@given(
    st.lists(
        st.integers(0, 3).flatmap(lambda n: st.integers(256**n - 1, 256 ** (n + 1) - 1))
    )
)
@settings(deadline=None, database=None)
def test_varbyte_round_trip(numbers):
    assert (
        varbyte.decode(*varbyte.encode(np.array(numbers, "<u4")), len(numbers)).tolist()
        == numbers
    )


def test_control_bytes_are_separate_from_data():
    control, data = varbyte.encode(np.array([7, 0x0102, 0x030405, 0x06070809, 255]))
    assert control == bytes([0b11100100, 0])
    assert data == bytes([7, 2, 1, 5, 4, 3, 9, 8, 7, 6, 255, 0, 0, 0])


@pytest.mark.parametrize("doc_id, text", [("7", "'same'"), ("7", "id"), ("null", "id")])
def test_skewed_ids_and_duplicate_rows_are_spread_across_partitions(
    spark, doc_id, text
):
    docs_df = spark.range(4000, numPartitions=20).selectExpr(
        f"if(id % 10 = 0, id, {doc_id}) as doc_id", f"string({text}) as text"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        partition_sizes = dict(
            range_partition_documents(docs_df)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert (
        sum(partition_sizes.values()) == 4000 and max(partition_sizes.values()) < 1500
    )


def test_missing_token_files_raise(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_token_files(spark, str(tmp_path))
