"""Test that batched parsing and vectorization match the column expression implementations."""

import pytest
from stormsieve.plans.telemetry.lines import parse_lines
from stormsieve.plans.telemetry.samples import with_fingerprint
from stormsieve.plans.telemetry.vocabulary import Vocabulary
from stormsieve.session import setting
from stormsieve.sources.tables import create_literal_table
from tests.odd_tables import EDGE_CASE_LINES, generate_fuzzed_lines

# Synthetic edge cases: extreme numbers, unusual whitespace and invalid UTF-8.
EDGE_LINES = [
    None,
    b"+.3 1:+5. 2:-0 3:1e-999 4:\tNaN\r 5:1E+2\n 6:0.1234567890123456789",
    b"0.9 1:1e999 1:2",
    b"-1e999 1:2",
    b"0.9 1:-nan",
    b"0.9 1:inf",
    b"nAn\t :1 b:2:x a:3 b:nan",
    b"0.9 \xff:1 \xc3:2 \xf0\x9f\x98\x80:3 \xef\xbc\xa1:4",
]


@pytest.mark.parametrize("batch_rows", [1, 10_000])
def test_batched_parsing_matches_column_expressions(spark, batch_rows):
    texts = EDGE_LINES + [
        line.encode() for line in EDGE_CASE_LINES + generate_fuzzed_lines(3000)
    ]
    raw_df = create_literal_table(spark, enumerate(texts), "line_id long, raw binary")
    lines_df = raw_df.selectExpr("line_id", "string(raw) AS raw_line")
    with setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows)
    ):
        native_df, batched_df = (
            with_fingerprint(parse_lines(lines_df, batched=b)) for b in (False, True)
        )
        assert batched_df.dtypes == native_df.dtypes
        assert sorted(batched_df.collect()) == sorted(native_df.collect())


@pytest.mark.parametrize("by_name", [False, True])
@pytest.mark.parametrize("names", ["", "cbac"])
def test_batched_vectorization_matches_column_expressions(spark, names, by_name):
    vocabulary = Vocabulary(tuple("abcd"[: len(names)]), tuple(names))
    rows = [
        (1, ["a", "b", "c"], [0.1, 0.2, 0.3]),
        (2, [], []),
        (3, ["unknown"], [4.0]),
        (4, ["a", "b", "c", "x"], [1e16, 1.0, -1e16, 2.0]),
        (5, ["b", "d"], [0.0, -2.5]),
    ]
    records_df = create_literal_table(
        spark, rows, "id int, apis array<string>, counts array<double>"
    )
    native_df, batched_df = (
        vocabulary.with_vectors(records_df, by_name, b) for b in (False, True)
    )
    assert batched_df.dtypes == native_df.dtypes
    assert repr(sorted(batched_df.collect())) == repr(sorted(native_df.collect()))
