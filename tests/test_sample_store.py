"""Test that merging log files produces the same store regardless of batching or interruptions."""

from collections import Counter

import pytest

from stormsieve.plans.telemetry.store import (
    FILES,
    merge_new_logs,
    build_merge_report,
    read_stored_samples,
)
from stormsieve.sources.batches import AppendTable
from tests.brute_force import distinct_samples, parse_line
from tests.odd_tables import generate_telemetry_rows
from tests.support import assert_rows, write_logs

LOG_LINES = generate_telemetry_rows()["log_lines"]
FILE_NAMES = sorted({name for _, name, _ in LOG_LINES})


def write_selected_logs(log_dir, file_names) -> str:
    return write_logs(log_dir, [line for line in LOG_LINES if line[1] in file_names])


def assert_store_matches_logs(spark, store_path: str, file_names: list[str]) -> None:
    seen, expected = set(), []
    for name in file_names:
        lines = [line for _, file_name, line in LOG_LINES if file_name == name]
        samples = distinct_samples(lines)
        n_parsed = sum(parse_line(line) is not None for line in lines)
        expected.append(
            (
                name,
                n_parsed,
                len(samples - seen),
                len(samples & seen),
                len(samples | seen),
            )
        )
        seen |= samples
    assert_rows(build_merge_report(spark, store_path), expected)
    stored_rows = read_stored_samples(spark, store_path).collect()
    assert Counter(
        (r.label, frozenset(zip(r.apis, r.counts))) for r in stored_rows
    ) == Counter(seen)


@pytest.mark.parametrize(
    "deliveries", [[FILE_NAMES], [FILE_NAMES[:1], [], FILE_NAMES[1:3], FILE_NAMES[3:]]]
)
def test_merge_is_independent_of_file_batching(spark, tmp_path, deliveries):
    store_path = str(tmp_path / "store")
    for batch_id, file_names in enumerate(deliveries):
        assert merge_new_logs(
            spark, write_selected_logs(tmp_path / str(batch_id), file_names), store_path
        ) == len(file_names)
    assert merge_new_logs(spark, str(tmp_path / "0"), store_path) == 0
    assert_store_matches_logs(spark, store_path, FILE_NAMES)


def test_interrupted_merge_recovers_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    store_path = str(tmp_path / "store")
    input_dir = tmp_path / "inbox"
    original_write = AppendTable.write

    def fail_on_files_table_write(table, *args):
        if table is FILES:
            raise InterruptedError
        return original_write(table, *args)

    merge_new_logs(spark, write_selected_logs(input_dir, FILE_NAMES[:1]), store_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendTable, "write", fail_on_files_table_write)
        merge_new_logs(
            spark, write_selected_logs(input_dir, FILE_NAMES[1:2]), store_path
        )
    assert_store_matches_logs(spark, store_path, FILE_NAMES[:1])
    merge_new_logs(spark, write_selected_logs(input_dir, FILE_NAMES[2:]), store_path)
    assert_store_matches_logs(spark, store_path, FILE_NAMES)
