"""Test that the physical plans for building samples and their vocabulary avoid unnecessary work."""

import re

from stormsieve.plans.telemetry.samples import read_samples
from stormsieve.plans.telemetry.vocabulary import find_used_features
from stormsieve.sources.scratch import stored
from tests.support import get_physical_plan


def test_deduplication_uses_fingerprint_as_leading_sort_key(spark, odd_source):
    samples_df = read_samples(spark, odd_source, batched=True)
    assert set(re.findall(r"Keys \[2\]: \[(\w+)#", get_physical_plan(samples_df))) == {
        "fingerprint"
    }
    assert samples_df.columns == ["label", "fingerprint", "apis", "counts", "sample_id"]


def test_vocabulary_scan_prunes_counts_column(spark, odd_source):
    samples_df = stored(read_samples(spark, odd_source, batched=True))
    assert "ReadSchema: struct<apis:array<string>>" in get_physical_plan(
        find_used_features(samples_df)
    )
