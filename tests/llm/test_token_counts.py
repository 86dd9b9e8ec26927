"""Test per-section token counts against a reference loop over the tokenizer library's offsets."""

import random

import pytest
from pyspark.sql import functions as F
from stormsieve.llm.token_counts import consecutive_sections, count_section_tokens
from tests.llm.corpus import create_documents

OUTPUT_SCHEMA = """doc_id long, section string, start long, end long, n_tokens long, n_crossing long,
    doc_tokens long"""


def allocated(offsets, low, high, rule):
    overlaps = [
        max(min(end, high) - max(start, low), 0) / (end - start)
        for start, end in offsets
    ]
    weights_by_rule = {
        "first": [low <= start < high for start, _ in offsets],
        "last": [low < end <= high for _, end in offsets],
        "share": overlaps,
    }
    return sum(weights_by_rule[rule]), sum(0 < overlap < 1 for overlap in overlaps)


def test_unknown_allocation_rule_raises(spark):
    with pytest.raises(ValueError, match="rule"):
        count_section_tokens(
            create_documents(spark, []),
            "unused",
            consecutive_sections(a=F.lit(1)),
            "most",
        )
