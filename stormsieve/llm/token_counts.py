"""Token counts per document section, computed from a single encoding of the full text.

Encoding each section separately would count tokens that a model never sees, because a tokenizer
merges characters across section boundaries. Instead, the text is encoded once and the tokens'
character spans are matched to sections with an interval join. Both are in text order, so the join
is a binary search.

A token that crosses a section boundary is allocated by one of these rules:

- `first`: entirely to the section containing its first character
- `last`: entirely to the section containing its last character, so a leading space follows its word
- `share`: to each section in proportion to the number of overlapping characters

Under every rule, the counts of sections that cover a text without gaps or overlaps sum to its
total token count.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormsieve.llm.arrays import sizes_to_offsets, owners, concat_ranges, segment_sums
from stormsieve.llm.columns import ColumnValues, sanitize_text, with_computed_columns
from stormsieve.llm.texts import Texts
from stormsieve.llm.tokenizer import broadcast_tokenizer, token_spans

ALLOCATION_RULES = ("first", "last", "share")
SECTIONS_TYPE = "array<struct<section: string, start: long, end: long>>"
COUNTS_SCHEMA = """doc_tokens long, sections array<struct<
    section: string, start: long, end: long, n_tokens: double, n_crossing: long>>"""


def count_section_tokens(
    docs: DataFrame, tokenizer_path: Path | str, sections: Column, rule: str = "last"
) -> DataFrame:
    """Add `doc_tokens` and a `sections` array with `n_tokens` and `n_crossing` for each section.

    `sections` is an array of (name, start, exclusive end) structs, with offsets in code points.
    Sections may overlap or leave gaps. Bounds are clipped to the text, a null bound defaults to the
    text's start or end, and a section that ends before it starts is empty. A null array has no
    sections, and a null text has no tokens. All rows and other columns are preserved.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"The rule must be one of {', '.join(ALLOCATION_RULES)}.")
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_tokens(column: pa.Array, section_lists: pa.Array) -> ColumnValues:
        texts = Texts.of(column)
        starts, ends, offsets = token_spans(tokenizer_bc.value, texts)
        n_sections = pc.list_value_length(section_lists).fill_null(0).to_numpy()
        names, section_starts, section_ends = section_lists.flatten().flatten()
        bounds = texts.code_points(texts.offsets)
        text_starts = np.repeat(bounds[:-1], n_sections)
        text_lengths = np.repeat(np.diff(bounds), n_sections)
        section_starts = np.clip(
            section_starts.fill_null(0).to_numpy(), 0, text_lengths
        )
        section_ends = np.clip(
            pc.coalesce(section_ends, text_lengths).to_numpy(),
            section_starts,
            text_lengths,
        )
        counts = _allocate_tokens(
            starts, ends, text_starts + section_starts, text_starts + section_ends, rule
        )
        fields = ["section", "start", "end", "n_tokens", "n_crossing"]
        structs = pa.StructArray.from_arrays(
            [names, section_starts, section_ends, *counts], fields
        )
        return [
            np.diff(offsets),
            pa.ListArray.from_arrays(sizes_to_offsets(n_sections), structs),
        ]

    return with_computed_columns(
        docs, count_tokens, COUNTS_SCHEMA, sanitize_text(), sections.cast(SECTIONS_TYPE)
    )


def consecutive_sections(**lengths: Column) -> Column:
    """Build adjacent named sections of the given lengths from offset 0, e.g. for joined fields."""
    sections, start = [], F.lit(0)
    for name, length in lengths.items():
        end = start + F.coalesce(length, F.lit(0))
        sections.append(
            F.struct(
                F.lit(name).alias("section"), start.alias("start"), end.alias("end")
            )
        )
        start = end
    return F.array(*sections)


def _allocate_tokens(
    starts: np.ndarray,
    ends: np.ndarray,
    section_starts: np.ndarray,
    section_ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Join tokens to overlapping sections. Return each section's token and crossing counts."""
    # Tokenizers that trim offsets give a whitespace token a zero-width span at its end position.
    starts = np.minimum(starts, ends - 1)
    first_tokens = np.searchsorted(ends, section_starts, side="right")
    n_overlapping = np.where(
        section_starts < section_ends,
        np.searchsorted(starts, section_ends) - first_tokens,
        0,
    )
    tokens = concat_ranges(first_tokens, n_overlapping)
    sections = owners(n_overlapping)
    starts = starts[tokens]
    ends = ends[tokens]
    section_starts = section_starts[sections]
    section_ends = section_ends[sections]
    overlap_ratio = (
        np.minimum(ends, section_ends) - np.maximum(starts, section_starts)
    ) / (ends - starts)
    weights = {
        "first": starts >= section_starts,
        "last": ends <= section_ends,
        "share": overlap_ratio,
    }[rule]
    offsets = sizes_to_offsets(n_overlapping)
    return segment_sums(weights, offsets).astype(float), segment_sums(
        overlap_ratio < 1, offsets
    )
