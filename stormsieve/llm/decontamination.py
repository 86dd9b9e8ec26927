"""Benchmark decontamination: find and remove benchmark passages in training documents.

Documents and benchmark items are normalised the same way: A-Z is lowercased, and text is tokenised
into runs of ASCII letters, digits and non-ASCII characters. Matching therefore ignores ASCII case,
punctuation and line breaks. A suffix automaton is built from the items, and documents are scanned
within their existing partitions, without a shuffle.

The benchmark's size is checked before it is broadcast. If it is too large for one task, it is
sharded and the executors build an automaton per shard. Documents are then prefiltered to candidate
excerpts that may contain a matching window, and each excerpt is matched only against shards that
share one of its windows. This keeps the number of corpus passes from growing with the benchmark.
"""

import math
from collections.abc import Iterable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from stormsieve.llm.arrays import batch_ranges, run_starts
from stormsieve.llm.columns import (
    ColumnValues,
    arrow_schema,
    restore_original_row,
    wrap_original_row,
    sanitize_text,
    with_computed_columns,
    replace_spans,
)
from stormsieve.llm.lexicon import ABSENT, Lexicon
from stormsieve.llm.screening import (
    hash_item_windows,
    normalised_words,
    find_candidate_excerpts,
)
from stormsieve.llm.suffix_automaton import SuffixAutomaton
from stormsieve.llm.texts import Texts, Words
from stormsieve.operators.joins import skew_join
from stormsieve.sources.scratch import stored, workspace

WINDOW = 10
# An automaton built from this much item text uses about 150 MB per task.
SHARD_BYTES = 2 * 2**20
# Target size of each bucket of a shard's excerpts, regardless of how often its items match.
LOT_BYTES = 32 * 2**20
EXCERPT_KEY = ["digest", "first_word"]
MATCHES_SCHEMA = "digest string, hits array<array<long>>, item_ids array<string>"
PASSAGES_TYPE = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)
LEAKS_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, passages {PASSAGES_TYPE}"
)

# Matched word ranges within one text, as (start, exclusive end) pairs.
Hits = Iterable[Sequence[int]]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark of `item_id` and `text` rows.

    A word is a hit if it is part of a match of `window` consecutive words of an item, or of an
    entire shorter item. Adds `n_words`, `n_hit`, `item_ids` (distinct, sorted strings) and
    `passages` (maximal runs of hit words, as word and code point offsets with exclusive ends).

    Null and empty texts have no words and match nothing, in either input. Items with a null id
    produce hits but are omitted from `item_ids`. Items are deduplicated. No documents are dropped.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    benchmark_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    if benchmark_bytes <= shard_bytes:
        return _scan(docs, _Matcher(items.toArrow(), window))

    def summarise_matches(column: pa.Array, *match_columns: pa.Array) -> ColumnValues:
        texts = Texts.of(column)
        hits, item_ids = (
            [value or () for value in values.to_pylist()] for values in match_columns
        )
        return _compute_leak_columns(texts, normalised_words(texts), hits, item_ids)

    # Use the text digest as the join key so the join does not depend on document ids.
    digest = F.sha2(sanitize_text(), 256).alias("digest")
    shard = F.pmod(
        F.xxhash64("item_id", "text"), F.lit(math.ceil(benchmark_bytes / shard_bytes))
    )
    texts = docs.select(digest, sanitize_text().alias("text"))
    matches = _find_matches_in_shards(texts, items.withColumn("shard", shard), window)
    joined = skew_join(
        wrap_original_row(docs).select("*", digest), matches, ["digest"], how="left"
    )
    annotated = with_computed_columns(
        joined,
        summarise_matches,
        LEAKS_SCHEMA,
        sanitize_text(),
        F.col("hits"),
        F.col("item_ids"),
    )
    leak_columns = arrow_schema(LEAKS_SCHEMA).names
    passthrough_columns = [
        name for name in docs.columns if name.lower() not in leak_columns
    ]
    return annotated.select(
        *(F.col("original")[name].alias(name) for name in passthrough_columns),
        *leak_columns,
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_coverage: float = 0.2,
    filler: str = "\N{HORIZONTAL ELLIPSIS}",
) -> DataFrame:
    """Drop documents whose fraction of hit words exceeds `max_coverage`; redact leaks in the rest.

    Each leaked passage is replaced with `filler`, and `n_chars` is updated. The default filler
    counts as a word, so the text on either side cannot join into a new match. Documents without
    hits, including null and empty ones, are returned with all columns unchanged.
    """
    annotated = find_leaks(wrap_original_row(docs), benchmark, window)
    within_threshold = annotated.filter(
        F.col("n_hit") <= max_coverage * F.col("n_words")
    )
    if max_coverage == 0:
        return restore_original_row(within_threshold)

    def redact_passages(texts: pa.Array, passages: pa.Array) -> ColumnValues:
        spans = (
            [(passage["start"], passage["end"]) for passage in text_passages]
            for text_passages in passages.to_pylist()
        )
        return [
            [
                replace_spans(text, text_spans, filler)
                for text, text_spans in zip(texts, spans)
            ]
        ]

    hit_text = F.when(F.col("n_hit") > 0, sanitize_text())
    return restore_original_row(
        with_computed_columns(
            within_threshold,
            redact_passages,
            "edited string",
            hit_text,
            F.col("passages"),
        )
    )


class _Matcher:
    """A suffix automaton over benchmark items, with the lexicon that encodes words as symbols."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = normalised_words(Texts.of(items["text"]))
        self._lexicon = Lexicon()
        encoded_items = np.split(
            self._lexicon.add(words.keys())[0], words.offsets[1:-1]
        )
        sequences = list(
            zip(
                items["item_id"].to_pylist(),
                (codes.tolist() for codes in encoded_items),
            )
        )
        self._automaton = SuffixAutomaton(sequences, window)
        self._shortest = words.per_text[words.per_text > 0].min(initial=window)

    def match(self, words: Words) -> tuple[list[Hits], list[set[str]]]:
        """Return the hits and matching item ids for each text."""
        hits = [[] for _ in words.per_text]
        item_ids = [set() for _ in words.per_text]
        codes = self._lexicon.find(words.keys())
        text_indices = np.repeat(np.arange(len(words.per_text)), words.per_text)
        # Out-of-vocabulary words reset the automaton, so scan only long enough runs of known words.
        run_keys = np.where(codes == ABSENT, ABSENT, text_indices)
        starts = run_starts(run_keys)
        run_lengths = np.diff(starts, append=len(codes))
        is_candidate = (run_keys[starts] != ABSENT) & (run_lengths >= self._shortest)
        for start, run_length in zip(
            starts[is_candidate].tolist(), run_lengths[is_candidate].tolist()
        ):
            if matches := list(
                self._automaton.windows_in(codes[start : start + run_length].tolist())
            ):
                text_index = text_indices[start]
                word_offset = int(start - words.offsets[text_index])
                hits[text_index] += [
                    (word_offset + end - length, word_offset + end)
                    for end, length, _ in matches
                ]
                for window_id in {window_id for *_, window_id in matches}:
                    item_ids[text_index] |= self._automaton.items_of[window_id] - {None}
        return hits, item_ids


def _scan(docs: DataFrame, matcher: _Matcher) -> DataFrame:
    """Broadcast the matcher for a small benchmark and scan the documents with it."""
    broadcast_matcher = docs.sparkSession.sparkContext.broadcast(matcher)

    def scan_batch(column: pa.Array) -> ColumnValues:
        texts = Texts.of(column)
        words = normalised_words(texts)
        return _compute_leak_columns(
            texts, words, *broadcast_matcher.value.match(words)
        )

    return with_computed_columns(docs, scan_batch, LEAKS_SCHEMA, sanitize_text())


def _find_matches_in_shards(
    texts: DataFrame, items: DataFrame, window: int
) -> DataFrame:
    """Return a `MATCHES_SCHEMA` row for each distinct text that matches an item in any `shard`."""
    with workspace(texts.sparkSession, "leaks") as materialise:
        items = materialise(items)
        windows = materialise(hash_item_windows(items, window))
        excerpts = materialise(
            find_candidate_excerpts(texts, windows).dropDuplicates(EXCERPT_KEY)
        )
        hashes = excerpts.select(*EXCERPT_KEY, F.explode("hashes").alias("hash"))
        shard_assignments = (
            skew_join(hashes, windows, ["hash"])
            .select(*EXCERPT_KEY, "shard")
            .distinct()
        )
        sharded_excerpts = materialise(
            shard_assignments.join(excerpts.drop("hashes"), EXCERPT_KEY)
        )

        excerpt_bytes = F.sum(F.octet_length("digest") + F.octet_length("text"))
        bucket_counts = materialise(
            sharded_excerpts.groupBy("shard").agg(
                F.ceil(excerpt_bytes / LOT_BYTES).alias("n_lots")
            )
        )
        grouped_excerpts = _group_by_shard_and_bucket(
            sharded_excerpts, bucket_counts, F.pmod(F.xxhash64(*EXCERPT_KEY), "n_lots")
        )
        replicated_items = _group_by_shard_and_bucket(
            items, bucket_counts, F.explode(F.sequence(F.lit(0), F.col("n_lots") - 1))
        )
        matches = grouped_excerpts.cogroup(replicated_items).applyInArrow(
            partial(_find_matches_in_bucket, window), MATCHES_SCHEMA
        )
        aggregations = (
            F.array_distinct(F.flatten(F.collect_set(name))).alias(name)
            for name in ("hits", "item_ids")
        )
        return stored(matches.groupBy("digest").agg(*aggregations))


def _group_by_shard_and_bucket(
    rows: DataFrame, bucket_counts: DataFrame, bucket: Column
) -> GroupedData:
    bucketed = skew_join(rows, bucket_counts, ["shard"]).select(
        *rows.columns, bucket.alias("lot")
    )
    return bucketed.groupBy("shard", "lot")


def _find_matches_in_bucket(
    window: int, excerpts: pa.Table, items: pa.Table
) -> pa.Table:
    """Match excerpts against one shard's items, with hit offsets relative to the full texts."""
    matcher = _Matcher(items, window)
    hits = []
    item_ids = []
    for batch in batch_ranges(excerpts["text"]):
        batch_hits, batch_item_ids = matcher.match(
            normalised_words(Texts.of(excerpts["text"][batch]))
        )
        for word_offset, excerpt_hits in zip(
            excerpts["first_word"][batch].to_pylist(), batch_hits
        ):
            hits.append(
                [
                    (word_offset + first_word, word_offset + end_word)
                    for first_word, end_word in _merge_hits(excerpt_hits)
                ]
            )
        item_ids += map(sorted, batch_item_ids)
    return pa.table(
        {
            "digest": excerpts["digest"],
            "hits": pa.array(hits, pa.list_(pa.list_(pa.int64()))),
            "item_ids": pa.array(item_ids, pa.list_(pa.string())),
        }
    )


def _compute_leak_columns(
    texts: Texts, words: Words, hits: Iterable[Hits], item_ids: Iterable[Iterable[str]]
) -> ColumnValues:
    """Compute the `LEAKS_SCHEMA` columns from each text's hits and matching item ids."""
    passages = [
        _locate_passages(texts, words, text_index, text_hits)
        for text_index, text_hits in enumerate(hits)
    ]
    n_hit = [
        sum(end_word - first_word for first_word, end_word, *_ in text_passages)
        for text_passages in passages
    ]
    return [words.per_text, n_hit, [sorted(ids) for ids in item_ids], passages]


def _merge_hits(hits: Hits) -> Hits:
    """Sort hits and merge overlapping or adjacent ranges."""
    merged: list[list[int]] = []
    for first_word, end_word in sorted(hits):
        if merged and first_word <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end_word)
        else:
            merged.append([first_word, end_word])
    return merged


def _locate_passages(texts: Texts, words: Words, text: int, hits: Hits) -> list[tuple]:
    """Return merged hits for the text at index `text`, with word and code point offsets."""
    passages = []
    for first_word, end_word in _merge_hits(hits):
        word_offset = words.offsets[text]
        byte_offsets = (
            texts.offsets[text],
            words.starts[word_offset + first_word],
            words.ends[word_offset + end_word - 1],
        )
        text_start, start, stop = texts.code_points(np.array(byte_offsets)).tolist()
        passages.append((first_word, end_word, start - text_start, stop - text_start))
    return passages
