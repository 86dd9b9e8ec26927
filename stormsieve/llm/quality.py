"""Quality filtering: label lines as content or boilerplate and keep mostly-content documents.

A conditional random field labels a document's lines jointly, so a short line is content between two
paragraphs but not when surrounded by boilerplate. It uses only structural features (length,
symbols, capitalisation, repetition, position), which transfer across languages. Two fixed rules
apply first: a document needs at least 20 words, and at most 30% of them may be in repeated 8-grams.

Words are split on ASCII whitespace and lines on line feeds. Blank lines are not labelled.
"""

import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormsieve.llm.arrays import interval_mask, owners, concat_ranges, segment_sums
from stormsieve.llm.columns import (
    ColumnValues,
    select_id_and_text,
    sanitize_text,
    with_computed_columns,
)
from stormsieve.llm.crf import ChainModel
from stormsieve.llm.lexicon import Lexicon, key_hashes, span_keys
from stormsieve.llm.texts import Texts, Words

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WORDS = 8
SYMBOLS = b"#*$%&|<>"
SENTENCE_ENDS = b".!?\"')"
BYTE_CLASSES = (
    SYMBOLS,
    string.punctuation.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
)
N_FEATURES = len(BYTE_CLASSES) + 10
CHAIN_LINES = 64
# A line is template text if it occurs in this fraction of the sampled chains, and in at least five.
TEMPLATE_SHARE = 0.005
MIN_TEMPLATE_OCCURRENCES = 5
METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_lines long, content_share double, boilerplate array<struct<start: long, end: long>>"""


def fit_line_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 2_000
) -> ChainModel:
    """Fit the line classifier from document `labels` (`doc_id`, `quality`: 1 good, 0 bad).

    Lines in bad documents and lines that recur across many documents are boilerplate; the rest are
    content. Up to `sample_size` labelled documents are sampled by hash and split into chains of up
    to 64 lines, of which at most `sample_size` are used for training. Null and conflicting labels
    are ignored. Unless both classes are present, the model labels every line as content.
    """
    doc_labels = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.min("quality").alias("quality"), F.max("quality").alias("highest")
    )
    consistent_labels = doc_labels.filter(F.col("quality") == F.col("highest"))
    matched_labels = consistent_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        sample_size
    )
    sample = select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
    schema = "chains array<struct<features: binary, lines: binary>>"
    chains = with_computed_columns(
        sample, _build_line_chains, schema, F.col("text")
    ).select("doc_id", "quality", F.inline("chains"))
    rows = (
        chains.orderBy(F.xxhash64("doc_id", "lines"), "features")
        .limit(sample_size)
        .collect()
    )

    line_hashes = [np.frombuffer(row.lines, "<u8").tolist() for row in rows]
    line_counts = Counter(
        line for chain in set(map(tuple, line_hashes)) for line in set(chain)
    )
    template_threshold = max(MIN_TEMPLATE_OCCURRENCES, TEMPLATE_SHARE * len(rows))
    line_labels = [
        np.array(
            [
                row.quality > 0 and line_counts[line] < template_threshold
                for line in chain
            ]
        )
        for row, chain in zip(rows, line_hashes)
    ]
    if len({label for chain in line_labels for label in chain}) < 2:
        return ChainModel.neutral(N_FEATURES)
    features = [
        np.frombuffer(row.features, "<f8").reshape(-1, N_FEATURES) for row in rows
    ]
    return ChainModel.fit(list(zip(features, line_labels)))


def evaluate_quality(
    docs: DataFrame, model: ChainModel, min_content_share: float = 0.5
) -> DataFrame:
    """Add quality metrics, `boilerplate` line spans and a `kept` flag to each document.

    - `n_words`, `word_chars`: the number of words and of code points in them
    - `n_symbols`: the number of characters in `#*$%&|<>`
    - `n_lines`, `n_dup_lines`: non-blank lines, and those that duplicate an earlier line
    - `n_repeat_words`: words in repeated 8-grams, including the first occurrence
    - `boilerplate`: the `start` and `end` of each boilerplate line, in code points
    - `content_share`: the fraction of `word_chars` in content lines
    - `base_failed`: the document violates a fixed rule
    - `kept`: it passes the fixed rules and `content_share` is at least `min_content_share`

    Null or empty text gets all-zero metrics and fails. All input rows and columns are preserved.
    """

    def compute_metrics(column: pa.Array) -> ColumnValues:
        lines = _Lines(Texts.of(column))
        texts, offsets = lines.texts, lines.offsets
        is_content = model.decode(lines.features(), offsets)
        word_chars = segment_sums(lines.word_chars, offsets)
        text_starts = texts.code_points(texts.offsets)[lines.owners]
        bounds = [
            (texts.code_points(positions) - text_starts)[~is_content]
            for positions in lines.bounds
        ]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        return [
            lines.words.per_text,
            word_chars,
            texts.count(SYMBOLS, texts.offsets[:-1], texts.offsets[1:]),
            segment_sums(lines.duplicates, offsets),
            segment_sums(lines.repeated_words, lines.words.offsets),
            np.diff(offsets),
            segment_sums(lines.word_chars * is_content, offsets)
            / np.maximum(word_chars, 1),
            pa.ListArray.from_arrays(
                np.searchsorted(np.flatnonzero(~is_content), offsets), spans
            ),
        ]

    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    failed = (n_words < MIN_WORDS) | is_repetitive
    return with_computed_columns(
        docs, compute_metrics, METRICS_SCHEMA, sanitize_text()
    ).withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (F.col("content_share") >= min_content_share),
        }
    )


class _Lines:
    """The non-blank lines in a batch of texts. `offsets` indexes each text's first line."""

    def __init__(self, texts: Texts) -> None:
        self.texts, self.words = texts, texts.words()
        words = self.words
        newlines = np.flatnonzero(texts.data == ord("\n"))
        starts = np.sort(np.append(texts.offsets[:-1], newlines + 1))
        ends = np.sort(np.append(texts.offsets[1:], newlines))
        first_words = np.searchsorted(words.starts, starts)
        has_words = np.diff(first_words, append=len(words.starts)) > 0
        self.bounds = starts[has_words], ends[has_words]
        self.offsets = np.searchsorted(starts[has_words], texts.offsets)
        self.owners = owners(np.diff(self.offsets))
        self.keys = span_keys(texts.raw, *self.bounds)
        self._word_offsets = np.append(first_words[has_words], len(words.starts))
        self._codes = Lexicon().add(words.keys())[0]
        self._word_bytes = segment_sums(words.ends - words.starts, self._word_offsets)
        # Whitespace is ASCII, so all UTF-8 continuation bytes in a line belong to its words.
        extra_before, extra_after = (
            positions - texts.code_points(positions) for positions in self.bounds
        )
        self.word_chars = self._word_bytes - (extra_after - extra_before)
        self.repeated_words = _flag_repeated_words(self._codes, words)
        self.duplicates = np.ones(len(self.keys), bool)
        text_line_codes = _factorise_rows(Lexicon().add(self.keys)[0], self.owners)
        self.duplicates[np.unique(text_line_codes, return_index=True)[1]] = False

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row of `N_FEATURES` values per line."""
        n_words = np.diff(self._word_offsets)
        last_words = self._word_offsets[1:] - 1
        repeats_previous = np.diff(self._codes, prepend=-1) == 0
        repeats_previous[self._word_offsets[:-1]] = False
        byte_counts = [
            self.texts.count(byte_class, *self.bounds) for byte_class in BYTE_CLASSES
        ]
        is_first_or_last = np.isin(
            np.arange(len(n_words)), [self.offsets, self.offsets - 1]
        )
        return np.column_stack(
            [
                *(np.sqrt(count / (self._word_bytes + 10)) for count in byte_counts),
                segment_sums(self.repeated_words, self._word_offsets) / n_words,
                segment_sums(repeats_previous, self._word_offsets) / n_words,
                self.duplicates,
                np.isin(
                    self.texts.data[self.words.ends[last_words] - 1],
                    list(SENTENCE_ENDS),
                ),
                np.log(np.minimum(n_words, 200)),
                np.log(np.minimum(self.word_chars / n_words, 30)),
                n_words < MIN_WORDS,
                np.sqrt(n_words / self.words.per_text[self.owners]),
                is_first_or_last,
                is_first_or_last & (n_words < MIN_WORDS),
            ]
        )


def _build_line_chains(column: pa.Array) -> ColumnValues:
    """Split each text into chains of up to `CHAIN_LINES` lines, as serialised features and hashes.

    Texts with too few words yield no chains, since they fail regardless of their line features.
    """
    lines = _Lines(Texts.of(column))
    features = lines.features().astype("<f8")
    hashes = key_hashes(lines.keys).astype("<u8")
    chains = []
    for (first, stop), n_words in zip(pairwise(lines.offsets), lines.words.per_text):
        bounds = pairwise(
            [*range(first, stop, CHAIN_LINES), stop] if n_words >= MIN_WORDS else []
        )
        chains.append(
            [(features[a:b].tobytes(), hashes[a:b].tobytes()) for a, b in bounds]
        )
    return [chains]


def _flag_repeated_words(codes: np.ndarray, words: Words) -> np.ndarray:
    """Flag words in windows that repeat within a text. Each window is keyed by its two halves."""
    half_width = REPEAT_WORDS // 2
    half_codes = _factorise_rows(*(np.roll(codes, -step) for step in range(half_width)))
    n_windows = np.maximum(words.per_text - REPEAT_WORDS + 1, 0)
    starts = concat_ranges(words.offsets[:-1], n_windows)
    window_codes = _factorise_rows(
        half_codes[starts], half_codes[starts + half_width], owners(n_windows)
    )
    repeat_starts = starts[np.bincount(window_codes)[window_codes] > 1]
    return interval_mask(repeat_starts, repeat_starts + REPEAT_WORDS, len(codes))


def _factorise_rows(*columns: np.ndarray) -> np.ndarray:
    """Assign a collision-free id to each distinct row of up to four columns of 32-bit codes."""
    keys = np.zeros((len(columns[0]), 4), np.int32)
    keys[:, : len(columns)] = np.column_stack(columns)
    return Lexicon().add(keys.view(np.uint64))[0]
