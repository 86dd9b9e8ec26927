"""Secret detection using fixed patterns and credential formats learned from labelled examples.

Three patterns detect easily recognisable secrets:

- `assign`: 12 or more characters assigned to a password, secret, token or API key
- `access`: an access key id of 18 or more characters that starts with `AKIA`
- `hex`: 16 or more lowercase hexadecimal digits

Their matches, or any other labelled credentials, train one probabilistic automaton per kind. Every
run of 12 or more key characters is then a candidate, and is reported as `learned` if it is far more
likely under a credential model than under the models of the corpus's ordinary long words. This
detects keys even without context such as `token =`.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormsieve.llm.automata import ALPHABET, Automaton
from stormsieve.llm.columns import (
    ColumnValues,
    select_id_and_text,
    restore_original_row,
    wrap_original_row,
    sanitize_text,
    with_computed_columns,
    replace_spans,
)
from stormsieve.llm.tables import drawn
from stormsieve.llm.texts import Texts, byte_complement
from stormsieve.operators.ordered import top_k_per_group
from stormsieve.operators.sizing import collect_at_most

PATTERN_KINDS = ("assign", "access", "hex")
LEARNED, ORDINARY = "learned", "ordinary"
KINDS = (*PATTERN_KINDS, LEARNED)

# Applied to lowercased text. Values below the minimum length also match, consuming their text.
ASSIGNMENT_PATTERN = re.compile(
    rb"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
)
ACCESS_KEY_PATTERN = re.compile(rb"AKIA[A-Z0-9]{14,}")
HEX_DIGITS = b"0123456789abcdef"
MIN_VALUE_LENGTH = 12
MIN_HEX_LENGTH = 16
# Within a run of key characters: no leading or trailing dots, and equals signs only as padding.
CANDIDATE_PATTERN = re.compile(rb"[^.=](?:[^=]*[^.=])?=*")

# A candidate must be about a million times more likely as a credential than as ordinary text.
MIN_BITS = 20.0
# Tokens are sent in HTTP header fields, which servers commonly limit to this size.
MAX_EXAMPLE_LENGTH = 8_192
# Longer runs are not words, and a few of them would dominate the ordinary-text model.
MAX_WORD_LENGTH = 128
MIN_EXAMPLES = 10
MAX_KINDS = 200
# Sample each kind from this many hash buckets so that no single task processes all its examples.
N_BUCKETS = 50
SECRETS_SCHEMA = (
    "secrets array<struct<kind: string, start: long, end: long, bits: double>>"
)

# (start, index into `KINDS`, end, log-likelihood ratio for a learned span)
Span = tuple[int, int, int, float | None]


@dataclass(frozen=True)
class Formats:
    """One automaton per credential kind, plus background models for non-secret strings."""

    credentials: Mapping[str, Automaton]
    ordinary: tuple[Automaton, ...]

    @classmethod
    def learn(
        cls,
        examples: DataFrame,
        max_per_kind: int = 1_000,
        max_length: int = MAX_EXAMPLE_LENGTH,
    ) -> "Formats":
        """Train on rows of `kind` and `value`, where the kind `ordinary` marks non-secrets.

        Each kind is trained on at most `max_per_kind` distinct values, sampled by hash, and needs
        at least ten. Nulls and values with characters outside the key alphabet are ignored. Values
        longer than `max_length` are also ignored so that encoded files cannot exhaust memory;
        scans still score any length. Without examples, scans return only pattern matches.

        Ordinary examples are limited to 128 characters, and unlabelled keys are filtered out.
        """
        value_pattern = rf"\A[{re.escape(ALPHABET.decode())}]{{1,{max_length}}}\z"
        valid = (
            examples.select("kind", "value")
            .dropna()
            .filter(F.col("value").rlike(value_pattern))
        )
        valid = valid.filter(
            (F.col("kind") != ORDINARY) | (F.length("value") <= MAX_WORD_LENGTH)
        )
        n_buckets = min(N_BUCKETS, max_per_kind)
        value_hash = F.xxhash64("value")
        bucketed = valid.distinct().withColumn(
            "lot", F.pmod(value_hash, F.lit(n_buckets))
        )
        sample = top_k_per_group(
            bucketed,
            ["kind", "lot"],
            [value_hash, "value"],
            max_per_kind // n_buckets,
            "place",
        )
        values = defaultdict(list)
        for kind, value, *_ in sorted(
            collect_at_most(sample, MAX_KINDS * max_per_kind, "examples")
        ):
            values[kind].append(value.encode())
        words = values.pop(ORDINARY, [])
        automata = {
            k: Automaton.infer(v) for k, v in values.items() if len(v) >= MIN_EXAMPLES
        }
        # Unlabelled keys would contaminate the background model. Filter them out with a model of
        # the words that match no format, provided those are the majority and so representative.
        initial_model = cls(automata, (Automaton.memoryless(words),))
        unmatched_words = [
            word for word in words if initial_model.evidence(word) == -np.inf
        ]
        if len(words) / 2 < len(unmatched_words) < len(words):
            filter_model = cls(automata, _fit_word_models(unmatched_words))
            words = [word for word in words if filter_model.evidence(word) < MIN_BITS]
        return cls(automata, _fit_word_models(words))

    def evidence(self, value: bytes) -> float:
        """Return the log2 likelihood ratio of `value` as a credential versus ordinary text."""
        likelihoods = (
            format_.log2_probability(value) for format_ in self.credentials.values()
        )
        best = max(likelihoods, default=-np.inf)
        if best == -np.inf:
            return best
        return best - max(
            model.log2_probability(_normalise_case(value)) for model in self.ordinary
        )


def extract_labelled_examples(
    docs: DataFrame, sample_bytes: int = 64 * 2**20
) -> DataFrame:
    """Return the `kind` and `value` of pattern matches, labelling other candidates `ordinary`.

    Matches come from every document because credentials may be rare. Ordinary words are common, so
    they come from a random sample of whole documents totalling about `sample_bytes`.
    """
    texts = select_id_and_text(docs)
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1

    def label_batch(column: pa.Array, in_sample: pa.Array) -> ColumnValues:
        batch = Texts.of(column)
        matches, _ = _find_pattern_spans(batch)
        spans = [(start, end, KINDS[kind]) for start, kind, end, _ in matches]
        candidates = _find_candidate_spans(
            batch, matches, in_sample.to_numpy(zero_copy_only=False)
        )
        spans += [(start, end, ORDINARY) for start, end in candidates]
        spans.sort()
        examples = [(kind, batch.raw[start:end]) for start, end, kind in spans]
        offsets = np.searchsorted([start for start, *_ in spans], batch.offsets)
        return [[examples[first:stop] for first, stop in pairwise(offsets)]]

    schema = "found array<struct<kind: string, value: string>>"
    labelled = with_computed_columns(
        texts, label_batch, schema, F.col("text"), drawn(sample_bytes / total_bytes)
    )
    return labelled.select(F.inline("found"))


def find_secrets(
    docs: DataFrame,
    formats: Formats,
    min_bits: float = MIN_BITS,
    whole_matches: bool = False,
) -> DataFrame:
    """Add `secrets`: the `kind`, `start` and `end` of each finding, ordered by start and then kind.

    Offsets are in code points and `end` is exclusive. An `assign` span covers only the value, or
    starts at its keyword if `whole_matches` is set. Findings of different kinds may overlap. A
    candidate becomes a `learned` span if its log-likelihood ratio (`bits`) is at least `min_bits`
    and no pattern-detected secret covers it. Null and empty texts have no secrets. All input rows
    and columns are preserved.
    """
    formats_broadcast = docs.sparkSession.sparkContext.broadcast(formats)

    def scan_batch(column: pa.Array) -> ColumnValues:
        return [
            _find_secrets_in_batch(
                Texts.of(column), formats_broadcast.value, min_bits, whole_matches
            )
        ]

    return with_computed_columns(docs, scan_batch, SECRETS_SCHEMA, sanitize_text())


def redact_secrets(
    docs: DataFrame,
    formats: Formats,
    min_bits: float = MIN_BITS,
    replacement: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret with `replacement` and update `n_chars`, preserving all rows and columns.

    Rows without secrets, including those with null or empty text, are unchanged.
    """
    formats_broadcast = docs.sparkSession.sparkContext.broadcast(formats)

    def redact_batch(column: pa.Array) -> ColumnValues:
        findings = _find_secrets_in_batch(
            Texts.of(column), formats_broadcast.value, min_bits
        )
        spans = (
            [(start, end) for _, start, end, _ in text_findings]
            for text_findings in findings
        )
        return [
            [
                replace_spans(text, text_spans, replacement)
                for text, text_spans in zip(column, spans)
            ]
        ]

    return restore_original_row(
        with_computed_columns(
            wrap_original_row(docs), redact_batch, "edited string", sanitize_text()
        )
    )


def _find_secrets_in_batch(
    texts: Texts, formats: Formats, min_bits: float, whole_matches: bool = False
) -> list[list[tuple]]:
    """Return each text's findings as tuples matching `SECRETS_SCHEMA`."""
    spans, assignments = _find_pattern_spans(texts)
    for start, end in _find_candidate_spans(texts, spans):
        if (bits := formats.evidence(texts.raw[start:end])) >= min_bits:
            spans.append((start, KINDS.index(LEARNED), end, bits))
    if whole_matches:
        spans = [assignments.get(span, span) for span in spans]
    spans.sort()
    byte_bounds = np.array(
        [(start, end) for start, _, end, _ in spans], np.int64
    ).reshape(-1, 2)
    offsets = np.searchsorted(byte_bounds[:, 0], texts.offsets)
    text_starts = np.repeat(texts.code_points(texts.offsets[:-1]), np.diff(offsets))
    char_bounds = (texts.code_points(byte_bounds) - text_starts[:, None]).tolist()
    findings = [
        (KINDS[kind], *bounds, bits)
        for (_, kind, _, bits), bounds in zip(spans, char_bounds)
    ]
    return [findings[first:stop] for first, stop in pairwise(offsets)]


def _find_pattern_spans(texts: Texts) -> tuple[list[Span], dict[Span, Span]]:
    """Find each pattern's leftmost non-overlapping matches, as byte offsets into the batch.

    Returns the sorted secret spans and a mapping from each assigned value's span to its full match.
    """
    assign_kind, access_kind, hex_kind = range(len(PATTERN_KINDS))
    runs = _find_long_runs(texts, HEX_DIGITS, MIN_HEX_LENGTH)
    spans = [(start, hex_kind, end, None) for start, end in runs]
    lowercased, assignments = texts.raw.lower(), {}
    for bounds in pairwise(texts.offsets.tolist()):
        for match in ASSIGNMENT_PATTERN.finditer(lowercased, *bounds):
            if len(match[1]) >= MIN_VALUE_LENGTH:
                value_span = match.start(1), assign_kind, match.end(1), None
                assignments[value_span] = match.start(), assign_kind, match.end(), None
        for match in ACCESS_KEY_PATTERN.finditer(texts.raw, *bounds):
            spans.append((match.start(), access_kind, match.end(), None))
    return sorted([*spans, *assignments]), assignments


def _find_candidate_spans(
    texts: Texts, matches: list[Span], text_mask: np.ndarray | None = None
) -> list[tuple[int, int]]:
    """Return the start and end of each candidate not contained in one of `matches`.

    `text_mask` selects the texts to search (all by default).
    """
    starts = [start for start, *_ in matches]
    max_ends = [0, *accumulate((end for _, _, end, _ in matches), max)]
    runs = _find_long_runs(texts, ALPHABET, MIN_VALUE_LENGTH, text_mask)
    spans = (
        match.span()
        for run in runs
        for match in CANDIDATE_PATTERN.finditer(texts.raw, *run)
    )
    long_spans = (
        (start, end) for start, end in spans if end - start >= MIN_VALUE_LENGTH
    )
    return [
        (start, end)
        for start, end in long_spans
        if max_ends[bisect_right(starts, start)] < end
    ]


def _find_long_runs(
    texts: Texts, alphabet: bytes, min_length: int, text_mask: np.ndarray | None = None
) -> Iterator[tuple[int, int]]:
    runs = texts.words(byte_complement(alphabet))
    run_mask = runs.ends - runs.starts >= min_length
    if text_mask is not None:
        run_mask &= np.repeat(text_mask, runs.per_text)
    return zip(runs.starts[run_mask].tolist(), runs.ends[run_mask].tolist())


def _fit_word_models(words: list[bytes]) -> tuple[Automaton, ...]:
    words = [_normalise_case(word) for word in words]
    return Automaton.memoryless(words), *([Automaton.infer(words)] if words else [])


def _normalise_case(value: bytes) -> bytes:
    """Lowercase all-caps and title-case words so they score the same as their lowercase form."""
    return value.lower() if value.isupper() or value.istitle() else value
