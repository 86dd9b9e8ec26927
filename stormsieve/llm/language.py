"""Language identification using unigram models marginalised over all segmentations.

All languages share a fixed public vocabulary of byte pieces, with per-language probabilities.
A text's likelihood is summed over all segmentations, so no language is favoured by the single
segmentation a tokenizer would choose. Text is lowercased and split into words, each prefixed with
a space; ASCII digits and punctuation act only as separators. Pieces never cross word boundaries, so
the sum factorises by word, and each worker runs the forward algorithm once per uncached word.

One language always ranks highest, even for a script that none of them uses. A flat background
model for *unseen scripts* therefore competes with them and pushes the score of such text towards 0.
"""

import uuid
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormsieve.llm.arrays import (
    from_binary,
    sizes_to_offsets,
    iter_runs,
    segment_sums,
    to_binary,
)
from stormsieve.llm.columns import (
    ColumnValues,
    select_id_and_text,
    restore_original_row,
    wrap_original_row,
    sanitize_text,
    with_computed_columns,
)
from stormsieve.llm.lattice import Lattice, PieceTrie
from stormsieve.llm.lexicon import SpanCache
from stormsieve.llm.tables import drawn
from stormsieve.llm.texts import Texts
from stormsieve.llm.workers import get_or_build_cached, ship_package
from stormsieve.operators.sizing import collect_at_most
from stormsieve.sources.scratch import workspace

UNDETERMINED = "und"
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalpha())
SEPARATOR_PATTERN = r"[\p{ASCII}&&[^A-Za-z]]+"
MAX_LANGUAGES = 250
# Probability mass that each language spreads uniformly, so no piece has zero probability.
SMOOTHING = 1e-3
# A piece unused by all languages favours the unseen-script model by these odds if it has an unknown
# character, and counts against it otherwise. This protects names and jargon in a known script.
FOREIGN_ODDS = 2
# Space and UTF-8 continuation bytes. Pieces made only of these are not specific to any script.
SCRIPT_NEUTRAL_BYTES = b" " + bytes(range(0x80, 0xC0))
# Target size of each lattice batch, in bytes times languages.
LATTICE_CELLS = 2**19


@dataclass(frozen=True)
class LanguageModel:
    """Log priors for `languages` and a log probability matrix with one row per piece in `trie`."""

    languages: tuple[str, ...]
    log_priors: np.ndarray = field(compare=False)
    log_probabilities: np.ndarray = field(compare=False)
    trie: PieceTrie = field(compare=False)
    fit_id: uuid.UUID = field(default_factory=uuid.uuid4)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        vocab_path: Path | str,
        sample_bytes: int = 2**20,
        n_iterations: int = 3,
    ) -> "LanguageModel":
        """Fit the model on the `text` and `lang` columns using expectation maximisation (EM).

        `vocab_path` is a tiktoken rank file. Priors are estimated from all labelled documents.
        Piece probabilities use a random sample of whole documents: about `sample_bytes` or twenty
        documents per language, whichever is larger. Rows with no letters, or with a null or `und`
        label, are ignored.
        """
        trie = PieceTrie.from_ranks(vocab_path)
        labelled = select_id_and_text(docs, F.col("lang").cast("string"))
        labelled = labelled.where((F.col("lang") != UNDETERMINED) & _has_letter())
        stats_df = labelled.groupBy("lang").agg(
            F.count("*"), F.sum(F.octet_length("text"))
        )
        stats = sorted(collect_at_most(stats_df, MAX_LANGUAGES, "languages"))
        log_probabilities = np.full(
            (len(trie), len(stats)), -np.log(len(trie)), np.float32
        )
        if not stats:
            return cls((), np.zeros(0), log_probabilities, trie)

        languages, n_docs, _ = zip(*stats)
        lang_index = (
            F.array_position(F.lit(list(languages)), F.col("lang")).cast("int") - 1
        )
        sample_rates = F.lit(
            [max(sample_bytes / size, 20 / count) for _, count, size in stats]
        )
        words = labelled.where(drawn(sample_rates[lang_index])).select(
            lang_index.alias("language"),
            F.explode(F.split("text", SEPARATOR_PATTERN)).alias("word"),
        )
        sc = docs.sparkSession.sparkContext
        trie_bc = sc.broadcast(trie)
        with workspace(docs.sparkSession, "language") as store:
            word_counts = (
                words.where(F.col("word") != "").groupBy("language", "word").count()
            )
            word_counts = store(word_counts.repartition(sc.defaultParallelism))
            for _ in range(n_iterations):
                log_probabilities = _run_em_iteration(
                    word_counts, trie_bc, log_probabilities
                )
        return cls(
            languages, np.log(np.array(n_docs) / sum(n_docs)), log_probabilities, trie
        )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language as `lang_pred` and its posterior probability as `score`.

    Only `text` is read. If it is null or has no letters, or the model has no languages, the result
    is `und` with score 0. Ties go to the language that sorts first. Text in an unseen script scores
    close to 0. No rows are dropped.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(column: pa.Array) -> ColumnValues:
        model = model_bc.value
        if not model.languages:
            return [[UNDETERMINED] * len(column), np.zeros(len(column))]
        words = Texts.of(column).words(SEPARATORS)
        packed = get_or_build_cached(_build_word_score_cache, model).results(
            words.raw, words.starts, words.ends
        )
        scores = from_binary(packed, "<f4")[0].reshape(-1, len(model.languages) + 1)
        log_likelihoods = segment_sums(scores, words.offsets)
        log_joint = log_likelihoods[:, :-1] + model.log_priors
        log_unseen = log_likelihoods[:, -1]
        log_evidence = np.logaddexp(np.logaddexp.reduce(log_joint, axis=1), log_unseen)
        posterior = np.exp(log_joint.max(axis=1) - log_evidence)
        is_valid = column.is_valid().to_numpy(zero_copy_only=False)
        predictions = np.array(model.languages, object)[log_joint.argmax(axis=1)]
        return [
            np.where(is_valid, predictions, UNDETERMINED),
            np.where(is_valid, posterior, 0.0),
        ]

    text = F.when(_has_letter(), sanitize_text())
    return with_computed_columns(
        docs, predict_batch, "lang_pred string, score double", text
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Return, unchanged, the rows in `languages` (default: all) that score at least `min_score`.

    Null texts and texts with no letters are always dropped, and unseen scripts score too low to
    pass. A model fitted without labels cannot classify text, so it keeps every row with a letter.
    """
    if not model.languages:
        return docs.where(_has_letter())
    is_allowed = F.col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    predictions = identify_language(wrap_original_row(docs), model)
    return restore_original_row(
        predictions.where(is_allowed & (F.col("score") >= min_score))
    )


def _run_em_iteration(
    word_counts: DataFrame, trie_bc: Broadcast, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts per partition, then sum and normalise to log probabilities."""
    ship_package(word_counts.sparkSession)
    log_probs_bc = word_counts.sparkSession.sparkContext.broadcast(log_probabilities)

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(log_probs_bc.value.shape)
        for batch in batches:
            for language, rows in batch.to_pandas().groupby("language"):
                weights = rows["count"].to_numpy()
                lang_log_probs = log_probs_bc.value[:, language]
                for chunk, lattice in _iter_lattices(
                    trie_bc.value, rows["word"].tolist(), 1
                ):
                    counts[:, language] += lattice.expected_counts(
                        lang_log_probs, weights[chunk]
                    )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "uses": counts.ravel()[cells]})

    partial_counts = word_counts.mapInArrow(
        compute_expected_counts, "cell long, uses double"
    )
    totals = partial_counts.groupBy("cell").sum("uses").toArrow()
    counts = np.zeros(log_probabilities.shape)
    counts.ravel()[totals[0].to_numpy()] = totals[1].to_numpy()
    probabilities = counts / np.maximum(counts.sum(axis=0), 1)
    return np.log((1 - SMOOTHING) * probabilities + SMOOTHING / len(counts)).astype(
        np.float32
    )


def _build_word_score_cache(model: LanguageModel) -> SpanCache:
    """Build a worker cache of word log likelihoods per language, with unseen scripts last."""
    log_probabilities = np.column_stack(
        [model.log_probabilities, _build_unseen_script_model(model)]
    )
    n_models = log_probabilities.shape[1]

    def score_words(words: list[bytes]) -> pa.Array:
        lattices = _iter_lattices(
            model.trie, [word.decode() for word in words], n_models
        )
        scores = [lattice.log_likelihoods(log_probabilities) for _, lattice in lattices]
        return to_binary(
            np.concatenate(scores, dtype="<f4").ravel(),
            n_models * np.arange(len(words) + 1),
        )

    return SpanCache(score_words)


def _build_unseen_script_model(model: LanguageModel) -> np.ndarray:
    """Return each piece's log probability under the background model for unseen scripts."""
    pieces = model.trie.pieces
    max_log_probs = model.log_probabilities.max(axis=1)
    log_floor = np.log(SMOOTHING / len(pieces))
    log_odds = np.log(FOREIGN_ODDS)
    decoded = [piece.decode(errors="surrogateescape") for piece in pieces]
    known_chars = set().union(*compress(decoded, max_log_probs > log_floor + log_odds))
    background = np.where(
        list(map(known_chars.issuperset, decoded)),
        log_floor - log_odds,
        log_floor + log_odds,
    )
    is_script_neutral = [not piece.strip(SCRIPT_NEUTRAL_BYTES) for piece in pieces]
    return np.where(is_script_neutral, max_log_probs, background).astype(np.float32)


def _iter_lattices(
    trie: PieceTrie, words: list[str], n_models: int
) -> Iterator[tuple[slice, Lattice]]:
    """Yield a slice and lattice for each chunk of words, sized for `n_models` values per node."""
    encoded = [f" {word.lower()}".encode() for word in words]
    offsets = sizes_to_offsets(np.fromiter(map(len, encoded), np.int64, len(encoded)))[
        :-1
    ]
    for chunk in iter_runs(offsets * max(n_models, 4) // LATTICE_CELLS):
        yield chunk, Lattice(trie, encoded[chunk])


def _has_letter() -> Column:
    return F.col("text").cast("string").rlike(r"\p{L}")
