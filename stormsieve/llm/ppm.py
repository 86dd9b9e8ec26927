"""Language-model scoring with prediction by partial matching (PPM), trained on the corpus itself.

Based on Cleary and Witten (1984), with Moffat's escape method C (1990) and full exclusion. Each
byte is predicted from the longest context it followed in training. Each longer context costs an
escape, and the bytes seen in that context are excluded from shorter ones.

The context trie is stored as a table. A *gram* packs a context and the next byte into one integer,
with the latest byte least significant, so a bit mask gives a node's parent and its children are
adjacent when sorted. The top two levels have at most 65,536 grams and are sent to every task. Each
subtree below them has at most 256 ** (order - 1) grams and is processed as one Spark group.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormsieve.llm.arrays import sizes_to_offsets, segment_sums
from stormsieve.llm.blocks import Blocks, Lookup, KeyCounts, merge_key_counts
from stormsieve.llm.columns import ColumnValues, select_id_and_text
from stormsieve.llm.lexicon import key_hashes
from stormsieve.llm.texts import Texts
from stormsieve.llm.workers import ship_package
from stormsieve.sources.scratch import stored, workspace

ORDERS = range(2, 5)
# This byte never occurs in UTF-8. It pads a text's initial contexts and marks its end.
BOUNDARY = 0xFF
# Words and grams are counted together. Words use negative keys; this one is the end token's.
END_TOKEN = -1
WORD_SMOOTHING = 0.1
SCORES_SCHEMA = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double, bits_per_byte double"""


def score_documents(docs: DataFrame, held_out: Column, order: int = 4) -> DataFrame:
    """Train on the documents that are not `held_out`, then score every document.

    `score` is the PPM log10 probability of the text's UTF-8 bytes (A-Z lowercased) and end marker.
    `bits_per_byte` expresses it as a code length. `base_score` is the baseline from an add-0.1
    unigram model over the words and one end token: the text has `n_tokens` tokens, of which
    `n_known` occur among the `train_tokens`. Words are identified by 63-bit hashes.

    Returns one row per input row. Null text is treated as empty, so only its end marker is scored.
    Every duplicate row counts in training. A null `held_out` is treated as true. With no training
    data, every byte has probability 1/256. Columns other than `doc_id` and `text` are only used to
    evaluate `held_out`.
    """
    if order not in ORDERS:
        raise ValueError(f"The order must be from {ORDERS[0]} to {ORDERS[-1]}.")
    blocks = Blocks.of(
        select_id_and_text(docs, F.coalesce(held_out, F.lit(True)).alias("held_out"))
    )
    with workspace(docs.sparkSession, "ppm") as materialise:
        block_counts = materialise(blocks.tallies(partial(_count_training_keys, order)))
        counts = materialise(blocks.totals(block_counts))
        word_counts = counts.filter((F.col("key") < 0) & (F.col("count") > 0))
        n_tokens, n_types = word_counts.agg(F.sum("count"), F.count("*")).first()
        values = gram_log_probabilities(counts.filter(F.col("key") >= 0), order).union(
            word_counts
        )
        block_lookups = stored(blocks.answers(block_counts, values))
    return blocks.map_with(
        block_lookups,
        partial(_compute_score_columns, order, n_tokens or 0, n_types),
        SCORES_SCHEMA,
    )


def gram_log_probabilities(grams: DataFrame, order: int) -> DataFrame:
    """Compute log10 P(byte) as `value` from each gram's `key` and training `count` (may be 0)."""
    ship_package(grams.sparkSession)
    bigram_counts = (
        grams.groupBy(F.col("key").bitwiseAND(0xFFFF)).agg(F.sum("count")).toArrow()
    )
    top_levels = [
        _build_trie_level(*(column.to_numpy() for column in bigram_counts), depth)
        for depth in (0, 1)
    ]

    def score_subtree(rows: pa.Table) -> pa.Table:
        keys = rows["key"].to_numpy()
        counts = rows["count"].to_numpy()
        levels = [
            *top_levels,
            *(_build_trie_level(keys, counts, depth) for depth in range(2, order + 1)),
        ]
        return pa.table({"key": keys, "value": _log_probabilities(keys, levels)})

    subtrees = grams.withColumn("subtree", F.col("key").bitwiseAND(0xFFFF00)).groupBy(
        "subtree"
    )
    return subtrees.applyInArrow(score_subtree, "key long, value double")


def _log_probabilities(grams: np.ndarray, levels: Sequence[KeyCounts]) -> np.ndarray:
    """Compute log10 probabilities, backing off from the longest context until the byte is found."""
    log_probs = np.zeros(len(grams))
    pending = np.ones(len(grams), bool)
    for depth in reversed(range(len(levels))):
        keys, counts = levels[depth]
        suffixes = _suffixes(grams, depth)
        count, _ = _aggregate_key_ranges(keys, counts, suffixes, suffixes)
        total, n_bytes = _aggregate_key_ranges(
            keys, counts, suffixes & ~0xFF, suffixes | 0xFF
        )
        if depth + 1 < len(levels):
            child_keys = levels[depth + 1][0]
            child_suffixes = _suffixes(grams, depth + 1)
            weights = counts[np.searchsorted(keys, _suffixes(child_keys, depth))]
            excluded, n_excluded = _aggregate_key_ranges(
                child_keys, weights, child_suffixes & ~0xFF, child_suffixes | 0xFF
            )
            total = total - excluded
            n_bytes = n_bytes - n_excluded
        # The escape weight is the number of distinct candidate bytes. With none, P(escape) = 1.
        update_mask = pending & (n_bytes > 0)
        weight = np.where(count > 0, count, n_bytes)
        log_probs[update_mask] += np.log10(
            weight[update_mask] / (total + n_bytes)[update_mask]
        )
        pending &= count == 0
    log_probs[pending] -= np.log10(256 - len(levels[0][0]))
    return log_probs


def _build_trie_level(grams: np.ndarray, counts: np.ndarray, depth: int) -> KeyCounts:
    """Return the sorted grams and counts of the trie level with `depth`-byte contexts."""
    return merge_key_counts([(_suffixes(grams[counts > 0], depth), counts[counts > 0])])


def _suffixes(grams: np.ndarray, depth: int) -> np.ndarray:
    return grams & (256 ** (depth + 1) - 1)


def _aggregate_key_ranges(
    keys: np.ndarray, weights: np.ndarray, low: np.ndarray, high: np.ndarray
) -> KeyCounts:
    """Return the total weight and key count of each inclusive range. `keys` must be sorted."""
    first = np.searchsorted(keys, low)
    stop = np.searchsorted(keys, high, side="right")
    prefix_sums = sizes_to_offsets(weights)
    return prefix_sums[stop] - prefix_sums[first], stop - first


def _extract_grams(texts: Texts, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a gram for every byte and end marker, and the offset of each text's first gram."""
    symbols = np.insert(texts.data, texts.offsets[1:], BOUNDARY)
    offsets = texts.offsets + np.arange(len(texts.offsets))
    windows = np.ndarray(len(symbols), ">i8", bytes(7) + symbols.tobytes(), strides=1)
    grams = windows.astype(np.int64)
    for position in range(order):
        pad_indices = offsets[:-1][np.diff(offsets) > position] + position
        grams[pad_indices] |= -(256 ** (position + 1))
    return _suffixes(grams, order), offsets


def _extract_token_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return a key for every word and end token, and the offset of each text's first token."""
    words = texts.words()
    keys = (key_hashes(words.keys()) | np.uint64(2**63)).view(np.int64)
    offsets = words.offsets + np.arange(len(words.offsets))
    return np.insert(keys, words.offsets[1:], END_TOKEN), offsets


def _count_training_keys(order: int, rows: pa.Table) -> KeyCounts:
    """Return gram and word keys with training counts. Held-out keys count 0, for lookup only."""
    texts = Texts.of(rows["text"]).lowered()
    weights = np.where(rows["held_out"].to_numpy(), 0, rows["copies"].to_numpy())
    weights = weights.astype(np.int8) if weights.max() <= 1 else weights
    key_groups = _extract_grams(texts, order), _extract_token_keys(texts)
    counts = [np.repeat(weights, np.diff(offsets)) for _, offsets in key_groups]
    return np.concatenate([keys for keys, _ in key_groups]), np.concatenate(counts)


def _compute_score_columns(
    order: int, n_tokens: int, n_types: int, rows: pa.Table, lookup: Lookup
) -> ColumnValues:
    texts = Texts.of(rows["text"]).lowered()
    (grams, gram_offsets), (tokens, token_offsets) = _extract_grams(
        texts, order
    ), _extract_token_keys(texts)
    counts = lookup(tokens)
    unigram_probs = (counts + WORD_SMOOTHING) / (
        n_tokens + WORD_SMOOTHING * (n_types + 1)
    )
    score = segment_sums(lookup(grams), gram_offsets)
    return [
        rows["doc_id"],
        rows["held_out"],
        np.diff(token_offsets),
        segment_sums(counts > 0, token_offsets),
        np.full(len(rows), n_tokens),
        segment_sums(np.log10(unigram_probs), token_offsets),
        score,
        -score * np.log2(10) / np.diff(gram_offsets),
    ]
