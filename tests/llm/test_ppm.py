"""Test language model scores against a dictionary-based reference PPM implementation."""

import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from stormsieve.llm import blocks
from stormsieve.llm.ppm import gram_log_probabilities, score_documents
from stormsieve.sources.tables import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    is_in_fold,
    lowered,
    split_words,
)
from tests.support import assert_rows

OUTPUT_SCHEMA = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double, bits_per_byte double"""


def count_ngrams(text, order):
    padded = b"\xff" * order + lowered(text).encode() + b"\xff"
    return Counter(
        (padded[i : i + order], padded[i + order]) for i in range(len(padded) - order)
    )


def compute_expected_scores(rows, order):
    context_counts = defaultdict(Counter)
    word_counts = Counter()
    for text in (text for _, text, is_held_out in rows if not is_held_out):
        word_counts.update([*split_words(lowered(text)), None])
        for (context, byte), n in count_ngrams(text, order).items():
            for start in range(order + 1):
                context_counts[context[start:]][byte] += n

    @cache
    def compute_probability(context, byte):
        prob, excluded = 1.0, set()
        for start in range(order + 1):
            counts = {
                b: n
                for b, n in context_counts[context[start:]].items()
                if b not in excluded
            }
            if counts:
                prob *= counts.get(byte, len(counts)) / (
                    sum(counts.values()) + len(counts)
                )
            if byte in counts:
                return prob
            excluded |= set(counts)
        return prob / (256 - len(excluded))

    train_tokens = word_counts.total()
    for doc_id, text, is_held_out in rows:
        freqs, ngrams = [
            word_counts[word] for word in [*split_words(lowered(text)), None]
        ], count_ngrams(text, order)
        base_score = sum(
            math.log10((n + 0.1) / (train_tokens + 0.1 * (len(word_counts) + 1)))
            for n in freqs
        )
        score = sum(
            n * math.log10(compute_probability(*ngram)) for ngram, n in ngrams.items()
        )
        bits_per_byte = -score * math.log2(10) / ngrams.total()
        yield doc_id, is_held_out, len(freqs), sum(
            map(bool, freqs)
        ), train_tokens, base_score, score, bits_per_byte


@pytest.mark.parametrize("order", [2, 3])
def test_scoring_handles_many_blocks_duplicates_and_conflicting_columns(
    spark, monkeypatch, order
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1000)
    rows = [
        (n % 4 or None, text, [True, None, False, False][n % 4])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    docs_df = create_literal_table(
        spark, rows, "doc_id long, text string, block boolean"
    )
    expected = compute_expected_scores(
        [(n, text, flag is not False) for n, text, flag in rows], order
    )
    assert_rows(
        score_documents(docs_df.withColumn("score", F.lit("x")), F.col("block"), order),
        expected,
    )


def test_collapsed_duplicates_are_counted_and_scored_per_occurrence(
    spark, monkeypatch, any_limits
):
    monkeypatch.setattr(blocks, "MOST_REPEAT_BYTES", 1000)
    rows = [(1, "the same row", False)] * 300 + [(1, "the same row", True)] * 41
    rows += (
        [(None, None, False)] * 80
        + [(2, "the other row", False)] * 2
        + [(3, "sane", True)]
    )
    docs_df = create_literal_table(
        spark, rows, "doc_id long, text string, copies boolean"
    )
    assert_rows(
        score_documents(docs_df, F.col("copies")),
        compute_expected_scores(rows, 4),
        OUTPUT_SCHEMA,
    )


def test_heavily_duplicated_row_does_not_skew_blocks(spark):
    docs_df = spark.range(60_000).selectExpr(
        "if(id % 10 = 0, id, 7) as doc_id", "'a text' as text"
    )
    blocks_df = blocks.Blocks.of(docs_df).rows
    assert_rows(
        blocks_df.agg(F.count("*"), F.sum("copies")).toDF("n", "copies"),
        [(6001, 60_000)],
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored_df = score_documents(create_documents(spark, ["é", None]), F.lit(True))
    assert_rows(
        scored_df.select("train_tokens", "n_known", "bits_per_byte"), [(0, 0, 8.0)] * 2
    )


def test_probabilities_sum_to_one_for_each_context(spark):
    observed = {
        int.from_bytes(c) << 8 | b: n
        for (c, b), n in count_ngrams("abracadabra, cobra", 3).items()
    }
    contexts = [int.from_bytes(context) for context in (b"bra", b"xra", b"xxa", b"xxx")]
    ngrams = (
        dict.fromkeys((c << 8 | byte for c in contexts for byte in range(256)), 0)
        | observed
    )
    ngrams_df = create_literal_table(spark, ngrams.items(), "key long, count long")
    log_probs = dict(gram_log_probabilities(ngrams_df, 3).collect())
    for context in contexts:
        assert sum(
            10 ** log_probs[context << 8 | byte] for byte in range(256)
        ) == pytest.approx(1)
