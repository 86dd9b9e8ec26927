"""Test quality metrics and CRF inference against brute force, and check held-out predictions."""

import itertools
import os
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from stormsieve.llm.crf import ChainModel, compute_expectations
from stormsieve.llm.quality import N_FEATURES, fit_line_model, evaluate_quality
from stormsieve.llm.tables import in_fold, read_corpus_table
from stormsieve.sources.tables import create_literal_table
from tests.llm.corpus import create_documents, generate_text, split_words
from tests.support import assert_rows

OUTPUT_SCHEMA = """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, base_failed boolean"""


def compute_base_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    n_repeated = len(
        {i + step for i, w in enumerate(windows) if counts[w] > 1 for step in range(8)}
    )
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def score_all_paths(scores, transitions):
    paths = np.array(list(itertools.product((0, 1), repeat=len(scores))))
    return paths, paths @ scores + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)


@pytest.fixture(scope="module")
def labelled(spark):
    source = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
    return [
        read_corpus_table(spark, source, table) for table in ("documents", "labels")
    ]


@pytest.fixture(scope="module")
def model(labelled):
    docs_df, labels_df = labelled
    return fit_line_model(docs_df, labels_df.where(~in_fold(0, 2)))


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(200):
        scores = rng.normal(size=12)
        transitions = rng.normal(size=(2, 2))
        offsets = [0, 0, 1, 5, 12]
        labels = ChainModel(np.ones(1), 0.0, transitions).decode(
            scores[:, None], np.array(offsets)
        )
        for start, stop in itertools.pairwise(offsets[1:]):
            paths, path_scores = score_all_paths(scores[start:stop], transitions)
            assert labels[start:stop].tolist() == paths[path_scores.argmax()].tolist()


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=6)
    transitions = rng.normal(size=(2, 2))
    paths, path_scores = score_all_paths(scores, transitions)
    probs = np.exp(path_scores) / np.exp(path_scores).sum()
    expected_counts = np.zeros((2, 2))
    np.add.at(expected_counts, (paths[:, :-1], paths[:, 1:]), probs[:, None])
    marginals, transition_counts = compute_expectations(
        scores, transitions, [np.array([n]) for n in range(1, 6)]
    )
    assert marginals == pytest.approx(
        probs @ paths
    ) and transition_counts == pytest.approx(expected_counts)


def test_held_out_predictions_match_labels(labelled, model):
    docs_df, labels_df = labelled
    held_out_pdf = (
        evaluate_quality(docs_df, model)
        .join(labels_df.where(in_fold(0, 2)), "doc_id")
        .toPandas()
    )
    keep_rate = (
        held_out_pdf[~held_out_pdf["base_failed"]].groupby("quality")["kept"].mean()
    )
    assert keep_rate[1] >= 0.99 and keep_rate[0] <= 0.1


def test_documents_are_filtered_by_content_ratio(spark, model):
    # The boilerplate is synthetic.
    boilerplate = "é " + " | ".join(generate_text(7, 40).replace(".", "").split())
    docs_df = create_documents(
        spark,
        [
            f"{generate_text(1, 216)}\n\n{boilerplate}",
            f"{boilerplate}\n{generate_text(1, 9)}",
        ],
    )
    mostly_content, mostly_boilerplate = (
        evaluate_quality(docs_df, model).orderBy("doc_id").collect()
    )
    assert [
        mostly_content.text[start:end] for start, end in mostly_content.boilerplate
    ] == [boilerplate]
    assert (
        mostly_content.kept
        and not mostly_boilerplate.kept
        and not mostly_boilerplate.base_failed
    )


def test_only_base_rules_apply_without_usable_labels(spark):
    rows = [
        (1, generate_text(1, 20), "x"),
        (1, generate_text(1, 20), "x"),
        (None, generate_text(2, 19), None),
        (2, None, "y"),
    ]
    docs_df = create_literal_table(spark, rows, "doc_id long, text string, kept string")
    labels_df = create_literal_table(
        spark,
        [(1, 0), (1, 1), (None, 0), (2, None), (9, 1)],
        "doc_id long, quality int",
    )
    model = fit_line_model(docs_df, labels_df)
    assert model.weights.tolist() == [0] * N_FEATURES
    assert_rows(
        evaluate_quality(docs_df, model).select("doc_id", "kept"),
        [(1, True), (1, True), (None, False), (2, False)],
    )
