"""Tests for language identification: lattice versus brute force, and held-out accuracy."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from stormsieve.llm.lattice import Lattice, PieceTrie
from tests.llm.corpus import create_documents, generate_text

SYLLABLES = {
    "en": "th er on an re in ing ly",
    "de": "sch ung keit ü ge ein",
    "ru": "по на сть ко ли",
}
LABELLED_DOCS = [
    (n, generate_text(n, 40, s), lang)
    for n, (lang, s) in enumerate(list(SYLLABLES.items()) * 12)
]
SCHEMA = "doc_id long, text string, lang string"


def enumerate_segmentations(word, pieces):
    if not word:
        yield []
    for piece in (piece for piece in pieces if word.startswith(piece)):
        yield from (
            [piece, *rest]
            for rest in enumerate_segmentations(word[len(piece) :], pieces)
        )


def test_forward_backward_sums_over_all_segmentations():
    trie = PieceTrie([b"ab", b"ba", b"aba", b"bb", b"abab"])
    words = [b"ababab", b"b", b"abbac"]
    log_probs = np.log(np.random.default_rng(0).dirichlet(np.ones(len(trie)), 2).T)
    lattice = Lattice(trie, words)
    weights = np.array([2, 1, 5])
    piece_counts = Counter()
    for word, weight, actual in zip(words, weights, lattice.log_likelihoods(log_probs)):
        paths = [
            [trie.pieces.index(piece) for piece in path]
            for path in enumerate_segmentations(word, trie.pieces)
        ]
        path_probs = np.array([np.exp(log_probs[path].sum(axis=0)) for path in paths])
        assert actual == pytest.approx(np.log(path_probs.sum(axis=0)))
        for path, prob in zip(paths, path_probs[:, 0]):
            for piece_id in path:
                piece_counts[piece_id] += weight * prob / path_probs[:, 0].sum()
    expected = [piece_counts[piece_id] for piece_id in range(len(trie))]
    assert lattice.expected_counts(log_probs[:, 0], weights) == pytest.approx(expected)
