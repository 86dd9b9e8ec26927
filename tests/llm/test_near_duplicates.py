"""Test the Jaccard similarity join against SQL and brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest

from stormsieve.llm import blocks, near_duplicates
from stormsieve.llm.components import connected_components
from stormsieve.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from stormsieve.llm.partenum import compute_signatures
from stormsieve.sources.scratch import stored
from stormsieve.sources.tables import create_literal_table
from tests.llm.corpus import create_documents, lowered, generate_text, split_words
from tests.support import assert_rows


def build_shingles(text, width):
    words = split_words(lowered(text))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(shingle_sets, percent):
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def generate_edge_case_texts():
    """Generate borderline near-duplicates, sliding windows, shared passages and tiny texts."""
    rng, texts = random.Random(0), []
    for size in (9, 21, 36, 68, 140):
        for _ in range(40):
            words = generate_text(size, size).split()
            for _ in range(rng.randint(0, 1 + size // 25)):
                words[rng.randrange(size)] = rng.choice(["", "x", "y z"])
            texts.append(" ".join(words[: rng.randint(size * 3 // 4, size)]))
    chain_words = generate_text(5, 400).split()
    passage = generate_text(6, 60)
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 320, 8)]
    texts += [
        f"{generate_text(n, rng.randint(6, 40))} {passage}" for n in range(100, 160)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(0, 9))) for _ in range(80)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [50, 75, 90, 100])
def test_sets_at_threshold_share_a_signature_regardless_of_frequency(percent):
    rng = np.random.default_rng(percent)
    for overlap in [*range(1, 140)] * 8 + [1000, 4096]:
        diff_size = overlap * 100 // percent - overlap
        elements = rng.integers(0, 2**64, overlap + diff_size, dtype=np.uint64)
        split = rng.choice([0, diff_size // 2, rng.integers(diff_size + 1)])
        left_signatures, right_signatures = (
            {
                sig
                for s in compute_signatures(subset, percent)
                for sig in s.rarest_shared(2 + s.signatures % 50)
            }
            for subset in (elements[split:], elements[: overlap + split])
        )
        assert left_signatures & right_signatures


@pytest.mark.parametrize(
    ("similarity", "tile"),
    [(SimilarityConfig(), 500), (SimilarityConfig(), 3), (SimilarityConfig(60, 2), 10)],
)
def test_groups_match_brute_force(spark, monkeypatch, similarity, tile):
    monkeypatch.setattr(near_duplicates, "TILE_MEMBERS", tile)
    texts = generate_edge_case_texts()
    sets = [build_shingles(text, similarity.shingle_words) for text in texts]
    labels = label_connected_components(
        range(len(sets)), find_similar_pairs(sets, similarity.percent)
    )
    expected = [(doc_id, len(sets[doc_id]), label) for doc_id, label in labels.items()]
    assert_rows(
        near_duplicate_groups(create_documents(spark, texts), similarity), expected
    )


def test_pairs_match_brute_force_across_blocks_and_tiles(
    spark, monkeypatch, tiny_limits
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(near_duplicates, "TILE_MEMBERS", 8)
    texts = generate_edge_case_texts()
    sets = [build_shingles(text, 5) for text in texts]
    expected = [
        (i, j, sets[i] == sets[j])
        for i, j in find_similar_pairs(sets, 75)
        if sets.index(sets[i]) == i and sets.index(sets[j]) in (i, j)
    ]
    assert_rows(
        similar_pairs(create_documents(spark, texts)),
        expected,
        "left long, right long, same_set boolean",
    )


def test_connected_components_on_path_and_star_graphs(spark, tiny_limits):
    nodes = random.Random(0).sample(range(-200, 200), 400)
    edges = [
        *itertools.pairwise(nodes[:90]),
        *((nodes[100], n) for n in nodes[100:190]),
        (5000, 5001),
    ]
    labels = label_connected_components([*nodes, 5000, 5001], edges)
    components_df = connected_components(
        create_literal_table(spark, edges, "left long, right long"), stored
    )
    assert_rows(
        components_df,
        [(node, label) for node, label in labels.items() if node != label],
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 100)
    expected = [
        (1, text, "a"),
        (4, generate_text(2, 100), None),
        (5, None, "b"),
        (6, "", "c"),
        (None, text, "d"),
    ]
    duplicates = [(1, text, "a"), (2, text.upper(), "e"), (3, text + " more", "f")]
    docs_df = create_literal_table(
        spark,
        duplicates + expected,
        schema := "doc_id long, text string, component_id string",
    )
    assert_rows(drop_near_duplicates(docs_df), expected, schema)


def test_heavily_duplicated_rows_are_grouped_and_deduplicated(
    spark, monkeypatch, tiny_limits
):
    monkeypatch.setattr(blocks, "MOST_REPEAT_BYTES", 1000)
    original = (1, generate_text(1, 60))
    near_dup = (2, generate_text(1, 60) + " more")
    unrelated = (3, generate_text(2, 60))
    null_id_rows = [(None, original[1])] * 50
    rows = [original] * 100 + [near_dup] * 100 + [unrelated, *null_id_rows]
    docs_df = create_literal_table(spark, rows, "doc_id long, text string")
    expected = (
        [(1, 56, 1)] * 100 + [(2, 57, 1)] * 100 + [(3, 56, 3)] + [(None, 56, None)] * 50
    )
    assert_rows(near_duplicate_groups(docs_df), expected)
    assert_rows(drop_near_duplicates(docs_df), [original, unrelated, *null_id_rows])


def test_out_of_range_threshold_raises():
    with pytest.raises(ValueError, match="50 to 100"):
        SimilarityConfig(percent=30)
