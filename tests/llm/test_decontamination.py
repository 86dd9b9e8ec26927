"""Tests for benchmark decontamination, checked against SQL and a brute-force window search."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stormsieve.llm import decontamination, screening
from stormsieve.llm.decontamination import decontaminate, find_leaks
from stormsieve.llm.suffix_automaton import SuffixAutomaton
from stormsieve.llm.tables import read_corpus_table
from stormsieve.sources.tables import create_literal_table
from tests.llm.corpus import create_documents, generate_text
from tests.support import assert_rows

WORD_ID_LISTS = st.lists(st.integers(0, 2), max_size=12)
QUESTION = "Which of these ten or more words is the right one to choose?"


def create_benchmark_df(spark, items):
    return create_literal_table(spark, items, "item_id long, text string")


def occurrences(items, words, window_size):
    for item_id, item_words in items:
        width = min(window_size, len(item_words))
        windows = [
            item_words[i : i + width]
            for i in range(len(item_words) - width + 1)
            if width
        ]
        yield from (
            (i + width, width, item_id)
            for i in range(len(words))
            if words[i : i + width] in windows
        )


@given(
    st.lists(WORD_ID_LISTS, max_size=6),
    st.lists(st.integers(0, 3), max_size=40),
    st.integers(1, 5),
)
@settings(max_examples=500, deadline=None, database=None)
def test_automaton_matches_brute_force_search(item_contents, words, window_size):
    items = list(enumerate(item_contents))
    automaton = SuffixAutomaton(items, window_size)
    matches = automaton.windows_in(words)
    actual = [
        (end, length, item_id)
        for end, length, window_id in matches
        for item_id in automaton.items_of[window_id]
    ]
    assert sorted(actual) == sorted(occurrences(items, words, window_size))


@pytest.mark.parametrize("shard_bytes", [60, 10_000])
def test_leaks_are_independent_of_shard_count(spark, shard_bytes):
    rng = random.Random(0)
    items = [(n % 12, rng.choices("abc", k=rng.randint(3, 9))) for n in range(14)]
    texts = [rng.choices("abcd", k=rng.randint(0, 40)) for _ in range(40)]
    rows = [
        (n % 3 or None, " ".join(words), "kept", "replaced")
        for n, words in enumerate(texts * 2)
    ]
    docs = create_literal_table(
        spark, rows, "doc_id long, text string, digest string, n_hit string"
    )
    benchmark = create_benchmark_df(
        spark, [(item_id, "-".join(words).upper()) for item_id, words in items]
    )
    leaks = find_leaks(docs, benchmark, 5, shard_bytes)
    assert leaks.columns == [
        "doc_id",
        "text",
        "digest",
        "n_words",
        "n_hit",
        "item_ids",
        "passages",
    ]
    assert len(leaks := leaks.collect()) == len(rows)
    for row in leaks:
        expected = list(occurrences(items, row.text.split(), 5))
        hit_positions = {
            i for end, length, _ in expected for i in range(end - length, end)
        }
        assert (row.digest, row.n_words, row.n_hit) == (
            "kept",
            len(row.text.split()),
            len(hit_positions),
        )
        assert row.item_ids == sorted({str(item_id) for *_, item_id in expected})
        assert {
            n for p in row.passages for n in range(p.start // 2, p.end // 2 + 1)
        } == hit_positions


def collect_sorted_leaks(docs, items, **options):
    return sorted(find_leaks(docs, items, **options).drop("text").collect())


def test_sharded_search_matches_single_automaton(spark, corpus):
    docs, items = (
        read_corpus_table(spark, corpus, name) for name in ("documents", "benchmark")
    )
    shard_bytes = 20 * items.count() or 0.5
    assert collect_sorted_leaks(
        docs, items, shard_bytes=shard_bytes
    ) == collect_sorted_leaks(docs, items)


def test_saturated_filter_and_skewed_item_do_not_change_results(
    spark, monkeypatch, tiny_limits
):
    monkeypatch.setattr(screening, "MOST_CELLS", 1)
    monkeypatch.setattr(decontamination, "LOT_BYTES", 2000)
    texts = [f"{generate_text(n, 20)} {QUESTION * (n % 3)}" for n in range(150)] + [
        QUESTION
    ] * 100
    items = create_benchmark_df(
        spark, [(0, QUESTION), *((n, generate_text(n, 15)) for n in range(1, 30))]
    )
    docs = create_documents(spark, texts)
    assert collect_sorted_leaks(docs, items, shard_bytes=300) == collect_sorted_leaks(
        docs, items
    )


def test_screening_returns_only_matching_excerpts(spark):
    items = create_benchmark_df(spark, [(1, QUESTION)]).selectExpr("text", "0 as shard")
    docs = create_documents(
        spark,
        [
            generate_text(1, 500),
            f"{generate_text(2, 40)} {QUESTION} {generate_text(3, 40)}",
            "",
        ],
    )
    windows = screening.hash_item_windows(items, 10)
    excerpts = screening.find_candidate_excerpts(docs.toDF("digest", "text"), windows)
    assert_rows(excerpts.drop("hashes"), [(1, 40, QUESTION.lower().rstrip("?"))])


def test_removes_leaked_passages_and_drops_documents_above_max_coverage(spark):
    body = generate_text(1, 100)
    reformatted = QUESTION.upper().replace(" ", ",\n")
    rows = [
        (1, f"é {reformatted} {body}", 0),
        (2, f"Well: {QUESTION}", 0),
        (3, body, 7),
        (None, None, None),
    ]
    docs = create_literal_table(
        spark, rows, schema := "doc_id long, text string, n_chars long"
    )
    items = create_benchmark_df(spark, [(5, QUESTION)])
    assert_rows(
        decontaminate(docs, items),
        [(1, f"é …? {body}", len(body) + 5), *rows[2:]],
        schema,
    )
    assert_rows(decontaminate(docs, items, max_coverage=0), rows[2:], schema)


def test_removing_passage_does_not_create_new_match(spark):
    words = QUESTION.split()
    nested = " ".join([*words[:6], "an unrelated item", *words[6:]])
    items = create_benchmark_df(spark, [(1, QUESTION), (2, "an unrelated item")])
    cleaned = decontaminate(create_documents(spark, [nested]), items, max_coverage=1)
    assert find_leaks(cleaned, items).first().n_hit == 0
