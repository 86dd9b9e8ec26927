"""Test the batch text helpers against plain Python and the tokenizer against its library."""

import json
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stormsieve.errors import MissingInputError
from stormsieve.llm import lexicon
from stormsieve.llm.arrays import from_binary
from stormsieve.llm.blocks import merge_key_counts
from stormsieve.llm.texts import Texts
from stormsieve.llm.tokenizer import encode, resolve_tokenizer_path
from tests.llm.corpus import split_words

FRAGMENTS = [
    *"abAÉé日' \n\t.,!|1\u00a0\u2028\u0301\x1c🙂",
    "'s",
    "'ll",
    "<|endoftext|>",
    "the",
    "x" * 17,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6
)


def make_text_batch(texts):
    return Texts.of(pa.array(texts, pa.string()))


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_splitting_and_dictionary_encoding_match_reference(texts):
    words = make_text_batch(texts).words()
    expected = [word for text in texts for word in split_words(text)]
    assert [
        w.decode() for w in lexicon.span_bytes(words.raw, words.starts, words.ends)
    ] == expected
    assert words.per_text.tolist() == [len(split_words(text)) for text in texts]
    codes, first_indices = lexicon.Lexicon().add(words.keys())
    assert len(first_indices) == len(set(expected))
    assert [expected[first_indices[code]] for code in codes] == expected


def test_codes_are_stable_as_lexicon_grows():
    keys = np.random.default_rng(0).integers(0, 300, (60_000, 2), dtype=np.uint64)
    table = lexicon.Lexicon()
    codes = np.concatenate([table.add(batch)[0] for batch in np.split(keys, 60)])
    assert len(table) == len(np.unique(keys, axis=0)) == len(set(codes))
    assert np.array_equal(table.find(keys), codes)
    assert set(table.find(keys + 300)) == {lexicon.ABSENT}


def test_span_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(lexicon, "CACHE_BYTES", 80)
    misses = []
    cache = lexicon.SpanCache(
        lambda spans: misses.extend(spans) or pa.array([s * 2 for s in spans])
    )
    for text in ("a b a", "b c", "a c"):
        words = make_text_batch([text]).words()
        doubled, _ = from_binary(
            cache.results(words.raw, words.starts, words.ends), "u1"
        )
        assert doubled.tobytes().decode() == "".join(word * 2 for word in text.split())
    assert Counter(misses) == {b"a": 2, b"b": 1, b"c": 2}


@given(st.lists(st.tuples(st.integers(-3, 3), st.integers(0, 4)), max_size=30))
@settings(deadline=None, database=None)
def test_merge_key_counts_sums_by_key(pairs):
    keys, counts = np.array(pairs, np.int64).reshape(-1, 2).T
    expected = {key: 2 * counts[keys == key].sum() for key in keys}
    assert dict(zip(*merge_key_counts([(keys, counts), (keys, counts)]))) == expected


def test_missing_tokenizer_error_includes_file_name(tmp_path):
    with pytest.raises(MissingInputError, match="absent.json"):
        resolve_tokenizer_path("absent.json", str(tmp_path))
