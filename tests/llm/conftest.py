"""Shared fixtures for corpus directories."""

import pytest

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, generate_text, write_corpus


@pytest.fixture(scope="session")
def sample_corpus(sample_source: str) -> str:
    return sample_source


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a corpus of null, empty, unusual, duplicate and very long texts.

    The other columns also contain nulls.
    """
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        *(generate_text(seed, 80) for seed in range(10, 30)),
    ]
    rows = [
        (7 * n - 20, text, None if n % 5 == 4 else "en") for n, text in enumerate(texts)
    ]
    benchmark_items = [
        (1, generate_text(10, 80)[40:200]),
        (1, "SAME, line"),
        (20, "la la"),
        (3, None),
        (None, "x"),
        (4, ""),
    ]
    labels = [
        (doc_id, None if doc_id % 4 == 0 else int(doc_id > 40)) for doc_id, *_ in rows
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=rows,
        benchmark=benchmark_items,
        labels=labels,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_corpus")
