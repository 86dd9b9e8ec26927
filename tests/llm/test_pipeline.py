"""Test the corpus pipeline on injected defects. All documents and the credential are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stormsieve.llm.tables import read_corpus_table
from stormsieve.sources.scratch import stored
from tests.llm.corpus import LONG_TEXT, generate_text, write_corpus
from tests.support import assert_rows

QUESTION = generate_text(500, 30)
CLEAN_DOCS = {n: generate_text(n, 150) for n in range(20)}
DIRTY_DOCS = {
    20: None,
    21: "1234 5678",
    22: CLEAN_DOCS[3],
    23: CLEAN_DOCS[4].replace(" ", " other ", 1),
    24: f"{generate_text(24, 300)} {QUESTION.upper()}",
    25: f'{generate_text(25, 150)} password = "hunter2hunter2hunter2"',
}
CONFLICTING_COLUMNS = [
    "score",
    "lang_pred",
    "component_id",
    "n_hit",
    "secrets",
    "original",
    "edited",
    "length",
    "a.`b",
]


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in (CLEAN_DOCS | DIRTY_DOCS).items()
    ]
    return write_corpus(
        tmp_path_factory.mktemp("planted"), documents=rows, benchmark=[(1, QUESTION)]
    )


def test_each_stage_handles_dirty_documents_and_preserves_clean_ones(spark, planted):
    docs_df = read_corpus_table(spark, planted, "documents")
    expected_dtypes, texts = docs_df.dtypes, CLEAN_DOCS | DIRTY_DOCS
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [(20, 21), (22, 23), (24,), ()]
    ):
        docs_df = stored(stage(spark, docs_df, planted))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        if name == "secret_scan":
            texts[25] = texts[25].replace("hunter2" * 3, "[REDACTED]")
        assert docs_df.dtypes == expected_dtypes
        assert_rows(
            docs_df,
            [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()],
        )


def test_empty_input_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("language_id", [1, 1, None, 4]),
        ("near_duplicates", [1, None, 2, 3, 4]),
        ("decontamination", [1, 1, None, 2, 3, 4]),
        ("secret_scan", [1, 1, None, 2, 3, 4]),
        ("packing", [1, 1, None, 2, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, name, kept_ids
):
    rows = [
        (1, CLEAN_DOCS[1], "en"),
        (1, CLEAN_DOCS[1], "en"),
        (None, CLEAN_DOCS[2]),
        (2, None),
        (3, ""),
        (4, LONG_TEXT),
    ]
    source = write_corpus(
        tmp_path, documents=rows, benchmark=[(None, QUESTION), (1, None)]
    )
    docs_df = read_corpus_table(spark, source, "documents")
    docs_df = docs_df.select(
        "*", *(F.lit(column).alias(column) for column in CONFLICTING_COLUMNS)
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, source)
    if name == "packing":
        assert_rows(result_df.filter("piece = 0").select("doc_id"), zip(kept_ids))
    else:
        rows_by_id = {row.doc_id: row for row in docs_df.collect()}
        assert result_df.dtypes == docs_df.dtypes
        assert_rows(result_df, [rows_by_id[doc_id] for doc_id in kept_ids])
