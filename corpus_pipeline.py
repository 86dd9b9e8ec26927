"""From raw documents to packed training sequences, in five stages.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Each
result is checkpointed to Parquet, so losing an executor never recomputes an earlier stage. Every
stage except the last preserves its input columns, regardless of their names, and all stages accept
an empty DataFrame.

Run it as `spark-submit corpus_pipeline.py <source folder> <output folder>`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormsieve.llm.decontamination import decontaminate
from stormsieve.llm.language import LanguageModel, keep_languages
from stormsieve.llm.near_duplicates import drop_near_duplicates
from stormsieve.llm.packing import assemble_sequences, split_into_pieces, pack
from stormsieve.llm.reports import LANGUAGE_PIECES, SEQUENCE_END_ID, WORD_TOKENIZER
from stormsieve.llm.secrets import Formats, extract_labelled_examples, redact_secrets
from stormsieve.llm.tables import read_corpus_table
from stormsieve.llm.tokenizer import resolve_tokenizer_path
from stormsieve.operators.sizing import repartition_if_small
from stormsieve.session import build_session
from stormsieve.sources.outputs import publishing, write_table
from stormsieve.sources.scratch import stored, workspace


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages labelled in `lang`.

    Texts that are null, empty or have no letters are dropped. Rows with a null `lang` are
    classified like any other row.
    """
    docs = repartition_if_small(docs)
    return keep_languages(
        docs, LanguageModel.fit(docs, resolve_tokenizer_path(LANGUAGE_PIECES))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest `doc_id` in each group.

    Rows with no words or a null id never match another row and are retained.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null and empty texts are retained.

    The coverage threshold is zero because the text around a test question often leaks its answer.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return decontaminate(repartition_if_small(docs), benchmark, max_coverage=0.0)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No rows are dropped, and clean rows are unchanged."""
    docs = repartition_if_small(docs)
    return redact_secrets(docs, Formats.learn(extract_labelled_examples(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids`, checksum and sequence position.

    A null or empty text produces one piece containing only the end-of-sequence id.
    """
    pieces = split_into_pieces(
        repartition_if_small(docs),
        resolve_tokenizer_path(WORD_TOKENIZER),
        SEQUENCE_END_ID,
    )
    packed = pack(pieces.withColumn("ids_crc32", F.crc32("ids")))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed pieces."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with workspace(spark, "corpus") as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return stored(last_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline and publish the `sequences` dataset to the output folder."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder in which to publish the sequences")
    args = parser.parse_args()
    spark = build_session()
    with publishing(spark, args.output) as output_dir:
        write_table(
            assemble_sequences(run(spark, args.source)), output_dir, "sequences"
        )


if __name__ == "__main__":
    main()
