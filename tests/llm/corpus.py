"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
import zlib
from collections.abc import Iterable, Sequence
from importlib.resources import files
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from stormsieve.llm.tokenizer import resolve_tokenizer_path
from stormsieve.sources.tables import create_literal_table

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "string",
            "lang": "string",
            "source": "string",
            "n_chars": "int64",
        }
    ),
    "benchmark": pa.schema({"item_id": "int64", "text": "string"}),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32"}),
}
TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: int, n_words: int, syllables: str = "th er on an re in ing ly st ou"
) -> str:
    """Generate random text from `syllables`, with several sentences per line."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = []
    for i in range(n_words):
        word = "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        separator = ".\n" if i % 36 == 35 else ". " if i % 9 == 8 else " "
        words.append((word.capitalize() if i % 9 == 0 else word) + separator)
    return "".join(words).rstrip(". \n") + "."


# Too large to fit in a single batch within a task.
LONG_TEXT = generate_text(1, 200_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12345 !!!",
    "Ünï  cödé\u00a0 wörds\u2003 \u3000 日本語。 e\u0301 J\u030c İ ſ ß 🙂🙂 \x1c \x00 end ",
    "it's  they're,\n\n <|endoftext|> <|ENDOFTEXT|>.  a.b,c;d:e!f?g 3.14 don't' ' s\r\n",
    "a" * 3000,
    "same line\nsame line\n\n\nsame line \n" + "la " * 40,
    generate_text(2, 60),
    generate_text(2, 60),
]


def create_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return create_literal_table(spark, enumerate(texts), "doc_id long, text string")


def write_corpus(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write corpus tables as Parquet. Rows may omit trailing columns; omitted tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_rows(source_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table as row tuples, without Spark."""
    return list(
        zip(
            *pq.read_table(f"{source_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_corpus_sql(source_dir: str, name: str) -> pa.Table:
    """Run one of the package's SQL statements in DuckDB against the tables in `source_dir`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
        sql_file = files("stormsieve.llm") / "sql" / f"{name}.sql"
        return pa.table(connection.sql(sql_file.read_text("utf-8")))


def is_in_fold(doc_id: int, fold: int, n_folds: int) -> bool:
    """Return whether `doc_id` hashes to the given fold."""
    return zlib.crc32(str(doc_id).encode()) % n_folds == fold


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    """Lowercase only the ASCII letters in `text`."""
    return (text or "").translate(TO_LOWER)


def load_reference_tokenizer(name: str) -> Tokenizer:
    """Load a tokenizer directly with the `tokenizers` library."""
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))
