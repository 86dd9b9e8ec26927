"""Column helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stormsieve.llm.arrays import batch_ranges
from stormsieve.llm.workers import release_buffers, ship_package

ColumnValues = Sequence[np.ndarray | pa.Array | list]


def sanitize_text(name: str = "text") -> Column:
    """Return a text column as non-null, valid UTF-8, which downstream tasks rely on."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id` as a long, the sanitized `text`, and any extra columns."""
    return docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_cols
    )


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema. Tasks cannot parse DDL, so call on the driver."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., ColumnValues],
    schema: str,
    *input_cols: Column
) -> DataFrame:
    """Add the columns of `schema` (DDL), replacing existing columns with the same names.

    `compute` receives the input columns as Arrow arrays, in batches bounded by the byte size of the
    first one, and returns an array per new column. Only the input columns are serialized to Python.
    """
    ship_package(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def compute_in_batches(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for batch in batch_ranges(columns[0]):
            outputs = zip(
                compute(*(column[batch] for column in columns)), fields, strict=True
            )
            arrays = [pa.array(array, field.type) for array, field in outputs]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        release_buffers()
        return pa.concat_arrays(chunks)

    passthrough_cols = [
        quoted(name) for name in df.columns if name.lower() not in return_type.names
    ]
    # Unpacking with a generator keeps the optimizer from duplicating the UDF call in later filters.
    return df.select(
        *passthrough_cols,
        F.inline(F.array(F.arrow_udf(compute_in_batches, return_type)(*input_cols)))
    )


def quoted(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def wrap_original_row(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text`, and the row as an `original` struct, safe from name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("original"))


def restore_original_row(df: DataFrame) -> DataFrame:
    """Undo `wrap_original_row`. A non-null `edited` replaces the text and updates `n_chars`."""
    original = F.col("original")
    original_schema = df.schema["original"].dataType
    if "edited" in df.columns:
        for name, value in {
            "text": F.col("edited"),
            "n_chars": F.length("edited"),
        }.items():
            if name in original_schema.names:
                updated = F.coalesce(
                    value.cast(original_schema[name].dataType), F.col("original")[name]
                )
                original = original.withField(name, updated)
    return df.select(original.alias("original")).select("original.*")


def replace_spans(
    text: pa.Scalar, spans: Sequence[Sequence[int]], replacement: str
) -> str | None:
    """Substitute `replacement` for each run of overlapping spans. Return None if there are none.

    Spans are (start, end) offsets in code points and must be sorted by start.
    """
    if not spans:
        return None
    full_text, segments, cursor = text.as_py(), [], 0
    for start, end in spans:
        if start >= cursor:
            segments.append(full_text[cursor:start])
        cursor = max(cursor, end)
    return replacement.join([*segments, full_text[cursor:]])
