"""Parse log lines of the form `<risk> <index>:<value> <index>:<value> ...`.

Spark's `libsvm` source rejects unsorted or duplicate indices and extra tokens, all of which occur
in real logs, so the lines are parsed with column expressions:

- Tokens are space-delimited. Feature tokens without a colon are ignored, as is any text from a
  token's second colon onward. Indices are strings, so `01` and `1` are distinct.
- Duplicate indices keep their last value. A value of `nan` marks the feature as missing.
- A line is malformed if its risk score or any of its values is neither a number nor `nan`.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stormsieve.errors import MalformedLineError
from stormsieve.functions.numeric import flag
from stormsieve.functions.sparse import entries, summary_features, deduplicate_entries
from stormsieve.functions.sparse_batches import parse_batch
from stormsieve.functions.text import to_number, trim
from stormsieve.operators.ordered import with_running_totals
from stormsieve.operators.sizing import repartition_if_small
from stormsieve.sources.outputs import publishing, write_table
from stormsieve.sources.tables import read_table

# Lines with a risk score at or above this threshold are labelled malware.
RISK_THRESHOLD = 0.30
NAN_PATTERN = r"(?i)\A[ \t\r\n]*nan[ \t\r\n]*\z"
# Fast path for well-formed lines whose numbers are too short to overflow. Nearly all lines match
# and skip per-token validation.
SHORT_NUMBER_PATTERN = r"[+-]?(?:\d{1,15}(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d\d?)?"
SIMPLE_LINE_PATTERN = rf"^[ \t]*+{SHORT_NUMBER_PATTERN}(?: [^ :]*(?::{SHORT_NUMBER_PATTERN}(?::[^ ]*)?)?)*+[\t\r]*\z"
TOKEN_INDEX_PATTERN = r" ([^ :]*):"
TOKEN_VALUE_PATTERN = r":([^ :]*)[^ ]*"
RECORD_SCHEMA = "label int, apis array<string>, counts array<double>"
IDS_PER_WORD = 64


def first_parse_error() -> Column:
    """Return the `reason` and `bad_token` of a line's first parse error, or null if it has none."""

    def token_error(token: Column, position: Column) -> Column:
        value = F.split_part(token, F.lit(":"), F.lit(2))
        number = F.when(position == 0, token).when(token.contains(":"), value)
        reason = F.when(position == 0, "bad_risk").otherwise("bad_value")
        is_invalid = to_number(number).isNull() & ~number.rlike(NAN_PATTERN)
        return F.when(
            is_invalid, F.struct(reason.alias("reason"), token.alias("bad_token"))
        )

    line = F.col("raw_line")
    errors = F.array_compact(F.transform(F.split(trim(line), " "), token_error))
    return F.when(~line.rlike(SIMPLE_LINE_PATTERN), F.get(errors, 0))


def is_blank() -> Column:
    """Check whether a line is empty or contains only whitespace."""
    return trim(F.col("raw_line")) == ""


def is_well_formed() -> Column:
    """Check whether a line can be parsed. Blank lines are not well-formed."""
    return first_parse_error().isNull()


def is_malformed() -> Column:
    """Check whether a line is non-blank and cannot be parsed."""
    return ~is_well_formed() & ~is_blank()


def risk_label(threshold: float = RISK_THRESHOLD) -> Column:
    """Return 1 if a line's risk score is at least `threshold`, or 0 if it is lower or `nan`."""
    risk = F.substring_index(trim(F.col("raw_line")), " ", 1).try_cast("double")
    return flag(F.nanvl(risk, F.lit(None)) >= threshold)


def parse_lines(
    lines: DataFrame, threshold: float = RISK_THRESHOLD, batched: bool = False
) -> DataFrame:
    """Parse well-formed lines into records with a `label`, keeping all columns but `raw_line`.

    `batched` gives the same result faster, but requires Python workers and prevents column pruning.
    """
    if batched:
        return _parse_in_batches(repartition_if_small(lines), threshold)
    output_columns = [*lines.drop("raw_line").columns, "label"]
    indices = F.regexp_extract_all("raw_line", F.lit(TOKEN_INDEX_PATTERN))
    values = F.regexp_extract_all("raw_line", F.lit(TOKEN_VALUE_PATTERN)).try_cast(
        "array<double>"
    )
    tokens = F.col("tokens")
    # Adding 0.0 normalizes -0.0 to 0.0, so equal values have the same string form and hash.
    normalized_tokens = F.transform(
        F.filter(tokens, lambda token: ~F.isnan(token["value"])),
        lambda token: token.withField("value", token["value"] + 0.0),
    )
    has_zero_or_nan = F.array_contains("values", 0.0) | F.array_contains(
        "values", math.nan
    )
    return (
        repartition_if_small(lines)
        .filter(is_well_formed())
        .withColumns(
            {"label": risk_label(threshold), "indices": indices, "values": values}
        )
        .withColumn("tokens", deduplicate_entries(F.col("indices"), F.col("values")))
        .withColumn(
            "tokens", F.when(has_zero_or_nan, normalized_tokens).otherwise(tokens)
        )
        .select(
            *output_columns,
            tokens["key"].alias("apis"),
            tokens["value"].alias("counts"),
        )
    )


def _parse_in_batches(lines: DataFrame, threshold: float) -> DataFrame:
    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (parse_batch(batch, threshold) for batch in batches)

    schema = StructType(
        [*lines.drop("raw_line").schema, *StructType.fromDDL(RECORD_SCHEMA)]
    )
    return lines.withColumn("raw_line", F.make_valid_utf8("raw_line")).mapInArrow(
        parse_partition, schema
    )


def read_parsed_lines(
    spark: SparkSession, source: str, batched: bool = False
) -> DataFrame:
    """Read the `log_lines` table and parse its well-formed lines into records."""
    return parse_lines(read_table(spark, source, "log_lines"), batched=batched)


def explode_features(records: DataFrame, *kept: str) -> DataFrame:
    """Explode records into (`feature_index`, `feature_value`) rows with the `kept` columns."""
    pairs = F.inline(entries(F.col("apis"), F.col("counts")))
    return records.select(*kept, pairs.alias("feature_index", "feature_value"))


def summarize_files(lines: DataFrame) -> DataFrame:
    """Count the total, blank, malformed, parsed and malware-labelled lines in each file."""
    status = (
        F.when(is_well_formed(), "parsed")
        .when(is_blank(), "blank")
        .otherwise("malformed")
    )
    return (
        lines.select("file_name", status.alias("kind"), risk_label().alias("label"))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            *(
                F.count_if(F.col("kind") == name).alias(f"n_{name}")
                for name in ("blank", "malformed", "parsed")
            ),
            F.count_if((F.col("kind") == "parsed") & (F.col("label") == 1)).alias(
                "n_malware"
            ),
        )
    )


class LineAudit:
    """Count log lines and locate the malformed ones in a single pass.

    Numbering every line would require a full sort. Instead, each range of 64 line ids is aggregated
    into a bitmap word, and a line's number is the count of its file's set bits through its own.
    """

    def __init__(self, lines: DataFrame) -> None:
        line_bit = F.expr(f"shiftleft(1L, int(pmod(line_id, {IDS_PER_WORD})))")
        word_start = (F.col("line_id") - F.pmod("line_id", IDS_PER_WORD)).alias("word")
        words = lines.groupBy("file_name", word_start).agg(
            F.count("*").alias("n"),
            F.bit_or(line_bit).alias("bits"),
            F.collect_list(
                F.when(is_malformed(), F.struct("line_id", "raw_line"))
            ).alias("bad"),
        )
        self._words = with_running_totals(words, ["file_name"], ["word"], ["n"])

    def n_lines(self) -> int:
        """Return the total line count, including blank lines."""
        return self._words.agg(F.sum("n")).first()[0] or 0

    def malformed(self) -> DataFrame:
        """Return each malformed line with its line number, error reason and invalid token."""
        lower_bits_mask = F.expr(f"~shiftleft(-1L, int(pmod(line_id, {IDS_PER_WORD})))")
        line_no = (
            F.col("n_before")
            + F.bit_count(F.col("bits").bitwiseAND(lower_bits_mask))
            + 1
        )
        return (
            self._words.select("file_name", "bits", "n_before", F.inline("bad"))
            .withColumns({"line_no": line_no, "fault": first_parse_error()})
            .select("line_id", "file_name", "line_no", "fault.*", "raw_line")
        )

    def require_well_formed(self) -> None:
        """Raise `MalformedLineError` for the first malformed line, if any."""
        if line := self.malformed().orderBy("file_name", "line_no").first():
            raise MalformedLineError(
                f"Line {line.line_no} of {line.file_name} is malformed: "
                f"{line.reason} in {line.bad_token!r}."
            )


def parse_sparse_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per well-formed line and feature, with the line's label."""
    return explode_features(read_parsed_lines(spark, source), "line_id", "label")


def line_footprints(spark: SparkSession, source: str) -> DataFrame:
    """Return the label, total API calls and distinct API count for each well-formed line."""
    records = read_parsed_lines(spark, source).select("line_id", "label", "counts")
    return records.withColumns(summary_features(F.col("counts"))).drop("counts")


def quarantine_malformed_lines(
    spark: SparkSession, source: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write malformed lines to `quarantine` and return it. If `strict`, raise on the first one."""
    audit = LineAudit(read_table(spark, source, "log_lines"))
    if strict:
        audit.require_well_formed()
    with publishing(spark, output) as folder:
        return write_table(audit.malformed(), folder, "quarantine")
