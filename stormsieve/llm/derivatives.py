"""Generate a metadata record and a plain-text record for each response in a web crawl.

Both reference the source response in `WARC-Refers-To` and keep its target URI and date. Its digests
are stored as `WARC-Refers-To-Block-Digest` and `WARC-Refers-To-Payload-Digest`, and are computed if
the crawler omitted them. The metadata block is JSON containing all WARC and HTTP header fields of
the response in order, plus the page title and links. Record IDs are derived from the response, so
reruns and task retries write identical records. Only oversized archives are shuffled.
"""

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormsieve.llm.warc import (
    RECORDS_SCHEMA,
    Record,
    digest,
    from_batches,
    header_field,
    parse_fields,
    read_warc,
    to_batches,
    write_warc,
)
from stormsieve.llm.web_pages import Page, Response
from stormsieve.llm.workers import ship_package
from stormsieve.sources.outputs import publishing

HTML_TYPES = ("text/html", "application/xhtml+xml")


def build_derivatives(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Publish derivatives of the archives in `input_dir` under `output`, then read them back.

    The output files are `records/metadata-*.warc.gz` and `records/conversion-*.warc.gz`.
    """
    with publishing(spark, output) as output_dir:
        write_warc(derive_records(read_warc(spark, input_dir)), f"{output_dir}/records")
    return read_warc(spark, f"{output_dir}/records")


def derive_records(records: DataFrame) -> DataFrame:
    """Return the `header` and `block` of the derivatives of all response records.

    Every response produces a metadata record. An HTML or plain-text response, even an empty one,
    also produces a conversion record, and the two reference each other in `WARC-Concurrent-To`.
    A null block is treated as empty, and therefore as non-HTTP. Other record types and null headers
    are skipped, missing fields are omitted, duplicate responses produce duplicate derivatives, and
    extra columns are ignored.

    A truncated compressed or chunked body is partially converted and flagged in the metadata with
    `conversion_incomplete`. Conversion is skipped if the body cannot be decoded or decompresses to
    more than 256 MiB, which is treated as a decompression bomb. Whenever conversion is skipped,
    the metadata records the reason in `conversion_skipped`.
    """

    def derive_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_batches(
            derived
            for record in from_batches(batches)
            for derived in _generate_derivatives(record)
        )

    ship_package(records.sparkSession)
    responses = records.filter(F.lower(F.trim(header_field("WARC-Type"))) == "response")
    return responses.select("header", "block").mapInArrow(
        derive_partition, RECORDS_SCHEMA
    )


def describe_derivatives(records: DataFrame) -> DataFrame:
    """Flatten derivative records into a table, with each block cast to a `content` string."""
    fields = {
        "record_id": "WARC-Record-ID",
        "warc_type": "WARC-Type",
        "refers_to": "WARC-Refers-To",
        "concurrent_to": "WARC-Concurrent-To",
        "target_uri": "WARC-Target-URI",
        "source_payload_digest": "WARC-Refers-To-Payload-Digest",
        "block_digest": "WARC-Block-Digest",
    }
    return records.select(
        *(header_field(field).alias(name) for name, field in fields.items()),
        F.octet_length("block").cast("long").alias("content_length"),
        F.col("block").cast("string").alias("content"),
    )


def _generate_derivatives(source: Record) -> Iterator[Record]:
    fields = parse_fields(source.header)
    headers = {name.lower(): value for name, value in reversed(fields)}
    response = Response.parse(source.block)
    page, error = _extract_page(response)
    payload = response.payload if response else source.block
    common_headers = {
        "WARC-Date": headers.get("warc-date"),
        "WARC-Target-URI": headers.get("warc-target-uri"),
        "WARC-Refers-To": headers.get("warc-record-id"),
        "WARC-Refers-To-Block-Digest": headers.get("warc-block-digest")
        or digest(source.block),
        "WARC-Refers-To-Payload-Digest": headers.get("warc-payload-digest")
        or digest(payload),
    }
    metadata = {"warc_header": fields, "payload_length": len(payload)}
    if response:
        metadata |= {"http_status": response.status, "http_header": response.fields}
    if page:
        metadata |= {"title": page.title, "links": page.links}
    if error:
        metadata["conversion_incomplete" if page else "conversion_skipped"] = error

    source_key = " ".join(map(str, common_headers.values()))
    warc_types = ("metadata", "conversion") if page else ("metadata",)
    ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_type} {source_key}').urn}>"
        for warc_type in warc_types
    }

    def build_record(
        warc_type: str, concurrent_type: str, content_type: str, content: str
    ) -> Record:
        record_headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": ids[warc_type],
            "WARC-Concurrent-To": ids.get(concurrent_type),
        }
        return Record.of(
            record_headers | common_headers | {"Content-Type": content_type},
            content.encode(errors="replace"),
        )

    yield build_record(
        "metadata", "conversion", "application/json", json.dumps(metadata)
    )
    if page:
        yield build_record(
            "conversion", "metadata", "text/plain; charset=utf-8", page.text
        )


def _extract_page(response: Response | None) -> tuple[Page | None, str | None]:
    """Return the parsed page and, if it is missing or truncated, the reason."""
    if response is None:
        return None, "block is not an HTTP response"
    media_type = response.field("content-type").partition(";")[0].strip()
    if media_type not in (*HTML_TYPES, "text/plain"):
        return None, "media type is neither HTML nor plain text"
    decoded = response.decoded()
    if (text := decoded.text) is None:
        return None, decoded.problem
    return Page.parse(text) if media_type in HTML_TYPES else Page(text), decoded.problem
