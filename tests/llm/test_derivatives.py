"""Tests for WARC archives and their derivatives. All captures and corruption are synthetic."""

import base64
import gzip
import hashlib
import json
import zlib
from html.parser import HTMLParser

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from stormsieve.errors import MissingInputError
from stormsieve.llm import warc, web_pages
from stormsieve.llm.derivatives import (
    build_derivatives,
    derive_records,
    describe_derivatives,
)
from stormsieve.llm.warc import RECORDS_SCHEMA, Record, read_warc, write_warc
from stormsieve.llm.web_pages import BLOCK_TAGS, Page, Response
from stormsieve.sources.tables import create_literal_table
from tests.llm.corpus import LONG_TEXT, read_rows
from tests.support import assert_rows

HTML = b"<title>A &amp; B</title><p>One <a HREF='/x?a=1&amp;b'>two</a><script>'</p>'</script><br>3"
COMPRESSORS = {
    b"gzip": gzip.compress,
    b"deflate": lambda body: zlib.compress(body, wbits=-zlib.MAX_WBITS),
    b"br": lambda body: pa.compress(body, "brotli", asbytes=True),
    b"zstd": lambda body: pa.compress(body, "zstd", asbytes=True),
    b"gzip, br": lambda body: pa.compress(gzip.compress(body), "brotli", asbytes=True),
}


class VisibleTextParser(HTMLParser):
    """Extract a page's visible text using the standard library's HTML parser."""

    def __init__(self):
        super().__init__()
        self.lines, self.hidden = [""], False

    def handle_starttag(self, tag, attrs):
        self.handle_endtag(tag)
        self.hidden = tag in ("script", "style", "title")

    def handle_endtag(self, tag):
        self.hidden = False
        self.lines += [""] * (tag in BLOCK_TAGS)

    def handle_data(self, data):
        self.lines[-1] += "" if self.hidden else data


def sha1_digest(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_http_response(body, *headers):
    return b"\r\n".join(
        [b"HTTP/1.1 200 OK", *(headers or [b"Content-Type: text/html"]), b"", body]
    )


def build_response_record(record_id, block, uri="https://example.org/"):
    headers = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:test:{record_id}>"}
    return Record.of(
        headers | {"WARC-Date": "2020-02-02T02:02:02Z", "WARC-Target-URI": uri}, block
    )


def test_derivatives_are_linked_and_preserve_headers_and_digests(spark, tmp_path):
    block = build_http_response(
        HTML, b"content-type: TEXT/HTML", b"Set-Cookie: a", b"Set-Cookie: b,\r\n\tc"
    )
    header = b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:test:1>\r\nX-Crawler: own"
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(
        b"%b\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (header, len(block), block)
    )
    derived = build_derivatives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    conversion, metadata = describe_derivatives(derived).orderBy("warc_type").collect()

    assert (conversion.warc_type, conversion.content) == ("conversion", "One two\n3")
    assert (conversion.concurrent_to, metadata.concurrent_to) == (
        metadata.record_id,
        conversion.record_id,
    )
    for record in (conversion, metadata):
        assert (record.refers_to, record.source_payload_digest) == (
            "<urn:test:1>",
            sha1_digest(HTML),
        )
        assert record.block_digest == sha1_digest(record.content.encode())
    parsed_metadata = json.loads(metadata.content)
    assert ["X-Crawler", "own"] in parsed_metadata["warc_header"]
    assert parsed_metadata["http_header"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b, c"],
    ]
    assert (parsed_metadata["title"], parsed_metadata["links"]) == (
        "A & B",
        ["/x?a=1&b"],
    )


def test_records_round_trip_as_separate_gzip_members(spark, tmp_path):
    blocks = [b"", b"\r\n\r\nWARC/1.1\r\n\xff\x00", LONG_TEXT.encode()]
    records = [
        build_response_record(n, block, "https://é.example/\r\nWARC-Type: x")
        for n, block in enumerate(blocks)
    ]
    output_dir = tmp_path / "my crawl"
    write_warc(
        create_literal_table(spark, [*records, (None, b"x")], RECORDS_SCHEMA).coalesce(
            1
        ),
        str(output_dir),
    )
    assert_rows(read_warc(spark, str(output_dir)), records, RECORDS_SCHEMA)
    (file,) = output_dir.iterdir()
    first_member = zlib.decompressobj(31).decompress(file.read_bytes())
    assert first_member == f"{records[0].header}\r\n\r\n\r\n\r\n".encode()
    assert records[0].header.count("\nWARC-Type") == 1


def test_oversized_archive_is_repartitioned(spark, tmp_path, monkeypatch):
    records = [build_response_record(n, build_http_response(HTML)) for n in range(90)]
    for name, file_records in {"small": records[:3], "large": records[3:]}.items():
        content = b"".join(
            b"%b\r\n\r\n%b\r\n\r\n" % (header.encode(), block)
            for header, block in file_records
        )
        (tmp_path / f"{name}.warc").write_bytes(content)
    monkeypatch.setattr(warc, "LARGE_ARCHIVE_BYTES", len(content) - 1)
    actual = read_warc(spark, str(tmp_path))
    assert_rows(actual, records, RECORDS_SCHEMA)
    assert (
        max(
            size for _, size in actual.groupBy(F.spark_partition_id()).count().collect()
        )
        < 10
    )
    assert build_derivatives(spark, str(tmp_path)).count() == 2 * len(records)


def test_character_references_of_any_length_are_resolved():
    zero_padded, out_of_range = f"&#{'0' * 5000}65;", f"&#{'1' * 5000};"
    page = Page.parse(
        f"<a href='{out_of_range}'>{zero_padded}{out_of_range}&#000000000;&#66;"
    )
    assert (page.text, page.links) == ("A\ufffd\ufffdB", ("\ufffd",))


def test_derive_records_handles_edge_cases(spark):
    duplicate = build_response_record(1, build_http_response(b""), uri=None)
    records = [
        duplicate,
        duplicate,
        build_response_record(
            2, build_http_response(b"\x89PNG", b"Content-Type: image/png")
        ),
        (build_response_record(3, b"").header, None),
        build_response_record(4, build_http_response(f"<p>{LONG_TEXT}".encode())),
        Record.of({"WARC-Type": "request"}, b"GET / HTTP/1.1"),
        (None, b"x"),
    ]
    records_df = create_literal_table(
        spark, [(*record, 1) for record in records], f"{RECORDS_SCHEMA}, kind int"
    )
    derivatives = describe_derivatives(derive_records(records_df))
    sizes = derivatives.selectExpr(
        "refers_to", "if(warc_type = 'conversion', content_length, NULL)"
    )
    expected = [
        (1, 0),
        (1, None),
        (1, 0),
        (1, None),
        (2, None),
        (3, None),
        (4, len(LONG_TEXT)),
        (4, None),
    ]
    assert_rows(
        sizes, [(f"<urn:test:{record_id}>", size) for record_id, size in expected]
    )
    assert derivatives.select("record_id").distinct().count() == 6


def test_empty_directory_has_no_derivatives_and_missing_directory_raises(
    spark, tmp_path
):
    assert_rows(build_derivatives(spark, str(tmp_path)), [], RECORDS_SCHEMA)
    with pytest.raises(MissingInputError):
        read_warc(spark, str(tmp_path / "absent"))


def test_truncated_archive_raises_error_with_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 99\r\n\r\nshort")
    with pytest.raises(PythonException, match="cut.warc"):
        read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("body", "field", "content"),
    [
        (b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n", b"Transfer-Encoding: chunked", "abc"),
        (b"<p>already undone", b"Transfer-Encoding: chunked", "<p>already undone"),
        (gzip.compress(b"abc", mtime=0), b"Content-Encoding: gzip", "abc"),
        (b"not gzip", b"Content-Encoding: gzip", None),
        (b"\xe9", b"Content-Type: text/html; charset=ISO-8859-1", "é"),
        (
            b"<meta charset=cp1252>\x80",
            b"Content-Type: text/html",
            "<meta charset=cp1252>€",
        ),
        (b"\xc3\xa9\xff", b"Content-Type: text/html; charset=unheard-of", "é\ufffd"),
    ],
    ids=range(7),
)
def test_decodes_payload_encodings(body, field, content):
    assert Response.parse(build_http_response(body, field)).content() == content


@pytest.mark.parametrize("coding", COMPRESSORS)
def test_decompression_handles_truncation_and_enforces_size_limit(coding, monkeypatch):
    def decode_body(body):
        return Response.parse(
            build_http_response(body, b"Content-Encoding: " + coding)
        ).decoded()

    compressed = COMPRESSORS[coding](LONG_TEXT.encode())
    partial = decode_body(compressed[: len(compressed) // 2])
    assert LONG_TEXT.startswith(partial.text) and len(partial.text) > len(LONG_TEXT) / 3
    assert partial.problem == "body breaks off before its end"
    monkeypatch.setattr(web_pages, "LARGEST_BODY_BYTES", len(LONG_TEXT))
    assert decode_body(compressed) == web_pages.DecodedPayload(LONG_TEXT)
    monkeypatch.setattr(web_pages, "LARGEST_BODY_BYTES", len(LONG_TEXT) - 1)
    assert decode_body(compressed).text is None


def test_decodes_truncated_chunks_and_multi_member_gzip():
    chunked_header = b"Transfer-Encoding: chunked"
    gzip_header = b"Content-Encoding: gzip"
    compressed = gzip.compress(b"ab") + gzip.compress(b"cd")
    truncated = b"%x\r\n%b" % (len(compressed), compressed[:-8])
    assert (
        Response.parse(
            build_http_response(truncated, chunked_header, gzip_header)
        ).content()
        == "abcd"
    )
    assert (
        Response.parse(
            build_http_response(b"2\r\nab\r\n9\r\ncd", chunked_header)
        ).content()
        == "abcd"
    )
    assert (
        Response.parse(build_http_response(b"2020\r\na year", chunked_header)).content()
        == "2020\r\na year"
    )


def test_metadata_records_reason_for_skipped_or_incomplete_conversion(spark):
    gzip_headers = (b"Content-Type: text/html", b"Content-Encoding: gzip")
    blocks = [
        build_http_response(gzip.compress(HTML), *gzip_headers),
        build_http_response(gzip.compress(HTML)[:-8], *gzip_headers),
        build_http_response(b"Some text", *gzip_headers),
        build_http_response(gzip.compress(bytes(2**20)) * 257, *gzip_headers),
        build_http_response(b"\x89PNG", b"Content-Type: image/png"),
        b"no HTTP",
    ]
    records = create_literal_table(
        spark,
        [build_response_record(*block) for block in enumerate(blocks)],
        RECORDS_SCHEMA,
    )
    rows = describe_derivatives(derive_records(records)).orderBy("refers_to").collect()
    assert [row.content for row in rows if row.warc_type == "conversion"] == [
        "One two\n3"
    ] * 2
    complete, truncated, *skipped = (
        json.loads(row.content) for row in rows if row.warc_type == "metadata"
    )
    assert not {"conversion_incomplete", "conversion_skipped"} & set(complete)
    assert (truncated["title"], truncated["links"]) == (
        complete["title"],
        complete["links"],
    )
    assert truncated["conversion_incomplete"] == "body breaks off before its end"
    assert [metadata["conversion_skipped"] for metadata in skipped] == [
        "body cannot be decoded as gzip",
        "body inflates beyond 268435456 bytes",
        "media type is neither HTML nor plain text",
        "block is not an HTTP response",
    ]


def test_page_text_matches_stdlib_parser(sample_source):
    pages = [html for (html,) in read_rows(sample_source, "pages", "html")]
    for html in [*pages, "a < b <!-- <p> --> <i title='>'>c</i>d&nbsp;e<p>", ""]:
        parser = VisibleTextParser()
        parser.feed(html)
        parser.close()
        lines = (" ".join(line.split()) for line in parser.lines)
        assert Page.parse(html).text == "\n".join(filter(None, lines))


@pytest.mark.parametrize("unclosed", ["<a ", "<!--", "<script>", '<a b="', "<a ="])
def test_unclosed_markup_is_parsed_in_a_single_pass(unclosed):
    assert Page.parse("seen" + unclosed * 200_000).text == "seen"
