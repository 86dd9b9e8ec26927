"""Parse captured HTTP responses and extract the text, title and links from HTML pages."""

import html
import re
import zlib
from dataclasses import dataclass

import pyarrow as pa

from stormsieve.llm.warc import parse_fields

# A body that decompresses to more than this is treated as a decompression bomb.
LARGEST_BODY_BYTES = 2**28
ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}
GZIP_MAGIC = b"\x1f\x8b"
HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
STRICT_CHUNK_SIZE_PATTERN = re.compile(rb"[0-9a-fA-F]+ *(?:;[^\n]*)?\r\n")
CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
CHARSET_SEARCH_BYTES = 1024

# Matches comments, non-rendered elements and tags in a single pass. As in a browser, unclosed
# markup extends to the end of the page, so no part of the input is scanned twice.
MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|template|noscript)(?![\w-])[^>]*+>?(.*?)(?:</\1[^>]*+>?|\Z)
        |/?([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)>?
        |[!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
LINK_PATTERN = re.compile(
    r"""\shref\s*=\s*(?:"([^"]*)|'([^']*)|(\S+))""", re.IGNORECASE
)
# Matches a decimal character reference with more digits than any code point. Truncating it to its
# first eight significant digits does not change how it is unescaped.
LONG_CHAR_REFERENCE_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# The HTML elements that start a new line.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br dd details div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table td th tr
    ul""".split()
)


@dataclass(frozen=True)
class DecodedPayload:
    """The decoded text of a payload. If it is truncated or None, `problem` gives the reason."""

    text: str | None
    problem: str | None = None


@dataclass(frozen=True)
class Response:
    """An HTTP response with its status line, header fields and raw payload."""

    status: str
    fields: list[tuple[str, str]]
    payload: bytes

    @classmethod
    def parse(cls, block: bytes) -> "Response | None":
        """Parse the response in a WARC record block, or return None if the block is not HTTP."""
        if not block.startswith(b"HTTP/"):
            return None
        raw_header, *payload = HEADER_END_PATTERN.split(block, maxsplit=1)
        header = raw_header.decode("latin-1")
        return cls(
            header.partition("\n")[0].strip(), parse_fields(header), b"".join(payload)
        )

    def field(self, name: str) -> str:
        """Return the first value of a header field in lower case, or an empty string if absent."""
        return next(
            (value.lower() for key, value in self.fields if key.lower() == name), ""
        )

    def content(self) -> str | None:
        """Return the payload as text, or None if it cannot be decoded."""
        return self.decoded().text

    def decoded(self) -> DecodedPayload:
        """Decode chunked transfer encoding and any sequence of gzip, deflate, br and zstd.

        A truncated payload is decoded as far as possible. The text is None if the payload cannot
        be decoded or decompresses to more than `LARGEST_BODY_BYTES`. The charset is read from the
        Content-Type header, then from the start of the page, and defaults to UTF-8.
        """
        declared_codings = self.field("content-encoding").replace(",", " ").split()
        codings = [coding for coding in declared_codings if coding != "identity"]
        body, is_complete = self.payload, True
        if "chunked" in self.field("transfer-encoding"):
            body, is_complete = _decode_chunked(body, compressed=bool(codings))
        while codings and body:
            coding = codings.pop()
            body, reached_eof = (_decompress if coding in ARROW_CODECS else _inflate)(
                body, coding
            )
            if len(body) > LARGEST_BODY_BYTES:
                return DecodedPayload(
                    None, f"body inflates beyond {LARGEST_BODY_BYTES} bytes"
                )
            if not (body or reached_eof):
                return DecodedPayload(None, f"body cannot be decoded as {coding}")
            is_complete &= reached_eof
        charset_match = CHARSET_PATTERN.search(
            b"%b %b"
            % (self.field("content-type").encode(), body[:CHARSET_SEARCH_BYTES])
        )
        try:
            text = body.decode(
                charset_match[1].decode() if charset_match else "utf-8", "replace"
            )
        except (LookupError, UnicodeError):
            text = body.decode("utf-8", "replace")
        text = text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
        return DecodedPayload(
            text, None if is_complete else "body breaks off before its end"
        )


@dataclass(frozen=True)
class Page:
    """The visible text (one line per block element), title and link targets of an HTML page."""

    text: str
    title: str | None = None
    links: tuple[str, ...] = ()

    @classmethod
    def parse(cls, source: str) -> "Page":
        """Parse HTML, tolerating malformed markup."""
        parts = MARKUP_PATTERN.split(source)
        lines, titles, links = [[parts[0]]], [], []
        for hidden_tag, content, tag, attributes, text in zip(*[iter(parts[1:])] * 5):
            tag_name = (hidden_tag or tag or "").lower()
            if tag_name in BLOCK_TAGS:
                lines.append([])
            elif tag_name == "title":
                titles.append(_normalise_text(content))
            elif tag_name == "a" and (href_match := LINK_PATTERN.search(attributes)):
                links.append(_unescape_html(href_match[href_match.lastindex]))
            if text:
                lines[-1].append(text)
        normalised = (_normalise_text("".join(line)) for line in lines if line)
        return cls(
            "\n".join(filter(None, normalised)),
            titles[0] if titles else None,
            tuple(links),
        )


def _normalise_text(text: str) -> str:
    """Unescape character references, then trim and collapse whitespace."""
    text = _unescape_html(text).strip()
    return text if text.isprintable() and "  " not in text else " ".join(text.split())


def _unescape_html(text: str) -> str:
    """Unescape character references, including those that exceed Python's integer digit limit."""
    return (
        html.unescape(LONG_CHAR_REFERENCE_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )


def _decode_chunked(body: bytes, compressed: bool) -> tuple[bytes, bool]:
    """Decode chunked transfer encoding, returning the data and whether it is complete.

    Some crawlers dechunk the body but keep the header. Such a body is returned unchanged.
    """
    chunks, offset, is_chunked = [], 0, compressed
    while offset < len(body) and (size_match := CHUNK_SIZE_PATTERN.match(body, offset)):
        offset = size_match.end() + int(size_match[1], 16)
        if offset == size_match.end():
            return b"".join(chunks), True
        chunks.append(body[size_match.end() : offset])
        # A line of plain text can look like a chunk size, so require a CRLF at the declared end.
        is_chunked |= body[offset : offset + 2] == b"\r\n"
    if (
        is_chunked
        and STRICT_CHUNK_SIZE_PATTERN.match(body)
        and b"\n" not in body[offset + 2 :]
    ):
        return b"".join(chunks), False
    return body, True


def _inflate(body: bytes, coding: str) -> tuple[bytes, bool]:
    """Decompress gzip, zlib or raw deflate, returning the data and whether it is complete."""
    for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        content, remaining = bytearray(), body
        try:
            while True:
                decompressor = zlib.decompressobj(wbits)
                content += decompressor.decompress(
                    remaining, LARGEST_BODY_BYTES + 1 - len(content)
                )
                remaining = decompressor.unused_data
                if len(content) > LARGEST_BODY_BYTES or not remaining.startswith(
                    GZIP_MAGIC
                ):
                    break
        except zlib.error:
            if content:
                return content, False
            continue
        # Raw deflate has no magic bytes, so arbitrary data can look like a truncated stream.
        if decompressor.eof or wbits > 0 or coding == "deflate":
            return content, decompressor.eof
    return b"", False


def _decompress(body: bytes, coding: str) -> tuple[bytes, bool]:
    """Decompress Brotli or Zstandard, returning the data and whether it is complete."""
    content = bytearray()
    # A failed read discards its output, so retry that range with smaller reads.
    for read_size in (2**16, 2**8, 1):
        with pa.CompressedInputStream(
            pa.BufferReader(body), ARROW_CODECS[coding]
        ) as stream:
            try:
                stream.read(len(content))
                while len(content) <= LARGEST_BODY_BYTES and (
                    chunk := stream.read(read_size)
                ):
                    content += chunk
            except OSError:
                continue
        return content, True
    return content, False
