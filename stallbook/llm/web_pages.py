"""Parse a captured HTTP response: read its headers, decode its payload, and extract the page text and links."""

import html
import re
import zlib
from typing import NamedTuple

Headers = list[tuple[str, str]]

# Maximum decompressed payload size, so that a decompression bomb cannot exhaust a task's memory.
MAX_PAYLOAD_BYTES = 2**28
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE | re.ASCII)
# Each alternative consumes the rest of the page if left unclosed, so malformed markup also parses in linear time.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|template|noscript)(?=[\s/>])[^>]*+>?(.*?)(?:</\1\s*>|\Z)
           | (/?[a-z][^\s/>]*+|[!?])((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_LINK = re.compile(r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
# Block tags start a new line in the extracted text; table cell tags only separate words.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "li main nav ol option p pre section table tr ul".split()
)
_CELL_TAGS = frozenset({"td", "th"})


class PayloadTooLarge(ValueError):
    """The decompressed payload exceeds `MAX_PAYLOAD_BYTES`. No corruption was found up to the limit; the rest is unread."""


class Page(NamedTuple):
    """The title, visible text and links extracted from a payload."""

    title: str | None
    text: str | None
    links: list[str]


def split_message(message: bytes) -> tuple[str, Headers, bytes]:
    """Split a WARC record or HTTP message into its start line, headers (in their original order) and body."""
    head, *body = _BLANK_LINE.split(message, maxsplit=1)
    start_line, *header_lines = _FOLDED_LINE.sub(
        " ", head.decode(errors="replace")
    ).split("\n")
    fields = (line.partition(":") for line in header_lines)
    return (
        start_line.strip(),
        [(name.strip(), value.strip()) for name, colon, value in fields if colon],
        b"".join(body),
    )


def header(headers: Headers, name: str) -> str | None:
    """Return the first value of header `name`, or None if it is absent. `name` must be lowercase."""
    return next((value for key, value in headers if key.lower() == name), None)


def parse_page(headers: Headers, body: bytes) -> Page:
    """Parse an HTML or plain-text response into a `Page`. Other media types yield no text.

    Raises ValueError if the body is corrupt, and `PayloadTooLarge` if it exceeds the decompressed size limit.
    """
    content_type = header(headers, "content-type") or "text/html"
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in ("text/html", "application/xhtml+xml", "text/plain"):
        return Page(None, None, [])
    if "chunked" in (header(headers, "transfer-encoding") or "").lower():
        body = _decode_chunked_body(body)
    source = _decode(
        _decompress(body, (header(headers, "content-encoding") or "identity").lower()),
        content_type,
    )
    return Page(None, source, []) if media_type == "text/plain" else _parse_html(source)


def _decode_chunked_body(body: bytes) -> bytes:
    chunks, pos = [], 0
    while (
        size := int(
            body[pos : (data_start := body.index(b"\n", pos) + 1)].partition(b";")[0],
            16,
        )
    ) > 0:
        chunks.append(body[data_start : data_start + size])
        pos = body.index(b"\n", data_start + size) + 1
    return b"".join(chunks)


def _decompress(body: bytes, encoding: str) -> bytes:
    if encoding == "identity":
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content encoding {encoding}")
    # Adding 32 to the window bits makes zlib auto-detect zlib and gzip headers.
    decompressor = zlib.decompressobj(zlib.MAX_WBITS + 32)
    try:
        payload = decompressor.decompress(body, MAX_PAYLOAD_BYTES + 1)
    except zlib.error as error:
        raise ValueError(str(error)) from error
    if len(payload) > MAX_PAYLOAD_BYTES:
        raise PayloadTooLarge(f"it expands beyond {MAX_PAYLOAD_BYTES} bytes")
    if not decompressor.eof:
        raise ValueError("the compressed payload is cut off")
    return payload


def _decode(payload: bytes, content_type: str) -> str:
    """Decode using the header's charset, falling back to one declared at the top of the page, then to UTF-8."""
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        payload[:1024].decode("latin-1")
    )
    try:
        text = payload.decode(
            charset_match[1] if charset_match else "utf-8", errors="replace"
        )
        # Some Python codecs produce lone surrogates, which cannot be encoded as UTF-8.
        text.encode()
    except (LookupError, UnicodeError):
        text = payload.decode(errors="replace")
    return text.removeprefix("﻿")


def _parse_html(source: str) -> Page:
    leading_text, *parts = _MARKUP.split(source)
    title, lines, links = None, [[leading_text]], []
    for hidden_tag, content, tag, attributes, text in zip(*[iter(parts)] * 5):
        tag = (tag or "").lower()
        if tag.lstrip("/") in _BLOCK_TAGS:
            lines.append([])
        elif tag in _CELL_TAGS:
            lines[-1].append(" ")
        elif tag == "a" and (link := _LINK.search(attributes)):
            links.append(link[link.lastindex].strip().replace("&amp;", "&"))
        elif title is None and hidden_tag and hidden_tag.lower() == "title":
            title = _normalize_line(content)
        lines[-1].append(text)
    return Page(
        title,
        "\n".join(filter(None, (_normalize_line("".join(line)) for line in lines))),
        links,
    )


def _normalize_line(source: str) -> str:
    return " ".join(html.unescape(source).split())
