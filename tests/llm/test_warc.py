import base64
import gzip
import hashlib
import json
import uuid
import zlib
from pathlib import Path

import pytest

from stallbook.llm import warc, web_pages

# All pages and WARC records are synthetic; some are intentionally malformed.
HTML_PAGE = (
    '<!DOCTYPE html><title>Caf&eacute;</title><script>var t="</p>";</script><!-- <p>hidden -->'
    '<h1>One  <b>two</b></h1><p>1 < 2 &amp; <a title="a>b" href="/x?a=1&amp;b=2">más</a><br>end<td>cell'
)
EXPECTED_TEXT = "One two\n1 < 2 & más\nend cell"


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _make_response_record(
    name: str,
    payload: bytes,
    http_headers: str = "Content-Type: text/html",
    extra_warc_headers: str = "",
    kind="response",
):
    block = (
        f"HTTP/1.1 200 OK\r\nX-Tag: a\r\nX-Tag: b\r\n c\r\n{http_headers}\r\n\r\n".encode()
        + payload
    )
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{name}>\r\nWARC-Date: 2024-01-02T03:04:05Z\r\n"
        f"WARC-Target-URI: http://example.org/{name}\r\n{extra_warc_headers}Content-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block


def _derive_records(spark, records):
    df = spark.createDataFrame(
        [(record, 1, "x") for record in records],
        "record binary, kept int, problem string",
    )
    return warc.derive_records(df.coalesce(1))


def test_derived_records_are_linked_and_preserve_headers_and_digests(spark):
    source = _make_response_record("page", HTML_PAGE.encode())
    conversion, metadata = sorted(
        _derive_records(spark, [source]).collect(), key=lambda row: row.warc_type
    )

    for row, concurrent_row in ((conversion, metadata), (metadata, conversion)):
        warc_header, block = row.record.encode().split(b"\r\n\r\n", 1)
        headers = dict(
            line.split(": ", 1) for line in warc_header.decode().split("\r\n")[1:]
        )
        uuid_name = (
            f"<urn:page>{_digest(source[source.index(b'HTTP/') :])}#{row.warc_type}"
        )
        assert (
            headers["WARC-Record-ID"]
            == row.record_id
            == f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"
        )
        assert (headers["WARC-Refers-To"], headers["WARC-Concurrent-To"]) == (
            "<urn:page>",
            concurrent_row.record_id,
        )
        assert (headers["WARC-Date"], headers["WARC-Target-URI"]) == (
            "2024-01-02T03:04:05Z",
            "http://example.org/page",
        )
        assert (headers["WARC-Block-Digest"], int(headers["Content-Length"])) == (
            _digest(block),
            len(block),
        )
        assert headers["WARC-Source-Payload-Digest"] == _digest(HTML_PAGE.encode())
        assert (row.kept, row.problem) == (1, None)
    page_metadata = json.loads(block)
    assert conversion.record.endswith(f"\r\n\r\n{EXPECTED_TEXT}")
    assert [field["value"] for field in page_metadata["http_headers"]] == [
        "a",
        "b c",
        "text/html",
    ]
    assert page_metadata["warc_headers"][0] == {
        "name": "WARC-Type",
        "value": "response",
    }
    assert (page_metadata["title"], page_metadata["links"]) == ("Café", ["/x?a=1&b=2"])


def test_derive_records_handles_edge_cases(spark):
    compressed = gzip.compress(HTML_PAGE.encode("latin-1"))
    chunked = b"5;x\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    encoding_headers = "Content-Type: text/html; charset=ISO-8859-1\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip"
    records = [
        _make_response_record("coded", chunked, encoding_headers),
        _make_response_record("broken", chunked[:30], encoding_headers),
        _make_response_record("empty", b""),
        _make_response_record("long", b"<p>word" * 200_000),
        _make_response_record("image", b"\x89PNG", "Content-Type: image/png"),
        _make_response_record(
            "forged",
            b"a\xff",
            "Content-Type: text/plain; charset=none",
            "WARC-Payload-Digest: sha1:AAAA\r\n",
        ),
        _make_response_record("asked", b"", kind="request"),
        *[_make_response_record("twice", b"same")] * 2,
        b"junk",
        None,
    ]
    rows = _derive_records(spark, records).collect()
    text_by_name = {
        row.refers_to[5:-1]: row.record.split("\r\n\r\n")[1]
        for row in rows
        if row.warc_type == "conversion"
    }
    metadata_by_name = {
        row.refers_to[5:-1]: row for row in rows if row.warc_type == "metadata"
    }

    assert text_by_name == {
        "coded": EXPECTED_TEXT,
        "empty": "",
        "long": "\n".join(["word"] * 200_000),
        "forged": "a�",
        "twice": "same",
    }
    assert set(metadata_by_name) == {*text_by_name, "broken", "image"}
    assert {name for name, row in metadata_by_name.items() if row.problem} == {
        "broken",
        "forged",
    }
    assert metadata_by_name["forged"].source_payload_digest == "sha1:AAAA"
    assert rows.count(metadata_by_name["twice"]) == 2
    assert [(row.record, row.problem) for row in rows if not row.warc_type] == [
        (None, "not a WARC record")
    ] * 2
    assert _derive_records(spark, []).collect() == []


@pytest.mark.parametrize(
    ("encoding", "compress"), [("gzip", gzip.compress), ("deflate", zlib.compress)]
)
def test_oversized_and_truncated_payloads_report_distinct_errors(
    spark, encoding, compress
):
    compressed = compress(b"a" * (web_pages.MAX_PAYLOAD_BYTES + 1), 1)
    http_headers = f"Content-Type: text/plain\r\nContent-Encoding: {encoding}"
    rows = _derive_records(
        spark,
        [
            _make_response_record("large", compressed, http_headers),
            _make_response_record("cut", compressed[:100], http_headers),
        ],
    ).collect()

    assert [(row.warc_type, row.problem) for row in rows] == [
        (
            "metadata",
            "the payload is too large to convert: it expands beyond 268435456 bytes",
        ),
        ("metadata", "the payload is damaged: the compressed payload is cut off"),
    ]


def test_payload_at_size_limit_is_not_truncated():
    compressed = gzip.compress(b"a" * web_pages.MAX_PAYLOAD_BYTES, 1)
    page = web_pages.parse_page(
        [("Content-Type", "text/plain"), ("Content-Encoding", "gzip")], compressed
    )

    assert len(page.text) == web_pages.MAX_PAYLOAD_BYTES


def test_warc_file_round_trip(spark, tmp_path, output):
    records = [
        _make_response_record(name, b"<p>a\r\n\r\nWARC/1.0\r\n" + name.encode())
        for name in "abc"
    ]
    (tmp_path / "crawl").mkdir()
    gzip_members = [gzip.compress(record + b"\r\n\r\n") for record in records[:2]]
    (tmp_path / "crawl" / "1.warc.gz").write_bytes(b"".join(gzip_members))
    (tmp_path / "crawl" / "2.warc").write_bytes(
        records[2] + b"\r\n\r\n" + records[0][:-3]
    )
    source_df = warc.read_records(spark, str(tmp_path / "crawl"))
    derived_df = warc.derive_records(source_df)
    warc.write_records(derived_df, output)

    assert [row.record for row in sorted(source_df.collect())] == [*records, None]
    assert sorted(path.name for path in Path(output).glob("warc*")) == [
        "warc_type=conversion",
        "warc_type=metadata",
    ]
    assert sorted(
        row.record.decode() for row in warc.read_records(spark, output).collect()
    ) == sorted(row.record for row in derived_df.collect() if row.record)


@pytest.mark.parametrize("opening", ["<!--", "<script>", "<a href='", "<a ", "<title>"])
def test_unclosed_markup_parses_in_linear_time(opening):
    assert web_pages.parse_page([], b"seen" + opening.encode() * 100_000).text == "seen"
