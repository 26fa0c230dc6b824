"""Derive a metadata record and a plain-text record from each response in WARC (ISO 28500) web archives."""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    format_string,
    isnotnull,
    lit,
    lpad,
    octet_length,
    sha1,
    substring,
    to_json,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from stallbook.llm import frames
from stallbook.llm.web_pages import PayloadTooLarge, header, parse_page, split_message

_LINE_END = "\r\n"
# The base-32 alphabets used by Spark's `conv` and by RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
# The RFC 4122 UUID namespace for URLs.
_URL_NAMESPACE = bytes.fromhex("6ba7b8119dad11d180b400c04fd430c8")
_BYTES_PER_BATCH = 8 * 2**20
_HEADERS_ARROW_TYPE = pa.list_(pa.struct({"name": pa.string(), "value": pa.string()}))
_RESPONSE_ARROW_TYPE = pa.struct(
    dict.fromkeys(
        (
            "record_id",
            "target_uri",
            "date",
            "block_digest",
            "payload_digest",
            "status_line",
        ),
        pa.string(),
    )
    | {
        "warc_headers": _HEADERS_ARROW_TYPE,
        "http_headers": _HEADERS_ARROW_TYPE,
        "links": pa.list_(pa.string()),
    }
    | dict.fromkeys(("title", "text", "problem"), pa.string())
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per ``record``, with its ``file`` and zero-based ``position``.

    Each file is read whole by one task and can be up to 2 GB. For a corrupt or truncated file, the last row has a
    null record.
    """

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_type = pa.struct(
            {"file": pa.string(), "position": pa.int64(), "record": pa.binary()}
        )
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                for position, record in enumerate(_split_records(content.as_py())):
                    rows.append((file, position, record))
                    buffered_bytes += len(record or b"")
                    if buffered_bytes > _BYTES_PER_BATCH:
                        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split_files, "file string, position long, record binary")


def derive_records(records: DataFrame) -> DataFrame:
    """Replace each binary response ``record`` with a ``metadata`` record and a ``conversion`` record, as strings.

    The conversion record holds the page's plain text. The metadata record holds JSON with all of the response's WARC
    and HTTP headers in their original order, plus its digests, title and links. Both reference the response in
    ``WARC-Refers-To``, carry its date, URI and payload digest, and reference each other in ``WARC-Concurrent-To``.
    Their IDs are derived deterministically from the response's ID and digest, so task retries and duplicate rows
    produce identical records. No shuffle is required.

    In addition to ``record``, the output has ``warc_type``, ``record_id``, ``refers_to``, ``target_uri``,
    ``block_digest``, ``source_payload_digest``, ``content_length`` and ``problem``.

    A non-text or undecodable payload gets no conversion record, an empty payload gets an empty one, and long payloads
    are not truncated. ``problem`` reports corrupt data and digest mismatches; a mismatched digest is kept as declared.
    A null or unparseable record yields one row with only ``problem`` set. Non-response records are dropped.

    The only size limit protects task memory: a gzip or deflate payload that decompresses to more than 256 MiB
    (`web_pages.MAX_PAYLOAD_BYTES`) gets only a metadata record, and ``problem`` reports it as too large to convert.
    """
    response_col = frames.temp_column_name()
    type_col = frames.temp_column_name()
    response = col(response_col)

    @arrow_udf(from_arrow_type(_RESPONSE_ARROW_TYPE))
    def parse_responses(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_response(content.as_py() or b"") for content in contents],
            _RESPONSE_ARROW_TYPE,
        )

    warc_types = (
        when(response.isNull(), array())
        .when(response["record_id"].isNull(), array(lit(None)))
        .when(response["text"].isNull(), lit(["metadata"]))
        .otherwise(lit(["metadata", "conversion"]))
    )
    parsed_df = records.withColumn(
        response_col, parse_responses(col("record").cast("binary"))
    ).drop("record")
    is_conversion = col(type_col) == "conversion"
    block = when(is_conversion, response["text"]).when(
        ~is_conversion, to_json(response.dropFields("text"))
    )
    blocks = parsed_df.withColumn(type_col, explode(warc_types)).withColumns(
        {"warc_type": col(type_col), "record": block}
    )
    derived_df = blocks.withColumns(
        {
            "record_id": _derive_record_id(response, col(type_col)),
            "refers_to": response["record_id"],
            "target_uri": response["target_uri"],
            "block_digest": digest(col("record")),
            "source_payload_digest": response["payload_digest"],
            "content_length": octet_length("record").cast("long"),
            "problem": response["problem"],
        }
    )
    concurrent_type = when(is_conversion, "metadata").when(
        response["text"].isNotNull(), "conversion"
    )
    headers = {
        "WARC-Type": col("warc_type"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": response["date"],
        "WARC-Target-URI": col("target_uri"),
        "WARC-Refers-To": col("refers_to"),
        "WARC-Concurrent-To": _derive_record_id(response, concurrent_type),
        "WARC-Source-Payload-Digest": col("source_payload_digest"),
        "WARC-Block-Digest": col("block_digest"),
        "Content-Type": when(is_conversion, "text/plain; charset=utf-8").otherwise(
            "application/json"
        ),
    }
    return derived_df.withColumn("record", format_record(headers, col("record"))).drop(
        response_col, type_col
    )


def write_records(derived_df: DataFrame, path: str) -> None:
    """Write the output of `derive_records` to a new directory as gzipped WARC files, partitioned by ``warc_type``."""
    records = derived_df.where(isnotnull("warc_type")).select("warc_type", "record")
    records.write.partitionBy("warc_type").text(
        path, compression="gzip", lineSep=2 * _LINE_END
    )


def format_record(headers: dict[str, Column], block: Column) -> Column:
    """Serialize the non-null `headers`, the content length and `block` as a WARC record, without the two final CRLFs."""
    fields = headers | {"Content-Length": octet_length(block).cast("string")}
    head = concat_ws(
        _LINE_END,
        lit("WARC/1.1"),
        *[concat(lit(f"{key}: "), fields[key]) for key in fields],
    )
    return concat(head, lit(2 * _LINE_END), block)


def digest(content: Column) -> Column:
    """Return the WARC digest of `content`: ``sha1:`` followed by its Base32-encoded SHA-1 hash."""

    def to_base32(hex_digest: Column) -> Column:
        groups = [
            lpad(conv(substring(hex_digest, pos + 1, 10), 16, 32), 8, "0")
            for pos in range(0, 40, 10)
        ]
        return concat(
            lit("sha1:"), translate(concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)
        )

    # Bind the hash to a lambda argument so it is computed once rather than for each group of digits.
    return transform(array(sha1(content)), to_base32)[0]


def record_id(name: Column) -> Column:
    """Build a record ID from the version 5 UUID of `name`. Return null if `name` is null."""
    hex_digest = sha1(concat(lit(_URL_NAMESPACE), name.cast("binary")))

    def to_urn(digits: Column) -> Column:
        variant = translate(substring(digits, 17, 1), "0123456789abcdef", "89ab" * 4)
        groups = [
            substring(digits, pos, length)
            for pos, length in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
        ]
        urn = format_string(
            "<urn:uuid:%s-%s-5%s-%s%s-%s>", *groups[:3], variant, *groups[3:]
        )
        return when(digits.isNotNull(), urn)

    return transform(array(hex_digest), to_urn)[0]


def _derive_record_id(response: Column, warc_type: Column) -> Column:
    return record_id(
        concat(response["record_id"], response["block_digest"], lit("#"), warc_type)
    )


def _split_records(content: bytes) -> Iterator[bytes | None]:
    """Split a WARC file into records using each record's ``Content-Length``."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for version in filter(bytes.strip, stream):
            head = b"".join([version, *takewhile(bytes.strip, stream), b"\r\n"])
            length = int(header(split_message(head)[1], "content-length") or "")
            if not version.startswith(b"WARC/") or not 0 <= length < 2**31:
                raise ValueError("not a record")
            if len(block := stream.read(length)) < length:
                raise EOFError
            yield head + block
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def _parse_response(record: bytes) -> dict | None:
    version, headers, block = split_message(record)
    length = header(headers, "content-length") or ""
    if not (version.startswith("WARC/") and length.isdecimal() and len(length) < 20):
        return {"problem": "not a WARC record"}
    if header(headers, "warc-type") != "response":
        return None
    if not header(headers, "warc-record-id"):
        return {"problem": "no record id"}

    block = block[: int(length)]
    status_line, http_headers, payload = (
        split_message(block) if block.startswith(b"HTTP/") else (None, None, block)
    )
    response = {
        "status_line": status_line,
        "warc_headers": headers,
        "http_headers": http_headers,
    }
    response |= {
        key: header(headers, f"warc-{key.replace('_', '-')}")
        for key in ("record_id", "target_uri", "date")
    }
    problems = ["the block is cut off"] if len(block) < int(length) else []
    for part, content in (("block", block), ("payload", payload)):
        declared_digest = header(headers, f"warc-{part}-digest")
        response[f"{part}_digest"] = (
            declared_digest
            or "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()
        )
        if declared_digest and _has_digest_mismatch(declared_digest, content):
            problems.append(f"the {part} digest does not match")
    if status_line:
        try:
            response |= parse_page(http_headers, payload)._asdict()
        except PayloadTooLarge as error:
            problems.append(f"the payload is too large to convert: {error}")
        except ValueError as error:
            problems.append(f"the payload is damaged: {error}")
    return response | {"problem": "; ".join(problems) or None}


def _has_digest_mismatch(declared_digest: str, content: bytes) -> bool:
    """Return whether a Base32 or hex digest fails to match `content`. Unknown algorithms are not checked."""
    algorithm, _, expected = declared_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, content).digest()
    return expected.rstrip("=") not in (
        actual.hex(),
        base64.b32encode(actual).decode().lower().rstrip("="),
    )
