"""Decode file contents into rows of string cells, the only ingestion step that Spark cannot do natively.

Each task decodes the files in its partition and streams their rows in small chunks that include the file's header.
Column mapping, type casting and validation are handled downstream by Spark expressions.
"""

import csv
import io
import posixpath
import sys
import zipfile
import zlib
from collections.abc import Iterator, Mapping
from itertools import batched, chain, islice, repeat
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Cell values that are treated as null.
NULL_TEXTS = frozenset({"", "NA", "N/A", "null"})

_ROWS_PER_CHUNK = 64
_CHUNKS_PER_BATCH = 128
_XML_BLOCK_BYTES = 64 * 1024
_CELLS_TYPE = pa.list_(pa.string())
_CHUNK_ARROW_SCHEMA = pa.schema(
    {
        "header_row": pa.int32(),
        "header": _CELLS_TYPE,
        "records": pa.list_(pa.struct({"row_no": pa.int64(), "cells": _CELLS_TYPE})),
        "error": pa.string(),
    }
)
_CHUNK_DDL = "header_row int, header array<string>, records array<struct<row_no: bigint, cells: array<string>>>, error string"
_DECODE_ERRORS = (
    ValueError,
    LookupError,
    EOFError,
    OSError,
    RuntimeError,
    csv.Error,
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
)

NumberedRows = Iterator[tuple[int, list[str | None]]]
# Candidate row numbers for a feed's header, and the marker text that identifies it.
HeaderRule = tuple[tuple[int, ...], str]


def decode(files: DataFrame, header_rules: Mapping[str, HeaderRule]) -> DataFrame:
    """Replace each file's ``content`` with chunks of its non-blank rows. Also requires ``file_path`` and ``feed``.

    Every file yields at least one chunk. A corrupt file yields one with an ``error``, possibly after valid chunks.
    """

    def decode_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        chunks = (
            (index, chunk)
            for index, (path, feed, content) in enumerate(
                zip(batch["file_path"], batch["feed"], batch["content"])
            )
            for chunk in decode_file_chunks(
                path.as_py(), content.as_py(), header_rules[feed.as_py()]
            )
        )
        for chunk_batch in batched(chunks, _CHUNKS_PER_BATCH):
            metadata = batch.drop_columns("content").take(
                [index for index, _ in chunk_batch]
            )
            decoded = pa.RecordBatch.from_pylist(
                [chunk for _, chunk in chunk_batch], _CHUNK_ARROW_SCHEMA
            )
            yield pa.record_batch(
                metadata.columns + decoded.columns,
                metadata.column_names + decoded.column_names,
            )

    schema = f"{files.drop('content').schema.toDDL()}, {_CHUNK_DDL}"
    return files.mapInArrow(
        lambda batches: chain.from_iterable(map(decode_batch, batches)), schema
    )


def decode_file_chunks(
    path: str, content: bytes, header_rule: HeaderRule
) -> Iterator[dict]:
    """Yield the decoded chunks of one file, with row numbers relative to the header."""
    try:
        if not content:
            raise ValueError("the file is empty")
        rows = (
            _iter_csv_rows(content)
            if path.endswith(".csv")
            else _iter_sheet_rows(content)
        )
        rows = (
            (row_no, [None if cell in NULL_TEXTS else cell for cell in cells])
            for row_no, cells in rows
        )
        header_row, header, rows = _find_header(rows, *header_rule)
        records = ((row_no - header_row, cells) for row_no, cells in rows if any(cells))
        while True:
            chunk_records = list(islice(records, _ROWS_PER_CHUNK))
            yield {"header_row": header_row, "header": header, "records": chunk_records}
            if len(chunk_records) < _ROWS_PER_CHUNK:
                return
    except _DECODE_ERRORS as error:
        yield {"error": f"{type(error).__name__}: {error}"}


def _find_header(
    rows: NumberedRows, candidates: tuple[int, ...], marker: str
) -> tuple[int, list, NumberedRows]:
    last_candidate = candidates[-1]
    for row_no, cells in rows:
        if row_no == last_candidate or (row_no in candidates and marker in cells):
            return row_no, cells, rows
        if row_no > last_candidate:
            return last_candidate, [], chain([(row_no, cells)], rows)
    return last_candidate, [], rows


def _iter_csv_rows(content: bytes) -> NumberedRows:
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    stream = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline="")
    column_count, reached_eof = None, False

    def iter_lines() -> Iterator[str]:
        nonlocal reached_eof
        yield from stream
        reached_eof = True

    for row_no, cells in enumerate(
        filter(None, csv.reader(iter_lines(), delimiter=";")), 1
    ):
        # The reader only requests another line mid-record inside a quoted field, so EOF here means an unclosed quote.
        if reached_eof:
            raise ValueError(f"the file ends inside a quoted field of record {row_no}")
        column_count = column_count or len(cells)
        if len(cells) > column_count:
            raise ValueError(f"record {row_no} is longer than the header")
        yield row_no, cells


def _iter_sheet_rows(content: bytes) -> NumberedRows:
    workbook = zipfile.ZipFile(io.BytesIO(content))
    parts, shared_strings = {}, []
    for rel in ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels")):
        parts[rel.attrib["Id"]] = part = posixpath.normpath(
            posixpath.join("/xl", rel.attrib["Target"])
        )[1:]
        if rel.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _extract_rich_text(item, namespace)
                for item, namespace in _iter_xml_children(workbook, part, "{*}sst")
            ]
    sheets = ElementTree.fromstring(workbook.read("xl/workbook.xml")).iterfind(
        "{*}sheets/{*}sheet"
    )
    sheet_ids = [
        value
        for sheet in sheets
        for name, value in sheet.items()
        if name.endswith("}id")
    ]

    row_no = 0
    for row, namespace in _iter_xml_children(
        workbook, parts[sheet_ids[0]], "*/{*}sheetData"
    ):
        row_no = int(row.get("r", row_no + 1))
        cells: list[str | None] = []
        for cell in row.findall(f"{namespace}c"):
            if address := cell.get("r"):
                cells += [None] * (
                    _column_index(address.rstrip("0123456789")) - len(cells)
                )
            cell_type = cell.get("t")
            cell_value = cell.findtext(f"{namespace}v")
            if cell_type == "s" and cell_value:
                cell_value = shared_strings[int(cell_value)]
            elif cell_type == "inlineStr" and len(cell):
                cell_value = _extract_rich_text(cell[-1], namespace)
            cells.append(None if cell_type == "e" else cell_value)
        yield row_no, cells


def _iter_xml_children(
    workbook: zipfile.ZipFile, part: str, parent_path: str
) -> Iterator[tuple[ElementTree.Element, str]]:
    """Stream an element's children with their namespace, discarding each so a sheet is never fully in memory."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    stream = workbook.open(part)
    while True:
        block = stream.read(_XML_BLOCK_BYTES)
        parser.feed(block)
        for parent in document.iterfind(parent_path):
            # The last child may continue in the next block.
            parsed_children = parent[:-1] if block else parent[:]
            del parent[: len(parsed_children)]
            yield from zip(
                parsed_children, repeat(parent.tag[: parent.tag.find("}") + 1])
            )
        if not block:
            parser.close()
            return


def _extract_rich_text(item: ElementTree.Element, namespace: str) -> str:
    text_tag = f"{namespace}t"
    return item.findtext(text_tag) or "".join(
        run.findtext(text_tag, "") for run in item.findall(f"{namespace}r")
    )


def _column_index(letters: str) -> int:
    if len(letters) > 3:
        raise ValueError(f"{letters!r} is not a column")
    column_no = 0
    for letter in letters:
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    return column_no - 1


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
