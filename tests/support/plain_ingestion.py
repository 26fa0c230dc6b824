"""Reference ingestion that processes one file at a time in memory, using parsers independent of the library's."""

import io
import re
import zipfile
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from xml.dom import minidom

import pandas as pd

from stallbook.plans.ingestion_sql import DROP_FOLDER_ROUTING_SQL
from stallbook.schemas import MONEY, TEXT
from stallbook.sources.feeds import (
    ACTIVITIES,
    ALL_FEEDS,
    SALES_REPORT,
    SETTLEMENT,
    Feed,
)
from tests.support.compare import create_duckdb
from tests.support.files import COLUMN_LETTERS


@dataclass
class ReferenceFile:
    path: str
    feed: Feed
    file_date: date | None
    modified_at: datetime
    content: bytes
    verdict: str = "accepted"
    header_row: int = 1
    # Non-null cells keyed by column index. `records` holds one such mapping per data row, keyed by offset from the header.
    header: dict = field(default_factory=dict)
    records: dict = field(default_factory=dict)

    def rows(self, typed=True):
        for row_no, cells in self.records.items():
            values_by_header = {
                self.header[col_index]: value
                for col_index, value in cells.items()
                if col_index in self.header
            }
            row = {
                column.name: _cast_value(
                    values_by_header.pop(header, None),
                    column.dataType if typed else TEXT,
                )
                for header, column in zip(self.feed.headers, self.feed.schema)
            }
            if self.feed is SETTLEMENT:
                row["other_columns"] = "|".join(
                    f"{header}={value}"
                    for header, value in sorted(values_by_header.items())
                )
            yield {
                **row,
                "row_no": row_no,
                "source_file": self.path,
                "file_date": self.file_date,
            }


def read_files(input_dir):
    """Parse and validate the latest version of each file that is routed to a feed."""
    feeds_by_name = {feed.name: feed for feed in ALL_FEEDS}
    routed_files = create_duckdb(input_dir).sql(
        f"SELECT r.file_path, feed, file_date, r.modified_at, content FROM ({DROP_FOLDER_ROUTING_SQL}) r "
        "JOIN drop_files USING (file_id) WHERE feed IS NOT NULL"
    )
    files = [
        ReferenceFile(path, feeds_by_name[feed_name], *rest)
        for path, feed_name, *rest in routed_files.fetchall()
    ]
    for file in files:
        file.verdict = _validate_file(file)
    return files


def accepted(files, *feeds):
    return [file for file in files if file.verdict == "accepted" and file.feed in feeds]


def feed_rows(files, feed, exclude_columns=(), typed=True):
    rows = (row for file in accepted(files, feed) for row in file.rows(typed))
    return [
        {name: value for name, value in row.items() if name not in exclude_columns}
        for row in rows
    ]


def get_latest_accepted_file(files, feed):
    return max(
        accepted(files, feed),
        key=lambda file: (file.file_date or date.min, file.modified_at, file.path),
    )


def _validate_file(file):
    if file.feed.date_in_name and not file.file_date:
        return "bad_name"
    try:
        grid = (
            _read_csv_grid(file.content)
            if file.feed is ACTIVITIES
            else _read_sheet_grid(file.content)
        )
    except (ValueError, zipfile.BadZipFile):
        return "unreadable"
    null_values = ("", "NA", "N/A", "null", None)
    grid = {
        row_number: {
            col_index: text
            for col_index, text in row.items()
            if text not in null_values
        }
        for row_number, row in grid.items()
    }
    file.header_row = file.feed.header_rows[-1]
    if file.feed is SALES_REPORT and "# de venta" in grid.get(3, {}).values():
        file.header_row = 3
    file.header = grid.get(file.header_row, {})
    file.records = {
        n - file.header_row: cells
        for n, cells in grid.items()
        if n > file.header_row and cells
    }
    if not set(file.feed.required_headers) <= set(file.header.values()):
        return "missing_column"
    try:
        for row in file.rows():
            if row.get("date_created"):
                datetime.strptime(row["date_created"], "%d/%m/%Y %H:%M:%S")
    except ValueError:
        return "bad_timestamp"
    return "accepted"


def _read_csv_grid(content):
    buffer = io.StringIO(content.decode("utf-8-sig"), newline="")
    pdf = pd.read_csv(buffer, sep=";", header=None, dtype=str, na_filter=False)
    return {
        row_number: dict(enumerate(row))
        for row_number, row in enumerate(pdf.values.tolist(), 1)
    }


def _read_sheet_grid(content):
    def extract_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    archive = zipfile.ZipFile(io.BytesIO(content))
    shared_strings = []
    grid = {}
    if "xl/sharedStrings.xml" in archive.namelist():
        items = minidom.parseString(
            archive.read("xl/sharedStrings.xml")
        ).getElementsByTagName("si")
        shared_strings = [extract_text(item, "t") for item in items]
    first_sheet = min(
        name for name in archive.namelist() if name.startswith("xl/worksheets/")
    )
    for cell in minidom.parseString(archive.read(first_sheet)).getElementsByTagName(
        "c"
    ):
        letters, row_number = re.fullmatch(
            r"(\D+)(\d+)", cell.getAttribute("r")
        ).groups()
        value = extract_text(cell, "v") or extract_text(cell, "t")
        value = shared_strings[int(value)] if cell.getAttribute("t") == "s" else value
        grid.setdefault(int(row_number), {})[COLUMN_LETTERS.index(letters)] = value
    return grid


def _cast_value(text, data_type):
    if data_type == TEXT:
        return text
    if text is None or not re.fullmatch(r"-?\d+(\.\d+)?", text):
        return None
    number = Decimal(text)
    if data_type == MONEY:
        return number.quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return int(number) if number == int(number) else None
