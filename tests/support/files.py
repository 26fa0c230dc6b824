"""Builders for synthetic CSV and XLSX export files used in tests."""

import csv
import io
import zipfile
from datetime import UTC, datetime, timedelta
from string import ascii_uppercase
from xml.sax.saxutils import escape

from stallbook.sources.feeds import ACTIVITIES

_SHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
COLUMN_LETTERS = [
    first + second for first in ("", "A", "B") for second in ascii_uppercase
]


def csv_bytes(rows, line_end="\r\n"):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", lineterminator=line_end).writerows(rows)
    return buffer.getvalue().encode()


def build_workbook_from_xml(sheet_data, shared_strings_xml=""):
    """Build a workbook from raw XML. The ``sheet1`` part is empty, to catch readers that assume it is the first sheet."""
    parts = {
        "xl/workbook.xml": (
            f'<workbook {_SHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets><sheet name="Datos" r:id="b"/>'
            '<sheet name="Ayuda" r:id="a"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            f'<Relationships><Relationship Id="a" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="b" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="/xl/worksheets/data.xml"/>'
            f'<Relationship Id="c" Type="{_RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="sharedStrings.xml"/></Relationships>'
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {_SHEET_XMLNS}><sheetData/></worksheet>",
        "xl/worksheets/data.xml": f"<worksheet {_SHEET_XMLNS}><sheetData>{sheet_data}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {_SHEET_XMLNS}>{shared_strings_xml}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def workbook_bytes(rows):
    """Build a workbook that alternates between shared and inline strings, omitting null cells and empty rows."""
    sheet_rows, shared_strings = [], []
    for row_number, row in enumerate(rows, 1):
        cells = []
        for letters, value in zip(COLUMN_LETTERS, row):
            cell_ref = f'r="{letters}{row_number}"'
            if isinstance(value, str):
                text = "<t>" + escape(value, {"\r": "&#13;"}) + "</t>"
                if len(cells) % 2:
                    cells.append(f'<c {cell_ref} t="inlineStr"><is>{text}</is></c>')
                else:
                    cells.append(
                        f'<c {cell_ref} t="s"><v>{len(shared_strings)}</v></c>'
                    )
                    shared_strings.append(f"<si>{text}</si>")
            elif value is not None:
                cells.append(f"<c {cell_ref}><v>{value}</v></c>")
        if cells:
            sheet_rows.append(f'<row r="{row_number}">{"".join(cells)}</row>')
    return build_workbook_from_xml("".join(sheet_rows), "".join(shared_strings))


def export(feed, rows, banner_rows=None):
    """Build a feed's export file from dictionaries keyed by schema column name."""
    banner = [["Informe"]] * (
        feed.header_rows[0] - 1 if banner_rows is None else banner_rows
    )
    grid = [
        *banner,
        feed.headers,
        *[[row.get(name) for name in feed.schema.names] for row in rows],
    ]
    return csv_bytes(grid) if feed is ACTIVITIES else workbook_bytes(grid)


def deliveries(*files):
    """Build ``drop_files`` rows from (path, content) pairs, with modification times one minute apart."""
    start = datetime(2023, 7, 1, tzinfo=UTC)
    return [
        {
            "file_id": index,
            "file_path": path,
            "modified_at": start + timedelta(minutes=index),
            "content": content,
        }
        for index, (path, content) in enumerate(files)
    ]
