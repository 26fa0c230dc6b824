"""Tests for decoding individual files. All contents, including corrupt files, are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.sources.decoding import NULL_TEXTS, decode_file_chunks
from tests.support.files import csv_bytes, build_workbook_from_xml, workbook_bytes

HEADER = ["a", "b", "c"]
FIRST_ROW_HEADER_RULE = ((1,), "a")
cells = st.one_of(
    st.none(), st.sampled_from(sorted(NULL_TEXTS)), st.text(';"\n\r <&0ñ🛒', min_size=1)
)
grids = st.lists(st.lists(cells, min_size=3, max_size=3), max_size=150)


def decode_content(path, content, header_rule=FIRST_ROW_HEADER_RULE):
    chunks = list(decode_file_chunks(path, content, header_rule))
    assert not any(chunk.get("error") for chunk in chunks), chunks
    records = {
        row_number: (row + [None] * 3)[:3]
        for chunk in chunks
        for row_number, row in chunk["records"]
    }
    return chunks[0]["header"], records


def drop_blank_rows(grid):
    cleaned = [[None if cell in NULL_TEXTS else cell for cell in row] for row in grid]
    return {row_number: row for row_number, row in enumerate(cleaned, 1) if any(row)}


@settings(deadline=None)
@given(grids, st.sampled_from([b"", b"\xef\xbb\xbf"]))
def test_csv_round_trip(grid, byte_order_mark):
    assert decode_content("x.csv", byte_order_mark + csv_bytes([HEADER, *grid])) == (
        HEADER,
        drop_blank_rows(grid),
    )


@settings(deadline=None)
@given(grids)
def test_workbook_round_trip(grid):
    assert decode_content("x.xlsx", workbook_bytes([HEADER, *grid])) == (
        HEADER,
        drop_blank_rows(grid),
    )


@pytest.mark.parametrize("count", [0, 63, 64, 65, 1000])
def test_preserves_rows_across_chunk_boundaries(count):
    assert (
        len(decode_content("x.csv", csv_bytes([HEADER] + [["1"]] * count))[1]) == count
    )


def test_long_field_is_not_truncated():
    title = "línea;\n" * 100_000

    assert decode_content("x.csv", csv_bytes([HEADER, [title]]))[1][1][0] == title


def test_decodes_formulas_errors_rich_text_and_cells_without_references():
    sheet_xml = (
        '<row><c t="str"><f>X</f><v>a</v></c></row>'
        '<row><c t="s"><v>0</v></c><c t="e"><v>#DIV/0!</v></c><c><v>1234567890123456789012</v></c></row>'
    )
    shared_strings_xml = "<si><r><t>ne</t></r><r><rPr><b/></rPr><t>grita</t></r><rPh><t>phonetic</t></rPh></si>"

    header, records = decode_content(
        "x.xlsx", build_workbook_from_xml(sheet_xml, shared_strings_xml)
    )

    assert (header, records) == (
        ["a"],
        {1: ["negrita", None, "1234567890123456789012"]},
    )


@pytest.mark.parametrize(
    ("grid", "header", "row_numbers"),
    [
        ([["banner"], [], HEADER, [], ["1"]], HEADER, [2]),
        ([["a"], [], ["banner"], HEADER, ["1"]], HEADER, [1]),
        ([[], [], [], [], ["1"]], [], [1]),
    ],
)
def test_detects_header_below_banner_rows(grid, header, row_numbers):
    actual_header, records = decode_content(
        "x.xlsx", workbook_bytes(grid), ((3, 4), "a")
    )

    assert (actual_header, list(records)) == (header, row_numbers)


@pytest.mark.parametrize(
    ("path", "content"),
    [
        ("empty.csv", b""),
        ("latin.csv", b"a;b\n" + b"1;2\n" * 5000 + "ñ;2\n".encode("latin-1")),
        ("ragged.csv", b"a;b\n1;2;3\n"),
        ("cut in quotes.csv", b'a;b\n1;"two\n'),
        ("cut after a quote.csv", b'a;b\n1;2\n"'),
        ("empty.xlsx", b""),
        ("cut.xlsx", workbook_bytes([HEADER])[:300]),
        ("unclosed.xlsx", build_workbook_from_xml("<row>")),
        ("dangling.xlsx", build_workbook_from_xml('<row><c t="s"><v>7</v></c></row>')),
        (
            "too wide.xlsx",
            build_workbook_from_xml('<row><c r="ZZZZZZZ1"><v>7</v></c></row>'),
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_file_reports_error_without_raising(path, content):
    assert list(decode_file_chunks(path, content, FIRST_ROW_HEADER_RULE))[-1]["error"]


def test_only_leading_quote_starts_quoted_field():
    assert decode_content("x.csv", b'a;b\n5" disk;"x"y"') == (
        ["a", "b"],
        {1: ['5" disk', 'xy"', None]},
    )
