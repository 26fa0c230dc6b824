from collections import defaultdict
from decimal import Decimal
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stallbook.plans import file_steps, ingestion
from stallbook.schemas import REJECTS_SCHEMA
from stallbook.sources import feeds
from stallbook.sources.tables import Table
from tests.support import plain_ingestion as plain
from tests.support.compare import assert_same_rows, to_row_dicts
from tests.support.example import collect_tuples
from tests.support.files import csv_bytes, deliveries, export, workbook_bytes
from tests.support.invented import write_messy_drop_folder
from tests.support.tables import payment, write_tables


@pytest.fixture(scope="module", params=["messy", "sample"])
def data_dir(request, data_dir, tmp_path_factory):
    return (
        write_messy_drop_folder(tmp_path_factory.mktemp("messy"))
        if request.param == "messy"
        else data_dir
    )


@pytest.fixture(scope="module")
def files(data_dir):
    return plain.read_files(data_dir)


def test_validates_files_and_quarantines_rejects(spark, data_dir, files, output):
    validation_df = ingestion.quarantine_bad_files(spark, data_dir, output)

    assert collect_tuples(validation_df, *validation_df.columns) == sorted(
        (
            file.path,
            file.feed.name,
            file.verdict,
            len(file.records) if file.verdict == "accepted" else None,
        )
        for file in files
    )
    expected_rejects = sorted(
        (file.path, file.verdict) for file in files if file.verdict != "accepted"
    )
    assert (
        collect_tuples(
            Table(spark, f"{output}/rejects", REJECTS_SCHEMA).read(),
            "file_path",
            "verdict",
        )
        == expected_rejects
    )
    assert (
        collect_tuples(
            file_steps.rejected_files(spark, data_dir).where("detail <> ''"),
            "file_path",
            "verdict",
        )
        == expected_rejects
    )


@pytest.mark.parametrize(
    ("job", "feed", "without"),
    [
        (ingestion.ingest_activities_csv, feeds.ACTIVITIES, ["row_no"]),
        (ingestion.ingest_settlement_workbooks, feeds.SETTLEMENT, ["row_no"]),
        (ingestion.ingest_sales_report_workbooks, feeds.SALES_REPORT, []),
        (file_steps.stacked_settlement_rows, feeds.SETTLEMENT, []),
        (file_steps.fulfilment_workbook_rows, feeds.STOCK_FULL, []),
        (file_steps.home_sheet_rows, feeds.STOCK_HOME, ["file_date"]),
    ],
)
def test_typed_rows_match_reference(spark, data_dir, files, job, feed, without):
    assert_same_rows(
        to_row_dicts(job(spark, data_dir)), plain.feed_rows(files, feed, without)
    )


def test_untyped_rows_match_reference(spark, data_dir, files):
    expected = plain.feed_rows(files, feeds.ACTIVITIES, ["file_date"], typed=False)

    assert_same_rows(
        to_row_dicts(file_steps.payment_export_text(spark, data_dir)), expected
    )


def test_uses_only_latest_accepted_snapshot(spark, data_dir, files):
    expected_costs = plain.feed_rows(
        [plain.get_latest_accepted_file(files, feeds.LISTING_COSTS)],
        feeds.LISTING_COSTS,
        ["file_date"],
    )
    expected_snapshots = [
        (feed.name, plain.get_latest_accepted_file(files, feed).path)
        for feed in (feeds.LISTING_COSTS, *feeds.STOCK_FEEDS)
    ]

    assert_same_rows(
        to_row_dicts(ingestion.ingest_cost_workbook(spark, data_dir)), expected_costs
    )
    assert (
        collect_tuples(
            file_steps.current_snapshots(spark, data_dir), "feed", "file_path"
        )
        == expected_snapshots
    )


def test_detects_column_positions_and_header_rows(spark, data_dir, files):
    column_by_header = dict(
        zip(feeds.ACTIVITIES.headers, feeds.ACTIVITIES.schema.names)
    )
    layouts_df = file_steps.payment_export_layouts(spark, data_dir)

    assert collect_tuples(layouts_df, *layouts_df.columns) == sorted(
        (file.path, header, index + 1, column_by_header[header])
        for file in plain.accepted(files, feeds.ACTIVITIES)
        for index, header in file.header.items()
        if header in column_by_header
    )
    assert collect_tuples(
        file_steps.sales_report_headers(spark, data_dir), "file_path", "header_row"
    ) == sorted(
        (file.path, file.header_row)
        for file in plain.accepted(files, feeds.SALES_REPORT)
    )


def test_header_drift(spark, data_dir, files):
    occurrences_by_header = defaultdict(list)
    for file in plain.accepted(files, *feeds.ALL_FEEDS):
        for index, header in file.header.items():
            occurrences_by_header[file.feed, header].append(
                (file.path, file.modified_at, index + 1)
            )
    expected = []
    for (feed, header), occurrences in occurrences_by_header.items():
        paths, times, positions = zip(*occurrences)
        counts = len(set(paths)), len(plain.accepted(files, feed)) - len(set(paths))
        expected.append(
            (
                feed.name,
                header,
                *counts,
                min(times),
                max(times),
                min(positions),
                max(positions),
            )
        )

    drift_df = ingestion.feed_header_drift(spark, data_dir)

    assert_same_rows(
        to_row_dicts(drift_df), [dict(zip(drift_df.columns, row)) for row in expected]
    )


def test_archive_contains_accepted_dated_exports(spark, data_dir, files):
    archived_df = ingestion.archive_raw_exports(spark, data_dir)

    assert collect_tuples(archived_df, *archived_df.columns) == sorted(
        (
            file.path,
            file.feed.name,
            f"{file.file_date:%Y%m%d}",
            len(file.content),
            sha256(file.content).hexdigest(),
        )
        for file in plain.accepted(files, *feeds.DATED_FEEDS)
    )


def test_resent_file_replaces_only_its_own_archived_copy(spark, tmp_path, output):
    unchanged_file, resent_file, corrupt_file = (
        f"settlement-report-2023-07-{suffix}.xlsx"
        for suffix in ("1-kept", "1-resent", "2-spoiled")
    )
    old_content = workbook_bytes([["SOURCE_ID"]])
    new_content = workbook_bytes([["SOURCE_ID"], ["a longer version"]])
    first_batch = deliveries(
        (unchanged_file, old_content),
        (resent_file, old_content),
        (corrupt_file, old_content),
    )
    ingestion.archive_raw_exports(
        spark, write_tables(tmp_path / "first", drop_files=first_batch), output
    )

    second_folder = write_tables(
        tmp_path / "second",
        drop_files=deliveries((resent_file, new_content), (corrupt_file, b"")),
    )

    assert collect_tuples(
        ingestion.archive_raw_exports(spark, second_folder, output),
        "file_path",
        "size_bytes",
    ) == [
        (unchanged_file, len(old_content)),
        (resent_file, len(new_content)),
    ]


def test_archives_new_file_without_rewriting_date_partition(spark, tmp_path, output):
    file_names = [
        f"settlement-report-2023-07-1-{suffix}.xlsx" for suffix in ("first", "second")
    ]
    for name in file_names:
        folder = write_tables(
            tmp_path / name,
            drop_files=deliveries((name, workbook_bytes([["SOURCE_ID"]]))),
        )
        archived_df = ingestion.archive_raw_exports(spark, folder, output)

    assert collect_tuples(archived_df, "file_path") == [(name,) for name in file_names]
    assert (
        sum(
            pq.read_metadata(part_file).num_rows
            for part_file in Path(output).rglob("*.parquet")
        )
        == 2
    )


def test_reports_first_validation_failure(spark, tmp_path):
    # The malformed file contents are synthetic.
    bad_timestamp_csv = export(
        feeds.ACTIVITIES,
        [payment("1", "A")] * 100 + [payment("2", "A", date_created="1/7/2023 10:00")],
    )
    cases = {
        "activities-collection-20230701250000-hour.csv": (b"", "bad_name", None),
        "activities-collection-20230701093000-ragged.csv": (
            b"a;b\n1;2;3",
            "unreadable",
            None,
        ),
        "activities-collection-20230701093000-column.csv": (
            bad_timestamp_csv.replace(b"(reason)", b""),
            "missing_column",
            None,
        ),
        "activities-collection-20230701093000-time.csv": (
            bad_timestamp_csv,
            "bad_timestamp",
            None,
        ),
        "activities-collection-20230701093000-header.csv": (
            export(feeds.ACTIVITIES, []),
            "accepted",
            0,
        ),
        "settlement-report-2023-07-1 100%+.xlsx": (workbook_bytes([]), "accepted", 0),
        "Stock_general_Full_1-07-2023_.xlsx": (
            workbook_bytes(
                [[], [], [], ["Stock total almacenado", "Código ML"], ["N/A"], [1]]
            ),
            "accepted",
            1,
        ),
    }
    folder = write_tables(
        tmp_path,
        drop_files=deliveries(*[(path, case[0]) for path, case in cases.items()]),
    )

    validation_df = ingestion.quarantine_bad_files(spark, folder)

    expected = sorted((path, *case[1:]) for path, case in cases.items())
    assert (
        collect_tuples(validation_df, "file_path", "verdict", "row_count") == expected
    )


def test_maps_columns_by_header_and_preserves_strings(spark, tmp_path):
    row = payment(
        "007",
        ' A;\n"B" ',
        order_id="12345678901234567890",
        transaction_amount="mil",
        coupon_fee="-0.00005",
    )
    headers = feeds.ACTIVITIES.headers[::-1]
    columns = feeds.ACTIVITIES.schema.names[::-1]
    csv_rows = [["Extra", *headers], ["x", *map(row.get, columns)]]
    content = b"\xef\xbb\xbf" + csv_bytes(
        [*csv_rows, [], ["only the extra column"], ["NA", "null"]], "\n"
    )
    folder = write_tables(
        tmp_path,
        drop_files=deliveries(("activities-collection-20230701093000-a.csv", content)),
    )

    activities_df = ingestion.ingest_activities_csv(spark, folder)

    assert collect_tuples(
        activities_df,
        "operation_id",
        "external_reference",
        "order_id",
        "transaction_amount",
        "coupon_fee",
    ) == [
        (None, None, None, None, None),
        ("007", ' A;\n"B" ', "12345678901234567890", None, Decimal("-0.0001")),
    ]


def test_undeclared_settlement_columns_are_preserved_and_sorted_by_name(
    spark, tmp_path
):
    sheet_rows = [
        ["FEE_2", "SOURCE_ID", "FEE", None, "BLANK"],
        [2, 77, 1.5, "unheaded", "N/A"],
        [None, 78],
    ]
    folder = write_tables(
        tmp_path,
        drop_files=deliveries(
            ("settlement-report-2023-07-1.xlsx", workbook_bytes(sheet_rows))
        ),
    )

    settlement_df = ingestion.ingest_settlement_workbooks(spark, folder)

    assert collect_tuples(settlement_df, "source_id", "pack_id", "other_columns") == [
        ("77", None, "FEE=1.5|FEE_2=2"),
        ("78", None, ""),
    ]


def test_units_must_be_integers(spark, tmp_path):
    content = export(
        feeds.SALES_REPORT,
        [{"units": units} for units in (3, 3.0, 2.5, "dos", -1, 1e30)],
        banner_rows=3,
    )
    folder = write_tables(
        tmp_path, drop_files=deliveries(("Ventas_CO_1_de_julio_de_2023.xlsx", content))
    )

    report_df = ingestion.ingest_sales_report_workbooks(spark, folder)

    assert [units for _, units in collect_tuples(report_df, "row_no", "units")] == [
        3,
        3,
        None,
        None,
        -1,
        None,
    ]
