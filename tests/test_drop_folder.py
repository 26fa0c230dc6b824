"""End-to-end tests of the pipeline, from drop folder files to warehouse tables."""

import csv
import os
from collections import Counter
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest

from stallbook.cli import main
from stallbook.plans import drop_folder, folder_log, reconciliation, tabulation, trading
from stallbook.plans.ingestion import get_archive_table
from stallbook.plans.sales_steps_sql import (
    APPENDED_FAILURES_SQL,
    APPENDED_LEDGER_SQL,
    APPENDED_SALES_SQL,
)
from stallbook.plans.stocking_sql import INVENTORY_REPLENISHMENT_SQL
from stallbook.schemas import CANCELLED_SCHEMA, SALES_SCHEMA, SchemaError
from stallbook.sources import feeds
from stallbook.sources.books import Warehouse
from stallbook.sources.inputs import INPUT_SCHEMAS, InputTables
from stallbook.sources.spreadsheets import read_workbook, build_workbook_feed
from stallbook.streaming.loads import watch_folder
from tests.support import plain_ingestion as plain
from tests.support.compare import assert_matches_sql, create_duckdb
from tests.support.example import (
    EXPECTED_REPLENISHMENT,
    REPLENISHMENT_COLUMNS,
    EXAMPLE,
    ORDER_LINE_COLUMNS,
    EXPECTED_ORDER_LINES,
    collect_tuples,
)
from tests.support.files import deliveries, export, workbook_bytes
from tests.support.tables import make_arrow_table, make_input_df, payment, write_tables

FILE_NAMES = {
    feeds.ACTIVITIES: "activities-collection-20230701093000-a1.csv",
    feeds.SETTLEMENT: "settlement-report-2023-07-1-a1.xlsx",
    feeds.SALES_REPORT: "Ventas_CO_1_de_julio_de_2023_a1.xlsx",
    feeds.LISTING_COSTS: "Product_Costs 100% revisado.xlsx",
    feeds.STOCK_FULL: "Stock_general_Full_1-07-2023_a1.xlsx",
    feeds.STOCK_HOME: "Inventario MELI (CASA) bodega+local.xlsx",
}


def example_files(*excluded_feeds):
    return [
        (name, export(feed, EXAMPLE[feed.name]))
        for feed, name in FILE_NAMES.items()
        if feed not in excluded_feeds
    ]


def load(warehouse, files):
    return drop_folder.load_deliveries(
        warehouse, make_input_df(warehouse.spark, "drop_files", deliveries(*files))
    )


def read_csv(folder):
    return [
        row
        for part in Path(folder).glob("*.csv")
        for row in csv.DictReader(part.open(newline=""), delimiter=";")
    ]


@pytest.fixture(scope="module")
def files(data_dir):
    return plain.read_files(data_dir)


@pytest.fixture(scope="module")
def decoded(data_dir, files):
    """Return a DuckDB connection whose feed tables hold the rows decoded from the drop folder files."""
    connection = create_duckdb(data_dir)
    for feed in feeds.ALL_FEEDS:
        columns = INPUT_SCHEMAS[feed.name].names
        rows = plain.feed_rows(
            (
                [plain.get_latest_accepted_file(files, feed)]
                if "snapshot_date" in columns
                else files
            ),
            feed,
        )
        table = make_arrow_table(
            feed.name,
            [{name: row[name] for name in columns if name in row} for row in rows],
        )
        if feed is feeds.SETTLEMENT:
            table = table.append_column(
                "other_columns", pa.array([row["other_columns"] for row in rows])
            )
        connection.register(feed.name, table)
    return connection


def test_run_matches_reference_sql_and_is_idempotent(
    spark, data_dir, files, decoded, output
):
    assert (
        assert_matches_sql(
            drop_folder.drop_folder_run(spark, data_dir, output),
            decoded,
            APPENDED_SALES_SQL,
        )
        > 0
    )
    warehouse = Warehouse(spark, output)
    assert warehouse.rejects().count() == sum(
        file.verdict != "accepted" for file in files
    )

    assert drop_folder.drop_folder_run(spark, data_dir, output).isEmpty()

    assert_matches_sql(
        warehouse.ledger().drop("drop_date"), decoded, APPENDED_LEDGER_SQL
    )
    assert_matches_sql(
        warehouse.cancelled().drop("drop_date"), decoded, APPENDED_FAILURES_SQL
    )
    assert get_archive_table(spark, output).read().count() == len(
        plain.accepted(files, *feeds.DATED_FEEDS)
    )


def test_inventory_is_refreshed_only_with_both_stock_feeds(
    spark, data_dir, decoded, tmp_path, output
):
    assert_matches_sql(
        drop_folder.drop_folder_inventory(spark, data_dir, output),
        decoded,
        INVENTORY_REPLENISHMENT_SQL,
    )

    missing_feed_dir = write_tables(
        tmp_path, drop_files=deliveries(*example_files(feeds.STOCK_FULL))
    )

    assert drop_folder.drop_folder_inventory(spark, missing_feed_dir, output).isEmpty()
    assert_matches_sql(
        Warehouse(spark, output).inventory.read(), decoded, INVENTORY_REPLENISHMENT_SQL
    )


def test_missing_feed_and_crash_before_archiving_cause_no_data_loss_or_duplicates(
    spark, output
):
    warehouse = Warehouse(spark, output)
    archive = get_archive_table(spark, output)
    assert load(
        warehouse, example_files(feeds.SETTLEMENT, *feeds.STOCK_FEEDS)
    ).isEmpty()
    assert collect_tuples(warehouse.skipped(), "missing_feeds") == [("settlement",)]
    assert archive.read().isEmpty()

    # This file is rejected because of a checkout that the same load books, so a retry must not revalidate it.
    bad_timestamp_csv = export(
        feeds.ACTIVITIES,
        [payment("bad", "R1", date_created="#####"), payment("beside", "R9")],
    )
    files = [
        *example_files(*feeds.STOCK_FEEDS),
        ("activities-collection-20230701093000-b.csv", bad_timestamp_csv),
    ]
    with mock.patch.object(
        drop_folder, "archive_files", side_effect=ConnectionError
    ), pytest.raises(ConnectionError):
        load(warehouse, files)
    load(warehouse, files)

    assert (
        collect_tuples(warehouse.sales(), *ORDER_LINE_COLUMNS) == EXPECTED_ORDER_LINES
    )
    tables = (
        warehouse.cancelled(),
        warehouse.rejects(),
        warehouse.skipped(),
        archive.read(),
    )
    assert [table.count() for table in tables] == [1, 1, 0, 3]


def test_inventory_uses_latest_stock_snapshots_across_runs(spark, output):
    def make_stock_home_file(units):
        return f"Inventario MELI (CASA) {units}.xlsx", export(
            feeds.STOCK_HOME, [{"sku": "A", "home_units": units}]
        )

    def make_stock_full_file(day, units):
        return f"Stock_general_Full_{day}_a.xlsx", export(
            feeds.STOCK_FULL, [{"ml_code": "A", "full_units": units}]
        )

    warehouse = Warehouse(spark, output)
    initial_files = [
        make_stock_home_file(1),
        make_stock_full_file("8-07-2023", 30),
        ("Product_Costs 1.xlsx", b""),
    ]
    load(warehouse, initial_files)
    # Corrupt the already processed files to verify that they are not decoded again.
    files = [
        *((name, b"spoiled") for name, _ in initial_files),
        make_stock_home_file(500),
    ]
    load(warehouse, files)
    assert collect_tuples(warehouse.inventory.read(), "home_units", "full_units") == [
        (500, 30)
    ]

    load(
        warehouse,
        [*files, make_stock_full_file("1-06-2023", 7), ("Product_Costs 2.xlsx", b"")],
    )
    assert collect_tuples(warehouse.inventory.read(), "home_units", "full_units") == [
        (500, 30)
    ]
    assert collect_tuples(warehouse.rejects(), "file_path") == [
        ("Product_Costs 1.xlsx",),
        ("Product_Costs 2.xlsx",),
    ]


def test_bad_timestamp_of_a_booked_checkout_does_not_reject_its_file(spark, output):
    def make_bad_timestamp_file(checkout):
        rows = [
            payment("bad", checkout, date_created="#####"),
            payment("good", f"beside {checkout}"),
        ]
        return f"activities-collection-20230701093000-{checkout}.csv", export(
            feeds.ACTIVITIES, rows
        )

    warehouse = Warehouse(spark, output).open_with(
        make_input_df(spark, "sales_history", [{"external_reference": "old"}])
    )

    appended_df = load(
        warehouse,
        [
            make_bad_timestamp_file("old"),
            make_bad_timestamp_file("new"),
            *example_files(feeds.ACTIVITIES, *feeds.STOCK_FEEDS),
        ],
    )

    assert collect_tuples(appended_df, "external_reference") == [("beside old",)]
    assert collect_tuples(warehouse.rejects(), "file_path", "detail") == [
        (make_bad_timestamp_file("new")[0], "#####")
    ]


def test_tabulation_includes_every_accepted_row(spark, data_dir, files, output):
    counts_df = tabulation.tabulate_exports(spark, data_dir, output)

    expected = Counter()
    for file in sorted(
        plain.accepted(files, *feeds.ALL_FEEDS), key=lambda file: file.modified_at
    ):
        if "drop_date" in INPUT_SCHEMAS[file.feed.name].names:
            expected[file.feed.name, file.modified_at.date()] += len(file.records)
        else:
            expected[file.feed.name, file.file_date or file.modified_at.date()] = len(
                file.records
            )
    assert collect_tuples(counts_df, *counts_df.columns) == sorted(
        (*key, count) for key, count in expected.items() if count
    )
    assert (
        not InputTables(spark, output)
        .settlement.dropna(subset=["transaction_type", "settlement_date"])
        .isEmpty()
    )


def test_tabulation_preserves_distinct_settlement_rows_and_supports_reruns(
    spark, tmp_path, output
):
    settlement_workbook = workbook_bytes(
        [
            ["SOURCE_ID", "TRANSACTION_AMOUNT", "INSTALMENT"],
            ["1", 100, 1],
            ["1", 100, 2],
        ]
    )
    files = [
        (FILE_NAMES[feeds.ACTIVITIES], export(feeds.ACTIVITIES, [payment("1", "A")])),
        (FILE_NAMES[feeds.STOCK_HOME], b""),
    ]
    tabulation.tabulate_exports(
        spark, write_tables(tmp_path / "before", drop_files=deliveries(*files)), output
    )

    files = deliveries(*files, (FILE_NAMES[feeds.SETTLEMENT], settlement_workbook))
    tabulation.tabulate_exports(
        spark,
        write_tables(tmp_path / "after", drop_files=files, sales_history=[{}]),
        output,
    )

    assert collect_tuples(
        reconciliation.sales_reconciliation(spark, output), "transaction_amount"
    ) == [(200,)]
    assert not trading.monthly_profit_and_loss(spark, output).isEmpty()
    assert collect_tuples(
        spark.read.parquet(f"{InputTables(spark, output).folder}/rejects.parquet"),
        "verdict",
    ) == [("unreadable",)]


def test_cli_end_to_end(spark, tmp_path, output, capsys):
    folder = tmp_path / "exports [july]"
    tables_dir = str(tmp_path / "tables")
    (folder / "Archive").mkdir(parents=True)
    (folder / "Archive" / FILE_NAMES[feeds.ACTIVITIES]).write_bytes(
        export(feeds.ACTIVITIES, [payment("9", "ignored")])
    )
    for name, content in example_files():
        (folder / name.replace("Product_Costs", "Mis costos")).write_bytes(content)
    options = ["--books", output, "--cost-file-prefix", "Mis costos"]

    main(["run", str(folder), *options])
    main(["export", "ledger", "--books", output, "--to", str(tmp_path / "ledger")])
    main(
        [
            "export",
            "inventory",
            "--books",
            output,
            "--to",
            str(tmp_path / "inventory"),
            "--workbook-headers",
        ]
    )
    main(["tabulate", str(folder), *options, "--to", tables_dir])
    main(
        [
            "job",
            "unlisted_skus",
            "--data",
            tables_dir,
            "--csv",
            str(tmp_path / "unlisted"),
        ]
    )

    assert "Order lines added: 5." in capsys.readouterr().out
    assert (
        collect_tuples(Warehouse(spark, output).sales(), *ORDER_LINE_COLUMNS)
        == EXPECTED_ORDER_LINES
    )
    assert (
        collect_tuples(
            Warehouse(spark, output).inventory.read(), *REPLENISHMENT_COLUMNS
        )
        == EXPECTED_REPLENISHMENT
    )
    assert len(read_csv(tmp_path / "ledger")) == 27
    assert {
        row["SKU"]: row["Total"] for row in read_csv(tmp_path / "inventory")
    } == dict(zip("ABCD", "4105"))
    assert [row["sku"] for row in read_csv(tmp_path / "unlisted")] == ["Z"]
    assert len(list(folder.iterdir())) == len(FILE_NAMES) + 1


def test_history_is_imported_from_a_workbook(spark, tmp_path, output):
    order_lines = [
        dict(
            date_created=45078,
            time_created=0.75,
            file_date=45080,
            sku="007",
            sale_amount=10.5,
            quantity=2,
        ),
        {
            "date_created": "2023-06-02 00:00:00",
            "time_created": "09:30:00",
            "file_date": 45080,
        },
    ]
    (tmp_path / "history.xlsx").write_bytes(
        export(build_workbook_feed(SALES_SCHEMA), order_lines)
    )
    (tmp_path / "failed.xlsx").write_bytes(
        export(
            build_workbook_feed(CANCELLED_SCHEMA), [{"sku": "008", "file_date": 45080}]
        )
    )
    command = ["import-history", str(tmp_path / "history.xlsx"), "--books", output]

    main([*command, "--cancelled", str(tmp_path / "failed.xlsx")])

    assert collect_tuples(
        Warehouse(spark, output).sales(),
        "date_created",
        "time_created",
        "sku",
        "quantity",
    ) == [
        (date(2023, 6, 1), "18:00:00", "007", 2),
        (date(2023, 6, 2), "09:30:00", None, None),
    ]
    assert collect_tuples(
        Warehouse(spark, output).ledger().dropna(subset="amount"), "amount"
    ) == [(10.5,)]
    assert collect_tuples(Warehouse(spark, output).cancelled(), "sku", "file_date") == [
        ("008", date(2023, 6, 3))
    ]
    with pytest.raises(SystemExit, match="in use already"):
        main([*command, "--cancelled", str(tmp_path / "failed.xlsx")])


def test_check_detects_history_missing_from_ledger(spark, output, capsys):
    with pytest.raises(SystemExit, match="no books"):
        main(["check", "--books", output])
    Warehouse(spark, output).open_with(
        make_input_df(spark, "sales_history", [{"sale_amount": 10}])
    )

    with pytest.raises(SystemExit, match="in 2 totals"):
        main(["check", "--books", output])
    for command in ("rebuild-ledger", "rebuild-ledger", "check"):
        main([command, "--books", output])

    *_, cleanup_message, check_message = capsys.readouterr().out.splitlines()
    assert (
        cleanup_message == f"May be deleted: {output}/ledger/version=00000001_replace_"
    )
    assert check_message == "The ledger agrees with the sales table."


def test_workbook_with_missing_columns_raises_schema_error(spark, tmp_path):
    (tmp_path / "notes.xlsx").write_bytes(workbook_bytes([["notes"]]))

    with pytest.raises(SchemaError, match="missing_column"):
        read_workbook(spark, str(tmp_path / "notes.xlsx"), SALES_SCHEMA)


def test_watch_folder_tracks_file_versions(spark, tmp_path, output):
    folder = tmp_path / "drop"
    folder.mkdir()
    for name, content in example_files():
        (folder / name).write_bytes(content)

    activities_path = folder / FILE_NAMES[feeds.ACTIVITIES]
    watch_folder(spark, str(folder), output).awaitTermination()

    activities_path.write_bytes(export(feeds.ACTIVITIES, EXAMPLE["activities"][:2]))
    os.utime(activities_path, (0, 0))
    (folder / FILE_NAMES[feeds.STOCK_HOME]).write_bytes(b"")
    (folder / FILE_NAMES[feeds.SETTLEMENT]).touch()
    watch_folder(spark, str(folder), output).awaitTermination()

    version_log_df = folder_log.read_version_log(spark, output)
    assert collect_tuples(
        version_log_df,
        "feed",
        "version_no",
        "verdict",
        "row_count",
        "is_current",
        "stored_rows",
    ) == [
        ("activities", 1, "accepted", 8, False, 0),
        ("activities", 2, "accepted", 2, True, 2),
        ("listing_costs", 1, "accepted", 2, True, 2),
        ("sales_report", 1, "accepted", 5, True, 5),
        ("settlement", 1, "accepted", 3, True, 3),
        ("stock_full", 1, "accepted", 2, True, 2),
        ("stock_home", 1, "accepted", 4, False, 0),
        ("stock_home", 2, "unreadable", None, True, 0),
    ]
    assert collect_tuples(Warehouse(spark, output).rejects(), "feed", "verdict") == [
        ("stock_home", "unreadable")
    ]
