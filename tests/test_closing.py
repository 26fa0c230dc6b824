"""Tests for importing, auditing, cleaning and closing the books. All rows are synthetic."""

from datetime import date
from decimal import Decimal
from unittest import mock

import pytest

from stallbook.cli import main
from stallbook.plans import closing
from stallbook.schemas import CANCELLED_SCHEMA, SALES_SCHEMA, create_empty_df
from stallbook.sources.books import Warehouse
from stallbook.sources.inputs import InputTables
from stallbook.sources.spreadsheets import build_workbook_feed
from tests.support.example import collect_tuples
from tests.support.files import deliveries, workbook_bytes
from tests.support.tables import NON_NULL_DEFAULTS, payment, write_tables

JUNE = date(2023, 6, 1)


def test_import_loads_valid_rows_from_latest_file_versions_idempotently(
    spark, tmp_path, output
):
    def build_history_workbook(*overrides, cost_header="product_cost"):
        valid_row = {
            **NON_NULL_DEFAULTS["sales_history"],
            "date_created": 45078.9,
            "file_date": 45080,
        }
        headers = [
            cost_header if header == "product_cost" else header
            for header in build_workbook_feed(SALES_SCHEMA).headers
        ]
        return workbook_bytes(
            [
                headers,
                *[
                    list(map((valid_row | override).get, SALES_SCHEMA.names))
                    for override in overrides
                ],
            ]
        )

    invalid_rows = [
        {"date_created": "2023-06-01"},
        {"time_created": "25:00:00"},
        {"time_created": 1.5},
    ]
    invalid_rows.append({"quantity": "NaN"})
    history_files = deliveries(
        ("a.xlsx", build_history_workbook({"operation_id": "superseded"})),
        (
            "a.xlsx",
            build_history_workbook(
                {"item_id": 100, "sale_amount": 1.45e-11, "time_created": 0.75},
                *invalid_rows,
                {}
            ),
        ),
        (
            "older.xlsx",
            build_history_workbook({"product_cost": 2.00005}, cost_header="cost"),
        ),
        ("lacking.xlsx", build_history_workbook({}, cost_header="notes")),
        ("empty.xlsx", b""),
    )
    folder = write_tables(tmp_path, history_files=history_files)

    closing.import_sales_history(spark, folder, output)
    imported_df = closing.import_sales_history(spark, folder, output)

    assert imported_df.columns == [*SALES_SCHEMA.names, "source_file", "row_no"]
    assert collect_tuples(
        imported_df,
        "source_file",
        "row_no",
        "date_created",
        "time_created",
        "item_id",
        "product_cost",
    ) == [
        ("a.xlsx", 1, JUNE, "18:00:00", "100", None),
        ("a.xlsx", 6, JUNE, "12:00:00", None, None),
        ("older.xlsx", 1, JUNE, "12:00:00", None, Decimal("2.0001")),
    ]
    warehouse = Warehouse(spark, output)
    assert collect_tuples(warehouse.sales(), "sale_amount") == [(0,)] * 3
    assert collect_tuples(warehouse.rejects(), "verdict") == [
        *[("incomplete_row",)] * 4,
        ("missing_column",),
        ("unreadable",),
    ]


def test_ledger_audit_reports_each_discrepancy_type(spark, tmp_path):
    base_line = {"sale_amount": 10, "product_cost": 0, "sku": "A"}
    sales = [
        {**base_line, "operation_id": name}
        for name in ("right", "missing", "row_count", "amount", "details")
    ]
    entries = [
        ("right", 10),
        ("orphan", None),
        ("row_count", 10),
        ("row_count", 10),
        ("amount", 11),
    ]
    ledger = [
        {"operation_id": name, "amount": amount, "sku": "A"} for name, amount in entries
    ]
    # Same value as the sale's SKU, but shifted into the preceding column.
    ledger.append({"operation_id": "details", "amount": 10, "external_reference": "A"})

    audit_df = closing.ledger_audit(
        spark, write_tables(tmp_path, sales_history=sales, ledger_history=ledger)
    )

    assert collect_tuples(audit_df, "operation_id", *audit_df.columns[3:]) == [
        ("amount", "amount", 1, 1, 11, 10),
        ("details", "details", 1, 1, 10, 10),
        ("missing", "missing", 0, 1, None, 10),
        ("orphan", "orphan", 1, 0, None, None),
        ("row_count", "row_count", 2, 1, 20, 10),
    ]


def test_cleanup_deduplicates_failed_payments_and_drops_booked_ones(
    spark, tmp_path, output
):
    failures = [
        {"operation_id": "7", "status": "rejected", "file_date": JUNE},
        {"operation_id": "7", "status": "pending"},
        {"operation_id": "7", "status": "cancelled"},
        {"operation_id": "2"},
        {"operation_id": ""},
    ]
    folder = write_tables(
        tmp_path, sales_history=[{"operation_id": "1,2,"}], cancelled_history=failures
    )

    cleaned_df = closing.cancelled_cleanup(spark, folder, output)

    assert collect_tuples(
        cleaned_df, "operation_id", "status", "stored_rows", "first_file_date"
    )[1:] == [("7", "cancelled", 3, JUNE)]
    assert collect_tuples(Warehouse(spark, output).cancelled(), "operation_id") == [
        ("",),
        ("7",),
    ]


def test_closing_posts_adjustments_idempotently(spark, tmp_path, output):
    folder = write_tables(
        tmp_path,
        sales_history=[
            {
                "operation_id": "old",
                "external_reference": "R",
                "sale_amount": 50,
                "item_id": "100",
            }
        ],
        ledger_history=[
            {"operation_id": "old", "amount": 50},
            {"operation_id": "deleted", "amount": 4},
        ],
        cancelled_history=[{"sale_amount": 9}],
        activities=[
            payment("old", "R", status="refunded", amount_refunded=50),
            payment("new", "N"),
            payment("failed", "F", status="rejected"),
        ],
        settlement=[{"source_id": "other"}],
        sales_report=[{"sale_no": "N", "units": 2}],
        listing_costs=[{"listing_id": "100", "unit_cost": 3}],
    )

    closing.books_close(spark, folder, output)
    initial_loads = Warehouse(spark, output).finished_loads()
    totals_df = closing.books_close(spark, folder, output)

    assert Warehouse(spark, output).finished_loads() == initial_loads
    assert collect_tuples(totals_df, *totals_df.columns) == [
        ("cancelled", JUNE, "sale_amount", 1, 9, 1, 100, 0, 0, 109),
        ("ledger", JUNE, "amount_refunded", 0, 0, 0, 0, 1, 50, 50),
        ("ledger", JUNE, "net_received_amount", 0, 0, 1, 100, 0, 0, 100),
        ("ledger", JUNE, "product_cost", 0, 0, 1, 6, 1, 3, 9),
        ("ledger", JUNE, "sale_amount", 2, 54, 1, 100, 2, -54, 100),
        ("ledger", JUNE, "transaction_amount", 0, 0, 1, 100, 1, 50, 150),
    ]


def test_compaction_merges_committed_loads_and_allows_retry_of_failed_load(
    spark, tmp_path, output
):
    history = [
        {"operation_id": operation_id, "sale_amount": Decimal(5)}
        for operation_id in "abc"
    ]
    sales_df = InputTables(
        spark, write_tables(tmp_path, sales_history=history)
    ).sales_history

    def post_sale(warehouse, operation_id):
        warehouse.post(
            operation_id,
            sales_df.where(sales_df["operation_id"] == operation_id),
            create_empty_df(spark, CANCELLED_SCHEMA),
        )

    warehouse = Warehouse(spark, output)
    post_sale(warehouse, "a")
    post_sale(warehouse, "b")
    with pytest.raises(OSError, match="made-up failure"):
        post_sale(
            Warehouse(
                spark,
                output,
                after_write=mock.Mock(side_effect=OSError("made-up failure")),
            ),
            "c",
        )
    expected_ledger = collect_tuples(
        warehouse.ledger(), "operation_id", "transaction_type", "amount"
    )

    main(["compact", "--books", output])

    assert collect_tuples(warehouse.sales(), "operation_id") == [("a",), ("b",)]
    assert (
        expected_ledger
        and collect_tuples(
            warehouse.ledger(), "operation_id", "transaction_type", "amount"
        )
        == expected_ledger
    )
    assert (
        len(warehouse.sales().inputFiles()) == len(warehouse.ledger().inputFiles()) == 1
    )
    post_sale(warehouse, "c")
    assert collect_tuples(warehouse.sales(), "operation_id") == [("a",), ("b",), ("c",)]
