"""Tests for the state of stored tables after repeated runs of the maintenance jobs."""

from datetime import date
from pathlib import Path

import pytest

from stallbook.operators.order_lines import build_ledger_entries
from stallbook.plans import maintenance, maintenance_sql
from stallbook.sources.books import Warehouse
from stallbook.sources.inputs import InputTables
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    create_duckdb,
    to_row_dicts,
)
from tests.support.example import collect_tuples
from tests.support.scrambled import write_random_tables
from tests.support.streams import StreamSimulator
from tests.support.tables import payment, write_tables


@pytest.mark.parametrize(
    ("job", "sql", "feed"),
    [
        (
            maintenance.sales_report_upsert,
            maintenance_sql.SALES_REPORT_UPSERT_SQL,
            "sales_report",
        ),
        (
            maintenance.settlement_merge,
            maintenance_sql.SETTLEMENT_MERGE_SQL,
            "settlement",
        ),
        (
            maintenance.operation_state_history,
            maintenance_sql.OPERATION_STATE_HISTORY_SQL,
            "activities",
        ),
    ],
    ids=["sales", "movements", "versions"],
)
def test_merge_is_idempotent_and_handles_out_of_order_drops(
    spark, tmp_path, output, job, sql, feed
):
    source_folder = write_random_tables(tmp_path, seed=3)
    simulator = StreamSimulator(source_folder, tmp_path, feed)
    last_drop = max(row["drop_date"] for row in simulator.waiting[feed])

    simulator.deliver(lambda row: row["drop_date"] == last_drop)
    job(spark, simulator.folder, output)
    simulator.deliver()

    assert_matches_sql(
        job(spark, simulator.folder, output), create_duckdb(source_folder), sql
    )


def test_long_backlog_merge_matches_sql(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(maintenance, "LONG_BACKLOG", 2)
    folder = write_random_tables(tmp_path, seed=4)

    merged_df = maintenance.settlement_merge(spark, folder)

    assert_matches_sql(
        merged_df, create_duckdb(folder), maintenance_sql.SETTLEMENT_MERGE_SQL
    )


def test_corrections_update_sales_and_ledger_without_rewriting_other_partitions(
    spark, tmp_path, output
):
    history = [
        {
            "operation_id": "1,2,1",
            "sale_amount": 300,
            "item_id": "100",
            "product_cost": 9,
        },
        {"operation_id": "3", "sale_amount": 100, "item_id": "100", "quantity": 2.5},
        {
            "operation_id": "4",
            "sale_amount": 100,
            "item_id": "uncosted",
            "file_date": date(2023, 8, 1),
        },
    ]
    folder = write_tables(
        tmp_path,
        sales_history=history,
        activities=[
            payment("1", "A", amount_refunded=30),
            payment("2", "A", amount_refunded=5),
        ],
        listing_costs=[
            {"listing_id": "100", "unit_cost": 4},
            {"listing_id": "100", "unit_cost": 3},
        ],
    )
    warehouse = Warehouse(spark, output).open_with(
        InputTables(spark, folder).sales_history
    )
    warehouse.rebuild_ledger()

    assert (
        maintenance.late_refund_merge(spark, folder, output).where("corrected").count()
        == 1
    )
    assert (
        maintenance.product_cost_backfill(spark, folder, output)
        .where("backfilled")
        .count()
        == 1
    )
    assert (
        maintenance.late_refund_merge(spark, folder, output).where("corrected").count()
        == 0
    )

    assert collect_tuples(
        warehouse.sales(),
        "operation_id",
        "sale_amount",
        "amount_refunded",
        "product_cost",
    ) == [
        ("1,2,1", 0, 35, 9),
        ("3", 100, 0, 10),
        ("4", 100, 0, None),
    ]
    assert_same_rows(
        to_row_dicts(warehouse.ledger()),
        to_row_dicts(build_ledger_entries(warehouse.sales())),
    )
    assert len(list(Path(output).glob("sales/*/file_month=2023-08-01"))) == 1
