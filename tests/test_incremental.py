from collections import defaultdict
from datetime import date

import pytest

from stallbook import schemas
from stallbook.plans import (
    audits,
    incremental,
    maintenance,
    reconciliation,
    sales_steps,
)
from stallbook.plans.stocking_sql import INVENTORY_REPLENISHMENT_SQL
from stallbook.reports.quality import find_ledger_total_mismatches
from stallbook.sources.books import Warehouse
from stallbook.sources.inputs import InputTables
from stallbook.sources.tables import Table
from stallbook.streaming.loads import stream_incremental_run
from tests.support.compare import assert_matches_sql, assert_same_rows, to_row_dicts
from tests.support.example import collect_tuples
from tests.support.plain_loading import load_drops_sequentially
from tests.support.scrambled import write_random_tables
from tests.support.streams import StreamSimulator
from tests.support.tables import payment, read_rows, shipment, write_tables

DAYS = [date(2023, 7, day) for day in range(1, 6)]


@pytest.fixture(scope="module")
def one_by_one(rough_dir):
    return load_drops_sequentially(rough_dir)


def with_drop_metadata(drop_index, *rows):
    metadata = {
        "drop_date": DAYS[drop_index],
        "file_date": DAYS[drop_index],
        "source_file": f"export{drop_index}",
    }
    return [{**row, **metadata} for row in rows]


def write_drops(folder, activities, settled=range(len(DAYS)), **tables):
    return write_tables(
        folder,
        activities=activities,
        settlement=[
            row
            for index in settled
            for row in with_drop_metadata(index, {"source_id": "other"})
        ],
        sales_report=[
            row
            for index in range(len(DAYS))
            for row in with_drop_metadata(index, {"sale_no": "other"})
        ],
        listing_costs=[{"listing_id": "other"}],
        **tables,
    )


def test_single_pass_matches_sequential_load(spark, rough_dir, one_by_one, output):
    expected_rows, reference_db = one_by_one
    history = [
        {**row, "drop_date": None} for row in read_rows(rough_dir, "sales_history")
    ]

    assert_same_rows(
        to_row_dicts(incremental.incremental_run(spark, rough_dir, output)),
        history + expected_rows["sales"],
    )

    # A second run has no pending drops but still refreshes the inventory.
    assert_matches_sql(
        incremental.inventory_after_load(spark, rough_dir, output),
        reference_db,
        INVENTORY_REPLENISHMENT_SQL,
    )
    warehouse = Warehouse(spark, output)
    assert_same_rows(to_row_dicts(warehouse.ledger()), expected_rows["ledger"])
    assert_same_rows(to_row_dicts(warehouse.cancelled()), expected_rows["cancelled"])
    assert collect_tuples(warehouse.skipped(), "missing_feeds") == [("settlement",)]


def test_single_pass_matches_sequential_load_on_random_data(spark, tmp_path):
    folder = write_random_tables(tmp_path, seed=2)

    new_sales_df = incremental.incremental_run(spark, folder).where(
        "drop_date IS NOT NULL"
    )

    assert_same_rows(
        to_row_dicts(new_sales_df), load_drops_sequentially(folder)[0]["sales"]
    )


def test_restarted_run_matches_uninterrupted_run(spark, rough_dir, one_by_one):
    amounts = defaultdict(list)
    for table, rows in one_by_one[0].items():
        for row in rows:
            amounts[table, row["drop_date"]].append(
                row["amount" if table == "ledger" else "transaction_amount"] or 0
            )

    totals_df = incremental.incremental_run_restart(spark, rough_dir)

    assert collect_tuples(totals_df, *totals_df.columns) == sorted(
        (*key, len(values), sum(values)) for key, values in amounts.items()
    )


def test_stream_matches_sequential_load(spark, rough_dir, one_by_one, tmp_path, output):
    simulator = StreamSimulator(rough_dir, tmp_path, "activities")
    first_drop = min(row["drop_date"] for row in simulator.waiting["activities"])

    simulator.deliver(lambda row: row["drop_date"] == first_drop)
    with simulator.crash_after_storing():
        stream_incremental_run(spark, simulator.folder, output)
    simulator.deliver()

    assert_same_rows(
        to_row_dicts(stream_incremental_run(spark, simulator.folder, output)),
        one_by_one[0]["sales"],
    )
    assert_same_rows(
        to_row_dicts(Warehouse(spark, output).cancelled()), one_by_one[0]["cancelled"]
    )


def test_later_drops_do_not_update_loaded_checkouts(spark, tmp_path, output):
    activities = [
        *with_drop_metadata(
            0,
            payment("1", "refunded later"),
            payment("2", "only failed", status="rejected"),
        ),
        *with_drop_metadata(
            0,
            shipment("3", "shipped first", 10),
            payment("4", None),
            payment("5", "in history"),
        ),
        *with_drop_metadata(
            1, payment("1", "refunded later", status="refunded", amount_refunded=100)
        ),
        *with_drop_metadata(
            1,
            payment("2", "only failed", status="rejected"),
            payment("6", "shipped first"),
        ),
    ]
    history = [{"external_reference": "in history"}, {"external_reference": None}]

    warehouse = incremental.update_books(
        spark, write_drops(tmp_path, activities, sales_history=history), output
    )

    new_sales_df = warehouse.sales().where("drop_date IS NOT NULL")
    assert collect_tuples(
        new_sales_df, "operation_id", "amount_refunded", "shipping_cost_by_seller"
    ) == [("1", 0, 0), ("6", 0, 0)]
    assert collect_tuples(warehouse.cancelled(), "operation_id", "drop_date") == [
        ("2", DAYS[0]),
        ("2", DAYS[1]),
    ]
    assert warehouse.inventory.read().isEmpty()


def test_export_rejection_cascades_to_next_export(spark, tmp_path, output):
    def make_export(index, invalid_ref, valid_ref):
        return with_drop_metadata(
            index,
            payment(f"bad{index}", invalid_ref, date_created="#####"),
            payment(f"good{index}", valid_ref),
        )

    # Each export's only invalid row belongs to a checkout that the previous export would load if accepted.
    activities = [
        *make_export(0, "never booked", "A"),
        *make_export(1, "A", "B"),
        *make_export(2, "B", "C"),
    ]
    activities += [*make_export(3, "in history", "D"), *make_export(4, "D", "E")]
    folder = write_drops(
        tmp_path, activities, sales_history=[{"external_reference": "in history"}]
    )

    warehouse = incremental.update_books(spark, folder, output)

    new_sales_df = warehouse.sales().where("drop_date IS NOT NULL")
    assert collect_tuples(new_sales_df, "external_reference") == [("D",), ("E",)]
    assert collect_tuples(warehouse.rejects(), "file_path") == [
        ("export0",),
        ("export1",),
        ("export2",),
    ]
    assert_same_rows(
        to_row_dicts(new_sales_df), load_drops_sequentially(folder)[0]["sales"]
    )


def test_skipped_drop_loads_once_missing_feed_arrives(spark, tmp_path, output):
    activities = with_drop_metadata(0, payment("1", "A"))
    warehouse = incremental.update_books(
        spark, write_drops(tmp_path / "before", activities, settled=[]), output
    )
    assert warehouse.sales().isEmpty()
    assert (DAYS[0], "settlement") in collect_tuples(
        warehouse.skipped(), "drop_date", "missing_feeds"
    )

    warehouse = incremental.update_books(
        spark, write_drops(tmp_path / "after", activities), output
    )

    assert collect_tuples(warehouse.sales(), "operation_id") == [("1",)]
    assert (DAYS[0],) not in collect_tuples(warehouse.skipped(), "drop_date")


@pytest.mark.parametrize("table", ["sales", "ledger", "cancelled"])
def test_partial_load_is_not_visible_and_retry_completes_without_duplicates(
    spark, tmp_path, output, table
):
    def interrupt_load(written_table):
        if written_table == table:
            raise incremental.LoadInterrupted

    inputs = InputTables(
        spark,
        write_drops(
            tmp_path,
            with_drop_metadata(
                0, payment("1", "A"), payment("2", "B", status="pending")
            ),
        ),
    )
    with pytest.raises(incremental.LoadInterrupted):
        incremental.load_pending_drops(
            Warehouse(spark, output, after_write=interrupt_load), inputs
        )
    warehouse = Warehouse(spark, output)
    assert incremental.compute_load_totals(warehouse).isEmpty()

    incremental.load_pending_drops(warehouse, inputs)

    totals_df = incremental.compute_load_totals(warehouse)
    assert collect_tuples(totals_df, "table_name", "row_count") == [
        ("cancelled", 1),
        ("ledger", 4),
        ("sales", 1),
    ]


def test_stored_table_schema_mismatch_raises(spark, output):
    legacy_df = spark.createDataFrame([(DAYS[0], 1.0)], "file_date date, cost double")
    Table(spark, f"{output}/sales", legacy_df.schema, "file_date").append(
        legacy_df, "older-release"
    )

    with pytest.raises(schemas.SchemaError, match="product_cost"):
        Warehouse(spark, output)


def test_missing_sales_history_defaults_to_empty(spark, tmp_path):
    history_df = InputTables(spark, str(tmp_path)).opening_sales

    assert history_df.schema == schemas.SALES_SCHEMA
    assert history_df.isEmpty()


def test_stream_loads_skipped_drop_once_missing_feed_arrives(spark, tmp_path, output):
    activities = with_drop_metadata(
        0, payment("1", "A"), payment("2", "B", status="rejected")
    )
    simulator = StreamSimulator(
        write_drops(tmp_path, activities, settled=[0]),
        tmp_path,
        "activities",
        "settlement",
    )
    simulator.deliver(lambda row: "operation_id" in row)
    with simulator.crash_after_storing():
        stream_incremental_run(spark, simulator.folder, output)
    warehouse = Warehouse(spark, output)
    assert collect_tuples(warehouse.skipped(), "drop_date", "missing_feeds")[:2] == [
        (DAYS[0], "settlement"),
        (DAYS[1], "activities,settlement"),
    ]

    simulator.deliver()

    assert collect_tuples(
        stream_incremental_run(spark, simulator.folder, output), "operation_id"
    ) == [("1",)]
    assert collect_tuples(warehouse.cancelled(), "operation_id") == [("2",)]
    assert collect_tuples(warehouse.skipped(), "drop_date") == [
        (day,) for day in DAYS[1:]
    ]


def test_restart_job_interrupts_and_recovers_single_drop(spark, tmp_path, output):
    totals_df = incremental.incremental_run_restart(
        spark, write_drops(tmp_path, with_drop_metadata(0, payment("1", "A"))), output
    )

    assert collect_tuples(totals_df, "table_name", "row_count") == [
        ("ledger", 4),
        ("sales", 1),
    ]
    assert any(
        "/sales/" in folder for folder in Warehouse(spark, output).obsolete_folders()
    )


def test_jobs_share_one_warehouse(spark, tmp_path, output):
    activities = with_drop_metadata(
        0, payment("1", "A"), payment("2", "B", status="rejected")
    )
    activities += with_drop_metadata(
        0, payment("3", "old", status="refunded", amount_refunded=5)
    )
    history = [{"external_reference": "old", "operation_id": "3", "sale_amount": 10}]
    folder = write_drops(tmp_path / "first", activities, sales_history=history)
    other_folder = write_drops(
        tmp_path / "other", with_drop_metadata(1, payment("4", "C", status="pending"))
    )

    reconciliation.failed_payments(spark, other_folder, output)
    for job in (
        incremental.incremental_run,
        maintenance.late_refund_merge,
        maintenance.ledger_rebuild,
    ):
        job(spark, folder, output)
    failed_df = reconciliation.failed_payments(spark, folder, output)

    warehouse = Warehouse(spark, output)
    assert collect_tuples(failed_df, "operation_id") == [("2",)]
    assert collect_tuples(warehouse.cancelled(), "operation_id") == [("2",), ("4",)]
    assert collect_tuples(warehouse.sales(), "operation_id", "amount_refunded") == [
        ("1", 0),
        ("3", 5),
    ]
    assert find_ledger_total_mismatches(warehouse.sales(), warehouse.ledger()).isEmpty()


def test_appends_new_exports_and_skips_duplicates(spark, tmp_path, output):
    first_batch = [payment("1", "A"), payment("2", "B", status="rejected")]
    sales_steps.appended_sales(
        spark, write_drops(tmp_path / "first", first_batch), output
    )

    new_sales_df = sales_steps.appended_sales(
        spark, write_drops(tmp_path / "both", [*first_batch, payment("3", "C")]), output
    )

    assert collect_tuples(new_sales_df, "operation_id") == [("3",)]
    assert collect_tuples(Warehouse(spark, output).sales(), "operation_id") == [
        ("1",),
        ("3",),
    ]
    assert collect_tuples(Warehouse(spark, output).cancelled(), "operation_id") == [
        ("2",)
    ]


def test_audits_are_consistent_with_loaded_sales(spark, tmp_path):
    def make_settlement(operation_id):
        return {
            "source_id": operation_id,
            "transaction_type": "SETTLEMENT",
            "taxes_amount": -7,
            "mkp_fee_amount": -3,
        }

    # The first drop's export is rejected, and the second drop is skipped because it has no settlement export.
    folder = write_tables(
        tmp_path,
        activities=[
            *with_drop_metadata(
                0,
                payment("in rejected", "A"),
                payment("on time", "B"),
                payment("x", "X", date_created="###"),
            ),
            *with_drop_metadata(1, payment("in skipped", "C"), payment("on time", "B")),
            *with_drop_metadata(
                2,
                payment("first of A", "A"),
                payment("on time", "B"),
                payment("settled late", "C"),
            ),
            *with_drop_metadata(3, payment("second of A", "A")),
        ],
        settlement=[
            *with_drop_metadata(0, make_settlement("other")),
            *with_drop_metadata(2, make_settlement("on time")),
            *with_drop_metadata(
                3, make_settlement("settled late"), make_settlement("in skipped")
            ),
        ],
        sales_report=[
            row
            for index in range(4)
            for row in with_drop_metadata(index, {"sale_no": "other"})
        ],
        listing_costs=[{"listing_id": "other"}],
    )

    sales_df = incremental.incremental_run(spark, folder)
    assert collect_tuples(sales_df, "operation_id", "taxes_amount") == [
        ("first of A", 0),
        ("on time", 7),
        ("settled late", 0),
    ]
    assert collect_tuples(
        audits.unbooked_payments(spark, folder), "operation_id", "drop_date"
    ) == [("second of A", DAYS[3])]
    late_df = audits.late_settlements(spark, folder)
    assert collect_tuples(late_df, *late_df.columns) == [
        ("settled late", "C", DAYS[2], DAYS[3], 7, 3)
    ]
