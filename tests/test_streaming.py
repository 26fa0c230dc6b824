"""Streaming jobs must produce the same tables regardless of micro-batch boundaries and after crash recovery."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest

from stallbook.schemas import REJECTS_SCHEMA
from stallbook.sources.feeds import ACTIVITIES
from stallbook.sources.tables import Table
from stallbook.streaming import (
    alerts,
    alerts_sql,
    loads,
    loads_sql,
    payments,
    payments_sql,
    sessions,
    sessions_sql,
)
from tests.support.compare import assert_matches_sql, create_duckdb, to_row_dicts
from tests.support.example import collect_tuples
from tests.support.files import deliveries, export
from tests.support.streams import StreamSimulator
from tests.support.tables import payment, write_tables

ORDER_INDEPENDENT_JOBS = {
    "operations": (
        payments.stream_operations_upsert,
        payments_sql.STREAM_OPERATIONS_UPSERT_SQL,
        ["activities"],
    ),
    "totals": (
        payments.stream_daily_payment_totals,
        payments_sql.STREAM_DAILY_PAYMENT_TOTALS_SQL,
        ["activities"],
    ),
    "matches": (
        payments.stream_settlement_match,
        payments_sql.STREAM_SETTLEMENT_MATCH_SQL,
        ["activities", "settlement"],
    ),
    "sessions": (
        sessions.stream_payment_sessions,
        sessions_sql.STREAM_PAYMENT_SESSIONS_SQL,
        ["activities"],
    ),
    "alerts": (
        alerts.stream_reorder_alerts,
        alerts_sql.STREAM_REORDER_ALERTS_SQL,
        ["sales_history"],
    ),
}


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_JOBS)
def test_output_is_independent_of_arrival_order(
    spark, rough_dir, tmp_path, output, name
):
    job, sql, source_tables = ORDER_INDEPENDENT_JOBS[name]
    simulator = StreamSimulator(rough_dir, tmp_path, *source_tables)
    rng = random.Random(1)

    simulator.deliver(lambda row: rng.random() < 0.4)
    job(spark, simulator.folder, output)
    simulator.deliver(lambda row: rng.random() < 0.6)
    with simulator.crash_after_storing():
        job(spark, simulator.folder, output)
    simulator.deliver()

    assert_matches_sql(
        job(spark, simulator.folder, output), create_duckdb(rough_dir), sql
    )


def test_booked_checkout_state_is_recovered_after_crash(
    spark, rough_dir, tmp_path, output
):
    simulator = StreamSimulator(rough_dir, tmp_path, "activities")
    drop_dates = sorted({row["drop_date"] for row in simulator.waiting["activities"]})

    simulator.deliver(lambda row: row["drop_date"] in drop_dates[:2])
    with simulator.crash_after_storing():
        loads.stream_new_references(spark, simulator.folder, output)
    simulator.deliver()

    new_references_df = loads.stream_new_references(spark, simulator.folder, output)
    assert_matches_sql(
        new_references_df, create_duckdb(rough_dir), loads_sql.STREAM_NEW_REFERENCES_SQL
    )


def test_late_attempt_merges_two_sessions(spark, tmp_path, output):
    event_times = {
        "1": "10:00:00",
        "2": "11:00:00",
        "3": "11:30:01",
        "late": "10:30:00",
    }
    activities = [
        payment(operation, "A", date_created=f"1/7/2023 {time}")
        for operation, time in event_times.items()
    ]
    simulator = StreamSimulator(
        write_tables(tmp_path, activities=activities), tmp_path, "activities"
    )

    simulator.deliver(lambda row: row["operation_id"] != "late")
    assert (
        sessions.stream_payment_sessions(spark, simulator.folder, output).count() == 3
    )
    simulator.deliver()
    merged_sessions = to_row_dicts(
        sessions.stream_payment_sessions(spark, simulator.folder, output)
    )

    assert sorted((row["first_at"], row["attempts"]) for row in merged_sessions) == [
        (datetime(2023, 7, 1, 10, tzinfo=UTC), 3),
        (datetime(2023, 7, 1, 11, 30, 1, tzinfo=UTC), 1),
    ]


def test_batch_reads_only_week_partitions_of_affected_sessions(spark, tmp_path, output):
    long_session_times = [
        datetime(2023, 7, 1) + timedelta(minutes=30 * step) for step in range(48 * 20)
    ]
    event_times = {
        "old": datetime(2022, 1, 6, 12),
        **dict(enumerate(long_session_times)),
    }
    activities = [
        payment(str(operation), "A", date_created=f"{ts:%d/%m/%Y %H:%M:%S}")
        for operation, ts in event_times.items()
    ]
    simulator = StreamSimulator(
        write_tables(tmp_path, activities=activities), tmp_path, "activities"
    )
    simulator.deliver(lambda row: row["operation_id"] != "900")
    sessions.stream_payment_sessions(spark, simulator.folder, output)
    # Corrupt the old partition's data so that scanning it would fail. The Parquet footer stays intact.
    (old_week_file,) = Path(output, "payment_attempts").glob("*/week=2022-*/*.parquet")
    old_week_file.write_bytes(b"PAR1" + b"\xff" * 60 + old_week_file.read_bytes()[64:])
    old_week_file.with_name(f".{old_week_file.name}.crc").write_bytes(b"")
    simulator.deliver()

    assert collect_tuples(
        sessions.stream_payment_sessions(spark, simulator.folder, output), "attempts"
    ) == [(1,), (960,)]


def test_alert_is_cleared_when_window_advances(spark, tmp_path, output):
    sales = [
        {"sku": "A", "date_created": date(2023, 1, 1), "quantity": 30},
        {"sku": "A", "quantity": 3},
    ]
    input_dir = write_tables(
        tmp_path, sales_history=sales, stock_home=[{"sku": "A", "home_units": 2}]
    )
    simulator = StreamSimulator(input_dir, tmp_path, "sales_history")

    simulator.deliver(lambda row: row["quantity"] == 30)
    alerts_df = alerts.stream_reorder_alerts(spark, simulator.folder, output)
    assert collect_tuples(alerts_df, "sku", "sales_until_arrival") == [("A", 20)]
    simulator.deliver()
    assert alerts.stream_reorder_alerts(spark, simulator.folder, output).isEmpty()


def test_keeps_latest_file_delivery_regardless_of_arrival_order(
    spark, tmp_path, output
):
    def make_file_name(suffix):
        return f"activities-collection-20230701093000-{suffix}.csv"

    def make_export(payment_count):
        return export(ACTIVITIES, [payment(str(i), "A") for i in range(payment_count)])

    files = deliveries(
        (make_file_name("overtaken"), make_export(5)),
        (make_file_name("overtaken"), make_export(1)),
        (make_file_name("resent"), make_export(1)),
        (make_file_name("spoiled"), make_export(1)),
        (make_file_name("repaired"), b""),
        (make_file_name("resent"), make_export(2)),
        (make_file_name("spoiled"), b""),
        (make_file_name("repaired"), make_export(3)),
    )
    simulator = StreamSimulator(
        write_tables(tmp_path, drop_files=files), tmp_path, "drop_files"
    )

    simulator.deliver(lambda row: 1 <= row["file_id"] <= 4)
    with simulator.crash_after_storing():
        loads.stream_drop_folder(spark, simulator.folder, output)
    simulator.deliver()

    loaded_df = loads.stream_drop_folder(spark, simulator.folder, output)
    assert collect_tuples(loaded_df, "source_file", "row_count", "amount_total") == [
        (make_file_name("overtaken"), 1, 100),
        (make_file_name("repaired"), 3, 300),
        (make_file_name("resent"), 2, 200),
    ]
    rejects_df = Table(spark, f"{output}/raw_rejects", REJECTS_SCHEMA).read()
    assert collect_tuples(rejects_df, "file_path", "verdict") == [
        (make_file_name("spoiled"), "unreadable")
    ]
