"""Shuffle volume per payment must not increase when a load outgrows Spark's broadcast threshold and partition count."""

import random
import re
from datetime import date, timedelta
from pathlib import Path
from unittest import mock

import pytest

from stallbook.operators import joins
from stallbook.operators.checkouts import find_booked_checkouts
from stallbook.operators.reconciliation import MatchedOperations, Reconciliation
from stallbook.plans.reconciliation import sales_ledger
from stallbook.sources.inputs import InputTables
from stallbook.sources.scratch import ScratchFolder
from tests.support.example import collect_tuples
from tests.support.tables import payment, write_tables
from tests.support.work import shuffled_bytes, stages_run

PAYMENTS, TEXT_BYTES = 100, 20_000
TOTAL_TEXT_BYTES = PAYMENTS * TEXT_BYTES
IDS = [f"{index:03}" for index in range(PAYMENTS)]


@pytest.fixture(autouse=True)
def no_broadcasts(set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def exports(spark, tmp_path):
    """Return a factory for synthetic exports of settled payments with no pack ID. Any table can be overridden."""
    tables = {
        "activities": [payment(op_id, op_id) for op_id in IDS],
        "settlement": [
            {"source_id": op_id, "transaction_amount": 120} for op_id in IDS
        ],
        "sales_report": [{"sale_no": op_id, "units": 3} for op_id in IDS],
        "listing_costs": [{"listing_id": "100", "unit_cost": 5}],
    }
    return lambda **overrides: InputTables(
        spark, write_tables(tmp_path / "inputs", **tables | overrides)
    )


def generate_large_text(seed):
    """Generate random text large enough to dominate the shuffle size."""
    return random.Random(seed).randbytes(TEXT_BYTES // 2).hex()


def build_reconciliation(inputs):
    return Reconciliation.of(
        inputs.activities,
        inputs.settlement,
        inputs.sales_report,
        ScratchFolder(inputs.spark),
    )


def shuffle_keys(df):
    """Return the first key column of each hash-partitioning exchange in the plan, unwrapping xxhash64 calls."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sorted(
        re.findall(r"Exchange hashpartitioning\(+(?:xxhash64\()?(\w+)#", plan)
    )


def test_filters_and_deduplicates_exports_in_one_shuffle_above_session_partition_count(
    spark, exports, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    inputs = exports(
        activities=[
            payment(op_id, op_id, reason=generate_large_text(op_id))
            for op_id in [*IDS, IDS[-1]]
        ]
    )
    new_activities_df = inputs.activities.where("external_reference != '000'")

    with stages_run(spark) as stages:
        matched = MatchedOperations.of(
            inputs.activities,
            inputs.settlement,
            ScratchFolder(spark),
            new=new_activities_df,
        )

    assert collect_tuples(matched.operations, "operation_id") == [
        (op_id,) for op_id in IDS[1:]
    ]
    assert shuffled_bytes(stages) < 1.5 * TOTAL_TEXT_BYTES


def test_finds_booked_checkouts_in_one_shuffle(spark):
    activities_df = spark.sql(
        "VALUES ('both'), ('both'), ('new'), ('new'), (NULL) AS (external_reference)"
    )
    sales_df = spark.sql(
        "VALUES ('both'), ('both'), ('old'), ('old'), (NULL) AS (external_reference)"
    )

    with stages_run(spark) as stages:
        booked_checkouts = find_booked_checkouts(activities_df, sales_df).collect()

    assert len(booked_checkouts) == 2 and set(booked_checkouts) == {("both",), (None,)}
    assert sum(stage.shuffled_bytes > 0 for stage in stages) == 1


def test_ledger_write_skips_repartition_for_few_export_dates(spark, exports):
    inputs = exports(
        activities=[
            payment(op_id, op_id, reason=generate_large_text(op_id)) for op_id in IDS
        ]
    )

    with stages_run(spark) as stages:
        ledger_df = sales_ledger(spark, inputs.folder)

    assert (
        collect_tuples(
            ledger_df.where("transaction_type = 'transaction_amount'"), "amount"
        )
        == [(120,)] * PAYMENTS
    )
    # Allow three shuffles: by export, operation and line.
    assert shuffled_bytes(stages) < 3.5 * TOTAL_TEXT_BYTES


def test_ledger_write_produces_one_file_per_date_for_many_export_dates(
    spark, exports, output, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    file_dates = [date(2023, 7, 1) + timedelta(index % 40) for index in range(PAYMENTS)]
    inputs = exports(
        activities=[
            payment(op_id, op_id) | {"file_date": day}
            for op_id, day in zip(IDS, file_dates)
        ]
    )

    ledger_df = sales_ledger(spark, inputs.folder, output)

    assert (
        ledger_df.where("transaction_type = 'transaction_amount'").count() == PAYMENTS
    )
    assert len(list(Path(output, "ledger").rglob("*.parquet"))) == 40


def test_sales_report_is_shuffled_once_for_order_and_pack_lookups(spark, exports):
    unpaid_sales = [
        {
            "sale_no": f"unpaid {op_id}",
            "units": 1,
            "channel": generate_large_text(op_id),
        }
        for op_id in IDS
    ]
    units_by_sale = {"000": 2, "pack 000": 7, "001": 0, "pack 001": 5, "pack 002": 0}
    paid_sales = [
        {"sale_no": sale_no, "units": units, "channel": sale_no}
        for sale_no, units in units_by_sale.items()
    ]
    settlement = [{"source_id": op_id, "pack_id": f"pack {op_id}"} for op_id in IDS]
    reconciliation = build_reconciliation(
        exports(settlement=settlement, sales_report=paid_sales + unpaid_sales)
    )

    with stages_run(spark) as stages:
        lines = collect_tuples(
            reconciliation.uncosted_lines(), "order_id", "quantity", "marketplace"
        )

    assert lines == [
        ("000", 2, "000"),
        ("001", 5, "pack 001"),
        *[(op_id, 0, "Mercado Libre") for op_id in IDS[2:]],
    ]
    assert shuffled_bytes(stages) < 1.5 * TOTAL_TEXT_BYTES


@pytest.mark.parametrize(
    ("unnumbered_units", "asked"), [(0, PAYMENTS), (4, 2 * PAYMENTS)]
)
def test_null_pack_id_is_looked_up_only_if_null_sale_no_has_units(
    spark, exports, unnumbered_units, asked
):
    lines_df = build_reconciliation(
        exports(sales_report=[{"sale_no": None, "units": unnumbered_units}])
    ).uncosted_lines()

    with stages_run(spark) as stages:
        quantities = lines_df.select("quantity").collect()

    assert quantities == [(unnumbered_units,)] * PAYMENTS
    # Besides the lookup keys, allow for the payments, their shipping keys, the single report row and a copy per match.
    assert sum(
        stage.shuffled_rows for stage in stages
    ) <= asked + 2 * PAYMENTS + 1 + PAYMENTS * bool(unnumbered_units)


def test_exports_are_shuffled_once_without_partition_key_column(spark, exports):
    inputs = exports()

    with mock.patch.object(
        ScratchFolder,
        "materialize",
        autospec=True,
        side_effect=ScratchFolder.materialize,
    ) as materialize_spy:
        MatchedOperations.of(inputs.activities, inputs.settlement, ScratchFolder(spark))

    assert shuffle_keys(materialize_spy.call_args_list[0].args[1]) == [
        "operation_id",
        "source_id",
    ]


@pytest.mark.parametrize("hot", [[], [1, 2]])
def test_cost_lookup_shuffles_keys_once_without_hash_column(spark, hot):
    lines_df = spark.sql("VALUES ('a', 1), ('b', 2) AS (item_id, line)")
    costs_df = spark.sql("VALUES ('a', 5), ('c', 6) AS (item_id, unit_cost)")
    partitioned = joins.PartitionedRows(joins.with_partition_key(lines_df, "line"), 9)

    joined_df = joins.lookup_in_place(
        partitioned.rows, costs_df, "item_id", partitioned, hot=hot
    )

    assert shuffle_keys(joined_df) == [
        "_offered_at",
        "_offered_at",
        joins.PLACE,
        "item_id",
    ]
    assert collect_tuples(joined_df, "line", "unit_cost") == [(1, 5), (2, None)]
