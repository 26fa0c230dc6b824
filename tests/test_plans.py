"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from datetime import UTC, datetime
from unittest import mock

import pytest

from stallbook.operators.checkouts import new_in_turn, not_yet_booked
from stallbook.plans import audits, incremental, reconciliation, stocking, trading
from stallbook.sources.deliveries import filter_by_delivery_days, with_content
from stallbook.sources.inputs import InputTables
from stallbook.sources.scratch import ScratchFolder, materialize
from tests.support.example import collect_tuples
from tests.support.tables import payment, write_tables


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def unabridged_plans(set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "2000")


def test_replenishment_prunes_history_scan_to_three_columns(spark, data_dir):
    plan = get_physical_plan(
        stocking.compute_current_replenishment(InputTables(spark, data_dir))
    )

    read_schemas = re.findall(r"sales_history\.parquet.*ReadSchema: (.*)", plan)

    assert read_schemas == ["struct<date_created:date,sku:string,quantity:double>"]


def test_filters_are_pushed_down_to_scan(spark, data_dir):
    plan = get_physical_plan(audits.missing_cost_listings(spark, data_dir))

    assert re.search(
        r"PushedFilters: .*IsNull\(product_cost\), GreaterThanOrEqual\(date_created,2023-06-01\)",
        plan,
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(trading.top_skus_by_margin(spark, data_dir)),
    )


def test_order_lines_need_no_broadcast_python_udf_or_single_partition(
    spark, data_dir, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    inputs = InputTables(spark, data_dir)

    plan = get_physical_plan(
        reconciliation.reconcile_all(inputs).lines(inputs.listing_costs)
    )

    assert not re.search("Broadcast|Cartesian|Python|Arrow|SinglePartition", plan)
    # A windowed collect_list would copy the full lists onto every payment row of an order line.
    assert "collect_list" in plan and not re.search("Window.*collect_list", plan)


@pytest.mark.parametrize("new_rows", [not_yet_booked, new_in_turn])
def test_small_drop_filters_large_history_before_shuffle(
    spark, tmp_path, set_conf, new_rows
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "4k")
    history = [
        {"external_reference": checkout}
        for checkout in [None, *map(str, range(30_000))]
    ]
    activities = [
        payment("1", "7"),
        payment("2", None),
        payment("3", "new"),
        payment("4", "new"),
    ]
    inputs = InputTables(
        spark, write_tables(tmp_path, sales_history=history, activities=activities)
    )

    new_df = new_rows(inputs.activities, inputs.sales_history)

    assert re.search(
        r"BroadcastHashJoin .*LeftSemi.*\n(?:(?!.*Exchange).*\n)*?.*sales_history\.parquet",
        get_physical_plan(new_df),
    )
    assert collect_tuples(new_df, "operation_id") == [("3",), ("4",)]


def test_reads_only_days_of_selected_deliveries(spark, tmp_path):
    files = [
        {
            "file_id": day,
            "file_path": str(day),
            "modified_at": datetime(2023, 7, day, tzinfo=UTC),
            "content": b"",
        }
        for day in range(1, 8)
    ]
    deliveries_df = InputTables(
        spark, write_tables(tmp_path, drop_files=files)
    ).drop_files

    filtered_df = filter_by_delivery_days(
        deliveries_df, deliveries_df.where("file_id IN (2, 5, 6)")
    )

    assert re.search(
        r"PushedFilters: .*Or\(And\(GreaterThanOrEqual\(modified_at",
        get_physical_plan(filtered_df),
    )
    assert collect_tuples(filtered_df, "file_id") == [(2,), (5,), (6,)]
    assert filter_by_delivery_days(deliveries_df, deliveries_df.limit(0)).isEmpty()


def test_load_scans_history_once_for_booked_checkouts(spark, data_dir):
    inputs = InputTables(spark, data_dir)

    with mock.patch.object(
        ScratchFolder,
        "materialize",
        autospec=True,
        side_effect=ScratchFolder.materialize,
    ) as materialize_spy:
        results = incremental.split_rejects_and_new_rows(
            inputs.activities, inputs.sales_history, ScratchFolder(spark)
        )

    computed_dfs = [
        *results,
        *(call.args[1] for call in materialize_spy.call_args_list),
    ]
    assert (
        sum(get_physical_plan(df).count("sales_history.parquet") for df in computed_dfs)
        == 1
    )


def test_file_contents_are_filtered_before_shuffle(spark, data_dir):
    deliveries_df = InputTables(spark, data_dir).drop_files

    plan = get_physical_plan(
        with_content(materialize(deliveries_df.drop("content").limit(3)), deliveries_df)
    )

    assert "Exchange hashpartitioning" not in plan[plan.index("BroadcastHashJoin") :]
