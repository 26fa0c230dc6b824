from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from stallbook import Settings
from stallbook.plans import reconciliation
from stallbook.schemas import REJECTS_SCHEMA, SchemaError
from stallbook.sources.books import Warehouse
from stallbook.sources.tables import Table
from tests.support.example import (
    EXAMPLE,
    ORDER_LINE_COLUMNS,
    EXPECTED_ORDER_LINES,
    collect_tuples,
)
from tests.support.tables import make_arrow_table, payment, shipment, write_tables

LATER_EXPORT_METADATA = {
    "source_file": "later",
    "file_date": date(2023, 7, 8),
    "drop_date": date(2023, 7, 8),
}


def test_reconciliation_matches_hand_calculated_example(spark, tmp_path, output):
    input_dir = write_tables(tmp_path, **EXAMPLE)

    sales_df = reconciliation.sales_reconciliation(spark, input_dir, output)

    assert collect_tuples(sales_df, *ORDER_LINE_COLUMNS) == EXPECTED_ORDER_LINES
    first_line = sales_df.where("order_id = 'V1'").first()
    assert (first_line.date_created, first_line.time_created) == (
        date(2023, 6, 11),
        "18:00:00",
    )
    assert first_line.payment_type == "card,wallet"
    assert sales_df.where("order_id = 'V4'").first().marketplace == "Tienda propia"
    cancelled_df = Warehouse(spark, output).cancelled()
    assert collect_tuples(
        cancelled_df, "operation_id", "shipping_cost_by_seller", "transaction_amount"
    ) == [("3", 30, 30)]


def test_ledger_drops_zero_amounts_and_keeps_null_costs(spark, tmp_path):
    ledger = reconciliation.sales_ledger(
        spark, write_tables(tmp_path, **EXAMPLE)
    ).collect()

    assert len(ledger) == 27
    assert sorted(row.order_id for row in ledger if row.amount is None) == [
        "V2",
        "V3",
        "V5",
    ]


@pytest.fixture(scope="module")
def odd_cases(tmp_path_factory):
    activities = [
        payment("n1", None, order_id="unreferenced"),
        payment("n2", None, order_id="unreferenced"),
        shipment("n3", None, 90),
        payment("m1", "two movements"),
        payment("s1", "two shipments"),
        shipment("s2", "two shipments", 60),
        shipment("s3", "two shipments", 30),
        *[payment(f"t{n}", "thirds", sku=str(n)) for n in range(3)],
        shipment("t3", "thirds", 200),
        payment("u1", "unknown shipping", shipping_cost=-5),
        shipment("u2", "unknown shipping", None),
        shipment("v1", "no sale", 40),
        shipment("w1", "refunded shipping", 40, status="refunded", amount_refunded=40),
        payment("i1", "odd item", item_id="MCO12C3OM"),
        payment("c1", "changed", shipment_status="shipped"),
        payment("c1", "changed", shipment_status="delivered", **LATER_EXPORT_METADATA),
        payment("r1", "repeated", date_created="01/06/2023 09:05:00"),
        payment(
            "r1", "repeated", date_created="1/6/2023 9:5:0", **LATER_EXPORT_METADATA
        ),
        payment("p1", "untyped", payment_type=None),
        payment("p2", "untyped"),
        payment("z1", "zero gross", net_received_amount=77),
        payment("k1", "no coupon", coupon_fee=None),
        payment("f1", "no fee", marketplace_fee=None),
        payment("a1", "unknown refund", amount_refunded=None),
        payment("x1", "no status", status=None),
        payment("y1", "stray case", status="Rejected"),
        payment("d1", "undated", date_created=None),
        payment("b1", "edited file", source_file="edited"),
        payment(
            "b2",
            "edited file",
            source_file="edited",
            date_created="31/02/2023 10:00:00",
        ),
        payment("q1", "revised to none"),
        payment("g1", "two costs", item_id="MCO300"),
    ]
    settlement = [
        {"source_id": "m1", "transaction_amount": 100},
        {"source_id": "m1", "transaction_amount": 100, **LATER_EXPORT_METADATA},
        {
            "source_id": "m1",
            "transaction_amount": 100,
            "transaction_type": "ADJUSTMENT",
        },
        {"source_id": "z1", "transaction_amount": 0},
        {"source_id": "k1", "transaction_amount": 100},
        {"source_id": "f1", "transaction_amount": 100, "mkp_fee_amount": -9},
    ]
    sales_report = [
        {"sale_no": "revised to none", "units": 4, "channel": "Tienda propia"},
        {
            "sale_no": "revised to none",
            "units": 0,
            "channel": "Tienda propia",
            **LATER_EXPORT_METADATA,
        },
        {"sale_no": "two costs", "units": 2},
    ]
    listing_costs = [
        {"listing_id": "300", "unit_cost": 10},
        {"listing_id": "300", "unit_cost": 11},
    ]
    input_dir = tmp_path_factory.mktemp("odd_cases")
    return write_tables(
        input_dir,
        activities=activities,
        settlement=settlement,
        sales_report=sales_report,
        listing_costs=listing_costs,
    )


@pytest.fixture(scope="module")
def odd_lines(spark, odd_cases):
    return reconciliation.sales_reconciliation(spark, odd_cases).collect()


@pytest.mark.parametrize(
    ("order", "columns", "expected"),
    [
        ("unreferenced", "shipping_cost_by_seller", [(180,)]),
        ("two movements", "operation_id sale_amount", [("m1,m1", 200)]),
        ("two shipments", "shipping_cost_by_seller sale_amount", [(90, 200)]),
        ("thirds", "shipping_cost_by_seller", [(Decimal("66.6667"),)] * 3),
        ("unknown shipping", "shipping_cost_by_seller", [(0,)]),
        ("no sale", "operation_id", []),
        ("refunded shipping", "operation_type transaction_amount", [("shipping", 40)]),
        ("odd item", "item_id", [("12C3",)]),
        ("changed", "shipment_status", [("delivered",), ("shipped",)]),
        (
            "repeated",
            "operation_id time_created file_date",
            [("r1", "09:05:00", LATER_EXPORT_METADATA["file_date"])],
        ),
        ("untyped", "operation_id payment_type", [("p1,p2", ",card")]),
        (
            "zero gross",
            "transaction_amount net_received_amount shipping_cost_by_customer",
            [(0, 77, -100)],
        ),
        ("no coupon", "transaction_amount net_received_amount", [(100, 0)]),
        ("no fee", "marketplace_fee", [(0,)]),
        ("unknown refund", "sale_amount transaction_amount", [(0, 0)]),
        ("no status", "sale_amount", [(100,)]),
        ("stray case", "sale_amount", [(100,)]),
        ("undated", "operation_id", []),
        ("edited file", "operation_id", []),
        ("revised to none", "quantity marketplace", [(0, "Mercado Libre")]),
        ("two costs", "product_cost", [(20,), (22,)]),
    ],
)
def test_reconciliation_edge_case(odd_lines, order, columns, expected):
    lines = [line for line in odd_lines if line.order_id == order]

    assert (
        sorted(tuple(line[name] for name in columns.split()) for line in lines)
        == expected
    )


def test_null_key_matching_can_be_disabled(spark, odd_cases):
    settled_df = reconciliation.payments_settled(
        spark, odd_cases, Settings(match_null_keys=False)
    )

    assert collect_tuples(
        settled_df.where("order_id = 'unreferenced'"), "shipping_cost_by_seller"
    ) == [(0,), (0,)]


def test_rejected_export_is_recorded_with_its_reason(spark, odd_cases, output):
    reconciliation.activities_normalized(spark, odd_cases, output)

    rejects_df = Table(spark, f"{output}/rejects", REJECTS_SCHEMA).read()
    assert collect_tuples(rejects_df, *REJECTS_SCHEMA.names) == [
        ("edited", "activities", "bad_timestamp", "31/02/2023 10:00:00")
    ]


def test_missing_required_column_raises_schema_error(spark, tmp_path):
    input_dir = write_tables(tmp_path, **EXAMPLE)
    pq.write_table(
        make_arrow_table("settlement", []).drop_columns("pack_id"),
        f"{input_dir}/settlement.parquet",
    )

    with pytest.raises(SchemaError, match="settlement lacks the columns pack_id"):
        reconciliation.sales_reconciliation(spark, input_dir)
