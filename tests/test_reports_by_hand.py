"""Test each report against hand-calculated results on small synthetic datasets covering its edge cases."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta

import pytest
from pytest import approx

from stallbook.catalog import JOBS
from tests.support.compare import to_row_dicts
from tests.support.tables import payment, shipment, write_tables

JUNE, JULY = date(2023, 6, 1), date(2023, 7, 1)


def june(day):
    return JUNE + timedelta(day - 1)


def table(names, *rows):
    return [dict(zip(names.split(), row)) for row in rows]


def make_case(*expected, **tables):
    return tables, list(expected)


# A is out of stock and B has ten days of cover. Both sell one unit a day. C has no sales. Only A and C have a cost.
STOCK_TABLES = dict(
    stock_home=table(
        "sku listing_id provider home_units",
        ("A", "1", " acme", 0),
        ("B", None, "ACME ", 10),
        ("C", "1", "x", 4),
    ),
    sales_history=table("sku quantity", ("A", 30), ("B", 30)),
    listing_costs=table("listing_id unit_cost", ("1", 2), ("1", 3), (None, 9)),
)

CASES = {
    "listing_cost_history": make_case(
        ("1", june(1), june(3), 5, None),
        ("1", june(4), None, 5, 5),
        listing_costs=table(
            "listing_id snapshot_date unit_cost",
            *[
                ("1", june(day), cost)
                for day, cost in [(1, 5), (1, 4), (2, 5), (3, None), (4, 5)]
            ],
            (None, june(1), 7),
        ),
    ),
    "drop_readiness": make_case(
        (JUNE, 0, 1, 0, None, JUNE, JUNE, False, True),
        (JULY, 2, 1, 1, JULY, JUNE, JUNE, True, True),
        activities=[{}, {}],
        settlement=[{}, {"drop_date": JUNE}],
        sales_report=[{}],
        listing_costs=[{}, {"snapshot_date": june(40)}],
        stock_home=[{"snapshot_date": JUNE}],
        stock_full=[{"snapshot_date": JUNE}],
    ),
    "export_quality_profile": make_case(
        ("a", JULY, 3, 2, 2, 1, 0, 1, 2, june(0), JUNE),
        ("b", JULY, 1, 1, 0, 0, 1, 0, 0, None, None),
        activities=table(
            "source_file operation_id external_reference date_created",
            ("a", "1", None, "31/5/2023 23:59:59"),
            ("a", "1", None, "1/6/2023 0:0:0"),
            ("a", "2", "R", None),
            ("b", "2", "R", "31/6/2023 0:0:0"),
        ),
        sales_history=[{}],
    ),
    "lookup_key_conflicts": make_case(
        ("settlement", None, 2),
        ("shipping", "R", 2),
        ("stock_home", "A", 2),
        settlement=table(
            "source_id pack_id source_file",
            ("1", "P", "a"),
            ("1", "P", "b"),
            (None, "P", "a"),
            (None, None, "a"),
        ),
        activities=[
            *[shipment("1", "R", 5)] * 2,
            shipment("2", "R", 5, status=None),
            shipment("3", "R", 5, status="refunded"),
        ],
        stock_home=table(
            "sku snapshot_date", *[("A", JULY), ("B", JUNE)] * 2, ("a", JULY)
        ),
    ),
    "history_validation": make_case(
        ("unbalanced", "1,", None, june(10), -3),
        ("repeated_operation", "2,2", None, june(10), None),
        *[
            (rule, ",3", None, june(10), None)
            for rule in ("no_units", "missing_sku", "missing_reference")
        ],
        sales_history=table(
            "operation_id sku external_reference quantity taxes_amount amount_refunded",
            ("1,", "A", "R", 1, 3, 0),
            ("2,2", "A", "R", 1, 3, 1),
            (",3", None, None, 0, 0, 0),
        ),
    ),
    "missing_sku_repair": make_case(
        ("1", None, 2, 2, "title", "A", 0.5),
        ("1", "other", 1, 1, "listing", "B", approx(2 / 3)),
        ("2", "t", 1, 1, "none", None, None),
        sales_history=table(
            "item_id reason sku",
            *[("1", None, sku) for sku in (None, None, "B", "A")],
            ("1", "t", "B"),
            ("1", "other", None),
            ("2", "t", None),
            (None, "t", None),
        ),
    ),
    "missing_cost_listings": make_case(
        (None, 1, 1, 5, JUNE, "not_listed"),
        ("blank", 1, 1, 5, JUNE, "blank_cost"),
        ("twice", 1, 1, 5, JUNE, "costed_now"),
        sales_history=table(
            "item_id date_created sale_amount",
            *[(item_id, JUNE, 5) for item_id in (None, "blank", "twice")],
            ("old", june(0), 5),
        ),
        listing_costs=table(
            "listing_id unit_cost",
            (None, 1),
            ("blank", None),
            ("twice", None),
            ("twice", 2),
        ),
    ),
    "fee_rate_outliers": make_case(
        ("1", "1", june(10), 128, 7, 7 / 128, 3 / 128),
        sales_history=table(
            "item_id sale_amount marketplace_fee",
            *[("1", 128, fee) for fee in (0, 1, 2, 2, 4, 6, 7)],
            *[("few", 128, fee) for fee in (1, 1, 1, 50)],
        ),
    ),
    "unsettled_payments": make_case(
        ("3", "shipping", "R", "R", 100, june(10), 21),
        activities=[
            payment("1", "R"),
            payment("2", "R"),
            payment("2", "R", status="refunded"),
            shipment("3", "R", 5),
        ],
        settlement=table("source_id transaction_type", ("1", "REFUND")),
    ),
    "orphan_settlements": make_case(
        ("9", 2, 4, JUNE, JUNE),
        settlement=table(
            "source_id transaction_type transaction_amount settlement_date",
            *[("9", None, 4, JUNE)] * 2,
            ("9", "REFUND", None, None),
            ("9", "PAYOUT", 50, JULY),
            *[(source_id, "SETTLEMENT", 1, JUNE) for source_id in ("1", "3", None)],
        ),
        activities=[{}],
        sales_history=[{"operation_id": "2,3"}],
    ),
    "fee_discrepancies": make_case(
        ("1", None, 10, 7, -3),
        activities=table(
            "operation_id marketplace_fee", ("1", -10), ("2", 0), ("3", -5), ("4", -5)
        ),
        settlement=table(
            "transaction_type source_id mkp_fee_amount",
            *[
                ("SETTLEMENT", *row)
                for row in [
                    ("1", -4),
                    ("1", -4),
                    ("1", -3),
                    ("2", -1),
                    ("3", None),
                    ("4", -5),
                ]
            ],
            ("REFUND", "4", 5),
        ),
    ),
    "report_payment_match": make_case(
        ("V", 2, 200, 200, "matched"),
        ("K1", 1, 100, None, "amount_differs"),
        ("K2", 0, 0, 5, "report_only"),
        ("P", 1, 100, None, "payments_only"),
        activities=[
            *map(payment, "1234", ["V", "V", "W", "P"]),
            payment("5", "V", status="pending"),
        ],
        sales_report=table(
            "sale_no product_revenue sale_status",
            ("V", 200),
            ("K1", None),
            ("K2", 5),
            ("P", 100, "Paquete"),
        ),
        settlement=table(
            "source_id pack_id", ("3", "K2"), ("3", "K1"), ("3", "K0"), ("1", "K1")
        ),
    ),
    "shipping_leakage": make_case(
        ("R", 1, 4, 1, 10, 2.5, 7.5),
        ("alone", 1, 0, 0, 6, 6, 0),
        activities=[
            *[
                payment(str(status), "R", status=status)
                for status in ("approved", "Pending", None, "pending", "refunded")
            ],
            *map(shipment, "123", ["R", "alone", None], [10, 6, 1]),
        ],
    ),
    "top_skus_by_margin": make_case(
        *[
            (JUNE, "best", rank, sku, margin, 0, 1)
            for rank, sku, margin in [(1, "A", 3), (2, "B", 3), (3, "C", -1)]
        ],
        *[
            (JUNE, "worst", rank, sku, margin, 0, 1)
            for rank, sku, margin in [(1, "C", -1), (2, "A", 3), (3, "B", 3)]
        ],
        sales_history=table(
            "sku net_received_amount product_cost",
            ("B", 5, 2),
            ("A", 3, 0),
            ("A", 90, None),
            ("C", 0, 1),
            (None, 9, 0),
        ),
    ),
    "sku_abc_classes": make_case(
        ("W", 80, 1, 0.8, "A"),
        ("X", 15, 2, 0.95, "B"),
        ("Y", 2.5, 3, 0.975, "C"),
        ("Z", 2.5, 4, 1, "C"),
        sales_history=table(
            "sku sale_amount",
            ("Z", 2.5),
            ("Y", 2.5),
            ("X", 15),
            *[("W", 40)] * 2,
            ("V", 0),
            (None, 7),
        ),
    ),
    "daily_sales_trend": make_case(
        ("M", june(0), 1, 1, 5, 5, 5, 5, None),
        *[("M", june(day), 0, 0, 0, 5, 5, 0, None) for day in range(1, 7)],
        ("M", june(7), 2, 2, 2, 2, 7, 2, 5),
        sales_history=table(
            "marketplace date_created sale_amount",
            ("M", june(0), 5),
            *[("M", june(7), 1)] * 2,
        ),
    ),
    "sku_refund_rates": make_case(
        ("A", 4, 1, 1, 0.5, 3),
        sales_history=table(
            "sku operation_id amount_refunded quantity",
            ("A", "1", -1, 1),
            ("A", "1,2", 0, 2),
            *[("A", "3", 0, 4)] * 2,
            (None,),
        ),
        activities=table(
            "operation_id amount_refunded", ("1", 5), ("2", 5), ("2", 0), ("3", -1)
        ),
    ),
    "settlement_cash_balance": make_case(
        (JUNE, 2, 100, 0, 0, 0, 1, -10, -2, 89, 89),
        (JULY, 1, 0, 0, 0, -80, 0, 0, 0, -80, 9),
        settlement=table(
            "settlement_date transaction_type transaction_amount mkp_fee_amount taxes_amount",
            *[(JUNE, "SETTLEMENT", 100, -10, None)] * 2,
            (JUNE, None, 1, None, -2),
            (JULY, "PAYOUT", -80),
            (None, "REFUND", -5),
        ),
    ),
    "below_cost_sales": make_case(
        ("loss", None, "1", june(2), 2, 9, JUNE, 10, 1),
        sales_report=table(
            "item_id units sale_date sale_no total_amount refunds",
            *[
                ("MCO1", 2, "2 de junio de 2023 10:00 hs.", *row)
                for row in [("loss", 9), ("even", 10), ("back", 1, -1)]
            ],
            ("MCO1", 2, "31 de junio de 2023", "no such day", 1),
        ),
        listing_costs=table(
            "listing_id snapshot_date unit_cost",
            ("1", JUNE, 4),
            ("1", JUNE, 5),
            ("1", june(2), None),
            ("1", june(3), 50),
        ),
    ),
    "payment_method_mix": make_case(
        (JUNE, "card", 2, 1, 0.5),
        (JUNE, "unknown", 2, 1, 0.5),
        sales_history=table(
            "operation_id payment_type",
            ("1,2", "card"),
            ("3,3,", "card,card,cash,cash"),
            ("4", None),
        ),
    ),
    "payment_failure_rates": make_case(
        (june(5), "card", 4, 1, 1, 1, 0.75, 300, "a"),
        activities=[
            payment("1", "R", status="rejected", status_detail="b"),
            payment("2", "R", status="cancelled", status_detail="a"),
            payment("3", "R", status="pending"),
            payment("4", "R", status="pending", status_detail="b"),
            payment("4", "R"),
            shipment("5", "R", 1, status="rejected"),
        ],
    ),
    "failed_payment_recovery": make_case(
        ("1", "R", "card", datetime(2023, 6, 10, 12, tzinfo=UTC), "10", "cash", 86_400),
        ("5", "S", "card", datetime(2023, 6, 10, 12, tzinfo=UTC), None, None, None),
        activities=[
            payment("1", "R", status="rejected"),
            payment("9", "R", date_created="11/6/2023 12:0:0"),
            payment("10", "R", date_created="11/6/2023 12:0:0", payment_type="cash"),
            payment("4", "S", date_created="10/6/2023 11:59:59"),
            payment("5", "S", status="pending"),
        ],
    ),
    "supplier_orders": make_case(("ACME", 2, 2, 120, 180, 1), **STOCK_TABLES),
    "inventory_value_by_cover": make_case(
        ("agotado", 1, 1, 0, 0, 0, 0),
        ("7 - 15 días", 1, 1, 10, 0, 10, 0),
        ("> 6 meses", 1, 1, 4, 12, 0, 1),
        **STOCK_TABLES,
    ),
    "dead_stock": make_case(
        ("idle", 3, JULY - timedelta(91), 91),
        ("never", 1, None, None),
        stock_home=table(
            "sku home_units",
            ("idle", None),
            ("never", 1),
            ("edge", 1),
            ("A", 1),
            ("none", 0),
            (None, 1),
        ),
        stock_full=table("ml_code full_units", ("idle", 3)),
        sales_history=table(
            "sku date_created",
            ("idle", JULY - timedelta(91)),
            ("edge", JULY - timedelta(90)),
        ),
        activities=[
            payment("1", "R"),
            payment("2", "R", sku="never", status="pending"),
        ],
    ),
    "stock_sheet_changes": make_case(
        (JULY, "blanked", JUNE, "changed", 2, None),
        (JULY, "gone", JUNE, "removed", None, None),
        (JULY, "new", JUNE, "added", None, 0),
        stock_home=table(
            "snapshot_date sku home_units",
            *[
                (JUNE, *row)
                for row in [
                    ("blanked", 1),
                    ("blanked", 1),
                    ("gone", None),
                    ("blank", None),
                ]
            ],
            *[
                (JULY, *row)
                for row in [("blanked", None), ("new", 0), ("blank", None), (None, 1)]
            ],
        ),
    ),
    "stockout_episodes": make_case(
        ("A", june(1), june(2), 2, june(5), 4),
        ("A", june(4), june(4), 1, june(5), 1),
        ("A", june(6), june(6), 1, None, None),
        stock_full=table(
            "ml_code snapshot_date full_units",
            *[
                ("A", june(day), units)
                for day, units in enumerate([0, -1, None, 0, 3, 0], 1)
            ],
        ),
    ),
    "fulfilment_stock_age": make_case(
        ("A", june(3), 5, 1, 3),
        ("A", june(5), 3, 3, 1),
        stock_full=table(
            "ml_code snapshot_date full_units",
            *[
                ("A", june(day), units)
                for day, units in enumerate([9, -2, 5, None, 8, 4], 1)
            ],
        ),
    ),
    "fulfilment_cover_history": make_case(
        ("A", JULY, 2, 30, 2),
        ("B", JULY, 0, 0, 0),
        ("C", JULY, 1, 0, 365),
        stock_full=table(
            "ml_code full_units", ("A", 1), ("A", 1), ("B", None), ("C", 1)
        ),
        sales_report=table(
            "sku sale_no sale_date units",
            ("A", "1", "31 de mayo de 2023", 99),
            ("A", "2", "1 de junio de 2023", 99),
            ("A", "2", "1 de junio de 2023", 10),
            ("A", "3", "1 de julio de 2023", 20),
        ),
    ),
    "sku_trailing_demand": make_case(
        ("A", JULY, "12:00:00", "9", JUNE, 15, 0.5, 1),
        (None, JUNE, "12:00:00", "1", june(-29), 0, 0, 2),
        sales_history=table(
            "sku date_created operation_id quantity",
            *[
                ("A", day, operation, 5)
                for day, operation in [
                    (JULY, "9"),
                    (JULY, "10"),
                    (JUNE, "99"),
                    (june(0), "1"),
                ]
            ],
            (None, JUNE),
        ),
    ),
    "velocity_backtest": make_case(
        ("A", june(1), 3, approx(2), 2, False),
        ("B", june(1), 3, approx(2), 3, True),
        sales_history=table(
            "sku date_created quantity",
            *[("A", june(day), units) for day, units in [(1, 3), (21, 2), (22, 50)]],
            *[("B", june(day), 3) for day in (1, 3)],
        ),
    ),
    "smoothed_weekly_demand": make_case(
        ("A", june(5), 10, approx(10)),
        ("A", june(12), 0, approx(7)),
        ("A", june(19), 0, approx(4.9)),
        sales_history=table(
            "sku date_created quantity",
            ("A", june(5), 4),
            ("A", june(11), 6),
            (None, june(19), 1),
        ),
    ),
    "price_elasticity": make_case(
        ("A", 8, approx(-1), approx(math.log(100))),
        sales_history=table(
            "sku date_created quantity sale_amount",
            *[("A", june(7 * week), week, 100) for week in range(9)],
            *[("one price", june(7 * week), week, 10 * week) for week in range(1, 9)],
        ),
    ),
    "order_units": make_case(
        ("1", "none", 0, "Shop"),
        ("2", "unknown", 0, "Shop"),
        ("3", "unreported", 0, None),
        activities=list(map(payment, "123", ["none", "unknown", "unreported"])),
        sales_report=table(
            "sale_no units channel", ("none", 0, "Shop"), ("unknown", None, "Shop")
        ),
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected reports concurrently, since no single report saturates all cores."""

    def run_report(name, input_dir):
        return [
            tuple(row.values())
            for row in to_row_dicts(
                JOBS[name](spark, write_tables(input_dir, **CASES[name][0]))
            )
        ]

    report_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_report, name, tmp_path_factory.mktemp("tables"))
            for name in report_names
        }


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_rows(results, name):
    actual = results[name].result()
    expected = CASES[name][1]

    assert ([row for row in actual if row not in expected], len(actual)) == (
        [],
        len(expected),
    )
    assert [row for row in expected if row not in actual] == []
