from datetime import date

from stallbook import Settings
from stallbook.operators.inventory import build_replenishment_table
from tests.support.example import collect_tuples
from tests.support.tables import make_input_df


def run_replenishment(spark, home_stock, sales, full_stock=(), **settings):
    tables = {
        "stock_home": home_stock,
        "stock_full": full_stock,
        "sales_history": sales,
    }
    return build_replenishment_table(
        *[make_input_df(spark, name, rows) for name, rows in tables.items()],
        Settings(**settings)
    )


def test_bucket_upper_bounds_are_inclusive(spark):
    home_stock = [
        {"sku": "A", "home_units": units}
        for units in (None, -5, 0, 7, 15, 30, 60, 90, 180, 181, 999)
    ]

    replenishment_df = run_replenishment(
        spark, home_stock, [{"sku": "A", "quantity": 30}]
    )

    assert collect_tuples(
        replenishment_df,
        "total_units",
        "days_of_inv",
        "suggested_order",
        "inventory_time_group",
    ) == [
        (None, 365, 0, "> 6 meses"),
        (-5, -5, 60, "0 - 7 días"),
        (0, 0, 60, "agotado"),
        (7, 7, 60, "0 - 7 días"),
        (15, 15, 60, "7 - 15 días"),
        (30, 30, 50, "15 - 30 días"),
        (60, 60, 20, "1 - 2 meses"),
        (90, 90, 0, "2 - 3 meses"),
        (180, 180, 0, "3 - 6 meses"),
        (181, 181, 0, "> 6 meses"),
        (999, 365, 0, "> 6 meses"),
    ]


def test_sales_window_ends_at_latest_sale_with_inclusive_bounds(spark):
    units_by_date = {
        date(2020, 1, 31): 1,
        date(2020, 1, 1): 10,
        date(2019, 12, 31): 100,
    }
    sales = [
        {"sku": sku, "date_created": day, "quantity": units}
        for sku in ("A", None)
        for day, units in units_by_date.items()
    ]

    replenishment_df = run_replenishment(
        spark, [{"sku": "A"}, {"sku": None}, {"sku": "a"}], sales
    )

    assert collect_tuples(
        replenishment_df, "sku", "units_sold", "start_date_range"
    ) == [
        (None, 0, date(2020, 1, 1)),
        ("A", 11, date(2020, 1, 1)),
        ("a", 0, None),
    ]


def test_replenishment_uses_configured_velocity_window_and_lead_time(spark):
    home_stock = [{"sku": "A", "home_units": 10}]
    full_stock = [{"ml_code": "A", "full_units": 20}]

    replenishment_df = run_replenishment(
        spark,
        home_stock,
        [{"sku": "A", "quantity": 20}],
        full_stock,
        velocity_days=10,
        lead_time_days=5,
    )

    assert collect_tuples(
        replenishment_df, "daily_avg", "units_avl_lt", "suggested_order"
    ) == [(2, 20, 100)]
