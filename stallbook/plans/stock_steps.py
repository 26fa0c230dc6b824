"""Intermediate steps of the replenishment calculation, for tracing values in the inventory table."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.operators import inventory
from stallbook.operators.calendar import get_latest_snapshot
from stallbook.plans.stocking import compute_current_replenishment
from stallbook.reports.demand import get_latest_lines
from stallbook.sources.inputs import InputTables


def stock_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each home stock row to its fulfilment stock and total the units across both locations."""
    inputs = InputTables(spark, data_dir)
    return inventory.combine_locations(
        get_latest_snapshot(inputs.stock_home), get_latest_snapshot(inputs.stock_full)
    )


def lines_beside_last_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the SKU's last sale date to each order line."""
    return inventory.lines_with_last_sale(InputTables(spark, data_dir).sales_history)


def demand_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines within their SKU's demand window."""
    return inventory.filter_to_demand_window(lines_beside_last_sale(spark, data_dir))


def latest_line_per_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's latest order line, which marks the end of its demand window."""
    return get_latest_lines(InputTables(spark, data_dir).sales_history)


def demand_per_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the units sold within each SKU's demand window."""
    return inventory.trailing_demand(InputTables(spark, data_dir).sales_history)


def stock_with_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stock row to its SKU's demand, defaulting to 0 for SKUs with no sales."""
    return inventory.with_demand(
        stock_by_location(spark, data_dir), InputTables(spark, data_dir).sales_history
    )


def sales_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average daily units sold for each stock row."""
    return compute_current_replenishment(InputTables(spark, data_dir)).select(
        "sku", "units_sold", "daily_avg"
    )


def cover_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock row's days of cover at its average daily sales rate."""
    return compute_current_replenishment(InputTables(spark, data_dir)).select(
        "sku", "total_units", "daily_avg", "days_of_inv"
    )


def order_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock row's reorder quantity from its target stock and projected stock after the lead time."""
    return compute_current_replenishment(InputTables(spark, data_dir)).select(
        "sku",
        "total_units",
        "inv_60_days",
        "sales_until_arrival",
        "units_avl_lt",
        "suggested_order",
    )


def cover_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock row's days-of-cover bucket."""
    return compute_current_replenishment(InputTables(spark, data_dir)).select(
        "sku", "days_of_inv", "inventory_time_group"
    )
