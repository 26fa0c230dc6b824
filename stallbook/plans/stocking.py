"""Replenishment planning and reports on stock and demand trends."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.operators.calendar import get_latest_snapshot
from stallbook.operators.inventory import build_replenishment_table
from stallbook.reports import demand, fulfilment, stock
from stallbook.settings import DEFAULTS, Settings
from stallbook.sources.inputs import InputTables
from stallbook.sources.scratch import resolve_output_folder
from stallbook.sources.tables import overwrite_table


def compute_current_replenishment(
    inputs: InputTables, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the inventory table from the latest stock snapshots and the sales history. Both stock feeds must exist."""
    home_stock = get_latest_snapshot(inputs.stock_home)
    fulfilment_stock = get_latest_snapshot(inputs.stock_full)
    return build_replenishment_table(
        home_stock, fulfilment_stock, inputs.sales_history, settings
    )


def inventory_replenishment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each SKU's days of cover and reorder quantity, and overwrite the inventory table."""
    return overwrite_table(
        compute_current_replenishment(InputTables(spark, data_dir), settings),
        f"{resolve_output_folder(spark, output)}/inventory",
    )


def supplier_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the purchase order lines and return the totals per supplier."""
    inputs = InputTables(spark, data_dir)
    lines = stock.purchase_lines(
        compute_current_replenishment(inputs, settings),
        get_latest_snapshot(inputs.listing_costs),
        settings,
    )
    stored_lines = overwrite_table(
        lines.sortWithinPartitions("supplier", "sku"),
        f"{resolve_output_folder(spark, output)}/purchase_lines",
    )
    return stock.compute_purchase_totals(stored_lines)


def inventory_value_by_cover(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate inventory value by days-of-cover bucket."""
    inputs = InputTables(spark, data_dir)
    return stock.compute_value_by_cover(
        compute_current_replenishment(inputs, settings),
        get_latest_snapshot(inputs.listing_costs),
    )


def dead_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock with no sales in the last 90 days, which the reorder rule still treats as in demand."""
    inputs = InputTables(spark, data_dir)
    return stock.find_dead_stock(
        inputs.stock_home, inputs.stock_full, inputs.sales_history, inputs.activities
    )


def unlisted_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs excluded from replenishment because they are missing from the home stock sheet."""
    inputs = InputTables(spark, data_dir)
    home_stock = get_latest_snapshot(inputs.stock_home)
    fulfilment_stock = get_latest_snapshot(inputs.stock_full)
    return stock.find_unlisted_skus(home_stock, fulfilment_stock, inputs.sales_history)


def stock_sheet_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive snapshots of the home stock sheet."""
    return stock.diff_stock_sheets(InputTables(spark, data_dir).stock_home)


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each SKU's stockout periods in the fulfilment warehouse."""
    return fulfilment.find_stockouts(InputTables(spark, data_dir).stock_full)


def fulfilment_stock_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of stock in the fulfilment warehouse using FIFO lots."""
    return fulfilment.compute_fifo_lots(InputTables(spark, data_dir).stock_full)


def fulfilment_cover_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute days of cover for each historical fulfilment stock snapshot."""
    inputs = InputTables(spark, data_dir)
    return fulfilment.compute_cover_history(
        inputs.stock_full, inputs.sales_report, settings
    )


def fulfilment_transfers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Plan home-to-fulfilment stock transfers. Replenishment sums both locations, so it hides these shortfalls."""
    inputs = InputTables(spark, data_dir)
    home_stock = get_latest_snapshot(inputs.stock_home)
    fulfilment_stock = get_latest_snapshot(inputs.stock_full)
    return fulfilment.plan_stock_transfers(
        home_stock, fulfilment_stock, inputs.sales_history, settings
    )


def sku_trailing_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute trailing demand for every SKU in the sales history, whether or not it is stocked."""
    return demand.rank_demand_by_recency(
        InputTables(spark, data_dir).sales_history, settings
    )


def velocity_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the reorder rule against each day of the sales history."""
    return demand.backtest_reorder_rule(
        InputTables(spark, data_dir).sales_history, settings
    )


def smoothed_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially smoothed weekly demand per SKU, which decays when sales stop."""
    return demand.smooth_weekly_demand(InputTables(spark, data_dir).sales_history)
