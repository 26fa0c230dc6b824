"""Inventory reports for the marketplace's warehouse. Every window has at most one row per SKU and day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    first,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    unix_date,
    when,
)

from stallbook.functions import cover
from stallbook.functions.dates import days_between, reported_day
from stallbook.functions.money import coalesce_zero
from stallbook.operators.calendar import last_date, with_snapshot_order
from stallbook.operators.inventory import trailing_demand
from stallbook.operators.repeats import get_current_sales
from stallbook.operators.runs import with_run_no
from stallbook.settings import DEFAULTS, Settings


def get_known_stock_levels(stock_full: DataFrame) -> DataFrame:
    """Return total ``units`` per SKU and snapshot, ignoring rows with a null SKU or quantity."""
    valid_stock = stock_full.where(isnotnull("ml_code") & isnotnull("full_units"))
    return valid_stock.groupBy("ml_code", "snapshot_date").agg(
        F.sum("full_units").alias("units")
    )


def find_stockouts(stock_full: DataFrame) -> DataFrame:
    """Return each run of consecutive snapshots in which a SKU was known to be out of stock, with its restock date."""
    lookahead_window = Window.partitionBy("ml_code").orderBy(desc("snapshot_date"))
    return (
        with_snapshot_order(get_known_stock_levels(stock_full), stock_full)
        .withColumn("sold_out", col("units") <= 0)
        .withColumn(
            "restocked_on",
            F.min(when(~col("sold_out"), col("snapshot_date"))).over(lookahead_window),
        )
        .transform(
            with_run_no, "ml_code", "snapshot_date", "sold_out", step="snapshot_no"
        )
        .where("sold_out")
        .groupBy("ml_code", "run_no")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            count("*").alias("snapshots"),
            F.min("restocked_on").alias("restocked_on"),
        )
        .withColumn("days_out", days_between("first_date", "restocked_on"))
        .drop("run_no")
    )


def compute_fifo_lots(stock_full: DataFrame) -> DataFrame:
    """Split current stock into FIFO lots, treating each increase in the stock level as a delivery.

    The oldest units sell first, so the remaining lots are the newest deliveries that add up to the latest level.
    """
    oldest_first = Window.partitionBy("ml_code").orderBy("snapshot_date")
    newest_first = Window.partitionBy("ml_code").orderBy(desc("snapshot_date"))
    stock_level = greatest("units", lit(0))
    received_later = coalesce_zero(
        F.sum("units_received").over(
            newest_first.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    return (
        get_known_stock_levels(stock_full)
        .withColumn(
            "units_received",
            greatest(stock_level - lag(stock_level, 1, 0).over(oldest_first), lit(0)),
        )
        .select(
            "ml_code",
            col("snapshot_date").alias("received_on"),
            "units_received",
            least(
                "units_received", first(stock_level).over(newest_first) - received_later
            ).alias("units_left"),
        )
        .where(col("units_left") > 0)
        .withColumn(
            "age_days",
            days_between("received_on", last_date(stock_full, "snapshot_date")),
        )
    )


def compute_cover_history(
    stock_full: DataFrame, sales_report: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute days of cover per SKU and snapshot from reported sales in the lookback window."""
    stock_levels = stock_full.select(
        "ml_code", "snapshot_date", coalesce_zero("full_units").alias("full_units")
    )
    sales = get_current_sales(sales_report).select(
        col("sku").alias("ml_code"),
        reported_day("sale_date").alias("snapshot_date"),
        "units",
    )
    # Union snapshots and sales into one timeline per SKU to replace a range join with a rolling sum.
    sku_window = Window.partitionBy("ml_code").orderBy(unix_date("snapshot_date"))
    lookback = sku_window.rangeBetween(-settings.lookback_days, 0)
    velocity = cover.daily_velocity(col("units_sold"), settings)
    return (
        stock_levels.unionByName(sales, allowMissingColumns=True)
        .where(isnotnull("ml_code"))
        .groupBy("ml_code", "snapshot_date")
        .agg(
            F.sum("full_units").alias("full_units"),
            coalesce_zero(F.sum(F.sum("units")).over(lookback)).alias("units_sold"),
        )
        .where(isnotnull("full_units"))
        .withColumn(
            "days_of_inv", cover.days_of_cover(col("full_units"), velocity, settings)
        )
    )


def plan_stock_transfers(
    stock_home: DataFrame,
    stock_full: DataFrame,
    sales: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute units to transfer from the home store for SKUs whose warehouse stock is below lead-time demand.

    Any shortfall that the home store cannot supply is reported as ``units_short``.
    """
    home_totals = stock_home.groupBy("sku").agg(F.sum("home_units").alias("home_units"))
    warehouse_totals = stock_full.groupBy(col("ml_code").alias("sku")).agg(
        F.sum("full_units").alias("full_units")
    )
    expected_demand = ceil(
        col("units_sold") * settings.lead_time_days / settings.velocity_days
    )
    return (
        warehouse_totals.join(trailing_demand(sales, settings), "sku")
        .join(home_totals, "sku", "left")
        .withColumns(
            {name: greatest(name, lit(0)) for name in ("home_units", "full_units")}
        )
        .select(
            "sku",
            "home_units",
            "full_units",
            (expected_demand - col("full_units")).alias("units_needed"),
        )
        .where(col("units_needed") > 0)
        .withColumn("units_to_send", least("units_needed", "home_units"))
        .withColumn("units_short", col("units_needed") - col("units_to_send"))
    )
