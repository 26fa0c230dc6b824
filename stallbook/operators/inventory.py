"""Compute replenishment recommendations from stock sheets and order lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, isnotnull, when

from stallbook.functions import cover
from stallbook.functions.money import coalesce_zero
from stallbook.operators.joins import hot_keys, lookup, salted_lookup
from stallbook.schemas import INVENTORY_SCHEMA, STOCK_HOME_SHEET, conform_to_schema
from stallbook.settings import DEFAULTS, Settings


def combine_locations(
    home: DataFrame, fulfilment: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each SKU's fulfilment stock to the home stock sheet. SKUs missing from the home sheet are excluded."""
    fulfilment_units = fulfilment.select(col("ml_code").alias("sku"), "full_units")
    return (
        home.select(*STOCK_HOME_SHEET.names)
        .transform(
            salted_lookup,
            fulfilment_units,
            "sku",
            hot_keys(fulfilment_units, "sku"),
            settings.match_null_keys,
        )
        .fillna({"full_units": 0})
        .withColumn("total_units", col("home_units") + col("full_units"))
    )


def stock_per_sku(home: DataFrame, fulfilment: DataFrame) -> DataFrame:
    """Sum each SKU's home and fulfilment stock as ``stock_units``."""
    units = (
        home.select("sku", "home_units")
        .union(fulfilment.select("ml_code", "full_units"))
        .toDF("sku", "units")
    )
    return (
        units.where(isnotnull("sku"))
        .groupBy("sku")
        .agg(coalesce_zero(F.sum("units")).alias("stock_units"))
    )


def unit_costs(cost_sheet: DataFrame) -> DataFrame:
    """Return the maximum ``unit_cost`` per listing, or null if all of its costs are null."""
    return (
        cost_sheet.where(isnotnull("listing_id"))
        .groupBy("listing_id")
        .agg(F.max("unit_cost").alias("unit_cost"))
    )


def daily_units(sales: DataFrame) -> DataFrame:
    """Sum the ``quantity`` sold per SKU and day.

    All windows partitioned by SKU run on this aggregate, which limits even a high-volume SKU to one row per day.
    """
    return sales.groupBy("sku", "date_created").agg(F.sum("quantity").alias("quantity"))


def with_last_sale(daily_sales: DataFrame) -> DataFrame:
    """Add ``date_last_sale`` to a DataFrame with one row per SKU and day."""
    return daily_sales.withColumn(
        "date_last_sale", F.max("date_created").over(Window.partitionBy("sku"))
    )


def lines_with_last_sale(sales: DataFrame) -> DataFrame:
    """Add ``date_last_sale`` to order lines. A join, unlike a window, can split a skewed SKU across tasks."""
    return lookup(
        sales,
        sales.groupBy("sku").agg(F.max("date_created").alias("date_last_sale")),
        "sku",
    )


def filter_to_demand_window(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep rows from ``start_date_range`` through ``date_last_sale``, regardless of the current date."""
    with_window_start = df.withColumn(
        "start_date_range", date_sub("date_last_sale", settings.lookback_days)
    )
    return with_window_start.where(col("date_created") >= col("start_date_range"))


def trailing_days(daily_sales: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the daily sales rows within each SKU's demand window."""
    return filter_to_demand_window(with_last_sale(daily_sales), settings)


def trailing_demand(sales: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each SKU's ``units_sold`` over the demand window ending at its last sale. Null SKUs get zero demand."""
    return (
        trailing_days(daily_units(sales), settings)
        .groupBy("sku", "date_last_sale", "start_date_range")
        .agg(
            coalesce_zero(F.sum(when(isnotnull("sku"), col("quantity")))).alias(
                "units_sold"
            )
        )
    )


def with_demand(
    stock: DataFrame, sales: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the trailing demand to each stock row."""
    demand = trailing_demand(sales, settings)
    return lookup(stock, demand, "sku", match_nulls=settings.match_null_keys).fillna(
        {"units_sold": 0.0}
    )


def with_replenishment_metrics(
    stock: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add sales velocity, days of cover, reorder quantity and cover bucket to stock rows that have ``units_sold``."""
    total_units = col("total_units")
    units_sold = col("units_sold")
    velocity = cover.daily_velocity(units_sold, settings)
    cover_days = cover.days_of_cover(total_units, velocity, settings)
    target_units = velocity * settings.target_cover_days
    lead_time_units = cover.lead_time_demand(units_sold, settings)
    return stock.withColumns(
        {
            "daily_avg": velocity,
            "days_of_inv": cover_days,
            "inv_60_days": target_units,
            "sales_until_arrival": lead_time_units,
            "units_avl_lt": total_units - lead_time_units,
            "suggested_order": cover.reorder_quantity(
                target_units, total_units - lead_time_units
            ),
        }
    ).withColumn(
        "inventory_time_group", cover.cover_bucket(col("days_of_inv"), settings)
    )


def build_replenishment_table(
    home: DataFrame,
    fulfilment: DataFrame,
    sales: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the inventory table from one home stock sheet, one fulfilment snapshot and all order lines."""
    stock = with_demand(combine_locations(home, fulfilment, settings), sales, settings)
    return conform_to_schema(
        with_replenishment_metrics(stock, settings), INVENTORY_SCHEMA
    )
