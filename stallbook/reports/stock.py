"""Reports on stock valuation, purchase suggestions and stock sheet data quality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    every,
    isnotnull,
    isnull,
    lit,
    some,
    try_divide,
    when,
)

from stallbook.functions.dates import days_between, parse_timestamp_ntz
from stallbook.functions.money import coalesce_zero, total
from stallbook.functions.status import is_approved
from stallbook.functions.text import tidied
from stallbook.operators.calendar import (
    last_date,
    get_latest_snapshot,
    with_snapshot_order,
)
from stallbook.operators.inventory import stock_per_sku, unit_costs
from stallbook.operators.joins import lookup, unmatched
from stallbook.schemas import MONEY_TOTAL
from stallbook.settings import DEFAULTS, Settings

# Suggested order quantities at or below this threshold are floating-point error.
_NEGLIGIBLE_ORDER = 0.001


def purchase_lines(
    inventory: DataFrame, cost_sheet: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return inventory rows that need reordering, with their supplier, current cost and urgency flag."""
    to_reorder = inventory.where(col("suggested_order") > _NEGLIGIBLE_ORDER)
    return lookup(to_reorder, unit_costs(cost_sheet), "listing_id").select(
        tidied("provider").alias("supplier"),
        "sku",
        "listing_id",
        "title",
        "referencia",
        "suggested_order",
        "unit_cost",
        "days_of_inv",
        (col("days_of_inv") < settings.lead_time_days).alias("urgent"),
    )


def compute_purchase_totals(lines: DataFrame) -> DataFrame:
    """Aggregate the output of `purchase_lines` into one suggested order per supplier."""
    return lines.groupBy("supplier").agg(
        count("*").alias("line_count"),
        count_if("urgent").alias("urgent_lines"),
        F.sum("suggested_order").alias("order_units"),
        coalesce_zero(F.sum(col("suggested_order") * col("unit_cost"))).alias(
            "order_value"
        ),
        count_if(isnull("unit_cost")).alias("uncosted_lines"),
    )


def compute_value_by_cover(inventory: DataFrame, cost_sheet: DataFrame) -> DataFrame:
    """Sum stock units and value at current cost per days-of-cover bucket, treating negative stock as zero."""
    positive_units = when(col("total_units") > 0, col("total_units"))
    buckets = (
        lookup(inventory, unit_costs(cost_sheet), "listing_id")
        .groupBy("inventory_time_group")
        .agg(
            count("*").alias("line_count"),
            count_distinct("sku").alias("sku_count"),
            coalesce_zero(F.sum(positive_units)).alias("stock_units"),
            total((positive_units * col("unit_cost")).cast(MONEY_TOTAL)).alias(
                "stock_value"
            ),
            coalesce_zero(F.sum(when(isnull("unit_cost"), positive_units))).alias(
                "uncosted_units"
            ),
        )
    )
    # An unpartitioned window is safe here: there is only one row per bucket.
    total_value = F.sum("stock_value").over(Window.partitionBy())
    return buckets.withColumn(
        "value_share",
        try_divide(col("stock_value").cast("double"), total_value.cast("double")),
    )


def find_dead_stock(
    stock_home: DataFrame,
    stock_full: DataFrame,
    sales: DataFrame,
    activities: DataFrame,
    idle_after_days: int = 90,
) -> DataFrame:
    """Return in-stock SKUs with no sale within `idle_after_days`. Approved payments not yet loaded count as sales."""
    approved_payments = activities.where(is_approved()).select(
        "sku", parse_timestamp_ntz("date_created").cast("date")
    )
    sale_dates = sales.select("sku", "date_created").union(approved_payments)
    last_sales = sale_dates.groupBy("sku").agg(F.max("date_created").alias("last_sale"))
    return (
        stock_per_sku(get_latest_snapshot(stock_home), get_latest_snapshot(stock_full))
        .where(col("stock_units") > 0)
        .join(last_sales, "sku", "left")
        .withColumn(
            "idle_days",
            days_between("last_sale", last_date(stock_home, "snapshot_date")),
        )
        .where(isnull("last_sale") | (col("idle_days") > idle_after_days))
    )


def find_unlisted_skus(
    stock_home: DataFrame, stock_full: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return SKUs in sales or fulfilment stock that are missing from the home sheet, with any near match on it."""
    near_matches = stock_home.groupBy(tidied("sku").alias("tidied")).agg(
        F.min("sku").alias("near_match")
    )
    return (
        stock_full.select(col("ml_code").alias("sku"), "full_units")
        .unionByName(sales.select("sku", "date_created"), allowMissingColumns=True)
        .where(isnotnull("sku"))
        .groupBy("sku")
        .agg(
            coalesce_zero(F.sum("full_units")).alias("full_units"),
            count("date_created").alias("line_count"),
            F.max("date_created").alias("last_sale"),
        )
        .transform(unmatched, stock_home, "sku")
        .withColumn("tidied", tidied("sku"))
        .transform(lookup, near_matches, "tidied")
        .drop("tidied")
    )


def diff_stock_sheets(stock_home: DataFrame) -> DataFrame:
    """Return the SKUs added, removed or changed in quantity between consecutive home stock snapshots."""
    counts = (
        stock_home.where(isnotnull("sku"))
        .groupBy("sku", "snapshot_date")
        .agg(F.sum("home_units").alias("units"))
        .transform(with_snapshot_order, stock_home)
    )
    # Each count is the "after" value for its own snapshot and the "before" value for the next one.
    after = counts.select(
        "snapshot_date", "sku", "previous_date", "units", lit(True).alias("is_after")
    )
    before = counts.select("next_date", "sku", "snapshot_date", "units", lit(False))
    units_before, units_after = (
        F.max(when(col("is_after") == side, col("units"))) for side in (False, True)
    )
    change_type = (
        when(every("is_after"), "added")
        .when(~some("is_after"), "removed")
        .when(~units_before.eqNullSafe(units_after), "changed")
    )
    return (
        after.union(before)
        .where(isnotnull("snapshot_date") & isnotnull("previous_date"))
        .groupBy("snapshot_date", "sku", "previous_date")
        .agg(
            change_type.alias("change_type"),
            units_before.alias("units_before"),
            units_after.alias("units_after"),
        )
        .where(isnotnull("change_type"))
    )
