"""SKU demand reports. Order lines are pre-aggregated by day or week so best sellers do not skew window partitions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    datediff,
    desc,
    expr,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    unix_date,
)

from stallbook.functions import cover
from stallbook.functions.dates import week_start
from stallbook.functions.money import coalesce_zero
from stallbook.operators.calendar import last_date
from stallbook.operators.inventory import daily_units, trailing_demand
from stallbook.operators.joins import lookup
from stallbook.operators.repeats import get_latest_per_key
from stallbook.settings import DEFAULTS, Settings


def get_latest_lines(sales: DataFrame) -> DataFrame:
    """Return the date, time and operation IDs of each SKU's latest order line."""
    sort_columns = ("date_created", "time_created", "operation_id")
    latest_lines = get_latest_per_key(
        sales.select("sku", *sort_columns), "sku", sort_columns
    )
    return latest_lines.toDF(
        "sku", "date_last_sale", "time_last_sale", "last_operation_id"
    )


def rank_demand_by_recency(
    sales: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank every SKU ever sold by last sale date, with its latest order line and trailing demand."""
    demand = trailing_demand(sales, settings)
    # Compute ranks on one row per calendar day, which keeps the window and the broadcast small.
    cumulative_count = F.sum("count").over(Window.orderBy(desc("date_last_sale")))
    ranks = (
        demand.groupBy("date_last_sale")
        .count()
        .withColumn("recency_rank", cumulative_count - col("count") + 1)
    )
    latest_lines = get_latest_lines(sales)
    return (
        lookup(latest_lines, demand.drop("date_last_sale"), "sku")
        .join(broadcast(ranks), "date_last_sale")
        .withColumn("daily_avg", cover.daily_velocity(col("units_sold"), settings))
        .select(
            *latest_lines.columns,
            "start_date_range",
            "units_sold",
            "daily_avg",
            "recency_rank"
        )
    )


def backtest_reorder_rule(sales: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare the reorder rule's lead-time demand forecast with actual demand for each SKU and sale date."""
    sku_window = Window.partitionBy("sku").orderBy(unix_date("date_created"))
    units_sold = F.sum("quantity").over(
        sku_window.rangeBetween(-settings.lookback_days, 0)
    )
    actual_units = coalesce_zero(
        F.sum("quantity").over(sku_window.rangeBetween(1, settings.lead_time_days))
    )
    return (
        daily_units(sales.where(isnotnull("sku")))
        .withColumns({"units_sold": units_sold, "actual_units": actual_units})
        .where(
            datediff(last_date(sales, "date_created"), "date_created")
            >= settings.lead_time_days
        )
        .select(
            "sku",
            col("date_created").alias("sale_day"),
            "units_sold",
            cover.lead_time_demand(col("units_sold"), settings).alias("expected_units"),
            "actual_units",
            (
                cover.lead_time_surplus(
                    col("actual_units"), col("units_sold"), settings
                )
                > 0
            ).alias("under_forecast"),
        )
    )


def smooth_weekly_demand(sales: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Return each SKU's raw and exponentially smoothed units sold for every week since its first sale."""

    def append_smoothed_level(levels: Column, units: Column) -> Column:
        level = alpha * units + (1 - alpha) * try_element_at(levels, lit(-1))
        return array_append(levels, coalesce(level, units))

    weeks = sequence(
        "first_week",
        week_start(last_date(sales, "date_created")),
        expr("INTERVAL 7 DAYS"),
    )
    return (
        sales.where(isnotnull("sku"))
        .groupBy("sku", week_start("date_created").alias("week"))
        .agg(F.sum("quantity").alias("units"))
        .groupBy("sku")
        .agg(
            F.min("week").alias("first_week"),
            map_from_entries(collect_list(struct("week", "units"))).alias("sold"),
        )
        .withColumn("week_start", weeks)
        .withColumn(
            "units",
            transform(
                "week_start", lambda week: coalesce_zero(try_element_at("sold", week))
            ),
        )
        .withColumn(
            "smoothed_units",
            aggregate("units", array().cast("array<double>"), append_smoothed_level),
        )
        .select("sku", inline(arrays_zip("week_start", "units", "smoothed_units")))
    )
