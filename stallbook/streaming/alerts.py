"""Streaming reorder alerts for SKUs that will run out of stock within the lead time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from stallbook.functions import cover
from stallbook.operators.calendar import get_latest_snapshot
from stallbook.operators.inventory import (
    daily_units,
    stock_per_sku,
    trailing_days,
    trailing_demand,
)
from stallbook.operators.joins import matching
from stallbook.schemas import DATE, DOUBLE, TEXT, BIGINT, columns
from stallbook.settings import DEFAULTS, Settings
from stallbook.sources.inputs import InputTables
from stallbook.sources.scratch import resolve_output_folder
from stallbook.sources.tables import UpsertTable
from stallbook.streaming.batches import keep_latest_revision, start

_DAILY_UNITS_SCHEMA = columns(sku=TEXT, date_created=DATE, quantity=DOUBLE)
_REORDER_ALERTS_SCHEMA = columns(
    sku=TEXT,
    stock_units=BIGINT,
    date_last_sale=DATE,
    units_sold=DOUBLE,
    sales_until_arrival=DOUBLE,
    alert=BooleanType(),
    revision=BIGINT,
)


def _reorder_alerts_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(
        spark,
        f"{folder}/reorder_alerts",
        _REORDER_ALERTS_SCHEMA,
        keep_latest_revision("sku"),
    )


def start_reorder_alerts(
    sales: DataFrame,
    stock: DataFrame,
    folder: str,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that raises, updates or clears the alert for each SKU sold, using its static ``stock_units``.

    A SKU's demand window only moves forward, so earlier days are evicted and the size of the demand table stays
    proportional to the number of SKUs.
    """
    spark = sales.sparkSession
    alerts_table = _reorder_alerts_table(spark, folder)
    demand_table = UpsertTable(
        spark,
        f"{folder}/recent_demand",
        _DAILY_UNITS_SCHEMA,
        lambda df: trailing_days(daily_units(df), settings),
    )
    units_sold = col("units_sold")
    needs_reorder = (units_sold > 0) & (
        cover.lead_time_surplus(col("stock_units"), units_sold, settings) < 0
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        demand_table.merge(batch_df, str(batch_id))
        updates = (
            trailing_demand(
                demand_table.read(only=lambda df: matching(df, batch_df, "sku")),
                settings,
            )
            .join(stock, "sku", "left")
            .fillna({"stock_units": 0})
            .withColumns(
                {
                    "sales_until_arrival": cover.lead_time_demand(units_sold, settings),
                    "alert": needs_reorder,
                }
            )
        )
        alerts_table.merge(
            updates.withColumn("revision", lit(batch_id)), str(batch_id), combined=True
        )

    order_lines = sales.where(isnotnull("sku")).select(*_DAILY_UNITS_SCHEMA.names)
    return start(
        order_lines, f"{folder}/checkpoints/reorder_alerts", process_batch, every
    )


def stream_reorder_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update alerts from streamed order lines and return the SKUs whose stock will not cover the lead time."""
    inputs = InputTables(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    stock = stock_per_sku(
        get_latest_snapshot(inputs.stock_home), get_latest_snapshot(inputs.stock_full)
    )
    start_reorder_alerts(
        inputs.stream("sales_history"), stock, folder, settings
    ).awaitTermination()
    return (
        _reorder_alerts_table(spark, folder)
        .read()
        .where("alert")
        .drop("alert", "revision")
    )
