"""Approximate aggregations and predictive models."""

import logging

from pyspark.sql import DataFrame, SparkSession

from stallbook.models import elasticity, fees, forecast, payment_risk, segments
from stallbook.operators.calendar import get_latest_snapshot
from stallbook.operators.inventory import combine_locations
from stallbook.reports import estimates
from stallbook.settings import DEFAULTS, Settings
from stallbook.sources.inputs import InputTables
from stallbook.sources.scratch import resolve_output_folder
from stallbook.sources.tables import overwrite_table

log = logging.getLogger(__name__)


def approx_distinct_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write sketches per week and channel, and use them to estimate distinct order and SKU counts."""
    sketches = estimates.weekly_sketches(InputTables(spark, data_dir).sales_history)
    return estimates.estimate_distinct_counts(
        overwrite_table(
            sketches, f"{resolve_output_folder(spark, output)}/weekly_sketches"
        )
    )


def approx_line_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order line value quantiles per month and channel."""
    return estimates.estimate_line_value_quantiles(
        InputTables(spark, data_dir).sales_history
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's best-selling SKUs, with memory use independent of catalogue size."""
    return estimates.estimate_best_sellers(InputTables(spark, data_dir).sales_history)


def approx_export_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment export overlap for each pair of dates, to detect redundant downloads and gaps."""
    return estimates.estimate_export_overlap(InputTables(spark, data_dir).activities)


def demand_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast demand per SKU, holding out the last 30 days. Writes and logs model and baseline errors."""
    folder = resolve_output_folder(spark, output)
    forecasts = overwrite_table(
        forecast.held_out_forecast(InputTables(spark, data_dir).sales_history),
        f"{folder}/forecast",
    )
    errors = overwrite_table(
        forecast.held_out_errors(forecasts), f"{folder}/forecast_errors"
    )
    log.info("Held-out forecast: %s", errors.first().asDict())
    return forecasts


def forecast_replenishment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare reorder quantities from the demand forecast and the fixed rule, which never ages out old sales."""
    inputs = InputTables(spark, data_dir)
    stock = combine_locations(
        get_latest_snapshot(inputs.stock_home),
        get_latest_snapshot(inputs.stock_full),
        settings,
    )
    return forecast.compare_reorder_quantities(stock, inputs.sales_history, settings)


def payment_failure_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the predicted failure probability and actual outcome of each attempt in the last four weeks."""
    return payment_risk.score_held_out_attempts(
        InputTables(spark, data_dir).activities, settings=settings
    )


def missing_fee_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fee of each payment exported with a fee of 0, ahead of its settlement."""
    inputs = InputTables(spark, data_dir)
    return fees.estimate_missing_fees(inputs.activities, inputs.settlement)


def sku_demand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster SKUs into five segments by sales volume, regularity and recency."""
    return segments.cluster_skus_by_demand(InputTables(spark, data_dir).sales_history)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each SKU's price elasticity: the percent change in weekly units per 1% price increase."""
    return elasticity.estimate_elasticities(InputTables(spark, data_dir).sales_history)
