"""Estimate the price elasticity of demand for each SKU."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    log,
    regr_intercept,
    regr_slope,
    when,
)

from stallbook.functions.dates import week_start

# Coefficients below this magnitude are treated as floating-point error and set to zero.
_EPSILON = 1e-7


def estimate_elasticities(
    sales: DataFrame, min_weeks: int = 8, min_price_ratio: float = 1.01
) -> DataFrame:
    """Fit an OLS regression of log weekly units on log price for each SKU with enough weeks and price variation."""
    weekly_sales = (
        sales.where(isnotnull("sku") & (col("quantity") > 0) & (col("sale_amount") > 0))
        .groupBy("sku", week_start("date_created"))
        .agg(
            F.sum("quantity").alias("units"),
            (F.sum("sale_amount") / F.sum("quantity")).alias("price"),
        )
    )
    regression_aggs = {"elasticity": regr_slope, "intercept": regr_intercept}
    return (
        weekly_sales.groupBy("sku")
        .agg(
            count("*").alias("week_count"),
            (F.max("price") > min_price_ratio * F.min("price")).alias("price_moved"),
            *[
                agg_func(log("units"), log("price")).alias(name)
                for name, agg_func in regression_aggs.items()
            ],
        )
        .where((col("week_count") >= min_weeks) & col("price_moved"))
        .withColumns(
            {
                name: when(F.abs(name) < _EPSILON, 0.0).otherwise(col(name))
                for name in regression_aggs
            }
        )
        .drop("price_moved")
    )
