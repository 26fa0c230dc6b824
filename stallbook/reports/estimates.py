"""Approximate aggregations using bounded-size sketches that are merged map-side, before any shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    when,
    xxhash64,
)

from stallbook.functions.dates import month_start, week_start
from stallbook.functions.money import total
from stallbook.operators.subtotals import with_subtotals
from stallbook.schemas import MONEY, BIGINT
from stallbook.sources.scratch import materialize

# 2^16 HyperLogLog registers give distinct counts a standard error of 0.4%.
_HLL_PRECISION = 16
# A KLL sketch of this size has a rank error below 0.1% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 4096
_MONEY_SCALE_FACTOR = 10**MONEY.scale


def _build_hll_sketch(column_name: str) -> Column:
    # Hash values first because the sketch ignores empty strings.
    return hll_sketch_agg(
        when(isnotnull(column_name), xxhash64(column_name)), _HLL_PRECISION
    )


def weekly_sketches(sales: DataFrame) -> DataFrame:
    """Return the line count and HLL sketches of distinct orders and SKUs for each week and channel."""
    return sales.groupBy(
        week_start("date_created").alias("week_start"), "marketplace"
    ).agg(
        count("*").alias("line_count"),
        _build_hll_sketch("order_id").alias("orders"),
        _build_hll_sketch("sku").alias("skus"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and SKUs from `weekly_sketches` output. A null week or channel marks a subtotal."""
    return with_subtotals(
        sketches,
        "week_start",
        "marketplace",
        total("line_count", BIGINT).alias("line_count"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("order_estimate"),
        hll_sketch_estimate(hll_union_agg("skus")).alias("sku_estimate"),
    )


def estimate_line_value_quantiles(
    sales: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of positive line amounts by month and channel. Each result is an observed amount."""
    sketch = kll_sketch_agg_bigint(
        (col("sale_amount") * _MONEY_SCALE_FACTOR).cast("long"), _QUANTILE_SKETCH_SIZE
    )

    def estimate_percentile(percentile: int) -> Column:
        scaled = kll_sketch_get_quantile_bigint(sketch, lit(percentile / 100))
        return (
            (scaled.cast("decimal(19,0)") / _MONEY_SCALE_FACTOR)
            .cast(MONEY)
            .alias(f"p{percentile}")
        )

    return (
        sales.where(col("sale_amount") > 0)
        .groupBy(month_start("date_created").alias("sale_month"), "marketplace")
        .agg(count("*").alias("line_count"), *map(estimate_percentile, percentiles))
    )


def estimate_best_sellers(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return SKUs with at least `min_share` of a month's lines. May include false positives above half that share."""
    threshold = 0.75 * min_share
    # Tracking this many items keeps the count error below a tenth of `min_share`.
    max_items_tracked = int(50 / min_share)
    top_skus = call_function(
        "approx_top_k", col("sku"), lit(int(2 / min_share)), lit(max_items_tracked)
    )
    return (
        sales.where(isnotnull("sku"))
        .groupBy(month_start("date_created").alias("sale_month"))
        .agg(count("*").alias("month_lines"), top_skus.alias("leaders"))
        .select(
            "sale_month", "month_lines", inline("leaders").alias("sku", "line_estimate")
        )
        .where(col("line_estimate") >= threshold * col("month_lines"))
        .select("sale_month", "sku", "month_lines", "line_estimate")
    )


def estimate_export_overlap(activities: DataFrame) -> DataFrame:
    """Estimate the number of operations in the union and intersection of each pair of export dates.

    A single scan builds one sketch per date. Only the sketches are joined, so the number of dates bounds the join size.
    """
    daily_sketches = materialize(
        activities.groupBy("file_date").agg(
            _build_hll_sketch("operation_id").alias("sketch")
        )
    )
    date_pairs = (
        daily_sketches.toDF("earlier_date", "earlier")
        .withColumn(
            "later_date", daily_sketches.agg(collect_list("file_date")).scalar()
        )
        .withColumn("later_date", explode("later_date"))
        .where(col("later_date") > col("earlier_date"))
    )
    union_size = hll_sketch_estimate(hll_union("earlier", "later"))
    intersection_size = (
        hll_sketch_estimate("earlier") + hll_sketch_estimate("later") - union_size
    )
    return date_pairs.join(
        daily_sketches.toDF("later_date", "later"), "later_date"
    ).select(
        "earlier_date",
        "later_date",
        union_size.alias("union_estimate"),
        least(greatest(intersection_size, lit(0)), union_size).alias("shared_estimate"),
    )
