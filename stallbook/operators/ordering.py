"""Running totals, medians and next-event lookups that never process a whole table or key in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    floor,
    isnotnull,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from stallbook.functions.dates import SECONDS_PER_DAY
from stallbook.operators.joins import lookup
from stallbook.sources.scratch import materialize


def _range_partition(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Split rows into range partitions of similar size, recording the partition id in ``_page``.

    Range boundaries are sampled and would differ between evaluations, so the result is materialized.
    """
    return materialize(
        rows.repartitionByRange(*order_by).withColumn("_page", spark_partition_id())
    )


def running_total(
    rows: DataFrame, order_by: Sequence[Column | str], amount_col: str
) -> DataFrame:
    """Add each row's 1-based ``position``, the inclusive ``running_total`` of `amount_col`, and the ``grand_total``.

    Each range partition is summed independently, then offset by the preceding partitions. Ties in `order_by` share
    a partition, so the sort key should be nearly unique. The output partitions are in sort order.
    """
    partitioned = _range_partition(rows, order_by)
    # Collects one row per shuffle partition, regardless of table size.
    partition_stats = (
        partitioned.groupBy("_page")
        .agg(F.count("*").alias("_rows"), F.sum(amount_col).alias("_sum"))
        .toArrow()
    )
    num_partitions = max(partition_stats["_page"].to_pylist(), default=0) + 1
    cumulative_window = Window.orderBy("_page").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = rows.sparkSession.createDataFrame(partition_stats).select(
        "_page",
        (F.sum("_rows").over(cumulative_window) - col("_rows")).alias("_rows_before"),
        (F.sum("_sum").over(cumulative_window) - col("_sum")).alias("_sum_before"),
        F.sum("_sum").over(full_window).alias("grand_total"),
    )
    partition_window = (
        Window.partitionBy("_page")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.repartitionById(num_partitions, "_page")
        .join(broadcast(offsets), "_page")
        .select(
            *rows.columns,
            (col("_rows_before") + row_number().over(partition_window)).alias(
                "position"
            ),
            (col("_sum_before") + F.sum(amount_col).over(partition_window)).alias(
                "running_total"
            ),
            "grand_total",
        )
    )


def median_per_key(rows: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` of `value_col` and the ``row_count`` for each key.

    Spark's built-in median holds all values of a key in one task. Here a key may span many range partitions, and
    only those containing its middle ranks are searched.
    """
    partitioned = _range_partition(
        rows.groupBy(key, value_col).agg(F.count("*").alias("copies")), [key, value_col]
    )
    key_window = Window.partitionBy(key)
    median_ranks = [floor((col("row_count") + offset) / 2) for offset in (1, 2)]

    def contains_rank(rank: Column, cumulative_count: Column, count: Column) -> Column:
        return (cumulative_count - count < rank) & (rank <= cumulative_count)

    end_rank = col("through_page")
    partition_size = col("in_page")
    median_partitions = (
        partitioned.groupBy(key, "_page")
        .agg(F.sum("copies").alias("in_page"))
        .withColumn(
            "through_page", F.sum(partition_size).over(key_window.orderBy("_page"))
        )
        .withColumn("row_count", F.sum(partition_size).over(key_window))
        .where(
            contains_rank(median_ranks[0], end_rank, partition_size)
            | contains_rank(median_ranks[1], end_rank, partition_size)
        )
    )
    local_running_count = F.sum("copies").over(
        Window.partitionBy(key, "_page").orderBy(value_col)
    )
    low, high = (
        F.max(when(contains_rank(rank, col("through"), col("copies")), col(value_col)))
        for rank in median_ranks
    )
    return (
        partitioned.join(median_partitions, [key, "_page"])
        .withColumn("through", end_rank - partition_size + local_running_count)
        .groupBy(key, "row_count")
        .agg(((low + high) / 2).alias("median"))
    )


def with_next_event(rows: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Add a ``next_event`` struct with the first event for each row's key at or after its ``second`` (as-of join).

    Ties within a second are broken by the other event columns. The search runs within each day and then across
    days, so a window holds at most one row per second of a day or one per calendar day, regardless of key skew.
    """
    event = struct(
        "second", *[name for name in events.columns if name not in (key, "second")]
    )
    timeline = (
        events.select(key, "second", event.alias("event"))
        .unionByName(rows.select(key, "second"), allowMissingColumns=True)
        .groupBy(key, "second")
        .agg(F.min("event").alias("event"))
        .withColumn("day", floor(col("second") / SECONDS_PER_DAY))
    )
    later_days_window = (
        Window.partitionBy(key)
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    days = timeline.groupBy(key, "day").agg(
        F.min(F.min("event")).over(later_days_window).alias("on_later_day")
    )
    same_day_window = Window.partitionBy(key, "day").orderBy(desc("second"))
    next_events = (
        timeline.withColumn("on_same_day", F.min("event").over(same_day_window))
        .transform(lookup, days.where(isnotnull("on_later_day")), [key, "day"])
        .select(
            key, "second", coalesce("on_same_day", "on_later_day").alias("next_event")
        )
    )
    return lookup(rows, next_events, [key, "second"])
