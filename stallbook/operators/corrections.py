"""Correct stored order lines and failed payments using late-arriving data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from stallbook.functions.money import cost_of_goods
from stallbook.functions.text import split_comma_list, list_key
from stallbook.operators.inventory import unit_costs
from stallbook.operators.joins import lookup, spread_lookup, unmatched
from stallbook.operators.order_lines import build_refund_amounts
from stallbook.operators.repeats import top_n_per_key
from stallbook.schemas import CANCELLED_SCHEMA, MONEY
from stallbook.settings import DEFAULTS, Settings


def explode_operation_ids(lines: DataFrame) -> DataFrame:
    """Explode each line's operation list into one row per ``operation_id``, with ``list_key`` for joining back."""
    keyed = lines.select(list_key("operation_id").alias("list_key"), "operation_id")
    return keyed.select(
        "list_key", explode(split_comma_list("operation_id")).alias("operation_id")
    )


def join_on_list_key(lines: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Join order lines to `lookup_df` by operation list. `lookup_df` must have one row per ``list_key``."""
    return lookup(
        lines.withColumn("list_key", list_key("operation_id")), lookup_df, "list_key"
    ).drop("list_key")


def find_late_refunds(lines: DataFrame, operations: DataFrame) -> DataFrame:
    """Sum the refunds in `operations` as ``late_refund`` for each unrefunded line's operation list."""
    refunds = (
        operations.where(col("amount_refunded") > 0)
        .select("operation_id", "amount_refunded")
        .distinct()
    )
    matched = lookup(
        explode_operation_ids(lines.where(col("amount_refunded") == 0)),
        refunds,
        "operation_id",
        "inner",
    )
    return (
        matched.distinct()
        .groupBy("list_key")
        .agg(F.sum("amount_refunded").cast(MONEY).alias("late_refund"))
    )


def apply_late_refunds(lines: DataFrame, refunds: DataFrame) -> DataFrame:
    """Apply refunds from `find_late_refunds` as if known at load time, and flag the affected lines as ``corrected``."""
    needs_refund = (col("amount_refunded") == 0) & isnotnull("late_refund")
    updates = {
        **build_refund_amounts(needs_refund, col("late_refund")),
        "corrected": needs_refund,
    }
    return join_on_list_key(lines, refunds).withColumns(updates).drop("late_refund")


def is_missing_cost(settings: Settings = DEFAULTS) -> Column:
    """Return a predicate for lines created on or after ``settings.cost_start`` that have no product cost."""
    return isnull("product_cost") & (col("date_created") >= settings.cost_start)


def backfill_costs(
    lines: DataFrame, cost_sheet: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fill missing product costs now available in `cost_sheet`, and flag the affected lines as ``backfilled``."""
    costs = unit_costs(cost_sheet).withColumnRenamed("listing_id", "item_id")
    can_backfill = is_missing_cost(settings) & isnotnull("unit_cost")
    cost = when(
        can_backfill, cost_of_goods(col("quantity"), col("unit_cost"))
    ).otherwise(col("product_cost"))
    # Most lines need no backfill, so they skip the join to avoid being shuffled.
    skip_join = is_missing_cost(settings).eqNullSafe(False)
    costed = spread_lookup(lines.where(~skip_join), costs, "item_id").withColumns(
        {"product_cost": cost, "backfilled": can_backfill}
    )
    return costed.drop("unit_cost").unionByName(
        lines.where(skip_join).withColumn("backfilled", lit(False))
    )


def get_unresolved_failures(cancelled: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the latest row per failed operation not in `sales`, with ``stored_rows`` and ``first_file_date``.

    Ties on export date are broken by preferring a final status over ``pending``, then by all columns descending.
    """
    latest_first = [
        desc("file_date"),
        col("status") == "pending",
        *map(desc, CANCELLED_SCHEMA.names),
    ]
    latest = top_n_per_key(cancelled, "operation_id", latest_first, 1).drop("place")
    aggregations = count("*").alias("stored_rows"), F.min("file_date").alias(
        "first_file_date"
    )
    booked = explode_operation_ids(sales).where(col("operation_id") != "")
    unresolved = unmatched(
        cancelled.groupBy("operation_id").agg(*aggregations), booked, "operation_id"
    )
    return lookup(latest, unresolved, "operation_id", "inner")
