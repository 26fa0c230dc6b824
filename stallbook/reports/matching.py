"""Reconciliation checks across payments, settlements and the sales report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit, when

from stallbook.functions.dates import days_between
from stallbook.functions.money import prorate, total
from stallbook.functions.status import (
    is_approved,
    is_failed,
    is_refunded,
    is_shipping,
    is_sale_settlement,
)
from stallbook.operators.activities import (
    get_latest_operations,
    filter_valid_created_at,
)
from stallbook.operators.calendar import last_date
from stallbook.operators.corrections import explode_operation_ids
from stallbook.operators.joins import lookup, unmatched
from stallbook.operators.repeats import get_current_sales, deduplicate_exports
from stallbook.schemas import MONEY, MONEY_TOTAL
from stallbook.settings import DEFAULTS, Settings
from stallbook.sources.scratch import materialize

# Status that marks a pack's summary row in the sales report.
_PACK_SUMMARY = "Paquete"


def find_unsettled_operations(
    activities: DataFrame, settlement: DataFrame
) -> DataFrame:
    """Return approved operations with no matching settlement record, with their age as of the latest export."""
    approved = filter_valid_created_at(
        get_latest_operations(activities).where(is_approved())
    )
    created_on = col("created_at").cast("date")
    settled_ids = settlement.select(col("source_id").alias("operation_id")).distinct()
    # Both sides have one row per operation and are already partitioned by the join key.
    return approved.join(settled_ids, "operation_id", "left_anti").select(
        "operation_id",
        "operation_type",
        "external_reference",
        "order_id",
        "transaction_amount",
        created_on.alias("created_on"),
        days_between(created_on, last_date(activities, "file_date")).alias("age_days"),
    )


def find_orphan_settlements(
    settlement: DataFrame, activities: DataFrame, sales: DataFrame
) -> DataFrame:
    """Aggregate settlements for operations missing from both the exports and the order lines, excluding payouts."""
    known_ids = (
        activities.select("operation_id")
        .union(explode_operation_ids(sales).select("operation_id"))
        .toDF("source_id")
    )
    operation_movements = settlement.where(
        isnotnull("source_id") & ~col("transaction_type").eqNullSafe("PAYOUT")
    )
    return (
        deduplicate_exports(unmatched(operation_movements, known_ids, "source_id"))
        .groupBy("source_id")
        .agg(
            count("*").alias("movements"),
            total("transaction_amount").alias("amount_total"),
            F.min("settlement_date").alias("first_settled"),
            F.max("settlement_date").alias("last_settled"),
        )
    )


def find_fee_discrepancies(activities: DataFrame, settlement: DataFrame) -> DataFrame:
    """Return operations whose settled and exported fees differ. An exported fee of 0 is skipped as not yet known."""
    reported_fees = (
        get_latest_operations(activities)
        .where(col("marketplace_fee") != 0)
        .select(
            "operation_id", "item_id", (-col("marketplace_fee")).alias("reported_fee")
        )
    )
    settled_fees = (
        deduplicate_exports(settlement.where(is_sale_settlement()))
        .groupBy(col("source_id").alias("operation_id"))
        .agg((-F.sum("mkp_fee_amount")).cast(MONEY).alias("settled_fee"))
    )
    overcharge = (col("settled_fee") - col("reported_fee")).cast(MONEY)
    # Both sides have one row per operation, so the join reuses their partitioning and cannot be skewed.
    return (
        reported_fees.join(settled_fees, "operation_id")
        .withColumn("overcharge", overcharge)
        .where(col("overcharge") != 0)
    )


def match_sales_to_payments(
    activities: DataFrame,
    sales_report: DataFrame,
    settlement: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reconcile reported and paid amounts for sales in either source. Payments match by order, falling back to pack."""
    reported_sales = get_current_sales(sales_report).where(
        ~col("sale_status").eqNullSafe(_PACK_SUMMARY)
    )
    reported_sales = materialize(
        reported_sales.select("sale_no", "product_revenue", lit(True).alias("reported"))
    )
    packs = (
        settlement.where(isnotnull("pack_id"))
        .transform(
            lookup,
            reported_sales.withColumnRenamed("sale_no", "pack_id"),
            "pack_id",
            "left_semi",
        )
        .groupBy(col("source_id").alias("operation_id"))
        .agg(F.min("pack_id").alias("pack_id"))
    )
    sale_no = when(col("reported"), col("order_id")).otherwise(
        coalesce("pack_id", "order_id")
    )
    payments = (
        get_latest_operations(activities)
        .where(isnotnull("order_id") & ~is_shipping() & ~is_failed(settings))
        .join(packs, "operation_id", "left")
        .transform(
            lookup, reported_sales.withColumnRenamed("sale_no", "order_id"), "order_id"
        )
        .select(
            sale_no.alias("sale_no"), "transaction_amount", lit(False).alias("reported")
        )
    )
    outcome = (
        when(col("payments") == 0, "report_only")
        .when(~col("reported"), "payments_only")
        .when(col("paid_amount") == col("reported_amount"), "matched")
        .otherwise("amount_differs")
    )
    return (
        payments.unionByName(reported_sales, allowMissingColumns=True)
        .groupBy("sale_no")
        .agg(
            count_if(~col("reported")).alias("payments"),
            total("transaction_amount").alias("paid_amount"),
            F.max("product_revenue").alias("reported_amount"),
            F.max("reported").alias("reported"),
        )
        .withColumn("outcome", outcome)
        .drop("reported")
    )


def lost_shipping(activities: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """For each checkout with a shipment, compute the shipping cost allocated to failed payments or to no sale."""
    lost_amount = coalesce(
        prorate(col("shipping_total"), col("failed"), col("payments")), "shipping_total"
    )
    return (
        get_latest_operations(activities)
        .where(~is_refunded() & isnotnull("external_reference"))
        .groupBy("external_reference")
        .agg(
            count_if(is_shipping()).alias("shipments"),
            count_if(~is_shipping()).alias("payments"),
            count_if(~is_shipping() & is_failed(settings)).alias("failed"),
            total(when(is_shipping(), -col("shipping_cost"))).alias("shipping_total"),
        )
        .where(col("shipments") > 0)
        .withColumn("lost_shipping", lost_amount)
        .withColumn(
            "booked_shipping",
            (col("shipping_total") - col("lost_shipping")).cast(MONEY_TOTAL),
        )
    )
