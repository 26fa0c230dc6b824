"""Audits for amounts that the load rules miss or double-count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, when

from stallbook.functions.money import coalesce_zero, total
from stallbook.functions.status import is_approved, is_shipping, is_sale_settlement
from stallbook.operators.checkouts import books_checkout
from stallbook.operators.corrections import explode_operation_ids
from stallbook.operators.joins import unmatched
from stallbook.operators.order_lines import neutralize_refunds
from stallbook.operators.repeats import (
    EXPORT_ORDER,
    get_latest_per_key,
    get_data_columns,
    top_n_per_key,
)
from stallbook.schemas import MONEY, MONEY_TOTAL
from stallbook.settings import DEFAULTS, Settings


def _filter_approved_payments(activities: DataFrame) -> DataFrame:
    return activities.where(is_approved() & ~is_shipping() & isnotnull("date_created"))


def find_unbooked_payments(
    activities: DataFrame,
    loaded: DataFrame,
    sales: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return approved payments that have no order line because their checkout was booked before they were exported.

    `activities` holds the exports accepted by the load, and `loaded` is the subset of rows that it reconciles. This
    affects a second payment that clears late, and every subsequent sale under a shared external reference.
    """
    booked_ids = loaded.where(books_checkout(settings)).select("operation_id")
    known_ids = booked_ids.union(explode_operation_ids(sales).select("operation_id"))
    return get_latest_per_key(
        unmatched(_filter_approved_payments(activities), known_ids, "operation_id"),
        "operation_id",
    ).select(
        "operation_id",
        "external_reference",
        "order_id",
        "sku",
        "transaction_amount",
        "drop_date",
    )


def find_late_settlements(loaded: DataFrame, settlement: DataFrame) -> DataFrame:
    """Return approved payments in `loaded` whose first settlement arrived in a later drop than the payment.

    Their order lines are missing the settled tax, and also the fee if the export reported none.
    """
    dedup_order = ["drop_date", *map(desc, EXPORT_ORDER)]
    first_seen_payments = top_n_per_key(
        _filter_approved_payments(loaded), "operation_id", dedup_order, 1
    )
    settlement_totals = (
        settlement.where(is_sale_settlement())
        .groupBy(*get_data_columns(settlement))
        .agg(F.min("drop_date").alias("drop_date"))
        .groupBy(col("source_id").alias("operation_id"))
        .agg(
            F.min("drop_date").alias("settled_in"),
            total(-col("taxes_amount"), MONEY).alias("missed_taxes"),
            total(-col("mkp_fee_amount"), MONEY).alias("settled_fee"),
        )
    )
    missed_fee = coalesce_zero(when(col("marketplace_fee") == 0, col("settled_fee")))
    return (
        first_seen_payments.join(settlement_totals, "operation_id")
        .where(col("settled_in") > col("drop_date"))
        .select(
            "operation_id",
            "order_id",
            "drop_date",
            "settled_in",
            "missed_taxes",
            missed_fee.alias("missed_fee"),
        )
    )


def find_double_counted_payments(payments: DataFrame) -> DataFrame:
    """Return operations that are duplicated in the bookable `payments`, with the overstated sales amount.

    An operation fans out to one row per exported state, settlement movement and shipment in its checkout.
    """
    return (
        neutralize_refunds(payments)
        .groupBy("operation_id")
        .agg(
            count("*").alias("times_booked"),
            total("sale_amount").alias("booked_amount"),
            (total("sale_amount") - coalesce_zero(F.max("sale_amount")))
            .cast(MONEY_TOTAL)
            .alias("overstated_amount"),
        )
        .where(col("times_booked") > 1)
    )
