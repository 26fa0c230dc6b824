"""Compute each payment's settled gross, tax, fee, allocated shipping cost and net amount."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from stallbook.functions.money import total_deductions, coalesce_zero
from stallbook.functions.status import is_failed, is_refunded, is_shipping
from stallbook.operators.joins import (
    HotKeys,
    PartitionedRows,
    hot_keys,
    lookup,
    lookup_in_place,
    get_partition_key_columns,
    salted_lookup,
)
from stallbook.operators.repeats import deduplicate_exports, get_drop_key_columns
from stallbook.schemas import CANCELLED_SCHEMA, MONEY, TEXT
from stallbook.settings import DEFAULTS, Settings

SETTLED_COLUMNS = [name for name in CANCELLED_SCHEMA.names if name != "source_id"]

# Deductions that default to 0 when null. The coupon is excluded: if it is unknown, so is the net.
_ZERO_FILL_COLUMNS = (
    "marketplace_fee",
    "taxes_amount",
    "shipping_cost_by_seller",
    "shipping_cost_by_customer",
)
# Amounts that keep their exported values for refunds.
_REFUND_RETAINED_COLUMNS = (
    "transaction_amount",
    "marketplace_fee",
    "shipping_cost_by_seller",
    "net_received_amount",
)


def split(rows: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that satisfy `condition` and the rest. The condition must never be null."""
    return rows.where(condition), rows.where(~condition)


def join_settlement(
    operations: DataFrame, settlement: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each operation to the gross, tax, fee and pack of each of its deduplicated settlement movements.

    The operation's original amount becomes ``sale_amount``, and the settled amount ``transaction_amount``. Refunded
    operations are not settled: they pass through with their original amount and no pack. If both tables have a
    partition key, the join is co-partitioned on it.
    """
    drop_keys = get_drop_key_columns(operations)
    keys = ["operation_id", "settles", *drop_keys]
    raw_movements = settlement.withColumnRenamed(
        "source_id", "operation_id"
    ).withColumn("settles", lit(True))
    movements = deduplicate_exports(raw_movements, drop_keys).select(
        *keys,
        col("transaction_amount").alias("settled_amount"),
        (-col("taxes_amount")).alias("taxes_amount"),
        (-col("mkp_fee_amount")).alias("settled_fee"),
        "pack_id",
        *get_partition_key_columns(raw_movements),
    )
    hot = (
        ()
        if get_partition_key_columns(raw_movements)
        else hot_keys(raw_movements, keys)
    )
    original_amount = col("transaction_amount")
    amounts = {
        "sale_amount": when(col("settles"), original_amount),
        "transaction_amount": when(col("settles"), col("settled_amount")).otherwise(
            original_amount
        ),
    }
    return (
        operations.withColumn("settles", ~is_refunded())
        .transform(salted_lookup, movements, keys, hot, settings.match_null_keys)
        .withColumns(amounts)
        .drop("settles", "settled_amount")
    )


def count_payments_per_checkout(payments: DataFrame) -> DataFrame:
    """Count the rows per checkout into a ``payments`` column."""
    return payments.groupBy("external_reference", *get_drop_key_columns(payments)).agg(
        count("*").alias("payments")
    )


def compute_shipment_shares(operations: DataFrame) -> DataFrame:
    """Divide each shipping operation's cost into an equal ``share`` per payment in its checkout.

    Rows with a null reference may not belong to the same checkout, so each is allocated the full shipping cost.
    Refunded operations are excluded from both shipments and payments.
    """
    checkout_keys = ["external_reference", *get_drop_key_columns(operations)]
    shipments, payments = split(operations.where(~is_refunded()), is_shipping())
    num_payments = when(isnull("external_reference"), 1).otherwise(col("payments"))
    share = (col("shipping_cost") / num_payments).cast(MONEY).alias("share")
    return lookup(
        shipments, count_payments_per_checkout(payments), checkout_keys, "inner"
    ).select(*checkout_keys, share)


def allocate_shipping(
    operations: DataFrame,
    shares: DataFrame,
    settings: Settings = DEFAULTS,
    hot: HotKeys = (),
    hot_in_shares: HotKeys = (),
    partitioned_rows: PartitionedRows | None = None,
) -> DataFrame:
    """Return payments and refunds with their share from `compute_shipment_shares` as ``shipping_cost_by_seller``.

    A payment appears once per shipment in its checkout, and keeps its original shipping cost if there is none.
    Refunds always keep their original shipping cost.
    """
    checkout_keys = ["external_reference", *get_drop_key_columns(operations)]
    shares = shares.withColumn("shipped", lit(True))
    seller_shipping = when(col("shipped"), col("share")).otherwise(col("shipping_cost"))
    return (
        operations.where(is_refunded() | ~is_shipping())
        .transform(
            lookup_in_place,
            shares,
            checkout_keys,
            partitioned_rows,
            settings.match_null_keys,
            hot,
            hot_in_shares,
            ~is_refunded(),
        )
        .withColumn("shipping_cost_by_seller", seller_shipping)
        .drop("shipping_cost", "share", "shipped")
    )


def backfill_fee(payments: DataFrame) -> DataFrame:
    """Use the settlement fee where the exported fee is exactly 0, which means it is not yet known."""
    fee = col("marketplace_fee")
    return payments.withColumn(
        "marketplace_fee", when(fee == 0, col("settled_fee")).otherwise(fee)
    )


def derive_customer_shipping(payments: DataFrame) -> DataFrame:
    """Derive customer-paid shipping as the gross minus the sale amount, then fill null deductions with 0."""
    customer_shipping = col("transaction_amount") - col("sale_amount")
    return fill_deductions(
        payments.withColumn("shipping_cost_by_customer", customer_shipping.cast(MONEY))
    )


def fill_deductions(payments: DataFrame) -> DataFrame:
    """Fill null fees, taxes and shipping costs with 0."""
    return payments.withColumns(
        {
            name: coalesce_zero(name)
            for name in _ZERO_FILL_COLUMNS
            if name in payments.columns
        }
    )


def recompute_net(payments: DataFrame) -> DataFrame:
    """Recompute the net from the settled gross, keeping the reported net where the gross is null or 0."""
    gross = col("transaction_amount")
    net = when(gross != 0, gross - total_deductions()).otherwise(
        col("net_received_amount")
    )
    return payments.withColumn("net_received_amount", net.cast(MONEY))


def backfill_gross(payments: DataFrame) -> DataFrame:
    """Fill the missing gross of an unsettled payment with its reported net plus deductions."""
    gross = coalesce(
        "transaction_amount", col("net_received_amount") + total_deductions()
    )
    return payments.withColumn("transaction_amount", gross.cast(MONEY))


def compute_settled_amounts(payments: DataFrame) -> DataFrame:
    """Compute each payment's final amounts from the output of `allocate_shipping`.

    Failed payments are still included, so filtering them out later also removes their share of shipping.
    Refunds keep their original amounts.
    """
    restored = {
        name: when(is_refunded(), col(f"own_{name}")).otherwise(col(name))
        for name in _REFUND_RETAINED_COLUMNS
    }
    return (
        payments.withColumns(
            {f"own_{name}": col(name) for name in _REFUND_RETAINED_COLUMNS}
        )
        .transform(backfill_fee)
        .transform(derive_customer_shipping)
        .transform(recompute_net)
        .transform(backfill_gross)
        .withColumns(restored)
        .selectExpr(
            *SETTLED_COLUMNS,
            *get_drop_key_columns(payments),
            *get_partition_key_columns(payments),
        )
    )


def failed(settled: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the failed payments in `settled`, projected to the cancelled table's schema."""
    failures = settled.where(is_failed(settings)).withColumn(
        "source_id", lit(None).cast(TEXT)
    )
    return failures.selectExpr(*CANCELLED_SCHEMA.names, *get_drop_key_columns(settled))
