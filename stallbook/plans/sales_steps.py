"""Intermediate steps of the sales load, for tracing warehouse amounts. All exports are processed as a single batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from stallbook.functions.money import DEDUCTIONS
from stallbook.functions.status import is_failed, is_refunded, is_shipping
from stallbook.functions.text import listing_id
from stallbook.operators import activities, order_lines, payments
from stallbook.operators.calendar import get_latest_snapshot
from stallbook.operators.checkouts import not_yet_booked
from stallbook.operators.joins import matching
from stallbook.operators.repeats import merge_repeats, get_latest_per_key
from stallbook.plans.incremental import load_as_one_drop
from stallbook.plans.reconciliation import (
    activities_normalized,
    match_all,
    payments_settled,
    payments_with_units,
    reconcile_all,
)
from stallbook.schemas import CANCELLED_SCHEMA, SALES_SCHEMA, conform_to_schema
from stallbook.sources.books import Warehouse
from stallbook.sources.inputs import InputTables
from stallbook.sources.scratch import resolve_output_folder

_EXPORT_ROW_KEY = ("source_file", "row_no")
_PAYMENT_KEY = ("operation_id", "external_reference")


# Normalize exports into operations.


def unbooked_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity rows whose checkout is not in the sales history."""
    inputs = InputTables(spark, data_dir)
    return not_yet_booked(inputs.activities, inputs.sales_history)


def dated_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity rows with a non-null creation date."""
    return activities.dated_rows(InputTables(spark, data_dir).activities)


def positive_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negate each activity row's fee, shipping cost and coupon to match the warehouse sign convention."""
    return activities.negate_charges(InputTables(spark, data_dir).activities).select(
        *_EXPORT_ROW_KEY, *activities.CHARGES
    )


def creation_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each activity row's creation date and time. Both are null if the timestamp is malformed."""
    parsed = activities.split_timestamp(InputTables(spark, data_dir).activities)
    return parsed.select(*_EXPORT_ROW_KEY, "date_created", "time_created")


def listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each activity row's listing ID, the join key for the cost lookup."""
    items = InputTables(spark, data_dir).activities.select(*_EXPORT_ROW_KEY, "item_id")
    return items.withColumn("listing_id", listing_id("item_id"))


def distinct_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate settlement movements, keeping the latest export date for each."""
    return merge_repeats(InputTables(spark, data_dir).settlement)


def newest_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sales report row for each sale."""
    return get_latest_per_key(InputTables(spark, data_dir).sales_report, "sale_no")


def sales_with_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported sales with non-null, nonzero units, used to look up payment quantities."""
    return order_lines.filter_nonzero_units(
        order_lines.get_reported_units(InputTables(spark, data_dir).sales_report)
    )


# Reconcile operations into settled payments.


def refund_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag refunded operations, which bypass settlement."""
    return activities_normalized(spark, data_dir).select(
        *_PAYMENT_KEY, "status", is_refunded().alias("set_aside")
    )


def _get_unrefunded_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_all(InputTables(spark, data_dir)).operations.where(~is_refunded())


def settlement_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join unrefunded operations to their settlement amounts, with one row per matching movement."""
    settlement_columns = (
        "transaction_amount",
        "taxes_amount",
        "settled_fee",
        "pack_id",
    )
    return _get_unrefunded_operations(spark, data_dir).select(
        *_PAYMENT_KEY, "sale_amount", *settlement_columns
    )


def shipment_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the unrefunded operations that are shipments, which are split off for cost allocation."""
    return _get_unrefunded_operations(spark, data_dir).select(
        *_PAYMENT_KEY, "operation_type", is_shipping().alias("set_aside")
    )


def payments_with_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments whose checkout also has a shipping operation."""
    shipments, non_shipments = payments.split(
        _get_unrefunded_operations(spark, data_dir), is_shipping()
    )
    return matching(non_shipments, shipments, "external_reference").select(
        *_PAYMENT_KEY, "sale_amount", "shipping_cost"
    )


def shipping_sharers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments that share each checkout's shipping cost."""
    return payments.count_payments_per_checkout(
        payments_with_shipment(spark, data_dir).dropna(subset="external_reference")
    )


def shipping_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller's shipping cost allocated to each payment."""
    return (
        match_all(InputTables(spark, data_dir))
        .shipped()
        .select(*_PAYMENT_KEY, "shipping_cost_by_seller")
    )


def backfilled_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unrefunded operation's exported fee, settled fee and final fee after backfilling."""
    fees = payments.backfill_fee(
        _get_unrefunded_operations(spark, data_dir).withColumn(
            "exported_fee", col("marketplace_fee")
        )
    )
    return fees.select(*_PAYMENT_KEY, "exported_fee", "settled_fee", "marketplace_fee")


def buyer_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the shipping paid by each buyer as the settled gross amount minus the sale amount."""
    with_customer_shipping = payments.derive_customer_shipping(
        match_all(InputTables(spark, data_dir)).shipped()
    )
    return with_customer_shipping.select(
        *_PAYMENT_KEY, "sale_amount", "transaction_amount", "shipping_cost_by_customer"
    )


def payment_deductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's deductions, with nulls filled with 0 except for the coupon fee."""
    return payments_settled(spark, data_dir).select(*_PAYMENT_KEY, *DEDUCTIONS)


def net_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each payment's net amount from its settled gross, falling back to the reported net."""
    return payments_settled(spark, data_dir).select(
        *_PAYMENT_KEY, "sale_amount", "net_received_amount"
    )


def gross_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's settled gross amount, falling back to the reported net plus deductions."""
    return payments_settled(spark, data_dir).select(
        *_PAYMENT_KEY, "sale_amount", "transaction_amount"
    )


def failure_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the settled payments that failed, which are routed to the cancelled table."""
    return payments_settled(spark, data_dir).select(
        *_PAYMENT_KEY, "status", is_failed().alias("set_aside")
    )


# Aggregate payments into order lines.


def bookable_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of successful payments and refunds."""
    return match_all(InputTables(spark, data_dir)).bookable()


def order_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each payment's units and channel by order ID only."""
    units = order_lines.get_reported_units(InputTables(spark, data_dir).sales_report)
    with_units = order_lines.units_by_order(bookable_payments(spark, data_dir), units)
    return with_units.select("operation_id", "order_id", "quantity", "marketplace")


def pack_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each payment's units and channel by order ID, falling back to pack ID."""
    return payments_with_units(spark, data_dir).select(
        "operation_id", "order_id", "pack_id", "quantity", "marketplace"
    )


def amounts_after_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's amounts, with earnings set to 0 if any amount was refunded."""
    refund_adjusted = order_lines.neutralize_refunds(bookable_payments(spark, data_dir))
    return refund_adjusted.select(*_PAYMENT_KEY, *order_lines.PAYMENT_AMOUNTS)


def uncosted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines before the product cost lookup."""
    lines = reconcile_all(InputTables(spark, data_dir)).uncosted_lines()
    return lines.select(
        *[name for name in SALES_SCHEMA.names if name != "product_cost"]
    )


def payment_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comma-separated operation IDs and payment types for each order line."""
    return uncosted_lines(spark, data_dir).select(
        "order_id", "sku", "operation_id", "payment_type"
    )


def line_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order line's product cost from the latest cost snapshot."""
    inputs = InputTables(spark, data_dir)
    lines = reconcile_all(inputs).lines(get_latest_snapshot(inputs.listing_costs))
    return lines.select(
        "operation_id", "item_id", "date_created", "quantity", "product_cost"
    )


def failures_as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform failed payments to the cancelled table's schema without writing them."""
    return conform_to_schema(
        match_all(InputTables(spark, data_dir)).failed(), CANCELLED_SCHEMA
    )


# Load into the warehouse.


def stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines stored before the load. The result is empty for a new seller."""
    return InputTables(spark, data_dir).opening_sales


def history_in_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the stored order lines by export date, then by sale date and time."""
    return stored_history(spark, data_dir).orderBy(
        *map(asc_nulls_last, order_lines.CHRONOLOGICAL_ORDER)
    )


def history_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the stored order lines by sale date, descending."""
    return stored_history(spark, data_dir).orderBy(desc_nulls_last("date_created"))


def history_as_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the stored order lines into ledger entries without writing them."""
    return order_lines.build_ledger_entries(stored_history(spark, data_dir))


def _load_exports(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[Warehouse, str]:
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, resolve_output_folder(spark, output)).open_with(
        inputs.opening_sales
    )
    return warehouse, load_as_one_drop(warehouse, inputs)


def appended_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the exports incrementally and return the order lines appended to the history."""
    warehouse, load_id = _load_exports(spark, data_dir, output)
    return warehouse.added_by(load_id)


def appended_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the exports incrementally and return the ledger table."""
    warehouse, _ = _load_exports(spark, data_dir, output)
    return warehouse.ledger().drop("drop_date")


def appended_failures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the exports incrementally and return the cancelled table."""
    warehouse, _ = _load_exports(spark, data_dir, output)
    return warehouse.cancelled().drop("drop_date")


def sales_after_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the exports incrementally and return both existing and new order lines."""
    warehouse, _ = _load_exports(spark, data_dir, output)
    return conform_to_schema(warehouse.sales(), SALES_SCHEMA)
