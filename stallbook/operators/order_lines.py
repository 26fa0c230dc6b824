"""Transform settled payments into order lines with product costs, and order lines into ledger entries."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    collect_list,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from stallbook.functions.money import DEDUCTIONS, cost_of_goods
from stallbook.functions.status import is_failed, is_refunded
from stallbook.functions.text import listing_id
from stallbook.operators.joins import (
    PLACE,
    HotKeys,
    PartitionedRows,
    hot_keys,
    is_hot_key,
    lookup_in_place,
    get_partition_key_columns,
)
from stallbook.operators.repeats import get_drop_key_columns, get_latest_per_key
from stallbook.schemas import LEDGER_SCHEMA, MONEY, MONEY_TOTAL, SALES_SCHEMA
from stallbook.session import is_broadcastable
from stallbook.settings import DEFAULTS, Settings

# Payments that match on all of these columns belong to the same order line.
LINE_KEY = (
    "order_id",
    "sku",
    "reason",
    "item_id",
    "external_reference",
    "marketplace",
    "status",
    "status_detail",
    "operation_type",
    "shipment_status",
    "pack_id",
)
# Subset of `LINE_KEY` used to detect lines with very many payments, such as a best seller's counter sales.
HOT_LINE_KEY = ("order_id", "sku", "external_reference")
# Sort order of the accounting tables.
CHRONOLOGICAL_ORDER = ("file_date", "date_created", "time_created")

# Amounts zeroed by a refund, amounts summed over a line's payments, and amounts posted to the ledger.
EARNINGS = ("sale_amount", *DEDUCTIONS, "net_received_amount")
PAYMENT_AMOUNTS = ("transaction_amount", *EARNINGS, "amount_refunded")
LEDGER_AMOUNTS = (*PAYMENT_AMOUNTS, "product_cost")


def bookable(settled: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the successful settled payments and the refunds."""
    zeroed_cols = ("sale_amount", "taxes_amount", "shipping_cost_by_customer")
    amounts = {
        name: when(is_refunded(), lit(0).cast(MONEY)).otherwise(col(name))
        for name in zeroed_cols
    }
    return settled.where(is_refunded() | ~is_failed(settings)).withColumns(amounts)


def get_reported_units(
    sales_report: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the latest reported units and channel per sale, or per sale and `extra_keys` if given."""
    return get_latest_per_key(sales_report, ["sale_no", *extra_keys]).select(
        "sale_no", "units", "channel", *extra_keys
    )


def filter_nonzero_units(units: DataFrame) -> DataFrame:
    """Filter the output of `get_reported_units` to rows whose units are neither 0 nor null."""
    return units.where(_has_units("units"))


def _has_units(column: str) -> Column:
    return col(column) != 0


def units_by_order(
    payments: DataFrame,
    units: DataFrame,
    settings: Settings = DEFAULTS,
    hot: HotKeys = (),
    places: PartitionedRows | None = None,
) -> DataFrame:
    """Add ``quantity`` and ``marketplace`` as reported for the order. An unreported order has quantity 0."""
    orders = units.withColumnsRenamed(
        {"sale_no": "order_id", "units": "quantity", "channel": "marketplace"}
    )
    keys = ["order_id", *get_drop_key_columns(payments)]
    return lookup_in_place(
        payments, orders, keys, places, settings.match_null_keys, hot
    ).fillna({"quantity": 0})


def units_by_pack(
    payments: DataFrame,
    units: DataFrame,
    settings: Settings = DEFAULTS,
    hot: HotKeys = (),
    places: PartitionedRows | None = None,
) -> DataFrame:
    """Fall back to the pack's total reported units and channel for payments whose quantity is still 0."""
    packs = units.withColumnsRenamed(
        {"sale_no": "pack_id", "units": "pack_units", "channel": "pack_channel"}
    )
    keys = ["pack_id", *get_drop_key_columns(payments)]
    # A null pack_id can only match a null sale_no, so look it up only if such a sale has units.
    if (
        places
        and not is_broadcastable(units)
        and filter_nonzero_units(units).where(isnull("sale_no")).isEmpty()
    ):
        places = places.where(isnotnull("pack_id"))
    is_unreported = col("quantity") == 0
    pack_fallbacks = {
        "quantity": when(is_unreported, col("pack_units")).otherwise(col("quantity")),
        "marketplace": when(is_unreported, col("pack_channel")).otherwise(
            col("marketplace")
        ),
    }
    # Rename as in the order lookup and filter only in the join condition, so Spark reuses the shuffle of `units`.
    return (
        lookup_in_place(
            payments,
            packs,
            keys,
            places,
            settings.match_null_keys,
            hot,
            only=_has_units("pack_units"),
        )
        .withColumns(pack_fallbacks)
        .drop("pack_units", "pack_channel")
        .fillna({"quantity": 0, "marketplace": settings.default_channel})
    )


def build_refund_amounts(condition: Column, refund_amount: Column) -> dict[str, Column]:
    """Build expressions that zero the earnings and set the gross to `refund_amount` where `condition` is true."""
    overrides = {
        "transaction_amount": refund_amount,
        "amount_refunded": refund_amount,
        **dict.fromkeys(EARNINGS, lit(0)),
    }
    return {
        name: when(condition, value).otherwise(col(name))
        for name, value in overrides.items()
    }


def neutralize_refunds(payments: DataFrame) -> DataFrame:
    """Zero the earnings of every payment whose refunded amount is not 0, even if it is partial or null."""
    refund_amount = col("amount_refunded")
    return payments.withColumns(
        build_refund_amounts(~refund_amount.eqNullSafe(0), refund_amount)
    )


def partition_by_line(payments: DataFrame, hot: HotKeys = ()) -> DataFrame:
    """Add a partition key that co-locates each line's payments, salting `hot` lines.

    Payments with the same partition key have the same lookup keys.
    """
    salt_cols = (
        [
            when(
                is_hot_key(HOT_LINE_KEY, hot),
                struct("operation_id", *CHRONOLOGICAL_ORDER),
            )
        ]
        if hot
        else []
    )
    key_hash = xxhash64(
        *HOT_LINE_KEY, "item_id", "pack_id", *get_drop_key_columns(payments), *salt_cols
    )
    return payments.withColumn(PLACE, key_hash)


def with_units(
    payments: DataFrame,
    units: DataFrame,
    settings: Settings = DEFAULTS,
    hot: HotKeys = (),
    places: PartitionedRows | None = None,
) -> DataFrame:
    """Join reported units to bookable payments by order, falling back to pack, and neutralize refunds.

    Payments keyed by `partition_by_line` keep the partitioning in `places`.
    """
    return (
        payments.transform(units_by_order, units, settings, hot, places)
        .transform(units_by_pack, units, settings, hot, places)
        .transform(neutralize_refunds)
        .selectExpr(
            *[name for name in SALES_SCHEMA.names if name != "product_cost"],
            *get_drop_key_columns(payments),
            *get_partition_key_columns(payments),
        )
    )


def group_into_lines(
    payments: DataFrame,
    hot: HotKeys = (),
    postprocess: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> DataFrame:
    """Aggregate payments into one row per order line.

    Operation ids and payment types become two lists aligned by position. Each payment repeats the units of its
    order, so the quantity is their mean.

    Lines whose `HOT_LINE_KEY` is `hot` are pre-aggregated by hour across many tasks, so the final task only merges
    partial results. Other lines are aggregated within their existing partition, if they have a partition key.
    `postprocess` is applied to the lines before that key is dropped.
    """
    payments = payments.withColumn("payment_count", lit(1))
    is_hot = is_hot_key(HOT_LINE_KEY, hot) if hot else lit(False)
    lines = postprocess(
        _aggregate_payments(
            payments.where(~is_hot), *get_partition_key_columns(payments)
        )
    ).drop(PLACE)
    if hot:
        hour = concat_ws(
            " ", "file_date", "date_created", substring("time_created", 1, 2)
        )
        hourly_aggregates = _aggregate_payments(
            payments.where(is_hot).withColumn("hour", hour), "hour"
        ).drop("hour")
        lines = lines.unionByName(postprocess(_aggregate_payments(hourly_aggregates)))
    return lines.drop("payment_count")


def _aggregate_payments(payments: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate each line from one sorted array of its payments, keeping operation ids and payment types aligned.

    Sums and maxima also come from the array: alongside `collect_list`, Spark would compute them without its compact
    aggregation buffers, which is several times slower.
    """
    keys = [*LINE_KEY, *get_drop_key_columns(payments), *extra_keys]
    list_cols = ("operation_id", "payment_type")
    sorted_payments = col("in_order")
    units = (col("quantity") * col("payment_count")).alias("units")
    payment = struct(
        *CHRONOLOGICAL_ORDER, *list_cols, *PAYMENT_AMOUNTS, "payment_count", units
    )
    # Spark sorts groups by their first key, and hashes compare faster than ids with a common prefix.
    grouped = payments.fillna("", list_cols).groupBy(
        xxhash64(*keys).alias("line_hash"), *keys
    )
    count = _sum_array_field("payment_count", "long")
    return grouped.agg(sort_array(collect_list(payment)).alias("in_order")).select(
        *keys,
        *[array_max(sorted_payments[name]).alias(name) for name in CHRONOLOGICAL_ORDER],
        *[
            _sum_array_field(name, MONEY_TOTAL.simpleString()).cast(MONEY).alias(name)
            for name in PAYMENT_AMOUNTS
        ],
        count.alias("payment_count"),
        (_sum_array_field("units", "double") / count).alias("quantity"),
        *[array_join(sorted_payments[name], ",").alias(name) for name in list_cols],
    )


def _sum_array_field(field: str, data_type: str) -> Column:
    """Sum a field over the ``in_order`` array, treating null as 0. Most arrays have one element and skip the loop."""
    first_value_sql = f"CAST(coalesce(in_order[0].{field}, 0) AS {data_type})"
    merge_sql = (
        f"(so_far, item) -> CAST(so_far + coalesce(item.{field}, 0) AS {data_type})"
    )
    return expr(
        f"IF(size(in_order) = 1, {first_value_sql}, aggregate(in_order, CAST(0 AS {data_type}), {merge_sql}))"
    )


def add_product_cost(
    lines: DataFrame,
    costs: DataFrame,
    settings: Settings = DEFAULTS,
    hot: HotKeys = (),
    places: PartitionedRows | None = None,
) -> DataFrame:
    """Normalize ``item_id`` to the listing id and add ``product_cost``, producing one row per matching cost.

    `costs` is a single cost snapshot, or several if each line identifies its own in ``snapshot_date``. `hot` comes
    from `find_hot_listings`. Lines that still have their payments' partitioning (`places`) keep it.
    """
    keys = _get_cost_join_keys(lines)
    normalized_cols = {"item_id": listing_id("item_id", settings)}
    places = places and places.with_columns(normalized_cols)
    unit_costs = costs.withColumnRenamed("listing_id", "item_id").select(
        *keys, "unit_cost"
    )
    cost = when(
        col("date_created") >= settings.cost_start,
        cost_of_goods(col("quantity"), col("unit_cost")),
    )
    return (
        lines.withColumns(normalized_cols)
        .transform(
            lookup_in_place,
            unit_costs,
            keys,
            places,
            settings.match_null_keys,
            hot,
            hot_keys(unit_costs, keys),
        )
        .withColumn("product_cost", cost)
        .selectExpr(*SALES_SCHEMA.names, *get_drop_key_columns(lines))
    )


def find_hot_listings(payments: DataFrame, settings: Settings = DEFAULTS) -> HotKeys:
    """Find the hot keys in `payments` for the product cost join."""
    return hot_keys(
        payments.withColumn("item_id", listing_id("item_id", settings)),
        _get_cost_join_keys(payments),
    )


def _get_cost_join_keys(rows: DataFrame) -> list[str]:
    return [name for name in ("item_id", "snapshot_date") if name in rows.columns]


def unpivot_amounts(lines: DataFrame) -> DataFrame:
    """Unpivot each order line's amount columns into rows of ``transaction_type`` and ``amount``."""
    id_cols = [name for name in lines.columns if name not in LEDGER_AMOUNTS]
    return lines.unpivot(id_cols, list(LEDGER_AMOUNTS), "transaction_type", "amount")


def build_ledger_entries(lines: DataFrame) -> DataFrame:
    """Build ledger entries from order lines, preserving any columns outside the sales schema.

    Zero amounts are dropped. Null amounts are kept to show that a product cost is unknown.
    """
    extra_cols = [name for name in lines.columns if name not in SALES_SCHEMA.names]
    return (
        unpivot_amounts(lines)
        .where(~col("amount").eqNullSafe(0))
        .selectExpr(*LEDGER_SCHEMA.names, *extra_cols)
    )


def build_ledger_by_export_date(lines: DataFrame) -> DataFrame:
    """Build ledger entries for many exports, clustered so that each task writes to few ``file_date`` partitions."""
    # Shuffle and sort before the unpivot multiplies the row count.
    return build_ledger_entries(
        lines.hint("rebalance", "file_date").sortWithinPartitions(*CHRONOLOGICAL_ORDER)
    )
