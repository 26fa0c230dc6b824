"""Data quality checks for raw exports before loading and for order lines after loading."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    struct,
    when,
)

from stallbook.functions.dates import parse_timestamp_ntz
from stallbook.functions.money import total_deductions, total
from stallbook.functions.status import is_refunded, is_shipping
from stallbook.operators.calendar import get_latest_snapshot
from stallbook.operators.corrections import (
    is_missing_cost,
    explode_operation_ids,
    join_on_list_key,
)
from stallbook.operators.inventory import unit_costs
from stallbook.operators.joins import lookup, spread_lookup
from stallbook.operators.order_lines import build_ledger_entries
from stallbook.operators.ordering import median_per_key
from stallbook.operators.repeats import deduplicate_exports
from stallbook.schemas import MONEY
from stallbook.settings import DEFAULTS, Settings


def check_drop_readiness(
    activities: DataFrame,
    settlement: DataFrame,
    sales_report: DataFrame,
    listing_costs: DataFrame,
    stock_home: DataFrame,
    stock_full: DataFrame,
) -> DataFrame:
    """Return each drop's row counts per feed, effective snapshot dates, and sales and inventory readiness flags."""
    feeds = {
        "activity_rows": activities,
        "settlement_rows": settlement,
        "report_rows": sales_report,
    }
    sheets = {
        "cost_snapshot": listing_costs,
        "home_snapshot": stock_home,
        "full_snapshot": stock_full,
    }
    tagged_dfs = [
        df.select("drop_date", lit(kind).alias("kind")) for kind, df in feeds.items()
    ]
    tagged_dfs += [df.select("snapshot_date", lit(kind)) for kind, df in sheets.items()]
    count_exprs = [
        count_if(col("kind") == kind).alias(kind) for kind in (*feeds, *sheets)
    ]
    daily_counts = (
        reduce(DataFrame.union, tagged_dfs).groupBy("drop_date").agg(*count_exprs)
    )

    # An unpartitioned window is safe here: there is only one row per calendar day.
    running_window = Window.orderBy("drop_date")
    as_of_dates = {
        kind: F.max(when(col(kind) > 0, col("drop_date"))).over(running_window)
        for kind in sheets
    }
    return (
        daily_counts.withColumns(as_of_dates)
        .where(greatest(*feeds) > 0)
        .withColumn("sales_ready", (least(*feeds) > 0) & isnotnull("cost_snapshot"))
        .withColumn(
            "inventory_ready", isnotnull("home_snapshot") & isnotnull("full_snapshot")
        )
    )


def profile_exports(
    activities: DataFrame, sales: DataFrame, late_after_days: int = 30
) -> DataFrame:
    """Profile each payment export, counting invalid, late and already loaded rows, and first-seen operations."""
    export_keys = ["file_date", "source_file"]
    loaded_refs = sales.select(
        "external_reference", lit(True).alias("known")
    ).distinct()
    flagged = spread_lookup(activities, loaded_refs, "external_reference")
    flagged = flagged.withColumn(
        "day", parse_timestamp_ntz("date_created").cast("date")
    )
    row_counts = flagged.groupBy(*export_keys).agg(
        count("*").alias("row_count"),
        (count("*") - count("date_created")).alias("undated_rows"),
        (count("date_created") - count("day")).alias("invalid_rows"),
        count_if(datediff("file_date", "day") > late_after_days).alias("late_rows"),
        count("known").alias("known_rows"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    op_counts = activities.groupBy(*export_keys).agg(
        count_distinct("operation_id").alias("operations")
    )
    first_seen = activities.groupBy("operation_id").agg(
        F.min(struct(*export_keys)).alias("debut")
    )
    new_op_counts = (
        first_seen.select("debut.*")
        .groupBy(*export_keys)
        .agg(count("*").alias("new_operations"))
    )
    profile = (
        row_counts.join(op_counts, export_keys)
        .join(new_op_counts, export_keys, "left")
        .fillna({"new_operations": 0})
    )
    leading_cols = [
        "source_file",
        "file_date",
        "row_count",
        "operations",
        "new_operations",
    ]
    return profile.select(
        *leading_cols, *[name for name in profile.columns if name not in leading_cols]
    )


def find_duplicate_lookup_keys(
    activities: DataFrame,
    settlement: DataFrame,
    listing_costs: DataFrame,
    stock_full: DataFrame,
    stock_home: DataFrame,
) -> DataFrame:
    """Return duplicate join keys in the load's lookup tables, which fan out rows and inflate amounts."""
    shipments = activities.where(is_shipping() & ~is_refunded())
    key_dfs = [
        deduplicate_exports(settlement).select(lit("settlement"), "source_id"),
        deduplicate_exports(shipments).select(lit("shipping"), "external_reference"),
        get_latest_snapshot(listing_costs).select(lit("listing_costs"), "listing_id"),
        get_latest_snapshot(stock_full).select(lit("stock_full"), "ml_code"),
        get_latest_snapshot(stock_home).select(lit("stock_home"), "sku"),
    ]
    return (
        reduce(DataFrame.union, key_dfs)
        .toDF("lookup_name", "lookup_key")
        .groupBy("lookup_name", "lookup_key")
        .agg(count("*").alias("row_count"))
        .where(col("row_count") > 1)
    )


def find_rule_violations(sales: DataFrame) -> DataFrame:
    """Return one row per order line and violated accounting rule."""
    operations = explode_operation_ids(sales).where(col("operation_id") != "")
    duplicate_ids = operations.groupBy("operation_id").count().where(col("count") > 1)
    flagged_keys = lookup(
        operations, duplicate_ids, "operation_id", "left_semi"
    ).select("list_key", lit(True).alias("repeats"))

    gap = (
        col("transaction_amount") - col("net_received_amount") - total_deductions()
    ).cast(MONEY)
    rules = {
        "unbalanced": (col("amount_refunded") == 0) & (gap != 0),
        "no_units": col("quantity") <= 0,
        "missing_sku": isnull("sku"),
        "missing_reference": isnull("external_reference"),
        "repeated_operation": col("repeats"),
    }
    violations = array(
        *[when(is_violated, name) for name, is_violated in rules.items()]
    )
    return (
        join_on_list_key(sales, flagged_keys.distinct())
        .select(
            explode(violations).alias("rule_name"),
            "operation_id",
            "order_id",
            "date_created",
            gap.alias("gap"),
        )
        .where(isnotnull("rule_name"))
        .withColumn("gap", when(col("rule_name") == "unbalanced", col("gap")))
    )


def find_ledger_total_mismatches(sales: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the export dates and transaction types whose ledger row counts or totals do not reconcile with sales."""
    keys = ["file_date", "transaction_type"]
    expected, actual = (
        df.select(*keys, "amount") for df in (build_ledger_entries(sales), ledger)
    )
    return (
        expected.withColumn("sign", lit(1))
        .union(actual.withColumn("sign", lit(-1)))
        .groupBy(*keys)
        .agg(
            F.sum("sign").alias("missing_rows"),
            total(col("sign") * col("amount")).alias("missing_amount"),
        )
        .where((col("missing_rows") != 0) | (col("missing_amount") != 0))
    )


def suggest_missing_skus(sales: DataFrame) -> DataFrame:
    """For lines without a SKU, suggest the most frequent one by listing and title, falling back to listing alone."""
    line_counts = (
        sales.where(isnotnull("item_id"))
        .groupBy("item_id", "reason", "sku")
        .agg(count("*").alias("line_count"), F.sum("quantity").alias("units"))
    )

    def get_most_frequent_sku(basis: str, *keys: str) -> DataFrame:
        proposal = struct(
            lit(basis).alias("basis"),
            min_by("sku", struct(-col("votes"), "sku")).alias("proposed_sku"),
            (F.max("votes") / F.sum("votes")).alias("confidence"),
        )
        sku_counts = (
            line_counts.where(isnotnull("sku"))
            .groupBy(*keys, "sku")
            .agg(F.sum("line_count").alias("votes"))
        )
        return sku_counts.groupBy(*keys).agg(proposal.alias(f"by_{basis}"))

    return (
        line_counts.where(isnull("sku"))
        .transform(
            lookup,
            get_most_frequent_sku("title", "item_id", "reason"),
            ["item_id", "reason"],
        )
        .transform(lookup, get_most_frequent_sku("listing", "item_id"), "item_id")
        .withColumn("proposal", coalesce("by_title", "by_listing"))
        .select("item_id", "reason", "line_count", "units", "proposal.*")
        .fillna({"basis": "none"})
    )


def find_listings_missing_cost(
    sales: DataFrame, cost_sheet: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return listings sold without a product cost, with the affected revenue and their current cost sheet status."""
    cost_state = when(isnull("unit_cost"), "blank_cost").otherwise("costed_now")
    cost_states = unit_costs(cost_sheet).select(
        col("listing_id").alias("item_id"), cost_state.alias("cost_state")
    )
    return (
        sales.where(is_missing_cost(settings))
        .groupBy("item_id")
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            total("sale_amount").alias("revenue"),
            F.max("date_created").alias("last_sale"),
        )
        .transform(lookup, cost_states, "item_id")
        .fillna({"cost_state": "not_listed"})
    )


def find_fee_rate_outliers(
    sales: DataFrame, factor: float = 2.0, min_lines: int = 5
) -> DataFrame:
    """Return lines whose fee rate exceeds `factor` times the median of a listing with at least `min_lines` lines."""
    rate = col("marketplace_fee").cast("double") / col("sale_amount").cast("double")
    fee_rates = sales.where(
        isnotnull("item_id") & (col("sale_amount") > 0) & (col("marketplace_fee") > 0)
    ).select(
        "item_id",
        "operation_id",
        "date_created",
        "sale_amount",
        "marketplace_fee",
        rate.alias("fee_rate"),
    )
    medians = median_per_key(fee_rates, "item_id", "fee_rate").where(
        col("row_count") >= min_lines
    )
    joined = spread_lookup(
        fee_rates,
        medians.select("item_id", col("median").alias("median_rate")),
        "item_id",
        "inner",
    )
    return joined.where(col("fee_rate") > factor * col("median_rate"))
