"""Audit jobs that find invalid, missing or inconsistent data in the exports and the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.operators.calendar import get_latest_snapshot
from stallbook.plans.incremental import dry_run_load
from stallbook.plans.reconciliation import match_all
from stallbook.reports import blind_spots, matching, quality
from stallbook.settings import DEFAULTS, Settings
from stallbook.sources.inputs import InputTables


def drop_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each drop has the feeds required for the sales load and the inventory refresh."""
    inputs = InputTables(spark, data_dir)
    return quality.check_drop_readiness(
        inputs.activities,
        inputs.settlement,
        inputs.sales_report,
        inputs.listing_costs,
        inputs.stock_home,
        inputs.stock_full,
    )


def export_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data quality of each payment export for review before loading."""
    inputs = InputTables(spark, data_dir)
    return quality.profile_exports(inputs.activities, inputs.sales_history)


def lookup_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate join keys that would cause fan-out in the reconciliation or the inventory."""
    inputs = InputTables(spark, data_dir)
    return quality.find_duplicate_lookup_keys(
        inputs.activities,
        inputs.settlement,
        inputs.listing_costs,
        inputs.stock_full,
        inputs.stock_home,
    )


def history_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored order lines that are unbalanced, lack units, a SKU or a reference, or duplicate an operation."""
    return quality.find_rule_violations(InputTables(spark, data_dir).sales_history)


def missing_sku_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a SKU for stored lines that have none and are therefore excluded from product demand."""
    return quality.suggest_missing_skus(InputTables(spark, data_dir).sales_history)


def missing_cost_listings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find listings whose margin is unknown because their cost is missing."""
    inputs = InputTables(spark, data_dir)
    return quality.find_listings_missing_cost(
        inputs.sales_history, get_latest_snapshot(inputs.listing_costs), settings
    )


def fee_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines with an unusually high fee rate for their listing, as candidates for a claim."""
    return quality.find_fee_rate_outliers(InputTables(spark, data_dir).sales_history)


def unsettled_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approved payments that have not settled."""
    inputs = InputTables(spark, data_dir)
    return matching.find_unsettled_operations(inputs.activities, inputs.settlement)


def orphan_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find settlements that match no known operation."""
    inputs = InputTables(spark, data_dir)
    return matching.find_orphan_settlements(
        inputs.settlement, inputs.activities, inputs.sales_history
    )


def fee_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose settled fee differs from the fee in their export."""
    inputs = InputTables(spark, data_dir)
    return matching.find_fee_discrepancies(inputs.activities, inputs.settlement)


def report_payment_match(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the sales report with the payments, listing matches, mismatches and sales missing from either side."""
    inputs = InputTables(spark, data_dir)
    return matching.match_sales_to_payments(
        inputs.activities, inputs.sales_report, inputs.settlement, settings
    )


def shipping_leakage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report shipping costs that are never allocated to an order line."""
    return matching.lost_shipping(InputTables(spark, data_dir).activities, settings)


def unbooked_payments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report revenue that the incremental load skips because the checkout was already booked."""
    inputs = InputTables(spark, data_dir)
    return blind_spots.find_unbooked_payments(
        *dry_run_load(inputs, settings), inputs.opening_sales, settings
    )


def late_settlements(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report taxes and fees that the incremental load misses because they settled in a later drop."""
    inputs = InputTables(spark, data_dir)
    _, loaded = dry_run_load(inputs, settings)
    return blind_spots.find_late_settlements(loaded, inputs.settlement)


def double_counted_payments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find payments that the reconciliation books more than once, and the resulting overstated revenue."""
    return blind_spots.find_double_counted_payments(
        match_all(InputTables(spark, data_dir), settings).bookable()
    )
