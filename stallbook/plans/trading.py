"""Reports on earnings, cash flow and buyer payment behaviour."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.operators.order_lines import CHRONOLOGICAL_ORDER
from stallbook.reports import checkout, finance
from stallbook.settings import DEFAULTS, Settings
from stallbook.sources.inputs import InputTables
from stallbook.sources.scratch import resolve_output_folder
from stallbook.sources.tables import overwrite_table


def sales_history_statement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the sorted sales history with line numbers and running net receipts, and return the running totals."""
    statement = finance.build_sales_statement(
        InputTables(spark, data_dir).sales_history
    )
    stored_statement = overwrite_table(
        statement, f"{resolve_output_folder(spark, output)}/statement"
    )
    return stored_statement.select(
        "line_no",
        *CHRONOLOGICAL_ORDER,
        "operation_id",
        "net_received_amount",
        "running_net",
    )


def monthly_profit_and_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit and loss by month and channel, with subtotals."""
    return finance.compute_profit_and_loss(InputTables(spark, data_dir).sales_history)


def top_skus_by_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten SKUs by margin for each month."""
    return finance.find_top_and_bottom_skus(InputTables(spark, data_dir).sales_history)


def sku_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank SKUs by revenue and assign each an ABC class."""
    return finance.assign_abc_classes(InputTables(spark, data_dir).sales_history)


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales per channel, filling in missing dates."""
    return finance.compute_daily_trend(InputTables(spark, data_dir).sales_history)


def sku_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's refund rate, including late-arriving refunds."""
    inputs = InputTables(spark, data_dir)
    return finance.compute_refund_rates(inputs.sales_history, inputs.activities)


def settlement_cash_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily cash flow and running balance of the seller's account."""
    return finance.compute_cash_balance(InputTables(spark, data_dir).settlement)


def below_cost_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the reported sales that made a loss."""
    inputs = InputTables(spark, data_dir)
    return finance.find_sales_below_cost(
        inputs.sales_report, inputs.listing_costs, settings
    )


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly breakdown of payment methods."""
    return checkout.compute_payment_method_mix(
        InputTables(spark, data_dir).sales_history
    )


def payment_failure_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report weekly failure rates and failure reasons by payment type."""
    return checkout.compute_failure_rates(
        InputTables(spark, data_dir).activities, settings
    )


def failed_payment_recovery(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each failed payment to its subsequent successful payment, if any, with the timing and payment method."""
    return checkout.match_payment_recoveries(
        InputTables(spark, data_dir).activities, settings
    )
