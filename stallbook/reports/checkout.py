"""Reports on payment methods, failure rates and failed payment recovery."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    size,
    struct,
    timestamp_seconds,
    when,
)

from stallbook.functions.dates import epoch_seconds, month_start, week_start
from stallbook.functions.money import total
from stallbook.functions.status import has_status, is_approved, is_failed
from stallbook.functions.text import split_comma_list
from stallbook.operators.activities import get_latest_operations, payment_attempts
from stallbook.operators.joins import matching
from stallbook.operators.ordering import with_next_event
from stallbook.settings import DEFAULTS, Settings
from stallbook.sources.scratch import materialize


def compute_payment_method_mix(sales: DataFrame) -> DataFrame:
    """Count distinct payments by month and method, and the split payments that cover only part of an order line."""
    payment_arrays = sales.select(
        month_start("date_created").alias("sale_month"),
        split_comma_list("operation_id").alias("operation"),
        split_comma_list(coalesce("payment_type", lit(""))).alias("method"),
    )
    method = when(col("method") != "", col("method")).otherwise("unknown")
    return (
        payment_arrays.withColumn(
            "is_split", size(array_distinct(array_remove("operation", ""))) > 1
        )
        .select("sale_month", "is_split", inline(arrays_zip("operation", "method")))
        .where(col("operation") != "")
        .groupBy("sale_month", method.alias("payment_method"), "operation")
        .agg(F.max("is_split").alias("is_split"))
        .groupBy("sale_month", "payment_method")
        .agg(count("*").alias("payments"), count_if("is_split").alias("split_payments"))
        .withColumn(
            "month_share",
            col("payments") / F.sum("payments").over(Window.partitionBy("sale_month")),
        )
    )


def compute_failure_rates(
    activities: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate attempts and failures by week and payment type, with the failed amount and most frequent cause."""
    failed = is_failed(settings)
    statuses = settings.failed_statuses
    by_cause = (
        payment_attempts(get_latest_operations(activities))
        .groupBy(
            week_start("created_at").alias("week_start"),
            "payment_type",
            when(failed, col("status_detail")).alias("cause"),
        )
        .agg(
            count("*").alias("attempts"),
            *[count_if(has_status(status)).alias(status) for status in statuses],
            count_if(failed).alias("failures"),
            total(when(failed, col("transaction_amount"))).alias("failed_amount"),
        )
    )
    cause_sort_key = struct(isnull("cause"), -col("attempts"), "cause")
    return by_cause.groupBy("week_start", "payment_type").agg(
        *[F.sum(name).alias(name) for name in ("attempts", *statuses)],
        (F.sum("failures") / F.sum("attempts")).alias("failure_rate"),
        total("failed_amount").alias("failed_amount"),
        min_by("cause", cause_sort_key).alias("top_cause"),
    )


def match_payment_recoveries(
    activities: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each failed payment to the next approved payment for the same order, if any."""
    attempts = materialize(
        payment_attempts(get_latest_operations(activities))
        .where(isnotnull("order_id") & (is_approved() | is_failed(settings)))
        .withColumn("second", epoch_seconds(col("created_at")))
        .select("order_id", "second", "operation_id", "payment_type", "status")
    )
    failures = attempts.where(is_failed(settings))
    approvals = matching(
        attempts.where(is_approved()).drop("status"), failures, "order_id"
    )
    return with_next_event(failures, approvals, "order_id").select(
        "operation_id",
        "order_id",
        "payment_type",
        timestamp_seconds("second").alias("failed_at"),
        col("next_event.operation_id").alias("recovered_by"),
        col("next_event.payment_type").alias("recovered_with"),
        (col("next_event.second") - col("second")).alias("seconds_to_recovery"),
    )
