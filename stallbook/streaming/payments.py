"""Streaming payment tables built from overlapping exports that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from stallbook.functions.dates import days_between
from stallbook.functions.money import total
from stallbook.functions.status import is_approved, is_sale_settlement
from stallbook.operators.activities import payment_attempts, filter_valid_created_at
from stallbook.operators.joins import lookup, matching
from stallbook.operators.payments import split
from stallbook.operators.repeats import EXPORT_ORDER
from stallbook.schemas import (
    ACTIVITY_EXPORT,
    DATE,
    MONEY,
    MONEY_TOTAL,
    TEXT,
    BIGINT,
    columns,
)
from stallbook.sources.inputs import InputTables
from stallbook.sources.scratch import ScratchFolder, resolve_output_folder
from stallbook.sources.tables import UpsertTable, Table
from stallbook.streaming.batches import deduplicate_stream, start

_EXPORTED_ROW_SCHEMA = columns(
    ACTIVITY_EXPORT, row_no=BIGINT, source_file=TEXT, file_date=DATE
)
_DAILY_TOTALS_SCHEMA = columns(
    sale_day=DATE, payment_type=TEXT, payments=BIGINT, amount_total=MONEY_TOTAL
)
_PAYMENT_EVENTS_SCHEMA = columns(
    operation_id=TEXT, day=DATE, is_settlement=BooleanType(), settled_amount=MONEY
)
_MATCHES_SCHEMA = columns(
    operation_id=TEXT,
    created_on=DATE,
    settlement_date=DATE,
    settled_amount=MONEY,
    lag_days=BIGINT,
)


def _operations_table(spark: SparkSession, folder: str) -> UpsertTable:
    def get_latest(df: DataFrame) -> DataFrame:
        state = max_by(
            struct(*_EXPORTED_ROW_SCHEMA.names), struct(*EXPORT_ORDER)
        ).alias("state")
        merged = df.groupBy("operation_id").agg(
            state, F.min("first_file_date").alias("first_file_date")
        )
        return merged.select("state.*", "first_file_date")

    return UpsertTable(
        spark,
        f"{folder}/operations",
        columns(_EXPORTED_ROW_SCHEMA, first_file_date=DATE),
        get_latest,
    )


def upsert_operations(
    activities: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest row for each operation. A late-arriving older row can only update ``first_file_date``."""
    table = _operations_table(activities.sparkSession, folder)
    rows = activities.withColumn("first_file_date", col("file_date"))
    return start(
        rows,
        f"{folder}/checkpoints/operations",
        lambda df, batch_id: table.merge(df, str(batch_id)),
        every,
    )


def stream_operations_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert streamed exports into the operations table and return the current state of each operation."""
    folder = resolve_output_folder(spark, output)
    upsert_operations(
        InputTables(spark, data_dir).stream("activities"), folder
    ).awaitTermination()
    return _operations_table(spark, folder).read().drop("row_no")


def _sum_daily_totals(totals: DataFrame) -> DataFrame:
    sums = F.sum("payments").alias("payments"), total("amount_total").alias(
        "amount_total"
    )
    return totals.groupBy("sale_day", "payment_type").agg(*sums)


def _daily_totals_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(
        spark, f"{folder}/daily_payments", _DAILY_TOTALS_SCHEMA, _sum_daily_totals
    )


def aggregate_daily_payments(
    activities: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Aggregate approved payments by day and type, counting each once despite late or duplicate exports."""
    spark = activities.sparkSession
    table = _daily_totals_table(spark, folder)
    approved = payment_attempts(activities.where(is_approved()))
    deduped = deduplicate_stream(
        approved.select(
            "operation_id", "created_at", "payment_type", "transaction_amount"
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rows = batch_df.select(
            col("created_at").cast("date"), "payment_type", lit(1), "transaction_amount"
        )
        with ScratchFolder(spark) as scratch:
            # Always evaluate the batch so streaming state advances, even if it was already merged before a restart.
            table.merge(
                scratch.materialize(
                    _sum_daily_totals(rows.toDF(*_DAILY_TOTALS_SCHEMA.names))
                ),
                str(batch_id),
            )

    return start(deduped, f"{folder}/checkpoints/daily_payments", process_batch, every)


def stream_daily_payment_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update and return the daily totals of approved payments by payment type."""
    folder = resolve_output_folder(spark, output)
    aggregate_daily_payments(
        InputTables(spark, data_dir).stream("activities"), folder
    ).awaitTermination()
    return _daily_totals_table(spark, folder).read()


def _matches_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/settlement_matches", _MATCHES_SCHEMA)


def match_settlements(
    activities: DataFrame,
    settlement: DataFrame,
    folder: str,
    max_lag_days: int = 30,
    every: str | None = None,
) -> StreamingQuery:
    """Join approved payments to their settlements, appending each match once when both sides have arrived.

    Either side can be arbitrarily late, so both are stored in a table. Each batch reads only the events within
    `max_lag_days` of its own date range.
    """
    spark = activities.sparkSession
    event_log = Table(spark, f"{folder}/money_events", _PAYMENT_EVENTS_SCHEMA)
    matches = _matches_table(spark, folder)
    approved = filter_valid_created_at(activities.where(is_approved()))
    settled = settlement.where(is_sale_settlement())
    events = (
        approved.select(
            "operation_id",
            col("created_at").cast("date"),
            lit(False),
            lit(None).cast(MONEY),
        )
        .union(
            settled.select(
                "source_id", "settlement_date", lit(True), "transaction_amount"
            )
        )
        .toDF(*_PAYMENT_EVENTS_SCHEMA.names)
        .where(isnotnull("operation_id") & isnotnull("day"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = str(batch_id)
        incoming = event_log.append(
            batch_df.distinct().sortWithinPartitions("day"), batch_name
        ).read_batch(batch_name)
        candidates = incoming.withColumn("is_new", lit(True))
        if previous_batches := event_log.batches() - {batch_name}:
            min_day, max_day = (
                lit(day).cast(DATE)
                for day in incoming.agg(F.min("day"), F.max("day")).first()
            )
            in_lag_range = col("day").between(
                min_day - max_lag_days, max_day + max_lag_days
            )
            history = matching(
                event_log.read(previous_batches).where(in_lag_range),
                incoming,
                "operation_id",
            )
            candidates = candidates.union(history.withColumn("is_new", lit(False)))
            candidates = candidates.groupBy(*_PAYMENT_EVENTS_SCHEMA.names).agg(
                F.every("is_new").alias("is_new")
            )
        matches.append(_find_new_matches(candidates, max_lag_days), batch_name)

    return start(
        events, f"{folder}/checkpoints/settlement_matches", process_batch, every
    )


def _find_new_matches(events: DataFrame, max_lag_days: int) -> DataFrame:
    """Return payment-settlement pairs within `max_lag_days` where at least one side is flagged ``is_new``."""
    settlements, payments = split(events, col("is_settlement"))
    payments = payments.select(
        "operation_id",
        col("day").alias("created_on"),
        col("is_new").alias("newly_paid"),
    )
    return (
        lookup(
            settlements.withColumnRenamed("day", "settlement_date"),
            payments,
            "operation_id",
            "inner",
        )
        .withColumn("lag_days", days_between("created_on", "settlement_date"))
        .where(
            col("lag_days").between(0, max_lag_days)
            & (col("is_new") | col("newly_paid"))
        )
    )


def stream_settlement_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match approved payments to settlements in either arrival order and return each match with its settlement lag."""
    inputs = InputTables(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    match_settlements(
        inputs.stream("activities"), inputs.stream("settlement"), folder
    ).awaitTermination()
    return _matches_table(spark, folder).read()
