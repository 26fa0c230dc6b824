"""Streaming ingestion of raw files, new checkouts and complete drops, each processed once."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, isnotnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from stallbook.functions.money import total
from stallbook.operators.calendar import collect_distinct_dates
from stallbook.operators.checkouts import books_checkout, new_in_turn
from stallbook.plans.folder_log import ingest_changed_exports
from stallbook.plans.incremental import load_drops
from stallbook.plans.ingestion import get_raw_table
from stallbook.schemas import (
    DATE,
    TIMESTAMP,
    MONEY,
    REJECTS_SCHEMA,
    TEXT,
    BIGINT,
    columns,
    create_empty_df,
)
from stallbook.settings import DEFAULTS, Settings
from stallbook.sources.books import Warehouse
from stallbook.sources.deliveries import last_deliveries
from stallbook.sources.exports import DecodedExports, rejected, upsert_file_rows
from stallbook.sources.feeds import ACTIVITIES
from stallbook.sources.inputs import INPUT_SCHEMAS, InputTables
from stallbook.sources.scratch import ScratchFolder, resolve_output_folder
from stallbook.sources.tables import UpsertTable, Table
from stallbook.streaming.batches import start

_DELIVERY_LOG_SCHEMA = columns(REJECTS_SCHEMA, modified_at=TIMESTAMP, file_id=BIGINT)
_NEW_ACTIVITIES_SCHEMA = columns(
    source_file=TEXT,
    row_no=BIGINT,
    drop_date=DATE,
    operation_id=TEXT,
    external_reference=TEXT,
    date_created=TEXT,
    status=TEXT,
    transaction_amount=MONEY,
    books_checkout=BooleanType(),
)


def ingest_payment_exports(
    deliveries: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Sync the raw activities and rejects tables to the latest delivery of each path, regardless of arrival order."""
    spark = deliveries.sparkSession
    raw = get_raw_table(spark, folder, ACTIVITIES)
    rejects = Table(spark, f"{folder}/raw_rejects", REJECTS_SCHEMA)
    delivery_log = UpsertTable(
        spark, f"{folder}/raw_deliveries", _DELIVERY_LOG_SCHEMA, last_deliveries
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchFolder(spark) as scratch:
            exports = DecodedExports(
                batch_df, scratch, [ACTIVITIES], consumed=delivery_log.read()
            )
            upsert_file_rows(
                raw, exports.rows(ACTIVITIES), exports.verdicts, "source_file"
            )
            delivery_log.merge(exports.verdicts, str(batch_id))
        rejects.replace(rejected(delivery_log.read()))

    return start(
        deliveries, f"{folder}/checkpoints/raw_activities", process_batch, every
    )


def stream_drop_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each payment export once as it arrives and return per-file counts and amount totals."""
    folder = resolve_output_folder(spark, output)
    ingest_payment_exports(
        InputTables(spark, data_dir).stream("drop_files"), folder
    ).awaitTermination()
    return (
        get_raw_table(spark, folder, ACTIVITIES)
        .read()
        .groupBy("source_file", "file_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("operation_id").alias("operations"),
            total("transaction_amount").alias("amount_total"),
        )
    )


def watch_folder(
    spark: SparkSession,
    drop_folder: str,
    folder: str,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Sync the raw tables with an export folder by calling `ingest_changed_exports` on every trigger.

    Spark's file source reads each path once and skips empty files, so it would miss corrections and failed downloads.
    """
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    checkpoint = f"{folder}/checkpoints/folder"
    return start(
        ticks,
        checkpoint,
        lambda *_: ingest_changed_exports(spark, drop_folder, folder, settings),
        every,
    )


def load_arriving_drops(
    activities: DataFrame,
    data_dir: str,
    books: Warehouse,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Load each drop into the warehouse as its payment exports arrive.

    A drop with a missing feed in `data_dir` is reported as skipped. Its rows are buffered in a table and retried
    on startup and before each batch. An export that arrives after the rest of its drop is still loaded.
    """
    pending_table = _pending_activities_table(books)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"stream{batch_id}"
        load_id = col("load_id")
        inputs = InputTables(books.spark, data_dir)
        _retry_pending_drops(books, inputs, settings)
        is_current_or_non_streaming = load_id.startswith(
            f"{label}-"
        ) | ~load_id.startswith("stream")
        loaded_dates = collect_distinct_dates(
            books.loads.read().where(is_current_or_non_streaming), "drop_date"
        )
        with ScratchFolder(books.spark) as scratch:
            incoming = scratch.materialize(batch_df, compression="zstd")
            buffered_batches = pending_table.batches()
            dates = collect_distinct_dates(incoming, "drop_date")
            to_load = {
                day
                for day in dates
                if day not in loaded_dates and f"{day}.{label}" not in buffered_batches
            }
            # Dates that appear only in other feeds are also attempted, so that they are reported.
            excluded_dates = (
                _get_loaded_dates(books) | _get_pending_dates(books)
            ) - to_load
            load_drops(
                books,
                incoming,
                inputs,
                lambda day: day not in excluded_dates,
                settings,
                label,
            )
            for day in to_load - _get_loaded_dates(books):
                pending_table.append(
                    incoming.where(col("drop_date") == day), f"{day}.{label}"
                )

    _retry_pending_drops(books, InputTables(books.spark, data_dir), settings)
    return start(activities, f"{books.folder}/checkpoints/sales", process_batch, every)


def _pending_activities_table(books: Warehouse) -> Table:
    """Return the table that buffers payment exports from skipped drops. Batch names are prefixed with the drop date."""
    return Table(
        books.spark, f"{books.folder}/waiting_activities", INPUT_SCHEMAS["activities"]
    )


def _get_pending_dates(books: Warehouse) -> set[date]:
    return {
        date.fromisoformat(batch_name.split(".")[0])
        for batch_name in _pending_activities_table(books).batches()
    }


def _get_loaded_dates(books: Warehouse) -> set[date]:
    return set(collect_distinct_dates(books.loads.read(), "drop_date"))


def _retry_pending_drops(
    books: Warehouse, inputs: InputTables, settings: Settings
) -> None:
    pending_table = _pending_activities_table(books)
    if pending_table.exists() and (
        retry_dates := _get_pending_dates(books) - _get_loaded_dates(books)
    ):
        pending_rows = pending_table.read().where(col("drop_date").isin(retry_dates))
        load_drops(
            books,
            pending_rows,
            inputs,
            lambda day: day in retry_dates,
            settings,
            "stream-retry",
        )


def stream_incremental_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the sales load as a restartable stream and return the order lines added by the drops."""
    inputs = InputTables(spark, data_dir)
    books = Warehouse(spark, resolve_output_folder(spark, output)).open_with(
        inputs.opening_sales
    )
    load_arriving_drops(
        inputs.stream("activities", whole_drops=True), data_dir, books, settings
    ).awaitTermination()
    # A drop without a payment export triggers no micro-batch but must still be reported.
    seen = _get_loaded_dates(books) | _get_pending_dates(books)
    load_drops(
        books,
        create_empty_df(spark, INPUT_SCHEMAS["activities"]),
        inputs,
        lambda day: day not in seen,
        settings,
    )
    return books.sales().where(isnotnull("drop_date"))


def _new_activities_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/new_activities", _NEW_ACTIVITIES_SCHEMA)


def ingest_new_checkouts(
    activities: DataFrame,
    sales: DataFrame,
    folder: str,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Append rows for checkouts not booked in `sales` or an earlier drop. Drops must arrive complete and in order.

    The first row to book a checkout is always written, so the output table also serves as deduplication state.
    """
    spark = activities.sparkSession
    output_table = _new_activities_table(spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history = output_table.read(output_table.batches() - {str(batch_id)}).where(
            "books_checkout"
        )
        booked_references = sales.select("external_reference").union(
            history.select("external_reference")
        )
        output_table.append(
            new_in_turn(batch_df, booked_references, settings), str(batch_id)
        )

    flagged = activities.withColumn("books_checkout", books_checkout(settings))
    flagged = flagged.select(*_NEW_ACTIVITIES_SCHEMA.names, "operation_type")
    return start(flagged, f"{folder}/checkpoints/new_activities", process_batch, every)


def stream_new_references(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Process each incoming drop once and return the rows whose checkout was not booked before that drop."""
    inputs = InputTables(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    drops = inputs.stream("activities", whole_drops=True)
    ingest_new_checkouts(
        drops, inputs.sales_history, folder, settings
    ).awaitTermination()
    return _new_activities_table(spark, folder).read().drop("books_checkout")
