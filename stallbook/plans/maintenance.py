"""Table maintenance: merge overlapping drops, apply corrections and rebuild derived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stallbook import schemas
from stallbook.operators import corrections, runs
from stallbook.operators.activities import get_latest_operations
from stallbook.operators.calendar import collect_distinct_dates, get_latest_snapshot
from stallbook.operators.repeats import get_latest_per_key
from stallbook.schemas import DATE, MONEY, TEXT, BIGINT, columns
from stallbook.settings import DEFAULTS, Settings
from stallbook.sources.books import Warehouse
from stallbook.sources.inputs import InputTables
from stallbook.sources.scratch import ScratchFolder, materialize, resolve_output_folder
from stallbook.sources.tables import UpsertTable, Table

# Above this many pending drops, partitioning by drop date is cheaper than scanning the input once per drop.
LONG_BACKLOG = 8


def merge_drops(table: UpsertTable, rows: DataFrame) -> DataFrame:
    """Merge pending drops into the table one at a time in date order, and return its contents."""
    pending_dates = [
        drop_date
        for drop_date in collect_distinct_dates(rows, "drop_date")
        if not table.has_merged(drop_date.isoformat())
    ]
    with ScratchFolder(rows.sparkSession) as scratch:
        if len(pending_dates) > LONG_BACKLOG:
            rows = scratch.materialize(
                rows.where(col("drop_date").isin(pending_dates)),
                partition_by="drop_date",
            )
        for drop_date in pending_dates:
            table.merge(
                rows.where(col("drop_date") == drop_date), drop_date.isoformat()
            )
    return table.read()


def sales_report_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the sales reports, keeping the latest row per sale regardless of the order in which drops arrive."""
    schema = columns(
        schemas.SALES_REPORT_EXPORT, row_no=BIGINT, source_file=TEXT, file_date=DATE
    )
    path = f"{resolve_output_folder(spark, output)}/reported_sales"
    table = UpsertTable(
        spark, path, schema, lambda rows: get_latest_per_key(rows, "sale_no")
    )
    return merge_drops(table, InputTables(spark, data_dir).sales_report)


def settlement_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge and deduplicate settlement transactions, tracking the first and last export date of each."""

    def deduplicate_transactions(rows: DataFrame) -> DataFrame:
        first_seen = F.min("first_file_date").alias("first_file_date")
        last_seen = F.max("file_date").alias("file_date")
        return rows.groupBy(*schemas.SETTLEMENT_TRANSACTION_SCHEMA.names).agg(
            first_seen, last_seen
        )

    schema = columns(
        schemas.SETTLEMENT_TRANSACTION_SCHEMA, first_file_date=DATE, file_date=DATE
    )
    table = UpsertTable(
        spark,
        f"{resolve_output_folder(spark, output)}/movements",
        schema,
        deduplicate_transactions,
    )
    return merge_drops(
        table,
        InputTables(spark, data_dir).settlement.withColumn(
            "first_file_date", col("file_date")
        ),
    )


def operation_state_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of each operation's status, shipment and refund across exports."""
    path = f"{resolve_output_folder(spark, output)}/operation_versions"
    table = UpsertTable(
        spark, path, runs.OPERATION_VERSION_WITH_LINEAGE, runs.merge_operation_versions
    )
    return runs.operation_versions(
        merge_drops(
            table, runs.as_open_versions(InputTables(spark, data_dir).activities)
        )
    )


def listing_cost_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write an SCD Type 2 history of listing costs from the cost sheet snapshots."""
    schema = columns(
        listing_id=TEXT,
        valid_from=DATE,
        valid_to=DATE,
        unit_cost=MONEY,
        previous_cost=MONEY,
    )
    table = Table(spark, f"{resolve_output_folder(spark, output)}/cost_history", schema)
    return table.replace(
        runs.build_cost_versions(InputTables(spark, data_dir).listing_costs)
    ).read()


def late_refund_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the sales table with refunds that arrived after a checkout's first load, and return all order lines."""
    inputs = InputTables(spark, data_dir)
    books = Warehouse(spark, resolve_output_folder(spark, output)).open_with(
        inputs.opening_sales
    )
    existing_sales = books.sales()
    refunds = materialize(
        corrections.find_late_refunds(
            existing_sales, get_latest_operations(inputs.activities)
        )
    )
    lines = corrections.apply_late_refunds(existing_sales, refunds)
    books.amend_sales(lines, col("corrected"))
    return lines.drop("drop_date")


def product_cost_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill missing product costs in the sales table from the latest cost sheet, and return all order lines."""
    inputs = InputTables(spark, data_dir)
    books = Warehouse(spark, resolve_output_folder(spark, output)).open_with(
        inputs.opening_sales
    )
    lines = corrections.backfill_costs(
        books.sales(), get_latest_snapshot(inputs.listing_costs), settings
    )
    books.amend_sales(lines, col("backfilled"))
    return lines.drop("drop_date")


def ledger_rebuild(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild and overwrite the ledger table from all stored order lines, after data loss or a correction."""
    books = Warehouse(spark, resolve_output_folder(spark, output)).open_with(
        InputTables(spark, data_dir).sales_history
    )
    books.rebuild_ledger()
    return books.ledger().drop("drop_date")
