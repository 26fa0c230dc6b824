"""Jobs that import, audit, clean up and close externally maintained accounting records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stallbook.operators import corrections, ledgers
from stallbook.operators.activities import get_latest_operations
from stallbook.operators.calendar import get_latest_snapshot
from stallbook.plans.incremental import load_pending_drops
from stallbook.schemas import SALES_SCHEMA
from stallbook.session import run_concurrently
from stallbook.settings import DEFAULTS, Settings
from stallbook.sources.books import Warehouse, new_load_id
from stallbook.sources.inputs import InputTables
from stallbook.sources.scratch import ScratchFolder, materialize, resolve_output_folder
from stallbook.sources.spreadsheets import read_sales_workbooks


def import_sales_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read booked order lines from the seller's workbooks, append new ones to the sales table, and return them all.

    Invalid workbooks and rows missing a required value are written to the rejects table.
    """
    books = Warehouse(spark, resolve_output_folder(spark, output))
    load_id = new_load_id("workbooks")
    with ScratchFolder(spark) as scratch:
        lines, rejects = read_sales_workbooks(
            InputTables(spark, data_dir).table("history_files"), scratch
        )
        lines, _ = run_concurrently(
            spark, lambda: materialize(lines), lambda: books.reject(rejects, load_id)
        )
    new_lines = lines.select(*SALES_SCHEMA.names)
    if books.finished_loads():
        new_lines = new_lines.exceptAll(books.sales().select(*SALES_SCHEMA.names))
    books.enter(load_id, {"sales": new_lines})
    return lines


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger entries that are missing, orphaned, duplicated or inconsistent with the stored sales."""
    inputs = InputTables(spark, data_dir)
    return ledgers.find_ledger_mismatches(inputs.sales_history, inputs.ledger_history)


def cancelled_cleanup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the cancelled table and remove failed payments that have since been booked as sales."""
    inputs = InputTables(spark, data_dir)
    books = Warehouse(spark, resolve_output_folder(spark, output)).open_with(
        inputs.opening_sales, inputs.cancelled_history
    )
    unresolved_failures = materialize(
        corrections.get_unresolved_failures(books.cancelled(), books.sales())
    )
    books.replace_cancelled(unresolved_failures)
    return unresolved_failures.drop("drop_date")


def books_close(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load pending drops, correct refunds and costs, reconcile the ledger with sales, and return the closing totals.

    The ledger is append-only: differences are posted as adjustment rows. Each step derives its work from the stored
    tables, so the job is idempotent and an interrupted run can safely be retried.
    """
    inputs = InputTables(spark, data_dir)
    books = Warehouse(spark, resolve_output_folder(spark, output))
    books.open_with(
        inputs.sales_history, inputs.cancelled_history, inputs.ledger_history
    )
    load_pending_drops(books, inputs, settings)
    with ScratchFolder(spark) as scratch:
        stored_sales = books.sales()
        refunds = scratch.materialize(
            corrections.find_late_refunds(
                stored_sales, get_latest_operations(inputs.activities)
            )
        )
        lines = corrections.apply_late_refunds(stored_sales, refunds)
        lines = corrections.backfill_costs(
            lines, get_latest_snapshot(inputs.listing_costs), settings
        )
        books.amend_sales(
            lines, col("corrected") | col("backfilled"), with_ledger=False
        )
        adjustments = scratch.materialize(
            ledgers.compute_ledger_adjustments(books.sales(), books.ledger())
        )
        if not adjustments.isEmpty():
            books.enter(
                new_load_id("close"),
                {"ledger": adjustments.hint("rebalance", "file_date")},
            )
    return ledgers.compute_closing_totals(books.ledger(), books.cancelled())
