"""Reconcile all exports as a single drop, regardless of previous loads."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.operators.activities import (
    find_exports_with_invalid_timestamps,
    normalize,
    exclude_rejected_exports,
)
from stallbook.operators.calendar import collect_distinct_dates, get_latest_snapshot
from stallbook.operators.order_lines import (
    CHRONOLOGICAL_ORDER,
    build_ledger_by_export_date,
    build_ledger_entries,
)
from stallbook.operators.reconciliation import MatchedOperations, Reconciliation
from stallbook.schemas import REJECTS_SCHEMA
from stallbook.session import MAX_OPEN_FILES
from stallbook.settings import DEFAULTS, Settings
from stallbook.sources.books import Warehouse, new_load_id
from stallbook.sources.inputs import InputTables
from stallbook.sources.scratch import ScratchFolder, materialize, resolve_output_folder
from stallbook.sources.tables import Table


def read_valid_exports(inputs: InputTables, folder: str) -> DataFrame:
    """Return the rows of valid payment exports. Exports with invalid timestamps go to the rejects table in `folder`."""
    activities = inputs.activities.drop("drop_date")
    batch_id = new_load_id("exports")
    rejects_table = Table(inputs.spark, f"{folder}/rejects", REJECTS_SCHEMA).append(
        find_exports_with_invalid_timestamps(activities), batch_id
    )
    return exclude_rejected_exports(activities, rejects_table.read_batch(batch_id))


def match_all(
    inputs: InputTables,
    settings: Settings = DEFAULTS,
    scratch: ScratchFolder | None = None,
    output: str | None = None,
) -> MatchedOperations:
    """Match all valid payment exports against all settlement exports."""
    activities = read_valid_exports(inputs, resolve_output_folder(inputs.spark, output))
    return MatchedOperations.of(
        activities, inputs.settlement, scratch or ScratchFolder(inputs.spark), settings
    )


def reconcile_all(
    inputs: InputTables,
    settings: Settings = DEFAULTS,
    scratch: ScratchFolder | None = None,
    output: str | None = None,
) -> Reconciliation:
    """Reconcile all valid payment exports against all settlement exports and sales reports."""
    activities = read_valid_exports(inputs, resolve_output_folder(inputs.spark, output))
    scratch = scratch or ScratchFolder(inputs.spark)
    return Reconciliation.of(
        activities, inputs.settlement, inputs.sales_report, scratch, settings
    )


def activities_normalized(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one typed row per distinct operation state. Exports with invalid timestamps go to the rejects table."""
    return normalize(
        read_valid_exports(
            InputTables(spark, data_dir), resolve_output_folder(spark, output)
        )
    )


def payments_settled(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each payment with its settled gross, tax, fee, allocated shipping and recomputed net."""
    return match_all(InputTables(spark, data_dir), settings).settled


def payments_with_units(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each successful or refunded payment with its units and sales channel."""
    return reconcile_all(InputTables(spark, data_dir), settings).with_units()


def failed_payments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return all failed payments, appending new ones to the cancelled table."""
    books = Warehouse(spark, resolve_output_folder(spark, output))
    with ScratchFolder(spark) as scratch:
        return _append_missing_rows(
            books,
            cancelled=match_all(
                InputTables(spark, data_dir), settings, scratch, books.folder
            ).failed(),
        )


def sales_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return order lines with their earnings and product costs. Appends new rows to the sales and cancelled tables."""
    inputs = InputTables(spark, data_dir)
    books = Warehouse(spark, resolve_output_folder(spark, output))
    with ScratchFolder(spark) as scratch:
        reconciliation = reconcile_all(inputs, settings, scratch, books.folder)
        lines = reconciliation.lines(
            get_latest_snapshot(inputs.listing_costs)
        ).sortWithinPartitions(*CHRONOLOGICAL_ORDER)
        return _append_missing_rows(
            books, sales=lines, cancelled=reconciliation.matched.failed()
        )


def sales_ledger(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Unpivot the reconciled order lines to one row per amount type. Appends new rows to the ledger table."""
    inputs = InputTables(spark, data_dir)
    books = Warehouse(spark, resolve_output_folder(spark, output))
    with ScratchFolder(spark) as scratch:
        reconciliation = reconcile_all(inputs, settings, scratch, books.folder)
        lines = reconciliation.lines(get_latest_snapshot(inputs.listing_costs))
        if (
            len(collect_distinct_dates(reconciliation.matched.operations, "file_date"))
            > MAX_OPEN_FILES
        ):
            return _append_missing_rows(
                books, ledger=build_ledger_by_export_date(lines)
            )
        # Each task can keep one file open per date partition, so no extra shuffle is needed.
        return _append_missing_rows(
            books,
            ledger=build_ledger_entries(
                lines.sortWithinPartitions(*CHRONOLOGICAL_ORDER)
            ),
        )


def _append_missing_rows(books: Warehouse, **tables: DataFrame) -> DataFrame:
    """Append missing rows to each named table in a single load, and return all input rows for the first table."""
    first_table = next(iter(tables))
    load_id = new_load_id("exports")
    has_prior_loads = bool(books.finished_loads())
    if has_prior_loads:
        tables[first_table] = materialize(tables[first_table])
    books.enter(
        load_id, {name: books.unrecorded(name, df) for name, df in tables.items()}
    )
    return (
        tables[first_table] if has_prior_loads else books.added_by(load_id, first_table)
    )
