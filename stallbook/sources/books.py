"""The seller's warehouse: the sales, ledger, cancelled and inventory tables, and the load commit log."""

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, explode_outer, lit

from stallbook import schemas
from stallbook.functions.dates import month_start
from stallbook.operators.calendar import collect_distinct_dates
from stallbook.operators.checkouts import not_yet_booked
from stallbook.operators.order_lines import (
    CHRONOLOGICAL_ORDER,
    build_ledger_by_export_date,
    build_ledger_entries,
)
from stallbook.schemas import DATE, TIMESTAMP, TEXT, BIGINT, columns
from stallbook.session import run_concurrently
from stallbook.sources.feeds import SHEET_FEEDS
from stallbook.sources.tables import Table

log = logging.getLogger(__name__)

# The ledger is partitioned by export date. The smaller tables use the export month, a column hidden from readers.
_MONTH_COLUMN = "file_month"
_PARTITIONING_SCHEMA = columns(drop_date=DATE, file_month=DATE)
_LOADS_SCHEMA = columns(load_id=TEXT, drop_date=DATE, recorded_at=TIMESTAMP)
_DELIVERY_LOG_SCHEMA = columns(
    schemas.REJECTS_SCHEMA, file_date=DATE, modified_at=TIMESTAMP, file_id=BIGINT
)
# Batch id prefix for deliveries that were processed outside any load.
_EXCLUDED_LOAD_PREFIX = "without-"


class Warehouse:
    """The set of tables stored under one folder.

    A load writes to several tables and then commits by appending to `loads`. Its rows are not visible until that
    commit, so the tables stay consistent and an interrupted load can safely be rerun. `after_write` is called
    with the table name each time a load has written to sales, ledger or cancelled.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        after_write: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._after_write = after_write
        self._sales = Table(
            spark,
            f"{folder}/sales",
            columns(schemas.SALES_SCHEMA, _PARTITIONING_SCHEMA),
            _MONTH_COLUMN,
        )
        self._ledger = Table(
            spark,
            f"{folder}/ledger",
            columns(schemas.LEDGER_SCHEMA, drop_date=DATE),
            "file_date",
        )
        self._cancelled = Table(
            spark,
            f"{folder}/cancelled",
            columns(schemas.CANCELLED_SCHEMA, _PARTITIONING_SCHEMA),
            _MONTH_COLUMN,
        )
        self._growing = {
            "sales": self._sales,
            "ledger": self._ledger,
            "cancelled": self._cancelled,
        }
        self._deliveries = Table(spark, f"{folder}/deliveries", _DELIVERY_LOG_SCHEMA)
        # Decoded copies of the latest accepted stock and cost sheets.
        self.sheets = {
            feed.name: Table(spark, f"{folder}/sheet_{feed.name}", feed.schema)
            for feed in SHEET_FEEDS
        }
        self._skips = Table(
            spark, f"{folder}/skipped", columns(_LOADS_SCHEMA, missing_feeds=TEXT)
        )
        self._rejects = Table(spark, f"{folder}/rejects", schemas.REJECTS_SCHEMA)
        self.inventory = Table(spark, f"{folder}/inventory", schemas.INVENTORY_SCHEMA)
        self.loads = Table(spark, f"{folder}/loads", _LOADS_SCHEMA)
        for table in (*self._growing.values(), self.inventory):
            table.verify()

    def sales(self) -> DataFrame:
        """Return all committed order lines. ``drop_date`` is null for lines that did not come from a dated drop."""
        return self._finished_rows(self._sales)

    def ledger(self) -> DataFrame:
        """Return the committed ledger entries, one per order line and transaction type."""
        return self._finished_rows(self._ledger)

    def cancelled(self) -> DataFrame:
        """Return the failed payments, once for each drop they appeared in."""
        return self._finished_rows(self._cancelled)

    def added_by(self, load_id: str, table_name: str = "sales") -> DataFrame:
        """Return the rows that the given load wrote to sales, ledger or cancelled."""
        return (
            self._growing[table_name]
            .read_batch(load_id)
            .drop(*_PARTITIONING_SCHEMA.names)
        )

    def unrecorded(self, table_name: str, df: DataFrame) -> DataFrame:
        """Return rows not yet in the table, matching by checkout for sales and ledger and by full row for cancelled."""
        if not self._growing[table_name].exists():
            return df
        existing = self._finished_rows(self._growing[table_name])
        return (
            df.exceptAll(existing.select(*df.columns))
            if table_name == "cancelled"
            else not_yet_booked(df, existing)
        )

    def deliveries(self) -> DataFrame:
        """Return the fully processed deliveries to the drop folder, each with its validation result."""
        standalone_batches = {
            batch
            for batch in self._deliveries.batches()
            if batch.startswith(_EXCLUDED_LOAD_PREFIX)
        }
        return self._deliveries.read(self.finished_loads() | standalone_batches)

    def skipped(self) -> DataFrame:
        """Return the skipped drops that are still waiting for a feed."""
        pending_skips = self._skips.read(self._skips.batches() - self.finished_loads())
        return pending_skips.join(self.loads.read(), "drop_date", "left_anti")

    def rejects(self) -> DataFrame:
        """Return the rejected files and their rejection reasons."""
        return self._rejects.read().distinct()

    def finished_loads(self) -> set[str]:
        """Return the ids of all committed loads."""
        return self.loads.batches()

    def obsolete_folders(self) -> list[str]:
        """List the folders of superseded and incomplete writes, safe to delete while no job is using the warehouse."""
        audit_tables = (self._rejects, self._skips, self._deliveries, self.loads)
        tables = (
            *self._growing.values(),
            self.inventory,
            *self.sheets.values(),
            *audit_tables,
        )
        return [folder for table in tables for folder in table.obsolete_folders()]

    def open_with(
        self,
        history: DataFrame,
        cancelled: DataFrame | None = None,
        ledger: DataFrame | None = None,
    ) -> Self:
        """Seed sales, and optionally cancelled and ledger, with historical data. Tables already in use are skipped."""
        inputs = {
            "sales": (history, schemas.SALES_SCHEMA),
            "ledger": (ledger, schemas.LEDGER_SCHEMA),
            "cancelled": (cancelled, schemas.CANCELLED_SCHEMA),
        }
        seed_dfs = {}
        for name, (df, schema) in inputs.items():
            if df is not None and not self._growing[name].has_versions(
                self.finished_loads()
            ):
                schemas.require_schema(df, schema, f"The history of {name}")
                seed_dfs[name] = df
        if seed_dfs:
            self.enter(new_load_id("history"), seed_dfs)
        return self

    def enter(self, load_id: str, tables: Mapping[str, DataFrame]) -> None:
        """Append rows to the given tables (sales, ledger or cancelled), then commit the load."""
        appends = [
            partial(self._growing[name].append, _add_partition_columns(df), load_id)
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, *appends)
        self.loads.append(self._log_entries(load_id), load_id)

    def post(
        self,
        load_id: str,
        lines: DataFrame,
        failed_payments: DataFrame,
        drop_dates: Sequence[date] = (),
    ) -> None:
        """Append order lines, their ledger entries and the failed payments, then commit the load."""

        def append(name: str, table: Table, df: DataFrame) -> None:
            table.append(df, load_id)
            if self._after_write:
                self._after_write(name)

        def write_sales_and_ledger() -> None:
            append(
                "sales",
                self._sales,
                _add_partition_columns(lines).sortWithinPartitions(
                    _MONTH_COLUMN, *CHRONOLOGICAL_ORDER
                ),
            )
            append(
                "ledger",
                self._ledger,
                build_ledger_entries(self._sales.read_batch(load_id)),
            )

        run_concurrently(
            self.spark,
            write_sales_and_ledger,
            lambda: append(
                "cancelled", self._cancelled, _add_partition_columns(failed_payments)
            ),
        )
        self.loads.append(self._log_entries(load_id, drop_dates), load_id)
        log.info("Loaded %s", load_id)

    def reject(self, files: DataFrame, batch_id: str) -> DataFrame:
        """Record rejected files, replacing any batch with the same id, and return the stored rows."""
        return self._rejects.append(files, batch_id).read_batch(batch_id)

    def record_deliveries(
        self, validation_results: DataFrame, load_id: str, with_load: bool
    ) -> None:
        """Mark deliveries as processed, effective when the load commits if `with_load` is set, otherwise immediately."""
        self._deliveries.append(
            validation_results,
            load_id if with_load else _EXCLUDED_LOAD_PREFIX + load_id,
        )

    def withdraw_skip(self, load_id: str) -> None:
        """Clear the records that `report_skip` wrote for this load id."""
        if not self._skips.read_batch(load_id).isEmpty():
            self._skips.append(
                schemas.create_empty_df(self.spark, self._skips.schema), load_id
            )

    def report_skip(
        self,
        load_id: str,
        missing_feeds: Sequence[str],
        drop_dates: Sequence[date] = (),
    ) -> None:
        """Record that a drop was deferred because of missing feeds."""
        missing = ",".join(missing_feeds)
        self._skips.append(
            self._log_entries(load_id, drop_dates).withColumn(
                "missing_feeds", lit(missing)
            ),
            load_id,
        )
        log.warning("Skipped %s, which lacks %s", load_id, missing)

    def amend_sales(
        self, lines: DataFrame, is_changed: Column, with_ledger: bool = True
    ) -> None:
        """Store a corrected copy of `sales`, overwriting only the month partitions with a line matching `is_changed`.

        The ledger is written first, so if the job fails between the writes, a rerun still finds the lines to correct.
        """
        sales = _add_partition_columns(lines)
        if dates := collect_distinct_dates(sales.where(is_changed), "file_date"):
            if with_ledger and self._ledger.exists():
                self._ledger.replace_dates(
                    build_ledger_entries(sales.where(col("file_date").isin(dates))),
                    dates,
                )
            months = {file_date.replace(day=1) for file_date in dates}
            self._sales.replace_dates(
                sales.where(col(_MONTH_COLUMN).isin(months)), months
            )

    def rebuild_ledger(self) -> None:
        """Rebuild the ledger from the full sales table, after an import or data loss."""
        self._ledger.replace(build_ledger_by_export_date(self.sales()))

    def replace_cancelled(self, failed_payments: DataFrame) -> None:
        """Overwrite the cancelled table with `failed_payments`."""
        self._cancelled.replace(
            _add_partition_columns(failed_payments).hint("rebalance", _MONTH_COLUMN)
        )

    def compact(self) -> None:
        """Compact sales, ledger and cancelled into one version each, so readers need not list every load's files.

        The data is unchanged, so this is safe to interrupt. Uncommitted loads remain invisible and can be rerun.
        """
        for table in self._growing.values():
            if table.has_versions(self.finished_loads()):
                table.replace(
                    table.read(self.finished_loads()).hint("rebalance", table.filed_by)
                )

    def _finished_rows(self, table: Table) -> DataFrame:
        return table.read(self.finished_loads()).drop(_MONTH_COLUMN)

    def _log_entries(self, load_id: str, drop_dates: Sequence[date] = ()) -> DataFrame:
        drop_date = explode_outer(lit(list(drop_dates)))
        entries = self.spark.range(1, numPartitions=1).select(
            lit(load_id), drop_date, current_timestamp()
        )
        return entries.toDF(*_LOADS_SCHEMA.names)


def new_load_id(prefix: str) -> str:
    """Generate a unique load id. If that load is interrupted, its rows never become visible."""
    return f"{prefix}-{uuid.uuid4().hex}"


def _add_partition_columns(df: DataFrame) -> DataFrame:
    """Add the partition columns. No shuffle is needed: a load spans few months, and history arrives in load order."""
    with_drop_date = (
        df if "drop_date" in df.columns else df.withColumn("drop_date", lit(None))
    )
    return with_drop_date.withColumn(_MONTH_COLUMN, month_start("file_date"))
