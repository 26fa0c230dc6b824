"""End-to-end pipeline that updates the warehouse from a folder of raw export files."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stallbook.operators.checkouts import not_yet_booked
from stallbook.operators.inventory import build_replenishment_table
from stallbook.operators.joins import matching
from stallbook.operators.reconciliation import Reconciliation
from stallbook.plans.ingestion import get_archive_table
from stallbook.schemas import INVENTORY_SCHEMA, SALES_SCHEMA, create_empty_df
from stallbook.session import run_concurrently
from stallbook.settings import DEFAULTS, Settings
from stallbook.sources import feeds
from stallbook.sources.books import Warehouse, new_load_id
from stallbook.sources.deliveries import (
    DELIVERY_KEY,
    last_deliveries,
    filter_new_deliveries,
    filter_by_delivery_days,
)
from stallbook.sources.exports import (
    DecodedExports,
    accepted,
    archive_files,
    get_latest_file_by_feed,
    is_in_feeds,
    rejected,
)
from stallbook.sources.inputs import InputTables
from stallbook.sources.scratch import ScratchFolder, resolve_output_folder

log = logging.getLogger(__name__)

# Load ID prefix for file loads. Also used on its own to report a drop that is skipped because a feed is missing.
_FILE_LOAD_LABEL = "files"


def load_deliveries(
    books: Warehouse, deliveries: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load all unprocessed deliveries as a single drop and return the new order lines.

    The sales load requires all four of its feeds, and the inventory requires both stock feeds. The latest stock and
    cost sheets received in any run are used. Deliveries and their validation results are committed with the load, so
    files are not decoded or validated again and a retry only does the remaining work. Payment, settlement and sales
    exports stay pending while a feed is missing. Dated exports are archived last. The source folder is never modified.
    """
    processed_deliveries = books.deliveries()
    with ScratchFolder(books.spark) as scratch:
        exports = DecodedExports(
            deliveries,
            scratch,
            settings=settings,
            consumed=processed_deliveries,
            sales=books.sales(),
        )
        new_lines = create_empty_df(books.spark, SALES_SCHEMA)
        if not exports.verdicts.isEmpty():
            _write_sheets_and_rejects(books, exports, processed_deliveries)
            new_lines = _load_sales(books, exports, scratch, settings)
        sheets = {
            name: table.read() for name, table in books.sheets.items() if table.exists()
        }
        _refresh_inventory(books, sheets, books.sales(), settings)
        _archive_exports(books, deliveries, scratch)
    return new_lines


def drop_folder_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update the sales, ledger, cancelled and inventory tables from raw files, and return the new order lines."""
    inputs = InputTables(spark, data_dir)
    books = Warehouse(spark, resolve_output_folder(spark, output)).open_with(
        inputs.opening_sales
    )
    return load_deliveries(books, inputs.drop_files, settings)


def drop_folder_inventory(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the replenishment table, decoding only the stock workbooks. This is a no-op if either is missing."""
    inputs = InputTables(spark, data_dir)
    books = Warehouse(spark, resolve_output_folder(spark, output))
    with ScratchFolder(spark) as scratch:
        exports = DecodedExports(
            inputs.drop_files, scratch, feeds.STOCK_FEEDS, settings
        )
        sheets = {
            feed.name: exports.snapshot(feed)
            for feed in feeds.STOCK_FEEDS
            if not exports.missing([feed])
        }
        _refresh_inventory(books, sheets, inputs.sales_history, settings)
        return (
            create_empty_df(spark, INVENTORY_SCHEMA)
            if exports.missing(feeds.STOCK_FEEDS)
            else books.inventory.read()
        )


def _write_sheets_and_rejects(
    books: Warehouse, exports: DecodedExports, processed_deliveries: DataFrame
) -> None:
    latest_files = get_latest_file_by_feed(
        processed_deliveries.unionByName(
            exports.verdicts.select(*processed_deliveries.columns)
        )
    )
    writes = [
        partial(books.sheets[feed.name].replace, exports.snapshot(feed))
        for feed in feeds.SHEET_FEEDS
        if not exports.missing([feed])
        and exports.newest_files[feed.name] == latest_files[feed.name]
    ]
    run_concurrently(
        books.spark,
        lambda: books.reject(rejected(exports.verdicts), new_load_id(_FILE_LOAD_LABEL)),
        *writes,
    )


def _load_sales(
    books: Warehouse,
    exports: DecodedExports,
    scratch: ScratchFolder,
    settings: Settings,
) -> DataFrame:
    load_id = new_load_id(_FILE_LOAD_LABEL)
    validation_results = exports.verdicts
    costs = books.sheets[feeds.LISTING_COSTS.name]
    required_feeds = [
        feed
        for feed in feeds.SALES_FEEDS
        if feed is not feeds.LISTING_COSTS or not costs.exists()
    ]
    if missing_feeds := exports.missing(required_feeds):
        if feeds.ACTIVITIES.name not in missing_feeds:
            books.report_skip(_FILE_LOAD_LABEL, missing_feeds)
        is_pending = (validation_results["verdict"] == "accepted") & is_in_feeds(
            required_feeds
        )
        books.record_deliveries(
            validation_results.where(~is_pending), load_id, with_load=False
        )
        return create_empty_df(books.spark, SALES_SCHEMA)

    new_activities = not_yet_booked(
        exports.rows(feeds.ACTIVITIES), books.sales(), settings
    )
    settlement = exports.rows(feeds.SETTLEMENT)
    sales_report = exports.rows(feeds.SALES_REPORT)
    reconciliation, *_ = run_concurrently(
        books.spark,
        lambda: Reconciliation.of(
            new_activities, settlement, sales_report, scratch, settings
        ),
        lambda: books.record_deliveries(validation_results, load_id, with_load=True),
        lambda: books.withdraw_skip(_FILE_LOAD_LABEL),
    )
    books.post(
        load_id, reconciliation.lines(costs.read()), reconciliation.matched.failed()
    )
    return books.added_by(load_id)


def _refresh_inventory(
    books: Warehouse, sheets: dict[str, DataFrame], sales: DataFrame, settings: Settings
) -> None:
    if missing_feeds := [
        feed.name for feed in feeds.STOCK_FEEDS if feed.name not in sheets
    ]:
        log.warning(
            "The inventory stays as it is, for lack of %s", ", ".join(missing_feeds)
        )
        return
    stock_home = sheets[feeds.STOCK_HOME.name]
    stock_full = sheets[feeds.STOCK_FULL.name]
    books.inventory.replace(
        build_replenishment_table(stock_home, stock_full, sales, settings)
    )


def _archive_exports(
    books: Warehouse, deliveries: DataFrame, scratch: ScratchFolder
) -> None:
    """Archive the dated exports that have been loaded, including any left over from an interrupted run."""
    archive = get_archive_table(books.spark, books.folder)
    loaded_deliveries = last_deliveries(
        accepted(books.deliveries()).where(is_in_feeds(feeds.DATED_FEEDS))
    )
    to_archive = scratch.materialize(
        matching(
            filter_new_deliveries(loaded_deliveries, archive.read()),
            deliveries,
            DELIVERY_KEY,
        )
    )
    if not to_archive.isEmpty():
        archive_files(
            to_archive, filter_by_delivery_days(deliveries, to_archive), archive
        )
