"""Load drops into the warehouse incrementally, loading each checkout only once."""

import logging
from collections import defaultdict
from collections.abc import Callable
from datetime import date
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, map_from_arrays

from stallbook.functions.money import total
from stallbook.operators.activities import (
    find_exports_with_invalid_timestamps,
    exclude_rejected_exports,
)
from stallbook.operators.calendar import collect_distinct_dates, get_latest_snapshot
from stallbook.operators.checkouts import (
    find_booked_checkouts,
    new_in_turn,
    not_yet_booked,
    find_sequential_rejects,
)
from stallbook.operators.inventory import build_replenishment_table
from stallbook.operators.reconciliation import Reconciliation
from stallbook.session import run_concurrently
from stallbook.settings import DEFAULTS, Settings
from stallbook.sources.books import Warehouse, new_load_id
from stallbook.sources.inputs import InputTables
from stallbook.sources.scratch import ScratchFolder, resolve_output_folder

log = logging.getLogger(__name__)

_DATED_FEEDS = ("activities", "settlement", "sales_report")


def load_drops(
    books: Warehouse,
    activities: DataFrame,
    inputs: InputTables,
    is_pending: Callable[[date], bool],
    settings: Settings = DEFAULTS,
    load_id_prefix: str = "drops",
    post_each_drop: bool = False,
) -> None:
    """Load the new checkouts of all pending drops, as if the drops were applied sequentially in date order.

    A drop's lookups use only its own exports and the cost sheet effective on its date, so it is skipped if any of
    them is missing. By default, all pending drops are reconciled together and committed as one load, whose id starts
    with `load_id_prefix`. With `post_each_drop`, each drop is committed separately and reconciliation runs in batches
    that double in size: a large backlog takes few passes, and an interruption loses at most about as much work as has
    already been committed.
    """
    cost_dates, incomplete_drops = classify_pending_drops(
        activities, inputs, is_pending
    )
    for drop_date, missing_feeds in incomplete_drops.items():
        books.report_skip(drop_date.isoformat(), missing_feeds, [drop_date])
    backlog = sorted(cost_dates.items())
    batch_size = 2 if post_each_drop else len(backlog)
    while backlog:
        _load_drop_batch(
            books,
            activities,
            inputs,
            dict(backlog[:batch_size]),
            settings,
            load_id_prefix,
            post_each_drop,
        )
        backlog = backlog[batch_size:]
        batch_size = 2 * batch_size


def _load_drop_batch(
    books: Warehouse,
    activities: DataFrame,
    inputs: InputTables,
    cost_dates: dict[date, date],
    settings: Settings,
    load_id_prefix: str,
    post_each_drop: bool,
) -> None:
    """Reconcile a batch of complete drops in one pass and commit the results."""
    drop_dates = sorted(cost_dates)
    in_batch = col("drop_date").isin(drop_dates)
    activities = activities.where(in_batch)
    settlement = inputs.settlement.where(in_batch)
    sales_report = inputs.sales_report.where(in_batch)
    cost_date = map_from_arrays(
        lit(drop_dates), lit([cost_dates[drop_date] for drop_date in drop_dates])
    )[col("drop_date")]
    costs = inputs.listing_costs.where(
        col("snapshot_date").isin(set(cost_dates.values()))
    )

    with ScratchFolder(books.spark) as scratch:
        rejects, new_rows = split_rejects_and_new_rows(
            activities, books.sales(), scratch, settings
        )
        valid_rows = exclude_rejected_exports(activities, rejects)
        reconciliation, _ = run_concurrently(
            books.spark,
            lambda: Reconciliation.of(
                valid_rows, settlement, sales_report, scratch, settings, new_rows
            ),
            lambda: books.reject(rejects, f"{load_id_prefix}-{drop_dates[0]}"),
        )
        lines, failed_payments = (
            reconciliation.lines(costs, cost_date),
            reconciliation.matched.failed(),
        )
        if not post_each_drop:
            books.post(
                f"{load_id_prefix}-{drop_dates[0]}", lines, failed_payments, drop_dates
            )
            return
        lines, failed_payments = (
            scratch.materialize(df, partition_by="drop_date")
            for df in (lines, failed_payments)
        )
        for drop_date in drop_dates:
            in_drop = col("drop_date") == drop_date
            books.post(
                f"{load_id_prefix}-{drop_date}",
                lines.where(in_drop),
                failed_payments.where(in_drop),
                [drop_date],
            )


def split_rejects_and_new_rows(
    activities: DataFrame,
    sales: DataFrame,
    scratch: ScratchFolder,
    settings: Settings = DEFAULTS,
) -> tuple[DataFrame, DataFrame]:
    """Return the rejected exports and the new rows to reconcile for a batch of complete drops. Scans `sales` once."""
    booked_checkouts = scratch.materialize(find_booked_checkouts(activities, sales))
    rejects = find_sequential_rejects(activities, booked_checkouts, scratch, settings)
    return rejects, new_in_turn(
        exclude_rejected_exports(activities, rejects), booked_checkouts, settings
    )


def classify_pending_drops(
    activities: DataFrame,
    inputs: InputTables,
    is_pending: Callable[[date], bool] = lambda drop_date: True,
) -> tuple[dict[date, date], dict[date, list[str]]]:
    """Return the cost sheet date of each complete pending drop, and the missing feeds of each incomplete one."""
    feed_date_dfs = [
        activities.select(lit("activities"), "drop_date"),
        inputs.settlement.select(lit("settlement"), "drop_date"),
        inputs.sales_report.select(lit("sales_report"), "drop_date"),
        inputs.listing_costs.select(lit("listing_costs"), "snapshot_date"),
    ]
    dates_by_feed: dict[str, set[date]] = defaultdict(set)
    # Safe to collect: at most four rows per calendar day.
    for feed, drop_date in reduce(DataFrame.union, feed_date_dfs).distinct().collect():
        dates_by_feed[feed].add(drop_date)

    complete_drops, incomplete_drops = {}, {}
    for drop_date in sorted(
        {
            drop_date
            for feed in _DATED_FEEDS
            for drop_date in dates_by_feed[feed]
            if is_pending(drop_date)
        }
    ):
        cost_date = max(
            (
                snapshot_date
                for snapshot_date in dates_by_feed["listing_costs"]
                if snapshot_date <= drop_date
            ),
            default=None,
        )
        missing_feeds = [
            feed for feed in _DATED_FEEDS if drop_date not in dates_by_feed[feed]
        ] + ([] if cost_date else ["listing_costs"])
        if missing_feeds:
            incomplete_drops[drop_date] = missing_feeds
        else:
            complete_drops[drop_date] = cost_date
    return complete_drops, incomplete_drops


def dry_run_load(
    inputs: InputTables, settings: Settings = DEFAULTS
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that loading all drops would accept, and the subset that it would reconcile."""
    complete_drops, _ = classify_pending_drops(inputs.activities, inputs)
    activities = inputs.activities.where(col("drop_date").isin(list(complete_drops)))
    rejects, new_rows = split_rejects_and_new_rows(
        activities, inputs.opening_sales, ScratchFolder(inputs.spark), settings
    )
    return exclude_rejected_exports(activities, rejects), new_rows


def load_pending_drops(
    books: Warehouse,
    inputs: InputTables,
    settings: Settings = DEFAULTS,
    post_each_drop: bool = False,
) -> None:
    """Load every drop that is not yet in the warehouse."""
    processed_dates = set(collect_distinct_dates(books.loads.read(), "drop_date"))
    books.open_with(inputs.opening_sales)
    load_drops(
        books,
        inputs.activities,
        inputs,
        lambda drop_date: drop_date not in processed_dates,
        settings,
        post_each_drop=post_each_drop,
    )


def load_as_one_drop(
    books: Warehouse, inputs: InputTables, settings: Settings = DEFAULTS
) -> str:
    """Load the new checkouts of all exports together, so that a payment can match a settlement from a later drop.

    Previously loaded exports add no rows. Returns the load id.
    """
    load_id = new_load_id("exports")
    activities = inputs.activities.drop("drop_date")
    new_rows = not_yet_booked(activities, books.sales(), settings)
    rejects = books.reject(find_exports_with_invalid_timestamps(new_rows), load_id)
    with ScratchFolder(books.spark) as scratch:
        valid_rows, new_rows = exclude_rejected_exports(
            activities, rejects
        ), exclude_rejected_exports(new_rows, rejects)
        reconciliation = Reconciliation.of(
            valid_rows,
            inputs.settlement,
            inputs.sales_report,
            scratch,
            settings,
            new_rows,
        )
        failed_payments = books.unrecorded("cancelled", reconciliation.matched.failed())
        books.post(
            load_id,
            reconciliation.lines(get_latest_snapshot(inputs.listing_costs)),
            failed_payments,
        )
    return load_id


def update_books(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> Warehouse:
    """Load the pending drops, then refresh the replenishment table if both stock feeds exist."""
    inputs = InputTables(spark, data_dir)
    books = Warehouse(spark, resolve_output_folder(spark, output))
    load_pending_drops(books, inputs, settings)
    if inputs.has("stock_home", "stock_full"):
        home_stock = get_latest_snapshot(inputs.stock_home)
        fulfilment_stock = get_latest_snapshot(inputs.stock_full)
        books.inventory.replace(
            build_replenishment_table(
                home_stock, fulfilment_stock, books.sales(), settings
            )
        )
    else:
        log.warning("The inventory stays as it is, because a stock feed is missing")
    return books


def incremental_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update the sales, ledger, cancelled and inventory tables, and return the sales table."""
    return update_books(spark, data_dir, output, settings).sales()


def inventory_after_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update the warehouse and return the replenishment table, with the new order lines counted as demand."""
    return update_books(spark, data_dir, output, settings).inventory.read()


class LoadInterrupted(Exception):
    """Raised to simulate a failure during a load."""


def incremental_run_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_after: str = "sales",
) -> DataFrame:
    """Test recovery: interrupt a load between two table writes, restart it, and return the totals per drop.

    The failure is injected after the second drop writes to the table `stop_after`, leaving one drop committed, one
    partially written and the rest pending. If only one drop can be loaded, the failure is injected in that drop.
    """
    inputs = InputTables(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    write_counter = count(1)
    processed_dates = collect_distinct_dates(
        Warehouse(spark, folder).loads.read(), "drop_date"
    )
    complete_drops, _ = classify_pending_drops(
        inputs.activities, inputs, lambda drop_date: drop_date not in processed_dates
    )

    def inject_failure(table: str) -> None:
        if table == stop_after and next(write_counter) == min(2, len(complete_drops)):
            raise LoadInterrupted(table)

    try:
        load_pending_drops(
            Warehouse(spark, folder, after_write=inject_failure),
            inputs,
            post_each_drop=True,
        )
    except LoadInterrupted:
        log.info(
            "Stopped after writing to %s; starting again from the stored tables",
            stop_after,
        )
    books = Warehouse(spark, folder)
    load_pending_drops(books, inputs, post_each_drop=True)
    return compute_load_totals(books)


def compute_load_totals(books: Warehouse) -> DataFrame:
    """Return the row count and total amount that each drop added to each table."""
    amount_dfs = [
        books.sales().select(lit("sales"), "drop_date", "transaction_amount"),
        books.ledger().select(lit("ledger"), "drop_date", "amount"),
        books.cancelled().select(lit("cancelled"), "drop_date", "transaction_amount"),
    ]
    return (
        reduce(DataFrame.union, amount_dfs)
        .toDF("table_name", "drop_date", "amount")
        .where(isnotnull("drop_date"))
        .groupBy("table_name", "drop_date")
        .agg(F.count("*").alias("row_count"), total("amount").alias("amount_total"))
    )
