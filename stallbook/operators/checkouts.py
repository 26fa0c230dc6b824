"""Identify new export rows for incremental loads. A checkout's first load is final, so later rows for it are ignored.

Whether a row books its checkout depends only on that row. Any number of pending drops can therefore be
filtered in a single pass, with the same result as loading them sequentially.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, some

from stallbook.functions.dates import is_malformed_moment
from stallbook.functions.status import is_failed, is_refunded, is_shipping
from stallbook.operators.activities import (
    find_exports_with_invalid_timestamps,
    exclude_rejected_exports,
)
from stallbook.operators.calendar import collect_distinct_dates
from stallbook.operators.joins import hot_keys, matching, spread_lookup, unmatched
from stallbook.session import is_broadcastable
from stallbook.settings import DEFAULTS, Settings
from stallbook.sources.scratch import ScratchFolder

# Placeholder booking date for checkouts that are already in the sales table.
_MIN_DATE_SENTINEL = date(1600, 1, 1)


def not_yet_booked(
    activities: DataFrame, sales: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return rows whose checkout is not in `sales`."""
    skewed_keys = hot_keys(activities, "external_reference")
    return unmatched(
        activities,
        _get_previously_booked(activities, sales),
        "external_reference",
        settings.match_null_keys,
        skewed_keys,
    )


def find_booked_checkouts(activities: DataFrame, sales: DataFrame) -> DataFrame:
    """Return checkouts in both `activities` and `sales`. Once materialized, they can replace the full sales history."""
    incoming = activities.select("external_reference", lit(False).alias("stored"))
    checkouts = incoming.union(
        _get_previously_booked(activities, sales).select("*", lit(True))
    ).groupBy("external_reference")
    return (
        checkouts.agg((F.min("stored") != F.max("stored")).alias("in_both"))
        .where("in_both")
        .drop("in_both")
    )


def books_checkout(settings: Settings = DEFAULTS) -> Column:
    """Return a predicate for export rows that contribute to an order line."""
    return isnotnull("date_created") & (
        is_refunded() | ~(is_failed(settings) | is_shipping())
    )


def new_in_turn(
    activities: DataFrame, sales: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return rows whose checkout is neither in `sales` nor booked by a row with an earlier ``drop_date``."""
    with_booking_dates = _with_booking_date(
        activities, _build_bookings(activities, sales, settings), settings
    )
    return with_booking_dates.where(_is_new()).drop("booked_on")


def find_sequential_rejects(
    activities: DataFrame,
    sales: DataFrame,
    scratch: ScratchFolder,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return exports with a malformed timestamp in a row that would still be new if drops were loaded sequentially."""
    export_keys = ["drop_date", "source_file"]
    malformed = scratch.materialize(
        activities.where(is_malformed_moment("date_created")).select(
            *export_keys, "external_reference", "date_created"
        )
    )
    bookings = matching(
        _build_bookings(activities, sales, settings), malformed, "external_reference"
    )
    candidates = scratch.materialize(_with_booking_date(malformed, bookings, settings))

    # An export may pass only because an earlier export booked the checkouts of its malformed rows, and that earlier
    # export may itself be rejected. Each iteration resolves at least the earliest unresolved drop date.
    is_unresolved = ~some(_is_new()) & (F.max("booked_on") > _MIN_DATE_SENTINEL)
    unresolved_dates = collect_distinct_dates(
        candidates.groupBy(*export_keys)
        .agg(is_unresolved.alias("in_doubt"))
        .where("in_doubt"),
        "drop_date",
    )
    if unresolved_dates:
        bookings = scratch.materialize(bookings.distinct())
    for _ in unresolved_dates:
        valid_bookings = exclude_rejected_exports(
            bookings, find_exports_with_invalid_timestamps(candidates.where(_is_new()))
        )
        candidates = scratch.materialize(
            _with_booking_date(malformed, valid_bookings, settings)
        )
    return find_exports_with_invalid_timestamps(candidates.where(_is_new()))


def _get_previously_booked(activities: DataFrame, sales: DataFrame) -> DataFrame:
    """Return checkouts in `sales`, filtered at scan time to a small drop's keys to avoid shuffling a large history."""
    incoming = activities.select("external_reference")
    booked = sales.select("external_reference")
    return (
        matching(booked, incoming, "external_reference")
        if is_broadcastable(incoming) and not is_broadcastable(booked)
        else booked
    )


def _build_bookings(
    activities: DataFrame, sales: DataFrame, settings: Settings
) -> DataFrame:
    pending = activities.where(books_checkout(settings)).select(
        "external_reference", "drop_date", "source_file"
    )
    return pending.union(
        _get_previously_booked(activities, sales).select(
            "*", lit(_MIN_DATE_SENTINEL), lit(None)
        )
    )


def _with_booking_date(
    df: DataFrame, bookings: DataFrame, settings: Settings
) -> DataFrame:
    first_bookings = bookings.groupBy("external_reference").agg(
        F.min("drop_date").alias("booked_on")
    )
    return spread_lookup(
        df, first_bookings, "external_reference", match_nulls=settings.match_null_keys
    )


def _is_new() -> Column:
    return isnull("booked_on") | (col("booked_on") >= col("drop_date"))
