"""Date and snapshot helpers. Date cardinality is bounded by the calendar, regardless of table size."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    get,
    posexplode,
    sort_array,
)


def last_date(rows: DataFrame, column: str) -> Column:
    """Return the maximum date in `column` as a scalar subquery for use in any DataFrame's expressions."""
    return rows.agg(F.max(column)).scalar()


def collect_distinct_dates(rows: DataFrame, column: str) -> list[date]:
    """Collect the distinct non-null dates in `column`, in ascending order."""
    return sorted(day for (day,) in rows.select(column).dropna().distinct().collect())


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the rows of the latest snapshot, without the ``snapshot_date`` column."""
    return snapshots.where(
        col("snapshot_date") == last_date(snapshots, "snapshot_date")
    ).drop("snapshot_date")


def with_snapshot_order(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add ``snapshot_no``, ``previous_date`` and ``next_date`` based on the date order of `snapshots`."""
    dates = snapshots.agg(sort_array(collect_set("snapshot_date")).alias("dates"))
    snapshot_order = dates.select(
        "dates", posexplode("dates").alias("snapshot_no", "snapshot_date")
    ).select(
        "snapshot_date",
        "snapshot_no",
        get("dates", col("snapshot_no") - 1).alias("previous_date"),
        get("dates", col("snapshot_no") + 1).alias("next_date"),
    )
    # Safe to broadcast: there is at most one row per calendar day, regardless of data volume.
    return rows.join(broadcast(snapshot_order), "snapshot_date")
