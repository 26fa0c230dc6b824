"""Build versioned (SCD Type 2) tables that track the validity period of each state.

Every window here has at most one row per key and date, so its size is bounded by the number of dates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lag, lit, max_by, when

from stallbook.operators.calendar import with_snapshot_order
from stallbook.operators.repeats import EXPORT_ORDER, get_latest_per_key
from stallbook.schemas import DATE, MONEY, TEXT, BIGINT, columns

_STATE_SCHEMA = columns(
    status=TEXT, status_detail=TEXT, shipment_status=TEXT, amount_refunded=MONEY
)
OPERATION_VERSION = columns(
    columns(operation_id=TEXT, version_no=BIGINT),
    _STATE_SCHEMA,
    valid_from=DATE,
    valid_to=DATE,
)
# A version is stored once per export date it appears in, so that a late-arriving export can still split it.
OPERATION_VERSION_WITH_LINEAGE = columns(
    OPERATION_VERSION, file_date=DATE, source_file=TEXT, row_no=BIGINT
)


def with_run_no(
    rows: DataFrame, key: str, order: str, *state: str, step: str | None = None
) -> DataFrame:
    """Number each key's runs of unchanged `state` from 1 in ``run_no``, and flag their first rows in ``starts_run``.

    A gap in the sequence column `step` also ends a run.
    """
    window = Window.partitionBy(key).orderBy(order)
    continues_run: Column = lag(order).over(window).isNotNull()
    for name in state:
        continues_run &= lag(name).over(window).eqNullSafe(col(name))
    if step:
        continues_run &= lag(step).over(window).eqNullSafe(col(step) - 1)
    return rows.withColumn("starts_run", ~continues_run).withColumn(
        "run_no", count_if("starts_run").over(window)
    )


def as_open_versions(activities: DataFrame) -> DataFrame:
    """Convert each exported row to an open-ended version, as input for `merge_operation_versions`."""
    return activities.withColumns(
        {"version_no": lit(1), "valid_from": col("file_date"), "valid_to": lit(None)}
    )


def merge_operation_versions(sighted: DataFrame) -> DataFrame:
    """Assign consecutive rows with the same state to one version, which ends on the next version's start date."""
    window = Window.partitionBy("operation_id").orderBy("file_date")
    run_start_date = when(col("starts_run"), col("file_date"))
    version_columns = {
        "version_no": col("run_no"),
        "valid_from": F.max(run_start_date).over(window),
        "valid_to": F.min(run_start_date).over(
            window.rowsBetween(1, Window.unboundedFollowing)
        ),
    }
    latest_per_day = get_latest_per_key(
        sighted, ["operation_id", "file_date"], EXPORT_ORDER[1:]
    )
    return with_run_no(
        latest_per_day, "operation_id", "file_date", *_STATE_SCHEMA.names
    ).withColumns(version_columns)


def operation_versions(sighted: DataFrame) -> DataFrame:
    """Return one row per version, regardless of how many exports it appears in."""
    return sighted.where(col("file_date") == col("valid_from")).select(
        *OPERATION_VERSION.names
    )


def get_snapshot_costs(listing_costs: DataFrame) -> DataFrame:
    """Return the maximum ``unit_cost`` per listing and snapshot, ignoring rows with a null listing ID or cost."""
    valid_costs = listing_costs.where(isnotnull("listing_id") & isnotnull("unit_cost"))
    return valid_costs.groupBy("listing_id", "snapshot_date").agg(
        F.max("unit_cost").alias("unit_cost")
    )


def build_cost_versions(listing_costs: DataFrame) -> DataFrame:
    """Build the validity periods of each listing's cost. A snapshot with no cost for the listing ends the period."""
    costs = with_snapshot_order(get_snapshot_costs(listing_costs), listing_costs)
    previous_cost = lag("unit_cost").over(
        Window.partitionBy("listing_id").orderBy("run_no")
    )
    return (
        with_run_no(
            costs, "listing_id", "snapshot_date", "unit_cost", step="snapshot_no"
        )
        .groupBy("listing_id", "run_no", "unit_cost")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            max_by("next_date", "snapshot_date").alias("valid_to"),
        )
        .select(
            "listing_id",
            "valid_from",
            "valid_to",
            "unit_cost",
            previous_cost.alias("previous_cost"),
        )
    )
