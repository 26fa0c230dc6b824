"""Validate and normalize unioned payment exports into typed operation records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, lit

from stallbook.functions.dates import (
    is_malformed_moment,
    parse_timestamp_ntz,
    format_time_of_day,
)
from stallbook.functions.status import is_shipping
from stallbook.operators.joins import lookup, get_partition_key_columns
from stallbook.operators.repeats import (
    get_drop_key_columns,
    merge_repeats,
    get_latest_per_key,
)
from stallbook.schemas import ACTIVITY_EXPORT

# Columns in which the export records charges as negative amounts.
CHARGES = ("marketplace_fee", "shipping_cost", "coupon_fee")


def find_exports_with_invalid_timestamps(activities: DataFrame) -> DataFrame:
    """Return a reject record for each export that contains a malformed timestamp.

    A malformed timestamp means the file was edited manually, so none of its rows are trusted.
    """
    return (
        activities.where(is_malformed_moment("date_created"))
        .groupBy(
            col("source_file").alias("file_path"), *get_drop_key_columns(activities)
        )
        .agg(F.min("date_created").alias("detail"))
        .withColumns({"feed": lit("activities"), "verdict": lit("bad_timestamp")})
    )


def exclude_rejected_exports(df: DataFrame, rejects: DataFrame) -> DataFrame:
    """Remove rows that come from rejected exports."""
    rejected_files = rejects.withColumnRenamed("file_path", "source_file")
    return lookup(
        df, rejected_files, ["source_file", *get_drop_key_columns(rejects)], "left_anti"
    )


def dated_rows(activities: DataFrame) -> DataFrame:
    """Return rows with a non-null ``date_created``."""
    return activities.where(isnotnull("date_created"))


def negate_charges(activities: DataFrame) -> DataFrame:
    """Negate the charge columns so that charges are positive and credits are negative."""
    return activities.withColumns({name: -col(name) for name in CHARGES})


def split_timestamp(activities: DataFrame) -> DataFrame:
    """Parse the ``date_created`` string into a date and add ``time_created``."""
    timestamp = parse_timestamp_ntz("date_created")
    return activities.withColumns(
        {
            "date_created": timestamp.cast("date"),
            "time_created": format_time_of_day(timestamp),
        }
    )


def normalize(activities: DataFrame) -> DataFrame:
    """Return one typed row per distinct operation state. Expects exports with valid timestamps."""
    return (
        activities.selectExpr(
            *ACTIVITY_EXPORT.names,
            "file_date",
            *get_drop_key_columns(activities),
            *get_partition_key_columns(activities)
        )
        .transform(dated_rows)
        .transform(negate_charges)
        .transform(split_timestamp)
        .transform(merge_repeats, get_drop_key_columns(activities))
    )


def get_latest_operations(activities: DataFrame) -> DataFrame:
    """Return each operation's record from the latest export that contains it."""
    return get_latest_per_key(activities, "operation_id")


def filter_valid_created_at(activities: DataFrame) -> DataFrame:
    """Keep rows with a valid creation timestamp and add it as the timezone-naive ``created_at``."""
    # Without the explode, Spark would inline the expression into the filter and parse every row twice.
    parsed_once = explode(array(parse_timestamp_ntz("date_created")))
    return activities.withColumn("created_at", parsed_once).where(
        isnotnull("created_at")
    )


def payment_attempts(activities: DataFrame) -> DataFrame:
    """Return non-shipping payment attempts with a valid ``created_at``, regardless of status."""
    return filter_valid_created_at(activities.where(~is_shipping()))
