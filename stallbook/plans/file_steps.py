"""Individual ingestion steps, for tracing how a file in the drop folder was routed, dated and parsed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, get, isnotnull, lit, map_from_arrays

from stallbook.functions.dates import date_key
from stallbook.plans.ingestion import drop_folder_routing
from stallbook.sources import feeds
from stallbook.sources.exports import (
    DecodedExports,
    accepted,
    map_cells_to_columns,
    column_positions,
    get_latest_accepted_files,
    is_in_feeds,
    rejected,
)
from stallbook.sources.inputs import InputTables
from stallbook.sources.scratch import ScratchFolder


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that match a feed, ignoring all others."""
    return (
        drop_folder_routing(spark, data_dir)
        .where(isnotnull("feed"))
        .select("file_path", "feed", "file_date")
    )


def payment_export_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date from the 14-digit timestamp in each payment export's file name."""
    return _get_export_dates(spark, data_dir, feeds.ACTIVITIES)


def settlement_export_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the year-first date from each settlement workbook's file name."""
    return _get_export_dates(spark, data_dir, feeds.SETTLEMENT)


def fulfilment_export_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the day-first date from each fulfilment workbook's file name."""
    return _get_export_dates(spark, data_dir, feeds.STOCK_FULL)


def sales_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the Spanish long-form date from each sales report's file name."""
    return _get_export_dates(spark, data_dir, feeds.SALES_REPORT)


def archive_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive partition key of each dated export."""
    dated_files = feed_files(spark, data_dir).where(isnotnull("file_date"))
    return dated_files.select("file_path", date_key("file_date").alias("date_key"))


def rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that fail validation, with their rejection reasons."""
    return rejected(_read_exports(spark, data_dir, *feeds.ALL_FEEDS).inspect())


def current_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest accepted file for each stock feed and the cost feed."""
    validation_results = _read_exports(
        spark, data_dir, *feeds.STOCK_FEEDS, feeds.LISTING_COSTS
    ).inspect()
    return get_latest_accepted_files(validation_results).select(
        "feed", "file_path", "file_date", "modified_at", "row_count"
    )


def sales_report_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detected header row and the data row count of each sales report."""
    files = accepted(_read_exports(spark, data_dir, feeds.SALES_REPORT).inspect())
    return files.select("file_path", "header_row", "row_count")


def payment_export_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment export's header-to-column mapping, with header positions."""
    files = accepted(_read_exports(spark, data_dir, feeds.ACTIVITIES).inspect())
    position_by_column = map_from_arrays(
        lit(feeds.ACTIVITIES.schema.names), column_positions(feeds.ACTIVITIES)
    )
    return files.select(
        "file_path", "header", explode(position_by_column).alias("column_name", "place")
    ).select(
        "file_path",
        get("header", "place").alias("header_text"),
        (col("place") + 1).alias("position"),
        "column_name",
    )


def payment_export_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of the accepted payment exports as strings, before type casting."""
    return map_cells_to_columns(
        _read_exports(spark, data_dir, feeds.ACTIVITIES).accepted_chunks,
        feeds.ACTIVITIES,
    )


def fulfilment_workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows below the banner of every accepted fulfilment workbook, including older snapshots."""
    return _read_exports(spark, data_dir, feeds.STOCK_FULL).rows(feeds.STOCK_FULL)


def home_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declared columns of every accepted version of the manually maintained stock sheet."""
    return (
        _read_exports(spark, data_dir, feeds.STOCK_HOME)
        .rows(feeds.STOCK_HOME)
        .drop("file_date")
    )


def stacked_settlement_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all accepted settlement workbooks under one schema, keeping source row numbers."""
    return _read_exports(spark, data_dir, feeds.SETTLEMENT).rows(feeds.SETTLEMENT)


def _get_export_dates(
    spark: SparkSession, data_dir: str, feed: feeds.Feed
) -> DataFrame:
    return feed_files(spark, data_dir).where(is_in_feeds([feed])).drop("feed")


def _read_exports(
    spark: SparkSession, data_dir: str, *wanted: feeds.Feed
) -> DecodedExports:
    return DecodedExports(
        InputTables(spark, data_dir).drop_files, ScratchFolder(spark), wanted
    )
