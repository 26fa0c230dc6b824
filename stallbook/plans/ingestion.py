"""Route, validate, ingest and archive the files in the drop folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count_if,
    isnotnull,
    octet_length,
    posexplode,
    sha2,
    when,
)

from stallbook import schemas
from stallbook.schemas import DATE, TEXT, BIGINT, columns
from stallbook.session import run_concurrently
from stallbook.settings import DEFAULTS, Settings
from stallbook.sources import feeds
from stallbook.sources.deliveries import last_deliveries, route_to_feeds
from stallbook.sources.exports import (
    ARCHIVE_SCHEMA,
    DecodedExports,
    accepted,
    rejected,
    upsert_file_rows,
)
from stallbook.sources.inputs import InputTables
from stallbook.sources.scratch import ScratchFolder, materialize, resolve_output_folder
from stallbook.sources.tables import Table

_RAW_SCHEMAS = {
    "activities": columns(schemas.ACTIVITY_EXPORT, source_file=TEXT, file_date=DATE),
    "settlement": columns(
        schemas.SETTLEMENT_EXPORT, other_columns=TEXT, source_file=TEXT, file_date=DATE
    ),
    "sales_report": columns(
        schemas.SALES_REPORT_EXPORT, row_no=BIGINT, source_file=TEXT, file_date=DATE
    ),
    **{
        feed.name: columns(feed.schema, row_no=BIGINT, source_file=TEXT, file_date=DATE)
        for feed in feeds.SHEET_FEEDS
    },
}


def get_raw_table(spark: SparkSession, folder: str, feed: feeds.Feed) -> Table:
    """Return a feed's raw table, partitioned by export date if the feed has one."""
    partition_col = "file_date" if feed.date_in_name else None
    return Table(
        spark, f"{folder}/raw_{feed.name}", _RAW_SCHEMAS[feed.name], partition_col
    )


def get_archive_table(spark: SparkSession, folder: str) -> Table:
    """Return the table that stores the raw bytes of dated exports, partitioned by export date."""
    return Table(spark, f"{folder}/archive", ARCHIVE_SCHEMA, "date_key")


def drop_folder_routing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest delivery of each path, with the feed and export date derived from its file name."""
    size_bytes = octet_length("content").cast("long").alias("size_bytes")
    file_metadata = InputTables(spark, data_dir).drop_files.select(
        "file_path", "file_id", "modified_at", size_bytes
    )
    routed_files = route_to_feeds(last_deliveries(file_metadata), settings=settings)
    return routed_files.select(
        "file_path", "file_id", "modified_at", "feed", "file_date", "size_bytes"
    )


def quarantine_bad_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each export's validation result, with a row count if it was accepted. Writes the rejects table."""
    validation_results = materialize(
        DecodedExports(
            InputTables(spark, data_dir).drop_files,
            ScratchFolder(spark),
            settings=settings,
        ).inspect()
    )
    Table(
        spark, f"{resolve_output_folder(spark, output)}/rejects", schemas.REJECTS_SCHEMA
    ).append(rejected(validation_results), "quarantine")
    row_count = when(col("verdict") == "accepted", col("row_count"))
    return validation_results.select(
        "file_path", "feed", "verdict", row_count.alias("row_count")
    )


def ingest_activities_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the payment exports into the raw activities table, regardless of their column order."""
    return _ingest_feed(spark, data_dir, output, feeds.ACTIVITIES)


def ingest_settlement_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the settlement workbooks into the raw settlement table. Undeclared columns go to ``other_columns``."""
    return _ingest_feed(spark, data_dir, output, feeds.SETTLEMENT)


def ingest_sales_report_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the sales reports into the raw sales report table, skipping each file's banner rows."""
    return _ingest_feed(spark, data_dir, output, feeds.SALES_REPORT)


def _ingest_feed(
    spark: SparkSession, data_dir: str, output: str | None, feed: feeds.Feed
) -> DataFrame:
    """Upsert a feed's accepted files into its raw table, and record the others in the rejects table."""
    folder = resolve_output_folder(spark, output)
    raw_table = get_raw_table(spark, folder, feed)
    rejects_table = Table(spark, f"{folder}/rejects", schemas.REJECTS_SCHEMA)
    with ScratchFolder(spark) as scratch:
        exports = DecodedExports(
            InputTables(spark, data_dir).drop_files, scratch, [feed]
        )
        validation_results = exports.verdicts
        run_concurrently(
            spark,
            lambda: upsert_file_rows(
                raw_table, exports.rows(feed), validation_results, "source_file"
            ),
            lambda: rejects_table.append(rejected(validation_results), feed.name),
        )
    return raw_table.read()


def ingest_cost_workbook(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite the cost table with the latest accepted cost sheet. If there is none, leave the table unchanged."""
    schema = columns(schemas.COST_SHEET_SCHEMA, row_no=BIGINT, source_file=TEXT)
    table = Table(spark, f"{resolve_output_folder(spark, output)}/costs", schema)
    with ScratchFolder(spark) as scratch:
        exports = DecodedExports(
            InputTables(spark, data_dir).drop_files,
            scratch,
            [feeds.LISTING_COSTS],
            settings,
        )
        if exports.missing([feeds.LISTING_COSTS]):
            return schemas.create_empty_df(spark, schema)
        return table.replace(exports.snapshot(feeds.LISTING_COSTS)).read()


def archive_raw_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive every accepted dated export, and list all archived files with their checksums."""
    archive = get_archive_table(spark, resolve_output_folder(spark, output))
    with ScratchFolder(spark) as scratch:
        exports = DecodedExports(
            InputTables(spark, data_dir).drop_files, scratch, feeds.DATED_FEEDS
        )
        exports.archive(scratch.materialize(exports.inspect()), archive)
    size_bytes = octet_length("content").cast("long").alias("size_bytes")
    return archive.read().select(
        "file_path",
        "feed",
        "date_key",
        size_bytes,
        sha2("content", 256).alias("sha256"),
    )


def feed_header_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report when and in which positions each feed's headers appeared, to detect schema drift."""
    exports = DecodedExports(
        InputTables(spark, data_dir).drop_files, ScratchFolder(spark), settings=settings
    )
    files = materialize(
        accepted(exports.inspect()).select("file_path", "feed", "modified_at", "header")
    )
    position = (col("place") + 1).cast("long")
    header_stats = (
        files.select("*", posexplode("header").alias("place", "header_text"))
        .where(isnotnull("header_text"))
        .groupBy("feed", "header_text")
        .agg(
            # Count only the first occurrence of a header that is duplicated within a file.
            count_if(array_position("header", col("header_text")) == position).alias(
                "file_count"
            ),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
            F.min(position).alias("min_position"),
            F.max(position).alias("max_position"),
        )
    )
    # Small enough to broadcast: one row for each of the six feeds.
    feed_file_counts = broadcast(files.groupBy("feed").count())
    missing_count = (col("count") - col("file_count")).alias("missing_count")
    return header_stats.join(feed_file_counts, "feed").select(
        "feed",
        "header_text",
        "file_count",
        missing_count,
        "first_seen",
        "last_seen",
        "min_position",
        "max_position",
    )
