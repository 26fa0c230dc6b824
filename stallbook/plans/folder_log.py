"""Ingest changes from an export folder whose files are overwritten in place, and log every file version."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    length,
    lit,
    sha2,
    when,
)

from stallbook.operators.joins import unmatched
from stallbook.operators.repeats import get_latest_per_key
from stallbook.plans.ingestion import get_raw_table
from stallbook.schemas import REJECTS_SCHEMA, TEXT, BIGINT, columns
from stallbook.session import default_conf, run_concurrently
from stallbook.settings import DEFAULTS, Settings
from stallbook.sources.books import new_load_id
from stallbook.sources.deliveries import (
    DELIVERY_KEY,
    SMALL_FILES_CONF,
    read_deliveries,
    route_to_feeds,
)
from stallbook.sources.exports import DecodedExports, rejected, upsert_file_rows
from stallbook.sources.feeds import ALL_FEEDS, Feed
from stallbook.sources.scratch import ScratchFolder
from stallbook.sources.tables import Table

_VERSION_LOG_SCHEMA = columns(
    REJECTS_SCHEMA, version_no=BIGINT, row_count=BIGINT, size_bytes=BIGINT, sha256=TEXT
)


def ingest_changed_exports(
    spark: SparkSession, drop_folder: str, folder: str, settings: Settings = DEFAULTS
) -> None:
    """Ingest each export that is new or whose checksum differs from the latest logged version of its path.

    Its rows replace the previous version's in the feed's raw table in `folder`; a rejected version just deletes them.
    All files are read, since modification time and size cannot prove that a file is unchanged, but only new versions
    are decoded. The version log is written last, so an interrupted run can safely be retried.
    """
    version_log = _versions(spark, folder)
    batch_id = new_load_id("folder")
    exports = route_to_feeds(
        read_deliveries(spark, drop_folder), settings=settings
    ).where(isnotnull("feed"))
    latest_versions = get_latest_per_key(
        version_log.read(), "file_path", ["version_no"]
    ).select("file_path", "sha256", "version_no")
    with ScratchFolder(spark) as scratch:
        latest_versions, hashed_files = scratch.materialize(
            latest_versions
        ), exports.withColumn("sha256", sha2("content", 256))
        # Later steps read a materialized copy, so a file modified mid-run is picked up by the next run.
        with default_conf(spark, SMALL_FILES_CONF):
            changed_files = scratch.materialize(
                unmatched(hashed_files, latest_versions, ["file_path", "sha256"])
            )
        if not (
            changed_feeds := {
                row.feed for row in changed_files.select("feed").distinct().collect()
            }
        ):
            return
        decoded = DecodedExports(
            changed_files.select(*DELIVERY_KEY, "content"), scratch, settings=settings
        )
        validation_results = decoded.verdicts
        run_concurrently(
            spark,
            *[
                partial(_replace_rows, decoded, feed, folder)
                for feed in ALL_FEEDS
                if feed.name in changed_feeds
            ],
            lambda: Table(spark, f"{folder}/rejects", REJECTS_SCHEMA).append(
                rejected(validation_results), batch_id
            ),
        )
        file_metadata = changed_files.select(
            "file_path", "sha256", length("content").alias("size_bytes")
        )
        version_columns = {
            "version_no": coalesce("version_no", lit(0)) + 1,
            "row_count": when(col("verdict") == "accepted", col("row_count")),
        }
        new_versions = validation_results.join(file_metadata, "file_path").join(
            latest_versions.drop("sha256"), "file_path", "left"
        )
        version_log.append(new_versions.withColumns(version_columns), batch_id)


def read_version_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return each version logged by `ingest_changed_exports`, with its ``is_current`` flag and stored row count."""
    versions = _versions(spark, folder).read()
    raw_rows = reduce(
        DataFrame.union,
        [
            get_raw_table(spark, folder, feed).read().select("source_file")
            for feed in ALL_FEEDS
        ],
    )
    current_versions = (
        versions.groupBy("file_path")
        .agg(F.max("version_no").alias("version_no"), lit(True).alias("is_current"))
        .join(
            raw_rows.toDF("file_path")
            .groupBy("file_path")
            .agg(count("*").alias("stored_rows")),
            "file_path",
            "left",
        )
    )
    version_details = versions.select(
        "file_path", "version_no", "feed", "verdict", "row_count", "size_bytes"
    )
    return version_details.join(
        current_versions, ["file_path", "version_no"], "left"
    ).fillna({"is_current": False, "stored_rows": 0})


def _versions(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/file_versions", _VERSION_LOG_SCHEMA)


def _replace_rows(decoded: DecodedExports, feed: Feed, folder: str) -> None:
    files = decoded.verdicts.where(col("feed") == feed.name)
    table = get_raw_table(files.sparkSession, folder, feed)
    new_rows = decoded.rows(feed)
    if table.filed_by:
        upsert_file_rows(table, new_rows, files, "source_file")
    else:
        unchanged_rows = unmatched(
            table.read(),
            files.withColumnRenamed("file_path", "source_file"),
            "source_file",
        )
        table.replace(unchanged_rows.unionByName(new_rows))
