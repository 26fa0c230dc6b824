"""Read files delivered to the drop folder and route each one to its feed."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    struct,
    substring_index,
    timestamp_millis,
    unix_seconds,
    when,
    xxhash64,
)

from stallbook.functions.dates import SECONDS_PER_DAY
from stallbook.operators.repeats import get_latest_per_key
from stallbook.session import default_conf, is_broadcastable, get_task_count
from stallbook.settings import DEFAULTS, Settings
from stallbook.sources.feeds import ALL_FEEDS, LISTING_COSTS, Feed
from stallbook.sources.filesystem import HadoopFolder, escape_glob

# Unique key of a delivery. For a given path, the highest key is the latest delivery.
DELIVERY_KEY = ("file_path", "modified_at", "file_id")
# Spark's default open cost is 4 MB per file, which would launch a task for every 32 exports, however small.
SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "64k"}


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the top-level files in a folder as deliveries."""
    non_empty_df = spark.read.format("binaryFile").load(escape_glob(folder))
    file_name = substring_index("path", "/", -1).alias("name")
    files = non_empty_df.select(file_name, "modificationTime", "length", "content")
    # Spark skips zero-byte files, which failed downloads leave behind, so list them separately.
    hadoop_folder = HadoopFolder(spark, folder)
    entries_df = spark.createDataFrame(
        pa.table({"path": pa.array(hadoop_folder.entries(), pa.string())})
    )
    with default_conf(spark, SMALL_FILES_CONF):
        skipped = (
            entries_df.select("path", file_name)
            .join(non_empty_df.select(file_name), "name", "left_anti")
            .collect()
        )
    if empty_files := hadoop_folder.empty_files(entry.path for entry in skipped):
        empty_files_df = spark.createDataFrame(empty_files, "name string, changed long")
        files = files.union(
            empty_files_df.select("name", timestamp_millis("changed"), lit(0), lit(b""))
        )
    renamed_df = files.toDF("file_path", "modified_at", "length", "content")
    return renamed_df.select(
        xxhash64(*renamed_df.columns[:3]).alias("file_id"),
        "file_path",
        "modified_at",
        "content",
    )


def last_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each path. Drop ``content`` first to avoid sorting and shuffling it."""
    return get_latest_per_key(deliveries, "file_path", DELIVERY_KEY[1:])


def filter_new_deliveries(deliveries: DataFrame, consumed: DataFrame) -> DataFrame:
    """Return the deliveries that are newer than every consumed delivery with the same path."""
    arrival = struct(*DELIVERY_KEY[1:])
    seen_df = consumed.select(
        col("file_path").alias("seen_path"), arrival.alias("seen_arrival")
    )
    is_stale = (col("file_path") == col("seen_path")) & (arrival <= col("seen_arrival"))
    return deliveries.join(seen_df, is_stale, "left_anti")


def filter_by_delivery_days(
    deliveries: DataFrame, selected_files: DataFrame
) -> DataFrame:
    """Keep deliveries from the same days as `selected_files`. Predicate pushdown skips reading the other files."""
    days = {
        day
        for (day,) in selected_files.select(delivery_epoch_day()).distinct().collect()
    }
    range_starts, range_ends = (
        sorted(day for day in days if day + offset not in days) for offset in (-1, 1)
    )
    predicates = [
        f"modified_at >= timestamp_seconds({start_day * SECONDS_PER_DAY}) "
        f"AND modified_at < timestamp_seconds({(end_day + 1) * SECONDS_PER_DAY})"
        for start_day, end_day in zip(range_starts, range_ends)
    ]
    return deliveries.where(" OR ".join(predicates) or "false")


def delivery_epoch_day() -> Column:
    """Return the UTC delivery date as days since the Unix epoch."""
    return floor(unix_seconds("modified_at") / SECONDS_PER_DAY).cast("int")


def with_content(files: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Join the ``content`` column onto the selected deliveries.

    If `files` is small and materialized, it is broadcast to filter during the scan. Unselected content is then never
    shuffled, and selected content is repartitioned only if the scan has too few splits to keep the cores busy.
    """
    content_df = deliveries.select(*DELIVERY_KEY, "content")
    join_keys = list(DELIVERY_KEY)
    num_tasks = get_task_count(deliveries)
    if not is_broadcastable(files):
        # The hint keeps Spark from broadcasting the contents to the few tasks that hold the much smaller file list.
        return content_df.repartition(num_tasks, *join_keys).join(
            files.hint("shuffle_hash"), join_keys
        )
    joined_df = content_df.join(broadcast(files), join_keys)
    return (
        joined_df.repartition(num_tasks, *join_keys)
        if content_df.rdd.getNumPartitions() < num_tasks
        else joined_df
    )


def lookup_by_feed(
    value_fn: Callable[[Feed], Column], feeds: Sequence[Feed] = ALL_FEEDS
) -> Column:
    """Return the result of `value_fn` for each row's ``feed``."""
    return coalesce(*[when(col("feed") == feed.name, value_fn(feed)) for feed in feeds])


def route_to_feeds(
    deliveries: DataFrame,
    feeds: Sequence[Feed] = ALL_FEEDS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Derive ``feed`` and ``file_date`` from the path. Both are null for unrecognised files and files in subfolders."""
    path = col("file_path")

    def matches_feed(feed: Feed) -> Column:
        prefix = settings.cost_file_prefix if feed is LISTING_COSTS else feed.prefix
        return (
            path.startswith(prefix)
            & path.endswith(feed.extension)
            & ~path.contains("/")
        )

    def parse_export_date(feed: Feed) -> Column:
        return feed.date_in_name(path) if feed.date_in_name else lit(None).cast("date")

    routed_df = deliveries.withColumn(
        "feed", coalesce(*[when(matches_feed(feed), feed.name) for feed in feeds])
    )
    return routed_df.withColumn("file_date", lookup_by_feed(parse_export_date, feeds))
