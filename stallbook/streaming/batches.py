"""Shared streaming helpers for starting queries and deduplicating across micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, desc
from pyspark.sql.streaming import StreamingQuery

from stallbook.session import default_conf

# State never expires, so use RocksDB to keep it off the JVM heap.
_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its ID. A failed batch is replayed with the same data and ID.

    `every` is the trigger interval, such as ``"5 minutes"``. If omitted, the query processes available data and stops.
    State partitioning is fixed by ``spark.sql.shuffle.partitions`` on the first run (default: one partition per core).
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    spark = stream.sparkSession
    with default_conf(
        spark,
        {
            **_STATE_CONF,
            "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
        },
    ):
        return writer.foreachBatch(process_batch).start()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task. Aggregating merges them before the shuffle.
    """
    # In a stream, current_timestamp() returns the micro-batch timestamp, which is stable across replays.
    timestamped = stream.withColumn("_batch_time", current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        timestamped.groupBy(*stream.columns)
        .agg(is_new.alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def keep_latest_revision(key: str) -> Callable[[DataFrame], DataFrame]:
    """Return an `UpsertTable` merge function that keeps the rows with the highest ``revision`` for each key."""

    def combine(df: DataFrame) -> DataFrame:
        rank = F.rank().over(Window.partitionBy(key).orderBy(desc("revision")))
        return df.withColumn("_rank", rank).where(col("_rank") == 1).drop("_rank")

    return combine
