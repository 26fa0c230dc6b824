"""SparkSession setup and helpers for sharing a session between jobs."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep all cores busy on small inputs. Large shuffles are sized by the advisory partition size instead.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # One load generates more classes than the default codegen cache holds, so the next load would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds per-session artifacts, and looking them up slows down every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# Settings for date-partitioned writes. Each task keeps a writer open per date, for about a month of dates, which
# avoids sorting and spilling its rows first. Small input splits limit how much those writers buffer in memory.
MAX_OPEN_FILES = 32
PARTITIONED_WRITE_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES),
    "spark.sql.files.maxPartitionBytes": "16m",
}
# Number of active `default_conf` contexts using each (session, config key) pair.
_CONF_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_CONF_LOCK = threading.Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. Omit `master` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("stallbook").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_task_count(df: DataFrame) -> int:
    """Return the task count for compute-heavy work on a stored table: one per partition, and at least one per core."""
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the file-based size estimate of `df` is within the broadcast threshold, without running a job."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Exceptions are raised only after all actions have finished, so no write is in progress when the caller retries.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def default_conf(
    spark: SparkSession, defaults: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply `defaults` for config keys that are not already set on the session.

    Contexts may overlap across threads. Each default is reference-counted and unset when its last context exits.
    """
    with _CONF_LOCK:
        managed_keys = [
            key
            for key in defaults
            if _CONF_REF_COUNTS[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            if not _CONF_REF_COUNTS[spark, key]:
                spark.conf.set(key, defaults[key])
            _CONF_REF_COUNTS[spark, key] += 1
    try:
        yield
    finally:
        with _CONF_LOCK:
            for key in managed_keys:
                _CONF_REF_COUNTS[spark, key] -= 1
                if not _CONF_REF_COUNTS[spark, key]:
                    del _CONF_REF_COUNTS[spark, key]
                    spark.conf.unset(key)
