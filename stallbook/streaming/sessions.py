"""Sessionization of payment attempts to detect retries and bursts of card rejections."""

from datetime import date, timedelta
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    floor,
    isnotnull,
    lag,
    lit,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from stallbook.functions.dates import SECONDS_PER_DAY, epoch_seconds
from stallbook.functions.status import has_status
from stallbook.operators.activities import payment_attempts
from stallbook.operators.calendar import collect_distinct_dates
from stallbook.operators.joins import HotKeys, hot_keys, is_hot_key, lookup, matching
from stallbook.schemas import DATE, TIMESTAMP, TEXT, BIGINT, columns
from stallbook.sources.inputs import InputTables
from stallbook.sources.scratch import ScratchFolder, resolve_output_folder
from stallbook.sources.tables import UpsertTable, Table
from stallbook.streaming.batches import start

SESSION_GAP_SECONDS = 30 * 60

_CHECKOUT_KEY = "external_reference"
_ATTEMPTS_SCHEMA = columns(
    external_reference=TEXT, second=BIGINT, operation_id=TEXT, rejected=BooleanType()
)
_SESSIONS_SCHEMA = columns(
    external_reference=TEXT,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    attempts=BIGINT,
    rejected=BIGINT,
    revision=BIGINT,
)


def sessionize(attempts: DataFrame, hot: HotKeys = ()) -> DataFrame:
    """Group each checkout's attempts into sessions, starting a new one when inactivity exceeds the session gap.

    For a `hot` key, such as the checkout shared by all counter sales, attempts are first bucketed into time slots
    the length of the gap. A slot cannot span two sessions, so the window needs only one row per slot.
    """
    spans = attempts.withColumns({"first": col("second"), "last": col("second")})
    if not hot:
        return _aggregate_sessions(_with_session_no(spans))
    is_hot = is_hot_key(_CHECKOUT_KEY, hot)
    bucketed = spans.where(is_hot).withColumn(
        "slot", floor(col("second") / SESSION_GAP_SECONDS)
    )
    slots = bucketed.groupBy(_CHECKOUT_KEY, "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    sessionized = lookup(
        bucketed,
        _with_session_no(slots).drop("first", "last"),
        [_CHECKOUT_KEY, "slot"],
        "inner",
    )
    return _aggregate_sessions(sessionized).union(sessionize(attempts.where(~is_hot)))


def _with_session_no(spans: DataFrame) -> DataFrame:
    window = Window.partitionBy(_CHECKOUT_KEY).orderBy("first")
    after_gap = col("first") - lag("last").over(window) > SESSION_GAP_SECONDS
    return spans.withColumn("after_gap", after_gap).withColumn(
        "session_no", count_if("after_gap").over(window)
    )


def _aggregate_sessions(sessionized: DataFrame) -> DataFrame:
    """Aggregate to one row per session. ``revision`` is the ID of the latest batch that contributed an attempt."""
    max_exprs = [F.max(name).alias(name) for name in ("last", "rejected", "revision")]
    return (
        sessionized.groupBy(_CHECKOUT_KEY, "session_no", "operation_id")
        .agg(F.min("first").alias("first"), *max_exprs)
        .groupBy(_CHECKOUT_KEY, "session_no")
        .agg(
            timestamp_seconds(F.min("first")).alias("first_at"),
            timestamp_seconds(F.max("last")).alias("last_at"),
            F.count("*").alias("attempts"),
            count_if("rejected").alias("rejected"),
            F.max("revision").alias("revision"),
        )
        .drop("session_no")
    )


def _drop_superseded_sessions(sessions: DataFrame) -> DataFrame:
    """Drop sessions covered by a newer session of the same checkout. Sessions never shrink, so only these are stale."""
    window = Window.partitionBy(_CHECKOUT_KEY).orderBy("first_at", desc("revision"))
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn("reach", max_previous_end)
        .where("reach IS NULL OR reach < last_at")
        .drop("reach")
    )


def _sessions_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(
        spark, f"{folder}/payment_sessions", _SESSIONS_SCHEMA, _drop_superseded_sessions
    )


def _week_partition(second: Column) -> Column:
    """Map epoch seconds to the start date of their seven-day partition, aligned to the Unix epoch."""
    return date_from_unix_date((floor(second / (7 * SECONDS_PER_DAY)) * 7).cast("int"))


def _weeks_within_gap(rows: DataFrame, first: Column, last: Column) -> set[date]:
    bounds = array(
        _week_partition(first - SESSION_GAP_SECONDS),
        _week_partition(last + SESSION_GAP_SECONDS),
    )
    return set(
        collect_distinct_dates(rows.select(explode(bounds).alias("week")), "week")
    )


def recompute_sessions(
    new: DataFrame, history: DataFrame, revision: int, scratch: ScratchFolder
) -> DataFrame:
    """Recompute the sessions that contain a `new` attempt, pruning `history` to the week partitions around them."""
    weeks = _weeks_within_gap(new, col("second"), col("second"))
    for pass_no in count():
        pruned = history.where(col("week").isin(weeks))
        result = sessionize(
            new.union(matching(pruned, new, _CHECKOUT_KEY)),
            hot_keys(new.union(pruned), _CHECKOUT_KEY),
        )
        updates = scratch.materialize(result.where(col("revision") == revision))
        unread_weeks = (
            _weeks_within_gap(
                updates, unix_seconds("first_at"), unix_seconds("last_at")
            )
            - weeks
        )
        if not unread_weeks:
            return updates
        # A session may extend into unread partitions. Double the expansion each time to limit the number of passes.
        weeks |= {
            week + timedelta(weeks=step)
            for week in unread_weeks
            for step in range(1 - 2**pass_no, 2**pass_no)
        }


def track_sessions(
    activities: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Recompute a session whenever it receives new rows. A late-arriving row may merge two sessions."""
    spark = activities.sparkSession
    sessions = _sessions_table(activities.sparkSession, folder)
    history = Table(
        spark,
        f"{folder}/payment_attempts",
        columns(_ATTEMPTS_SCHEMA, revision=BIGINT, week=DATE),
        "week",
    )
    attempts = payment_attempts(activities.where(isnotnull(_CHECKOUT_KEY))).select(
        _CHECKOUT_KEY,
        epoch_seconds(col("created_at")),
        "operation_id",
        has_status("rejected"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = str(batch_id)
        rows = batch_df.distinct().withColumns(
            {"revision": lit(batch_id), "week": _week_partition(col("second"))}
        )
        incoming = history.append(
            rows.hint("rebalance", "week"), batch_name
        ).read_batch(batch_name)
        with ScratchFolder(spark) as scratch:
            updates = recompute_sessions(
                incoming,
                history.read(history.batches() - {batch_name}),
                batch_id,
                scratch,
            )
            sessions.merge(updates, batch_name, combined=True)

    return start(
        attempts.toDF(*_ATTEMPTS_SCHEMA.names),
        f"{folder}/checkpoints/payment_sessions",
        process_batch,
        every,
    )


def stream_payment_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize streamed payment attempts by checkout and return all sessions, including open ones."""
    folder = resolve_output_folder(spark, output)
    track_sessions(
        InputTables(spark, data_dir).stream("activities"), folder
    ).awaitTermination()
    return _sessions_table(spark, folder).read().drop("revision")
