"""Tests for data skew handling: a hot key with a third of the rows must be split across tasks."""

from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    lpad,
    md5,
    raise_error,
    reverse,
    sequence,
    spark_partition_id,
    when,
)

from stallbook.operators.checkouts import not_yet_booked
from stallbook.operators.joins import (
    hot_keys,
    lookup,
    matching,
    salted_lookup,
    spread_lookup,
    unmatched,
)
from stallbook.operators.order_lines import HOT_LINE_KEY, group_into_lines
from stallbook.operators.repeats import get_latest_per_key
from stallbook.plans import (
    associations,
    audits,
    estimation,
    incremental,
    maintenance,
    trading,
)
from stallbook.plans.reconciliation import payments_with_units, sales_reconciliation
from stallbook.plans.reconciliation_sql import SALES_RECONCILIATION_SQL
from stallbook.plans.stocking import inventory_replenishment
from stallbook.plans.stocking_sql import INVENTORY_REPLENISHMENT_SQL
from stallbook.streaming.sessions import stream_payment_sessions
from stallbook.streaming.sessions_sql import STREAM_PAYMENT_SESSIONS_SQL
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    create_duckdb,
    to_row_dicts,
)
from tests.support.scrambled import write_random_tables

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark, set_conf):
    """Return a DataFrame skewed on a null key, with Spark configured to treat it as large."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.shuffle.partitions", "32")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    key = when(col("id") % 3 != 0, col("id").cast("string"))
    payload = md5(col("id").cast("string"))
    return spark.range(NUM_ROWS, numPartitions=8).select(
        key.alias("key"), payload.alias("payload")
    )


def largest_task_share(df):
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("join", [lookup, matching, unmatched])
def test_left_side_hot_key_is_split_across_tasks(skewed, join):
    key_counts_df = skewed.where("payload < '1'").groupBy("key").count()
    if join is unmatched:
        key_counts_df = key_counts_df.dropna()

    assert largest_task_share(join(skewed, key_counts_df, "key")) < 0.15


def test_hot_key_is_split_when_both_sides_were_already_joined_on_same_key(skewed):
    key_counts_df = skewed.groupBy("key").count()
    left_df = lookup(skewed, key_counts_df, "key")
    right_df = lookup(
        key_counts_df.toDF("key", "a"), key_counts_df.toDF("key", "b"), "key"
    )

    assert largest_task_share(lookup(left_df, right_df, "key")) < 0.15


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_left_side_hot_key_is_salted_without_adaptive_execution(skewed, set_conf, how):
    set_conf("spark.sql.adaptive.enabled", "false")
    lookup_df = skewed.where("payload < '002'").withColumnRenamed("payload", "found")
    lookup_df = lookup_df.dropna() if how == "left_anti" else lookup_df

    salted_df = lookup(
        skewed,
        lookup_df,
        "key",
        how,
        hot=hot_keys(skewed, "key", "payload", more_rows_than=1000),
    )

    assert Counter(salted_df.collect()) == Counter(
        lookup(skewed, lookup_df, "key", how).collect()
    )
    assert largest_task_share(salted_df) < 0.15


def test_joins_detect_hot_keys_automatically(skewed, set_conf, monkeypatch):
    set_conf("spark.sql.adaptive.enabled", "false")
    monkeypatch.setitem(hot_keys.__kwdefaults__, "more_rows_than", 1000)
    activities_df = skewed.withColumnRenamed("key", "external_reference")

    assert (
        largest_task_share(spread_lookup(skewed, skewed.groupBy("key").count(), "key"))
        < 0.15
    )
    assert (
        largest_task_share(not_yet_booked(activities_df, activities_df.dropna())) < 0.15
    )


def test_hot_key_detection_skips_small_tables(spark):
    unreadable_df = spark.range(100).select(
        raise_error(lit("made-up failure")).cast("string").alias("key")
    )

    assert hot_keys(unreadable_df, "key") == []


def test_int_and_bigint_join_keys_match(spark):
    assert lookup(
        spark.range(3), spark.sql("VALUES (1), (7) AS (id)"), "id", "inner"
    ).collect() == [(1,)]


@pytest.mark.parametrize("match_nulls", [True, False])
def test_right_side_hot_key_is_salted(spark, skewed, match_nulls):
    left_df = spark.sql(
        "VALUES (NULL, 1), (NULL, 2), ('1', 3), ('absent', 4) AS (key, asker)"
    )
    skewed_keys = hot_keys(skewed, "key", more_rows_than=1000)

    salted_df = salted_lookup(left_df, skewed, "key", skewed_keys, match_nulls)

    assert len(skewed_keys) == 1
    assert_same_rows(
        to_row_dicts(salted_df),
        to_row_dicts(lookup(left_df, skewed, "key", match_nulls=match_nulls)),
    )
    assert not match_nulls or largest_task_share(salted_df) < 0.15


def test_salted_order_line_aggregation_matches_unsalted(spark, rough_dir):
    payments_df = payments_with_units(spark, rough_dir)
    skewed_keys = hot_keys(payments_df, HOT_LINE_KEY, more_rows_than=2)

    assert len(skewed_keys) > 100
    assert_same_rows(
        to_row_dicts(group_into_lines(payments_df, skewed_keys)),
        to_row_dicts(group_into_lines(payments_df)),
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (sales_reconciliation, SALES_RECONCILIATION_SQL),
        (inventory_replenishment, INVENTORY_REPLENISHMENT_SQL),
        (stream_payment_sessions, STREAM_PAYMENT_SESSIONS_SQL),
    ],
    ids=["sales", "inventory", "sessions"],
)
def test_salting_every_duplicate_key_preserves_results(
    spark, tmp_path, set_conf, monkeypatch, job, sql
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setitem(hot_keys.__kwdefaults__, "more_rows_than", 1)
    folder = write_random_tables(tmp_path, seed=5)

    assert assert_matches_sql(job(spark, folder), create_duckdb(folder), sql) > 0


@pytest.mark.parametrize(
    "job",
    [
        incremental.incremental_run,
        maintenance.product_cost_backfill,
        audits.export_quality_profile,
        audits.fee_rate_outliers,
        trading.below_cost_sales,
        estimation.missing_fee_estimate,
        associations.bought_together,
        associations.linked_orders,
    ],
    ids=lambda job: job.__name__,
)
def test_salted_job_results_match_unsalted(
    spark, data_root, set_conf, monkeypatch, job
):
    folder = str(data_root / "sf0.001")
    unsalted_rows = to_row_dicts(job(spark, folder))
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setitem(hot_keys.__kwdefaults__, "more_rows_than", 1)

    assert unsalted_rows
    assert_same_rows(to_row_dicts(job(spark, folder)), unsalted_rows)


def test_latest_per_key_partially_deduplicates_before_shuffle(skewed):
    plan = (
        get_latest_per_key(skewed, "key", ["payload"])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )

    assert plan.index("Exchange") < plan.index("Partial")


def test_aggregates_large_order_line_without_hot_key_detection(spark, data_dir):
    num_payments = 60_000
    template_df = payments_with_units(spark, data_dir).limit(1)
    padded_number = lpad(col("number").cast("string"), 5, "0")
    numbered_df = template_df.withColumn(
        "number", explode(sequence(lit(num_payments - 1), lit(0)))
    ).repartition(4)

    payments_df = numbered_df.withColumns(
        {"operation_id": padded_number, "payment_type": reverse(padded_number)}
    )
    (order_line,) = group_into_lines(payments_df).collect()

    assert order_line.operation_id.split(",") == [
        f"{number:05}" for number in range(num_payments)
    ]
    assert order_line.payment_type.split(",") == [
        f"{number:05}"[::-1] for number in range(num_payments)
    ]
