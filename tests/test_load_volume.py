"""Tests for how many times a load shuffles full payment rows when no table is small enough to broadcast."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from stallbook.catalog import JOBS
from stallbook.operators import joins
from stallbook.operators.reconciliation import MatchedOperations, Reconciliation
from stallbook.plans.incremental import load_as_one_drop, load_pending_drops
from stallbook.plans.reconciliation_sql import SALES_RECONCILIATION_SQL
from stallbook.sources.books import Warehouse
from stallbook.sources.inputs import InputTables
from stallbook.sources.scratch import ScratchFolder
from tests.support.compare import assert_matches_sql, create_duckdb
from tests.support.example import collect_tuples
from tests.support.scrambled import write_random_tables
from tests.support.tables import payment, write_tables
from tests.support.work import shuffled_bytes, stages_run

PAYMENTS, TITLE_BYTES = 200, 20_000
TOTAL_TITLE_BYTES = PAYMENTS * TITLE_BYTES


@pytest.fixture
def inputs(spark, tmp_path, set_conf):
    """Build synthetic payments whose random titles dominate the shuffle size. Half look up their units by pack ID."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(1)
    ids = [str(index) for index in range(PAYMENTS)]
    tables = {
        "activities": [
            payment(op_id, op_id, reason=rng.randbytes(TITLE_BYTES // 2).hex())
            for op_id in ids
        ],
        "settlement": [
            {"source_id": op_id, "pack_id": f"pack {op_id}", "transaction_amount": 120}
            for op_id in ids
        ],
        "sales_report": [
            {"sale_no": f"pack {op_id}" if int(op_id) % 2 else op_id, "units": 3}
            for op_id in ids
        ],
        "listing_costs": [{"listing_id": "100", "unit_cost": 5}],
        "sales_history": [{"external_reference": "0"}],
    }
    return InputTables(spark, write_tables(tmp_path / "inputs", **tables))


def test_deduplication_and_settlement_join_share_one_shuffle(spark, inputs):
    with stages_run(spark) as stages:
        matched = MatchedOperations.of(
            inputs.activities, inputs.settlement, ScratchFolder(spark)
        )

    assert (
        collect_tuples(matched.operations, "transaction_amount") == [(120,)] * PAYMENTS
    )
    assert shuffled_bytes(stages) < 1.5 * TOTAL_TITLE_BYTES


def test_units_lookup_and_line_aggregation_share_one_shuffle_after_shipping(
    spark, inputs
):
    reconciliation = Reconciliation.of(
        inputs.activities, inputs.settlement, inputs.sales_report, ScratchFolder(spark)
    )

    with stages_run(spark) as stages:
        lines = reconciliation.uncosted_lines().collect()

    assert [line.quantity for line in lines] == [3] * PAYMENTS
    assert shuffled_bytes(stages) < 2.5 * TOTAL_TITLE_BYTES


@pytest.mark.parametrize("load", [load_as_one_drop, load_pending_drops])
def test_filtering_booked_checkouts_shuffles_only_keys(spark, inputs, output, load):
    warehouse = Warehouse(spark, output).open_with(inputs.opening_sales)

    with stages_run(spark) as stages:
        load(warehouse, inputs)

    assert collect_tuples(warehouse.sales(), "quantity") == [(1,)] + [(3,)] * (
        PAYMENTS - 1
    )
    # Allow five shuffles: by export, operation, checkout, order and listing.
    assert shuffled_bytes(stages) < 5.5 * TOTAL_TITLE_BYTES


def test_task_count_scales_with_row_count_to_bound_memory(spark, inputs, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 20)

    reconciliation = Reconciliation.of(
        inputs.activities, inputs.settlement, inputs.sales_report, ScratchFolder(spark)
    )
    lines_per_task = Counter(
        reconciliation.uncosted_lines().select(spark_partition_id()).collect()
    )

    assert len(reconciliation.matched.operations.inputFiles()) == 2 * PAYMENTS / 20
    assert len(lines_per_task) == PAYMENTS / 20
    assert lines_per_task.total() == PAYMENTS


@pytest.mark.parametrize("match_nulls", [True, False])
def test_lookup_in_place_preserves_duplicates_nulls_and_hot_keys(
    spark, set_conf, match_nulls
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    left_df = spark.sql(
        "VALUES ('a', 1), ('a', 1), ('a', 2), ('b', 3), (NULL, 4), ('c', 5) AS (key, line)"
    )
    lookup_df = spark.sql(
        "VALUES ('a', 7), ('a', 7), ('b', 8), ('b', NULL), (NULL, 9) AS (key, value)"
    )
    partitioned = joins.PartitionedRows(joins.with_partition_key(left_df, "line"), 9)
    hot_keys = joins.hot_keys(left_df, "key", more_rows_than=2)

    joined_df = joins.lookup_in_place(
        partitioned.rows, lookup_df, "key", partitioned, match_nulls, hot_keys
    ).drop(joins.PLACE)

    assert len(hot_keys) == 1
    assert Counter(joined_df.collect()) == Counter(
        joins.lookup(left_df, lookup_df, "key", match_nulls=match_nulls).collect()
    )


def test_reconciliation_without_broadcasts_matches_sql(spark, tmp_path, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    folder = write_random_tables(tmp_path, seed=5)

    lines_df = JOBS["sales_reconciliation"](spark, folder)

    assert (
        assert_matches_sql(lines_df, create_duckdb(folder), SALES_RECONCILIATION_SQL)
        > 0
    )


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        # Three shuffles: by export, operation and line.
        ("appended_failures", 3),
        ("incremental_run", 3),
        ("inventory_after_load", 3),
        ("sales_reconciliation", 3),
        ("uncosted_lines", 3),
        ("payment_lists", 3),
        ("line_costs", 3),
        # Allow one more shuffle, by the ledger's partition date.
        ("sales_ledger", 4),
    ],
)
def test_shipping_and_cost_lookups_do_not_shuffle_payments(
    spark, inputs, job, shuffles
):
    with stages_run(spark) as stages:
        JOBS[job](spark, inputs.folder).collect()

    assert (
        TOTAL_TITLE_BYTES
        < shuffled_bytes(stages)
        < (shuffles + 0.5) * TOTAL_TITLE_BYTES
    )


def test_stream_materializes_payments_with_zstd_compression(spark, inputs, monkeypatch):
    original_materialize = ScratchFolder.materialize
    codecs = set()

    def materialize_and_record_codecs(*args, **kwargs):
        materialized_df = original_materialize(*args, **kwargs)
        if "reason" in materialized_df.columns:
            footers = [pq.read_metadata(path) for path in materialized_df.inputFiles()]
            codecs.update(
                footer.row_group(0).column(0).compression
                for footer in footers
                if footer.num_rows
            )
        return materialized_df

    monkeypatch.setattr(ScratchFolder, "materialize", materialize_and_record_codecs)

    assert JOBS["stream_incremental_run"](spark, inputs.folder).count() == PAYMENTS - 1
    assert codecs == {"ZSTD"}
