"""Tests that closing the books shuffles little more than the rows it corrects."""

import random
from datetime import date

from pyspark.sql.functions import explode, lit, sequence

from stallbook.operators.corrections import backfill_costs
from stallbook.operators.ledgers import compute_ledger_adjustments
from stallbook.operators.order_lines import LEDGER_AMOUNTS, build_ledger_entries
from stallbook.sources.scratch import materialize
from tests.support.tables import make_input_df
from tests.support.work import shuffled_bytes, stages_run


def test_ledger_adjustments_stay_within_shuffle_budget(spark):
    num_lines = 5_000
    template_df = make_input_df(
        spark,
        "sales_history",
        [{name: 7 + index for index, name in enumerate(LEDGER_AMOUNTS)}],
    )
    numbered_df = template_df.withColumn(
        "operation_id", explode(sequence(lit(1), lit(num_lines)).cast("array<string>"))
    )
    sales_df = materialize(numbered_df)
    unmatched_df = make_input_df(
        spark,
        "ledger_history",
        [{"transaction_type": txn_type, "amount": 3} for txn_type in ("tip", None)],
    )
    full_ledger_df = build_ledger_entries(sales_df).unionByName(unmatched_df)
    ledger_df = materialize(
        full_ledger_df.where(
            "operation_id != '2' OR transaction_type != 'transaction_amount'"
        )
    )

    with stages_run(spark) as stages:
        adjustments = (
            compute_ledger_adjustments(sales_df, ledger_df)
            .select("operation_id", "transaction_type", "amount")
            .collect()
        )

    assert len(adjustments) == 3 and set(adjustments) == {
        ("1", "tip", -3),
        ("1", None, -3),
        ("2", "transaction_amount", 7),
    }
    assert shuffled_bytes(stages) < 10 * 2 * num_lines * len(LEDGER_AMOUNTS)


def test_backfill_does_not_shuffle_lines_with_existing_cost(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(1)
    rows_with_cost = [
        {"item_id": "1", "product_cost": 2, "reason": rng.randbytes(2_000).hex()}
        for _ in range(100)
    ]
    sales_df = make_input_df(
        spark, "sales_history", [*rows_with_cost, {"item_id": "1"}]
    )
    costs_df = make_input_df(
        spark, "listing_costs", [{"listing_id": "1", "unit_cost": 5}]
    ).drop("snapshot_date")

    with stages_run(spark) as stages:
        result = backfill_costs(sales_df, costs_df).collect()

    assert sorted((line.product_cost, line.backfilled) for line in result) == [
        (2, False)
    ] * 100 + [(5, True)]
    assert shuffled_bytes(stages) < 40_000
