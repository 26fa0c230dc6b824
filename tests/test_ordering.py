import random
import statistics
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from stallbook.functions.money import prorate
from stallbook.operators.order_lines import CHRONOLOGICAL_ORDER
from stallbook.operators.ordering import median_per_key, with_next_event
from stallbook.plans import sales_steps
from stallbook.plans.trading import sales_history_statement
from stallbook.schemas import SALES_SCHEMA
from tests.support.example import collect_tuples
from tests.support.tables import write_tables


@pytest.fixture(autouse=True)
def many_pages(set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


def table(spark, rows, *names):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(names, row)) for row in rows])
    )


def test_statement_is_sorted_and_duplicates_are_split_across_files(spark, tmp_path):
    lines = (
        [("copied", 5)] * 200
        + [(str(index), index - 40) for index in range(100)]
        + [("ñ", 1), ("Z", 1)]
    )
    history = [
        {"operation_id": op_id, "net_received_amount": net} for op_id, net in lines
    ]

    sales_history_statement(
        spark, write_tables(tmp_path, sales_history=history), str(tmp_path)
    )

    part_tables = [
        pq.read_table(path, partitioning=None)
        for path in sorted(tmp_path.glob("statement/*/*.parquet"))
    ]
    output_columns = pa.concat_tables(part_tables).to_pydict()
    assert list(output_columns) == ["line_no", *SALES_SCHEMA.names, "running_net"]
    assert output_columns["line_no"] == list(range(1, len(lines) + 1))
    assert output_columns["running_net"] == list(
        accumulate(net for _, net in sorted(lines))
    )
    assert max(map(len, part_tables)) < 100


def test_sales_history_outputs_are_sorted(spark, data_dir):
    chronological_rows = (
        sales_steps.history_in_load_order(spark, data_dir)
        .select(*CHRONOLOGICAL_ORDER)
        .collect()
    )
    latest_first_rows = (
        sales_steps.history_newest_first(spark, data_dir)
        .select("date_created")
        .collect()
    )

    assert (chronological_rows, latest_first_rows) == (
        sorted(chronological_rows),
        sorted(latest_first_rows, reverse=True),
    )


def test_median_for_keys_spanning_partitions(spark):
    rng = random.Random(3)
    values_by_key = {
        f"key{size}": [float(rng.randrange(size)) for _ in range(size)]
        for size in (1, 2, 3, 10, 501, 2000)
    }
    values_by_key["halves"] = [1.0] * 300 + [2.0] * 300

    medians_df = median_per_key(
        table(
            spark,
            [(k, v) for k in values_by_key for v in values_by_key[k]],
            "key",
            "value",
        ),
        "key",
        "value",
    )

    expected = sorted(
        (key, len(values), statistics.median(values))
        for key, values in values_by_key.items()
    )
    assert collect_tuples(medians_df, "key", "row_count", "median") == expected


def test_next_event_within_and_across_days(spark):
    rng = random.Random(4)

    def generate_rows(count, keys):
        return [
            (rng.choice(keys), rng.randrange(-30, 30) * 28_800, index)
            for index in range(count)
        ]

    probes = generate_rows(200, "abc")
    events = generate_rows(60, "ab")
    probes_df = table(spark, probes, "key", "second", "probe")
    events_df = table(spark, events, "key", "second", "name")

    joined_df = with_next_event(probes_df, events_df, "key")

    assert [
        event and tuple(event)
        for _, event in collect_tuples(joined_df, "probe", "next_event")
    ] == [
        min(
            (
                (event_time, name)
                for event_key, event_time, name in events
                if event_key == key and event_time >= probe_time
            ),
            default=None,
        )
        for key, probe_time, _ in probes
    ]


def test_prorate_is_exact_to_four_decimal_places(spark):
    cases = [
        ("100.0000", 2, 3),
        ("-0.0001", 1, 2),
        ("0.0001", 499, 1000),
        ("99999999999999.9999", 999_999, 1_000_001),
    ]
    df = table(
        spark,
        [(Decimal(amount), *rest) for amount, *rest in cases],
        "amount",
        "part",
        "whole",
    )

    prorated_rows = df.select(
        prorate(col("amount").cast("decimal(28,4)"), col("part"), col("whole"))
    ).collect()

    for (amount, numerator, denominator), (prorated_amount,) in zip(
        cases, prorated_rows
    ):
        exact_scaled = Fraction(amount) * numerator / denominator * 10_000
        assert prorated_amount * 10_000 == int(
            exact_scaled + Fraction(1 if exact_scaled > 0 else -1, 2)
        )
