"""Reconcile a stored ledger against the order lines it is derived from."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from stallbook.functions.dates import month_start
from stallbook.functions.money import total
from stallbook.operators.joins import hot_keys, is_hot_key
from stallbook.operators.order_lines import LEDGER_AMOUNTS, build_ledger_entries
from stallbook.schemas import LEDGER_SCHEMA, MONEY, MONEY_TOTAL
from stallbook.session import get_task_count

# The ``operation_type`` of the adjustment entries added when closing the books.
ADJUSTMENT = "ledger_adjustment"
# Ledger data compresses so well that one input split holds more rows than a task can aggregate in memory.
_TASKS_PER_SPLIT = 8


def _union_stored_and_expected(sales: DataFrame, ledger: DataFrame) -> DataFrame:
    """Union the rows of `ledger`, flagged as ``stored``, with the expected entries derived from `sales`."""
    expected = build_ledger_entries(sales).select(
        *LEDGER_SCHEMA.names, lit(False).alias("stored")
    )
    return expected.union(ledger.select(*LEDGER_SCHEMA.names, lit(True)))


def find_ledger_mismatches(sales: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find where `ledger` disagrees with `sales`, by operation id list, export date and transaction type.

    Each side is reduced to the sum of its 64-bit row hashes, so titles and other details are never shuffled.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = xxhash64(*LEDGER_SCHEMA.names, *map(isnull, LEDGER_SCHEMA.names)).cast(
        "decimal(20,0)"
    )
    sides = {"stored": col("stored"), "expected": ~col("stored")}
    keys = ["operation_id", "file_date", "transaction_type"]
    counts = [
        count_if(condition).alias(f"{side}_rows") for side, condition in sides.items()
    ]
    amount = col("amount")
    sums = [
        F.sum(when(condition, amount)).cast(MONEY_TOTAL).alias(f"{side}_amount")
        for side, condition in sides.items()
    ]
    checksum_diff = F.sum(when(col("stored"), row_hash).otherwise(-row_hash)).alias(
        "difference"
    )
    finding = (
        when(col("stored_rows") == 0, "missing")
        .when(col("expected_rows") == 0, "orphan")
        .when(col("stored_rows") != col("expected_rows"), "row_count")
        .when(~col("stored_amount").eqNullSafe(col("expected_amount")), "amount")
        .when(col("difference") != 0, "details")
    )
    groups = (
        _union_stored_and_expected(sales, ledger)
        .groupBy(keys)
        .agg(*counts, *sums, checksum_diff)
    )
    return groups.select(
        *keys, finding.alias("finding"), *groups.columns[len(keys) : -1]
    ).dropna(subset="finding")


def compute_ledger_adjustments(sales: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute entries that reconcile ledger totals with `sales` per operation id list, sale date and transaction type.

    Each adjustment takes the latest export date of the rows it corrects.
    """
    signed_amount = when(col("stored"), -col("amount")).otherwise(col("amount"))
    rows = _union_stored_and_expected(sales, ledger).withColumn("owed", signed_amount)
    line_keys = ["operation_id", "date_created"]
    hot = hot_keys(sales.select(line_keys).union(ledger.select(line_keys)), line_keys)
    is_hot = is_hot_key(line_keys, hot) if hot else lit(False)
    num_partitions = _TASKS_PER_SPLIT * max(
        get_task_count(sales), get_task_count(ledger)
    )
    # Only hot keys benefit from partial aggregation before the shuffle.
    adjustments = _aggregate_differences(
        _repartition_by_line(rows.where(~is_hot), line_keys, num_partitions)
    )
    return (
        adjustments.union(_aggregate_differences(rows.where(is_hot)))
        if hot
        else adjustments
    )


def _repartition_by_line(
    rows: DataFrame, line_keys: list[str], num_partitions: int
) -> DataFrame:
    """Repartition by order line, encoding known transaction types as integers during the shuffle.

    A line's rows are adjacent and then differ in only two numeric columns, so they compress well.
    """
    known_types = lit(list(LEDGER_AMOUNTS))
    type_index = array_position(known_types, col("transaction_type"))
    unknown_type = when(type_index == 0, col("transaction_type"))
    encoded = rows.select(
        *line_keys,
        "file_date",
        unknown_type.alias("other_kind"),
        "owed",
        type_index.alias("kind"),
    )
    decoded_type = coalesce(get(known_types, col("kind").cast("int") - 1), "other_kind")
    return encoded.repartition(num_partitions, *line_keys).withColumn(
        "transaction_type", decoded_type
    )


def _aggregate_differences(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy("operation_id", "date_created", "transaction_type")
        .agg(
            total("owed", MONEY).alias("amount"), F.max("file_date").alias("file_date")
        )
        .where(col("amount") != 0)
        .withColumn("operation_type", lit(ADJUSTMENT))
        .to(LEDGER_SCHEMA)
    )


def compute_closing_totals(ledger: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Compute opening, loaded, adjustment and closing totals by table, sale month and transaction type."""
    common_cols = [month_start("date_created").alias("sale_month"), "drop_date"]
    is_adjustment = col("operation_type").eqNullSafe(ADJUSTMENT).alias("adjusts")
    rows = ledger.select(
        lit("ledger").alias("table_name"),
        *common_cols,
        "transaction_type",
        "amount",
        is_adjustment,
    ).union(
        cancelled.select(
            lit("cancelled"),
            *common_cols,
            lit("sale_amount"),
            "sale_amount",
            lit(False),
        )
    )
    origin = (
        when(isnotnull("drop_date"), "loaded")
        .when(col("adjusts"), "adjustment")
        .otherwise("opening")
    )
    aggregations = []
    for name in ("opening", "loaded", "adjustment"):
        aggregations.append(count_if(origin == name).alias(f"{name}_rows"))
        aggregations.append(
            total(when(origin == name, col("amount"))).alias(f"{name}_amount")
        )
    grouped = rows.groupBy("table_name", "sale_month", "transaction_type")
    return grouped.agg(*aggregations, total("amount").alias("closing_amount"))
