"""Deduplicate overlapping exports and select the latest records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, row_number

from stallbook.operators.joins import Keys, to_key_list

# Metadata columns that record where a row came from.
LINEAGE_COLUMNS = ("row_no", "source_file", "file_date", "drop_date")
# Sort columns that order exported rows from oldest to newest.
EXPORT_ORDER = ("file_date", "source_file", "row_no")


def get_drop_key_columns(rows: DataFrame) -> list[str]:
    """Return ``["drop_date"]`` if the column exists, else ``[]``, so rows are only matched within their own drop."""
    return ["drop_date"] if "drop_date" in rows.columns else []


def get_data_columns(rows: DataFrame) -> list[str]:
    """Return all column names except the lineage columns."""
    return [name for name in rows.columns if name not in LINEAGE_COLUMNS]


def deduplicate_exports(rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the distinct rows across exports, keeping only the data columns and any `within` columns."""
    return rows.selectExpr(*get_data_columns(rows), *within).distinct()


def merge_repeats(rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate like `deduplicate_exports`, also keeping each row's latest ``file_date``."""
    return rows.groupBy(*get_data_columns(rows), *within).agg(
        F.max("file_date").alias("file_date")
    )


def top_n_per_key(
    rows: DataFrame, keys: Keys, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per key, with a 1-based row number in ``place``.

    Spark applies the limit before the shuffle, so each map task emits at most `n` rows even for a hot key.
    """
    window = Window.partitionBy(*to_key_list(keys)).orderBy(*order_by)
    top_rows = rows.withColumn("place", row_number().over(window)).where(
        col("place") <= n
    )
    return top_rows.withColumn("place", col("place").cast("long"))


def get_latest_per_key(
    rows: DataFrame, keys: Keys, order_by: Sequence[str] = EXPORT_ORDER
) -> DataFrame:
    """Return the latest row per key according to `order_by`. Null keys form a single group."""
    return top_n_per_key(rows, keys, [desc(name) for name in order_by], 1).drop("place")


def get_current_sales(sales_report: DataFrame) -> DataFrame:
    """Return the latest sales report row for each non-null ``sale_no``."""
    return get_latest_per_key(sales_report.where(isnotnull("sale_no")), "sale_no")
