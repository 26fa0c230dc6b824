"""Jobs for market basket analysis and for grouping related products and orders."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.operators import baskets
from stallbook.reports import linkage
from stallbook.sources.inputs import InputTables


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each SKU, return the five SKUs most often bought in the same pack."""
    return baskets.find_top_partners(InputTables(spark, data_dir).sales_history)


def frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of two to four SKUs that occur in at least three packs, as candidates for bundle listings."""
    return baskets.find_frequent_itemsets(InputTables(spark, data_dir).sales_history)


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each product's variants and relistings so they can be planned together."""
    inputs = InputTables(spark, data_dir)
    return linkage.find_product_families(
        inputs.sales_history, inputs.stock_home, inputs.stock_full
    )


def linked_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of orders that must be reconciled or reloaded together."""
    inputs = InputTables(spark, data_dir)
    return linkage.find_order_groups(
        inputs.activities, inputs.settlement, inputs.sales_history
    )
