"""Group transitively linked products and orders using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    when,
)

from stallbook.operators.graph import connected_components
from stallbook.operators.joins import spread_lookup
from stallbook.sources.scratch import materialize


def find_product_families(
    sales: DataFrame, stock_home: DataFrame, stock_full: DataFrame
) -> DataFrame:
    """Group SKUs connected by shared or changed listings into families, each identified by its minimum SKU."""
    sku_listings = materialize(
        sales.select(col("sku").alias("member"), col("item_id").alias("link"))
        .union(stock_home.select("sku", "listing_id"))
        .union(stock_full.select("ml_code", "listing_id"))
        .where(isnotnull("member"))
        .distinct()
    )
    components = connected_components(sku_listings)
    # Assign each listing to its minimum SKU so that it is counted only once.
    listing_owners = (
        sku_listings.where(isnotnull("link"))
        .groupBy("link")
        .agg(F.min("member").alias("member"))
    )
    family_sizes = (
        components.join(listing_owners.groupBy("member").count(), "member", "left")
        .groupBy("label")
        .agg(
            F.min("member").alias("family_sku"),
            count("*").alias("sku_count"),
            F.sum("count").alias("listing_count"),
        )
        .fillna({"listing_count": 0})
    )
    return (
        spread_lookup(components, family_sizes, "label")
        .drop("label")
        .withColumnRenamed("member", "sku")
    )


def find_order_groups(
    activities: DataFrame, settlement: DataFrame, sales: DataFrame
) -> DataFrame:
    """Group orders connected by shared checkouts or packs, identifying each group by its minimum order ID."""
    key_columns = ["order_id", "external_reference", "pack_id"]
    order_keys = settlement.select(*key_columns).union(sales.select(*key_columns))
    order_keys = order_keys.unionByName(
        activities.select(*key_columns[:2]), allowMissingColumns=True
    ).where(isnotnull("order_id"))
    # Prefix the keys to prevent collisions between checkout references and pack IDs.
    checkout_key = concat(lit("checkout:"), "external_reference")
    pack_key = concat(lit("pack:"), "pack_id")
    has_both = isnotnull("external_reference") & isnotnull("pack_id")
    links = when(has_both, array(checkout_key, pack_key)).otherwise(
        array(coalesce(checkout_key, pack_key))
    )
    memberships = order_keys.select(
        col("order_id").alias("member"), explode(links).alias("link")
    )
    components = connected_components(materialize(memberships.distinct()))
    group_sizes = components.groupBy("label").agg(
        F.min("member").alias("group_order_id"), count("*").alias("order_count")
    )
    return (
        spread_lookup(components, group_sizes, "label")
        .drop("label")
        .withColumnRenamed("member", "order_id")
    )
