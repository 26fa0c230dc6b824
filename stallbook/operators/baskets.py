"""Market basket analysis with exact co-occurrence counts for packs of any size.

A pack of n SKUs produces O(n^2) pairs. Up to `WIDE_PACK_THRESHOLD` SKUs, this expands the input by a bounded factor.
For wider packs, such as a wholesale order or a pack id that many sales share by mistake, the search is pruned to
candidates that can affect the result.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from stallbook.operators.joins import hot_keys, lookup
from stallbook.operators.repeats import top_n_per_key
from stallbook.sources.scratch import materialize

WIDE_PACK_THRESHOLD = 64


def pack_contents(sales: DataFrame) -> DataFrame:
    """Return the distinct SKUs in each pack, with their count as ``pack_size``."""
    contents = sales.select("pack_id", "sku").dropna().distinct()
    sizes = contents.groupBy("pack_id").agg(count("*").alias("pack_size"))
    return materialize(
        lookup(contents, sizes, "pack_id", "inner", hot=hot_keys(sales, "pack_id"))
    )


def find_top_partners(
    sales: DataFrame, top_n: int = 5, wide_pack: int = WIDE_PACK_THRESHOLD
) -> DataFrame:
    """Return each SKU's `top_n` most frequently co-purchased SKUs, with confidence and lift."""
    contents = pack_contents(sales)
    has_wide_packs = not contents.where(col("pack_size") > wide_pack).isEmpty()
    pair_counts = (
        _count_candidate_pairs(contents, top_n, wide_pack)
        if has_wide_packs
        else _count_pairs(contents)
    )
    top_pairs = top_n_per_key(
        pair_counts, "sku", [desc("packs_together"), "partner_sku"], top_n
    )

    support = contents.groupBy("sku").agg(count("*").alias("packs"))
    top_pairs = lookup(
        lookup(top_pairs, support, "sku"),
        support.toDF("partner_sku", "partner_packs"),
        "partner_sku",
    )
    confidence = col("packs_together") / col("packs")
    partner_share = (
        col("partner_packs") / contents.agg(count_distinct("pack_id")).scalar()
    )
    lift = confidence / partner_share
    metrics = confidence.alias("confidence"), lift.alias("lift")
    return top_pairs.select("sku", "place", "partner_sku", "packs_together", *metrics)


def _count_pairs(contents: DataFrame) -> DataFrame:
    multi_sku_packs = contents.where(col("pack_size") > 1).select("pack_id", "sku")
    return (
        lookup(
            multi_sku_packs,
            multi_sku_packs.withColumnRenamed("sku", "partner_sku"),
            "pack_id",
            "inner",
        )
        .where(col("sku") != col("partner_sku"))
        .groupBy("sku", "partner_sku")
        .agg(count("*").alias("packs_together"))
    )


def _count_candidate_pairs(
    contents: DataFrame, top_n: int, wide_pack: int
) -> DataFrame:
    """Return pair counts that are exact for each SKU's top partners and lower bounds for the rest.

    SKUs that occur in the same wide packs form an equivalence class (``kind``). Wide packs are counted per pair of
    classes, so the cost of a huge pack depends only on the few classes in it. A top partner either shares a narrow
    pack with the SKU or ranks among the top on wide packs alone.
    """
    is_wide = col("pack_size") > wide_pack
    wide = contents.where(is_wide)
    narrow = contents.where(~is_wide)
    # A 128-bit hash identifies a set of packs of any size.
    digest = concat_ws(
        "/", *[bit_xor(xxhash64(lit(seed), "pack_id")) for seed in range(2)]
    )
    classes = materialize(wide.groupBy("sku").agg(digest.alias("kind")))
    # Keep one extra SKU per class because self-pairs are removed later.
    first_skus = materialize(top_n_per_key(classes, "kind", ["sku"], top_n + 1))
    representatives = lookup(
        wide, first_skus.where("place = 1"), "sku", "inner"
    ).select("pack_id", "kind", "sku")
    class_pair_counts = materialize(_count_in_blocks(representatives, wide_pack))

    ordering = [desc("in_wide"), "partner_sku"]
    top_classes = top_n_per_key(class_pair_counts, "kind", ordering, top_n + 1).drop(
        "place", "partner_sku"
    )
    members = first_skus.select(
        col("kind").alias("partner_kind"), col("sku").alias("partner_sku")
    )
    top_partners = top_n_per_key(
        lookup(top_classes, members, "partner_kind", "inner"),
        "kind",
        ordering,
        top_n + 1,
    )
    wide_pairs = lookup(classes, top_partners, "kind", "inner").select(
        "sku", "partner_sku", "in_wide"
    )

    pairs = lookup(
        lookup(_count_pairs(narrow), classes, "sku"),
        classes.toDF("partner_sku", "partner_kind"),
        "partner_sku",
    )
    pairs = lookup(
        pairs, class_pair_counts.drop("partner_sku"), ["kind", "partner_kind"]
    ).fillna({"in_wide": 0})
    return (
        pairs.select(
            "sku",
            "partner_sku",
            (col("packs_together") + col("in_wide")).alias("packs_together"),
        )
        .union(wide_pairs.where(col("sku") != col("partner_sku")))
        .groupBy("sku", "partner_sku")
        .agg(F.max("packs_together").alias("packs_together"))
    )


def _count_in_blocks(representatives: DataFrame, block_size: int) -> DataFrame:
    """Count shared packs per class pair as ``in_wide``, splitting packs into blocks to spread the join across tasks."""
    block_counts = representatives.groupBy("pack_id").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    representatives = lookup(representatives, block_counts, "pack_id", "inner")
    left = representatives.select(
        "pack_id", "kind", pmod(xxhash64("kind"), "blocks").alias("block")
    )
    right = representatives.select(
        "pack_id", "kind", "sku", explode(sequence(lit(0), col("blocks") - 1))
    )
    pairs = lookup(
        left,
        right.toDF("pack_id", "partner_kind", "partner_sku", "block"),
        ["pack_id", "block"],
        "inner",
    )
    return pairs.groupBy("kind", "partner_kind", "partner_sku").agg(
        count("*").alias("in_wide")
    )


def find_frequent_itemsets(
    sales: DataFrame,
    min_support: int = 3,
    max_size: int = 4,
    wide_pack: int = WIDE_PACK_THRESHOLD,
) -> DataFrame:
    """Return all itemsets of 2 to `max_size` SKUs that occur in at least `min_support` packs, with items sorted.

    Itemsets are extended one SKU at a time, Apriori-style, by joining two frequent itemsets from the same pack that
    differ only in their last item.
    """
    sku_cols = [f"sku_{position}" for position in range(1, max_size + 1)]
    contents = (
        pack_contents(sales)
        .where(col("pack_size") > 1)
        .withColumnRenamed("sku", sku_cols[0])
    )
    has_wide_packs = not contents.where(col("pack_size") > wide_pack).isEmpty()

    occurrences, results = contents, []
    for size in range(1, max_size + 1):
        item_cols = sku_cols[:size]
        frequent = occurrences.groupBy(*item_cols).agg(count("*").alias("pack_count"))
        frequent = frequent.where(col("pack_count") >= min_support)
        if size < max_size:
            counted = materialize(lookup(occurrences, frequent, item_cols, "inner"))
            frequent = counted.select(*item_cols, "pack_count").distinct()
            occurrences = counted.drop("pack_count")
            if has_wide_packs:
                occurrences = _extend_itemsets_pruned(
                    occurrences, item_cols, sku_cols[size], min_support, wide_pack
                )
            else:
                occurrences = _extend_itemsets(
                    occurrences, occurrences, item_cols, sku_cols[size]
                )
        padding = [lit(None).cast("string").alias(name) for name in sku_cols[size:]]
        results.append(
            frequent.select(
                *item_cols,
                *padding,
                lit(size).cast("long").alias("sku_count"),
                "pack_count",
            )
        )
    return reduce(DataFrame.union, results[1:])


def _extend_itemsets(
    itemsets: DataFrame, occurrences: DataFrame, item_cols: list[str], new_col: str
) -> DataFrame:
    *prefix, last_col = item_cols
    extensions = occurrences.select("pack_id", *prefix, col(last_col).alias(new_col))
    return lookup(itemsets, extensions, ["pack_id", *prefix], "inner").where(
        col(last_col) < col(new_col)
    )


def _extend_itemsets_pruned(
    occurrences: DataFrame,
    item_cols: list[str],
    new_col: str,
    min_support: int,
    wide_pack: int,
) -> DataFrame:
    """Extend itemsets like `_extend_itemsets`, but skip candidate generation for each itemset's widest packs.

    A frequent itemset occurs in at least `min_support` packs, so up to ``min_support - 1`` wide packs can be deferred
    without missing one. Deferred packs are only checked for candidates generated from the itemset's other packs.
    """
    *prefix, last_col = item_cols
    wide = occurrences.where(col("pack_size") > wide_pack)
    deferred = top_n_per_key(
        wide, item_cols, [desc("pack_size"), "pack_id"], min_support - 1
    ).drop("place")
    candidates = _extend_itemsets(
        lookup(occurrences, deferred, ["pack_id", *item_cols], "left_anti"),
        occurrences,
        item_cols,
        new_col,
    )
    candidates = materialize(candidates)
    probes = lookup(
        candidates.select(*item_cols, new_col).distinct(), deferred, item_cols, "inner"
    )
    matched = lookup(
        probes,
        occurrences.withColumnRenamed(last_col, new_col),
        ["pack_id", *prefix, new_col],
        "left_semi",
    )
    return candidates.unionByName(matched)
