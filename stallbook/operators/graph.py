"""Connected components by randomised contraction (based on Bögeholz, Brand and Todor, ICDE 2020)."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, struct, xxhash64

from stallbook.operators.joins import HotKeys, hot_keys, lookup, spread_lookup
from stallbook.sources.scratch import ScratchFolder, materialize


def connected_components(memberships: DataFrame) -> DataFrame:
    """Assign each ``member`` a component ``label`` shared by all members transitively connected through ``link``.

    Null links create no edges. Each iteration merges every member into the lowest-ranked member it shares a link
    with, using a pseudo-random ranking. A link of any size contracts in one iteration and a path roughly halves, so
    the number of iterations is logarithmic and each processes less data. The only per-key aggregates are count and
    min, which are partially aggregated before the shuffle. Joins on very large links and components are salted.
    The result is materialized.
    """
    with ScratchFolder(memberships.sparkSession) as scratch:
        linked = memberships.where(isnotnull("link"))
        edges = scratch.materialize(
            _build_edges(linked, hot_keys(linked, "link"), seed=0)
        )
        label_maps = [
            materialize(
                _min_neighbor_labels(
                    edges.union(memberships.select("member", _rank(seed=0)))
                )
            )
        ]
        while True:
            # Merge links with the same lowest-ranked member. Each ranking is used for two iterations so that
            # high-degree members are contracted as well.
            linked = edges.select("member", "first.member").toDF("member", "link")
            hot = hot_keys(linked, "member", "link")
            merged = lookup(
                linked, label_maps[-1], "member", "inner", hot=hot
            ).selectExpr("label AS member", "link")
            edges = scratch.materialize(
                _build_edges(merged.distinct(), hot, seed=len(label_maps) // 2)
            )
            if edges.isEmpty():
                break
            label_maps.append(_min_neighbor_labels(edges))

        if len(label_maps) == 1:
            return label_maps[0]
        # Propagate labels from the smallest table back to the largest, so that the largest is joined only once.
        return materialize(reduce(_propagate_labels, reversed(label_maps)))


def _rank(seed: int) -> Column:
    return struct(xxhash64(lit(seed), "member").alias("rank"), "member")


def _build_edges(memberships: DataFrame, hot: HotKeys, seed: int) -> DataFrame:
    """Build an edge from each ``member`` to its link's lowest-ranked member (``first``), skipping singleton links."""
    links = memberships.groupBy("link").agg(
        F.min(_rank(seed)).alias("first"), count("*").alias("members")
    )
    return lookup(
        memberships, links.where(col("members") > 1), "link", "inner", hot=hot
    ).select("member", "first")


def _min_neighbor_labels(edges: DataFrame) -> DataFrame:
    return edges.groupBy("member").agg(F.min("first")["member"].alias("label"))


def _propagate_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    label_map = later.select(col("member").alias("label"), col("label").alias("onward"))
    return spread_lookup(earlier, label_map, "label").select(
        "member", coalesce("onward", "label").alias("label")
    )
