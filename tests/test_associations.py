import random
from collections import defaultdict
from operator import itemgetter

import pyarrow as pa
import pytest

from stallbook.operators import baskets
from stallbook.operators.graph import connected_components
from stallbook.plans import associations
from stallbook.plans.associations_sql import BOUGHT_TOGETHER_SQL, FREQUENT_BUNDLES_SQL
from stallbook.sources.inputs import InputTables
from tests.support.compare import assert_matches_sql, create_duckdb
from tests.support.example import collect_tuples
from tests.support.tables import read_rows, write_tables


def find_reference_components(edges):
    """Yield the members and links of each connected component using an in-memory graph traversal."""
    links_by_member = defaultdict(set)
    members_by_link = defaultdict(set)
    for member, link in edges:
        if member is not None:
            links_by_member[member] |= {link} - {None}
            members_by_link[link].add(member)
    while links_by_member:
        members = set()
        links = set()
        to_visit = [next(iter(links_by_member))]
        while to_visit:
            members.add(member := to_visit.pop())
            for link in links_by_member.pop(member, set()) - links:
                links.add(link)
                to_visit += members_by_link[link]
        yield members, links


def test_connected_components_handles_chains_stars_and_isolated_nodes(spark):
    chain_edges = [
        (f"c{i + offset:03}", f"link{i}") for i in range(60) for offset in (0, 1)
    ]
    star_edges = [(f"h{i}", "c000") for i in range(500)]
    edges = [
        *chain_edges,
        *chain_edges,
        *star_edges,
        ("h7", "tail"),
        ("end", "tail"),
        ("loner", None),
        ("", None),
        ("own", "own"),
    ]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["member", "link"]))

    components = defaultdict(list)
    for member, label in connected_components(edges_df).collect():
        components[label].append(member)

    assert sorted(map(sorted, components.values())) == sorted(
        sorted(members) for members, _ in find_reference_components(edges)
    )


@pytest.fixture(scope="module", params=["sparse", "rough"])
def linked_dir(request, rough_dir, tmp_path_factory):
    """Return an input directory. The sparse variant samples all IDs from one small pool, including "" and null."""
    if request.param == "rough":
        return rough_dir
    rng = random.Random(8)
    id_pool = [*[None] * 60, *[""] * 5, "ñ", "～", "🛒", *map(str, range(150))]

    def generate_rows(*columns):
        return [
            {column: rng.choice(id_pool) for column in columns} for _ in range(60)
        ] * 2

    return write_tables(
        tmp_path_factory.mktemp("sparse"),
        activities=generate_rows("order_id", "external_reference"),
        settlement=generate_rows("order_id", "external_reference", "pack_id"),
        sales_history=generate_rows(
            "order_id", "external_reference", "pack_id", "sku", "item_id"
        ),
        stock_home=generate_rows("sku", "listing_id"),
        stock_full=generate_rows("ml_code", "listing_id"),
    )


def test_product_families(spark, linked_dir):
    edge_getters = {
        "sales_history": itemgetter("sku", "item_id"),
        "stock_home": itemgetter("sku", "listing_id"),
        "stock_full": itemgetter("ml_code", "listing_id"),
    }
    components = find_reference_components(
        get_edge(row)
        for name, get_edge in edge_getters.items()
        for row in read_rows(linked_dir, name)
    )

    families_df = associations.product_families(spark, linked_dir)

    assert collect_tuples(
        families_df, "sku", "family_sku", "sku_count", "listing_count"
    ) == sorted(
        (sku, min(skus), len(skus), len(listings))
        for skus, listings in components
        for sku in skus
    )


def test_linked_orders(spark, linked_dir):
    components = find_reference_components(
        (
            row["order_id"],
            None if row.get(link_column) is None else (link_column, row[link_column]),
        )
        for name in ("activities", "settlement", "sales_history")
        for row in read_rows(linked_dir, name)
        for link_column in ("external_reference", "pack_id")
    )

    linked_orders_df = associations.linked_orders(spark, linked_dir)

    assert collect_tuples(
        linked_orders_df, "order_id", "group_order_id", "order_count"
    ) == sorted(
        (order, min(orders), len(orders))
        for orders, _ in components
        for order in orders
    )


def packs_to_sales_history(packs):
    return [
        {"pack_id": str(pack_id), "sku": f"S{sku:05}"}
        for pack_id, skus in enumerate(packs)
        for sku in skus
    ]


@pytest.fixture(scope="module")
def mixed_packs(tmp_path_factory):
    rng = random.Random(5)
    packs = [
        rng.choices(range(60), k=size)
        for size in [40, 30, 25, 25, *[9] * 8, *[3] * 40, 1, 1]
    ]
    null_key_rows = [{"pack_id": "0", "sku": None}, {"pack_id": None, "sku": "S00001"}]
    return write_tables(
        tmp_path_factory.mktemp("packs"),
        sales_history=packs_to_sales_history(packs) + null_key_rows,
    )


@pytest.mark.parametrize("wide_pack", [4, 26])
def test_top_partners_match_reference_sql_for_wide_packs(spark, mixed_packs, wide_pack):
    partners_df = baskets.find_top_partners(
        InputTables(spark, mixed_packs).sales_history, wide_pack=wide_pack
    )

    assert_matches_sql(partners_df, create_duckdb(mixed_packs), BOUGHT_TOGETHER_SQL)


def test_frequent_itemsets_match_reference_sql_for_wide_packs(spark, mixed_packs):
    bundles_df = baskets.find_frequent_itemsets(
        InputTables(spark, mixed_packs).sales_history, wide_pack=4
    )

    assert_matches_sql(bundles_df, create_duckdb(mixed_packs), FREQUENT_BUNDLES_SQL)
    assert not bundles_df.where("sku_count = 4").isEmpty()


def test_scales_to_packs_with_a_billion_pairs(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        sales_history=packs_to_sales_history(
            [range(30_000), range(30_000), [20_000, 29_999]]
        ),
    )

    partners_df = associations.bought_together(spark, input_dir).where("sku = 'S29999'")

    assert [
        row[1:]
        for row in collect_tuples(partners_df, "place", "partner_sku", "packs_together")
    ] == [
        ("S20000", 3),
        *[(f"S0000{i}", 2) for i in range(4)],
    ]
    bundles_df = associations.frequent_bundles(spark, input_dir)
    assert collect_tuples(bundles_df, "sku_1", "sku_2", "pack_count") == [
        ("S20000", "S29999", 3)
    ]
