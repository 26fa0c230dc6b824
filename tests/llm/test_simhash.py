import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import collect_list, create_map, lit, spark_partition_id

from stallbook.llm import simhash
from stallbook.operators.joins import hot_keys
from stallbook.sources.scratch import ScratchFolder
from tests.llm import plain
from tests.llm.corpus import (
    row_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)


def _make_hash_cluster(seed: int, size: int, max_flips: int) -> list[int]:
    rng = random.Random(seed)
    base_hash = rng.getrandbits(64)
    flips = (rng.sample(range(64), rng.randint(0, max_flips)) for _ in range(size))
    return list({base_hash ^ sum(1 << bit for bit in bits) for bits in flips})


def _make_rows_with_duplicates():
    words = generate_text(9, 400).split()
    near_duplicates = [
        (500 - step, " ".join([*words, *generate_text(10, 4 * step).split()]))
        for step in range(25)
    ]
    exact_duplicates = [(600 + i, generate_text(11, 80)) for i in range(60)]
    return (
        make_edge_case_documents()
        + near_duplicates
        + exact_duplicates
        + [(i, generate_text(i + 20, 100)) for i in range(30)]
    )


@pytest.mark.parametrize("max_distance", [0, 3, 5])
def test_pivot_pruning_preserves_connected_components(max_distance):
    buckets = [
        _make_hash_cluster(1, 150, 7),
        _make_hash_cluster(1, 40, 5),
        _make_hash_cluster(2, 100, 40),
    ]
    fingerprints = np.array(
        [value for bucket in buckets for value in bucket], np.uint64
    )
    bucket_ids = np.repeat([7, -3, 5], list(map(len, buckets)))
    roots = simhash.link_within_buckets(fingerprints, bucket_ids, max_distance)

    expected = [
        sorted(bucket[i] for i in group)
        for bucket in buckets
        for group in plain.groups(bucket, max_distance)
    ]
    assert sorted(
        sorted(fingerprints[roots == root].tolist()) for root in set(roots)
    ) == sorted(expected)


def test_oversized_buckets_are_split_and_near_pairs_still_share_a_bucket(spark):
    fingerprints = (
        np.array(_make_hash_cluster(3, 400, 6), np.uint64).view(np.int64).tolist()
    )
    with ScratchFolder(spark) as scratch:
        bucketed_df = simhash._bucket_fingerprints(
            spark.createDataFrame(zip(fingerprints), "fingerprint long"), 3, 64, scratch
        )
        buckets = [
            set(row[1])
            for row in bucketed_df.groupBy("bucket")
            .agg(collect_list("fingerprint"))
            .collect()
        ]

    near_pairs = [
        {a, b}
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]
    assert max(map(len, buckets)) <= 64
    assert len(near_pairs) > 2 * len(fingerprints)
    assert all(any(pair <= bucket for bucket in buckets) for pair in near_pairs)


def test_groups_match_brute_force(spark):
    rows = _make_rows_with_duplicates()
    fingerprints = [plain.fingerprint(text) for _, text in rows]
    result_df = simhash.near_duplicate_groups(
        documents(spark, rows).withColumn("fingerprint", lit("x"))
    )

    expected = Counter()
    for group in plain.groups(fingerprints):
        min_doc_id = min({rows[i][0] for i in group} - {None}, default=None)
        expected.update((rows[i][0], fingerprints[i], min_doc_id) for i in group)
    assert (
        Counter(
            (doc_id, value % 2**64, component)
            for doc_id, value, component in result_df.collect()
        )
        == expected
    )
    assert (
        max(
            len({fingerprints[i] for i in group})
            for group in plain.groups(fingerprints)
        )
        > 4
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = _make_rows_with_duplicates() + [(2001, generate_text(2, 60), "de")]
    docs = documents(spark, rows).withColumns(
        {"id": lit("x"), "count": create_map(lit(1), lit(2))}
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    groups = plain.groups([plain.fingerprint(row[1]) for row in rows])
    expected_ids = [
        min({rows[i][0] for i in group} - {None}, default=None) for group in groups
    ]

    assert deduped_df.columns == docs.columns
    assert row_multiset(deduped_df, "doc_id", "lang") == Counter(
        (doc_id, "en") for doc_id in expected_ids if doc_id != 2001
    ) + Counter([(2001, "de"), (2001, "en")])


def test_large_duplicate_group_is_spread_across_partitions(
    spark, set_conf, monkeypatch
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")
    monkeypatch.setitem(hot_keys.__kwdefaults__, "more_rows_than", 100)
    rows = [(i, generate_text(min(i, 5), 30)) for i in range(1000)]

    results = (
        simhash.near_duplicate_groups(documents(spark, rows))
        .withColumn("task", spark_partition_id())
        .collect()
    )

    assert sorted((row.doc_id, row.component_id) for row in results) == [
        (doc_id, min(doc_id, 5)) for doc_id, _ in rows
    ]
    assert max(Counter(row.task for row in results).values()) < len(rows) / 4


def test_empty_corpus(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []
