import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id, xxhash64

from stallbook.llm import repeated_passages, suffix_sort
from stallbook.sources.scratch import ScratchFolder
from tests.llm import plain
from tests.llm.corpus import (
    row_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)


def _expected_spans(rows, min_length):
    distinct_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0]))
    return dict(
        zip(
            distinct_rows,
            plain.repeated_spans(
                [(text or "").encode() for _, text in distinct_rows], min_length
            ),
        )
    )


def _collect_spans(df):
    return Counter(
        (row.doc_id, row.text, *map(tuple, row.repeated_spans)) for row in df.collect()
    )


@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"ab" * 9, b"\0" * 11, b"\xff"]), min_size=1
    ).map(b"".join),
    st.integers(1, 60),
    st.integers(1, 30),
)
@settings(deadline=None)
def test_suffixes_are_sorted_to_requested_depth(text, depth, block_size):
    order = suffix_sort.sort_suffixes(
        suffix_sort.q_grams(np.frombuffer(text, np.uint8)), depth, block_size
    ).tolist()

    prefixes = [text[start : start + depth].ljust(depth, b"\0") for start in order]
    assert sorted(order) == list(range(len(text)))
    assert prefixes == sorted(prefixes)


def test_spans_match_brute_force(spark):
    passage = generate_text(50, 70)
    ascii_text = generate_text(51, 60).replace("é", "u")
    rows = make_edge_case_documents() + [
        (1, f"{generate_text(52, 30)} {passage} {generate_text(53, 30)} {passage}"),
        (0, passage[40:]),
        (3, "x" * 700),
        (4, "ab" * 200),
        (5, ascii_text),
        (6, f"<{ascii_text[:99]}>"),
        (7, f"<{ascii_text[101:201]}>"),
        # The two halves of a passage are adjacent but separated by a document boundary.
        (8, ascii_text[:60]),
        (9, ascii_text[60:120]),
        (None, passage),
        *[
            (
                100 + i,
                f"{generate_text(i + 60, 25)} {passage} {generate_text(i + 99, 25)}",
            )
            for i in range(30)
        ],
    ]
    docs = documents(spark, rows).withColumns(
        {"id": lit("x"), "repeated_spans": lit(0)}
    )
    expected = _expected_spans(rows, 100)

    assert expected[6, f"<{ascii_text[:99]}>"] == [] and expected[
        7, f"<{ascii_text[101:201]}>"
    ] == [(1, 101)]
    assert _collect_spans(repeated_passages.with_repeated_spans(docs)) == Counter(
        (*row, *expected[row]) for row in rows
    )


@pytest.mark.parametrize("length, bucket_size", [(17, 1), (56, 2)])
def test_splitting_oversized_buckets_preserves_spans(spark, length, bucket_size):
    rng = random.Random(length)
    fragments = [
        "".join(rng.choices("ab", k=rng.randint(1, length))) for _ in range(12)
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 14)))) for i in range(80)
    ]
    result_df = repeated_passages.with_repeated_spans(
        documents(spark, rows), length, bucket_size
    )

    assert _collect_spans(result_df) == Counter(
        (*row, *spans) for row, spans in _expected_spans(rows, length).items()
    )


def test_frequent_anchor_is_split_across_buckets(spark):
    rows = [
        (0, b"%04d" % i + b"a common passage" + b"%04d" % i, 4, i, 0, 0)
        for i in range(500)
    ]
    segments_df = spark.createDataFrame(rows, repeated_passages._SEGMENT_SCHEMA)
    with ScratchFolder(spark) as scratch:
        bucket_sizes_df = (
            repeated_passages._split_oversized_buckets(segments_df, 20, 10, scratch)
            .groupBy("bucket")
            .count()
        )

        assert bucket_sizes_df.agg(F.max("count")).first()[0] <= 10


def test_skewed_anchors_are_spread_across_partitions(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")
    # A third of the anchors share one hot key, 100 form pairs, and the rest are unique.
    bucket = xxhash64(
        expr("CASE WHEN id < 20000 THEN -1 WHEN id < 20100 THEN id DIV 2 ELSE id END")
    )
    anchors_df = spark.range(60_000).select("id", bucket.alias("bucket"))

    result_df = repeated_passages._filter_to_shared_buckets(
        anchors_df, anchors_df.groupBy("bucket").count().where("count > 1")
    )
    ids, partition_ids = (
        result_df.select("id", spark_partition_id()).toArrow().to_pydict().values()
    )

    assert sorted(ids) == list(range(20_100))
    assert max(Counter(partition_ids).values()) < len(ids) / 5


def test_removal_leaves_valid_utf8_and_drops_emptied_documents(spark):
    passage = generate_text(70, 50)
    # The multibyte characters around the passage share a byte with those in the first document, so the span starts and ends mid-character.
    rows = [
        (1, f"é{passage}é"),
        (2, f"before ĩ{passage}è after"),
        (3, passage),
        (4, None),
        (5, ""),
        (6, "short"),
    ]
    cleaned_df = repeated_passages.remove_repeated_passages(documents(spark, rows))

    assert cleaned_df.columns == ["doc_id", "text", "lang"]
    assert row_multiset(cleaned_df, "doc_id", "text") == Counter(
        [rows[0], (2, "before  after"), *rows[3:]]
    )


def test_empty_corpus(spark):
    assert repeated_passages.with_repeated_spans(documents(spark, [])).collect() == []
