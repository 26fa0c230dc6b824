from collections import Counter

import pytest
from pyspark.sql.functions import lit

from stallbook.llm import decontamination, frames
from tests.llm import plain
from tests.llm.corpus import (
    row_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)

# These benchmark items are synthetic test data.
QUESTION = "Which of the nine rivers reaches the sea first in a dry year?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION.upper()),
    (9, generate_text(5, 30)),
    (3, "Two words"),
    (None, "an item without a name"),
    (4, None),
    (5, "?!"),
]
ROWS = [
    (
        1,
        f"Before. WHICH of the nine, rivers... reaches the sea first in -- after {generate_text(6, 20)}",
    ),
    (2, "which of the nine rivers reaches the sea first"),
    (3, "in a dry year"),
    (4, f"{generate_text(5, 30)}\n{QUESTION} {QUESTION}"),
    (5, "Here is an item without a name, naïvely."),
]


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(
        BENCHMARK_ITEMS + BENCHMARK_ITEMS[:1], "item_id long, text string"
    )


@pytest.mark.parametrize("part_bytes", [decontamination.PART_BYTES, 250])
def test_benchmark_hits_match_brute_force(spark, benchmark, part_bytes):
    rows = ROWS + make_edge_case_documents()
    docs = documents(spark, rows, partitions=1).withColumn("n_hit", lit("x"))
    actual = decontamination.with_benchmark_hits(
        docs, benchmark, part_bytes=part_bytes
    ).collect()
    expected = plain.find_benchmark_overlaps(
        [text for _, text in rows], BENCHMARK_ITEMS
    )

    assert [hits[1:] for hits in expected[:3]] == [(10, ("10", "9")), (0, ()), (0, ())]
    assert Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in actual
    ) == Counter((doc_id, *hits) for (doc_id, _), hits in zip(rows, expected))


def test_removes_contaminated_documents_or_spans(spark, benchmark):
    docs = documents(spark, [ROWS[0], ROWS[1], ROWS[4], (6, None)])

    assert row_multiset(
        decontamination.decontaminate(docs, benchmark), "doc_id", "text"
    ) == Counter([ROWS[1], (6, None)])
    assert row_multiset(
        decontamination.decontaminate(docs, benchmark, remove="spans"), "doc_id", "text"
    ) == Counter(
        [
            (1, f"Before.  -- after {generate_text(6, 20)}"),
            ROWS[1],
            (5, "Here is , naïvely."),
            (6, None),
        ]
    )


def test_handles_empty_inputs(spark, benchmark):
    assert decontamination.decontaminate(
        documents(spark, ROWS), benchmark.limit(0)
    ).count() == len(ROWS)
    assert (
        decontamination.with_benchmark_hits(documents(spark, []), benchmark).collect()
        == []
    )


def test_collect_in_parts_limits_part_size_and_returns_all_rows(spark):
    parts = [
        part["id"].to_pylist()
        for part in frames.collect_in_parts(spark.range(60), lit(10), 300)
    ]

    assert max(map(len, parts)) <= 30
    assert sorted(row_id for part in parts for row_id in part) == list(range(60))
