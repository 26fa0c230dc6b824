from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from stallbook.sources.scratch import ScratchFolder
from tests.llm.corpus import documents, make_edge_case_documents, generate_text

LEAK = generate_text(900, 25)
PASSAGE = generate_text(901, 60)


@pytest.fixture
def tables(spark, tmp_path):
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def _make_documents(spark, rows):
    extra_cols = {
        "source": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
        "kept": lit("x"),
    }
    return documents(spark, rows).withColumns(extra_cols)


def test_each_stage_removes_only_targeted_content(spark, tables):
    clean = {i: generate_text(i, 200) for i in range(30)} | {
        30: generate_text(30, 20_000),
        None: generate_text(31, 200),
    }
    first, second = (
        f"{generate_text(seed, 150)} <{seed}{PASSAGE}{seed}>" for seed in (1001, 2002)
    )
    injected = {
        100: None,
        101: "too short",
        102: clean[1],
        103: f"{clean[30]} more",
        104: first,
        105: second,
    }
    rows = [
        *clean.items(),
        *injected.items(),
        (106, f"{generate_text(902, 150)} {LEAK}"),
        (2, clean[2]),
    ]
    docs = _make_documents(spark, rows)
    stage_outputs = []
    with ScratchFolder(spark) as scratch:
        for _, stage in corpus_pipeline.STAGES[:-1]:
            input_df, docs = docs, scratch.materialize(stage(spark, docs, tables))
            assert docs.dtypes == input_df.dtypes
            stage_outputs.append(docs.collect())
        pieces = corpus_pipeline.pack(spark, docs, tables).collect()

    assert [
        sorted({row.doc_id for row in stage_rows} - set(clean))
        for stage_rows in stage_outputs
    ] == [
        [102, 103, 104, 105, 106],
        [104, 105, 106],
        [104, 105, 106],
        [104, 105],
    ]
    assert len(stage_outputs[-1]) == len(clean) + 2
    assert {row.doc_id: row.text for row in stage_outputs[-1]} == clean | {
        104: first,
        105: second.replace(PASSAGE, ""),
    }
    assert all(row.n_chars == len(row.text) for row in stage_outputs[-1])
    assert {piece.doc_id for piece in pieces} == {*clean, 104, 105}


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.filter_quality, [*range(1000, 1008), None]),
        # Texts with no words form one duplicate group, and the duplicated row forms another.
        (corpus_pipeline.drop_near_duplicates, [1001, 1002, 2001, None]),
        (corpus_pipeline.remove_repeated_passages, []),
        (corpus_pipeline.drop_contaminated, []),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tables, stage, dropped):
    docs = _make_documents(spark, [(*row, None) for row in make_edge_case_documents()])

    result_df = stage(spark, docs, tables)

    assert result_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(
        doc_id for doc_id, _ in make_edge_case_documents()
    ) - Counter(dropped)


def test_empty_corpus(spark, tables):
    _make_documents(spark, []).write.parquet(f"{tables}/documents.parquet")

    assert corpus_pipeline.run(spark, tables).collect() == []
