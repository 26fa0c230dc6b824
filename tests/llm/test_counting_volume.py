"""Test that bigram counting does not write the whole corpus to shuffle files at once."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stallbook.llm import kneser_ney
from stallbook.sources.scratch import materialize
from tests.llm.corpus import documents
from tests.support.work import stages_run


def test_joins_documents_to_duplicates_in_chunks(spark, tmp_path, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Use a few very long random words so the synthetic texts are much larger than their bigram records.
    rng = random.Random(1)
    texts = [" ".join(rng.randbytes(1_000).hex() for _ in range(3)) for _ in range(300)]
    docs = materialize(
        documents(
            spark,
            [(doc_id, text, "en") for doc_id, text in enumerate([*texts, texts[0]])],
        )
    )
    dedup_columns = lit(True), lit(False), lit(None).cast("array<int>")
    duplicate = docs.where(col("doc_id") == len(texts)).select(
        kneser_ney.document_key(), *dedup_columns
    )
    duplicates = duplicate.toDF("doc", "is_copy", "is_repeated", "lines")

    with stages_run(spark) as stages:
        model = kneser_ney.count_bigrams(docs, str(tmp_path), copies=duplicates)

    assert model.bigrams().agg(
        F.sum("n1"), F.sum("total"), F.sum("copied")
    ).first() == (1_200, 1_200, 4)
    assert max(stage.shuffled_bytes for stage in stages) < sum(map(len, texts)) / 2
