import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count, lit

from stallbook.llm import families, kneser_ney, quality
from stallbook.llm.hash_arrays import HashArray, pack, unpack
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
)

TRAINING_ROWS = [
    *[(i, generate_text(i, 40, vocabulary=300), "en") for i in range(40)],
    *[(100 + i, generate_text(i, 30, vocabulary=50), None) for i in range(10)],
    *[(200 + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)],
    # A bigram frequent enough to skew its cell, so that the cell is split across tasks.
    (300, "to be " * 400, "en"),
    (301, " . ", "wordless"),
]


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model") / "bigrams")
    return kneser_ney.count_bigrams(
        documents(spark, TRAINING_ROWS), model_dir, cell_bytes=800, passes=2
    )


def _collect_log_perplexities(docs, model, trained_on_docs):
    scores_df = kneser_ney.compute_log_perplexities(docs, model, trained_on_docs)
    joined_df = docs.select("doc_id", kneser_ney.document_key().alias("doc")).join(
        scores_df, "doc"
    )
    return {row.doc_id: row.log_perplexity for row in joined_df.collect()}


def _train_reference_model(lang):
    return plain.KneserNey(
        [text for _, text, doc_lang in TRAINING_ROWS if doc_lang == lang]
    )


def test_reference_model_probabilities_sum_to_one():
    model = _train_reference_model("en")
    vocabulary = [*model.predecessors, b"unknown"]

    for context in (b"", b"to", vocabulary[3], b"unknown"):
        assert sum(
            model.probability(context, word) for word in vocabulary
        ) == pytest.approx(1)


def test_training_documents_use_leave_one_out_scoring(spark, model):
    models = {lang: _train_reference_model(lang) for _, _, lang in TRAINING_ROWS}
    expected = {
        doc_id: models[lang].log_perplexity(text, 1)
        for doc_id, text, lang in TRAINING_ROWS
        if plain.bigrams(text)
    }

    assert not kneser_ney._find_skewed_cells(model, model.grids()).isEmpty()
    assert _collect_log_perplexities(
        documents(spark, TRAINING_ROWS), model, True
    ) == pytest.approx(expected, abs=1e-5)


def test_stored_model_scores_held_out_documents(spark, model):
    rows = [(i, generate_text(i + 70, 50, vocabulary=900), "en") for i in range(5)] + [
        (5, "unseen one", "odd")
    ]
    expected = {
        doc_id: _train_reference_model(lang).log_perplexity(text)
        for doc_id, text, lang in rows
    }
    docs = documents(
        spark, [*rows, (6, "no such language", "xx"), (7, "a word", "wordless")]
    )

    assert _collect_log_perplexities(
        docs, kneser_ney.BigramModel(spark, model.folder), False
    ) == pytest.approx(expected, abs=1e-5)


@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(2**32 - 2, 2**32 + 2), min_size=1)
)
@settings(deadline=None)
def test_hash_array_serialization_round_trip(keys):
    original = HashArray.of_sorted(np.array(sorted(keys), np.uint64))
    restored = HashArray.from_arrays(unpack(pack(original.to_arrays())))

    assert dict(zip(restored.keys.tolist(), restored.counts[0].tolist())) == Counter(
        keys
    )


@given(
    st.lists(
        st.sampled_from(["a b c d ", "é", " ", "\n", "\r", "#|", "\x85", "\x1c", "🙂 "])
    ).map("".join)
)
@settings(deadline=None)
def test_text_metrics_match_brute_force(text):
    assert quality.compute_text_metrics(text.encode())[
        :5
    ] == plain.compute_quality_metrics(text)


def test_rejects_gibberish_and_templates_and_keeps_prose(spark):
    rng = random.Random(1)
    # Deliberately low-quality synthetic texts.
    gibberish = " ".join("".join(rng.choices("qwxzvj", k=9)) for _ in range(100))
    spam_texts = [
        " ".join(f"buy {rng.choice('abcdefgh')}{rng.randint(0, 1)}" for _ in range(60))
        for _ in range(3)
    ]
    rows = [(i, generate_text(i + 10, 200)) for i in range(60)] + [
        (70, gibberish),
        *enumerate(spam_texts, 71),
    ]
    # Most rows are exact or near duplicates of one high-quality text.
    duplicates = [
        (100 + i, f"{generate_text(7, 100)} {generate_text(i % 50, 2)}")
        for i in range(300)
    ]
    rows += [
        (80, f"{generate_text(5, 30)} " * 2),
        *duplicates,
        *make_edge_case_documents(),
    ]
    docs = documents(spark, rows).withColumns({"doc": lit("x"), "kept": lit(0)})
    results = quality.with_quality(docs).collect()
    by_id = {row.doc_id: row for row in results}

    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert Counter(
        tuple(row[column] for column in columns) for row in results
    ) == Counter(
        (doc_id, *plain.compute_quality_metrics(text)) for doc_id, text in rows
    )
    assert all(by_id[doc_id].kept and by_id[doc_id].doc == "x" for doc_id in range(60))
    assert all(
        by_id[doc_id].kept and by_id[doc_id].perplexity > by_id[doc_id].min_perplexity
        for doc_id, _ in duplicates
    )
    assert (
        by_id[70].perplexity > by_id[70].max_perplexity
        and by_id[71].perplexity < by_id[71].min_perplexity
    )
    assert [(by_id[doc_id].base_failed, by_id[doc_id].kept) for doc_id in (70, 71)] == [
        (False, False)
    ] * 2
    assert [
        (by_id[doc_id].base_failed, by_id[doc_id].kept) for doc_id in (80, 1000, 1001)
    ] == [(True, False)] * 3
    assert by_id[1000].perplexity is None


def _generate_gibberish(seed):
    # Deliberately low-quality synthetic text.
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("qwxzvj", k=9)) for _ in range(100))


def _collect_quality_results(spark, rows):
    baseline_rows = [(i, generate_text(i + 10, 200)) for i in range(60)]
    return {
        row.doc_id: row
        for row in quality.with_quality(
            documents(spark, baseline_rows + rows)
        ).collect()
    }


def test_exact_duplicates_do_not_affect_scores_or_verdicts(spark):
    texts = {
        70: _generate_gibberish(1),
        71: _generate_gibberish(2),
        72: _generate_gibberish(3),
        73: generate_text(7, 100),
        74: generate_text(8, 100),
    }
    original_ids = dict(enumerate([70, *[71] * 999, 73, *[74] * 999], 100))
    baseline = _collect_quality_results(spark, [*texts.items()])
    with_duplicates = _collect_quality_results(
        spark,
        [
            *texts.items(),
            (72, texts[72]),
            *(
                (doc_id, texts[original_id])
                for doc_id, original_id in original_ids.items()
            ),
        ],
    )

    assert [with_duplicates[doc_id].kept for doc_id in texts] == [
        False,
        False,
        False,
        True,
        True,
    ]
    for doc_id, row in with_duplicates.items():
        assert row[1:] == baseline[original_ids.get(doc_id, doc_id)][1:]


def test_rejects_near_duplicate_gibberish_and_keeps_near_duplicate_prose(spark):
    rng = random.Random(2)

    def make_near_duplicate(text):
        words = text.split()
        for i in rng.sample(range(len(words)), 4):
            words[i] = rng.choice(words)
        return " ".join(words)

    gibberish_rows = list(
        enumerate(
            map(
                make_near_duplicate,
                [_generate_gibberish(1)] * 2 + [_generate_gibberish(2)] * 1000,
            ),
            1000,
        )
    )
    prose_rows = list(
        enumerate(
            map(
                make_near_duplicate,
                [generate_text(7, 100)] * 2 + [generate_text(8, 100)] * 1000,
            ),
            3000,
        )
    )
    results = _collect_quality_results(spark, gibberish_rows + prose_rows)

    assert not any(
        results[doc_id].kept or results[doc_id].base_failed
        for doc_id, _ in gibberish_rows
    )
    assert all(results[doc_id].kept for doc_id in [*range(60), *dict(prose_rows)])


def test_boilerplate_line_does_not_affect_verdicts(spark):
    boilerplate = generate_text(3, 30)
    prose_rows = [
        (100 + i, f"{boilerplate}\n{generate_text(200 + i, 60)}\n") for i in range(100)
    ]
    results = _collect_quality_results(
        spark,
        [
            *prose_rows,
            (70, f"{boilerplate}\n{_generate_gibberish(1)} {_generate_gibberish(2)}"),
        ],
    )

    assert all(results[doc_id].kept for doc_id, _ in prose_rows)
    assert not results[70].kept


def test_duplicate_texts_and_lines_count_once_but_add_to_cell_load(spark, output):
    shared_line = generate_text(1, 10)
    texts = [
        f"{generate_text(2 + i, 50)}\n\n{shared_line}\n{generate_text(9 + i, 50)}"
        for i in range(3)
    ]
    docs = documents(
        spark, [*enumerate(texts), (0, texts[0]), (3, texts[1]), (4, None)]
    )
    row_counts_df = docs.groupBy(kneser_ney.document_key().alias("doc")).agg(
        count("*").alias("rows")
    )
    duplicates = families.find_duplicate_text(
        docs,
        families.find_duplicate_families(docs)
        .join(row_counts_df, "doc")
        .withColumn("merit", lit(0)),
    )
    cells = (
        kneser_ney.count_bigrams(docs, output, cell_bytes=200, copies=duplicates)
        .bigrams()
        .collect()
    )

    assert sum(cell.entries for cell in cells) == len(
        {bigram for text in texts for bigram in plain.bigrams(text)}
    )
    assert sum(cell.total for cell in cells) == 3 * 111 - 2 * 9
    assert sum(cell.total + cell.copied for cell in cells) == 5 * 111


def test_perplexity_bands_are_computed_per_language(spark):
    rows = [("wide", value, float(value)) for value in [*range(3, 8), *[3] * 9]]
    rows += [("narrow", 0, 5.0), ("given", 0, 1.0)]
    rules = quality.QualityRules(
        band_reach=3.0, min_band_factor=2.0, bands={"given": (10, 20)}
    )
    scores_df = spark.createDataFrame(
        rows, "lang string, family long, log_perplexity double"
    )
    bands_df = quality.compute_perplexity_bands(scores_df, rules)

    assert {lang: pytest.approx(band) for lang, *band in bands_df.collect()} == {
        "wide": [math.exp(2), math.exp(8)],
        "narrow": [math.exp(5) / 2, math.exp(5) * 2],
        "given": [10, 20],
    }
