import json
import random
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.orc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from stallbook.llm import arrays, packing, token_counts, token_store, tokenizing
from stallbook.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)

_FRAGMENTS = st.sampled_from(
    [*" \n\t.,'sdaZéß1́ \x85　漢İΣ", "<|endoftext|>", "'ll"]
) | st.characters(codec="utf-8")


@pytest.fixture(scope="module")
def library():
    tokenizers = {
        name: Tokenizer.from_str(tokenizing.read_tokenizer_definition(name))
        for name in (BYTE_TOKENIZER, WORD_TOKENIZER)
    }
    return (
        lambda name, text: tokenizers[name]
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def _make_text_buffer(texts):
    return arrays.from_binary(
        pa.array([(text or "").encode() for text in texts], pa.binary())
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_wordwise_encoding_matches_reference_tokenizer(library, name):
    definition = tokenizing.read_tokenizer_definition(name)
    encode = tokenizing.Encoder(definition)
    count_tokens = token_counts.TokenCounter(definition)

    def assert_matches_reference(texts):
        assert [ids.tolist() for ids in encode(_make_text_buffer(texts), 7)] == [
            [*library(name, text), 7] for text in texts
        ]
        assert count_tokens(_make_text_buffer(texts)).tolist() == [
            len(library(name, text)) for text in texts
        ]

    unicode_text = "".join(
        f" {chr(code_point)}{chr(code_point + 1)} a{chr(code_point)}"
        for code_point in range(2100)
    )
    assert_matches_reference([*EDGE_CASE_TEXTS, "x" * 20_000, unicode_text])
    settings(deadline=None, max_examples=150)(
        given(st.lists(st.lists(_FRAGMENTS).map("".join), max_size=4))(
            assert_matches_reference
        )
    )()


def test_word_cache_eviction_does_not_change_token_ids(library, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 3000)
    encode = tokenizing.Encoder(tokenizing.read_tokenizer_definition(BYTE_TOKENIZER))

    for text in (generate_text(seed, 50) for seed in range(5)):
        assert encode(_make_text_buffer([text]), 0).values[:-1].tolist() == library(
            BYTE_TOKENIZER, text
        )


def test_encodes_whole_texts_when_wordwise_encoding_is_unsupported():
    config = json.loads(tokenizing.read_tokenizer_definition(BYTE_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "one, two\nthree."
    definition = json.dumps(config)

    assert not tokenizing.supports_wordwise_encoding(config)
    assert tokenizing.Encoder(definition)(_make_text_buffer([text]), 0).values[
        :-1
    ].tolist() == (Tokenizer.from_str(definition).encode(text).ids)


def test_bpe_merges_apply_by_rank_then_left_to_right():
    assert (
        token_counts.count_merges(
            list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}
        )
        == 1
    )
    assert (
        token_counts.count_merges(
            list("aaab"), {("a", "a"): 0, ("a", "b"): 1, ("aa", "ab"): 2}
        )
        == 3
    )
    assert token_counts.count_merges([], {}) == 0


def test_token_counts_handle_edge_case_rows(spark, library):
    rows = make_edge_case_documents()
    counts_df = token_counts.with_token_counts(
        documents(spark, rows).withColumn("n_tokens", lit("x")), WORD_TOKENIZER
    )

    assert counts_df.columns == ["doc_id", "text", "lang", "n_tokens"]
    assert row_multiset(counts_df, "doc_id", "n_tokens") == Counter(
        (doc_id, len(library(WORD_TOKENIZER, text))) for doc_id, text in rows
    )
    assert (
        token_counts.with_token_counts(documents(spark, []), WORD_TOKENIZER).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_type(spark, tmp_path):
    (tmp_path / "other.json").write_text(json.dumps({"model": {"type": "Unigram"}}))

    with pytest.raises(ValueError, match="Unigram"):
        token_counts.with_token_counts(
            documents(spark, []), str(tmp_path / "other.json")
        )


def test_assignment_prefers_lowest_cost_over_fewest_tokens():
    # With lengths [10] and [6, 5] assigned, the second sequence has more tokens but a lower cost (72 vs. 110).
    assignments = packing.assign_to_sequences(
        [5, 10, 3, 6], capacity=14, attention_weight=1.0
    )

    assert [
        (piece.document, piece.sequence, piece.offset) for piece in assignments
    ] == [
        (1, 0, 0),
        (3, 1, 0),
        (0, 1, 6),
        (2, 1, 11),
    ]


@given(st.lists(st.integers(1, 40), max_size=30), st.integers(1, 20))
@settings(deadline=None)
def test_assignment_matches_brute_force(lengths, capacity):
    sequences = [[] for _ in range(-(-sum(lengths) // capacity))]
    pending = [(-length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    expected = []
    while pending:
        pending.sort()
        neg_remaining, doc_index, start = pending.pop(0)
        costs = [
            (sum(n + n * n / 4 for n in seq), seq_index)
            for seq_index, seq in enumerate(sequences)
        ]
        candidates = [
            (0, *cost)
            for cost, seq in zip(costs, sequences)
            if sum(seq) - neg_remaining <= capacity
        ]
        seq_index = min(
            candidates or [(sum(seq), *cost) for cost, seq in zip(costs, sequences)]
        )[-1]
        length = min(-neg_remaining, capacity - sum(sequences[seq_index]))
        expected.append(
            (doc_index, start, length, seq_index, sum(sequences[seq_index]))
        )
        sequences[seq_index].append(length)
        pending += [(neg_remaining + length, doc_index, start + length)] * (
            length < -neg_remaining
        )

    assert sorted(packing.assign_to_sequences(lengths, capacity, 1 / 4)) == sorted(
        expected
    )


def test_documents_can_be_reconstructed_from_packed_sequences(spark, library):
    rng = random.Random(0)
    rows = make_edge_case_documents() + [
        (i, generate_text(i, rng.randint(1, 150))) for i in range(200)
    ]
    docs = documents(spark, rows).withColumns({"task": lit("x"), "length": lit(0)})
    packed_df = spark.createDataFrame(
        packing.pack_documents(docs, BYTE_TOKENIZER, end_id=1, capacity=256).toArrow()
    )
    sequences = {
        row.sequence_id: row
        for row in packing.build_training_sequences(
            packed_df, pad_id=9, capacity=256
        ).collect()
    }

    tokens, lengths = Counter(), defaultdict(list)
    for piece in packed_df.orderBy("offset").collect():
        assert piece.offset == sum(lengths[piece.sequence_id])
        lengths[piece.sequence_id].append(piece.length)
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ].tolist()
        tokens.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, piece.start)
        )

    encoded = [(doc_id, [*library(BYTE_TOKENIZER, text), 1]) for doc_id, text in rows]
    assert tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    assert {
        sequence_id: row.piece_lengths for sequence_id, row in sequences.items()
    } == lengths
    padding = [
        token_id
        for row in sequences.values()
        for token_id in np.frombuffer(row.ids, "<u4")[sum(row.piece_lengths) :]
    ]
    assert padding == [9] * (256 * len(sequences) - tokens.total())
    assert len(padding) < 2 * 256
    assert (
        packing.pack_documents(documents(spark, []), BYTE_TOKENIZER, end_id=1).collect()
        == []
    )


def test_token_store_round_trips_in_doc_id_order(spark, library, output, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "2")
    rows = make_edge_case_documents() + [
        (-i, generate_text(i, 20)) for i in range(5000)
    ]
    docs = documents(spark, rows).withColumn("shard", lit("x"))
    token_store.write_tokens(docs, output, WORD_TOKENIZER, end_id=2, stripe_bytes=2**14)
    stored_df = token_store.read_tokens(spark, output)
    stored_rows = sorted(
        stored_df.withColumn("crc", token_store.ids_checksum(col("ids"))).collect(),
        key=lambda row: row.start,
    )

    assert Counter((row.doc_id, *row.ids) for row in stored_rows) == Counter(
        (doc_id, *library(WORD_TOKENIZER, text), 2) for doc_id, text in rows
    )
    assert [row.doc_id for row in stored_rows] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in stored_rows] == arrays.lengths_to_offsets(
        [len(row.ids) for row in stored_rows]
    )[:-1].tolist()
    assert all(
        row.crc == zlib.crc32(struct.pack(f"<{row.n_tokens}I", *row.ids))
        for row in stored_rows
    )
    assert (
        "EqualTo(doc_id,-7)"
        in stored_df.where("doc_id = -7")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )

    first_file = str(min(Path(output, "documents").glob("*.orc")))
    assert pyarrow.orc.ORCFile(first_file).nstripes > 1
    orc = spark._jvm.org.apache.orc.OrcFile
    path = spark._jvm.org.apache.hadoop.fs.Path(first_file)
    reader = orc.createReader(path, orc.readerOptions(spark._jsc.hadoopConfiguration()))
    footer = " ".join(
        reader.rows().readStripeFooter(reader.getStripes()[0]).toString().split()
    )
    assert "BLOOM_FILTER_UTF8 column: 1" in footer
    assert "ROW_INDEX column: 1" in footer
    assert footer.count("DIRECT_V2") == 6


def test_empty_token_store(spark, output):
    token_store.write_tokens(documents(spark, []), output, WORD_TOKENIZER, end_id=2)

    assert token_store.read_tokens(spark, output).collect() == []
