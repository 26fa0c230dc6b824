"""Test that quality scoring keeps per-word Python overhead low while producing exact results."""

import random
from itertools import pairwise
from unittest import mock

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.llm import arrays, kneser_ney, quality
from tests.llm import plain


def _make_text_buffer(*texts):
    return arrays.from_binary(pa.array([text.encode() for text in texts], pa.binary()))


def test_short_word_hashing_is_vectorized():
    texts = _make_text_buffer(" ".join(f"word{i}" for i in range(1_000)), "x" * 16)

    with mock.patch.object(
        xxhash, "xxh32_intdigest", wraps=xxhash.xxh32_intdigest
    ) as hash_spy:
        keys, _, _ = kneser_ney.extract_bigrams(texts)

    assert len(np.unique(keys)) == 1_003
    assert hash_spy.call_count == 1


def test_hashes_stay_compatible_with_stored_models_across_word_lengths():
    # Synthetic words of random characters.
    rng = random.Random(1)
    words = [
        "".join(rng.choices("abcdeXYZ\0é🙂", k=length))
        for length in range(40)
        for _ in range(20)
    ]
    texts = [" ".join(words), *words, " ", "end"]

    def hash_word(word):
        return xxhash.xxh32_intdigest(word) if word else 0

    keys, doc_indices, _ = kneser_ney.extract_bigrams(_make_text_buffer(*texts))

    assert list(zip(doc_indices.tolist(), keys.tolist())) == [
        (doc_index, hash_word(first) << 32 | hash_word(second))
        for doc_index, text in enumerate(texts)
        for first, second in plain.bigrams(text)
    ]


@given(
    st.lists(st.sampled_from(["a", "b", "A", "a a a a", "a b c d e f g", "h"])).map(
        " ".join
    )
)
@settings(deadline=None, max_examples=500)
def test_bigram_based_repetition_metrics_match_brute_force(text):
    assert quality.compute_text_metrics(text.encode()) == (
        *plain.compute_quality_metrics(text),
        len(set(pairwise(text.split()))),
    )
