"""Token counting by byte-pair encoding (BPE), using a heap and a linked list, without generating token ids."""

import heapq
import json
import re
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stallbook.llm import frames, tokenizing
from stallbook.llm.arrays import Ragged

# Tokenizer settings for which plain BPE merging would not match the counts from the `tokenizers` library.
_UNSUPPORTED_MODEL_SETTINGS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_SETTINGS = ("single_word", "lstrip", "rstrip", "normalized")


def with_token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``n_tokens``: the token count of each ``text``, using the BPE tokenizer in the JSON file `tokenizer`.

    Each special token counts as one token. Null or empty text has zero tokens, and long texts are not truncated.
    Rows are counted independently, regardless of id, without a shuffle.
    """
    definition = tokenizing.read_tokenizer_definition(tokenizer)
    _validate_bpe_settings(json.loads(definition))
    get_counter = frames.broadcast_with_worker_cache(
        docs.sparkSession, definition, TokenCounter
    )
    return docs.withColumn(
        "n_tokens",
        frames.map_text_slabs(lambda texts: pa.array(get_counter()(texts)), "long"),
    )


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Repeatedly merge the lowest-ranked adjacent pair (leftmost on ties) and return the number of merges."""
    n_symbols = len(symbols)
    heap = [
        (rank, left)
        for left, rank in enumerate(map(ranks.get, pairwise(symbols)))
        if rank is not None
    ]
    heapq.heapify(heap)
    # The empty string is a sentinel after the last symbol and, at index -1, before the first. It never merges.
    symbols = [*symbols, ""]
    prev_index = list(range(-1, n_symbols))
    next_index = list(range(1, n_symbols + 2))
    n_merges = 0
    while heap:
        rank, left = heapq.heappop(heap)
        right = next_index[left]
        # A heap entry is stale once either of its symbols has merged with another neighbour.
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        before = prev_index[left]
        after = next_index[right]
        next_index[left], prev_index[after] = after, left
        n_merges += 1
        if (rank := ranks.get((symbols[before], merged))) is not None:
            heapq.heappush(heap, (rank, before))
        if (rank := ranks.get((merged, symbols[after]))) is not None:
            heapq.heappush(heap, (rank, left))
    return n_merges


class TokenCounter:
    """Counts tokens as initial symbols minus merges. Uses `tokenizers` only for normalization and pre-tokenization."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        self._pieces = tokenizing.PreTokenizer(Tokenizer.from_str(definition), settings)
        model = settings["model"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._symbols = frozenset(model["vocab"])
        self._word_end = model.get("end_of_word_suffix") or ""
        special_tokens = sorted(
            (token["content"] for token in settings["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._memory = tokenizing.WordCache(settings, self._count)

    def __call__(self, texts: Ragged) -> np.ndarray:
        """Return the number of tokens in each text."""
        counts, word_indices = self._memory(texts)
        return Ragged(
            np.array(counts, np.int64)[word_indices.values], word_indices.bounds
        ).sums()

    def _count(self, text: str) -> int:
        chunks = self._special.split(text)
        n_tokens = len(chunks) - 1
        for chunk in chunks:
            for word in filter(None, self._pieces(chunk)):
                symbols = [
                    symbol
                    for symbol in (*word[:-1], word[-1] + self._word_end)
                    if symbol in self._symbols
                ]
                n_tokens += len(symbols) - count_merges(symbols, self._ranks)
        return n_tokens


def _validate_bpe_settings(definition: dict) -> None:
    model = definition["model"]
    if model.get("type") != "BPE":
        raise ValueError(
            f"Tokens are counted by byte-pair merging, which a {model.get('type')} model does not use"
        )
    unsupported = [name for name in _UNSUPPORTED_MODEL_SETTINGS if model.get(name)]
    unsupported += [
        name
        for name in _UNSUPPORTED_TOKEN_SETTINGS
        if any(token[name] for token in definition["added_tokens"])
    ]
    if unsupported:
        raise ValueError(
            f"Tokens cannot be counted for a tokenizer that sets {', '.join(unsupported)}"
        )
