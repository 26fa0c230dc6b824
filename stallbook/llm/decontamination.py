"""Detect and remove benchmark contamination using a broadcast hash set of word n-grams (windows)."""

import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from stallbook.llm import arrays, frames
from stallbook.llm.arrays import Ragged
from stallbook.sources.scratch import materialize

WINDOW_WORDS = 10
# Bytes of benchmark text per broadcast. The hash set uses about ten times as much memory in each worker.
PART_BYTES = 16 * 2**20
_BYTES_PER_ITEM = 16
_WORD_BYTE_LOOKUP = arrays.build_byte_lookup(
    [*(string.digits + string.ascii_lowercase).encode(), *range(0x80, 0x100)]
)
_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_HITS_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {_SPANS_TYPE}, item_ids array<string>"
)


def with_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Find all n-grams of `window_words` words that each ``text`` shares with a `benchmark` item.

    `benchmark` has ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. An item shorter than `window_words` forms a single n-gram. The result adds
    ``n_words``, ``n_hit`` (the number of matched words), ``hit_spans`` (runs of matched words, as word and byte
    offsets) and ``item_ids`` (the distinct matching ids, as sorted strings).

    The documents are not shuffled. A benchmark larger than `part_bytes` is broadcast in parts, with one pass over
    the documents per part; the result is the same.

    Null or empty text has no words, and long texts are searched in full. Rows are evaluated independently,
    regardless of id. Items may be duplicated or share an id. An item with a null id produces hits but is omitted
    from ``item_ids``.
    """
    docs, hits_col = _find_benchmark_hits(docs, benchmark, window_words, part_bytes)
    return frames.with_struct_fields(docs, col(hits_col)).drop(hits_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window_words: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Remove the hits found by `with_benchmark_hits`. `remove` selects whole ``documents`` or only the ``spans``.

    The input columns are preserved, and documents without hits are unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"Either documents or spans can be removed, not {remove}")
    docs, hits_col = _find_benchmark_hits(docs, benchmark, window_words, part_bytes)
    if remove == "documents":
        return docs.where(col(hits_col)["n_hit"] == 0).drop(hits_col)
    return docs.withColumn(
        "text", frames.remove_text_spans(col(hits_col)["hit_spans"])
    ).drop(hits_col)


def _find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int, part_bytes: int
) -> tuple[DataFrame, str]:
    """Add a struct column of benchmark hits to `docs`, and return the DataFrame and the column name."""
    if window_words < 1:
        raise ValueError("A window must have at least one word")
    items_df = benchmark.select(
        col("item_id").cast("string"), frames.to_utf8().alias("text")
    )
    item_bytes = (
        F.length("text") + F.length(frames.to_utf8("item_id")) + _BYTES_PER_ITEM
    )
    hits_col = frames.temp_column_name()
    prev_hits: list[Column] = [array().cast(_SPANS_TYPE), array().cast("array<string>")]
    for part_index, part in enumerate(
        frames.collect_in_parts(items_df, item_bytes, part_bytes)
    ):
        # Materialize between passes so that a task never holds more than one part in memory.
        docs = materialize(docs) if part_index else docs
        get_index = frames.broadcast_with_worker_cache(
            docs.sparkSession, part, partial(_BenchmarkIndex, window_words=window_words)
        )
        hits = frames.map_text_slabs(
            lambda *slab, get_index=get_index: get_index().search(*slab),
            _HITS_SCHEMA,
            *prev_hits,
        )
        docs = docs.withColumn(hits_col, hits)
        prev_hits = [col(hits_col)["hit_spans"], col(hits_col)["item_ids"]]
    return docs, hits_col


def _window_hashes(word_ids: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of `width` words."""
    hashes = arrays.mix_bits(word_ids.astype(np.uint64) + np.uint64(2))
    length = 1
    while length < width:
        step = min(length, width - length)
        hashes = arrays.mix_bits(hashes[:-step]) + hashes[step:]
        length = length + step
    return hashes


class _WindowIndex:
    """Index of distinct n-grams of one width. A hash filter finds candidates, which are verified by exact match."""

    def __init__(self, items: Ragged, starts: np.ndarray, width: int):
        self.width = width
        self._windows, window_ids = np.unique(
            self._spelled(items.values, starts), return_inverse=True
        )
        pairs = np.unique(np.column_stack([window_ids, items.owners(starts)]), axis=0)
        self.items = Ragged(
            pairs[:, 1], arrays.lengths_to_offsets(np.bincount(pairs[:, 0]))
        )
        # Keep the load factor at or below 1/16.
        self._taken = np.zeros(max(2**20, 16 << len(self._windows).bit_length()), bool)
        self._taken[self._slots(items.values)[starts]] = True

    def find(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and window id of each match in `texts`."""
        starts = np.flatnonzero(self._taken[self._slots(texts.values)])
        starts = starts[starts + self.width <= texts.bounds[texts.owners(starts) + 1]]
        candidate_keys = self._spelled(texts.values, starts)
        window_ids = np.searchsorted(self._windows, candidate_keys) % len(self._windows)
        is_match = self._windows[window_ids] == candidate_keys
        return starts[is_match], window_ids[is_match]

    def _slots(self, word_ids: np.ndarray) -> np.ndarray:
        return _window_hashes(word_ids, self.width).view(np.int64) & (
            len(self._taken) - 1
        )

    def _spelled(self, word_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack the word ids of each window into a single key for sorting and comparison."""
        return (
            word_ids[starts[:, None] + np.arange(self.width)]
            .view(f"V{word_ids.itemsize * self.width}")
            .ravel()
        )


class _BenchmarkIndex:
    """N-gram index of benchmark items, encoded as word ids from the items' own vocabulary."""

    def __init__(self, items: pa.Table, window_words: int):
        self._item_ids = items["item_id"].to_pylist()
        words = arrays.tokenize_lowercase(
            arrays.from_binary(items["text"].combine_chunks()), _WORD_BYTE_LOOKUP
        )
        self._vocabulary = words.distinct
        lengths = words.numbers.lengths()
        widths = np.minimum(lengths, window_words)
        self._sets = []
        for width in np.unique(widths[widths > 0]).tolist():
            starts = arrays.concat_ranges(
                words.numbers.bounds[:-1][widths == width],
                lengths[widths == width] - width + 1,
            )
            self._sets.append(_WindowIndex(words.numbers, starts, width))

    def search(
        self, texts: Ragged, prev_spans: pa.Array, prev_item_ids: pa.Array
    ) -> pa.Array:
        """Return the hits for each text, merged with the hits from previous benchmark parts."""
        words = arrays.tokenize_lowercase(texts, _WORD_BYTE_LOOKUP)
        vocab_ids = (
            pc.index_in(words.distinct, self._vocabulary).fill_null(-1).to_numpy()
        )
        word_ids = Ragged(vocab_ids[words.numbers.values], words.numbers.bounds)
        word_offsets = word_ids.bounds[prev_spans.value_parent_indices().to_numpy()]
        prev_ranges = (
            word_offsets + prev_spans.flatten().field(name).to_numpy()
            for name in ("first_word", "end_word")
        )
        hit_mask = arrays.ranges_to_mask(len(word_ids.values), *prev_ranges)
        item_ids = [set(ids) for ids in prev_item_ids.to_pylist()]
        for window_index in self._sets:
            starts, window_ids = window_index.find(word_ids)
            hit_mask |= arrays.ranges_to_mask(
                len(hit_mask), starts, starts + window_index.width
            )
            for ids, matches in zip(
                item_ids, Ragged(window_ids, np.searchsorted(starts, word_ids.bounds))
            ):
                if len(matches):
                    ids.update(
                        self._item_ids[item]
                        for item in np.unique(
                            window_index.items.take(np.unique(matches)).values
                        )
                    )

        span_starts, span_ends = arrays.find_true_runs(hit_mask, word_ids.bounds)
        doc_indices = word_ids.owners(span_starts)
        spans = arrays.to_structs(
            first_word=span_starts - word_ids.bounds[doc_indices],
            end_word=span_ends - word_ids.bounds[doc_indices],
            start=words.starts[span_starts] - texts.bounds[doc_indices],
            end=words.ends[span_ends - 1] - texts.bounds[doc_indices],
        )
        return arrays.to_structs(
            n_words=word_ids.lengths(),
            n_hit=Ragged(hit_mask, word_ids.bounds).sums(),
            hit_spans=arrays.to_lists(doc_indices, spans, len(texts)),
            item_ids=pa.array(
                [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
            ),
        )
