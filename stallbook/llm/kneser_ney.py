"""Per-language word bigram model with modified Kneser-Ney smoothing (Chen and Goodman, 1998).

The model is not pruned, so it grows with the corpus and is never broadcast. Words are represented by 32-bit hashes,
and bigrams by two hashes packed into one key. Each language's bigrams are hash-partitioned into a grid, with rows
keyed by the first word and columns by the second, which spreads even the most frequent word over many cells. The
model is stored as three kinds of sorted hash arrays:

- ``bigrams``, per cell: the count of each bigram;
- ``contexts``, per row: each context word's total count, and how many words follow it once, twice and more often;
- ``words``, per column: each word's continuation count (its number of distinct predecessors).

To score a corpus, its bigrams are shuffled to their cells and looked up by binary search. Scoring processes the grid
rows in several passes over the corpus, so the shuffle files on disk at any time stay a fraction of the corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from stallbook.llm import arrays, frames
from stallbook.llm.hash_arrays import (
    HASH_BITS,
    HASH_MASK,
    HashArray,
    decode_modular_deltas,
    pack,
    encode_modular_deltas,
    unpack,
)
from stallbook.llm.word_hashes import xxh32
from stallbook.sources.filesystem import escape_glob
from stallbook.sources.scratch import materialize

# Each cell holds the bigrams of about this much text, which bounds task memory.
CELL_BYTES = 16 * 2**20
PASSES = 3
_WORD_DELIMITERS = b' \t\n\v\f\r.,;:"()'
# Lowercases ASCII letters and replaces word delimiters with spaces.
_NORMALIZATION_TABLE = bytes.maketrans(
    _WORD_DELIMITERS, b" " * len(_WORD_DELIMITERS)
).lower()
# Sentinel hash that marks the start and end of a text.
_BOUNDARY_HASH = 0
# Surprisals are summed as fixed-point integers, so the result does not depend on summation order.
_UNITS_PER_NAT = 10**6
# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small to give valid estimates.
_FALLBACK_DISCOUNTS = (0, 0.5, 1, 1.5)
_CELL_KEYS = ["lang", "row", "column"]
_PART_SCHEMA = "lang string, kind string, row int, column int, task int, arrays binary, copied long"
_PART_ARROW_SCHEMA = pa.schema(
    {"lang": pa.string(), "kind": pa.string()}
    | {
        "row": pa.int32(),
        "column": pa.int32(),
        "task": pa.int32(),
        "arrays": pa.binary(),
        "copied": pa.int64(),
    }
)
# Statistics of the first count array: its length, its sum, and how many counts equal 1, 2, 3 and 4.
_SUMMARY_COLUMNS = ["entries", "total", "n1", "n2", "n3", "n4"]
_ARRAY_SCHEMA = (
    "lang string, kind string, row int, column int, arrays binary, "
    + " long, ".join(_SUMMARY_COLUMNS)
    + " long"
)
# Number of occurrences skipped as duplicates.
_ARRAY_SCHEMA += ", copied long"
_GRID_SCHEMA = "lang string, n_bytes long, side int, passes int, cell_bytes long"


@dataclass(frozen=True)
class BigramModel:
    """A model written to `folder` by `count_bigrams`."""

    spark: SparkSession
    folder: str

    def grids(self) -> DataFrame:
        """Read each language's text size and grid layout: ``side`` columns, and ``side`` rows per pass."""
        return self._read("grids", _GRID_SCHEMA)

    def bigrams(self) -> DataFrame:
        """Read the bigram counts of each cell."""
        return self._read("bigrams", _ARRAY_SCHEMA)

    def margins(self) -> DataFrame:
        """Read the marginal counts of each grid row and column."""
        return self._read("margins", _ARRAY_SCHEMA)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            escape_glob(f"{self.folder}/{table}")
        )


def count_bigrams(
    docs: DataFrame,
    folder: str,
    cell_bytes: int = CELL_BYTES,
    passes: int = PASSES,
    copies: DataFrame | None = None,
) -> BigramModel:
    """Count the bigrams in ``text`` by ``lang`` and write the model to a new `folder`.

    Words are split on whitespace and sentence punctuation, and ASCII letters are lowercased. A null language is
    treated as the empty string, and duplicate rows are counted. `cell_bytes` and `passes` do not affect probabilities.

    If `copies` (from `families.find_duplicate_text`) is given, duplicate texts and lines are skipped. That join may
    shuffle the texts, so the documents are then split into shards and counted one shard per pass.
    """
    model = BigramModel(docs.sparkSession, folder)
    texts_df = _select_texts(docs)
    side = greatest(ceil(sqrt(col("n_bytes") / (cell_bytes * passes))), lit(1)).cast(
        "int"
    )
    layout = {
        "side": side,
        "passes": lit(passes),
        "cell_bytes": lit(cell_bytes).cast("long"),
    }
    with frames.workspace(model.spark) as scratch:
        _bytes_per_language(texts_df).withColumns(layout).write.parquet(
            f"{folder}/grids"
        )
        if copies is None:
            parts = _partition_bigrams(texts_df, model, passes)
        else:
            shard_filters = [
                pmod("doc", lit(passes)) == pass_index for pass_index in range(passes)
            ]
            flagged_dfs = [
                _with_duplicate_flags(texts_df.where(in_shard), copies.where(in_shard))
                for in_shard in shard_filters
            ]
            count_dfs = [
                scratch.materialize(
                    _aggregate_parts(_partition_bigrams(df, model, passes))
                )
                for df in flagged_dfs
            ]
            parts = reduce(DataFrame.union, count_dfs)
        _aggregate_parts(parts).write.parquet(f"{folder}/bigrams")
        _aggregate_parts(
            model.bigrams().mapInArrow(_compute_marginals, _PART_SCHEMA)
        ).write.parquet(f"{folder}/margins")
    return model


def document_key() -> Column:
    """Return the hash that identifies a document in the output of `compute_log_perplexities`."""
    return xxhash64(col("doc_id").cast("long"), language(), frames.to_utf8())


def language() -> Column:
    """Return ``lang``, treating null as the empty string."""
    return coalesce(col("lang").cast("string"), lit(""))


def compute_log_perplexities(
    docs: DataFrame, model: BigramModel, counted_on_docs: bool = False
) -> DataFrame:
    """Return ``doc`` (the `document_key`), ``lang`` and ``log_perplexity`` for each document.

    Log perplexity is in nats per word, including the end-of-text marker. Set `counted_on_docs` if the model was
    trained on `docs`, to use leave-one-out scoring; otherwise noisy text would benefit from its own counts. Texts
    with no words and languages missing from the model are omitted.
    """
    texts_df = _select_texts(docs)
    grids_df = model.grids()
    passes = grids_df.agg(coalesce(F.max("passes"), lit(1))).first()[0]
    with frames.workspace(model.spark) as scratch:
        totals_df = scratch.materialize(_language_totals(model))
        skewed_df = scratch.materialize(
            _find_skewed_cells(
                model, grids_df if counted_on_docs else _bytes_per_language(texts_df)
            )
        )
        n_replicas = coalesce("copies", lit(1))
        score = partial(_score_cell, left_out=int(counted_on_docs))
        score_dfs = []
        for pass_index in range(passes):
            queries_df = _partition_bigrams(
                texts_df, model, passes, asked_in=pass_index
            ).join(skewed_df, _CELL_KEYS, "left")
            model_df = _arrays_by_cell(model, totals_df, pass_index).join(
                skewed_df, _CELL_KEYS, "left"
            )
            salted_df = queries_df.withColumn(
                "copy", pmod("task", n_replicas)
            ).unionByName(
                model_df.withColumn("copy", explode(sequence(lit(0), n_replicas - 1))),
                allowMissingColumns=True,
            )
            cell_scores_df = salted_df.groupBy(*_CELL_KEYS, "copy").applyInArrow(
                lambda cell: score(cell), "lang string, task int, arrays binary"
            )
            # Like the queries, scores are shuffled in packed form. They are expanded to rows only after aggregation.
            doc_scores_df = cell_scores_df.groupBy("lang", "task").applyInArrow(
                _sum_document_scores,
                "lang string, doc long, surprisal long, bigrams long",
            )
            score_dfs.append(scratch.materialize(doc_scores_df))
        mean_surprisal = F.sum("surprisal") / F.sum("bigrams") / _UNITS_PER_NAT
        return materialize(
            reduce(DataFrame.union, score_dfs)
            .groupBy("doc", "lang")
            .agg(mean_surprisal.alias("log_perplexity"))
        )


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of entries with counts 1 to 4."""
    if n1 and n2 and n3 and n4:
        base_discount = n1 / (n1 + 2 * n2)
        discounts = np.array(
            [
                0,
                1 - 2 * base_discount * n2 / n1,
                2 - 3 * base_discount * n3 / n2,
                3 - 4 * base_discount * n4 / n3,
            ]
        )
        if discounts[1:].min() > 0:
            return discounts
    return np.array(_FALLBACK_DISCOUNTS)


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        document_key().alias("doc"),
        language().alias("lang"),
        frames.to_utf8().alias("text"),
    )


def _with_duplicate_flags(texts_df: DataFrame, copies: DataFrame) -> DataFrame:
    """Add the ``is_copy`` and ``lines`` columns from `copies`.

    Identical rows are indistinguishable, so all are flagged as copies and one extra row is added as the original.
    """
    flagged_df = texts_df.join(copies, "doc", "left").withColumn(
        "is_copy", col("is_copy") | col("is_repeated")
    )
    repeated_df = copies.where(col("is_repeated") & ~col("is_copy"))
    return (
        flagged_df
        if repeated_df.isEmpty()
        else flagged_df.unionByName(texts_df.join(repeated_df, "doc").distinct())
    )


def _bytes_per_language(texts_df: DataFrame) -> DataFrame:
    return texts_df.groupBy("lang").agg(F.sum(length("text")).alias("n_bytes"))


def _partition_bigrams(
    texts_df: DataFrame, model: BigramModel, passes: int, asked_in: int | None = None
) -> DataFrame:
    """Pre-aggregate bigrams by text slab and cell. If `asked_in` is set, include only that scoring pass's bigrams."""
    joined_df = texts_df.join(model.grids().select("lang", "side"), "lang").withColumn(
        "task", spark_partition_id()
    )
    return joined_df.mapInArrow(
        partial(_count_bigrams_by_cell, passes=passes, asked_in=asked_in), _PART_SCHEMA
    )


def _aggregate_parts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("kind", *_CELL_KEYS).applyInArrow(_sum_parts, _ARRAY_SCHEMA)


def _language_totals(model: BigramModel) -> DataFrame:
    """Aggregate each language's bigram and word statistics into ``summaries``."""
    summaries = [
        array(
            *[F.sum(when(col("kind") == kind, col(name))) for name in _SUMMARY_COLUMNS]
        )
        for kind in ("bigrams", "words")
    ]
    model_df = model.bigrams().union(model.margins())
    return model_df.groupBy("lang").agg(array(*summaries).alias("summaries"))


def _find_skewed_cells(model: BigramModel, sizes_df: DataFrame) -> DataFrame:
    """Find cells where frequent bigrams would overload one task, with the replica count (``copies``) each needs."""
    scale_df = model.grids().join(
        sizes_df.select("lang", col("n_bytes").alias("asked_bytes")), "lang"
    )
    # A word is rarely shorter than four bytes, including its delimiter.
    load = (
        4
        * (col("total") + zeroifnull("copied"))
        * try_divide("asked_bytes", "n_bytes")
        / col("cell_bytes")
    )
    cells_df = (
        model.bigrams()
        .join(scale_df, "lang")
        .select(*_CELL_KEYS, ceil(load).cast("int").alias("copies"))
    )
    return cells_df.where(col("copies") > 1)


def _arrays_by_cell(
    model: BigramModel, totals_df: DataFrame, pass_index: int
) -> DataFrame:
    """Return the bigram counts, row and column marginals, and language totals for each cell in a pass."""
    side = col("side")
    first_row = pass_index * col("side")
    cell_offset = col("along")
    exploded_offsets = explode(sequence(lit(0), side - 1))
    totals_df = (
        totals_df.join(model.grids(), "lang")
        .withColumn("column", exploded_offsets)
        .withColumn("kind", lit("totals"))
    )
    in_pass = col("row").between(first_row, first_row + side - 1)
    replicated_df = (
        model.margins()
        .join(model.grids(), "lang")
        .where(isnull("row") | in_pass)
        .unionByName(totals_df, allowMissingColumns=True)
        .withColumn("along", exploded_offsets)
        .withColumns(
            {
                "row": coalesce("row", first_row + cell_offset),
                "column": coalesce("column", cell_offset),
            }
        )
    )
    bigrams_df = model.bigrams().join(model.grids(), "lang").where(in_pass)
    return replicated_df.unionByName(bigrams_df, allowMissingColumns=True).select(
        *_CELL_KEYS, "kind", "arrays", "summaries"
    )


def extract_bigrams(
    texts: arrays.Ragged,
) -> tuple[np.ndarray, np.ndarray, arrays.Ragged]:
    """Return the bigram keys of `texts`, the text index of each bigram, and the byte offsets of each text's words."""
    normalized = texts.values.tobytes().translate(_NORMALIZATION_TABLE)
    starts, ends = arrays.find_true_runs(
        np.frombuffer(normalized, np.uint8) != ord(" "), texts.bounds
    )
    word_starts = arrays.Ragged(starts, np.searchsorted(starts, texts.bounds))
    hashes = np.insert(
        np.maximum(xxh32(normalized, starts, ends), _BOUNDARY_HASH + 1),
        word_starts.bounds,
        _BOUNDARY_HASH,
    ).astype(np.uint64)
    keys = hashes[:-1] << HASH_BITS | hashes[1:]
    doc_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), word_starts.lengths() + 1
    )
    has_word = keys != _BOUNDARY_HASH
    return keys[has_word], doc_indices[has_word], word_starts


def _bigram_line_mask(
    texts: arrays.Ragged, word_starts: arrays.Ragged, lines: pa.Array
) -> np.ndarray:
    """Return a mask of the bigrams that lie entirely within one of the `lines` listed for their text."""
    # Lines are numbered consecutively across all texts. Boundary markers get line -1.
    newlines = np.flatnonzero(texts.values == ord("\n"))
    doc_indices = np.arange(len(texts))
    first_lines = np.searchsorted(newlines, texts.bounds[:-1]) + doc_indices
    is_listed = np.zeros(len(newlines) + len(texts), bool)
    is_listed[
        first_lines[lines.value_parent_indices().to_numpy()]
        + lines.flatten().to_numpy()
    ] = True
    word_lines = np.searchsorted(newlines, word_starts.values) + np.repeat(
        doc_indices, word_starts.lengths()
    )
    padded_lines = np.insert(word_lines, word_starts.bounds, -1)
    lower = np.minimum(padded_lines[:-1], padded_lines[1:])
    upper = np.maximum(padded_lines[:-1], padded_lines[1:])
    return (is_listed[upper] & ((lower == upper) | (lower < 0)))[upper >= 0]


def _hash_range_index(hashes: np.ndarray, n_buckets: np.ndarray | int) -> np.ndarray:
    """Map each word hash to one of `n_buckets` equal-width hash ranges."""
    return hashes * n_buckets >> HASH_BITS


def _count_bigrams_by_cell(
    batches: Iterator[pa.RecordBatch], passes: int, asked_in: int | None
) -> Iterator[pa.RecordBatch]:
    """Count bigrams by cell. For a scoring pass (`asked_in`), also record the document of each occurrence."""
    kind = "bigrams" if asked_in is None else "asked"
    for batch in batches:
        for rows, texts in arrays.iter_slabs(batch["text"]):
            (keys, doc_indices, word_starts), slab = extract_bigrams(texts), batch[rows]
            if kind == "asked":
                in_pass = np.flatnonzero(
                    _hash_range_index(keys >> HASH_BITS, passes) == asked_in
                )
                keys, doc_indices = keys[in_pass], doc_indices[in_pass]
            is_counted = np.ones(len(keys), bool)
            is_added = np.zeros(len(keys), bool)
            if "is_copy" in slab.schema.names:
                is_copy, is_repeated = (
                    np.array(slab[name].fill_null(False))
                    for name in ("is_copy", "is_repeated")
                )
                is_added = (is_repeated & ~is_copy)[doc_indices]
                is_counted = ~(
                    is_copy[doc_indices]
                    | _bigram_line_mask(texts, word_starts, slab["lines"])
                )
            del word_starts
            side = slab["side"].to_numpy().astype(np.uint64)[doc_indices]
            lang_ids = (
                slab["lang"]
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.uint64)[doc_indices]
            )
            row = _hash_range_index(keys >> HASH_BITS, side * passes)
            column = _hash_range_index(keys & HASH_MASK, side)
            cell_ids = lang_ids << np.uint64(40) | row << np.uint64(20) | column
            order = (
                pc.sort_indices(pa.array(cell_ids).dictionary_encode().indices)
                .to_numpy()
                .view(np.int64)
            )
            doc_keys, parts = slab["doc"].to_numpy(), []
            for start, end in pairwise(
                [
                    *np.flatnonzero(arrays.starts_run(cell_ids[order])).tolist(),
                    len(order),
                ]
            ):
                first, indices = order[start], order[start:end]
                # A row added by `_with_duplicate_flags` replaces one of its duplicates, so subtract its bigrams.
                n_duplicates = np.count_nonzero(
                    ~is_counted[indices]
                ) - np.count_nonzero(is_added[indices])
                if kind == "asked":
                    key_order = indices[np.argsort(keys[indices], kind="stable")]
                    encoded = HashArray.of_sorted(
                        keys[key_order]
                    ).to_arrays() + _encode_occurrences(
                        doc_indices[key_order], doc_keys
                    )
                else:
                    encoded = HashArray.of_sorted(
                        np.sort(keys[indices][is_counted[indices]])
                    ).to_arrays()
                lang, task = (
                    slab[name][doc_indices[first]].as_py() for name in ("lang", "task")
                )
                parts.append(
                    (
                        lang,
                        kind,
                        int(row[first]),
                        int(column[first]),
                        task,
                        pack(encoded),
                        n_duplicates,
                    )
                )
            yield pa.RecordBatch.from_struct_array(
                pa.array(parts, pa.struct(_PART_ARROW_SCHEMA))
            )


def _encode_occurrences(
    doc_indices: np.ndarray, doc_keys: np.ndarray
) -> list[np.ndarray]:
    """Return the keys of the referenced documents, and each occurrence's delta-encoded index into those keys."""
    is_present = np.bincount(doc_indices, minlength=len(doc_keys)) > 0
    dense_indices = (np.cumsum(is_present) - 1)[doc_indices]
    return [
        doc_keys[is_present].view(np.uint64),
        encode_modular_deltas(dense_indices, np.count_nonzero(is_present)),
    ]


def _merge_counts(
    parts: Iterator[pa.RecordBatch],
) -> tuple[HashArray, int, pa.RecordBatch]:
    """Return a group's merged counts, its ``copied`` total (0 if absent) and one sample row.

    Arrays are merged incrementally, so the buffer stays within about twice the size of the result.
    """
    buffer: list[HashArray] = []
    n_pending = n_duplicates = 0
    for batch in parts:
        if "copied" in batch.schema.names:
            n_duplicates += pc.sum(batch["copied"], min_count=0).as_py()
        for packed in batch["arrays"]:
            buffer.append(HashArray.from_arrays(unpack(packed.as_py())))
            n_pending += len(buffer[-1].keys)
            if n_pending > max(len(buffer[0].keys), 2**18):
                buffer, n_pending = [HashArray.total(buffer)], 0
    return HashArray.total(buffer), n_duplicates, batch[:1]


def _sum_document_scores(answers: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged, _, sample_row = _merge_counts(answers)
    columns = [
        pa.repeat(sample_row["lang"][0], len(merged.keys)),
        merged.keys.view(np.int64),
        *merged.counts,
    ]
    yield pa.record_batch(columns, ["lang", "doc", "surprisal", "bigrams"])


def _sum_parts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged, n_duplicates, sample_row = _merge_counts(parts)
    counts = merged.counts[0]
    summary = [
        len(counts),
        counts.sum(),
        *np.bincount(np.minimum(counts, 5), minlength=5)[1:5],
        n_duplicates,
    ]
    group_key = sample_row.select(["lang", "kind", "row", "column"])
    values = [
        pa.array([pack(merged.to_arrays())]),
        *(pa.array([value], pa.int64()) for value in summary),
    ]
    yield pa.record_batch(
        [*group_key.columns, *values],
        [*group_key.schema.names, "arrays", *_SUMMARY_COLUMNS, "copied"],
    )


def _compute_marginals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each cell's contribution to its row and column marginals."""
    for batch in batches:
        for lang, row, column, packed in zip(
            *batch.select(_CELL_KEYS).to_pydict().values(), batch["arrays"]
        ):
            cell = HashArray.from_arrays(unpack(packed.as_py()))
            counts = cell.counts[0]
            contexts = HashArray.of_sorted(
                cell.keys >> HASH_BITS, [counts, counts == 1, counts == 2, counts > 2]
            )
            words = HashArray.of_sorted(np.sort(cell.keys & HASH_MASK))
            parts = [
                (lang, "contexts", row, None, None, pack(contexts.to_arrays()), 0),
                (lang, "words", None, column, None, pack(words.to_arrays()), 0),
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(parts, pa.struct(_PART_ARROW_SCHEMA))
            )


class _CellModel:
    """The bigram, context and continuation counts needed to score any bigram in one cell."""

    def __init__(self, rows: dict[str, dict]):
        def load_array(kind: str, n_count_arrays: int) -> HashArray:
            return (
                HashArray.from_arrays(unpack(rows[kind]["arrays"]))
                if kind in rows
                else HashArray.empty(n_count_arrays)
            )

        self._bigrams = load_array("bigrams", 1)
        self._contexts = load_array("contexts", 4)
        self._words = load_array("words", 1)
        bigram_summary, (self._vocabulary, self._bigram_types, n1, n2, n3, n4) = rows[
            "totals"
        ]["summaries"]
        self._discounts = estimate_discounts(*bigram_summary[2:])
        self._word_discounts = estimate_discounts(n1, n2, n3, n4)
        self._reserved_for_any_word = self._word_discounts[1:] @ [
            n1,
            n2,
            self._vocabulary - n1 - n2,
        ]

    def probabilities(self, keys: np.ndarray, left_out: int) -> np.ndarray:
        """Return P(second word | first word) for each bigram, excluding `left_out` of its occurrences."""
        (raw_count,), (continuation_count,) = self._bigrams.find(
            keys
        ), self._words.find(keys & HASH_MASK)
        context_count, *successor_counts = self._contexts.find(keys >> HASH_BITS)
        left_out = np.minimum(raw_count, left_out)
        count = raw_count - left_out
        context_count = context_count - left_out
        continuation_count -= (count == 0) & (raw_count > 0)

        # All out-of-vocabulary words share a single vocabulary entry.
        uniform_mass = self._reserved_for_any_word / (self._vocabulary + 1)
        p_unigram = (
            continuation_count
            - self._word_discounts.take(continuation_count, mode="clip")
            + uniform_mass
        ) / self._bigram_types
        discount = self._discounts.take(count, mode="clip")
        backoff_mass = (
            self._discounts[1:] @ successor_counts
            - self._discounts.take(raw_count, mode="clip")
            + discount
        )
        return np.where(
            context_count > 0,
            (count - discount + backoff_mass * p_unigram)
            / np.maximum(context_count, 1),
            p_unigram,
        )


def _score_cell(rows: pa.Table, left_out: int) -> pa.Table:
    """Score each query array for one cell, returning the total surprisal and bigram count per document."""
    is_query = pc.equal(rows["kind"], "asked")
    model_rows = {
        row["kind"]: row for row in rows.filter(pc.invert(is_query)).to_pylist()
    }
    queries = rows.filter(is_query).select(["lang", "task", "arrays"])
    if not model_rows:
        # A language with no counted words has no model.
        return queries.slice(0, 0)
    cell_model = _CellModel(model_rows)
    packed_scores = []
    for packed in queries["arrays"]:
        *encoded, doc_keys, doc_deltas = unpack(packed.as_py())
        query = HashArray.from_arrays(encoded)
        doc_indices = decode_modular_deltas(doc_deltas, len(doc_keys))
        surprisals = np.rint(
            -np.log(cell_model.probabilities(query.keys, left_out)) * _UNITS_PER_NAT
        )
        sums = np.bincount(doc_indices, np.repeat(surprisals, query.counts[0]))
        order = np.argsort(doc_keys)
        scores = HashArray.of_sorted(
            doc_keys[order],
            [sums[order].astype(np.int64), np.bincount(doc_indices)[order]],
        )
        packed_scores.append(pack(scores.to_arrays()))
    return queries.set_column(2, "arrays", pa.array(packed_scores, pa.binary()))
