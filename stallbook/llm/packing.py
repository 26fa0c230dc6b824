"""Cost-balanced packing of documents into training sequences."""

import heapq
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)

from stallbook.llm import arrays, frames, tokenizing
from stallbook.llm.arrays import Ragged

# For n tokens, a transformer layer of hidden size d costs 24*n*d^2 FLOPs in dense layers and 4*n^2*d in attention.
# This is the ratio of the attention coefficient to the dense coefficient at d = 1024.
ATTENTION_WEIGHT = 1 / (6 * 1024)
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Piece(NamedTuple):
    """A slice of `length` tokens from `start` in a `document`, placed at `offset` in a `sequence`."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    attention_weight: float = ATTENTION_WEIGHT,
    pool_tokens: int = 2**20,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `capacity` tokens with similar training cost.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``, its
    ``sequence_id`` and ``offset`` in that sequence, its estimated ``cost``, and its token ``ids`` as little-endian
    unsigned 32-bit integers.

    Each task packs its own partition in pools of about `pool_tokens`, so there is no shuffle and each pool needs
    less than one sequence of padding. Nearby input rows share sequences, so shuffle `docs` first to mix sources.
    Sequence ids are unique but not consecutive and depend on the input partitioning, so materialize the result if
    it will be read more than once.

    Every row is treated as a document, even with a duplicate or null id, and ends with `end_id`. A null or empty
    text yields only that token, and a text longer than a sequence is split. Other columns are dropped.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    get_encoder = frames.broadcast_with_worker_cache(
        docs.sparkSession,
        tokenizing.read_tokenizer_definition(tokenizer),
        tokenizing.Encoder,
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (batch.select(["doc_id", "task"])[rows], get_encoder()(texts, end_id))
            for batch in batches
            for rows, texts in arrays.iter_slabs(batch["text"])
        )
        n_sequences = 0
        for pool, ids in _iter_pools(encoded, pool_tokens):
            pieces = Piece(
                *np.array(
                    assign_to_sequences(
                        ids.lengths().tolist(), capacity, attention_weight
                    )
                ).T
            )
            packed_ids = ids.values[
                arrays.concat_ranges(
                    ids.bounds[pieces.document] + pieces.start, pieces.length
                )
            ]
            yield pa.record_batch(
                {
                    "doc_id": pool["doc_id"].take(pieces.document),
                    "start": pieces.start,
                    "length": pieces.length,
                    "doc_tokens": ids.lengths()[pieces.document],
                    "sequence_id": (pool["task"][0].as_py() << 32)
                    + n_sequences
                    + pieces.sequence,
                    "offset": pieces.offset,
                    "ids": arrays.to_binary(
                        Ragged(packed_ids, arrays.lengths_to_offsets(pieces.length))
                    ),
                }
            )
            n_sequences += int(pieces.sequence.max()) + 1

    texts_df = docs.select(
        col("doc_id").cast("long"),
        spark_partition_id().alias("task"),
        frames.to_utf8().alias("text"),
    )
    return texts_df.mapInArrow(pack_partition, _PIECE_SCHEMA).withColumn(
        "cost", cost(col("length"), attention_weight)
    )


def build_training_sequences(
    pieces_df: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate pieces into one row per sequence: ``ids`` padded to `capacity`, ``piece_lengths`` and ``cost``."""
    padding = lit(np.array(pad_id, tokenizing.ID_TYPE).tobytes())
    ids = expr("listagg(ids) WITHIN GROUP (ORDER BY offset)")
    return pieces_df.groupBy("sequence_id").agg(
        rpad(ids, capacity * tokenizing.ID_TYPE.itemsize, padding).alias("ids"),
        sort_array(collect_list(struct("offset", "length")))["length"].alias(
            "piece_lengths"
        ),
        F.sum("cost").alias("cost"),
    )


def cost[Number](length: Number, attention_weight: float) -> Number:
    """Estimate the compute cost of a piece that attends only to itself, in units of one token's dense-layer cost."""
    return length + attention_weight * length * length


def assign_to_sequences(
    lengths: list[int], capacity: int, attention_weight: float
) -> list[Piece]:
    """Greedily assign documents, longest first, to the lowest-cost sequence with enough free space.

    Uses the minimum number of sequences that can hold all tokens. A document that fits in none is split: it fills
    the sequence with the most free space and the remainder is requeued. Ties are broken by the lowest document and
    sequence index. The result is sorted by sequence and offset.
    """
    pending = [
        (-length, doc_index, 0) for doc_index, length in enumerate(lengths) if length
    ]
    heapq.heapify(pending)
    # As documents get shorter, sequences with enough free space move from `usage_heap` to `cost_heap`.
    usage_heap = [
        (0, 0.0, seq_index) for seq_index in range(-(-sum(lengths) // capacity))
    ]
    cost_heap: list[tuple[float, int, int]] = []
    pieces = []
    while pending:
        _, doc_index, start = heapq.heappop(pending)
        remaining = lengths[doc_index] - start
        while usage_heap and usage_heap[0][0] + remaining <= capacity:
            used_tokens, seq_cost, seq_index = heapq.heappop(usage_heap)
            heapq.heappush(cost_heap, (seq_cost, seq_index, used_tokens))
        if cost_heap:
            seq_cost, seq_index, used_tokens = heapq.heappop(cost_heap)
        else:
            used_tokens, seq_cost, seq_index = heapq.heappop(usage_heap)
        length = min(remaining, capacity - used_tokens)
        pieces.append(Piece(doc_index, start, length, seq_index, used_tokens))
        heapq.heappush(
            usage_heap,
            (
                used_tokens + length,
                seq_cost + cost(length, attention_weight),
                seq_index,
            ),
        )
        if length < remaining:
            heapq.heappush(pending, (length - remaining, doc_index, start + length))
    return sorted(pieces, key=lambda piece: (piece.sequence, piece.offset))


def _iter_pools(
    encoded: Iterable[tuple[pa.RecordBatch, Ragged]], pool_tokens: int
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Concatenate batches and their token ids into pools of at least `pool_tokens`. The last pool may be smaller."""
    pool = None
    for batch, ids in encoded:
        if pool:
            bounds = np.concatenate(
                [pool[1].bounds[:-1], ids.bounds + pool[1].bounds[-1]]
            )
            batch = pa.concat_batches([pool[0], batch])
            ids = Ragged(np.concatenate([pool[1].values, ids.values]), bounds)
        pool = batch, ids
        if len(ids.values) >= pool_tokens:
            yield pool
            pool = None
    if pool:
        yield pool
