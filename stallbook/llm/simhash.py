"""Near-duplicate detection using SimHash, with pivot-based pruning of candidate pairs."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from stallbook.llm import arrays, frames
from stallbook.operators.graph import connected_components
from stallbook.operators.joins import spread_lookup
from stallbook.sources.scratch import ScratchFolder, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Buckets with more fingerprints than this are split further. Does not affect the result.
BUCKET_SIZE = 1024
_SHINGLE_SEED = 42
_PIVOTS = np.array(
    [xxhash.xxh64_intdigest(b"pivot", seed) for seed in range(32)], np.uint64
)
_ROWS_PER_TABLE = 16_384


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Documents match if their fingerprints are within Hamming distance `max_distance`, and groups are the connected
    components of those matches. No match is missed. Only fingerprints are shuffled, and identical ones are
    deduplicated first, so they generate no pairs. Very large groups are salted for the join that assigns group ids.

    Null, empty or blank text has fingerprint zero, which is matched like any other. Long texts are not truncated.
    Rows with duplicate or null ids are matched on their own text; a group with only null ids has a null
    ``component_id``. Other columns are dropped.
    """
    fingerprints_df = materialize(_compute_fingerprints(docs, shingle_words))
    grouped_df = spread_lookup(
        fingerprints_df,
        _select_group_representatives(fingerprints_df, max_distance, bucket_size),
        "fingerprint",
    )
    component_id = when(isnull("leader"), col("doc_id")).otherwise(col("leader.doc_id"))
    return grouped_df.select(
        "doc_id", "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, preserving the columns of `docs`.

    The row with the smallest id is kept, with null ids sorting last. Ties are broken by text hash, then by the
    other columns serialized as JSON.
    """
    identity = frames.identity()
    with ScratchFolder(docs.sparkSession) as scratch:
        fingerprints_df = scratch.materialize(
            _compute_fingerprints(docs, shingle_words)
        )
        grouped_df = spread_lookup(
            fingerprints_df,
            _select_group_representatives(fingerprints_df, max_distance, bucket_size),
            "fingerprint",
            "inner",
        )
        is_representative = (col("id") == col("leader.id")) & (
            col("text_hash") == col("leader.text_hash")
        )
        key_counts_df = materialize(
            grouped_df.groupBy(*identity, is_representative.alias("leads")).count()
        )

    join_keys = [frames.temp_column_name() for _ in identity]
    rank_col = frames.temp_column_name()
    keyed_df = docs.withColumns(dict(zip(join_keys, identity.values())))

    def filter_by_keys(condition: Column, how: str) -> DataFrame:
        # These keys grow with the corpus, so don't broadcast them. A shuffle hash join avoids sorting the texts.
        return keyed_df.join(
            key_counts_df.where(condition)
            .select(*identity)
            .toDF(*join_keys)
            .hint("shuffle_hash"),
            join_keys,
            how,
        )

    unique_df = filter_by_keys(~col("leads") | (col("count") > 1), "left_anti")
    needs_tiebreak = col("leads") & (col("count") > 1)
    if key_counts_df.where(needs_tiebreak).isEmpty():
        return unique_df.drop(*join_keys)
    tiebreak_window = Window.partitionBy(join_keys).orderBy(
        to_json(struct(docs["*"]).dropFields("text"))
    )
    ranked_df = filter_by_keys(needs_tiebreak, "left_semi").withColumn(
        rank_col, row_number().over(tiebreak_window)
    )
    return unique_df.union(ranked_df.where(col(rank_col) == 1).drop(rank_col)).drop(
        *join_keys
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return a text's SimHash as a signed integer: the bits set in more than half of its shingles' XXH64 hashes.

    Words are ASCII-lowercased and split on ASCII whitespace. A text shorter than `shingle_words` is one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, _SHINGLE_SEED) for shingle in shingles], "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def link_within_buckets(
    fingerprints: np.ndarray, buckets: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the root index of each fingerprint's connected component within its bucket.

    By the triangle inequality, the distance between two fingerprints is at least the difference of their distances
    to any pivot, so a pair is pruned if any such difference exceeds `max_distance`. Rows are sorted by distance to
    the first pivot, so pairs it would prune are never generated. The rest are checked by exact Hamming distance.
    """
    pivot_distances = np.bitwise_count(fingerprints[:, None] ^ _PIVOTS).astype(np.int8)
    # Distances are at most 64, so spacing buckets 256 apart prevents pairs across buckets.
    sort_keys = np.unique(buckets, return_inverse=True)[1] * 256 + pivot_distances[:, 0]
    order = np.argsort(sort_keys)
    pivot_distances = pivot_distances[order]
    sort_keys = sort_keys[order]
    range_ends = np.searchsorted(sort_keys, sort_keys + max_distance, "right")
    roots = np.arange(len(fingerprints))
    active = np.arange(len(fingerprints))
    lag = 1
    while len(active := active[active + lag < range_ends[active]]):
        candidates = active[
            np.abs(pivot_distances[active] - pivot_distances[active + lag]).max(axis=1)
            <= max_distance
        ]
        left = order[candidates]
        right = order[candidates + lag]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        roots = _union_roots(roots, left[is_match], right[is_match])
        lag += 1
    return roots


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's union-find sets, attaching the larger root to the smaller until both share a root."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle must have at least one word")

    def fingerprint_slab(texts: arrays.Ragged) -> pa.Array:
        return pa.array(
            [fingerprint(text.tobytes(), shingle_words) for text in texts], pa.int64()
        )

    fingerprints = frames.map_text_slabs(fingerprint_slab, "long").alias("fingerprint")
    return docs.select(
        *frames.alias_columns(frames.identity()),
        col("doc_id").cast("long"),
        fingerprints,
    )


def _select_group_representatives(
    fingerprints_df: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Map each ``fingerprint`` in a multi-row group to the group's first row, returned as ``leader``."""
    if not 0 <= max_distance < bucket_size.bit_length() - 1:
        raise ValueError(
            "The distance must be at least 0, and a bucket must hold 2 ** (distance + 1) fingerprints"
        )
    with frames.workspace(fingerprints_df.sparkSession) as scratch:
        first_row = F.min(struct("id", "text_hash", "doc_id")).alias("leader")
        distinct_df = scratch.materialize(
            fingerprints_df.groupBy("fingerprint").agg(
                first_row, count("*").alias("copies")
            )
        )
        edges_df = (
            _bucket_fingerprints(distinct_df, max_distance, bucket_size, scratch)
            .repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(
                partial(_find_local_components, max_distance=max_distance),
                "member long, link long",
            )
        )
        labels_df = connected_components(
            scratch.materialize(edges_df)
        ).withColumnRenamed("member", "fingerprint")
        members_df = scratch.materialize(
            distinct_df.join(labels_df, "fingerprint", "left")
            .where(isnotnull("label") | (col("copies") > 1))
            .select(
                "fingerprint", "leader", coalesce("label", "fingerprint").alias("label")
            )
        )
        representatives_df = members_df.groupBy("label").agg(
            F.min("leader").alias("leader")
        )
        return materialize(
            spread_lookup(
                members_df.drop("leader"), representatives_df, "label", "inner"
            ).drop("label")
        )


def _bucket_fingerprints(
    distinct_df: DataFrame, max_distance: int, bucket_size: int, scratch: ScratchFolder
) -> DataFrame:
    """Assign fingerprints to buckets of at most `bucket_size` so that every near-duplicate pair shares a bucket.

    By the pigeonhole principle, near-duplicates agree on at least one of ``max_distance + 1`` bit blocks. A bucket
    holds the fingerprints that agree on the bits of a ``mask``. Oversized buckets are split on the remaining bits.
    """

    @arrow_udf("array<long>")
    def refine_masks_udf(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        refined = [
            _refine_masks(mask, max_distance + 1)
            for mask in encoded.dictionary.to_pylist()
        ]
        return pa.array(refined, pa.list_(pa.int64())).take(encoded.indices)

    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias(
        "bucket"
    )
    masks = array(
        *[lit(mask).cast("long") for mask in _refine_masks(0, max_distance + 1)]
    )
    pending_df, finalized_dfs = distinct_df, []
    while True:
        bucketed_df = pending_df.select(
            "fingerprint", explode(masks).alias("mask")
        ).select("*", bucket)
        oversized_df = scratch.materialize(
            bucketed_df.groupBy("bucket").count().where(col("count") > bucket_size)
        )
        finalized_dfs.append(
            bucketed_df.join(oversized_df, "bucket", "left_anti").select(
                "bucket", "fingerprint"
            )
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.union, finalized_dfs)
        to_split_df = bucketed_df.join(oversized_df, "bucket", "left_semi")
        pending_df = scratch.materialize(
            to_split_df.select("fingerprint", refine_masks_udf("mask").alias("masks"))
        )
        masks = col("masks")


def _refine_masks(mask: int, n_blocks: int) -> list[int]:
    """Split the unset bits of `mask` evenly into `n_blocks` and return `mask` plus each block, as signed integers."""
    unset_bits = [
        -(1 << bit) if bit == 63 else 1 << bit
        for bit in range(64)
        if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[block::n_blocks]) for block in range(n_blocks)]


def _find_local_components(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield one edge per bucket from each matched fingerprint to its component root, regardless of its match count."""
    for batch in arrays.rebatch_by_bucket(batches, _ROWS_PER_TABLE):
        fingerprints = batch["fingerprint"].to_numpy()
        roots = link_within_buckets(
            fingerprints.view(np.uint64), batch["bucket"].to_numpy(), max_distance
        )
        has_match = np.bincount(roots)[roots] > 1
        yield pa.record_batch(
            {"member": fingerprints[has_match], "link": fingerprints[roots[has_match]]}
        )
