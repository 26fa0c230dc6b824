"""Find duplicate clusters (families) with MinHash over 3-word shingles (Broder, 1997), and find duplicate lines."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    posexplode,
    size,
    split,
    struct,
    xxhash64,
    zip_with,
)

from stallbook.llm import arrays, frames, kneser_ney
from stallbook.operators.graph import connected_components
from stallbook.operators.joins import lookup, spread_lookup
from stallbook.sources.scratch import ScratchFolder, materialize

# Each odd multiplier permutes the shingle hashes. A signature holds the minimum hash under each permutation.
_MINHASH_PERMUTATIONS = np.array(
    [xxhash.xxh32_intdigest(b"order", seed) | 1 for seed in range(64)], np.uint32
)
# Each band covers two signature positions. Texts matching in half of the positions share a bucket 99% of the time.
_LSH_BANDS = 16
# Jaccard similarity (expected fraction of matching positions) of two texts that each share half of their shingles.
_MIN_SIMILARITY = 1 / 3


def find_duplicate_families(docs: DataFrame) -> DataFrame:
    """Assign a ``family`` to each ``doc`` (`kneser_ney.document_key`) with an exact or near duplicate in its language.

    Texts with the same words, and duplicate rows, always share a family. Near-duplicates are linked by estimated
    Jaccard similarity, and a family is a connected component of those links. No all-pairs comparison is needed,
    regardless of family size.
    """
    signature = frames.map_text_slabs(_minhash_signatures, "array<int>").alias(
        "signature"
    )
    signatures_df = docs.select(
        kneser_ney.document_key().alias("doc"),
        kneser_ney.language().alias("lang"),
        signature,
    )
    with frames.workspace(docs.sparkSession) as scratch:
        signatures_df = scratch.materialize(
            signatures_df.withColumn("member", xxhash64("lang", "signature"))
        )
        counts_df = scratch.materialize(
            signatures_df.groupBy("member", "lang", "signature").count()
        )
        near_edges_df = _link_similar_signatures(counts_df, scratch).select(
            explode(array("member", "link")).alias("member"), "link"
        )
        exact_edges_df = counts_df.where(col("count") > 1).select(
            "member", col("member").alias("link")
        )
        components_df = connected_components(
            scratch.materialize(near_edges_df.union(exact_edges_df).distinct())
        )
        labelled_df = spread_lookup(
            signatures_df.select("doc", "member"), components_df, "member", "inner"
        )
        return materialize(
            labelled_df.select("doc", col("label").alias("family")).distinct()
        )


def find_duplicate_text(docs: DataFrame, members_df: DataFrame) -> DataFrame:
    """Find the documents and lines to skip so that each family, and each line shared across families, counts once.

    `members_df` has each ``doc`` from `find_duplicate_families` with its ``family``, row count (``rows``) and score
    (``merit``). The highest-scoring document represents its family, and the others are flagged ``is_copy``. In the
    result, ``is_repeated`` flags a ``doc`` that occurs in multiple rows, and ``lines`` lists the zero-based indices
    of its lines that are counted elsewhere.
    """
    with frames.workspace(docs.sparkSession) as scratch:
        members_df = scratch.materialize(members_df)
        representatives_df = members_df.groupBy("family").agg(
            F.max(struct("merit", "doc"))["doc"].alias("leader")
        )
        flag_cols = {
            "is_copy": col("doc") != col("leader"),
            "is_repeated": col("rows") > 1,
        }
        flags_df = scratch.materialize(
            spread_lookup(members_df, representatives_df, "family").select(
                "doc", *frames.alias_columns(flag_cols)
            )
        )

        lines_df = scratch.materialize(
            _hash_lines(docs).join(flags_df.where("is_copy"), "doc", "left_anti")
        )
        position = struct("doc", "number")
        is_shared = F.min("doc") != F.max("doc")
        shared_lines_df = (
            lines_df.groupBy("line")
            .agg(F.min(position).alias("first"), is_shared.alias("shared"))
            .where("shared")
        )
        duplicate_lines_df = spread_lookup(
            lines_df, shared_lines_df, "line", "inner"
        ).where(position != col("first"))
        duplicates_df = flags_df.join(
            duplicate_lines_df.groupBy("doc").agg(collect_set("number").alias("lines")),
            "doc",
            "full",
        )
        return materialize(
            duplicates_df.fillna(False).where(
                col("is_copy") | col("is_repeated") | isnotnull("lines")
            )
        )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line with its ``doc`` key, line ``number`` and ``line`` hash."""
    texts_df = docs.select(
        kneser_ney.document_key().alias("doc"),
        kneser_ney.language().alias("lang"),
        "text",
    )
    lines_df = texts_df.select(
        "doc", "lang", posexplode(split(col("text").cast("string"), "\n"))
    )
    line = btrim("col", lit(" \t\r"))
    return lines_df.where(line != "").select(
        "doc", col("pos").alias("number"), xxhash64("lang", line).alias("line")
    )


def _minhash_signatures(texts: arrays.Ragged) -> pa.Array:
    """Compute the MinHash signature of each text. A text with no words gets all zeros."""
    bigram_keys, doc_indices, _ = kneser_ney.extract_bigrams(texts)
    is_same_doc = doc_indices[:-1] == doc_indices[1:]
    shingle_hashes = arrays.mix_bits(
        arrays.mix_bits(bigram_keys[:-1]) + bigram_keys[1:]
    ).astype(np.uint32)[is_same_doc]
    nonempty_docs, starts = np.unique(doc_indices[1:][is_same_doc], return_index=True)
    signatures = np.zeros((len(texts), len(_MINHASH_PERMUTATIONS)), np.uint32)
    for position, multiplier in enumerate(_MINHASH_PERMUTATIONS):
        signatures[nonempty_docs, position] = np.minimum.reduceat(
            shingle_hashes * multiplier, starts
        )
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(_MINHASH_PERMUTATIONS)
    return pa.ListArray.from_arrays(offsets, signatures.view(np.int32).ravel())


def _link_similar_signatures(
    signatures_df: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Pair each ``member`` with the smallest member (``link``) of each of its LSH buckets, if similar enough."""
    band_hashes = [
        xxhash64("lang", lit(band), F.slice("signature", 2 * band + 1, 2))
        for band in range(_LSH_BANDS)
    ]
    bucketed_df = signatures_df.select(
        "member", explode(array(*band_hashes)).alias("bucket")
    )
    bucket_stats_df = bucketed_df.groupBy("bucket").agg(
        F.min("member").alias("link"), count("*").alias("members")
    )
    collisions_df = spread_lookup(
        bucketed_df, bucket_stats_df.where(col("members") > 1), "bucket", "inner"
    )
    candidates_df = scratch.materialize(
        collisions_df.where(col("member") != col("link"))
        .select("member", "link")
        .distinct()
    )
    link_signatures_df = signatures_df.select("member", "signature").toDF(
        "link", "other"
    )
    pairs_df = lookup(
        spread_lookup(candidates_df, link_signatures_df, "link", "inner"),
        signatures_df,
        "member",
        "inner",
    )
    matches = array_remove(
        zip_with("signature", "other", lambda left, right: left == right), False
    )
    return pairs_df.where(
        size(matches) >= _MIN_SIMILARITY * len(_MINHASH_PERMUTATIONS)
    ).select("member", "link")
