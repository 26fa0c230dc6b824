"""Exact substring deduplication: remove all but the first occurrence of long passages using bucketed suffix sorting.

A *window* is a substring of the minimum length. Its *anchor* (minimizer) is its q-gram with the smallest hash, so
identical windows have the same anchor at the same offset. Adjacent windows usually share an anchor, and together
form a *segment*. Spark buckets the segments by anchor, and each task sorts the suffixes in its buckets using
bucket-pointer refinement. Hashes are only used for bucketing; equality is checked on the bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from stallbook.llm import arrays, frames, suffix_sort
from stallbook.llm.arrays import Ragged
from stallbook.llm.suffix_sort import Q
from stallbook.operators.joins import HOT_KEY_ROWS
from stallbook.sources.scratch import ScratchFolder, materialize

MIN_BYTES = 100
# Buckets with more distinct segments than this are split further. Does not affect the result.
BUCKET_SIZE = 1000
# Maximum number of hot buckets to salt, largest first. Any other bucket holds under 1/N of the segments.
_SALTED_BUCKETS = 1024
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_SEGMENT_SCHEMA = (
    "bucket long, bytes binary, anchor_at int, id long, text_hash long, start long"
)
# Chunk sizes that keep each step's arrays in the CPU cache.
_WINDOWS_PER_STEP = 2**15
_BYTES_PER_SORT = 2**18
_FIELD_MASK = 2**16 - 1


def with_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Add ``repeated_spans``: the byte ranges covered by substrings of length `min_bytes` that also occur earlier.

    An earlier occurrence is one in a document with a smaller ``doc_id``, or at a lower offset in the same document.
    Matches may overlap but never cross documents. Each span has ``start`` and ``end`` UTF-8 byte offsets in ``text``.

    Null or short texts have no spans, and long texts are not truncated. Null ids sort last, and different texts with
    the same id are ordered by hash. Rows with the same id and text count as one document and get the same spans.
    """
    joined_df = frames.left_join_on_expressions(
        docs, _find_repeated_spans(docs, min_bytes, bucket_size), frames.identity()
    )
    return joined_df.withColumn(
        "repeated_spans", coalesce("repeated_spans", array().cast(_SPANS_TYPE))
    )


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Remove the spans found by `with_repeated_spans` from each ``text``, preserving the columns of `docs`.

    Characters partially covered by a span are also removed. Documents whose entire text is removed are dropped;
    those that were already null or empty are kept unchanged.
    """
    spans_col = frames.temp_column_name()
    has_spans_col = frames.temp_column_name()
    spans_df = _find_repeated_spans(docs, min_bytes, bucket_size).withColumnRenamed(
        "repeated_spans", spans_col
    )
    joined_df = frames.left_join_on_expressions(
        docs, spans_df, frames.identity()
    ).withColumn(has_spans_col, isnotnull(spans_col))
    # Explode an array of zero or one texts, because a row filter would make Spark evaluate the span removal twice.
    remaining_text = F.filter(
        array(frames.remove_text_spans(col(spans_col))),
        lambda text: ~col(has_spans_col) | (text != ""),
    )
    return joined_df.withColumn("text", explode(remaining_text)).drop(
        spans_col, has_spans_col
    )


def _find_repeated_spans(
    docs: DataFrame, min_bytes: int, bucket_size: int
) -> DataFrame:
    """Return the `frames.identity` columns and ``repeated_spans`` for each document that may contain repeats."""
    if not Q <= min_bytes <= _WINDOWS_PER_STEP:
        raise ValueError(
            f"A passage must have between {Q} and {_WINDOWS_PER_STEP} bytes"
        )
    key_cols = list(frames.identity())
    texts_df = docs.select(
        *frames.alias_columns(frames.identity()), frames.to_utf8().alias("text")
    )
    with frames.workspace(docs.sparkSession) as scratch:
        # Single-segment buckets contain no repeats, so counting anchors first avoids shuffling most of the text.
        anchors_df = texts_df.mapInArrow(
            partial(_extract_anchors, min_bytes=min_bytes),
            "bucket long, id long, text_hash long, place long",
        )
        shared_buckets_df = scratch.materialize(
            anchors_df.groupBy("bucket").count().where(col("count") > 1)
        )
        candidates_df = scratch.materialize(
            _filter_to_shared_buckets(anchors_df, shared_buckets_df)
            .groupBy(key_cols)
            .agg(collect_set("place").alias("places"))
        )
        # Materialize the segments so the texts' shuffle files can be freed before the segments are shuffled.
        segments_df = scratch.materialize(
            texts_df.join(candidates_df, key_cols).mapInArrow(
                partial(_extract_segments, min_bytes=min_bytes), _SEGMENT_SCHEMA
            )
        )
        first_occurrences_df = (
            _split_oversized_buckets(segments_df, min_bytes, bucket_size, scratch)
            .repartition("bucket")
            .sortWithinPartitions("bucket", *key_cols, "start")
            .mapInArrow(
                partial(_find_first_occurrences, min_bytes=min_bytes),
                "id long, text_hash long, place long",
            )
            .groupBy(key_cols)
            .agg(collect_list("place").alias("originals"))
        )
        spans_df = candidates_df.join(
            first_occurrences_df, key_cols, "left"
        ).mapInArrow(
            partial(_merge_repeated_windows, min_bytes=min_bytes),
            f"id long, text_hash long, repeated_spans {_SPANS_TYPE}",
        )
        return materialize(spans_df)


def _filter_to_shared_buckets(
    anchors_df: DataFrame, shared_buckets_df: DataFrame
) -> DataFrame:
    """Keep the anchors whose bucket is in `shared_buckets_df`, which holds a ``count`` per bucket.

    Anchors in hot buckets are known to match, so to avoid skew they are spread evenly over salt keys that always match.
    """
    hot_buckets_df = (
        shared_buckets_df.where(col("count") > HOT_KEY_ROWS)
        .orderBy(desc("count"), "bucket")
        .limit(_SALTED_BUCKETS)
    )
    is_hot = col("bucket").isin([row.bucket for row in hot_buckets_df.collect()])
    salt = pmod(xxhash64(*anchors_df.columns), lit(_SALTED_BUCKETS))
    salted_df = anchors_df.withColumn(
        "bucket", when(is_hot, salt).otherwise(col("bucket"))
    )
    salt_keys_df = anchors_df.sparkSession.range(_SALTED_BUCKETS, numPartitions=1)
    return salted_df.join(
        shared_buckets_df.select("bucket").union(salt_keys_df), "bucket", "left_semi"
    ).drop("bucket")


def _split_oversized_buckets(
    segments_df: DataFrame, min_bytes: int, bucket_size: int, scratch: ScratchFolder
) -> DataFrame:
    """Deduplicate segments, keeping the earliest, and split buckets to at most `bucket_size` segments each.

    An oversized bucket is first rehashed on most of each window's bytes, then on all of them if still too large.
    """
    finalized_dfs = []
    for stride in (Q, 1):
        segments_df = scratch.materialize(_deduplicate_segments(segments_df))
        oversized_df = scratch.materialize(
            segments_df.groupBy("bucket").count().where(col("count") > bucket_size)
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, finalized_dfs, segments_df)
        finalized_dfs.append(segments_df.join(oversized_df, "bucket", "left_anti"))
        segments_df = _split_segments(
            segments_df.join(oversized_df, "bucket", "left_semi"), min_bytes, stride
        )
    return reduce(
        DataFrame.unionByName, finalized_dfs, _deduplicate_segments(segments_df)
    )


def _deduplicate_segments(segments_df: DataFrame) -> DataFrame:
    """Drop later copies of a segment, which hold no first occurrence. Map-side aggregation avoids shuffling them."""
    content_cols = ["bucket", "bytes", "anchor_at"]
    first_occurrence = F.min(struct("id", "text_hash", "start")).alias("first")
    return (
        segments_df.groupBy(content_cols)
        .agg(first_occurrence)
        .select(*content_cols, "first.*")
    )


def _split_segments(segments_df: DataFrame, min_bytes: int, stride: int) -> DataFrame:
    """Split segments into anchor-aligned runs of `stride` windows, bucketed by the bytes those windows share."""
    anchor_offset = col("anchor_at")
    last_window = length("bytes") - min_bytes
    run_indices = sequence(
        floor((anchor_offset - last_window) / stride), floor(anchor_offset / stride)
    )
    shared_start = (anchor_offset - col("run") * stride).cast("int")
    first_start = greatest(shared_start - stride + 1, lit(0))
    last_start = least(shared_start, last_window)
    return segments_df.withColumn("run", explode(run_indices)).select(
        xxhash64(
            "bucket",
            "run",
            substring("bytes", shared_start + 1, min_bytes - stride + 1),
        ).alias("bucket"),
        substring("bytes", first_start + 1, last_start - first_start + min_bytes).alias(
            "bytes"
        ),
        (anchor_offset - first_start).alias("anchor_at"),
        "id",
        "text_hash",
        (col("start") + first_start).alias("start"),
    )


def _place(
    start: np.ndarray, n_windows: np.ndarray, anchor_offset: np.ndarray | int = 0
) -> np.ndarray:
    """Bit-pack the location of a run of windows into one integer, which takes a third of the space in a shuffle row."""
    return start << 32 | n_windows << 16 | anchor_offset


def _unpack_location(location: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return location >> 32, location >> 16 & _FIELD_MASK, location & _FIELD_MASK


def _anchor_bytes(min_bytes: int) -> int:
    """Return the anchor length, about a third of a window: long enough to be rare, yet shared by many windows."""
    return Q * min(max(min_bytes // (3 * Q), 1), 8)


def _anchor_hashes(grams_by_offset: list[np.ndarray]) -> np.ndarray:
    """Hash the anchors, given one array for each of their consecutive `Q`-byte chunks."""
    return arrays.mix_bits(
        reduce(lambda hashes, grams: arrays.mix_bits(hashes) + grams, grams_by_offset)
    )


def _anchor_positions(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return each window's anchor position in `data`, which must be under 2**16 bytes. Ties go to the leftmost."""
    grams = suffix_sort.q_grams(data)
    anchor_length = _anchor_bytes(min_bytes)
    n_positions = len(data) - anchor_length + 1
    hashes = _anchor_hashes(
        [grams[offset : offset + n_positions] for offset in range(0, anchor_length, Q)]
    )
    rolling_min = hashes & ~np.uint64(_FIELD_MASK) | np.arange(
        n_positions, dtype=np.uint64
    )
    width = 1
    n_candidates = min_bytes - anchor_length + 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    return rolling_min.view(np.int64) & _FIELD_MASK


def _anchor_buckets(
    data: np.ndarray, anchors: np.ndarray, min_bytes: int
) -> np.ndarray:
    grams = np.lib.stride_tricks.sliding_window_view(data, _anchor_bytes(min_bytes))[
        anchors
    ].view(np.uint64)
    return _anchor_hashes(list(grams.T)).view(np.int64)


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the bucket and packed location of every segment in each text."""
    for batch in batches:
        for rows, texts in arrays.iter_slabs(batch["text"], 2**20):
            if len(texts.values) < min_bytes:
                continue
            anchors = np.concatenate(
                [
                    offset
                    + _anchor_positions(
                        texts.values[
                            offset : offset + _WINDOWS_PER_STEP + min_bytes - 1
                        ],
                        min_bytes,
                    )
                    for offset in range(
                        0, len(texts.values) - min_bytes + 1, _WINDOWS_PER_STEP
                    )
                ]
            )
            is_segment_start = arrays.starts_run(anchors)
            is_segment_start[texts.bounds[texts.bounds < len(is_segment_start)]] = True
            starts = np.flatnonzero(is_segment_start)
            row_indices = texts.owners(starts)
            # Exclude windows that cross into the next text.
            ends = np.minimum(
                np.append(starts[1:], len(is_segment_start)),
                texts.bounds[row_indices + 1] - min_bytes + 1,
            )
            starts, ends, row_indices = (
                values[starts < ends] for values in (starts, ends, row_indices)
            )
            yield pa.record_batch(
                {
                    "bucket": _anchor_buckets(texts.values, anchors[starts], min_bytes),
                    "id": batch["id"][rows].take(row_indices),
                    "text_hash": batch["text_hash"][rows].take(row_indices),
                    "place": _place(
                        starts - texts.bounds[row_indices],
                        ends - starts,
                        anchors[starts] - starts,
                    ),
                }
            )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's segments at the packed locations in ``places``."""
    for batch in batches:
        texts = arrays.from_binary(batch["text"])
        chunk_size = 2**20 // min_bytes
        locations = batch["places"].flatten().to_numpy()
        parent_indices = batch["places"].value_parent_indices().to_numpy()
        for i in range(0, len(locations), chunk_size):
            (start, n_windows, anchor_offset), row_indices = (
                _unpack_location(locations[i : i + chunk_size]),
                parent_indices[i : i + chunk_size],
            )
            buffer_starts = texts.bounds[row_indices] + start
            lengths = n_windows + min_bytes - 1
            content = Ragged(
                texts.values[arrays.concat_ranges(buffer_starts, lengths)],
                arrays.lengths_to_offsets(lengths),
            )
            yield pa.record_batch(
                {
                    "bucket": _anchor_buckets(
                        texts.values, buffer_starts + anchor_offset, min_bytes
                    ),
                    "bytes": arrays.to_binary(content),
                    "anchor_at": anchor_offset.astype(np.int32),
                    "id": batch["id"].take(row_indices),
                    "text_hash": batch["text_hash"].take(row_indices),
                    "start": start,
                }
            )


def _find_first_occurrences(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that are first occurrences. Each bucket's segments must be in corpus order."""
    for batch in arrays.rebatch_by_bucket(batches, _BYTES_PER_SORT // min_bytes):
        segments = arrays.from_binary(batch["bytes"])
        grams = suffix_sort.q_grams(segments.values)
        suffixes = suffix_sort.sort_suffixes(grams, min_bytes)
        is_window = arrays.ranges_to_mask(
            len(grams), segments.bounds[:-1], segments.bounds[1:] - min_bytes + 1
        )
        windows = suffixes[is_window[suffixes]]
        group_starts = np.flatnonzero(
            suffix_sort.differs_from_previous(grams, windows, min_bytes)
        )
        is_first = np.zeros(len(grams), bool)
        is_first[np.minimum.reduceat(windows, group_starts)] = True

        starts, ends = arrays.find_true_runs(is_first, segments.bounds)
        row_indices = segments.owners(starts)
        doc_offsets = (
            batch["start"].to_numpy()[row_indices]
            + starts
            - segments.bounds[row_indices]
        )
        doc_keys = batch.select(["id", "text_hash"]).take(row_indices)
        yield doc_keys.append_column(
            "place", pa.array(_place(doc_offsets, ends - starts))
        )


def _merge_repeated_windows(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge each document's repeated windows (those in shared buckets but not in ``originals``) into spans."""
    for batch in batches:
        # Give each row its own range of 2**32 positions so a single sweep-line pass handles the whole batch.
        endpoints, deltas = [], []
        for locations, sign in ((batch["places"], 1), (batch["originals"], -1)):
            start, n_windows, _ = _unpack_location(locations.flatten().to_numpy())
            start += locations.value_parent_indices().to_numpy() << 32
            endpoints += [start, start + n_windows]
            deltas += [np.full(len(start), sign), np.full(len(start), -sign)]
        positions, inverse = np.unique(np.concatenate(endpoints), return_inverse=True)
        repeat_indices = np.flatnonzero(
            np.cumsum(np.bincount(inverse, np.concatenate(deltas))) > 0
        )
        starts = positions[repeat_indices]
        ends = positions[repeat_indices + 1] + min_bytes - 1
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = starts[1:] > ends[:-1]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        spans = arrays.to_lists(
            starts >> 32,
            arrays.to_structs(start=starts % 2**32, end=ends % 2**32),
            len(batch),
        )
        yield batch.select(["id", "text_hash"]).append_column("repeated_spans", spans)
