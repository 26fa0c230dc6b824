"""DataFrame helpers shared by the operators."""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    pmod,
    to_json,
    when,
    xxhash64,
)

from stallbook.llm import arrays
from stallbook.session import default_conf
from stallbook.sources.scratch import ScratchFolder

# Documents without an id sort after all others.
NULL_ID_SENTINEL = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def to_utf8(column_name: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(column_name).cast("string"), lit("")).cast("binary")


def identity() -> dict[str, Column]:
    """Return two non-null key columns that order and distinguish documents, even with duplicate ids."""
    return {
        "id": coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)),
        "text_hash": xxhash64(to_utf8()),
    }


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a top-level column, replacing any existing column with the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def left_join_on_expressions(
    left_df: DataFrame, right_df: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left-join `right_df` and add its non-key columns. `join_keys` maps its key columns to expressions over `left_df`."""
    left_keys = [temp_column_name() for _ in join_keys]
    right_keys = [temp_column_name() for _ in join_keys]
    values_col = temp_column_name()
    right_df = right_df.select(
        *join_keys, F.struct(*right_df.drop(*join_keys).columns)
    ).toDF(*right_keys, values_col)
    join_conditions = [
        col(left) == col(right) for left, right in zip(left_keys, right_keys)
    ]
    joined_df = left_df.withColumns(dict(zip(left_keys, join_keys.values()))).join(
        right_df, join_conditions, "left"
    )
    return with_struct_fields(joined_df, col(values_col)).drop(
        *left_keys, *right_keys, values_col
    )


def map_text_slabs(
    func: Callable[..., pa.Array], return_type: str, *columns: Column
) -> Column:
    """Apply `func` to each slab (size-limited batch) of the ``text`` column and the corresponding rows of `columns`."""

    @arrow_udf(return_type)
    def apply_to_slabs(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(slab, *(array[rows] for array in extra_arrays))
                for rows, slab in arrays.iter_slabs(texts)
            ]
        )

    return apply_to_slabs(to_utf8(), *columns)


def remove_byte_spans(spans: Column, whole_characters: bool = False) -> Column:
    """Return the bytes of ``text`` outside `spans`, an array of half-open byte ranges ``[start, end)``.

    With `whole_characters`, partially covered characters are also removed, so the result is valid UTF-8.
    """

    def remove_spans(texts: arrays.Ragged, span_lists: pa.Array) -> pa.Array:
        row_indices = span_lists.value_parent_indices().to_numpy()
        starts, ends = (
            span_lists.flatten().field(field_name).to_numpy()
            + texts.bounds[row_indices]
            for field_name in ("start", "end")
        )
        if whole_characters:
            is_continuation_byte = np.append(texts.values & 0xC0 == 0x80, False)
            is_continuation_byte[texts.bounds] = False
            for _ in range(3):
                starts = starts - is_continuation_byte[starts]
                ends = ends + is_continuation_byte[ends]
        removal_mask = arrays.ranges_to_mask(len(texts.values), starts, ends)
        starts, ends = arrays.find_true_runs(removal_mask, texts.bounds)
        bytes_removed_before = arrays.lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, texts.bounds)
        ]
        return arrays.to_binary(
            arrays.Ragged(
                texts.values[~removal_mask], texts.bounds - bytes_removed_before
            )
        )

    return map_text_slabs(remove_spans, "binary", spans)


def remove_text_spans(spans: Column) -> Column:
    """Remove the characters of ``text`` that overlap `spans`, preserving nulls."""
    return when(
        isnotnull("text"),
        remove_byte_spans(spans, whole_characters=True).cast("string"),
    )


def broadcast_with_worker_cache[Data, Built](
    spark: SparkSession, data: Data, build: Callable[[Data], Built]
) -> Callable[[], Built]:
    """Broadcast plain, bounded-size `data` and return a getter that tasks call for ``build(data)``, cached per worker."""
    limit_arrow_batch_size(spark)
    broadcast_var = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        cache = broadcast_var.value
        if "built" not in cache:
            cache["built"] = build(cache["data"])
        return cache["built"]

    return get_or_build


def collect_in_parts(
    df: DataFrame, row_bytes: Column, max_part_bytes: int
) -> Iterator[pa.Table]:
    """Collect distinct rows in one or more hash buckets, each first checked to fit in `max_part_bytes` or be a single row."""
    df = df.distinct()
    row_hash = xxhash64(to_json(F.struct("*")))
    pending_buckets = [(1, 0)]
    while pending_buckets:
        modulus, remainder = pending_buckets.pop()
        bucket_df = df.where(pmod(row_hash, lit(modulus)) == remainder)
        row_count, size_bytes = bucket_df.agg(count("*"), F.sum(row_bytes)).first()
        if row_count <= 1 or size_bytes <= max_part_bytes:
            yield bucket_df.toArrow()
        else:
            # Use 25% more buckets than a uniform distribution would need, so few have to be split again.
            num_splits = min(math.ceil(1.25 * size_bytes / max_part_bytes), row_count)
            pending_buckets += [
                (modulus * num_splits, remainder + modulus * i)
                for i in range(num_splits)
            ]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to one slab for the rest of the session, unless a batch size is already configured.

    A task holds several copies of a batch outside the JVM heap, and Spark's default is 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, arrays.SLAB_BYTES)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[ScratchFolder]:
    """Provide scratch space for a multi-step job. Each step is materialized, so its shuffle files are deleted when it ends."""
    limit_arrow_batch_size(spark)
    with default_conf(spark, _SHUFFLE_CLEANUP_CONF), ScratchFolder(spark) as scratch:
        yield scratch
