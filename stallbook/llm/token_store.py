"""ORC storage for token ids in document order, with stripe-level reads and predicate pushdown on document id."""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    col,
    count,
    spark_partition_id,
    xxhash64,
)

from stallbook.llm import arrays, frames, tokenizing
from stallbook.sources.filesystem import escape_glob

# ``shard_start`` is a document's token offset within its shard; ``shard_base`` is the shard's global token offset.
_DOCUMENT_SCHEMA = (
    "doc_id long, shard int, shard_start long, n_tokens long, ids array<int>"
)
_SHARD_SCHEMA = "shard int, shard_base long, n_tokens long, n_documents long, first_doc_id long, last_doc_id long"
_ORC_OPTIONS = {
    # This format version stores integers with RLEv2 (repeat, delta and bit-packed encodings).
    "orc.write.format": "0.12",
    "orc.create.index": "true",
    # Use the smallest stride ORC allows, since each row is a whole document.
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    # By default a stripe's size is checked only every 5000 rows.
    "orc.rows.between.memory.checks": "100",
    "compression": "zstd",
}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    stripe_bytes: int = 16 * 2**20,
) -> None:
    """Tokenize each ``text``, append `end_id`, and write the ids to a new directory at `path`, sorted by ``doc_id``.

    ``documents/`` holds one ORC file per shard, range-partitioned by ``doc_id``. Each file has stripes of about
    `stripe_bytes` with row indexes and Bloom filters on ``doc_id``. ``shards/`` is written last and records each
    shard's offset in the global token stream. The texts are shuffled once and tokenized once.

    Each row is one document. Null ids sort last, and rows with the same id are ordered by text hash. Null or empty
    text is encoded as just `end_id`, and long texts are not truncated. Other columns are dropped.
    """
    spark = docs.sparkSession
    get_encoder = frames.broadcast_with_worker_cache(
        spark, tokenizing.read_tokenizer_definition(tokenizer), tokenizing.Encoder
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in batches:
            for rows, texts in arrays.iter_slabs(batch["text"]):
                ids = get_encoder()(texts, end_id)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "shard": batch["shard"][rows],
                        "shard_start": token_offset + ids.bounds[:-1],
                        "n_tokens": ids.lengths(),
                        "ids": pa.ListArray.from_arrays(
                            ids.bounds.astype(np.int32), ids.values.view("<i4")
                        ),
                    }
                )
                token_offset += len(ids.values)

    sort_cols = [asc_nulls_last("doc_id"), "text_hash"]
    (
        docs.select(col("doc_id").cast("long"), frames.to_utf8().alias("text"))
        .withColumn("text_hash", xxhash64("text"))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("shard", spark_partition_id())
        .mapInArrow(encode_partition, _DOCUMENT_SCHEMA)
        .write.options(**_ORC_OPTIONS)
        .option("orc.stripe.size", stripe_bytes)
        .orc(f"{path}/documents")
    )
    docs_by_shard = _read_documents(spark, path).groupBy("shard")
    shard_stats_df = docs_by_shard.agg(
        F.sum("n_tokens").alias("n_tokens"),
        count("*").alias("n_documents"),
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
    )
    # The unpartitioned window is safe: there is one row per shuffle partition, regardless of corpus size.
    shard_base = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_stats_df.withColumn("shard_base", shard_base).write.orc(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Files are split across tasks by stripe. Filters on ``doc_id`` are pushed down to the ORC reader, which uses
    statistics, row indexes and Bloom filters to skip non-matching data.
    """
    shards_df = (
        spark.read.schema(_SHARD_SCHEMA)
        .orc(escape_glob(f"{path}/shards"))
        .select("shard", "shard_base")
    )
    start = col("shard_base") + col("shard_start")
    documents_df = _read_documents(spark, path).join(broadcast(shards_df), "shard")
    return documents_df.select("doc_id", start.alias("start"), "n_tokens", "ids")


def ids_checksum(ids: Column) -> Column:
    """Compute the unsigned CRC-32 of an array of token ids, encoded as little-endian unsigned 32-bit integers."""

    @arrow_udf("long")
    def checksum(id_lists: pa.Array) -> pa.Array:
        values = id_lists.flatten().to_numpy().astype(tokenizing.ID_TYPE)
        documents = arrays.Ragged(
            values, arrays.lengths_to_offsets(id_lists.value_lengths().to_numpy())
        )
        return pa.array([zlib.crc32(document) for document in documents], pa.int64())

    return checksum(ids)


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_DOCUMENT_SCHEMA).orc(escape_glob(f"{path}/documents"))
