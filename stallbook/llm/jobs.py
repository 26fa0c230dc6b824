"""Report jobs that run the operators with production settings on a folder of tables, one row per evaluated item."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from stallbook.llm import (
    decontamination,
    frames,
    packing,
    quality,
    repeated_passages,
    simhash,
    token_counts,
    token_store,
    url_filter,
)
from stallbook.sources.filesystem import escape_glob
from stallbook.sources.scratch import resolve_output_folder

SEQUENCE_TOKENS = 2048
# Tokenizer files in ``$TOKENIZER_DIR``, and the end-of-document token ids for packed sequences and the token store.
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PACKED_END_ID, STORED_END_ID = 1, 2
# URL filter rules for the crawl, as (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from `data_dir`."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack `docs` into training sequences and return each piece with its token ids and their checksum."""
    pieces_df = packing.pack_documents(
        docs, BYTE_TOKENIZER, PACKED_END_ID, SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "ids",
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece in the training sequences."""
    return build_packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint in hexadecimal and the smallest id among its near duplicates."""
    groups_df = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a digest of the matching item ids."""
    docs, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.with_benchmark_hits(docs, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's length in bytes and tokens, and whether it exceeds the sequence length."""
    return token_counts.with_token_counts(
        read_table(spark, data_dir, "documents"), WORD_TOKENIZER
    ).select(
        "doc_id",
        length(frames.to_utf8()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether `URL_RULES` allow each page, matching on its host as written. Unmatched pages are allowed."""
    rules_df = spark.createDataFrame(
        URL_RULES, "verdict string, host string, path string"
    )
    verdicts_df = url_filter.with_url_verdicts(
        read_table(spark, data_dir, "pages"), rules_df, bare_hosts=False
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier passage, with a digest of the remaining bytes."""
    spans = col("repeated_spans")
    n_removed = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    return repeated_passages.with_repeated_spans(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        length(frames.to_utf8()).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2(frames.remove_byte_spans(spans), 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, perplexity, per-language perplexity range and filter verdict."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return quality.with_quality(docs).drop("text", "lang")


def stored_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token ids of all documents to `output` as ORC files, then read them back and summarize each row."""
    output_dir = resolve_output_folder(spark, output)
    token_store.write_tokens(
        read_table(spark, data_dir, "documents"),
        output_dir,
        WORD_TOKENIZER,
        STORED_END_ID,
    )
    checksum = token_store.ids_checksum(col("ids")).alias("ids_crc32")
    return token_store.read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )
