"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes the Spark session, the output of the previous stage, and the input table directory. Every stage
except the last preserves the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, length, when

from stallbook.llm import (
    decontamination,
    frames,
    jobs,
    quality,
    repeated_passages,
    simhash,
)
from stallbook.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short or repetitive, or whose perplexity is an outlier for their language."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact duplicates, near-duplicates and repeated rows."""
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages, drop documents left empty, and recompute ``n_chars``."""
    n_chars = when(isnull("text"), col("n_chars")).otherwise(length("text"))
    return repeated_passages.remove_repeated_passages(docs).withColumn(
        "n_chars", n_chars
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with null text are kept."""
    return decontamination.decontaminate(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences and return each piece with its token ids. Null text yields only the EOS token."""
    return jobs.build_packed_pieces(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the ``documents`` table, materializing each result in the shared scratch directory."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with frames.workspace(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
