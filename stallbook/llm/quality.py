"""Quality filters for documents that are too short, too repetitive, or perplexity outliers for their language."""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    greatest,
    isnotnull,
    lit,
    percentile,
    struct,
    when,
    xxhash64,
)

from stallbook.llm import arrays, frames, kneser_ney
from stallbook.llm.families import find_duplicate_text, find_duplicate_families
from stallbook.llm.kneser_ney import BigramModel
from stallbook.sources.scratch import materialize

_SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_NGRAM_WORDS = 8


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 20
    # Maximum percentage of words covered by 8-grams that repeat within the text.
    max_repeat_percent: int = 30
    # Half-width of a language's perplexity band in log space, as a multiple of (upper quartile - median). The default
    # is about three standard deviations. The lower quartile is not used because duplicates would distort it.
    band_reach: float = 4.5
    # The band always covers at least [median / factor, median * factor].
    min_band_factor: float = 3.0
    # Per-language (min, max) perplexity bounds that override the estimated band.
    bands: Mapping[str, tuple[float, float]] = field(default_factory=dict)


class TextMetrics(NamedTuple):
    """Metrics computed from a single text. Words are split on ASCII whitespace."""

    n_words: int
    word_chars: int
    n_symbols: int
    # Non-blank lines that duplicate an earlier line.
    n_dup_lines: int
    # Words covered by an 8-gram that occurs more than once, including its first occurrence.
    n_repeat_words: int
    n_distinct_pairs: int


def with_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: BigramModel | None = None,
) -> DataFrame:
    """Add quality metrics and pass/fail flags to `docs`, which must have ``doc_id``, ``text`` and ``lang``.

    Adds the `TextMetrics` counts, ``base_failed`` (too short or repetitive), ``perplexity``, the language's
    perplexity band (``min_perplexity`` to ``max_perplexity``) and ``kept`` (passes the base rules and is within the
    band). High perplexity indicates noise; low perplexity indicates lists and templates. Bands are computed from
    exact quantiles over all documents that pass the base rules, counting each duplicate family once.

    If `model` is omitted, one is trained on `docs`. Training also counts each family from `find_duplicate_families`
    once, using the member with the most non-repeated words, and counts shared lines once. This stops duplicates
    from lowering each other's perplexity: each is checked against both bounds on its own text, and those that pass
    are left for deduplication.

    Null or blank text has zero words and null perplexity. A null language is treated as a separate language, and
    languages missing from the model are checked against the base rules only. Long texts are not truncated. Every
    row is evaluated, and duplicate rows get the same result.
    """
    return frames.left_join_on_expressions(
        docs, _evaluate_quality(docs, rules, model), {"doc": kneser_ney.document_key()}
    )


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: BigramModel | None = None,
) -> DataFrame:
    """Return the rows of `docs` that `with_quality` marks as ``kept``, unchanged."""
    join_key = frames.temp_column_name()
    rejected_df = materialize(
        _evaluate_quality(docs, rules, model)
        .where(~col("kept"))
        .select(col("doc").alias(join_key))
    )
    # The rejected keys grow with the corpus, so don't broadcast them. A shuffle hash join avoids sorting the texts.
    keyed_df = docs.withColumn(join_key, kneser_ney.document_key())
    return keyed_df.join(rejected_df.hint("shuffle_hash"), join_key, "left_anti").drop(
        join_key
    )


def compute_text_metrics(text: bytes) -> TextMetrics:
    """Compute the metrics for a UTF-8 encoded text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    bigram_positions: dict[tuple[bytes, bytes], int] = {}
    first_positions = np.fromiter(
        map(bigram_positions.setdefault, pairwise(words), count()), np.int64
    )
    is_repeated_bigram = first_positions < np.arange(len(first_positions))
    n_repeat_words = 0
    # A repeated n-gram implies n - 1 consecutive repeated bigrams. Most texts have no such run and skip the n-grams.
    if b"\1" * (_NGRAM_WORDS - 1) in is_repeated_bigram.tobytes():
        ngrams = list(zip(*(words[offset:] for offset in range(_NGRAM_WORDS))))
        ngram_counts = Counter(ngrams)
        starts = np.flatnonzero([ngram_counts[ngram] > 1 for ngram in ngrams])
        n_repeat_words = int(
            arrays.ranges_to_mask(len(words), starts, starts + _NGRAM_WORDS).sum()
        )
    return TextMetrics(
        n_words=len(words),
        word_chars=len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES)),
        n_symbols=len(text) - len(text.translate(None, _SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=n_repeat_words,
        n_distinct_pairs=len(bigram_positions),
    )


def compute_perplexity_bands(scored_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute ``min_perplexity`` and ``max_perplexity`` per ``lang`` from the max ``log_perplexity`` per ``family``."""
    # Rounding leaves about 10,000 distinct values, which bounds the memory needed for each language's exact quantiles.
    family_scores_df = scored_df.groupBy("lang", "family").agg(
        F.round(F.max("log_perplexity"), 3).alias("score")
    )
    quantiles_df = family_scores_df.groupBy("lang").agg(
        percentile("score", [0.5, 0.75]).alias("quantiles")
    )
    median = col("quantiles")[0]
    upper_quartile = col("quantiles")[1]
    half_width = greatest(
        rules.band_reach * (upper_quartile - median),
        lit(math.log(rules.min_band_factor)),
    )
    band = array(exp(median - half_width), exp(median + half_width))
    for lang, override in rules.bands.items():
        band = when(
            col("lang") == lang, lit([float(bound) for bound in override])
        ).otherwise(band)
    return quantiles_df.select(
        "lang", band[0].alias("min_perplexity"), band[1].alias("max_perplexity")
    )


def _evaluate_quality(
    docs: DataFrame, rules: QualityRules, model: BigramModel | None
) -> DataFrame:
    """Compute quality metrics and flags per document, keyed by ``doc`` (see `kneser_ney.document_key`)."""
    metrics = frames.map_text_slabs(
        _compute_slab_metrics, ", ".join(f"{name} long" for name in TextMetrics._fields)
    )
    with frames.workspace(docs.sparkSession) as scratch:
        families_df = find_duplicate_families(docs)
        metrics_df = docs.select(
            kneser_ney.document_key(), xxhash64(frames.to_utf8()), metrics
        ).toDF("doc", "hash", "found")
        metrics_df = scratch.materialize(
            metrics_df.groupBy(*metrics_df.columns)
            .count()
            .select("doc", "hash", "count", "found.*")
        )
        priority = struct(col("n_words") - col("n_repeat_words"), "hash").alias("merit")
        members_df = metrics_df.join(families_df, "doc").select(
            "doc", "family", col("count").alias("rows"), priority
        )
        bigram_model = model or kneser_ney.count_bigrams(
            docs, scratch.new_path(), copies=find_duplicate_text(docs, members_df)
        )
        perplexities_df = kneser_ney.compute_log_perplexities(
            docs, bigram_model, counted_on_docs=model is None
        )
        joined_df = (
            metrics_df.drop("hash", "count")
            .join(perplexities_df, "doc", "left")
            .join(families_df, "doc", "left")
        )
        scored_df = materialize(
            joined_df.withColumn("family", coalesce("family", "doc"))
        )

    n_words = col("n_words")
    perplexity = exp("log_perplexity")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    # Exclude base rule failures: fragments have noisy scores, and many of them would skew the band for other texts.
    bands_df = materialize(
        compute_perplexity_bands(
            scored_df.where(isnotnull("log_perplexity") & ~base_failed), rules
        )
    )
    too_low = perplexity < col("min_perplexity")
    out_of_band = coalesce(too_low | (perplexity > col("max_perplexity")), lit(False))
    return scored_df.join(bands_df, "lang", "left").select(
        "doc",
        *TextMetrics._fields[:5],
        base_failed.alias("base_failed"),
        (~base_failed & ~out_of_band).alias("kept"),
        perplexity.alias("perplexity"),
        "min_perplexity",
        "max_perplexity",
        "n_distinct_pairs",
    )


def _compute_slab_metrics(texts: arrays.Ragged) -> pa.Array:
    struct_type = pa.struct(dict.fromkeys(TextMetrics._fields, pa.int64()))
    return pa.array(
        [tuple(compute_text_metrics(text.tobytes())) for text in texts], struct_type
    )
