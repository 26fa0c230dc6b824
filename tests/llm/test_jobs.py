import hashlib
import struct
import zlib
from collections import Counter
from itertools import accumulate
from urllib.parse import urlsplit

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from stallbook.llm import jobs, jobs_sql, tokenizing
from tests.llm import plain
from tests.llm.corpus import row_multiset
from tests.support.compare import assert_matches_sql


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.001")


def _rows(tables, name, *columns):
    return sorted(
        zip(
            *pq.read_table(f"{tables}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def texts(tables):
    return dict(_rows(tables, "documents", "doc_id", "text"))


def _encode_texts(texts, tokenizer_name, end_id):
    tokenizer = Tokenizer.from_str(tokenizing.read_tokenizer_definition(tokenizer_name))
    return {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        for doc_id, text in texts.items()
    }


def _checksum(token_ids):
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.benchmark_overlap, jobs_sql.BENCHMARK_OVERLAP_SQL),
        (jobs.url_verdicts, jobs_sql.URL_VERDICTS_SQL),
    ],
    ids=["benchmark", "urls"],
)
def test_job_matches_reference_sql(spark, tables, job, sql):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages"):
        connection.register(name, pq.read_table(f"{tables}/{name}.parquet"))

    assert assert_matches_sql(job(spark, tables), connection, sql) > 0


def test_packing_plan(spark, tables, texts):
    token_ids = _encode_texts(texts, jobs.BYTE_TOKENIZER, 1)
    plan_df = jobs.packing_plan(spark, tables)
    pieces = plan_df.collect()

    assert all(
        row.ids_crc32
        == _checksum(token_ids[row.doc_id][row.start : row.start + row.length])
        for row in pieces
    )
    assert sum(row.length for row in pieces) == sum(map(len, token_ids.values()))
    assert len({row.sequence_id for row in pieces}) == -(
        -sum(map(len, token_ids.values())) // 2048
    )
    assert "Exchange" not in plan_df._jdf.queryExecution().executedPlan().toString()


def test_near_duplicates(spark, tables, texts):
    doc_ids = list(texts)
    fingerprints = list(map(plain.fingerprint, texts.values()))

    assert row_multiset(jobs.near_duplicates(spark, tables)) == Counter(
        (doc_ids[i], f"{fingerprints[i]:016x}", doc_ids[min(group)])
        for group in plain.groups(fingerprints)
        for i in group
    )


def test_benchmark_overlap(spark, tables, texts):
    overlaps = plain.find_benchmark_overlaps(
        list(texts.values()), _rows(tables, "benchmark", "item_id", "text")
    )

    assert row_multiset(jobs.benchmark_overlap(spark, tables)) == Counter(
        (
            doc_id,
            n_words,
            n_hits,
            len(items),
            hashlib.sha256(",".join(items).encode()).hexdigest(),
            n_hits > 0,
        )
        for doc_id, (n_words, n_hits, items) in zip(texts, overlaps)
    )


def test_document_lengths_and_stored_tokens(spark, tables, texts):
    token_ids = _encode_texts(texts, jobs.WORD_TOKENIZER, 2)
    starts = accumulate(map(len, token_ids.values()), initial=0)

    assert row_multiset(jobs.document_lengths(spark, tables)) == Counter(
        (doc_id, len(texts[doc_id].encode()), len(ids) - 1, len(ids) - 1 > 2048)
        for doc_id, ids in token_ids.items()
    )
    assert row_multiset(jobs.stored_tokens(spark, tables)) == Counter(
        (doc_id, start, len(ids), _checksum(ids))
        for (doc_id, ids), start in zip(token_ids.items(), starts)
    )


def test_url_verdicts(spark, tables):
    expected = Counter()
    for page_id, url in _rows(tables, "pages", "page_id", "url"):
        host, path = urlsplit(url).netloc.lower(), urlsplit(url).path
        matching_rules = [
            (domain + prefix, verdict)
            for verdict, domain, prefix in jobs.URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        expected[
            page_id,
            host,
            path,
            *max(
                matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
            ),
        ] += 1

    assert row_multiset(jobs.url_verdicts(spark, tables)) == expected


def test_repeated_bytes(spark, tables, texts):
    encoded = [text.encode() for text in texts.values()]
    expected = Counter()
    for doc_id, text, spans in zip(texts, encoded, plain.repeated_spans(encoded, 100)):
        deduped = b"".join(plain.segments_outside_spans(text, spans))
        expected[
            doc_id,
            len(text),
            len(text) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        ] += 1

    assert row_multiset(jobs.repeated_bytes(spark, tables)) == expected


def test_quality_verdicts_keep_documents_labelled_high_quality(spark, data_dir):
    high_quality_ids = {
        doc_id
        for doc_id, label in _rows(data_dir, "labels", "doc_id", "quality")
        if label
    }
    verdicts = jobs.quality_verdicts(spark, data_dir).collect()
    kept_flags = [
        row.kept
        for row in verdicts
        if row.doc_id in high_quality_ids and not row.base_failed
    ]

    assert sum(kept_flags) > 0.98 * len(kept_flags) > 0
