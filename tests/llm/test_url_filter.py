from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.llm import url_filter
from tests.llm.corpus import row_multiset

RULE_SCHEMA = "verdict string, host string, path string"
RULES = [
    ("block", "net", "/"),
    ("allow", "Example.net", "/en/"),
    ("block", "example.net", "/en/priv"),
    ("allow", "both.org", None),
    ("block", "both.org", ""),
    (None, "example.com", "/"),
]
# Synthetic URLs, each with its expected host, path, rule and verdict.
CASES = [
    (
        "http://A.Example.NET/en/x?y=/z#w",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    (
        "http://example.net/en/private/1",
        "example.net",
        "/en/private/1",
        "example.net/en/priv",
        "block",
    ),
    ("http://example.net/en", "example.net", "/en", "net/", "block"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.net?to=http://x.net/", "example.net", "", None, "allow"),
    ("ftp://me@x.net.:21/", "x.net", "/", "net/", "block"),
    ("http://both.org", "both.org", "", "both.org", "block"),
    (
        "http://É.example.com/" + "a/" * 5000,
        "É.example.com",
        "/" + "a/" * 5000,
        None,
        "allow",
    ),
    ("example.net/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]
_HOSTS = st.text("ab.", max_size=5)
_PATHS = st.text("xy/", max_size=5)


@pytest.mark.parametrize("trie_bytes", [url_filter.TRIE_BYTES, 4000])
def test_verdicts(spark, trie_bytes):
    pages_df = spark.createDataFrame(
        [(case[0], 0) for case in CASES], "url string, rule int"
    ).coalesce(1)
    result_df = url_filter.with_url_verdicts(
        pages_df, spark.createDataFrame(RULES, RULE_SCHEMA), trie_bytes=trie_bytes
    )

    assert row_multiset(result_df, "url", "host", "path", "rule", "verdict") == Counter(
        CASES
    )


def test_handles_empty_tables_and_rejects_invalid_rules(spark):
    pages_df = spark.createDataFrame([("http://a.net:80/",)], "url string")
    rules_df = spark.createDataFrame([], RULE_SCHEMA)
    result_df = url_filter.with_url_verdicts(
        pages_df, rules_df, default="block", bare_hosts=False
    )

    assert row_multiset(result_df, "host", "rule", "verdict") == Counter(
        [("a.net:80", None, "block")]
    )
    assert url_filter.with_url_verdicts(pages_df.limit(0), rules_df).collect() == []
    with pytest.raises(ValueError, match="deny"):
        url_filter.with_url_verdicts(
            pages_df, spark.createDataFrame([("deny", "net", "/")], RULE_SCHEMA)
        )


@given(
    st.lists(
        st.tuples(st.sampled_from(["allow", "block"]), _HOSTS, _PATHS), min_size=1
    ),
    _HOSTS,
    _PATHS,
)
@settings(deadline=None, max_examples=300)
def test_trie_lookup_matches_linear_scan(rules, host, path):
    trie = url_filter.RuleTrie(
        pa.table(list(zip(*rules)), names=["verdict", "host", "path"])
    )
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if (not domain or f".{host}".endswith(f".{domain}")) and path.startswith(prefix)
    ]

    assert trie.longest_match(host, path) == max(matching_rules, default=None)
