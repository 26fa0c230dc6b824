"""URL allowlists and blocklists, implemented as a broadcast trie over reversed host labels and path segments."""

import re
import string
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    greatest,
    isnotnull,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
)

from stallbook.llm import frames
from stallbook.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Approximate per-worker memory budget for the trie, assuming `_BYTES_PER_NODE` for each label and segment of a rule.
TRIE_BYTES = 256 * 2**20
_BYTES_PER_NODE = 240
# Field order defines precedence: matches are compared field by field, and the greatest is selected.
_MATCH_SCHEMA = "length int, host_length int, verdict string, rule string"
_MATCH_ARROW_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "host_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)
_PATH_SEGMENT = re.compile("[^/]*/")
# Sentinel keys for a host's path subtree and the rules ending at a path node. They cannot collide with labels or segments.
_PATHS, _RULES = 0, 1

Match = tuple[int, int, str, str]


def with_url_verdicts(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    bare_hosts: bool = True,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each ``url``.

    Each row of `rules` has a ``verdict`` (allow or block), a ``host`` and a ``path``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest rule takes precedence; ties go to the longer
    host, then to block. If no rule matches, ``rule`` is null and the verdict is `default`. With `bare_hosts`, user
    info, the port and a trailing dot are stripped from the host, so they cannot be used to bypass a rule.

    `pages` is not shuffled. Rule sets larger than `trie_bytes` are broadcast in chunks, with one pass over `pages`
    per chunk. This does not affect the result.

    A null URL, or one without ``://``, has an empty host and path. Rows are evaluated independently. A rule without
    a path matches all paths, one without a host matches all hosts, and one without a verdict is ignored.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict must be {ALLOW} or {BLOCK}")
    url = frames.to_utf8("url").cast("string")
    host = _ascii_lower(regexp_extract(url, "://([^/?#]*)", 1))
    if bare_hosts:
        host = regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")
    path = regexp_extract(url, "://[^/?#]*([^?#]*)", 1)

    best_match_col = frames.temp_column_name()
    pages = pages.withColumns(
        {
            "host": host,
            "path": path,
            best_match_col: lit(None).cast(f"struct<{_MATCH_SCHEMA}>"),
        }
    )
    normalized_rules = rules.where(isnotnull("verdict")).select(
        col("verdict").cast("string"),
        _ascii_lower(frames.to_utf8("host").cast("string")).alias("host"),
        frames.to_utf8("path").cast("string").alias("path"),
    )
    rule_text = concat("host", "path")
    estimated_bytes = 2 * octet_length(rule_text) + _BYTES_PER_NODE * (
        regexp_count(rule_text, lit("[./]")) + 3
    )
    for chunk_index, chunk in enumerate(
        frames.collect_in_parts(normalized_rules, estimated_bytes, trie_bytes)
    ):
        if invalid_verdicts := set(chunk["verdict"].unique().to_pylist()) - {
            ALLOW,
            BLOCK,
        }:
            raise ValueError(
                f"A rule's verdict must be {ALLOW} or {BLOCK}, not {min(invalid_verdicts)}"
            )
        # Materialize between passes so that a task never holds more than one trie in memory.
        pages = materialize(pages) if chunk_index else pages
        match = _longest_match(
            frames.broadcast_with_worker_cache(pages.sparkSession, chunk, RuleTrie)
        )
        pages = pages.withColumn(best_match_col, greatest(best_match_col, match))
    verdict = coalesce(col(best_match_col)["verdict"], lit(default))
    return pages.withColumns(
        {"rule": col(best_match_col)["rule"], "verdict": verdict}
    ).drop(best_match_col)


class RuleTrie:
    """Trie of nested dictionaries, keyed by host labels in reverse order and then by path segments."""

    def __init__(self, rules: pa.Table):
        self._root: dict = {}
        for verdict, host, path in zip(
            *rules.select(["verdict", "host", "path"]).to_pydict().values()
        ):
            directory = path[: path.rfind("/") + 1]
            node = self._root
            for key in (
                *_reversed_host_labels(host),
                _PATHS,
                *_PATH_SEGMENT.findall(directory),
                _RULES,
            ):
                node = node.setdefault(key, {})
            # The suffix after the last slash may be a partial segment, so index it by length.
            suffix = path.removeprefix(directory)
            bucket = node.setdefault(len(suffix), {})
            match = (len(host + path), len(host), verdict, host + path)
            bucket[suffix] = max(match, bucket.get(suffix, match))

    def longest_match(self, host: str, path: str) -> Match | None:
        """Return the matching rule with the highest precedence, or None if no rule matches."""
        matches = []
        host_node = self._root
        labels = iter(_reversed_host_labels(host))
        while host_node is not None:
            path_node, pos = host_node.get(_PATHS), 0
            while path_node is not None:
                matches += [
                    bucket.get(path[pos : pos + length])
                    for length, bucket in path_node.get(_RULES, {}).items()
                ]
                end = path.find("/", pos) + 1
                path_node, pos = path_node.get(path[pos:end]), end
            host_node = host_node.get(next(labels, None))
        return max(filter(None, matches), default=None)


def _longest_match(get_trie: Callable[[], RuleTrie]) -> Column:
    @arrow_udf(_MATCH_SCHEMA)
    def longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            list(map(get_trie().longest_match, hosts.to_pylist(), paths.to_pylist())),
            _MATCH_ARROW_TYPE,
        )

    return longest_match("host", "path")


def _reversed_host_labels(host: str) -> list[str]:
    return host.split(".")[::-1] if host else []


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
