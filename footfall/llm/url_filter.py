"""URL allowlists and blocklists, backed by a trie of reversed host labels and path segments."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from footfall.functions.text import ascii_lower
from footfall.llm.corpus import collect_in_shards
from footfall.storage.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Characters of rule text per broadcast trie. Larger rule sets are sharded, with one pass per shard.
SHARD_CHARS = 4 << 20

# Matches are compared field by field, and the greatest takes precedence.
Match = tuple[int, int, str, str]
_MATCH_SCHEMA = "length int, host_length int, verdict string, rule string"
_MATCH_ARROW_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "host_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)
# A trie node is a dict mapping labels or segments to child nodes. These sentinel keys hold a host
# node's path trie and a path node's rules, which are keyed by the text after their last slash.
_PATHS, _RULES = 0, 1


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Match each `url` against `rules`, returning `page_id`, `host`, `path`, `rule` and `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased.
    The path runs from there to any `?` or `#`. Both are empty for a null URL or one without `://`.

    `rules` has the columns `host`, `path` and `verdict` (`allow` or `block`). A rule matches its
    host and all subdomains if its path is a prefix of the URL's path. The longest rule takes
    precedence, then the longer host, then `block`. If no rule matches, `rule` is null and the
    verdict is `default`. A null rule path matches every path. Rules without a host or a verdict
    are ignored.

    Rows are evaluated independently, so null and duplicate ids pass through, and URLs may have any
    length. Other columns are ignored, and empty input produces no rows.
    """
    url = F.coalesce("url", F.lit(""))
    urls = pages.select(
        "page_id",
        ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path"),
        F.lit(None).cast(f"struct<{_MATCH_SCHEMA}>").alias("best"),
    )
    valid_rules = rules.filter("host <> '' AND verdict IS NOT NULL").select(
        ascii_lower("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    shards = collect_in_shards(
        valid_rules, lambda row: len(row.host) + len(row.path), SHARD_CHARS
    )
    for shard_index, shard in enumerate(shards):
        if shard_index:
            urls = materialize(urls, "urls")
        match = _lookup_longest_match(pages.sparkSession, build_trie(shard))
        urls = urls.withColumn("best", F.greatest("best", match))
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return urls.select("page_id", "host", "path", "best.rule", verdict)


def build_trie(rules: Iterable[Row | tuple[str, str, str]]) -> dict:
    """Build a trie from `(host, path, verdict)` rules."""
    root = {}
    for host, path, verdict in rules:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"The rule {host}{path} must allow or block, not {verdict!r}"
            )
        *segments, last_segment = path.split("/")
        node = root
        for key in (*reversed(host.split(".")), _PATHS, *segments, _RULES):
            node = node.setdefault(key, {})
        match = (len(host) + len(path), len(host), verdict, host + path)
        node[last_segment] = max(match, node.get(last_segment, match))
    return root


def find_matching_rules(trie: dict, host: str, path: str) -> Iterator[Match]:
    """Yield matching rules by traversing the host labels and each matching host's path trie."""
    segments = path.split("/")
    for label in reversed(host.split(".")):
        if (trie := trie.get(label)) is None:
            return
        node = trie.get(_PATHS)
        for segment in segments:
            if node is None:
                break
            rules = node.get(_RULES, {})
            if len(rules) <= len(segment):
                prefixes = (prefix for prefix in rules if segment.startswith(prefix))
            else:
                prefixes = (segment[:length] for length in range(len(segment) + 1))
            yield from (rules[prefix] for prefix in prefixes if prefix in rules)
            node = node.get(segment)


def _lookup_longest_match(spark: SparkSession, trie: dict) -> Column:
    broadcast_trie = spark.sparkContext.broadcast(trie)

    @F.arrow_udf(_MATCH_SCHEMA)
    def longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        root = broadcast_trie.value
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [max(find_matching_rules(root, *url), default=None) for url in urls],
            _MATCH_ARROW_TYPE,
        )

    return longest_match("host", "path")
