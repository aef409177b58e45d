import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import url_filter
from footfall.llm.queries import URL_RULES
from footfall.llm.url_filter import build_trie, find_matching_rules, apply_url_rules
from tests.llm.corpora import with_conflicting_columns
from tests.support import make_df, sort_rows, collect_sorted_rows

RULES_SCHEMA = "host string, path string, verdict string"
PAGES_SCHEMA = "page_id bigint, url string"

hosts = st.text("ab.", min_size=1, max_size=4)
paths = st.text("a//b", max_size=4)
rule_lists = st.lists(
    st.tuples(hosts, paths, st.sampled_from(["allow", "block"])), min_size=9
)


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(rule_lists, hosts, paths)
def test_trie_lookup_matches_linear_scan(rules, host, path):
    expected_matches = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    actual_matches = find_matching_rules(build_trie(rules), host, path)
    assert max(actual_matches, default=None) == max(expected_matches, default=None)


@pytest.mark.parametrize("shard_chars", [url_filter.SHARD_CHARS, 25])
def test_parses_urls_and_applies_rules(spark, monkeypatch, shard_chars):
    monkeypatch.setattr(url_filter, "SHARD_CHARS", shard_chars)
    extra_rules = [("X.io", None, "allow"), ("x.io", "", "block")]
    extra_rules += [(None, "/", "block"), ("com", "", None)]
    deep_path = "/en/" + "a/" * 100_000
    expected = {
        "http://A.Example.NET/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/x#/en/": ("example.net", "/EN/x", "net/", "block"),
        "http://example.net/en": ("example.net", "/en", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "a://Ü.org/fr/b://net/": ("Ü.org", "/fr/b://net/", "org/fr/", "allow"),
        f"http://example.net{deep_path}": (
            "example.net",
            deep_path,
            "example.net/en/",
            "allow",
        ),
        "ftp://x.io": ("x.io", "", "x.io", "block"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url) for url in expected for page_id in (1, 1, None)]
    pages_df = with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows))
    result_df = apply_url_rules(
        pages_df, make_df(spark, RULES_SCHEMA, [*URL_RULES, *extra_rules])
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (page_id, *expected[url]) for page_id, url in rows
    )


def test_handles_empty_pages_or_rules(spark):
    assert (
        collect_sorted_rows(
            apply_url_rules(
                make_df(spark, PAGES_SCHEMA, []),
                make_df(spark, RULES_SCHEMA, URL_RULES),
            )
        )
        == []
    )
    unmatched_df = apply_url_rules(
        make_df(spark, PAGES_SCHEMA, [(1, "a://b/")]),
        make_df(spark, RULES_SCHEMA, []),
        "block",
    )
    assert collect_sorted_rows(unmatched_df) == [(1, "b", "/", None, "block")]


def test_unknown_verdict_raises_value_error():
    with pytest.raises(ValueError, match="allow or block"):
        build_trie([("net", "/", "deny")])
