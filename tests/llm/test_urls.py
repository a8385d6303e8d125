"""Test trie-based URL filtering against a linear scan of the rules."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from barwright.llm import urls
from barwright.llm.queries import url_verdicts
from barwright.llm.queries_sql import URL_VERDICTS
from barwright.llm.recipes import URL_RULES
from barwright.llm.urls import UrlRule, build_trie, filter_urls, longest_match
from barwright.sources.scratch import create_summary_df
from tests.llm.corpus import (
    assert_columns_preserved,
    to_multiset,
    run_sql,
    add_conflicting_columns,
)
from tests.support import assert_same_table

HOSTS = st.text("ab.", min_size=1, max_size=4)
PATHS = st.just("") | st.text("x1/", max_size=4).map("/".__add__)

URL_FILTER_CASES = [
    (
        "HTTP://WWW.Example.ORG/en/12?to=/es/",
        "www.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    ("https://example.org/en/21#/en/1", "example.org", "/en/21", "org/", "allow"),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("https://example.org?next=http://a.com/de/", "example.org", "", None, "allow"),
    (
        "https://Ä.com/de/\n" + "x/" * 50_000,
        "Ä.com",
        "/de/\n" + "x/" * 50_000,
        "com/de/",
        "block",
    ),
    ("https://a.com:8080/de/", "a.com:8080", "/de/", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@given(
    st.lists(
        st.builds(UrlRule, st.sampled_from(["allow", "block"]), HOSTS, PATHS),
        max_size=40,
    ),
    HOSTS,
    PATHS,
)
def test_trie_finds_longest_matching_rule(rules, host, path):
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    best = max(
        matching_rules,
        key=lambda rule: (len(rule.host), len(rule.path), rule.verdict),
        default=None,
    )
    assert longest_match(build_trie(rules), host, path) == (
        best and (best.host + best.path, best.verdict)
    )


def test_handles_edge_case_urls_duplicates_and_conflicting_columns(spark):
    pages_df = create_summary_df(
        spark, [row[:1] for row in URL_FILTER_CASES * 2], "url string"
    )
    pages_df = add_conflicting_columns(pages_df, "fields", "host", "rule")
    rows = filter_urls(pages_df, URL_RULES).collect()
    assert to_multiset(
        (row.url, row.host, row.path, row.rule, row.verdict) for row in rows
    ) == to_multiset(URL_FILTER_CASES * 2)
    assert_columns_preserved(rows, "fields")
    assert {
        row.verdict for row in filter_urls(pages_df, [], default="block").collect()
    } == {"block"}
    assert filter_urls(pages_df.limit(0), URL_RULES).collect() == []


def test_url_verdicts_match_sql_on_sample_pages(spark, sample_dir):
    assert_same_table(
        url_verdicts(spark, sample_dir).toArrow(),
        run_sql(URL_VERDICTS, sample_dir, "pages"),
    )


@pytest.mark.parametrize(
    "rule",
    [
        ("deny", "a", "/"),
        ("block", "", "/"),
        ("block", "a", "x"),
        ("block", "a" * 99, "/"),
    ],
)
def test_rejects_invalid_or_oversized_rules(rule, monkeypatch):
    monkeypatch.setattr(urls, "MAX_RULE_CHARS", 50)
    with pytest.raises(ValueError):
        build_trie([UrlRule(*rule)])
