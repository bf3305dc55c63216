"""Tests for URL filter rules and alias resolution. All URLs are synthetic."""

import random
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from isoclime.llm.url_filter import (
    extract_declared_links,
    filter_urls,
    extract_host,
    extract_path,
)
from isoclime.session import create_small_dataframe
from tests import brute_force
from tests.llm.support import (
    assert_clashing_columns_preserved,
    only_built_ins,
    with_clashing_columns,
)
from tests.support import assert_same_rows

RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
]


def run_url_filter(spark, urls, rules=RULES, links=()):
    pages_df = with_clashing_columns(
        create_small_dataframe(spark, enumerate(urls), "page_id long, url string")
    )
    rules = create_small_dataframe(
        spark, rules, "action string, host string, path string"
    )
    result_df = filter_urls(
        pages_df.withColumn("verdict", F.lit(1)),
        rules,
        create_small_dataframe(spark, links, "source string, target string"),
    )
    return sorted(result_df.collect(), key=lambda row: row.page_id)


def test_extracts_host_and_path(spark):
    expected = [
        ("HTTP://WWW.ÉxAmple.COM/En/a?q=/b#c", "www.Éxample.com", "/En/a"),
        ("https://a.test?next=http://b.test/x", "a.test", ""),
        ("x://user@a.test:80/p\nq#/r", "user@a.test:80", "/p\nq"),
        (":///only/path", "", "/only/path"),
        ("a.test/no-scheme", "", ""),
        ("", "", ""),
        (None, "", ""),
    ]
    urls_df = create_small_dataframe(spark, [row[:1] for row in expected], "url string")
    assert_same_rows(
        urls_df.select("url", extract_host(F.col("url")), extract_path(F.col("url"))),
        expected,
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        ("http://a.com/x", "com/", "allow"),
        ("http://example.com/en/1", "example.com/en/", "block"),
        ("http://example.com/en/1", "example.com/en/", "block"),
        ("http://m.EXAMPLE.com/en/", "example.com/en/", "block"),
        ("http://a.www.example.com/en/1", "www.example.com/en/", "allow"),
        ("http://notexample.com/en/1", "com/", "allow"),
        ("http://example.com/EN/1", "com/", "allow"),
        ("http://example.com", None, "allow"),
        ("http://" + "a." * 50_000 + "net/es/" + "x" * 200_000, "net/es/", "block"),
        ("http://a.net/es", None, "allow"),
        ("http://tied.test/", "tied.test", "allow"),
        ("example.com/en/1", None, "allow"),
        (None, None, "allow"),
    ]
    edge_case_rules = [
        ("block", "Tied.test", None),
        ("allow", "tied.test", ""),
        ("block", None, ""),
        *RULES,
    ]
    rows = run_url_filter(
        spark, [url for url, _, _ in expected], RULES + edge_case_rules
    )
    assert [(row.url, row.rule, row.verdict) for row in rows] == expected
    assert_clashing_columns_preserved(rows)


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, monkeypatch):
    blocked_url = "http://a.net/es/1"
    links = [
        ("http://short.test/1", "http://unseen.test/hop"),
        ("https://UNSEEN.test/hop#top", blocked_url),
        (blocked_url, "http://moved.test"),
        ("http://a.com/mirror", blocked_url),
        ("http://clean.test/1", "http://a.com/other"),
        ("http://clean.test/1", None),
        (None, blocked_url),
        ("no scheme", blocked_url),
    ]
    urls = [
        "https://short.test/1",
        "http://moved.test/",
        "http://a.com/mirror",
        "http://short.test/1?x",
        "http://clean.test/1",
    ]
    with only_built_ins(spark, monkeypatch):
        rows = run_url_filter(spark, [*urls, "no scheme", None], links=links * 2)
    assert [(row.verdict, row.blocked_by) for row in rows] == [
        ("block", blocked_url)
    ] * 2 + [("allow", None)] * 5
    assert (
        rows[0].alias_class
        == rows[1].alias_class
        == rows[2].alias_class
        != rows[3].alias_class
    )


def test_skewed_link_graph_matches_brute_force_without_broadcasts(spark, no_broadcasts):
    rng = random.Random(0)
    urls = [
        f"http://h.{rng.choice(['com', 'net', *['org'] * 8])}/es/{i}"
        for i in range(150)
    ]
    links = [(url, urls[0]) for url in urls[:50]] + [
        rng.sample(urls, 2) for _ in range(30)
    ]
    components = brute_force.components(urls, links)
    blocked_components = {components[url] for url in urls if ".net" in url}
    expected = [
        (
            "block"
            if components[url] in blocked_components and ".com" not in url
            else "allow"
        )
        for url in urls
    ]
    assert [row.verdict for row in run_url_filter(spark, urls, links=links)] == expected


def test_extracts_and_resolves_declared_links(spark):
    base_url = "https://a.test/one/two/page?q=1"
    targets = [
        "http://b.test/x",
        "//b.test/y",
        "/root",
        "next",
        "../up?k=v",
        "../../../top/./",
        "?p=2",
        "..",
    ]
    pages = [
        (base_url, f'<link rel="canonical" href="{target}">') for target in targets
    ]
    pages += [
        (
            base_url,
            "<LINK HREF=/a?x=1&amp;y=2 REL=Canonical><meta content='0; URL=/b' http-equiv='Refresh'>",
        ),
        (
            base_url,
            '<!-- <link rel="canonical" href="/c"> --><script>"<link rel=canonical href=/d>"</script>',
        ),
        (base_url, '<link rel="stylesheet" href="/e">' + "<link <!" * 30_000),
        (base_url, None),
        (None, '<link rel="canonical" href="/f">'),
    ]
    expected = [
        (base_url, urljoin(base_url, target))
        for target in [*targets, "/a?x=1&y=2", "/b"]
    ]
    assert_same_rows(
        extract_declared_links(
            create_small_dataframe(spark, pages, "url string, html string")
        ),
        [*expected, (None, None)],
    )


def test_handles_empty_input_and_rejects_unknown_actions(spark):
    assert run_url_filter(spark, [], rules=[]) == []
    with pytest.raises(Exception, match="must be allow or block"):
        run_url_filter(spark, ["http://a.com/"], rules=[("deny", "com", "/")])
