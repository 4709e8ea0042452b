"""Tests for URL allow/block classification. All hosts and URLs are synthetic."""

import pytest

from servery.llm.url_filter import BloomFilter, Rule, canonical_url, classify_urls
from tests.llm.corpus import (
    frame,
    preserves_conflicting_columns,
    with_conflicting_columns,
)


def make_url_df(spark, *urls):
    return frame(spark, [(url,) for url in urls], "url string")


def test_normalizes_equivalent_urls_to_same_canonical_url(spark):
    expected = {
        "HTTPS://User@WWW.Site.test.:443//a//B/?utm_source=x&b=2&a=1&gclid=9#top": "site.test/a/B?a=1&b=2",
        "http://site.test/a/B?a=1&&b=2": "site.test/a/B?a=1&b=2",
        "http://site.test:8080/?": "site.test:8080",
        "http://site.test?next=http://other.test/": "site.test?next=http://other.test/",
        "site.test/a": None,
        "file:///a": None,
        "": None,
        None: None,
    }
    assert (
        dict(
            make_url_df(spark, *expected)
            .selectExpr("url", canonical_url("url"))
            .collect()
        )
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).selectExpr("id", "concat('site.test/', id) AS key")
    bloom = BloomFilter.of(
        keys_df.filter("id < 10000"), "key", bits_per_key=12, max_bytes=2**20
    )
    match_counts_df = (
        bloom.probe(keys_df, "key")
        .filter("possible")
        .selectExpr("count_if(id < 10000)", "count_if(id >= 10000)")
    )
    true_positives, false_positives = match_counts_df.first()
    assert true_positives == 10_000 and 0 < false_positives < 300


@pytest.mark.parametrize("max_filter_bytes", [64, 2**20])
def test_verdicts_are_exact_even_if_bloom_filter_is_saturated(spark, max_filter_bytes):
    pages_df = spark.range(3000).selectExpr(
        "id", "concat('https://www.site.test/', IF(id < 1000, 0, id), '/#x') AS url"
    )
    blocklist_df = spark.range(0, 6000, 3).selectExpr(
        "concat('http://site.test/', id) AS url"
    )
    verdicts = (
        classify_urls(pages_df, blocklist_df, max_filter_bytes=max_filter_bytes)
        .select("id", "verdict")
        .collect()
    )
    assert sorted(verdicts) == [
        (n, "block" if n < 1000 or n % 3 == 0 else "allow") for n in range(3000)
    ]


def test_longest_matching_rule_overrides_shorter_rules_and_blocklist(spark):
    rules = [
        Rule("allow", "test"),
        Rule("block", "site.test", "/es/"),
        Rule("block", "test"),
    ]
    expected = {
        "http://a.SITE.test/es/1": ("site.test/es/", "block"),
        "http://site.test/ES/1": ("test/", "allow"),
        "http://offsite.test/es/1": ("test/", "allow"),
        "http://listed.test/": ("test/", "allow"),
        "http://listed.test": (None, "block"),
        "http://contest/": (None, "allow"),
    }
    classified_df = classify_urls(
        make_url_df(spark, *expected), make_url_df(spark, "http://listed.test"), rules
    )
    assert {
        row.url: (row.rule, row.verdict) for row in classified_df.collect()
    } == expected


def test_handles_edge_case_rows(spark):
    long_url = "http://a.test/" + "x/" * 200_000
    pages_df = with_conflicting_columns(
        make_url_df(spark, None, "", "no scheme", long_url, long_url)
    ).selectExpr("*", "1 AS host")
    actual = classify_urls(
        pages_df, make_url_df(spark, None, "", "no scheme", long_url, long_url)
    ).collect()
    expected = [("", "", "allow")] * 3 + [("a.test", long_url[13:], "block")] * 2
    assert sorted(
        (row.host, row.path, row.verdict) for row in actual
    ) == expected and preserves_conflicting_columns(actual)
    assert {
        row.verdict for row in classify_urls(pages_df, make_url_df(spark)).collect()
    } == {"allow"}
    assert classify_urls(make_url_df(spark), pages_df).collect() == []
