"""Tests for URL filtering. All URLs are synthetic."""

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, frame
from tradeloom.llm import bloom, urls
from tradeloom.llm.urls import ALLOW, BLOCK, SiteRule


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        frame(spark, {"page_id": "bigint", "url": "string"}, list(rows))
    )


def test_parses_host_path_and_canonical_url(spark):
    cases = {
        "HTTPS://WWW.Éx.Test:443/A//b/?utm_source=x&z=1&a=2#top": (
            "www.Éx.test:443",
            "/A//b/",
            "Éx.test/A/b?a=2&z=1",
        ),
        "http://me@m.site.test./index.html?ref=x&referee=y": (
            "me@m.site.test.",
            "/index.html",
            "site.test?referee=y",
        ),
        "http://m.test:8080?to=http://other.test/": (
            "m.test:8080",
            "",
            "m.test:8080?to=http://other.test/",
        ),
        "x://a.test#/b?c": ("a.test", "", "a.test"),
        "file:///etc\nx": ("", "/etc\nx", None),
        "site.test/page": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    assert urls.parse_urls(create_pages_df(spark, enumerate(cases))).collect() == list(
        cases.values()
    )


def test_longest_matching_rule_applies_and_overrides_blocklist(spark):
    rules = [
        SiteRule(BLOCK, "test", "/"),
        SiteRule(ALLOW, "good.test", "/en/"),
        SiteRule(ALLOW, "test", "/"),
    ]
    cases = {
        "http://good.test/en/listed": ("good.test/en/", ALLOW),
        "http://a.b.GOOD.test/en/": ("good.test/en/", ALLOW),
        "http://good.test/EN/": ("test/", BLOCK),
        "http://nogood.test/en/": ("test/", BLOCK),
        "http://good.test": (None, ALLOW),
        "http://contest/": (None, ALLOW),
        "https://www.bad.example/page/?utm_medium=mail": (None, BLOCK),
        "https://bad.example/page?id=2": (None, ALLOW),
        "http://long.example/" + "a/" * 200_000: (None, ALLOW),
        "no scheme": (None, ALLOW),
        None: (None, ALLOW),
    }
    blocklist_urls = [
        "http://good.test/en/listed",
        *["http://bad.example/page"] * 2,
        "no scheme",
        None,
    ]
    blocklist_df = create_pages_df(spark, enumerate(blocklist_urls))
    rows = [*enumerate(cases), *[(None, "http://bad.example/page")] * 2]
    verdicts_df = urls.classify_urls(
        create_pages_df(spark, rows), blocklist_df, rules
    ).select("page_id", "rule", "verdict")
    expected = [
        *((page_id, *outcome) for page_id, outcome in enumerate(cases.values())),
        *[(None, None, BLOCK)] * 2,
    ]
    assert_same_rows(verdicts_df.collect(), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(60_000).selectExpr("id", "concat('site.test/', id) AS key")
    bloom_filter = bloom.build_filter(keys_df.where("id < 10000"), "key")
    hit_counts = dict(
        keys_df.where(bloom_filter.might_contain(keys_df.key))
        .groupBy(keys_df.id < 10_000)
        .count()
        .collect()
    )
    assert hit_counts[True] == 10_000 and 0 < hit_counts[False] < 150


def test_join_is_exact_with_saturated_bloom_filter_and_skewed_key(spark, cluster_like):
    pages_df = spark.range(6000).selectExpr(
        "id AS page_id", "concat('http://site.test/', if(id % 3 = 0, 0, id)) AS url"
    )
    verdicts_df = urls.classify_urls(
        pages_df, pages_df.where("page_id % 5 = 0"), max_filter_bytes=64
    )
    expected = [
        (page_id, BLOCK if page_id % 3 == 0 or page_id % 5 == 0 else ALLOW)
        for page_id in range(6000)
    ]
    assert sorted(verdicts_df.select("page_id", "verdict").collect()) == expected
    assert (
        "ShuffledHashJoin"
        in verdicts_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    ("rows", "listed"), [([], [(1, "http://a.test/")]), ([(1, "http://a.test/")], [])]
)
def test_handles_empty_pages_or_blocklist(spark, rows, listed):
    verdicts_df = urls.classify_urls(
        create_pages_df(spark, rows), create_pages_df(spark, listed)
    )
    assert [row.verdict for row in verdicts_df.collect()] == [ALLOW] * len(rows)
