"""Test URL verdicts against a brute-force reference implementation. All URLs are synthetic."""

import random
import re

from pyspark.sql import functions as F

from playledger.llm import jobs, url_filters
from playledger.llm.tables import read_table
from tests.comparison import data_dir, collect_sorted_rows
from tests.llm.corpora import make_df, get_physical_plan, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string"
SITES_SCHEMA = "verdict string, host string, path string"
PATTERNS_SCHEMA = "verdict string, part string, pattern string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net",
    "http://net/",
    "http://.net/",
    "http://planet/",
    "http://a.NET?x=/en/",
    "http://EXAMPLE.net/en/",
    "http://example.net/EN/",
    "http://example.net/en",
    "http://myexample.net/en/",
    "http://a.b.example.net/en/x#y",
    "http://example.net:80/en/",
    "http://u@a.org/fr/",
    "http://a.org#/fr/",
    "http://É.org/fr/\n",
    "x://a.com/.org/fr/",
    "http://a.com/?to=http://example.com/de/",
    "http://example.com/de/" + "a/" * 50_000,
]


def reference_verdict(url, rules):
    parts = re.match(r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2])
    host = re.sub("[A-Z]+", lambda match: match[0].lower(), parts[1])
    path = parts[2]
    matching_rules = [
        (len(domain + path_prefix), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, None, None))
    return host, path, rule, verdict


def assert_verdicts_match(rows, urls, rules):
    for (_, host, path, rule, verdict), url in zip(rows, urls, strict=True):
        assert (host, path, rule, rule and verdict) == reference_verdict(url, rules)
        assert verdict in ("allow", "block")


def test_sample_page_verdicts_match_site_rules(spark):
    sample_dir = data_dir("sf0.01")
    urls = [
        url
        for _, url in collect_sorted_rows(
            read_table(spark, sample_dir, "pages"), "page_id", "url"
        )
    ]
    verdicts_df = jobs.filter_urls(spark, sample_dir)
    assert_verdicts_match(
        collect_sorted_rows(verdicts_df.drop("pattern")), urls, jobs.SITE_RULES
    )
    assert collect_sorted_rows(
        verdicts_df.filter("pattern IS NOT NULL").select("verdict").distinct()
    ) == [("block",)]
    assert "Python" not in get_physical_plan(verdicts_df)


def test_indexed_site_rules_match_brute_force(spark):
    rng = random.Random(1)

    def random_site():
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b", "é", "*"], k=rng.randint(1, 3))
        )
        return host, "".join(
            rng.choices(["/", "/a", "/ab", "/A", "/b.", "/*"], k=rng.randint(0, 3))
        )

    rules = [
        *jobs.SITE_RULES,
        *((rng.choice(["allow", "block"]), *random_site()) for _ in range(200)),
    ]
    urls = EDGE_CASE_URLS + [
        "http://" + "".join(random_site()) + rng.choice(["", "b", "?a"])
        for _ in range(1000)
    ]
    rules_df = url_filters.compile_site_rules(
        make_df(spark, [*rules, (None, "a", ""), ("block", None, "/")], SITES_SCHEMA)
    )
    verdicts_df = url_filters.apply_url_rules(
        make_df(spark, list(enumerate(urls)), PAGES_SCHEMA), rules_df
    )
    assert_verdicts_match(
        collect_sorted_rows(verdicts_df, "page_id", "host", "path", "rule", "verdict"),
        urls,
        rules,
    )


def test_patterns_match_whole_tokens_in_specified_url_part(spark):
    patterns = [
        ("block", "host", "casino"),
        ("block", "host", "track*.example"),
        ("block", "path", "/search?*q="),
        ("block", None, "*bonus*"),
        ("allow", "host", "casino-history"),
        ("block", "path", "a*a*a*a*a*a*z"),
        ("block", "host", None),
    ]
    cases = [
        ("http://big-CASINO.example/", "casino", "block"),
        ("http://casinos.example/casino", None, "allow"),
        ("http://casino-history.example/", "casino-history", "allow"),
        ("http://casino.example/ok/", "casino.example/ok/", "allow"),
        ("http://tracker.cdn.example/", "track*.example", "block"),
        ("http://track.test/a.example", None, "allow"),
        ("http://a.test/search?page=2&q=x", "/search?*q=", "block"),
        ("http://a.test/?x=megabonuses", "*bonus*", "block"),
        ("http://a.test/" + "a" * 5000, None, "allow"),
        ("no address", None, "block"),
    ]
    site_rules_df = url_filters.compile_site_rules(
        make_df(spark, [("allow", "casino.example", "/ok/")], SITES_SCHEMA)
    )
    rules_df = site_rules_df.union(
        url_filters.compile_pattern_rules(make_df(spark, patterns, PATTERNS_SCHEMA))
    )
    verdicts_df = url_filters.apply_url_rules(
        make_df(spark, [(1, url) for url, *_ in cases], PAGES_SCHEMA), rules_df
    )
    assert collect_sorted_rows(verdicts_df, "url", "rule", "verdict") == sorted(cases)


def test_rule_is_indexed_by_rarest_whole_token(spark):
    patterns = [("block", None, "example.com/shop/it*"), ("block", None, "*x*")]
    rules_df = url_filters.compile_pattern_rules(
        make_df(spark, patterns * 2, PATTERNS_SCHEMA)
    )
    tokens_df = make_df(
        spark, [("com",)] * 3 + [("example",)] * 2 + [("shop",)], "token string"
    )
    indexed_df = url_filters.index_rules(rules_df, tokens_df)
    assert collect_sorted_rows(indexed_df, "rule", "token") == [
        ("*x*", ""),
        ("example.com/shop/it*", "shop"),
    ]


def test_preserves_input_rows_and_extra_columns(spark):
    pages_df = with_conflicting_columns(
        make_df(spark, [(1, "http://casino.test/")] * 2 + [(None, None)], PAGES_SCHEMA)
    )
    rules_df = url_filters.default_blocklist_rules(spark)
    verdicts_df = url_filters.apply_url_rules(
        pages_df.withColumn("verdict", F.lit(7)), rules_df
    )
    assert collect_sorted_rows(verdicts_df, "page_id", "address", "verdict") == [
        (page_id, "extra", "block") for page_id in (1, 1, None)
    ]
    assert url_filters.apply_url_rules(pages_df.limit(0), rules_df).isEmpty()
    assert collect_sorted_rows(
        url_filters.apply_url_rules(pages_df, rules_df.limit(0)), "verdict"
    ) == [("allow",), ("allow",), ("block",)]
