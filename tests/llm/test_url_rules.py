"""URL rules against running every regular expression on every URL."""

import re

import pytest

from tillroll.llm.url_rules import UNWANTED_WORDS, UrlRule, judge_urls, site_rule, word_rule

RULES = [site_rule("com/", "allow"), site_rule("example.com/en/", "block"),
         site_rule("www.example.com/en/", "allow"), site_rule("net/es/", "block"),
         site_rule("example.org/a/b", "block"),
         UrlRule("digits", "block", r"/\d{6,}$", (), 1), *map(word_rule, UNWANTED_WORDS)]
# Made up for the test: a NULL, texts without a host, odd letters, and look-alikes of rule hosts.
URLS = [None, "", "no scheme.com/en/", "http://example.com", "http://example.com/",
        "HTTP://WWW.Example.COM/en/x?y#z", "https://m.example.com/en/1", "http://example.com/EN/1",
        "http://notexample.com/en/1", "http://x.net/es", "http://x.net/es/", "http://x.net/esx/",
        "http://example.org/a/bcd", "http://example.org/a/c", "http://q.org/1234567",
        "http://cheap-pills.org/", "http://a.org/casino/1", "http://a.org/casinos/1",
        "http://a.com?u=http://b.net/es/", "http://É.com/" + "é" * 50_000, "x://y#/en/"]


def judged_one_by_one(url):
    m = re.search(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1], m[2]) if m else ("", "")
    host = re.sub("[A-Z]+", lambda x: x[0].lower(), host)
    hits = [r for r in RULES if re.search(r.pattern, host + path)]
    best = max(hits, key=lambda r: r.rank, default=None)
    return host, path, best and best.name, best.verdict if best else "allow"


def test_index_finds_what_running_every_rule_finds(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS * 2)],
                                  "page_id long, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, RULES).collect()}
    assert got == {i: judged_one_by_one(u) for i, u in enumerate(URLS * 2)}
    assert judge_urls(pages.limit(0), RULES).count() == 0


@pytest.mark.parametrize("url, rule", [
    ("http://a.b.example.com/en/", "example.com/en/"), ("http://www.example.com/en/", "www.example.com/en/"),
    ("http://example.com/de/", "com/"), ("http://example.com", None)])
def test_longest_site_rule_wins(spark, url, rule):
    pages = spark.createDataFrame([(1, url)], "page_id long, url string")
    assert judge_urls(pages, RULES[:4]).head().rule == rule
