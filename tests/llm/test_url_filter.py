"""URL rules and the list filter against plain Python; all URLs are made up for the tests."""

from __future__ import annotations

import random
from urllib.parse import urlsplit

from transitflow.llm import url_filter

RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def test_rules_and_list(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "BLOOM_BLOCKS", 4)  # nearly full, so that false hits reach the exact join
    rng = random.Random(6)
    urls = [f"https://{rng.choice(['', 'www.', 'a.b.'])}{rng.choice(['example', 'xample'])}.{rng.choice(['net', 'com', 'org'])}/{rng.choice(['en', 'de', 'fr'])}/{k}" for k in range(300)]
    listed = rng.sample(urls, 40)
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, RULES, spark.createDataFrame([(u,) for u in [*listed, None]], "url string")).collect()}
    strip = lambda u: u.split("://")[1].removeprefix("www.")
    for i, url in enumerate(urls):
        host, path = urlsplit(url).netloc, urlsplit(url).path
        fit = [(len(p), v, p) for v, p in RULES if ("." + host).endswith("." + p.split("/")[0]) and path.startswith("/" + p.partition("/")[2])]
        want = max(fit)[1:] if fit else ("block" if strip(url) in map(strip, listed) else "allow", None)
        assert (got[i].host, got[i].path, got[i].verdict, got[i].rule) == (host, path, *want)


def test_odd_urls(spark):
    rows = [(1, None), (2, ""), (3, "example.net/en/"), (4, "HTTP://WWW.Example.NET?x=/en/"), (5, "http://net/"), (6, "x://a.org/fr/#/"),
            (7, "http://É.ORG/FR/://net/"), (8, "http://m.shop.com/a/?utm_source=x&b=1&ref=y#top"), (8, "http://shop.com/a?b=1"), (9, "http://shop.com/a")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, host string")
    listed = spark.createDataFrame([("https://www.shop.com/a?b=1",), ("",)], "url string")
    got = sorted((tuple(r) for r in url_filter.judge_urls(pages, RULES, listed).collect()), key=str)
    assert got == sorted([
        (1, "", "", None, "allow"), (2, "", "", None, "allow"), (3, "", "", None, "allow"), (4, "www.example.net", "", None, "allow"),
        (5, "net", "/", "net/", "block"), (6, "a.org", "/fr/", "org/fr/", "allow"), (7, "É.org", "/FR/://net/", None, "allow"),
        (8, "m.shop.com", "/a/", None, "block"), (8, "shop.com", "/a", None, "block"), (9, "shop.com", "/a", None, "allow")], key=str)
