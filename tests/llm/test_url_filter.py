import re

from tractscope.llm.url_filter import judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("shop.net", "/sa", "block"), ("Org", "", "block"), ("org", "", "allow"), (None, "/", "block")]
URLS = ["https://example.com/en/1", "http://WWW.Example.com/en/1?x=/fr/", "https://a.b.example.com/en", "https://a.b.example.com/en/",
        "https://notexample.com/en/", "http://shop.net/sale#es", "http://x.shop.net/es/sa", "ftp://net/es/", "https://m.net?/es/", "x.com/en/",
        None, "", "https://", "https://org", "https://.com/", "http://a://b.com/en/", "https://example.com/en/1", "http://com/" + "a/" * 3000]


def brute(url):
    m = re.search(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), len(h), v, h.lower() + p) for h, p, v in RULES if h and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[3], best[2] if best else "allow"


def test_matches_rule_by_rule_search(spark):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert got == {i: brute(u) for i, u in enumerate(URLS)}


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "https://a.com/")], "page_id long, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert [tuple(r) for r in judge_urls(pages, rules, default="block").collect()] == [(1, "a.com", "/", None, "block")]
    assert judge_urls(pages.limit(0), rules).count() == 0
