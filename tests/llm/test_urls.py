"""URL verdicts against a scan of all rules for every page."""

import re

from giftrank.llm import urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("example.com", "/en/a", "allow"),
         ("net", "/es/", "block"), ("b.net", "/", "allow"), ("net", "", "block"), ("ample.com", "/", "block"), ("b.net", "/", "block")]
PAGES = [None, "", "no scheme", "http://", "http://com", "http://COM/", "https://example.com/en/x", "https://www.example.com/en/x", "http://m.www.example.com/en/x?y#z",
         "http://example.com/en/abc", "http://badexample.com/en/", "http://x.net/es/1", "http://b.net/es/1", "http://a.b.net", "http://b.net?x=/", "http://é.org/a\nb",
         "ftp://u@host.com:80/p", "http://a..com/", "x://y://z/"]


def plain(url):
    parts = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_equals_a_scan_of_all_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(PAGES * 3)], "page_id long, url string, verdict string")
    rules = spark.createDataFrame([*RULES, (None, "/", "block")], "host string, path string, verdict string")
    found = {r.page_id: tuple(r)[1:] for r in urls.judge_urls(pages, rules).collect()}
    assert found == {i: plain(u) for i, u in enumerate(PAGES * 3)}
    assert urls.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in urls.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
