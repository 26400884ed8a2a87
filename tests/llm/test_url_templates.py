"""URL parts and rules by plain string work; templates judge what rules leave open."""

from __future__ import annotations

import re

from lumenlake.llm.url_templates import RULES, judge_urls, page_verdicts


def _by_hand(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split(r"[/?#]", rest)[0]
    path = re.split(r"[?#]", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r, _ in RULES if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


def test_parts_and_rules(spark, odd):
    urls = [None, "", "no scheme/path", "http://", "HTTP://A.Example.ORG/es/1?x=/de/", "x://b.org", "x://b.org/", "x://borg/", "x://ÀB.org/en/1#f", "a://b.com/de/://c",
            "https://example.org/en/12", "https://example.org/en/21", "https://com/fr/", "q://h\n.org/a\nb", "x://u.com/" + "deep/" * 3000]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    stored = spark.read.parquet(f"{odd}/pages.parquet")
    for table, found in ((pages, judge_urls(pages)), (stored, page_verdicts(spark, odd))):
        url = {r.page_id: r.url for r in table.collect()}
        rows = found.collect()
        assert len(rows) == table.count()
        for r in rows:
            assert (r.host, r.path, r.rule) == _by_hand(url[r.page_id])
            assert r.verdict == dict(RULES).get(r.rule, r.verdict) and r.verdict in ("allow", "block")


def test_templates_carry_labels_over(spark):
    rules = (("shop.net/offer/a", "block"), ("shop.net/news/a", "allow"))
    letters = "abcdefghijklmnopqrstuvwxyz"
    urls = [f"http://shop.net/{kind}/{c}{d}-slug" for kind in ("offer", "news") for c in letters for d in letters]
    pages = spark.createDataFrame(list(enumerate([*urls, "http://other.net/x"])), "page_id long, url string")
    rows = judge_urls(pages, rules).collect()
    assert {(r.template, r.verdict) for r in rows} == {("/offer/*", "block"), ("/news/*", "allow"), ("/x", "allow")}


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
