"""URL verdicts against trying every rule on every URL."""

from __future__ import annotations

import re

from ledgerlens.llm.queries import DOMAIN_RULES, page_url_verdicts
from ledgerlens.llm.url_lists import read_rules
from ledgerlens.llm.url_rules import UNWANTED, UNWANTED_FOLDERS, UNWANTED_PARTS, UNWANTED_WORDS, UrlRule, judge_urls

URLS = [None, "", "no host", "://", "http://ORG", "http://org/", "https://a.Example.org/es/1?x", "https://example.org/en/1234",
        "https://notexample.org/es/", "http://example.org:80/es/", "http://x.com/fr/#a", "http://x.com/de/", "http://com/de",
        "http://cheap-pills.example.net/en", "http://x.net/cheap-pills", "x://y/http://example.org/es/", "http://a.b?c/d",
        "http://example.org/\n/es/", "http://example.org/ES/"]


def expected(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = rest[:cut].translate({c: c + 32 for c in range(65, 91)})
        path = rest[cut:].split("?")[0].split("#")[0]
    best = None
    for rule in DOMAIN_RULES:
        name, _, start = rule.name.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            best = max(best, rule, key=lambda r: len(r.name) if r else 0)
    return host, path, best.name if best else None, best.verdict if best else None


def test_matches_every_rule_tried(spark, tiny_dir):
    pages = spark.createDataFrame([(i, u, 0) for i, u in enumerate(URLS)], "page_id int, url string, rule int")
    rows = judge_urls(pages, DOMAIN_RULES).collect()
    sample = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{tiny_dir}/pages.parquet").collect()}
    pairs = [(r["url"], r) for r in rows] + [(sample[r["page_id"]], r) for r in page_url_verdicts(spark, tiny_dir).collect()]
    for url, row in pairs:
        host, path, rule, verdict = expected(url)
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule), url
        unwanted = (set(re.split("[^a-z0-9]+", host)) & set(UNWANTED_WORDS) or any(w in host for w in UNWANTED_PARTS)
                    or set(path.lower().split("/")) & set(UNWANTED_FOLDERS))
        assert row["verdict"] == (verdict or ("block" if unwanted else "allow")), url
    assert judge_urls(pages.limit(0), DOMAIN_RULES).count() == 0


def test_unwanted_hosts_by_their_words(spark):
    """Addresses made up for the test."""
    block = ["http://casino-wins.example.com/", "https://best-casino.net", "http://bestcasino.net/en", "http://www.online.poker/x",
             "http://ads.news.example/", "http://tracker7.ads-net.example/", "http://my-pills-shop.example/a", "http://news.example/ADS/1",
             "http://free-xxx.example:80/", "http://spam-farm.example.org/"]
    allow = ["http://news.example/pills-recalled", "http://adsorption.example/", "http://alphabets.example/", "http://essex.example/",
             "http://adult-education.example/", "http://news.example/casino-royale-review", "http://roads.example/loads/", "http://ad.example/"]
    pages = spark.createDataFrame([(u,) for u in block + allow], "url string")
    got = {r["url"]: r["verdict"] for r in judge_urls(pages, []).collect()}
    assert got == dict.fromkeys(block, "block") | dict.fromkeys(allow, "allow")


def test_patterns(spark):
    """Patterns made up for the test, with and without a literal token."""
    rules = [UrlRule("/ads/*.gif", "block"), UrlRule("*track*", "block"), UrlRule("||shop.net^cart^", "allow")]
    urls = {"http://a.net/ads/x.gif": "/ads/*.gif", "http://a.net/ads/x.png": None, "http://a.net/backtracking": "*track*",
            "http://my.shop.net/cart": "||shop.net^cart^", "http://my.shop.net/carts": None}
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r["url"]: r["rule"] for r in judge_urls(pages, rules, fallback=[]).collect()} == urls


def test_every_rule_is_indexed():
    """Only a rule without any letter or digit has to be tried on every URL."""
    assert all(rule.keys() for rule in [*UNWANTED, UrlRule("*ad*", "block"), UrlRule("/x*", "block")])
    assert UrlRule("*casino*", "block").keys() != [] == UrlRule("*/*", "block").keys()


def test_rules_of_public_lists(spark, tmp_path):
    """A filter list and a hosts file made up for the test."""
    (tmp_path / "filters.txt").write_text("""[Adblock Plus 2.0]
! Title: made up
||ads.example^
||shop.example/promo/*/big
@@||good.ads.example^
|https://start.example/a|
-banner-
casin
news.example##.advert
||images.example^$third-party
/track[0-9]+/
*
""")
    (tmp_path / "hosts").write_text("# made up\n127.0.0.1 localhost\n0.0.0.0 spy.example # tracker\n0.0.0.0 spy.example\n")
    rules = read_rules(spark, str(tmp_path / "filters.txt"), str(tmp_path / "hosts"))
    want = {"http://ads.example/": "||ads.example^", "https://x.ADS.example:80/y": "||ads.example^", "http://ads.example.org/": None,
            "http://myads.example/": None, "http://a.good.ads.example/-banner-": "@@||good.ads.example^",
            "http://shop.example/PROMO/1/bigger": "||shop.example/promo/*/big", "http://start.example/a": "|https://start.example/a|",
            "http://start.example/ab": None, "http://x.start.example/a": None, "http://q.example/top-banner-1": "-banner-",
            "http://bestcasino.example/": "casin", "http://spy.example/x": "spy.example", "http://my.spy.example/x": None,
            "http://images.example/": None, "http://news.example/track12": None}
    pages = spark.createDataFrame([(u,) for u in want], "url string")
    rows = judge_urls(pages, rules, fallback=[]).collect()
    assert {r["url"]: r["rule"] for r in rows} == want
    assert {r["url"] for r in rows if r["verdict"] == "block"} == {u for u, rule in want.items() if rule and rule[:2] != "@@"}
