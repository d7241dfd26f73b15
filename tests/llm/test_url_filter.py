import re

from authlens.llm.url_filter import RULES, SOFT, STRICT, filter_urls

# Made-up addresses.
URLS = [
    None, "", "no scheme.net/", "https://a.example.net/en/1", "https://a.example.net/de/1", "https://EXAMPLE.com/de/x?y", "https://example.com",
    "http://xexample.com/de/", "http://www.shop.org/fr/#top", "http://org/fr/", "http://shop.org?/fr/", "https://best-casino.example.com/en/",
    "https://casinoville.example.com/en/", "https://free.example.com/en/", "https://free-free.example.com/", "https://free-bets.example.com/",
    "https://cheap-thrills.example.com/pills", "ftp://a://b.net/", "https://x.example.com/\n/casino", "https://example.net/en", "//net/",
]


def judged(url):
    url = url or ""
    host = path = ""
    if "://" in url:
        rest = url[url.index("://") + 3 :]
        host = re.split(r"[/?#]", rest)[0]
        path = re.split(r"[?#]", rest[len(host) :])[0]
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/") :])]
    rule = max(fits, key=len, default=None)
    words = set(re.findall(r"[^\W\d_]+", url.lower()))
    bad = bool(words & set(STRICT)) or len(words & set(SOFT)) >= 2
    return host, path, rule, RULES[rule] if rule else ("block" if bad else "allow")


def test_urls_are_judged_like_by_hand(spark):
    pages = spark.createDataFrame([(i, url, "kept") for i, url in enumerate(URLS)], "page_id long, url string, host string")
    found = {r.page_id: (tuple(r.judged), r.host) for r in filter_urls(pages).collect()}
    assert found == {i: (judged(url), "kept") for i, url in enumerate(URLS)}
    assert filter_urls(pages.limit(0)).count() == 0
