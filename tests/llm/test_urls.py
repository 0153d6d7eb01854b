import os
import re

from opslens.llm.urls import SOFT_TERMS, STRICT_TERMS, judge_urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), ("org", "/fr/", "block")]
# Addresses made up for the test.
URLS = [
    None, "", "no scheme.net/x", "http://Example.NET/en/1", "https://a.example.net/de/", "https://a.example.net", "ftp://notexample.net:80/en/",
    "http://b.example.com/de/x?q=/en/", "http://b.example.com/DE/", "http://bexample.com/de/", "http://x.org/fr/porn", "http://x.org/en/porn",
    "http://sussex.example.com/", "http://free-bets.example.com/", "http://free-free.example.com/", "http://a.b/one_xxx_two", "http://a.b/xxxl",
    "http://ÄDULT.example.com/Adult/CHEAP", "://a://b/c#d", "http://a.b?x=porn", "http://a.b/x#porn", "http://a.b/é/\nsexy teen", "http://" + "win-" * 20_000,
]


def expected(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
    words = set(re.split(r"[\W_]+", (host + path).lower()))
    strict, soft = sorted(words & set(STRICT_TERMS)), sorted(words & set(SOFT_TERMS))
    verdict = best[2] if best else "block" if strict or len(soft) > 1 else "allow"
    return host, path, best and best[0] + best[1], verdict, strict, soft


def check(df):
    rows = df.collect()
    got = judge_urls(df, RULES).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted(((r.page_id, *expected(r.url)) for r in rows), key=str)


def test_verdicts(spark):
    rows = [(i, u, "extra") for i, u in enumerate(URLS)] + [(None, URLS[3], ""), (3, URLS[3], "")]
    check(spark.createDataFrame(rows, "page_id long, url string, host string").repartition(3))


def test_whole_table(spark, odd_dir):
    check(spark.read.parquet(os.path.join(odd_dir, "pages.parquet")))


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).collect() == []
