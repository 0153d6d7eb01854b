"""Judges web pages by their URL alone: by site rules first, and else by the terms in host and path.

One strict term rejects a URL; soft terms, which also occur in harmless ones, reject it only together.  An Aho-Corasick
automaton finds all terms in one pass.  A term counts only between characters that are neither letters nor digits, so
``sussex`` does not hold ``sex``.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms that hardly any harmless site has in its address.
STRICT_TERMS = (
    "bdsm", "blowjob", "camgirl", "camgirls", "casino", "casinos", "cumshot", "fetish", "gangbang", "hentai", "keygen", "milf", "nsfw",
    "onlyfans", "porn", "porno", "pornhub", "redtube", "viagra", "warez", "xhamster", "xnxx", "xvideos", "xxx", "youporn",
)
#: Terms of adult, gambling, drug, piracy, advertising and spam sites that other sites use too.
SOFT_TERMS = (
    "ad", "ads", "adult", "affiliate", "amateur", "babes", "bet", "bets", "betting", "bingo", "bonus", "cam", "cams", "cheap", "cialis",
    "clicks", "coupon", "crack", "cracked", "dating", "deals", "discount", "download", "erotic", "escort", "escorts", "farm", "free", "gambling",
    "girls", "hot", "jackpot", "link", "links", "loan", "loans", "lottery", "meds", "nude", "nudes", "payday", "pharmacy", "pill", "pills",
    "poker", "popup", "promo", "redirect", "replica", "rx", "serial", "sex", "sexy", "singles", "slot", "slots", "spam", "steroids", "strip",
    "teen", "teens", "torrent", "torrents", "track", "tracker", "tracking", "traffic", "videos", "webcam", "weed", "win", "x",
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@lru_cache(maxsize=4)
def _automaton(terms: tuple[str, ...]):
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for term in terms:
        automaton.add_word(term, term)
    automaton.make_automaton()
    return automaton


def terms_in(text: str, terms: tuple[str, ...]) -> list[str]:
    """The distinct terms that stand in ``text`` between characters other than letters and digits."""
    found = set()
    if terms and text:
        for end, term in _automaton(terms).iter(text):
            start = end + 1 - len(term)
            if not text[start - 1:start].isalnum() and not text[end + 1:end + 2].isalnum():
                found.add(term)
    return sorted(found)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands after the first ``://`` up to a slash, question mark or number sign, and from there to one of the last two.

    A-Z in the host become lower case.  Both are empty for a null URL and one without ``://``.
    """
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]] = (), id_col: str = "page_id", url_col: str = "url",
               strict: Iterable[str] = STRICT_TERMS, soft: Iterable[str] = SOFT_TERMS, soft_limit: int = 2) -> DataFrame:
    """One row per input row: the id, ``host``, ``path``, ``rule``, ``verdict``, ``strict_terms`` and ``soft_terms``.

    A rule (host, start of the path, verdict) fits its host and all hosts below it.  The longest rule that fits gives the
    verdict and is named; of two equally long ones, the first.  Without one, a URL with a strict term or ``soft_limit``
    distinct soft ones has the verdict ``block``, others ``allow``.  Terms are lower-case letters and digits.

    A null URL and one without ``://`` have no host, path or terms and are allowed.  Null ids and repeated rows keep their
    rows, other columns are not read, and an empty table gives none.
    """
    strict, soft = tuple(strict), tuple(soft)

    @F.pandas_udf("strict array<string>, soft array<string>")
    def find_terms(places: pd.Series) -> pd.DataFrame:
        texts = [p.lower() for p in places]
        return pd.DataFrame({"strict": [terms_in(t, strict) for t in texts], "soft": [terms_in(t, soft) for t in texts]})

    host, path = host_and_path(F.coalesce(F.col(url_col), F.lit("")))
    rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, start, verdict in sorted(reversed(list(rules)), key=lambda r: len(r[0] + r[1])):  # the last one tried first
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(start)
        rule, ruled = F.when(fits, name + start).otherwise(rule), F.when(fits, verdict).otherwise(ruled)
    found = pages.select(F.col(id_col), host.alias("host"), path.alias("path")).withColumn("found", find_terms(F.concat("host", "path")))
    guilty = (F.size("found.strict") > 0) | (F.size("found.soft") >= soft_limit)
    return found.select(id_col, "host", "path", rule.alias("rule"), F.coalesce(ruled, F.when(guilty, "block").otherwise("allow")).alias("verdict"),
                        F.col("found.strict").alias("strict_terms"), F.col("found.soft").alias("soft_terms"))
