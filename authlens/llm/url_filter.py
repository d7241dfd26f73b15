"""Judge URLs by a weighted vocabulary, under host rules.

One Aho-Corasick automaton finds all terms of the vocabulary in a URL. A hit counts only if it is
not part of a longer word. One strict term rejects the URL; soft terms, which also occur in good
ones, reject it only if several distinct ones occur. Rules for a host and path take precedence.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Mapping

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.llm.text import read

# Ship this module's functions to Python workers by value, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALLOW, BLOCK = "allow", "block"
# Terms of gambling, drug spam, adult and advertising sites that hardly occur elsewhere.
STRICT = (
    "casino", "casinos", "poker", "jackpot", "roulette", "sportsbook", "porn", "porno", "xxx", "viagra", "cialis",
    "adserver", "doubleclick", "malware", "warez", "escort", "escorts",
)
# Terms that such sites like, but others use too.
SOFT = (
    "ads", "adult", "bet", "bets", "bonus", "buy", "cheap", "click", "crack", "deal", "deals", "discount", "free", "loan",
    "loans", "offer", "pill", "pills", "popup", "prize", "promo", "replica", "sex", "slots", "track", "tracker", "win",
    "winner",
)
RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark, hash sign or the end, with A-Z
    in lower case; empty without ``://`` or for null."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark, hash sign or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest rule (a host, then a path from its first slash) that fits: the host is the rule's
    or below it, and the path starts with the rule's. Null if none fits."""
    found = []
    for rule in sorted(rules, key=lambda x: (-len(x), x)):
        name, slash, rest = rule.partition("/")
        fits = (host == name) | host.endswith("." + name)
        found.append(F.when(fits & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def vocabulary_verdict(url: Column, strict: Iterable[str] = STRICT, soft: Iterable[str] = SOFT, soft_hits: int = 2) -> Column:
    """``block`` for a URL with a strict term or at least ``soft_hits`` distinct soft ones, else
    ``allow``. Case doesn't matter. Null and empty URLs have no terms."""
    weights = {term.lower(): 1 for term in soft} | {term.lower(): soft_hits for term in strict}

    def judge(urls: pd.Series) -> pd.Series:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for term, weight in weights.items():
            automaton.add_word(term, (term, weight))
        automaton.make_automaton()

        def weight(url: str | None) -> int:
            text, hits = (url or "").lower(), {}
            for last, (term, own) in automaton.iter(text) if text else ():
                first = last - len(term) + 1
                if not text[last + 1 : last + 2].isalpha() and not (first and text[first - 1].isalpha()):
                    hits[term] = own
            return sum(hits.values())

        return pd.Series([BLOCK if weight(url) >= soft_hits else ALLOW for url in urls], dtype="object")

    return F.pandas_udf(judge, "string")(url)


def filter_urls(pages: DataFrame, rules: Mapping[str, str] = RULES, **vocabulary) -> DataFrame:
    """Add a struct ``judged`` to ``pages`` (any columns, among them ``url``): ``host``, ``path``,
    ``rule`` (the one that applies, or null) and ``verdict`` (the rule's, else the vocabulary's).
    Without rules, all depends on the vocabulary."""
    url = F.col("url").cast("string")
    rule = matching_rule(host_of(url), path_of(url), rules)
    named = [F.when(rule == name, F.lit(verdict)) for name, verdict in rules.items()]
    verdict = F.coalesce(*named, vocabulary_verdict(url, **vocabulary))
    return pages.withColumn(
        "judged", F.struct(host_of(url).alias("host"), path_of(url).alias("path"), rule.alias("rule"), verdict.alias("verdict"))
    )


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether to crawl each page, by host rules and the URL vocabulary."""
    judged = filter_urls(read(spark, tables, "pages").select("page_id", "url"))
    return judged.select("page_id", "judged.*")
