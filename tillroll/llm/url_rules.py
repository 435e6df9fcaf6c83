"""Allow and block rules for URLs, found through an index of literal tokens.

A rule is a regular expression over a URL's host and path, with the literal tokens that every
matching URL contains. Each rule is filed under the one of its tokens that fewest URLs contain.
A URL looks up its own tokens and runs only the regular expressions filed there, so thousands of
rules cost a URL little more than a few dictionary lookups.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = r"[^./?#:=&_+%~,;!@-]+"
WORD = re.compile(TOKEN)


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host + path; of several matching rules the one with the largest
    ``rank`` decides, then the one given first. ``tokens`` must each occur, between separators, in
    every URL that the pattern matches; without tokens the pattern runs on every URL."""
    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule for ``host/path``: the host with all its subdomains, and every path under the path.

    Longer rules outrank shorter ones. The last path segment may continue in the URL, so it only
    counts as a token when a slash closes it.
    """
    host, slash, path = site.partition("/")
    whole = path.rpartition("/")[0]
    return UrlRule(site, verdict, rf"^(?:[^/]*\.)?{re.escape(host + slash + path)}",
                   tuple(WORD.findall(f"{host}/{whole}")), len(site))


def word_rule(word: str, verdict: str = "block") -> UrlRule:
    """A rule for URLs with ``word`` between separators; words of several parts use hyphens.

    It ranks below every site rule.
    """
    return UrlRule(word, verdict, rf"(?:^|[./_-]){re.escape(word)}(?:[./_-]|$)",
                   tuple(WORD.findall(word)), 0)


# Words that mark sites of spam, gambling and adult content.
UNWANTED_WORDS = (
    "adult", "betting", "casino", "cheap-pills", "free-money", "gambling", "lottery", "phishing",
    "pills", "poker", "porn", "spam", "viagra", "warez", "xxx",
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (between ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased) and path
    (from there up to ``?``, ``#`` or the end). Both are empty for NULL and without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(text, parts, 2)


def rarest_tokens(addresses: DataFrame, rules: Sequence[UrlRule]) -> dict[str, int]:
    """For every literal token of ``rules``, the number of URLs that contain it.

    ``addresses`` has ``host`` and ``path``. At most one row per rule token reaches the driver.
    """
    wanted = sorted({t for r in rules for t in r.tokens})
    counts = dict.fromkeys(wanted, 0)
    if wanted:
        tokens = F.array_intersect(F.split(F.concat("host", "path"), r"[./?#:=&_+%~,;!@-]+"),
                                   F.array(*map(F.lit, wanted)))
        found = addresses.select(F.explode(tokens).alias("token")).groupBy("token").count()
        counts |= {r["token"]: r["count"] for r in found.collect()}
    return counts


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], id_col: str = "page_id",
               url_col: str = "url", default: str = "allow") -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``rule`` names the deciding rule, NULL if none matches; the verdict is then ``default``. Rows
    without a usable URL match only rules that match the empty text. Other columns are not read.
    """
    host, path = host_and_path(F.col(url_col))
    addresses = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    counts = rarest_tokens(addresses, rules)
    compiled = [(re.compile(r.pattern, re.DOTALL), r.name, r.verdict) for r in rules]
    order = sorted(range(len(rules)), key=lambda i: (-rules[i].rank, i))
    index: dict[str | None, list[int]] = defaultdict(list)
    for place, i in enumerate(order):
        index[min(rules[i].tokens, key=counts.__getitem__, default=None)].append(place)
    always = index.pop(None, [])
    index = dict(index)

    def decide(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        out = []
        for address in host + path:
            places = set(always)
            for token in index.keys() & set(WORD.findall(address)):
                places.update(index[token])
            out.append(next((compiled[order[p]][1:] for p in sorted(places)
                             if compiled[order[p]][0].search(address)), (None, default)))
        return pd.DataFrame(out, columns=["rule", "verdict"])

    judged = F.pandas_udf(decide, "rule string, verdict string")
    return addresses.withColumn("by", judged("host", "path")).select(
        F.col("id").alias(id_col), "host", "path", "by.rule", "by.verdict")
