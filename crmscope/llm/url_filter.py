"""URL filtering by host and path rules, then by a weighted vocabulary."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: Words that reject an address on their own.
STRICT_TERMS = ("adult", "bets", "casino", "escort", "gambling", "hentai", "jackpot", "nude", "pills", "poker", "porn",
                "spam", "viagra", "warez", "xxx")
#: Words that only reject an address in company of another one.
SOFT_TERMS = ("ads", "bonus", "cheap", "click", "crack", "dating", "download", "farm", "free", "loan", "replica", "sex",
              "slots", "torrent", "track", "win")
_UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of an address; both empty without '://'."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_UPPER), slash + path


class UrlJudge:
    """Verdicts for single addresses.

    ``rules`` maps 'host/path' to 'block' or 'allow'. A rule fits its host and all subdomains if the
    path starts with the rule's; the longest fitting rule wins. Without one, an address is blocked
    for one strict term or for ``soft_limit`` different soft terms that stand as whole words.
    """

    def __init__(self, rules: Mapping[str, str], strict: tuple[str, ...], soft: tuple[str, ...], soft_limit: int):
        self.rules: dict[str, list[tuple[str, str, str]]] = {}
        for rule in sorted(rules, key=lambda r: (-len(r), r)):
            host, slash, path = rule.partition("/")
            self.rules.setdefault(host, []).append((rule, slash + path, rules[rule]))
        self.terms = ahocorasick.Automaton()
        for weight, terms in ((1, soft), (soft_limit, strict)):
            for term in terms:
                self.terms.add_word(term, (term, weight))
        self.terms.make_automaton()
        self.limit = soft_limit

    def rule(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest fitting rule and its verdict."""
        best: tuple[str | None, str | None] = (None, None)
        while host:
            for rule, start, verdict in self.rules.get(host, ()):
                if path.startswith(start) and (best[0] is None or len(rule) > len(best[0])):
                    best = rule, verdict
            host = host.partition(".")[2]
        return best

    def weight(self, url: str) -> int:
        """Summed weight of the different terms that stand in an address as whole words."""
        url = url.lower()
        found = set()
        for end, (term, weight) in self.terms.iter(url) if len(self.terms) else ():
            before, after = url[end - len(term):end + 1 - len(term)] if end >= len(term) else "", url[end + 1:end + 2]
            if not before.isalnum() and not after.isalnum():
                found.add((term, weight))
        return sum(weight for _, weight in found)

    def judge(self, url: str | None) -> tuple[str, str, str | None, str]:
        host, path = host_and_path(url)
        rule, verdict = self.rule(host, path)
        return host, path, rule, verdict or ("block" if self.weight(url or "") >= self.limit else "allow")


def judge_urls(pages: DataFrame, rules: Mapping[str, str], strict: tuple[str, ...] = STRICT_TERMS,
               soft: tuple[str, ...] = SOFT_TERMS, soft_limit: int = 2, url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict ('block' or 'allow'); columns of these names are replaced.

    Null, empty and malformed addresses have an empty host and path, so no rule fits them, and only
    the vocabulary can block them. Every row is judged alone, without a shuffle.
    """

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def verdicts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        judge = UrlJudge(rules, strict, soft, soft_limit).judge
        for urls in batches:
            yield pd.DataFrame([judge(u) for u in urls], columns=["host", "path", "rule", "verdict"], dtype=object)

    names = ("host", "path", "rule", "verdict")
    judged = pages.withColumn("judged_", verdicts(F.col(url)))
    return judged.select(*(c for c in pages.columns if c not in names), *(f"judged_.{n}" for n in names))
