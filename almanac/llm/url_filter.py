"""URL allow and block lists: every glob rule runs at once as one bit-parallel automaton.

All patterns are laid out in one row of bits, a start bit and one bit for each symbol. A character
moves every pattern of every URL in a batch with a few shifts and masks (Shift-And), so the cost of
a URL depends on its length and on the number of 64-bit words, not on which rules it meets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """A glob over ``.host/path`` and what it decides.

    ``*`` stands for any run of characters, ``?`` for one. Before the pattern's first slash neither
    matches a slash, so a host pattern never reaches into a path. `name` is the text to report and
    `weight` the rank among matching rules; the greatest wins, the earlier rule on a tie.
    """

    pattern: str
    verdict: str
    name: str
    weight: int


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule such as ``example.org/docs/``: that host and all its subdomains, paths that start so.

    Longer sites win over shorter ones, and all of them over plain globs.
    """
    return UrlRule(f"*.{site}*", verdict, site, 1000 + len(site))


def glob_rule(pattern: str, verdict: str) -> UrlRule:
    """A general glob, used where no site rule matches."""
    return UrlRule(pattern, verdict, pattern, min(len(pattern), 999))


#: Hosts and paths that rarely carry text worth reading: ads, link farms, betting, logins, carts.
GENERAL_RULES = (
    glob_rule("*.ads-*/*", "block"),
    glob_rule("*.ads.*/*", "block"),
    glob_rule("*.adserver*/*", "block"),
    glob_rule("*spam*.*/*", "block"),
    glob_rule("*-bets.*/*", "block"),
    glob_rule("*casino*.*/*", "block"),
    glob_rule("*.doubleclick.*/*", "block"),
    glob_rule("*/wp-login*", "block"),
    glob_rule("*/cart/*", "block"),
)


class UrlAutomaton:
    """Bit masks of a set of rules, compiled once and sent to the executors with the task."""

    def __init__(self, rules: tuple[UrlRule, ...]):
        self.order = sorted(range(len(rules)), key=lambda i: (-rules[i].weight, i))
        symbols: list[tuple[str, bool, bool, bool]] = []  # text, any character, sticky, in the host part
        finals, starts = [], []
        for rule in rules:
            pattern = rule.pattern.encode().decode("latin-1")  # one symbol for each UTF-8 byte
            starts.append(len(symbols))
            symbols.append(("", False, pattern.startswith("*"), True))
            host = True
            for at, char in enumerate(pattern):
                if char == "*":
                    continue
                host = host and char != "/"
                symbols.append((char, char == "?", pattern[at + 1 : at + 2] == "*", host))
            finals.append(len(symbols) - 1)
        words = len(symbols) // 64 + 1
        self.accept = np.zeros((256, words), np.uint64)
        self.stay = np.zeros((256, words), np.uint64)
        self.begin = np.zeros(words, np.uint64)
        for at, (char, anything, sticky, host) in enumerate(symbols):
            word, bit = at // 64, np.uint64(1 << at % 64)
            codes = [c for c in range(256) if c != 47 or not host]
            if anything:
                self.accept[codes, word] |= bit
            elif char:
                self.accept[ord(char), word] |= bit
            if sticky:
                self.stay[codes, word] |= bit
        for at in starts:
            self.begin[at // 64] |= np.uint64(1 << at % 64)
        self.finals = finals

    def winners(self, urls: pa.Array) -> np.ndarray:
        """For each URL the number of the winning rule, or -1. Nulls match nothing."""
        texts = [(u or "").encode() for u in urls.to_pylist()]
        sizes = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-sizes, kind="stable")  # the URLs still running are always the first ones
        raw = np.frombuffer(b"".join(texts), np.uint8)
        starts = (np.cumsum(sizes) - sizes)[order]
        running = np.sort(sizes)
        state = np.tile(self.begin, (len(texts), 1))
        for step in range(int(sizes.max(initial=0))):
            live = len(texts) - int(np.searchsorted(running, step, "right"))
            char = raw[starts[:live] + step]
            now = state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.accept[char]) | (now & self.stay[char])
        found = np.full(len(texts), -1, np.int32)
        for rule in reversed(self.order):
            at = self.finals[rule]
            found[order[(state[:, at // 64] >> np.uint64(at % 64)) & np.uint64(1) == 1]] = rule
        found[sizes == 0] = -1
        return found


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z lower-cased, and path; both empty without ``://`` or for a null URL."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, UPPER.lower()), path


def judge_urls(
    pages: DataFrame, site_rules: tuple[UrlRule, ...], general: tuple[UrlRule, ...] = GENERAL_RULES,
    default: str = "allow", id_column: str = "page_id", url_column: str = "url",
) -> DataFrame:
    """One row per page: id, host, path, the site rule that decided (or null), pattern and verdict.

    A URL that no rule matches, an empty one and a null one get `default`. Repeated rows are judged
    each for itself; only the id and URL columns are read. The work is one pass without a shuffle.
    """
    rules = (*site_rules, *general)
    automaton = UrlAutomaton(rules)

    @F.arrow_udf("int")
    def winner(urls: pa.Array) -> pa.Array:
        return pa.array(automaton.winners(urls), pa.int32())

    host, path = url_parts(F.col(url_column))
    parts = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    canonical = F.when(F.col("host") != "", F.concat(F.lit("."), "host", "path"))
    names = F.array(*[F.lit(r.name if i < len(site_rules) else None).cast("string") for i, r in enumerate(rules)])
    patterns = F.array(*[F.lit(r.pattern) for r in rules])
    verdicts = F.array(*[F.lit(r.verdict) for r in rules])
    return parts.withColumn("_rule", winner(canonical)).select(
        id_column, "host", "path",
        F.get(names, F.col("_rule")).alias("rule"),
        F.get(patterns, F.col("_rule")).alias("pattern"),
        F.coalesce(F.get(verdicts, F.col("_rule")), F.lit(default)).alias("verdict"),
    )
