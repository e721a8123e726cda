"""Allow and block rules for URLs, matched in a trie of reversed host labels and path segments.

A rule is a host with an optional path prefix, such as `example.com/en/`. It fits its host and
all subdomains, for paths that start with its path. The longest fitting rule decides: the one
with the most host labels, and among those the one with the longest path. A block rule wins
over an allow rule of the same host and path.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MAX_RULE_CHARS = 64_000_000


class RuleTrie:
    """Nodes are dicts from a host label, read from the right, or a path segment to the next.

    A path's last segment is open: the rule `/en` also fits `/english`, while `/en/` ends the
    segment. Open segments hang under (OPEN, text) keys, so a lookup tries the prefixes of one
    segment at most.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.hosts: dict = {}
        for host, path, verdict in rules:
            node = self.hosts
            for label in reversed(host.translate(str.maketrans(UPPER, LOWER)).split(".")):
                node = node.setdefault(label, {})
            node = node.setdefault(("paths",), {})
            *whole, last = path.split("/")
            for segment in whole:
                node = node.setdefault(segment, {})
            lengths = node.setdefault(("open",), {})
            if lengths.get(last, ("", ""))[1] != "block":
                lengths[last] = (host + path, verdict)

    def longest(self, host: str, path: str) -> tuple[str, str] | None:
        """(rule, verdict) of the longest rule that fits, or None."""
        found, node = None, self.hosts
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            found = self._longest_path(node.get(("paths",), {}), path) or found
        return found

    @staticmethod
    def _longest_path(node: dict, path: str) -> tuple[str, str] | None:
        found = None
        for segment in path.split("/"):
            ends = node.get(("open",), {})
            longest = max((e for e in ends if segment.startswith(e)), key=len, default=None) \
                if len(ends) <= len(segment) else next(
                    (segment[:n] for n in range(len(segment), -1, -1) if segment[:n] in ends), None)
            if longest is not None:
                found = ends[longest]
            node = node.get(segment)
            if node is None:
                break
        return found


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null or a URL without `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(text, pattern, 1), UPPER, LOWER),
            F.regexp_extract(text, pattern, 2))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], default: str = "allow",
               url_col: str = "url", keep: Iterable[str] = ("page_id",)) -> DataFrame:
    """The `keep` columns of every row with host, path, rule and verdict.

    `rules` are (host, path prefix, "allow" or "block"). The trie is sent to every executor, so
    the rules may hold MAX_RULE_CHARS characters in all; more raise a ValueError. A URL that no
    rule fits has a null rule and the default verdict. Repeated rows stay; an empty table gives
    an empty result.
    """
    rules = list(rules)
    if sum(len(h) + len(p) for h, p, _ in rules) > MAX_RULE_CHARS:
        raise ValueError(f"the rules are longer than {MAX_RULE_CHARS} characters")
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [trie.value.longest(h, p) or (None, default) for h, p in zip(hosts, paths)]
        return pd.DataFrame(found, columns=["rule", "verdict"])

    host, path = url_parts(F.col(url_col))
    judged = pages.select(*keep, host.alias("host"), path.alias("path"), judge(host, path).alias("found"))
    return judged.select(*keep, "host", "path", "found.rule", "found.verdict")
