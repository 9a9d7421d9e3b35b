"""Allow and block lists for URLs, matched by their most specific rule.

The rules form a trie over reversed host labels (``com``, ``example``,
``www``); each host node holds a trie over path segments.  Walking a URL's
own labels and segments meets every rule that fits it, so the time per URL
does not depend on the number of rules.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.columns import batch_function

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
RESULT = "host string, path string, rule string, verdict string"
HERE = None  # the trie key of a host node's paths, and of a path node's rules


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def split_url(url: str | None) -> tuple[str, str]:
    """Host (ASCII lower case) and path; both empty for null and for text without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    for stop in "?#":
        rest = rest.partition(stop)[0]
    host, slash, path = rest.partition("/")
    return host.translate(ASCII_LOWER), slash + path


def build_trie(rules: Iterable[UrlRule]) -> dict:
    """Nested dicts; of two rules for the same host and path, block stays."""
    root: dict = {}
    for rule in rules:
        node = root
        for label in reversed(rule.host.split(".")) if rule.host else ():
            node = node.setdefault(label, {})
        node = node.setdefault(HERE, {})
        *segments, start = rule.path.split("/")
        for segment in segments:
            node = node.setdefault(segment, {})
        ends = node.setdefault(HERE, {})
        if start not in ends or rule.verdict == "block":
            ends[start] = rule
    return root


def _path_rules(node: dict, path: str) -> Iterable[UrlRule]:
    """Rules whose path starts ``path``: whole segments first, then a part of the next one."""
    for segment in path.split("/"):
        ends = node.get(HERE, {})
        if ends:
            yield from (ends[segment[:n]] for n in range(len(segment) + 1) if segment[:n] in ends)
        node = node.get(segment)
        if node is None:
            return


def longest_match(trie: dict, host: str, path: str) -> UrlRule | None:
    """The fitting rule with the longest host and path together; the longer host breaks a tie."""
    found: list[UrlRule] = []
    node: dict | None = trie
    labels = reversed(host.split(".")) if host else iter(())
    while node is not None:
        found.extend(_path_rules(node.get(HERE, {}), path))
        label = next(labels, None)
        node = node.get(label) if label is not None else None
    return max(found, key=lambda rule: (len(rule.name), len(rule.host)), default=None)


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], url: str = "url", default: str = "allow",
               max_rules: int = 5_000_000) -> DataFrame:
    """Adds ``host``, ``path``, the fitting ``rule`` (null if none) and its ``verdict``, else ``default``.

    Input columns of these names are replaced.  The trie is broadcast, so more
    than ``max_rules`` rules are refused.
    """
    rules = list(rules)
    if len(rules) > max_rules:
        raise ValueError(f"{len(rules)} rules are too many to broadcast; the limit is {max_rules}")
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    def make():
        def judge(urls: pa.Array) -> pa.Array:
            rows = []
            for value in urls.to_pylist():
                host, path = split_url(value)
                rule = longest_match(trie.value, host, path)
                rows.append((host, path, rule and rule.name, rule.verdict if rule else default))
            return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)] if rows else [
                pa.array([], pa.string())] * 4, ["host", "path", "rule", "verdict"])
        return judge

    judged = pages.withColumn("_url_verdict", batch_function(make, RESULT)(F.col(url)))
    return judged.withColumns({name: F.col(f"_url_verdict.{name}") for name in ("host", "path", "rule", "verdict")}).drop(
        "_url_verdict")
