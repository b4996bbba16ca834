"""Allowing and blocking URLs by host and path prefix.

The rules form a trie: host labels from the right, then path segments.  It is
small, built on Spark's driver and broadcast; a URL walks it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeaudit.llm.batches import map_batches

ALLOW, BLOCK = "allow", "block"


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), slash + path


class Node:
    """A trie node: children by host label or path segment, the path trie that
    starts at this host, and the rules whose last segment is a prefix here."""

    __slots__ = ("children", "paths", "rules")

    def __init__(self):
        self.children: dict[str, Node] = {}
        self.paths: Node | None = None
        self.rules: dict[str, tuple[str, str]] = {}


def build_trie(rules) -> Node:
    """The trie of ``(verdict, host, path)`` rules; a block entry wins over an
    allow entry for the same host and path."""
    root = Node()
    for verdict, host, path in rules:
        node, host = root, host.lower()
        for label in reversed(host.split(".")):
            node = node.children.setdefault(label, Node())
        node.paths = node.paths or Node()
        node = node.paths
        *whole, start = path.split("/")
        for segment in whole:
            node = node.children.setdefault(segment, Node())
        if node.rules.get(start, ("", ALLOW))[1] == ALLOW:
            node.rules[start] = (host + path, verdict)
    return root


def longest_path(node: Node, path: str) -> tuple[str, str] | None:
    """The rule with the longest path that ``path`` starts with."""
    best = None
    for segment in path.split("/"):
        fits = [start for start in node.rules if segment.startswith(start)]
        if fits:
            best = node.rules[max(fits, key=len)]
        node = node.children.get(segment)
        if node is None:
            break
    return best


def match(root: Node, host: str, path: str) -> tuple[str, str] | None:
    """The (rule, verdict) of the longest match: the longest host decides
    first, then the longest path."""
    node, best = root, None
    for label in reversed(host.split(".")):
        node = node.children.get(label)
        if node is None:
            break
        if node.paths:
            best = longest_path(node.paths, path) or best
    return best


def judge_urls(pages: DataFrame, rules, default: str = ALLOW) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page, in a single pass.

    ``rules`` is a list of ``(verdict, host, path)``.  A rule fits its host and
    all subdomains if the URL's path starts with the rule's path.  URLs that no
    rule fits, among them null and malformed ones, get ``default`` and a null
    rule.  Repeated pages each get their row.
    """
    shared = pages.sparkSession.sparkContext.broadcast(list(rules))

    def make():
        root = build_trie(shared.value)

        def work(batch):
            urls = [split_url(u) for u in batch["url"]]
            found = [match(root, *u) or (None, default) for u in urls]
            return {"page_id": batch["page_id"], "host": [h for h, _ in urls],
                    "path": [p for _, p in urls], "rule": [r for r, _ in found],
                    "verdict": [v for _, v in found]}
        return work

    kind = pages.schema["page_id"].dataType.simpleString()
    return map_batches(pages.select("page_id", F.col("url")), make,
                       f"page_id {kind}, host string, path string, rule string, verdict string")
