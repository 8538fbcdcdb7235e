"""Judge URLs by allow and block rules for hosts and paths.

The rules form a trie: host labels from the right (``com``, ``example``,
``www``), then path segments.  One walk down the trie finds the longest rule
that fits a URL, however many rules there are.  The trie is broadcast, and its
number of rules is checked first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``verdict`` (``allow`` or ``block``) for a host with its subdomains,
    where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


class Node:
    """A trie node; ``rules`` end here, by what follows the last slash."""

    __slots__ = ("labels", "segments", "rules")

    def __init__(self) -> None:
        self.labels: dict[str, Node] = {}
        self.segments: dict[str, Node] = {}
        self.rules: dict[str, Rule] = {}


def build_trie(rules: Iterable[Rule]) -> Node:
    """Of equal host and path, a block rule counts."""
    root = Node()
    for rule in rules:
        node = root
        for label in reversed(rule.host.lower().split(".")) if rule.host else ():
            node = node.labels.setdefault(label, Node())
        *segments, rest = rule.path.split("/")
        for segment in segments:
            node = node.segments.setdefault(segment, Node())
        if rule.verdict == "block" or rest not in node.rules:
            node.rules[rest] = rule
    return root


def longest_match(root: Node, host: str, path: str) -> Rule | None:
    """The rule with the most host labels that fits, and of those the one with
    the longest path."""
    best, at, segments = None, root, path.split("/")
    labels = iter(reversed(host.split(".")))
    while at:
        node, depth = at, 0
        found = None
        while node:
            rest = "/".join(segments[depth:])
            fits = [tail for tail in node.rules if rest.startswith(tail)]
            if fits:
                found = node.rules[max(fits, key=len)]
            # Only a segment that a slash ends can be passed.
            node = node.segments.get(segments[depth]) if depth < len(segments) - 1 else None
            depth += 1
        best = found or best
        at = at.labels.get(next(labels, None))
    return best


def parts_of(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    _, scheme, rest = (url or "").partition("://")
    if not scheme:
        return "", ""
    rest = rest.split("#", 1)[0].split("?", 1)[0]
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), slash + path


def judge_urls(pages: DataFrame, rules: Iterable[Rule] = RULES, otherwise: str = "allow",
               max_rules: int = 1_000_000) -> DataFrame:
    """Judge every ``url`` of ``pages`` (``page_id`` long, ``url``).

    Returns one row per input row: ``page_id, host, path``, the ``rule`` that
    decides (host and path as text, or null) and its ``verdict``, or
    ``otherwise`` where none fits.

    A null URL, or one without ``://``, has an empty host and path, which only
    a rule with an empty host and path fits.  Repeated rows keep their rows.
    Other columns are ignored.  More than ``max_rules`` rules are refused:
    apply them in parts.
    """
    rules = list(rules)
    if len(rules) > max_rules:
        raise ValueError(f"{len(rules)} rules are more than max_rules={max_rules}")
    shared = pages.sparkSession.sparkContext.broadcast(build_trie(rules))
    return (pages.select(F.col("page_id").cast("long").alias("page_id"), "url")
            .mapInArrow(_judge(shared, otherwise), "page_id long, host string, path string, rule string, verdict string"))


def _judge(shared, otherwise: str) -> Callable:
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = shared.value
        for batch in batches:
            parts = [parts_of(url) for url in batch.column(1).to_pylist()]
            found = [longest_match(trie, *x) for x in parts]
            yield pa.RecordBatch.from_pydict({
                "page_id": batch.column(0), "host": pa.array([x[0] for x in parts], pa.string()),
                "path": pa.array([x[1] for x in parts], pa.string()),
                "rule": pa.array([r and r.host + r.path for r in found], pa.string()),
                "verdict": pa.array([r.verdict if r else otherwise for r in found], pa.string())})

    return judge
