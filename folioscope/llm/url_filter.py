"""Allow and block lists for URLs, matched with a trie of host labels and path segments.

The trie branches over the host's labels from the last to the first, then over the path's
segments.  A rule covers its host, all subdomains and every path that begins with its own, so
its last segment may be the beginning of a longer one.  The longest matching rule decides: the
one with more host labels, then the one with the longer path.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from folioscope.llm.storage import shared

# Key below which a trie node keeps rules; labels and segments are text, so it can't clash.
OPEN_RULES = None

SCHEMA = "page_id long, host string, path string, rule string, verdict string"


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str  # begins with a slash; "/" covers the whole host


# Example lists for multilingual example domains.
EXAMPLE_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

# The rule list goes to every executor, so its size is checked.
MAX_RULE_BYTES = 64_000_000


def build_trie(rules: Iterable[Rule]) -> dict:
    """Nested dictionaries over reversed host labels; path tries hang below ``OPEN_RULES``.

    A path trie branches over whole segments.  Below ``OPEN_RULES`` each of its nodes lists the
    rules that end inside the next segment, longest first.  Of two rules with the same host and
    path, the blocking one holds.
    """
    root: dict = {}
    for rule in sorted(set(rules), key=lambda r: r.verdict != "block"):
        node = root
        for label in reversed(rule.host.split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault(OPEN_RULES, {})
        *whole, last = rule.path.split("/")
        for segment in whole:
            node = node.setdefault(segment, {})
        ends = node.setdefault(OPEN_RULES, [])
        if all(last != other for other, _ in ends):
            ends.append((last, rule))
            ends.sort(key=lambda end: -len(end[0]))
    return root


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z lower-cased, and path of a URL; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    for stop in "?#":
        rest = rest.partition(stop)[0]
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), slash + path


def longest_path_rule(node: dict, path: str) -> Rule | None:
    found = None
    segments = path.split("/")
    for i, segment in enumerate(segments):
        for last, rule in node.get(OPEN_RULES, ()):
            if segment.startswith(last):
                found = rule
                break
        node = node.get(segment) if i + 1 < len(segments) else None
        if node is None:
            break
    return found


def match(trie: dict, host: str, path: str) -> Rule | None:
    """The longest rule that covers the host and path, if any."""
    found, node = None, trie
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        if OPEN_RULES in node:
            found = longest_path_rule(node[OPEN_RULES], path) or found
    return found


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = "allow") -> DataFrame:
    """Host, path, deciding rule and verdict of every page.

    Pages that no rule covers get ``default``, and so do null URLs and text without ``://``,
    whose host and path are empty.  Repeated rows stay repeated; other columns are not read.
    """
    rules = list(rules)
    if sum(len(r.host) + len(r.path) for r in rules) > MAX_RULE_BYTES:
        raise ValueError(f"the URL rules hold more than {MAX_RULE_BYTES} bytes")
    trie = shared(pages.sparkSession, build_trie(rules))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = trie()
        for batch in batches:
            parts = [split_url(u) for u in batch.column("url").to_pylist()]
            found = [match(known, *p) for p in parts]
            yield pa.RecordBatch.from_arrays([
                batch.column("page_id").cast(pa.int64()),
                pa.array([h for h, _ in parts], pa.string()),
                pa.array([p for _, p in parts], pa.string()),
                pa.array([r and r.host + r.path for r in found], pa.string()),
                pa.array([r.verdict if r else default for r in found], pa.string()),
            ], ["page_id", "host", "path", "rule", "verdict"])

    return pages.select("page_id", "url").mapInArrow(judge, SCHEMA)
