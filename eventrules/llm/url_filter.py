"""Allow and block lists for urls, matched through one trie.

The trie descends the host's labels from the last to the first, then the path's segments. Each entry sits on the
node of its host and whole path segments; the text after its last slash is kept there as a prefix of the next
segment. The deepest entry on a url's way wins: more host labels first, then the longer path.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Node:
    __slots__ = ("children", "entries", "path")

    def __init__(self):
        self.children: dict[str, Node] = {}
        self.path: Node | None = None
        self.entries: dict[str, tuple[str, str]] = {}


def build_trie(rules: Iterable[tuple[str, str]]) -> Node:
    """``rules``: pairs of a verdict and an entry such as ``example.org/blog/``."""
    root = Node()
    for verdict, entry in rules:
        host, slash, path = entry.partition("/")
        node = root
        for label in reversed(host.translate(str.maketrans(UPPER, LOWER)).split(".")):
            node = node.children.setdefault(label, Node())
        node.path = node.path or Node()
        node = node.path
        *whole, start = (slash + path).split("/")
        for segment in whole:
            node = node.children.setdefault(segment, Node())
        node.entries[start] = (entry, verdict)
    return root


def longest_match(root: Node, host: str, path: str) -> tuple[str, str] | None:
    """The entry and verdict of the most specific rule that fits, or None."""
    paths, node = [], root
    for label in reversed(host.split(".")):
        node = node.children.get(label)
        if node is None:
            break
        if node.path:
            paths.append(node.path)
    for node in reversed(paths):
        found = None
        for segment in path.split("/"):
            fits = [start for start in node.entries if segment.startswith(start)]
            found = node.entries[max(fits, key=len)] if fits else found
            node = node.children.get(segment)
            if node is None:
                break
        if found:
            return found
    return None


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def filter_urls(
    pages: DataFrame, rules: list[tuple[str, str]], url: str = "url", default: str = "allow"
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the winning entry; without one it is NULL and the verdict is ``default``. NULL and malformed urls
    have an empty host and get the default. Repeated rows are judged alike; columns of the same names are replaced.
    The trie holds the given rules only, so its size doesn't depend on the data.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    def judge(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for hosts, paths in parts:
            found = [longest_match(trie.value, h.as_py(), p.as_py()) or (None, default) for h, p in zip(hosts, paths)]
            yield pa.StructArray.from_arrays(
                [pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], names=["rule", "verdict"]
            )

    host, path = url_parts(pages[url])
    match = F.arrow_udf(judge, "rule string, verdict string")
    judged = pages.withColumns({"host": host, "path": path})
    judged = judged.withColumn("rule", match("host", "path"))
    return judged.withColumns({"verdict": F.col("rule.verdict"), "rule": F.col("rule.rule")})
