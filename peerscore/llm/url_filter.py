"""Allow and block lists for URLs: a trie over reversed host labels and path segments; the longest match decides."""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerscore.session import cut_lineage

#: Rules per trie; longer lists are held by several tries, one after the other.
TRIE_RULES = 1_000_000
_URL = re.compile(r"(?s).*?://([^/?#]*)([^?#]*)")
_LOWER = {i: i + 32 for i in range(65, 91)}


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host, A-Z lower-cased, and the path of a URL; both empty for null or without `://`."""
    found = _URL.match(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


class RuleTrie:
    """Rules (host, path prefix, verdict) by reversed host labels, then path segments; the last segment may be a part."""

    def __init__(self, rules: list[tuple[str, str, str]]):
        self.root: dict = {}
        for host, path, verdict in rules:
            node = self.root
            for label in reversed(host.translate(_LOWER).split(".")):
                node = node.setdefault(label, {})
            *whole, part = path.split("/")
            node = node.setdefault("/", {})  # no label has a slash
            for segment in whole:
                node = node.setdefault(segment, {})
            ends = node.setdefault("//", {})
            if ends.get(part, ("", "", ""))[2] != "block":  # block wins over an equal allow
                ends[part] = (host, path, verdict)
            lengths = node.setdefault("///", [])  # of the rules' last parts, longest first
            at = bisect.bisect_left(lengths, -len(part))
            if lengths[at : at + 1] != [-len(part)]:
                lengths.insert(at, -len(part))

    def find(self, host: str, path: str) -> tuple[int, int, str, str] | None:
        """The longest rule that fits, as (length, length of its host, rule, verdict)."""
        best, node, segments = None, self.root, path.split("/")
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            at = node.get("/")
            for segment in segments:
                if at is None:
                    break
                ends, lengths = at.get("//", {}), at.get("///", ())
                fitting = (segment[:-n] if n else "" for n in lengths if -n <= len(segment))
                rule = next((ends[part] for part in fitting if part in ends), None)
                if rule:
                    found = (len(rule[0]) + len(rule[1]), len(rule[0]), rule[0] + rule[1], rule[2])
                    best = found if best is None else max(best, found)
                at = at.get(segment)
        return best


def _matcher(shared):
    """A column function that finds the longest rule of a broadcast trie."""

    @F.arrow_udf("struct<length: int, host_length: int, rule: string, verdict: string>")
    def match(hosts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.struct([("length", pa.int32()), ("host_length", pa.int32()), ("rule", pa.string()), ("verdict", pa.string())])
        names = [f.name for f in kind]
        for host, path in hosts:
            found = (shared.value.find(h, p) for h, p in zip(host.to_pylist(), path.to_pylist(), strict=True))
            yield pa.array([None if x is None else dict(zip(names, x, strict=True)) for x in found], kind)

    return match


def url_parts(url: Column) -> Column:
    """Host and path of each URL as a struct, see `host_and_path`."""

    @F.arrow_udf("struct<host: string, path: string>")
    def parts(urls: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in urls:
            found = [host_and_path(x) for x in batch.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array([p[i] for p in found], pa.string()) for i in (0, 1)], ["host", "path"])

    return parts(url)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to every row of `pages`.

    `rules` has host, path (a prefix, which may end within a segment) and
    verdict (allow or block). A rule fits its host and all subdomains. The
    longest rule wins, then the one with the longer host, then block. `rule` is
    host and path of the winner, null if none fits; then the verdict is
    `default`. Rules with a null host, path or verdict are ignored. Columns of
    `pages` with the new names are replaced.

    Tasks hold one trie of about TRIE_RULES rules at a time; with more rules,
    the pages are written once for each further trie.
    """
    spark = pages.sparkSession
    whole = rules.select("host", "path", "verdict").dropna()
    parts = -(-whole.count() // TRIE_RULES)
    rows = pages.select(F.struct("*").alias("page"), url_parts(F.col(url_col)).alias("url")).select("page", "url.*")
    rows = rows.withColumn("found", F.lit(None).cast("struct<length: int, host_length: int, rule: string, verdict: string>"))
    for part in range(parts):
        mine = whole.filter(F.pmod(F.xxhash64("host", "path"), F.lit(parts)) == part).collect()
        trie = spark.sparkContext.broadcast(RuleTrie([tuple(r) for r in mine]))
        rows = rows.withColumn("found", F.greatest("found", _matcher(trie)(F.col("host"), F.col("path"))))
        if part < parts - 1:
            rows = cut_lineage(rows, "judged_urls")
            trie.unpersist()
    new = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("found.rule"), "verdict": F.coalesce("found.verdict", F.lit(default))}
    kept = [F.col("page").getField(c).alias(c) for c in pages.columns if c not in new]
    return rows.select(*kept, *(c.alias(n) for n, c in new.items()))
