"""Removal of lines that stand on many sites, found by distinct-count sketches per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerscore.session import cut_lineage

#: Sites from which on a line counts as boilerplate.
MIN_SITES = 5


def _key(value: Column, names: tuple[str, str]) -> list[Column]:
    """128 bits of hash as two numbers."""
    return [F.xxhash64(value).alias(names[0]), F.xxhash64(F.lit(1), value).alias(names[1])]


def _lines(docs: DataFrame, *columns: Column) -> DataFrame:
    """Each distinct line with a word of every text, as its hash (h1, h2), with the given columns."""
    lines = docs.select(*columns, F.explode(F.array_distinct(F.split("text", "\n", -1))).alias("line"))
    others = [F.col(c) for c in lines.columns[:-1]]
    return lines.filter(F.col("line").rlike(r"[^\x20\x09-\x0D]")).select(*others, *_key(F.col("line"), ("h1", "h2")))


def spread_lines(docs: DataFrame, min_sites: int = MIN_SITES, log2_registers: int = 12) -> DataFrame:
    """Lines that stand on `min_sites` sources or more: (h1, h2, first_id), where first_id is the least doc_id with it.

    A HyperLogLog sketch of sources per line is merged by the aggregation.
    Lines whose estimate is near the threshold, within four standard errors or
    one site, are counted exactly. A null source is no site.
    """
    lines = _lines(docs, F.col("doc_id"), F.col("source").cast("string").alias("source"))
    margin = max(1.0, min_sites * 4 * 1.04 / 2 ** (log2_registers / 2))
    sketched = cut_lineage(
        lines.groupBy("h1", "h2")
        .agg(F.min("doc_id").alias("first_id"), F.hll_sketch_agg("source", F.lit(log2_registers)).alias("sites"))
        .select("h1", "h2", "first_id", F.hll_sketch_estimate("sites").alias("sites"))
        .filter(F.col("sites") >= min_sites - margin),
        "line_sites",
    )
    near = sketched.filter(F.col("sites") <= min_sites + margin)
    exact = (
        lines.join(near.select("h1", "h2"), ["h1", "h2"], "left_semi")
        .groupBy("h1", "h2", "source")
        .agg(F.min("doc_id").alias("first_id"))
        .groupBy("h1", "h2")
        .agg(F.min("first_id").alias("first_id"), F.count("source").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    clear = sketched.filter(F.col("sites") > min_sites + margin)
    return clear.select("h1", "h2", "first_id").union(exact.select("h1", "h2", "first_id"))


def drop_spread_lines(docs: DataFrame, min_sites: int = MIN_SITES, log2_registers: int = 12) -> DataFrame:
    """Take lines that stand on `min_sites` sources or more out of every text but the first that has them.

    `docs` has doc_id, text and source; all its rows and columns stay, and
    column removed_lines is added. The text with the least doc_id keeps a
    spread line, so that no content is lost with the last of its copies; rows
    that repeat this doc_id keep it too, and so do rows without an id if no
    other row has the line. A text that loses all its lines is empty, a null
    text stays null. Blank lines stay.
    """
    found = cut_lineage(spread_lines(docs, min_sites, log2_registers), "spread_lines")
    per_text = cut_lineage(
        _lines(docs, *_key(F.col("text"), ("t1", "t2")))
        .join(found, ["h1", "h2"])
        .groupBy("t1", "t2")
        .agg(F.collect_set(F.struct("h1", "h2", "first_id")).alias("spread")),
        "spread_lines_of_texts",
    )
    rows = docs.select(F.struct("*").alias("doc"), *_key(F.col("text"), ("t1", "t2"))).join(per_text, ["t1", "t2"], "left")
    elsewhere = F.filter("spread", lambda x: ~x["first_id"].eqNullSafe(F.col("doc.doc_id")))
    lines = F.split("doc.text", "\n", -1)
    kept = F.filter(lines, lambda x: ~F.array_contains(F.col("gone"), F.struct(*_key(x, ("h1", "h2")))))
    return (
        rows.withColumn("gone", F.transform(elsewhere, lambda x: F.struct(x["h1"], x["h2"])))
        .withColumn("kept", F.when(F.size("gone") > 0, kept))
        .withColumn("removed", F.coalesce(F.size(lines) - F.size("kept"), F.lit(0)))
        .withColumn("text", F.coalesce(F.array_join("kept", "\n"), F.col("doc.text")))
        .select(F.col("doc").withField("text", F.col("text")).withField("removed_lines", F.col("removed")).alias("doc"))
        .select("doc.*")
    )
