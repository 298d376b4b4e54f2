"""Near-duplicate texts by SimHash fingerprints; structured bit masks find every pair within the radius."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerscore.operators.graph import components
from peerscore.session import cut_lineage

BITS = 64


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles, repeats included: a bit is 1 if set in over half of their hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = min(shingle, len(words))
    spans = zip(starts[: len(words) - n + 1].tolist(), ends[n - 1 :].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for lo in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[lo : lo + (1 << 16)].view(np.uint8).reshape(-1, 8), 1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """Fingerprint of each whole text as a BIGINT with the same bits; null texts count as empty."""

    @F.arrow_udf("long")
    def of(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = (fingerprint(x.as_buffer().to_pybytes() if x.is_valid else b"", shingle) for x in batch)
            yield pa.array(np.fromiter(found, np.uint64, len(batch)).view(np.int64))

    return of(text)


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """Bit masks such that any two fingerprints within `radius` bits agree on at least one of them.

    Bit i has a nonzero vector of radius + 1 binary digits, and mask v keeps the
    bits whose vector has an odd product with v. For any `radius` bits some
    nonzero v has an even product with all their vectors, so its mask leaves
    them all out.
    """
    last = 2 ** (radius + 1) - 1
    return [sum(1 << i for i in range(bits) if ((i % last + 1) & v).bit_count() % 2) for v in range(1, last + 1)]


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >= 2**63 else mask


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b), a > b, that join all distinct fingerprints (column fp) within `radius` bits; radius is 1 or 2.

    Fingerprints that share a masked value with another one are candidates. Two
    are within two bits of each other exactly if some value is at most one bit
    from both, so each candidate goes to the values one bit away, and those who
    meet there are linked to the least of them: at most 65 meet, never a whole
    group of copies.
    """
    if radius not in (1, 2):
        raise ValueError("radius must be 1 or 2")
    masks = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(_signed(m)).alias("m")) for i, m in enumerate(covering_masks(radius))))
    keyed = prints.select("fp", F.explode(masks).alias("mask")).select(
        "fp", F.col("mask.i").alias("i"), F.col("fp").bitwiseAND(F.col("mask.m")).alias("key"), F.bitwise_not("mask.m").alias("free")
    )
    shared = cut_lineage(keyed.groupBy("i", "key").agg(F.min("fp").alias("lo"), F.max("fp").alias("hi")).filter("lo < hi"), "shared_keys")
    candidates = keyed.join(shared, ["i", "key"], "left_semi").groupBy("fp").agg(F.bit_or("free").alias("free"))
    flips = F.filter(F.array(*(F.lit(_signed(1 << i)) for i in range(BITS))), lambda bit: F.col("free").bitwiseAND(bit) != 0)
    if radius == 2:
        meeting = F.array_append(F.transform(flips, lambda bit: F.col("fp").bitwiseXOR(bit)), F.col("fp"))
        met = candidates.select("fp", F.explode(meeting).alias("at"))
        least = met.groupBy("at").agg(F.min("fp").alias("b"), F.collect_set("fp").alias("all")).filter(F.size("all") > 1)
        return least.select(F.explode("all").alias("a"), "b").filter("a > b").distinct()
    next_to = candidates.select("fp", F.explode(F.transform(flips, lambda bit: F.col("fp").bitwiseXOR(bit))).alias("at"))
    return next_to.join(prints.select(F.col("fp").alias("at")), "at").select(F.col("fp").alias("a"), F.col("at").alias("b")).filter("a > b")


def classes(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Near-duplicate classes of texts given as (doc_id, fp): one row (fp, component_id, keeper) per distinct fingerprint.

    component_id is the least doc_id among all texts reachable over links of
    `radius` bits or fewer, null if none has an id; keeper is that text's fingerprint.
    """
    nodes = cut_lineage(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "fingerprints")
    roots = components(near_links(nodes.select("fp"), radius))
    rooted = nodes.join(roots.withColumnRenamed("a", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    first = F.min(F.struct(F.col("least").isNull().alias("none"), "least", "fp"))
    best = cut_lineage(rooted.groupBy("root").agg(first.alias("x")).select("root", "x.least", F.col("x.fp").alias("keeper")), "classes")
    joined = rooted.select("fp", "root").join(best, "root")
    return cut_lineage(joined.select("fp", F.col("least").alias("component_id"), "keeper"), "class_of_fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row per text: doc_id, fingerprint (16 hex digits) and component_id, the least doc_id of its class.

    Texts without words have fingerprint zero and are linked like any other.
    Repeated doc_ids give one row each; null ones are never the least.
    """
    prints = cut_lineage(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("fp")), "prints")
    found = prints.join(classes(prints, radius), "fp")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The rows of `docs` without near-duplicates: of each class one row with its least doc_id stays, unchanged.

    Rows are found again by 128 bits of hash of their text, so each is fingerprinted once.
    """
    of_text = [F.xxhash64("text").alias("t1"), F.xxhash64(F.lit(1), "text").alias("t2")]
    prints = cut_lineage(docs.select("doc_id", *of_text, fingerprints(F.col("text"), shingle).alias("fp")), "prints")
    best = classes(prints, radius).filter("fp = keeper").select("fp", F.col("component_id").alias("keep"))
    least = (prints["fp"] == best["fp"]) & prints["doc_id"].eqNullSafe(best["keep"])
    keepers = prints.join(best, least).groupBy(prints["fp"]).agg(F.min(F.struct("t1", "t2")).alias("t"), F.first("keep").alias("keep"))
    rows = docs.select(F.struct("*").alias("doc"), *of_text)
    same = (rows["t1"] == keepers["t.t1"]) & (rows["t2"] == keepers["t.t2"]) & rows["doc.doc_id"].eqNullSafe(keepers["keep"])
    return rows.join(keepers, same, "left_semi").dropDuplicates(["t1", "t2"]).select("doc.*")
