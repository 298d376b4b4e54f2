"""Importance resampling: draw the texts whose words are distributed most like those of a target corpus.

Words and runs of words are features, hashed into buckets by CRC-32. An
Aho-Corasick automaton finds the words of a text; each carries the CRC and
length of its bytes, from which the CRC of any run of neighbours follows
without reading the text again.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerscore.operators.ordering import number_rows
from peerscore.session import cut_lineage

#: Bytes of text that share one dictionary, unless a single text has more. Sets the memory of a task.
BLOCK_BYTES = 16_000_000

#: Lowers A-Z and turns every other ASCII character but digits and letters into a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def dictionary(words: set[str]) -> ahocorasick.Automaton:
    """An automaton that finds each word between spaces and returns its length and CRC-32, as length * 2**32 + CRC.

    Words are UTF-8 bytes read as Latin-1, so that one character is one byte.
    """
    found = ahocorasick.Automaton()
    for word in words:
        found.add_word(f" {word} ", len(word) << 32 | zlib.crc32(word.encode("latin-1")))
    if words:
        found.make_automaton()
    return found


def _apply(images: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit numbers, given by the images of the single bits, applied to values."""
    out = np.zeros_like(values)
    for bit, image in enumerate(images):
        out ^= image * (values >> np.uint32(bit) & np.uint32(1))
    return out


@lru_cache(maxsize=4096)
def _shift(length: int) -> np.ndarray:
    """The linear map that takes the CRC of a text to its share in the CRC of that text and `length` more bytes."""
    units = np.uint32(1) << np.arange(32, dtype=np.uint32)
    zero = zlib.crc32(b"\0")
    # For a single byte the map follows from how the CRC of one byte depends on the CRC before it.
    power = np.array([zlib.crc32(b"\0", int(u)) ^ zero for u in units], np.uint32)
    images = units
    while length:
        if length & 1:
            images = _apply(power, images)
        power, length = _apply(power, power), length >> 1
    return images


def join_crcs(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of joined byte strings from the CRCs of both and the lengths of the second ones."""
    out = second.copy()
    for n in np.unique(length).tolist():
        of = length == n
        out[of] ^= _apply(_shift(n), first[of])
    return out


def run_crcs(payloads: np.ndarray, longest: int) -> np.ndarray:
    """CRC-32 of all runs of 1 to `longest` neighbouring words joined by a space, from the words' payloads in order."""
    crc, length = (payloads & 0xFFFFFFFF).astype(np.uint32), payloads >> 32
    runs, found = crc, [crc]
    if longest > 1:
        spaced = join_crcs(np.full(len(crc), zlib.crc32(b" "), np.uint32), crc, length)
    for n in range(1, min(longest, len(crc))):
        runs = join_crcs(runs[:-1], spaced[n:], length[n:] + 1)
        found.append(runs)
    return np.concatenate(found)


def text_features(docs: DataFrame, buckets: int, longest: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The features of every text: (`id_col`, n_words, features), features the bucket of each as 32-bit numbers.

    Words are runs of ASCII letters, digits and all characters beyond ASCII,
    A-Z in lower case; features are all runs of 1 to `longest` of them, repeats
    included. Null texts have none. Repeated and null ids give one row each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lo = 0
            sizes = np.cumsum([len(x.as_buffer()) if x.is_valid else 0 for x in batch.column(1)])
            while lo < len(batch):
                hi = max(lo + 1, int(np.searchsorted(sizes, (sizes[lo - 1] if lo else 0) + BLOCK_BYTES, "right")))
                part = batch.slice(lo, hi - lo)
                texts = [f" {x.as_buffer().to_pybytes().translate(FOLD).decode('latin-1')} " if x.is_valid else " " for x in part.column(1)]
                known = dictionary({w for t in texts for w in t.split(" ") if w})
                n_words, features = [], []
                for text in texts:
                    payloads = np.array([p for _, p in known.iter(text)] if len(known) else [], np.int64)
                    n_words.append(len(payloads))
                    features.append((run_crcs(payloads, longest) % np.uint32(buckets)).astype("<u4").tobytes())
                columns = [part.column(0), pa.array(n_words, pa.int64()), pa.array(features, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=[id_col, "n_words", "features"])
                lo = hi

    schema = T.StructType([docs.schema[id_col], T.StructField("n_words", T.LongType()), T.StructField("features", T.BinaryType())])
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, schema)


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; every task counts its own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                counts += np.bincount(np.frombuffer(value.as_buffer(), "<u4"), minlength=buckets)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], names=["bucket", "n"])

    parts = features.select("features").mapInArrow(run, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for r in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """How much likelier a feature of each bucket is in the target than in the source, in thousandths of a natural logarithm.

    Every bucket counts one more than it holds; values are rounded down.
    """
    t_all, s_all, n = int(target.sum()), int(source.sum()), len(target)
    ratios = (((t + 1) * (s_all + n)) / ((s + 1) * (t_all + n)) for t, s in zip(target.tolist(), source.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int, *, buckets: int = 10_000, longest: int = 1, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw `percent` of the texts with at least `least_words` words, those likest the target's texts most probably.

    Returns (doc_id, n_features, weight, score, rank) for every row of `docs`.
    weight is the sum of the gains of a text's features, 0 without any; score
    adds Gumbel noise that depends on `seed` and doc_id only, so the highest
    scores are a draw without replacement with probabilities in proportion to
    exp(weight). rank counts the drawn texts from 1, best first, the smaller
    doc_id at a tie; it is null for all others. A null doc_id is drawn as if it
    were an empty string and ranks first at a tie; an empty target or table is fine.
    """
    features = cut_lineage(text_features(docs, buckets, longest), "features")
    gains = bucket_gains(bucket_counts(text_features(target.withColumn("doc_id", F.lit(0)), buckets, longest), buckets), bucket_counts(features, buckets))

    @F.arrow_udf("long")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([int(gains[np.frombuffer(x.as_buffer(), "<u4")].sum()) for x in batch], pa.int64())

    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    gumbel = F.floor(-1000 * F.log(-F.log((noise.cast("double") + 0.5) / float(1 << 32))))
    n_features = (F.octet_length("features") / 4).cast("long").alias("n_features")
    weighed = features.select("doc_id", n_features, weigh("features").alias("weight"), gumbel.alias("noise"), (F.col("n_words") >= least_words).alias("_long"))
    scored = weighed.select("doc_id", "n_features", "weight", (F.col("weight") + F.col("noise")).alias("score"), "_long")
    # Texts that are too short stand after all others.
    placed = number_rows(scored, [F.desc("_long"), F.desc("score"), F.asc("doc_id")], "rank")
    drawn = features.filter(F.col("n_words") >= least_words).count() * percent // 100
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
