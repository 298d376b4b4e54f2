"""Text quality by naive Bayes support vectors: n-gram indicators scaled by log-count ratios under a linear hinge-loss model."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hash buckets of n-grams; the model has one weight for each.
BUCKETS = 1 << 18
#: Bits of the table of marked ids: 8 MB, whatever the number of ids.
FILTER_BITS = 1 << 26
_AGAIN = 1  # stands for a word that repeats the one before


def ngrams(text: bytes) -> np.ndarray:
    """Hash buckets of a text's word unigrams and bigrams and character trigrams (A-Z lower-cased), each once."""
    data = text.lower()
    words = data.split()
    if not words:
        return np.empty(0, np.int32)
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    hashes[1:][hashes[1:] == hashes[:-1]] = _AGAIN
    pairs = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:] + np.uint64(7)
    chars = np.frombuffer(b" ".join((b"", *words, b"")), np.uint8).astype(np.uint64)
    threes = (chars[:-2] << np.uint64(16)) + (chars[1:-1] << np.uint64(8)) + chars[2:] + np.uint64(1 << 40)
    mixed = np.concatenate([hashes, pairs, threes]) * np.uint64(0xD6E8FEB86659FD93)
    there = np.zeros(BUCKETS, bool)
    there[mixed >> np.uint64(64 - 18)] = True
    return np.flatnonzero(there).astype(np.int32)


class Model:
    """A linear model on n-gram indicators scaled by `ratios` to unit length, with its probability scale."""

    def __init__(self, ratios: np.ndarray, weights: np.ndarray, bias: float, slope: float, shift: float):
        self.ratios, self.weights, self.bias, self.slope, self.shift = ratios, weights, bias, slope, shift
        self.joint = ratios * weights

    def score(self, grams: np.ndarray) -> float:
        """Probability of label 1."""
        length = float(np.sqrt((self.ratios[grams] ** 2).sum())) or 1.0
        margin = float(self.joint[grams].sum()) / length + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -500, 500))))


def fit_hinge(rows: list[np.ndarray], y: np.ndarray, ratios: np.ndarray, cost: float = 1.0, passes: int = 20) -> Model:
    """Fit the hinge-loss model by dual coordinate descent; both labels weigh the same in total.

    `y` is 1 or 0. With texts of one label only, every score is that label's.
    """
    n, positive = len(rows), int((y == 1).sum())
    weights, bias = np.zeros(len(ratios)), 0.0
    if positive in (0, n):
        return Model(ratios, weights, 1.0 if positive else -1.0, 10.0, 0.0)
    sign = np.where(y == 1, 1.0, -1.0)
    most = cost * np.where(y == 1, n / (2 * positive), n / (2 * (n - positive)))
    values = []
    for grams in rows:
        x = ratios[grams]
        values.append(x / (np.sqrt((x**2).sum()) or 1.0))
    dual, order = np.zeros(n), np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(n):
            x, grams = values[i], rows[i]
            slope = sign[i] * (weights[grams] @ x + bias) - 1
            new = min(max(dual[i] - slope / (x @ x + 1), 0.0), most[i])
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[grams] += step * x
                bias += step
                dual[i] = new
    margins = np.array([weights[g] @ x + bias for g, x in zip(rows, values, strict=True)])
    slope, shift, share = 1.0, 0.0, np.where(y == 1, 0.5 / positive, 0.5 / (n - positive))
    target = np.where(y == 1, (positive + 1) / (positive + 2), 1 / (n - positive + 2))
    for _ in range(50):  # Newton steps of a logistic fit of the labels to the margins
        p = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))
        g = np.array([(share * (p - target) * margins).sum() + 1e-4 * slope, (share * (p - target)).sum()])
        q = share * p * (1 - p)
        h = np.array([[(q * margins**2).sum() + 1e-4, (q * margins).sum()], [(q * margins).sum(), q.sum() + 1e-9]])
        slope, shift = np.array([slope, shift]) - np.clip(np.linalg.solve(h, g), -5, 5)
    return Model(ratios, weights, bias, slope, shift)


def likely_marked(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """`docs` without most rows whose doc_id `marked` lacks, so that few texts are shuffled in vain.

    Ids are looked up in a table of FILTER_BITS bits. No marked row is lost; the fuller the table, the more others stay.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(FILTER_BITS)) + 1
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in marked.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(bits).collect():
        part = np.frombuffer(row.bits, np.uint8)
        table[(row.part - 1) * len(part) : row.part * len(part)] = part
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("boolean")
    def there(places: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in places:
            at = batch.to_numpy(zero_copy_only=False) - 1
            yield pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    return docs.filter(there(place))


def train(docs: DataFrame, labels: DataFrame, per_label: int = 2_000, smooth: float = 1.0) -> Model:
    """Learn from the texts whose doc_id `labels` (doc_id, quality 1 or 0) marks.

    The log-count ratios come from all marked texts. The linear model is fitted
    on the driver to at most `per_label` texts of each label, chosen by a hash
    of their id. Null ids and other marks are ignored.
    """
    marked = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                if text.is_valid:
                    texts[label, ngrams(text.as_buffer().to_pybytes())] += 1
        seen = np.flatnonzero(texts.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(texts[0, seen]), pa.array(texts[1, seen])], ["gram", "bad", "good"])

    pairs = likely_marked(docs.select("doc_id", "text"), marked).join(marked, "doc_id").select("text", "quality")
    counts = pairs.mapInArrow(count, "gram long, bad long, good long").groupBy("gram").agg(F.sum("bad"), F.sum("good")).toArrow()
    of_label = np.full((2, BUCKETS), smooth)
    for label in (0, 1):
        of_label[label, counts.column(0).to_numpy()] += counts.column(label + 1).to_numpy()
    ratios = np.log(of_label[1] / of_label[1].sum()) - np.log(of_label[0] / of_label[0].sum())

    chosen = [marked.filter(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for q in (0, 1)]

    @F.arrow_udf("binary")
    def packed(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([ngrams(x.as_buffer().to_pybytes() if x.is_valid else b"").tobytes() for x in batch], pa.binary())

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    # One text per chosen id, so that repeated ids do not enlarge the sample.
    of_id = sample.select("doc_id", "quality", packed("text").alias("grams")).groupBy("doc_id", "quality").agg(F.min("grams").alias("grams"))
    rows = of_id.toArrow().to_pylist()
    rows.sort(key=lambda r: (r["doc_id"], r["quality"], r["grams"]))
    return fit_hinge([np.frombuffer(r["grams"], np.int32) for r in rows], np.array([r["quality"] for r in rows]), ratios)


def quality_score(text: Column, model: Model, spark) -> Column:
    """Score of each whole text, 0 to 1, higher if label 1 is likelier; null texts count as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = (shared.value.score(ngrams(x.as_buffer().to_pybytes() if x.is_valid else b"")) for x in batch)
            yield pa.array(np.fromiter(found, float, len(batch)))

    return score(text)
