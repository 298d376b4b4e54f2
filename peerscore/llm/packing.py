"""Packing of token sequences: whole corpora in as few sequences of a fixed length as possible.

How full sequences get depends only on the lengths of the pieces, of which there
are no more than tokens in a sequence. So the packing is planned on a count of
lengths, and Spark then gives every piece its place in the plan.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerscore.operators.ordering import number_rows
from peerscore.session import cut_lineage

PUNCTUATION = b"!\"#$%&()*+,-./:;<=>?@[]^_`{|}~"

#: Distinct words whose ids a Python worker remembers.
KNOWN_WORDS = 500_000


class WordEncoder:
    """Token ids of texts, each distinct word encoded once, for tokenizers that never join characters across white space."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [re.escape(token.content.encode()) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.has_special = re.compile(b"|".join(special) or rb"(?!)").search
        self.known: dict[bytes, bytes] = {}
        self._learn({bytes([a, b]) for a in b"aZ7" for b in PUNCTUATION} | {bytes([b]) for b in b"aZ7" + PUNCTUATION})
        self._learn({bytes([b]) for b in b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"})
        self.folds_case = all(self.known[bytes([b])] == self.known[bytes([b + 32])] for b in range(65, 91))
        # Whether punctuation at the end of a word never joins the letter or digit before it.
        self.ends_apart = all(self.known[bytes([a, b])] == self.known[bytes([a])] + self.known[bytes([b])] for a in b"aZ7" for b in PUNCTUATION)

    def _learn(self, words: set[bytes]) -> None:
        new = [w for w in words if w not in self.known]
        for lo in range(0, len(new), 10_000):
            part = new[lo : lo + 10_000]
            found = self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            for word, encoded in zip(part, found, strict=True):
                ids = encoded.ids
                self.known[word] = struct.pack(f"<{len(ids)}I", *ids)

    def _parts(self, word: bytes) -> tuple[bytes, bytes]:
        """Two parts that can be encoded apart for the ids of a word: more words share these than the word itself."""
        low = word.lower() if self.folds_case else word
        if self.has_special(low):
            return word, b""
        stem = low.rstrip(PUNCTUATION)
        return (stem, low[len(stem) :]) if self.ends_apart and stem[-1:].isalnum() else (low, b"")

    def encode(self, text: bytes) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        words = text.split()
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        known = self.known
        new = {w: self._parts(w) for w in words if w not in known}
        if new:
            self._learn(set(chain.from_iterable(new.values())))
            for word, (stem, ending) in new.items():
                known[word] = known[stem] + known[ending]
        return b"".join([known[w] for w in words])


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> WordEncoder:
    """The encoder of this process: later tasks of the same worker find the words of earlier ones."""
    return WordEncoder(vocabulary)


def cut_texts(docs: DataFrame, tokenizer_file: str, size: int, end: int) -> DataFrame:
    """Token ids of every text with the id `end` after them, cut into pieces of `size` ids, the last one maybe shorter.

    Returns (doc_id, piece, start, length, ids): piece counts from 0, start is
    the number of the text's ids before it, ids are little-endian unsigned 32-bit
    numbers. A null or empty text is the id `end` alone; repeated and null
    doc_ids give their own pieces.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    last = np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        for batch in batches:
            for lo in range(0, len(batch), 256):
                part = batch.slice(lo, 256)
                rows, pieces, ids = [], [], []
                for row, text in enumerate(part.column(1)):
                    found = (encoder.encode(text.as_buffer().to_pybytes()) if text.is_valid else b"") + last
                    cuts = range(0, len(found), 4 * size)
                    rows += [row] * len(cuts)
                    pieces += range(len(cuts))
                    ids += [found[at : at + 4 * size] for at in cuts]
                lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
                piece = np.array(pieces, np.int32)
                columns = [part.column(0).take(pa.array(rows, pa.int64())), pa.array(piece), pa.array(piece * np.int64(size)), pa.array(lengths), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids"])

    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("piece int, start long, length long, ids binary")])
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, schema)


def fill(counts: np.ndarray, size: int, exchange: bool = True) -> list[tuple[int, dict[int, int]]]:
    """Plan sequences of `size` tokens for counts[n] pieces of n tokens each.

    Returns (how many sequences, {length: pieces of it in each}). A sequence is
    filled greedily, the longest piece that fits first. If room is left, its
    shortest piece gives way to the two unpacked pieces that fill the larger gap
    best, where they fill it more; not so without `exchange`. The same sequence is repeated while there are
    pieces for it, so the size of the plan depends on `size` alone.
    """
    counts, lengths, plan = counts.copy(), np.arange(size + 1), []

    def longest_within() -> np.ndarray:
        """For every length the longest piece left that is no longer, else 0."""
        return np.maximum.accumulate(np.where(counts > 0, lengths, 0))

    while counts.any():
        fits, room, held, longest = longest_within(), size, {}, size
        while n := int(fits[min(room, longest)]):
            held[n] = min(int(counts[n]), room // n)
            room, longest = room - n * held[n], n - 1
        if exchange and room and sum(held.values()) > 1:
            for n, m in held.items():
                counts[n] -= m
            least = min(held)
            one = np.flatnonzero(counts[: room + least + 1])  # the longer of the two
            two = longest_within()[np.minimum(room + least - one, one - (counts[one] < 2))]
            both = np.where(two > 0, one + two, 0)
            for n, m in held.items():
                counts[n] += m
            if both.max(initial=0) > least:
                best = int(both.argmax())
                held[least] -= 1
                for n in (int(one[best]), int(two[best])):
                    held[n] = held.get(n, 0) + 1
                held = {n: m for n, m in held.items() if m}
        times = min(int(counts[n]) // m for n, m in held.items())
        for n, m in held.items():
            counts[n] -= times * m
        plan.append((times, held))
    return plan


def best_plan(counts: np.ndarray, size: int) -> list[tuple[int, dict[int, int]]]:
    """The plan with fewer sequences of those with and without exchanges: on some counts of lengths these cost a sequence."""
    return min((fill(counts, size, exchange) for exchange in (True, False)), key=lambda plan: sum(times for times, _ in plan))


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Give every piece (column length, 1 to `size` tokens) its place: adds sequence_id, from 0, and offset within it.

    Pieces of a sequence follow each other without gaps. Equal rows are pieces
    of their own. Only what `pieces` holds is shuffled, so leave out token ids
    that a later step can join or needs no more.
    """
    table = cut_lineage(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    counts = np.zeros(size + 1, np.int64)
    for r in table.groupBy("length").count().collect():
        if r.length is None or not 0 < r.length <= size:
            raise ValueError(f"a piece of {r.length} tokens does not fit sequences of {size}")
        counts[r.length] = r["count"]

    # Pieces are numbered by length, the longest first. A run is those of one length that one entry of the plan takes.
    after = counts[::-1].cumsum()[::-1] - counts
    runs, sequence = [], 0
    for times, held in best_plan(counts, size):
        offset = 0
        for n, m in sorted(held.items(), reverse=True):
            runs.append((after[n], n, m, sequence * size + offset))
            after[n] += times * m
            offset += n * m
        sequence += times
    first, length, each, address = np.array(sorted(runs), np.int64).reshape(-1, 4).T

    @F.arrow_udf("long")
    def token_address(places: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in places:
            place = batch.to_numpy() - 1
            run = np.searchsorted(first, place, "right") - 1
            copy, slot = np.divmod(place - first[run], each[run])
            yield pa.array(address[run] + copy * size + slot * length[run])

    placed = number_rows(table, [F.desc("length"), "_row"], "_place").withColumn("_address", token_address("_place"))
    at = F.col("_address")
    return placed.select(*pieces.columns, F.floor(at / size).alias("sequence_id"), (at % size).alias("offset"))


def joined_sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: (sequence_id, ids), the ids of all pieces in their order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
