"""Benchmark items inside training texts: a BM25 index of the items is asked with every passage, then overlap is verified."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscore.session import cut_lineage

#: Items per index; more items are searched in several indexes, one after the other.
INDEX_ITEMS = 50_000
#: Postings per block of the index.
BLOCK = 64
LEAK = "struct<item: long, score: double, question_overlap: double, answer_overlap: double, overlap: double>"


def shingles(words: list[bytes], n: int) -> list[bytes]:
    """Runs of `n` words joined by spaces, or the whole sequence if it is shorter."""
    return [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []


class Postings:
    """Items of about the same length by term; the lists lie in blocks with their last item and largest weight."""

    def __init__(self, lists: dict[int, list[tuple[int, float]]], terms: int, longest: int):
        self.step = -(-longest // 2)  # passages start at every step and are four steps long
        self.most = np.zeros(terms + 1)
        self.blocks = {}
        for term, found in lists.items():
            self.most[term] = max(x for _, x in found)
            blocks = [found[i : i + BLOCK] for i in range(0, len(found), BLOCK)]
            self.blocks[term] = [(b[-1][0], max(x for _, x in b), b) for b in blocks]

    def search(self, terms: list[int]) -> list[tuple[int, float]]:
        """All items that score 1 or more for these distinct terms, by block-max WAND."""
        found = []
        lists = [[0, 0, t] for t in terms]  # block, place in it, term
        at = [self.blocks[t][0][2][0][0] for t in terms]
        while lists:
            order = sorted(range(len(lists)), key=at.__getitem__)
            total, pivot = 0.0, None
            for place, i in enumerate(order):
                total += self.most[lists[i][2]]
                if total >= 1:
                    pivot = place
                    break
            if pivot is None:
                return found
            item = at[order[pivot]]
            ahead = [i for i in order if at[i] <= item]
            bound, until = 0.0, math.inf
            for i in ahead:
                block, _, term = lists[i]
                blocks = self.blocks[term]
                while block < len(blocks) and blocks[block][0] < item:
                    block += 1
                if block < len(blocks):
                    bound += blocks[block][1]
                    until = min(until, blocks[block][0])
            if bound >= 1:
                target, score = item, 0.0
            else:  # no item up to the end of these blocks can reach the threshold
                later = [at[i] for i in order if at[i] > item]
                target, score = min([until + 1, *later]), None
            for i in ahead:
                block, place, term = lists[i]
                blocks = self.blocks[term]
                while block < len(blocks) and blocks[block][0] < target:
                    block, place = block + 1, 0
                while block < len(blocks) and blocks[block][2][place][0] < target:
                    place += 1
                if score is not None and block < len(blocks) and blocks[block][2][place][0] == target:
                    score += blocks[block][2][place][1]
                    place += 1
                    if place == len(blocks[block][2]):
                        block, place = block + 1, 0
                lists[i] = [block, place, term]
                at[i] = blocks[block][2][place][0] if block < len(blocks) else -1
            if score is not None and score >= 1:
                found.append((item, score))
            ended = [i for i in range(len(lists)) if at[i] < 0]
            for i in reversed(ended):
                del lists[i], at[i]
        return found

    def passages(self, codes: np.ndarray, held: np.ndarray) -> Iterator[tuple[slice, list[int]]]:
        """Passages whose terms in `held` could reach the threshold together, with all their terms."""
        sums = np.add.reduceat(self.most[held], np.arange(0, len(held), self.step))
        before = np.zeros(len(sums) + 4)
        before[1 : len(sums) + 1] = sums.cumsum()
        before[len(sums) + 1 :] = before[len(sums)]
        for i in np.flatnonzero(before[4:] - before[:-4] >= 1).tolist():
            where = slice(i * self.step, (i + 4) * self.step)
            if self.most[np.unique(held[where])].sum() >= 1:
                terms = np.unique(codes[where])
                yield where, terms[self.most[terms] > 0].tolist()


def term_statistics(items: Iterable[tuple[bytes, bytes]]) -> tuple[int, float, Counter]:
    """Number and mean length of all items (question, answer) with words, and how many of them hold each word."""
    total, words, holders = 0, 0, Counter()
    for question, answer in items:
        found = question.lower().split() + answer.lower().split()
        if found:
            total, words = total + 1, words + len(found)
            holders.update(set(found))
    return total, words / max(1, total), holders


class ItemIndex:
    """BM25 index of items (number, question, answer), by classes of length.

    Weights are divided by the least score that an item can have in a passage
    that holds the asked share of its shingles, so 1 is the threshold for all.
    In a class no item is over 1.3 times as long as another, so that passages
    fit the items and few reach the threshold by common words. `statistics` are
    those of all items, where several indexes hold them.
    """

    def __init__(self, items: list[tuple[int, bytes, bytes]], share: float, n: int, statistics: tuple[int, float, Counter] | None = None, k1: float = 1.2, b: float = 0.75):
        self.share = share
        self.items, texts = {}, {}
        for number, question, answer in items:
            q, a = question.lower().split(), answer.lower().split()
            if q or a:
                texts[number] = q + a
                self.items[number] = (shingles(q, n), shingles(a, n), shingles(q + a, n))
        total, mean, holders = statistics or term_statistics((q, a) for _, q, a in items)
        self.terms = {w: i for i, w in enumerate(dict.fromkeys(w for words in texts.values() for w in words), 1)}
        coded = [[self.terms[w] for w in words] for words in texts.values()]
        pairs = {a * (len(self.terms) + 1) + b for words in coded for a, b in zip(words, words[1:], strict=False)}
        self.pairs = np.array([-1, *sorted(pairs)])
        self.alone = np.zeros(len(self.terms) + 1, bool)  # terms that are a shingle by themselves
        self.alone[[self.terms[s] for parts in self.items.values() for part in parts for s in part if s in self.terms]] = True
        classes: dict[int, dict] = defaultdict(lambda: defaultdict(list))
        longest: Counter = Counter()
        for number, words in sorted(texts.items()):
            scale = k1 * (1 - b + b * len(words) / mean)
            weight = {}
            for w, count in Counter(words).items():
                rarity = math.log(1 + (total - holders[w] + 0.5) / (holders[w] + 0.5))
                weight[w] = rarity * (k1 + 1) * count / (count + scale)
            # Each missing shingle leaves at most one word of the item out of the passage. Question
            # and answer apart have fewer shingles than together, so no more of theirs can be missing.
            missing = math.floor((1 - share) * len(self.items[number][2]) + 1e-9)
            least = sum(sorted(weight.values())[: max(1, len(weight) - missing)])
            size = int(math.log(len(words), 1.3))
            longest[size] = max(longest[size], len(words))
            for w, x in weight.items():
                classes[size][self.terms[w]].append((number, x / least * (1 + 1e-9)))
        self.classes = [Postings(lists, len(self.terms), longest[size]) for size, lists in classes.items()]

    def held(self, codes: np.ndarray) -> np.ndarray:
        """The terms that can lie in a shingle of an item, as they stand beside a neighbour from it; 0 for others."""
        pairs = codes[:-1] * (len(self.terms) + 1) + codes[1:]
        known = self.pairs[self.pairs.searchsorted(pairs, "right") - 1] == pairs
        inside = self.alone[codes]
        inside[:-1] |= known
        inside[1:] |= known
        return np.where(inside, codes, 0)

    def leaks(self, text: bytes) -> list[tuple]:
        """Items of which the text holds the asked share: (item, best score, overlap of question, of answer, of both)."""
        words = text.lower().split()
        if not words:
            return []
        known = self.terms.get
        codes = np.fromiter(map(known, words, repeat(0)), np.int64, len(words))
        held = self.held(codes)
        best: dict[int, tuple] = {}
        for postings in self.classes:
            for where, terms in postings.passages(codes, held):
                passage = None
                for item, score in postings.search(terms):
                    passage = passage or b" %s " % b" ".join(words[where])
                    parts = [[b" %s " % s in passage for s in part] for part in self.items[item]]
                    q, a, both = (sum(p) / max(1, len(p)) for p in parts)
                    if both >= self.share or min(q, a) >= self.share:
                        best[item] = max(best.get(item, ()), (both, score, q, a))
        return [(item, score, q, a, both) for item, (both, score, q, a) in sorted(best.items())]


def _search(shared):
    """A column function that searches texts for the items of a broadcast index."""

    @F.arrow_udf(f"array<{LEAK}>")
    def search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index, ids = shared.value
        names = ("item", "score", "question_overlap", "answer_overlap", "overlap")
        kind = pa.list_(pa.struct([(names[0], pa.int64()), *((n, pa.float64()) for n in names[1:])]))
        for batch in texts:
            found = ([] if not x.is_valid else index.leaks(x.as_buffer().to_pybytes()) for x in batch)
            yield pa.array([[dict(zip(names, (ids[i], *rest), strict=True)) for i, *rest in f] for f in found], kind)

    # Else Spark searches each text once to filter and once more for the result.
    return search.asNondeterministic()


def with_leaks(docs: DataFrame, items: DataFrame, share: float = 0.8, shingle: int = 5, into: str = "leaks") -> DataFrame:
    """Add an array column with the benchmark items that each whole text holds; see LEAK. Null and empty texts hold none.

    `items` has item_id (a whole number), question and answer. An item is held
    if one passage has `share` or more of its shingles of `shingle` words
    (A-Z lower-cased): of question and answer joined, or of each of the two, as
    when a label stands between them. Passages are twice as long as the longest item of about
    the same length and start at every half of it, so an item lies within one
    wherever it stands, also with half as many words again between its own. No
    item that passes the check is missed by the search: the threshold follows
    from the share.

    Items without an id or words are ignored; of items with the same id each
    counts, and the best match is returned. Tasks hold one index of about
    INDEX_ITEMS items at a time; with more items, the texts are written once for
    each further index.
    """
    spark = docs.sparkSession
    items = items.filter("item_id IS NOT NULL").select(
        F.col("item_id").cast("long"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("question", "answer"))
    )
    parts = -(-items.count() // INDEX_ITEMS)
    part_of = F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(parts))
    statistics = term_statistics((r.question.encode(), r.answer.encode()) for r in items.distinct().toLocalIterator())
    docs = docs.withColumn(into, F.expr(f"CAST(array() AS array<{LEAK}>)"))
    for part in range(parts):
        group = items.filter(part_of == part).distinct().collect()
        index = ItemIndex([(i, r.question.encode(), r.answer.encode()) for i, r in enumerate(group)], share, shingle, statistics)
        shared = spark.sparkContext.broadcast((index, [r.item_id for r in group]))
        docs = docs.withColumn(into, F.concat(into, _search(shared)(F.col("text"))))
        if part < parts - 1:
            docs = cut_lineage(docs, "searched_texts")
            shared.unpersist()
    return docs


def split_items(benchmark: DataFrame) -> DataFrame:
    """Benchmark texts (item_id, text) as question and answer: of several sentences the last one is the answer."""
    last = r"(?s)^(.*[.!?])\s+(.+)$"
    text = F.trim("text")
    answer = F.regexp_extract(text, last, 2)
    return benchmark.select(
        "item_id", F.when(answer == "", text).otherwise(F.regexp_extract(text, last, 1)).alias("question"), answer.alias("answer")
    )
