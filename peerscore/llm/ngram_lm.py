"""A word n-gram model counted over a whole corpus, held in Elias-Fano tries, which scores all its texts."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from peerscore.llm.elias_fano import PairTrie
from peerscore.llm.wordblocks import code_places, distinct_words, pack, unpack, unpack_words, with_answers, word_blocks
from peerscore.session import cut_lineage

#: The token after every text; no word has a space.
END = b" "
#: Steps of a stored log10 probability per unit.
SCALE = 2048


def _count_words(buckets: int):
    """Numbers and total counts for the distinct words of a task's buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = defaultdict(list)
        for batch in batches:
            for row in batch.to_pylist():
                rows[row["bucket"]].append(row)
        for bucket, mine in rows.items():
            number: dict[bytes, int] = {}
            places = [np.array([number.setdefault(w, len(number)) for w in unpack_words(r["words"])], np.int64) for r in mine]
            total = np.zeros(len(number), np.int64)
            for at, row in zip(places, mine, strict=True):
                total[at] += unpack(row["counts"], "u4")
            for i, (at, row) in enumerate(zip(places, mine, strict=True)):
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": pa.array([row["block"]], pa.int64()),
                        "bucket": pa.array([bucket], pa.int32()),
                        "size": pa.array([len(at)], pa.int32()),
                        "numbers": [pack(at * buckets + bucket)],
                        "counts": [pack(total[at])],
                        "tokens": pa.array([0 if i else int(total.sum())], pa.int64()),
                        "words": pa.array([0 if i else int((total > 0).sum())], pa.int64()),
                    }
                )

    return count


def _pairs(block: dict, words: list[dict], shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's distinct word pairs by shard: first and second code, shard, the pair of each token, and all codes.

    The first word of a text follows the end of another one. The shard depends
    on both words, so that pairs of a frequent word are spread over all shards.
    """
    codes = code_places(block)[unpack(block["codes"], "u4")]
    n = sum(w["size"] for w in words)
    keys, of_token = np.unique(np.r_[codes[-1:], codes[:-1]] * n + codes, return_inverse=True)
    first, second = np.divmod(keys, max(1, n))
    bucket = np.repeat(np.array([w["bucket"] for w in words]), [w["size"] for w in words])
    shard = (bucket[first] * 7919 + bucket[second]) % shards
    order = np.argsort(shard, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return first[order], second[order], shard[order], place[of_token], codes


class Triples(NamedTuple):
    """A block's distinct word triples: a pair of the block (the context) and the word after it."""

    context: np.ndarray  #: place of the first two words among the block's pairs
    pair: np.ndarray  #: place of the last two words among them
    third: np.ndarray  #: code place of the last word
    seen: np.ndarray  #: how often training texts of the block have it
    shard: np.ndarray
    token: np.ndarray  #: tokens that end a triple: all but the first of each text
    of_token: np.ndarray  #: the triple of each of them


def _triples(block: dict, words: list[dict], shard: np.ndarray, pair: np.ndarray, codes: np.ndarray, shards: int) -> Triples:
    sizes = np.array(block["sizes"], np.int64)
    later = np.ones(len(codes), bool)
    later[np.cumsum(sizes) - sizes] = False
    token = np.flatnonzero(later)
    n = max(1, sum(w["size"] for w in words))
    keys, one, of_token = np.unique(pair[token - 1] * n + codes[token], return_index=True, return_inverse=True)
    context, third = np.divmod(keys, n)
    own = np.repeat(np.array([x["train"] for x in block["ids"]], bool), sizes)[token]
    bucket = np.repeat(np.array([w["bucket"] for w in words], np.int64), [w["size"] for w in words])
    spread = (shard[context] * 7919 + bucket[third]) % shards
    return Triples(context, pair[token[one]], third, np.bincount(of_token[own], minlength=len(keys)), spread, token, of_token)


def _stored(count: np.ndarray, lower: np.ndarray, context: np.ndarray, prior: float) -> np.ndarray:
    """Smoothed log10 probability in stored steps, from the counts of an n-gram and its context and the `lower` order's probability."""
    return np.rint(-SCALE * np.log10((count + prior * lower) / (context + prior))).clip(0, 65535).astype(np.uint16)


def _questions(block: dict, shard: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Table:
    """A row for each shard with its part of the columns, which are in order of their shards."""
    at, starts = np.unique(shard, return_index=True)
    ends = np.searchsorted(shard, at, "right")
    packed = {c: pa.array([pack(x[a:b].astype(np.int64)) for a, b in zip(starts, ends, strict=True)], pa.binary()) for c, x in columns.items()}
    return pa.table({"block": pa.array([block["block"]] * len(at), pa.int64()), "shard": pa.array(at, pa.int32()), **packed})


def _successors(shards: int, prior: float, lower: Callable[[np.ndarray], np.ndarray], first_bucket: int):
    """Answers for the shards of a task: stored probabilities of words after their contexts, found in a trie of all training counts.

    Each context and word also gets its count, and a number as context of the
    next order; that is -1 where training texts lack it or no other block has it.
    """

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = defaultdict(list)
        for batch in batches:
            for row in batch.to_pylist():
                rows[row["shard"]].append(row)
        for shard in list(rows):
            mine = rows.pop(shard)
            parts = [[unpack(r[c], "i8") for r in mine] for c in ("context", "word", "seen", "context_count", "lower")]
            ends = np.cumsum([len(x) for x in parts[0]])
            context, word, seen, context_count, below = map(np.concatenate, parts)
            below = lower(below)
            known = np.flatnonzero(seen)
            order = known[np.lexsort((word[known], context[known]))]
            a, b = context[order], word[order]
            starts = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])]) if len(order) else order
            count = np.add.reduceat(seen[order], starts) if len(order) else order
            at = order[starts]
            trie = PairTrie(context[at], word[at], _stored(count, below[at], context_count[at], prior))
            place = trie.find(context, word)
            there = np.flatnonzero(place >= 0)
            data = _stored(0, below, context_count, prior)
            data[there] = trie.values[place[there]]
            counts, numbers = np.zeros(len(place), np.uint32), np.full(len(place), -1)
            counts[there] = count[place[there]]
            shared = there[np.bincount(place[there], minlength=1)[place[there]] > 1]
            numbers[shared] = place[shared] * shards + shard
            for row, *found in zip(mine, *(np.split(x, ends[:-1]) for x in (data, counts, numbers)), strict=True):
                columns = {c: [pack(x)] for c, x in zip(("data", "counts", "numbers"), found, strict=True)}
                yield pa.RecordBatch.from_pydict(
                    {"block": pa.array([row["block"]], pa.int64()), "bucket": pa.array([first_bucket + shard], pa.int32()), **columns}
                )

    return answer


def _joined(answers: list[dict], column: str, dtype: str) -> np.ndarray:
    return np.concatenate([np.empty(0, dtype), *(unpack(a[column], dtype) for a in answers)])


def score(
    docs: DataFrame, train: str = "train", id_col: str = "doc_id", text_col: str = "text", prior: float = 100.0, order: int = 3
) -> DataFrame:
    """Score every whole text by a model learnt from those for which column `train` is true.

    Returns one row per text: `id_col`, `train`, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (add-one unigrams) and score, both as
    log10 probabilities. Tokens are words with A-Z lower-cased, then one end of
    text; null and empty texts have only that. Null in `train` is false.

    The probability of a word after its context is (count of both + `prior` *
    probability after a context shorter by a word) / (count of the context +
    `prior`), stored in steps of 1/2048. Contexts have up to `order` - 1 words
    (`order` is 2 or 3) and start with the text. N-grams are dealt over shards by
    all their words. Each shard's task builds its trie from the counts of all
    blocks and answers every block's n-grams. Triples whose first two words no
    other block has need no answer: the block has all their counts.
    """
    if order not in (2, 3):
        raise ValueError(f"order must be 2 or 3, not {order}")
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = 4 * buckets
    key = F.struct(F.col(id_col).alias("id"), F.coalesce(F.col(train), F.lit(False)).alias("train")).alias("key")
    blocks = word_blocks(
        docs.select(key, F.col(text_col).alias("text")), "key", "text", buckets, fold_case=True, end=END, counted=lambda x: x["train"]
    )
    kind = "block long, bucket int, size int, numbers binary, counts binary, tokens long, words long"
    words = cut_lineage(distinct_words(blocks, buckets).mapInArrow(_count_words(buckets), kind), "word_counts")
    totals = words.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    n_tokens, rest = totals[0], totals[0] + totals[1] + 1

    def ask_pairs(block: dict, answers: list[dict]) -> pa.Table:
        first, second, shard, of_token, _ = _pairs(block, answers, shards)
        numbers, counts = _joined(answers, "numbers", "i8"), _joined(answers, "counts", "i8")
        own = np.repeat(np.array([x["train"] for x in block["ids"]], bool), block["sizes"])
        seen = np.bincount(of_token[own], minlength=len(first))
        columns = {"context": numbers[first], "word": numbers[second], "seen": seen, "context_count": counts[first], "lower": counts[second]}
        return _questions(block, shard, columns)

    def ask_triples(block: dict, answers: list[dict]) -> pa.Table:
        vocabulary, pairs = [a for a in answers if a["bucket"] < buckets], [a for a in answers if a["bucket"] >= buckets]
        _, _, shard, of_token, codes = _pairs(block, vocabulary, shards)
        triples = _triples(block, vocabulary, shard, of_token, codes, shards)
        context = _joined(pairs, "numbers", "i8")[triples.context]
        at = np.flatnonzero(context >= 0)
        at = at[np.argsort(triples.shard[at], kind="stable")]
        columns = {
            "context": context[at],
            "word": _joined(vocabulary, "numbers", "i8")[triples.third[at]],
            "seen": triples.seen[at],
            "context_count": _joined(pairs, "counts", "u4")[triples.context[at]],
            "lower": _joined(pairs, "data", "u2")[triples.pair[at]],
        }
        return _questions(block, triples.shard[at], columns)

    id_type = docs.schema[id_col].dataType
    schema = T.StructType(
        [
            T.StructField(id_col, id_type),
            T.StructField("train", T.BooleanType()),
            *(T.StructField(c, T.LongType()) for c in ("n_tokens", "n_known", "train_tokens")),
            *(T.StructField(c, T.DoubleType()) for c in ("base_score", "score")),
        ]
    )
    arrow_id = to_arrow_type(id_type)

    def assemble(block: dict, answers: list[dict]) -> pa.Table:
        vocabulary = [a for a in answers if a["bucket"] < buckets]
        pairs = [a for a in answers if buckets <= a["bucket"] < buckets + shards]
        _, _, shard, of_token, codes = _pairs(block, vocabulary, shards)
        counts = _joined(vocabulary, "counts", "i8")[codes]
        after_one = _joined(pairs, "data", "u2")
        stored = after_one[of_token]
        if order == 3:
            triples = _triples(block, vocabulary, shard, of_token, codes, shards)
            contexts = _joined(pairs, "counts", "u4")[triples.context]
            after_two = _stored(triples.seen, 10 ** (after_one[triples.pair] / -SCALE), contexts, prior)
            at = np.flatnonzero(_joined(pairs, "numbers", "i8")[triples.context] >= 0)
            asked = [a for a in answers if a["bucket"] >= buckets + shards]
            after_two[at[np.argsort(triples.shard[at], kind="stable")]] = _joined(asked, "data", "u2")
            stored[triples.token] = after_two[triples.of_token]
        sizes = np.array(block["sizes"], np.int64)
        starts = np.cumsum(sizes) - sizes
        sums = (np.add.reduceat(x, starts) for x in (counts > 0, np.log10(counts + 1), stored.astype(float)))
        n_known, base, total = (x.astype(float) for x in sums)
        return pa.table(
            {
                id_col: pa.array([x["id"] for x in block["ids"]], arrow_id),
                "train": pa.array([x["train"] for x in block["ids"]], pa.bool_()),
                "n_tokens": sizes,
                "n_known": n_known.astype(np.int64),
                "train_tokens": np.full(len(sizes), n_tokens),
                "base_score": base - sizes * np.log10(rest),
                "score": -total / SCALE,
            }
        )

    question = "block long, shard int, " + ", ".join(f"{c} binary" for c in ("context", "word", "seen", "context_count", "lower"))
    reply = "block long, bucket int, data binary, counts binary, numbers binary"

    def answered(known: DataFrame, ask: Callable[[dict, list[dict]], pa.Table], lower: Callable, first_bucket: int) -> DataFrame:
        asked = with_answers(blocks, known, question, ask).repartition(buckets, "shard")
        return asked.mapInArrow(_successors(shards, prior, lower, first_bucket), reply)

    words = words.drop("tokens", "words")
    found = answered(words, ask_pairs, lambda count: (count + 1) / rest, buckets)
    if order == 2:
        found = found.select("block", "bucket", "data")
    else:
        pairs = cut_lineage(found, "pair_counts")
        triples = answered(
            words.unionByName(pairs, allowMissingColumns=True), ask_triples, lambda steps: 10 ** (steps / -SCALE), buckets + shards
        )
        found = pairs.unionByName(triples.select("block", "bucket", "data"), allowMissingColumns=True)
    return with_answers(blocks, words.drop("numbers").unionByName(found, allowMissingColumns=True), schema, assemble)
