"""Token totals by source, language and tokenizer version, kept up to date by signed changes."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ("source", "lang", "tokenizer")
SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long, batch string"
#: Splits text for byte-level vocabularies given as rank files.
# Runs of white space at least this long are cut out before PATTERN is applied: it would need a stack as deep as they are long.
LONG_RUN = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenCounter:
    """Counts the tokens of texts for a byte-level vocabulary, given as the content of its rank file."""

    def __init__(self, rank_file: bytes):
        import tiktoken

        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
        self.encoding, self.blank = (
            tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}) for name, pattern in (("text", PATTERN), ("blank", r"\s+"))
        )

    def count(self, text: str) -> int:
        total = done = 0
        for run in LONG_RUN.finditer(text):
            # The last character of a run stays with the text behind it; the others are one piece.
            end = run.end() if run.end() == len(text) else run.end() - 1
            total += len(self.encoding.encode_ordinary(text[done : run.start()])) + len(self.blank.encode_ordinary(text[run.start() : end]))
            done = end
        return total + len(self.encoding.encode_ordinary(text[done:]))


def count_tokens(docs: DataFrame, rank_file: str, version: str) -> DataFrame:
    """Rows (doc_id, source, lang, tokenizer, tokens) with the tokens of every whole text; a null text has none."""
    with open(rank_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(shared.value)
        for batch in texts:
            yield pa.array(np.fromiter((counter.count(x or "") for x in batch.to_pylist()), np.int64, len(batch)))

    return docs.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), count("text").alias("tokens"))


def signed_changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Changes from one state of counted documents to the next: what was counts -1, what is counts +1.

    An insert is one row, a delete one negative row, a revised document both;
    unchanged documents cancel out in the totals. Either side may be None.
    """
    states = [(df, sign) for df, sign in ((before, -1), (after, 1)) if df is not None]
    rows = [df.select(*KEYS, F.lit(sign).cast("long").alias("documents"), (sign * F.col("tokens")).alias("tokens")) for df, sign in states]
    return rows[0] if len(rows) == 1 else rows[0].unionByName(rows[1])


def commit(state: str, batch: str, changes: DataFrame) -> None:
    """Add a batch of signed changes (KEYS, documents, tokens) to the rollup in folder `state`.

    Each batch has a folder of its own, written anew if the batch comes again,
    so a repeated or retried commit counts once. Null tokens count as none.
    """
    sums = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"))
    changed = sums.filter("documents != 0 OR tokens != 0")
    changed.write.mode("overwrite").parquet(f"{state}/batch={batch}")


def totals(spark: SparkSession, state: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer over all committed batches; empty groups are left out."""
    sums = spark.read.schema(SCHEMA).parquet(state).groupBy(*KEYS)
    return sums.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter("documents != 0 OR tokens != 0")
