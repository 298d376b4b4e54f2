"""Corpus preparation as a chain of stages, each written as Parquet and read again by the next.

Texts of poor quality go, lines that many sites repeat are taken out, one text
of each near-duplicate class stays, texts that hold benchmark items go, and
what is left is encoded. All stages but the last return the columns of their
input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscore.llm import bpe, decontaminate, line_dedup, line_quality, simhash
from peerscore.llm.jobs import table, word_tokenizer
from peerscore.session import new_run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose lines are mostly content; labels are learnt from the marked documents in `base_dir`."""
    labeller = line_quality.train_labeller(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))
    rows = docs.select(F.struct("*").alias("doc"), "text")
    return line_quality.quality(rows, labeller).filter("quality.kept").select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the lines that many sources repeat."""
    return line_dedup.drop_spread_lines(docs).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return simhash.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark in `base_dir`."""
    items = decontaminate.split_items(table(spark, base_dir, "benchmark"))
    rows = docs.select(F.struct("*").alias("doc"), "text")
    return decontaminate.with_leaks(rows, items).filter(F.size("leaks") == 0).select("doc.*")


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, with the text they decode to."""
    return bpe.round_trip(docs, word_tokenizer())


STAGES = [
    ("good texts", keep_good_texts),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in `base_dir`; the result of each stage is a table in the shared folder."""
    folder = new_run_dir(spark, "corpus")
    docs = table(spark, base_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
