"""Corpus jobs: each takes (spark, base_dir), reads whole tables and returns the result of one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscore.llm import (
    bpe,
    centroids,
    decontaminate,
    importance,
    line_dedup,
    line_quality,
    ngram_lm,
    packing,
    quality_classifier,
    simhash,
    url_filter,
    warc,
)
from peerscore.session import ship_package


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table; the package goes to the executors with it."""
    ship_package(spark)
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_round_trip_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return bpe.digests(table(spark, base_dir, "documents"), word_tokenizer())


def text_quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document; the line labels are learnt from the quality marks."""
    docs = table(spark, base_dir, "documents")
    labeller = line_quality.train_labeller(docs, table(spark, base_dir, "labels"))
    return line_quality.quality(docs, labeller).select("doc_id", "quality.*")


def spread_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that many sources repeat, and how many lines it lost."""
    return line_dedup.drop_spread_lines(table(spark, base_dir, "documents"))


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    return simhash.near_duplicates(table(spark, base_dir, "documents"))


def benchmark_leaks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items that documents hold: one row per document and item."""
    items = decontaminate.split_items(table(spark, base_dir, "benchmark"))
    found = decontaminate.with_leaks(table(spark, base_dir, "documents"), items)
    return found.select("doc_id", F.inline("leaks")).withColumnRenamed("item", "item_id")


def url_verdicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    rules = [
        ("org", "/", "allow"),
        ("example.org", "/es/", "block"),
        ("example.org", "/en/1", "block"),
        ("com", "/fr/", "allow"),
        ("com", "/de/", "block"),
    ]
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = url_filter.judge_urls(table(spark, base_dir, "pages").select("page_id", "url"), listed)
    return found.select("page_id", "host", "path", "rule", "verdict")


def page_archives_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to compressed archives and return what these hold, record by record."""
    found = warc.read_archives(warc.write_archives(table(spark, base_dir, "pages")))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids, by checksum, is never learnt from."""
    docs = table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = quality_classifier.train(docs, table(spark, base_dir, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_classifier.quality_score(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def text_likelihood_job(spark: SparkSession, base_dir: str, order: int = 2) -> DataFrame:
    """Log-probability of every document; a seventh of the ids, by checksum, is never learnt from.

    Contexts are single words. An `order` of 3 takes two, for more than twice the time and disk.
    """
    docs = table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = ngram_lm.score(docs.select("doc_id", "text", (~held_out).alias("train")), order=order)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), *scored.columns[2:])


def centroid_clusters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster and distance of every sound embedding after three moves of 16 centroids."""
    vectors = centroids.integer_vectors(table(spark, base_dir, "embeddings"), 64)
    assigned, final = centroids.cluster(vectors, centroids.first_by_hash(vectors, 16, seed=1), rounds=3)
    return centroids.with_inertia(assigned, final)


def importance_sample_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight and score of every document against the benchmark's texts, and the rank of the tenth that is drawn."""
    return importance.resample(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"), percent=10)


def packed_sequences_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document stands in sequences of 4096 tokens."""
    pieces = packing.cut_texts(table(spark, base_dir, "documents"), word_tokenizer(), 4096, end=1)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), 4096)
