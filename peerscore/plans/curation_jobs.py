"""Curation jobs: ingest legend lists, check them, and reduce them to overrides."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import overrides as ov
from ..operators import validation as va
from ..session import cut_lineage, new_run_dir
from ..sources import curation
from ..sources.tables import read_table


def parsed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every legend file parsed once; the document table is materialized so checks never re-parse."""
    return cut_lineage(curation.documents(curation.parse_curation_files(read_table(spark, base_dir, "curation_files"))))


def _entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return curation.entries(parsed_documents(spark, base_dir))


def known_player_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    players = read_table(spark, base_dir, "players").select(F.col("gsis_id").alias("player_id"))
    hist = read_table(spark, base_dir, "historical_players").select("player_id")
    return players.unionByName(hist)


def ingest_curation_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    ents = _entries(spark, base_dir)
    return ents.select(
        "file_name", "file_position", "target_count", "entry_idx", "player_id", "full_name",
        "legend_score", "tier", "justification",
    )


def check_document_fields_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return va.check_document_fields(parsed_documents(spark, base_dir))


def check_entry_fields_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return va.check_entry_fields(_entries(spark, base_dir))


def check_entry_ranges_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return va.check_entry_ranges(_entries(spark, base_dir)).select("file", "entry_idx", "field")


def check_unknown_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return va.check_unknown_ids(_entries(spark, base_dir), known_player_ids(spark, base_dir))


def check_duplicate_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return va.check_duplicate_ids(_entries(spark, base_dir))


def check_declared_target_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return va.check_declared_target(parsed_documents(spark, base_dir))


def check_entry_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return va.check_entry_count(parsed_documents(spark, base_dir))


def override_last_wins_job(spark: SparkSession, base_dir: str) -> DataFrame:
    winners = ov.override_last_wins(_entries(spark, base_dir))
    return winners.select("player_id", F.col("file_name").alias("file"), "entry_idx", "full_name", "legend_score", "tier")


def override_defaults_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ov.override_defaults(_entries(spark, base_dir))


def curation_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return va.curation_summary(parsed_documents(spark, base_dir))


def curation_score_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return va.curation_score_histogram(_entries(spark, base_dir))


def curation_guidelines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = parsed_documents(spark, base_dir)
    return va.curation_guidelines(docs, curation.entries(docs))


@dataclass
class ValidationResult:
    """Violations (read back from the written table), the verdict and, when clean, the summaries."""

    violations: DataFrame
    passed: bool
    path: str
    summary: DataFrame | None = None
    histogram: DataFrame | None = None


def validate_curation(spark: SparkSession, base_dir: str, out_dir: str | None = None, strict: bool = False) -> ValidationResult:
    """Check every legend list; write the violation table; pass when it is empty.

    Files are parsed once (the document table is materialized). Summaries are
    produced only for a clean run. ``strict`` raises on violations.
    """
    docs = parsed_documents(spark, base_dir)
    ents = curation.entries(docs)
    violations = va.all_violations(docs, ents, known_player_ids(spark, base_dir))
    path = out_dir or f"{new_run_dir(spark, 'curation_validation')}/violations"
    violations.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    passed = written.isEmpty()
    if strict and not passed:
        raise ValueError(f"curated lists have violations; see {path}")
    if passed:
        return ValidationResult(written, True, path, va.curation_summary(docs), va.curation_score_histogram(ents))
    return ValidationResult(written, False, path)


def validate_curation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate_curation(spark, base_dir).violations
