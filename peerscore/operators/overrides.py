"""Curated and historical overrides of computed scores, with provenance.

Precedence: a curated entry beats the historical list, which beats the computed
score. Curated entries whose player is absent from the scored results are
appended with a marked justification.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sqltext import select_sql, text
from ..config import (
    COMPUTED_JUSTIFICATION,
    CURATION_DEFAULT_JUSTIFICATION,
    CURATION_DEFAULT_POSITION,
    CURATION_DEFAULT_SCORE,
    CURATION_DEFAULT_TIER,
    HISTORICAL_JUSTIFICATION,
    HISTORICAL_SCORE,
    UNMATCHED_SUFFIX,
)


def _keyed_entries(ents: DataFrame) -> DataFrame:
    return ents.where(F.col("player_id").isNotNull() & (F.col("player_id") != ""))


def override_last_wins(ents: DataFrame) -> DataFrame:
    """One entry per player id: in (file name, entry_idx) order the last entry wins whole.

    ``max_by`` over the ordering key is an ordinary aggregate, so it combines
    map-side and never gathers one id's entries into a single task.
    """
    keyed = _keyed_entries(ents)
    winner = keyed.groupBy("player_id").agg(
        F.max_by(
            F.struct("file_name", "entry_idx", "full_name", "legend_score", "tier", "entry_keys", "justification",
                     "justification_kind", "file_position", "file_has_position"),
            F.struct("file_name", "entry_idx"),
        ).alias("w")
    )
    return winner.select("player_id", "w.*")


def with_defaults(entries_df: DataFrame) -> DataFrame:
    """Absent keys take the documented defaults; a key given as null stays null."""

    def given(key: str, value: str, default: str) -> str:
        return f"CASE WHEN array_contains(entry_keys, {text(key)}) THEN {value} ELSE {default} END"

    return select_sql(
        entries_df,
        [
            "file_name AS file",
            "entry_idx",
            "player_id",
            given("full_name", "full_name", "concat('Unknown Player (', player_id, ')')") + " AS full_name",
            f"CAST({given('legend_score', 'legend_score', str(CURATION_DEFAULT_SCORE))} AS BIGINT) AS legend_score",
            f"CAST({given('tier', 'tier', str(CURATION_DEFAULT_TIER))} AS BIGINT) AS tier",
            given("justification", "justification", text(CURATION_DEFAULT_JUSTIFICATION)) + " AS justification",
            f"CASE WHEN file_has_position THEN file_position ELSE {text(CURATION_DEFAULT_POSITION)} END AS position",
        ],
    )


def override_defaults(ents: DataFrame) -> DataFrame:
    """Every keyed entry with defaults applied (before last-wins reduction)."""
    return with_defaults(_keyed_entries(ents))


def manual_overrides(ents: DataFrame) -> DataFrame:
    """The curated override table: last entry per id, with defaults."""
    return with_defaults(override_last_wins(ents))


def historical_lookup(historical: DataFrame) -> DataFrame:
    """Historical id -> name; when an id repeats, the row with the greatest row_ord wins."""
    return historical.groupBy("player_id").agg(F.max_by("full_name", "row_ord").alias("full_name"))


def apply_overrides(computed: DataFrame, manual: DataFrame, historical_names: DataFrame) -> DataFrame:
    """Score table rows from computed scores, overridden by curated then historical entries.

    ``computed`` has player_id, full_name, position and legend_score. Match
    flags, not NULL tests, decide the branch, so a curated entry with an
    explicit null score still wins.
    """
    return computed.sparkSession.sql(
        f"""
        WITH joined AS (
          SELECT c.player_id, c.full_name, c.position, c.legend_score,
                 m.player_id IS NOT NULL AS is_m,
                 h.player_id IS NOT NULL AND m.player_id IS NULL AS is_h,
                 m.legend_score AS m_score, m.tier AS m_tier, m.justification AS m_just, h.full_name AS h_name
          FROM {{computed}} c
          LEFT JOIN {{manual}} m ON c.player_id = m.player_id
          LEFT JOIN {{historical}} h ON c.player_id = h.player_id
        )
        SELECT player_id,
               CASE WHEN is_h THEN h_name ELSE full_name END AS full_name,
               position,
               CASE WHEN is_m THEN CAST(m_score AS DOUBLE) WHEN is_h THEN {float(HISTORICAL_SCORE)!r}D ELSE legend_score END
                 AS legend_score,
               CASE WHEN is_m OR is_h THEN 1 ELSE 2 END AS source_tier,
               is_m OR is_h AS is_manually_curated,
               CASE WHEN is_m THEN CAST(m_tier AS INT) END AS curation_tier,
               CASE WHEN is_m THEN m_just WHEN is_h THEN {text(HISTORICAL_JUSTIFICATION)} ELSE {text(COMPUTED_JUSTIFICATION)} END
                 AS justification
        FROM joined
        """,
        computed=computed,
        manual=manual,
        historical=historical_names,
    )


def unmatched_overrides(manual: DataFrame, scored: DataFrame) -> DataFrame:
    """Curated entries whose id is absent from the scored results, as score-table rows."""
    missing = manual.join(scored.select("player_id").distinct(), "player_id", "left_anti")
    return missing.select(
        "player_id",
        "full_name",
        "position",
        F.col("legend_score").cast("double").alias("legend_score"),
        F.lit(1).alias("source_tier"),
        F.lit(True).alias("is_manually_curated"),
        F.col("tier").cast("int").alias("curation_tier"),
        F.concat(F.coalesce(F.col("justification"), F.lit("")), F.lit(UNMATCHED_SUFFIX)).alias("justification"),
    )
