"""Checks on curated legend lists; every check returns violation rows.

Checks read the raw entries (before last-wins reduction and defaults) so that
every mistake is visible.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import LEGEND_SCORE_RANGE, POSITION_TARGETS, TIER_RANGE, WHITE_SPACE
from ..functions.sqltext import aggregate_sql, select_sql, text
from ..sources.curation import DOCUMENT_KEYS, ENTRY_KEYS
from .joins import broadcast_if_small

VIOLATION_COLUMNS = ("rule", "file", "entry_idx", "player_id", "message")


def _required_sql(keys) -> str:
    return "array(" + ", ".join(text(k) for k in keys) + ")"


def check_document_fields(docs: DataFrame) -> DataFrame:
    """One row per absent top-level key of a readable document (a key given as null is present)."""
    return select_sql(
        docs, ["file_name AS file", f"explode(array_except({_required_sql(DOCUMENT_KEYS)}, keys)) AS field"], where="readable"
    )


def check_entry_fields(ents: DataFrame) -> DataFrame:
    """One row per absent required key of an entry."""
    return select_sql(ents, ["file_name AS file", "entry_idx", f"explode(array_except({_required_sql(ENTRY_KEYS)}, entry_keys)) AS field"])


def check_entry_ranges(ents: DataFrame) -> DataFrame:
    """One row per present score or tier that is not an integer in its range (text, decimals, booleans and null fail)."""
    (s_lo, s_hi), (t_lo, t_hi) = LEGEND_SCORE_RANGE, TIER_RANGE
    score_ok = f"coalesce(legend_score BETWEEN {s_lo} AND {s_hi}, false)"
    tier_ok = f"coalesce(tier BETWEEN {t_lo} AND {t_hi}, false)"
    bad = (
        "array_compact(array("
        f"CASE WHEN array_contains(entry_keys, 'legend_score') AND NOT {score_ok} THEN 'legend_score' END, "
        f"CASE WHEN array_contains(entry_keys, 'tier') AND NOT {tier_ok} THEN 'tier' END))"
    )
    return select_sql(ents, ["file_name AS file", "entry_idx", "player_id", "score_text", f"explode({bad}) AS field"])


# The entry's id as text: a string as written, another value as its JSON text, absent or null as ''.
ENTRY_ID_TEXT = (
    "CASE WHEN player_id_kind = 'STRING' THEN player_id "
    "WHEN player_id_kind IS NULL OR player_id_kind = 'VOID' THEN '' ELSE player_id_raw END"
)


def entry_id_text() -> F.Column:
    return F.expr(ENTRY_ID_TEXT)


def check_unknown_ids(ents: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Entries whose id is not among ``known_ids`` (one column ``player_id``), compared as exact text.

    The entries are few, so the known-id table is semi-joined against them
    (its scan is not shuffled when the entry ids are provably small); the
    entries then anti-join that small match.
    """
    ids = select_sql(ents, ["file_name AS file", "entry_idx", f"{ENTRY_ID_TEXT} AS player_id"])
    wanted = broadcast_if_small(ids.select("player_id").distinct())
    found = known_ids.join(wanted, "player_id", "left_semi").distinct()
    return ids.join(found, "player_id", "left_anti").select("file", "entry_idx", "player_id")


def check_duplicate_ids(ents: DataFrame) -> DataFrame:
    """Ids listed more than once within or across files, with every (file, entry_idx) location sorted."""
    located = ents.where("player_id IS NOT NULL AND player_id != ''")
    counted = aggregate_sql(
        located,
        ["player_id"],
        ["count(1) AS occurrences", "sort_array(collect_list(named_struct('file', file_name, 'entry_idx', entry_idx))) AS locations"],
    )
    return counted.where("occurrences > 1")


def check_declared_target(docs: DataFrame) -> DataFrame:
    """Documents of a position with a required target whose target_count is absent, null or different."""
    targets = "map(" + ", ".join(f"{text(p)}, {int(t)}" for p, t in POSITION_TARGETS.items()) + ")"
    required = select_sql(
        docs,
        ["file_name AS file", "position", "target_count", f"CAST(try_element_at({targets}, position) AS BIGINT) AS required"],
        where="readable",
    )
    return required.where("required IS NOT NULL AND NOT (target_count <=> required)")


def check_entry_count(docs: DataFrame) -> DataFrame:
    """Documents whose entry count differs from a present, non-zero target_count."""
    return select_sql(
        docs,
        ["file_name AS file", "target_count", "entries"],
        where="readable AND target_count IS NOT NULL AND target_count != 0 AND entries != target_count",
    )


def unreadable_files(docs: DataFrame) -> DataFrame:
    return select_sql(docs, ["file_name AS file", "status", "error"], where="NOT readable")


def _violation(df: DataFrame, rule: str, file="NULL", entry_idx="NULL", player_id="NULL", message="NULL") -> DataFrame:
    """Rows of one rule in the violation layout; the arguments are SQL expressions over ``df``."""
    return select_sql(
        df,
        [
            f"{text(rule)} AS rule",
            f"CAST({file} AS STRING) AS file",
            f"CAST({entry_idx} AS INT) AS entry_idx",
            f"CAST({player_id} AS STRING) AS player_id",
            f"CAST({message} AS STRING) AS message",
        ],
    )


def all_violations(docs: DataFrame, ents: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Every violation of every rule as (rule, file, entry_idx, player_id, message), repeats kept."""
    doc_fields = check_document_fields(docs)
    required = "array(" + ", ".join(text(k) for k in ENTRY_KEYS) + ")"
    entry_fields = select_sql(
        ents, ["file_name", "entry_idx", "player_id", f"explode(array_except({required}, entry_keys)) AS field"]
    )
    ranges = check_entry_ranges(ents)
    unknown = check_unknown_ids(ents, known_ids)
    dups = check_duplicate_ids(ents)
    target = check_declared_target(docs)
    count = check_entry_count(docs)
    bad = unreadable_files(docs)
    parts = [
        _violation(bad, "unreadable", file="file", message="concat_ws(': ', status, error)"),
        _violation(doc_fields, "missing_field", file="file", message="concat('missing document key ', field)"),
        _violation(entry_fields, "missing_field", file="file_name", entry_idx="entry_idx", player_id="player_id",
                   message="concat('missing entry key ', field)"),
        _violation(ranges, "range", file="file", entry_idx="entry_idx", player_id="player_id",
                   message="concat(field, ' is not an integer in range')"),
        _violation(unknown, "unknown_id", file="file", entry_idx="entry_idx", player_id="player_id",
                   message="concat('unknown player id \\'', player_id, '\\'')"),
        _violation(dups, "duplicate_id", player_id="player_id",
                   message="concat('listed ', occurrences, ' times at ', to_json(locations))"),
        _violation(target, "target", file="file",
                   message="concat('target_count ', coalesce(CAST(target_count AS STRING), 'missing'), ' but ', "
                           "position, ' requires ', required)"),
        _violation(count, "count", file="file", message="concat(entries, ' entries against target_count ', target_count)"),
    ]
    return reduce(DataFrame.unionByName, parts)


def curation_summary(docs: DataFrame) -> DataFrame:
    """Total entries (repeats included) and distinct document positions, a missing one counting as a value."""
    return docs.where("readable").agg(
        F.coalesce(F.sum("entries"), F.lit(0)).cast("bigint").alias("entries"),
        F.count_distinct(F.struct("position")).cast("bigint").alias("positions"),
    )


def curation_score_histogram(ents: DataFrame) -> DataFrame:
    """Entries per stated score, the score written as its JSON text; entries without the key are skipped."""
    return (
        ents.where(F.array_contains("entry_keys", "legend_score"))
        .groupBy(F.col("score_text").alias("legend_score"))
        .agg(F.count(F.lit(1)).alias("entries"))
    )


def curation_guidelines(docs: DataFrame, ents: DataFrame, tier1=(2, 4), tier2=(8, 12)) -> DataFrame:
    """Stated guidelines: a justification per entry, 2-4 tier-1 and 8-12 tier-2 entries per position."""
    just = ents.where(
        F.col("justification_kind").isNull()
        | (F.col("justification_kind") == "VOID")
        | ((F.col("justification_kind") == "STRING") & (F.trim(F.col("justification"), F.lit(WHITE_SPACE)) == ""))
    ).select(F.lit("justification").alias("rule"), F.col("file_name").alias("file"), "entry_idx", F.lit(None).cast("bigint").alias("value"))
    tiers = ents.groupBy(F.col("file_position").alias("_tier_position")).agg(
        F.count_if(F.col("tier") == 1).alias("t1"), F.count_if(F.col("tier") == 2).alias("t2")
    )
    per_position = (
        docs.where("readable")
        .groupBy("position")
        .agg(F.array_join(F.sort_array(F.collect_set("file_name")), ",").alias("file"))
        .join(tiers, F.col("position").eqNullSafe(F.col("_tier_position")), "left")
        .select(
            "file",
            F.coalesce(F.col("t1"), F.lit(0)).cast("bigint").alias("t1"),
            F.coalesce(F.col("t2"), F.lit(0)).cast("bigint").alias("t2"),
        )
    )
    t1 = per_position.where(~F.col("t1").between(*tier1)).select(
        F.lit("tier1_count").alias("rule"), "file", F.lit(None).cast("int").alias("entry_idx"), F.col("t1").alias("value")
    )
    t2 = per_position.where(~F.col("t2").between(*tier2)).select(
        F.lit("tier2_count").alias("rule"), "file", F.lit(None).cast("int").alias("entry_idx"), F.col("t2").alias("value")
    )
    return just.unionByName(t1).unionByName(t2)
