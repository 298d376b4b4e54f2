"""Whole jobs on top of the score table: selection pool, curation shortlist, score changes, careers per person."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import POSITION_TARGETS, RATED_ATTRIBUTES
from ..functions.names import clean_name
from ..operators import history as hi
from ..operators import index as ix
from ..operators import normalize as nm
from ..operators import overrides as ov
from ..operators import ratings as rt
from ..operators import selection as se
from ..operators.identity import identity_clusters
from ..operators.rollups import person_careers
from ..operators.scoring import position_weights
from ..session import cut_lineage, new_run_dir
from ..sources import sinks
from ..sources.tables import read_table
from .rating_jobs import build_ratings_job, rating_fallback_job, season_metrics_job
from .scoring_jobs import curated_entries, historical_index_rows, score_table, scoring_index


def build_selection_pool(
    spark: SparkSession, base_dir: str, root: str, day: dt.date, quota_set: str = "standard"
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fill the position quotas with qualified and historical players and write the result as a dated snapshot.

    Returns (selected players, manifest, report). The report has one row per
    figure: changed names, rows of each unmapped position code, and the rows of
    every stage. A second snapshot of the same day is refused.
    """
    players = read_table(spark, base_dir, "players")
    historical = read_table(spark, base_dir, "historical_players")
    index = cut_lineage(
        ix.build_player_index(
            players,
            read_table(spark, base_dir, "season_stats"),
            read_table(spark, base_dir, "draft_picks"),
            read_table(spark, base_dir, "combine_results"),
        ),
        "player_index",
    )
    weights = position_weights(read_table(spark, base_dir, "score_weights"))
    everybody = index.unionByName(historical_index_rows(spark, base_dir))
    scores = cut_lineage(score_table(everybody, curated_entries(spark, base_dir), historical, weights=weights), "scores")
    tenure = hi.team_history(read_table(spark, base_dir, "rosters"), read_table(spark, base_dir, "team_seasons"))
    paths = se.qualification_paths(index, tenure)
    qualified = paths.where("qualifies").select(F.col("player_id").alias("gsis_id"))
    modern = players.join(qualified, "gsis_id", "left_semi").select(
        F.col("gsis_id").alias("player_id"), F.col("display_name").alias("name"), F.col("rookie_season").alias("year"), F.lit("modern").alias("source")
    )
    latest = historical.groupBy("player_id").agg(F.max_by(F.struct("full_name", "first_year"), "row_ord").alias("h"))
    older = latest.select("player_id", F.col("h.full_name").alias("name"), F.col("h.first_year").alias("year"), F.lit("historical").alias("source"))
    both = modern.unionByName(older).withColumn("full_name", clean_name("name"))
    candidates = cut_lineage(
        both.select("player_id", "full_name", (F.col("full_name") != F.col("name")).alias("changed"), nm.era_label(F.col("year")).alias("era"), "source"),
        "candidates",
    )
    scored = scores.join(candidates.select("player_id"), "player_id", "left_semi")
    chosen = se.quota_selection(scored, read_table(spark, base_dir, "position_quotas"), quota_set)
    pool = chosen.select("player_id", "position", "legend_score", F.col("rank").alias("place")).join(candidates, "player_id").select(
        "player_id", "full_name", "position", "era", "source", "legend_score", "place"
    )
    manifest = sinks.write_snapshot(pool, root, "selection_pool", day)
    written = spark.read.parquet(sinks.snapshot_paths(root, "selection_pool", day)[0])

    def rows(stage: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("stage").alias("figure"), F.lit(stage).alias("of"), "rows")

    unmapped = nm.position_mapping_audit(players).where("mapped_to IS NULL").select(
        F.lit("unmapped position").alias("figure"), F.col("position").alias("of"), "rows"
    )
    report = (
        rows("players", players).union(rows("historical players", older)).union(rows("candidates", candidates))
        .union(rows("scored", scored.select("player_id").distinct())).union(rows("selected", written))
        .union(candidates.agg(F.count_if("changed").alias("rows")).select(F.lit("changed names").alias("figure"), F.lit(None).cast("string").alias("of"), "rows"))
        .union(unmapped)
    )
    report_path = f"{sinks.snapshot_paths(root, 'selection_pool', day)[0]}_report"
    report.write.mode("errorifexists").parquet(report_path)
    return written, manifest, spark.read.parquet(report_path)


def build_selection_pool_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The selected all-time players, one row each, from a snapshot of today in a fresh folder."""
    return build_selection_pool(spark, base_dir, new_run_dir(spark, "snapshots"), dt.date.today())[0]


def export_roster(spark: SparkSession, base_dir: str, root: str, day: dt.date) -> tuple[DataFrame, DataFrame]:
    """Select the all-time players and export them with their ratings, one wide row each: (exported rows, manifest)."""
    pool = build_selection_pool(spark, base_dir, root, day)[0].select("player_id", "full_name", "position", "legend_score")
    grades = read_table(spark, base_dir, "scout_ratings").join(pool, "player_id", "left_semi")
    fallback = rating_fallback_job(spark, base_dir, pool.select("player_id"))
    ratings = rt.roster_ratings(rt.scout_rating_consensus(grades), fallback, RATED_ATTRIBUTES)
    return sinks.export_with_manifest(cut_lineage(pool.join(ratings, "player_id", "left"), "roster"), root, "roster", day)


def export_roster_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The roster as read back from today's text export in a fresh folder."""
    return export_roster(spark, base_dir, new_run_dir(spark, "exports"), dt.date.today())[0]


def curation_shortlist_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best-scored players to fill the open places of each curated list."""
    entries = cut_lineage(curated_entries(spark, base_dir), "entries")
    weights = position_weights(read_table(spark, base_dir, "score_weights"))
    scores = score_table(scoring_index(spark, base_dir), entries, read_table(spark, base_dir, "historical_players"), weights=weights)
    return se.curation_shortlist(cut_lineage(scores, "scores"), ov.manual_overrides(entries), POSITION_TARGETS)


def score_changes_job(spark: SparkSession, base_dir: str, since: str = "2023-01-01 00:00:00 UTC") -> DataFrame:
    """Players who entered, left or moved in the score table through the statistic deliveries from `since` on."""
    stats = read_table(spark, base_dir, "season_stats")
    rest = [read_table(spark, base_dir, name) for name in ("draft_picks", "combine_results")]
    players, historical = read_table(spark, base_dir, "players"), read_table(spark, base_dir, "historical_players")
    entries = cut_lineage(curated_entries(spark, base_dir), "entries")
    weights = position_weights(read_table(spark, base_dir, "score_weights"))

    def scores(delivered: DataFrame, name: str) -> DataFrame:
        index = ix.build_player_index(players, delivered, *rest).unionByName(historical_index_rows(spark, base_dir))
        return cut_lineage(se.with_places(score_table(index, entries, historical, weights=weights)), name)

    before = stats.where(F.col("loaded_at") < F.lit(since).cast("timestamp"))
    return se.score_changes(scores(before, "old_scores"), scores(stats, "new_scores"))


def merged_careers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regular-season career totals per person; the table from each id to its person is written first."""
    persons = cut_lineage(identity_clusters(read_table(spark, base_dir, "players")).distinct(), "persons")
    return person_careers(read_table(spark, base_dir, "season_stats", nan_to_null_values=False), persons)


def snapshot_run(spark: SparkSession, base_dir: str, root: str, day: dt.date, schema_version: str = "1") -> DataFrame:
    """Commit the selected players, their ratings and their season metrics as the snapshot of a day; returns its manifest.

    The manifest's config_hash is that of the quotas, weights and recipes that
    the run used. A day that has a snapshot is refused before any work.
    """
    sinks.refuse_committed(spark, root, day)
    players = build_selection_pool(spark, base_dir, new_run_dir(spark, "snapshots"), day)[0]
    selected = players.select("player_id")
    tables = {
        "players": players,
        "ratings": build_ratings_job(spark, base_dir, selected),
        "context": cut_lineage(season_metrics_job(spark, base_dir, selected), "context"),
    }
    settings = [read_table(spark, base_dir, name) for name in ("position_quotas", "score_weights", "rating_recipes")]
    return sinks.commit_tables(tables, root, day, schema_version, sinks.config_hash(settings))


def snapshot_run_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The manifest of today's snapshot in a fresh folder."""
    return snapshot_run(spark, base_dir, new_run_dir(spark, "committed"), dt.date.today()).drop("path")
