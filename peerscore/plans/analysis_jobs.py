"""History, selection, identity and approximate-statistics jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import QUOTA_POOLS
from ..functions.positions import position_group
from ..operators import approx as ap
from ..operators import history as hi
from ..operators import identity as idn
from ..operators import normalize as nm
from ..operators import pooled_quotas as pq
from ..operators import selection as se
from ..schemas import PLAYERS
from ..session import cut_lineage, new_run_dir
from ..sources import sinks
from ..sources.tables import read_table
from .index_jobs import player_index
from .scoring_jobs import position_scores_job, score_players_job


def team_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hi.team_history(read_table(spark, base_dir, "rosters"))


def peak_window_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hi.peak_window(read_table(spark, base_dir, "season_stats", nan_to_null_values=False))


def primary_position_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hi.primary_position(read_table(spark, base_dir, "rosters"))


def identity_resolution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return idn.identity_resolution(read_table(spark, base_dir, "players"))


def identity_clusters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return idn.identity_clusters(read_table(spark, base_dir, "players"))


def quota_selection_job(spark: SparkSession, base_dir: str, quota_set: str = "standard") -> DataFrame:
    return se.quota_selection(score_players_job(spark, base_dir), read_table(spark, base_dir, "position_quotas"), quota_set)


def selection_manifest_job(spark: SparkSession, base_dir: str, quota_set: str = "compact") -> DataFrame:
    return se.selection_manifest(score_players_job(spark, base_dir), read_table(spark, base_dir, "position_quotas"), quota_set)


def pooled_selection_job(spark: SparkSession, base_dir: str, quota_set: str = "standard", stretch: float = 0.25) -> DataFrame:
    """Selected players, each at one of the positions played, with places that position groups share."""
    quotas = read_table(spark, base_dir, "position_quotas")
    return pq.pooled_selection(position_scores_job(spark, base_dir), pq.pools_from_quotas(quotas, quota_set, QUOTA_POOLS, stretch))


def selection_funnel_job(spark: SparkSession, base_dir: str, quota_set: str = "standard") -> DataFrame:
    from .scoring_jobs import scoring_index

    index = scoring_index(spark, base_dir)
    scores = score_players_job(spark, base_dir)
    selection = se.quota_selection(scores, read_table(spark, base_dir, "position_quotas"), quota_set)
    eras = index.select("player_id", nm.era_label(F.col("first_year")).alias("era")).groupBy("player_id").agg(F.min("era").alias("era"))
    return se.selection_funnel(index, scores, selection, eras)


def qualification_paths_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tenure = hi.team_history(read_table(spark, base_dir, "rosters"))
    # The index feeds two branches (position ranks and flags); write it once.
    return se.qualification_paths(cut_lineage(player_index(spark, base_dir), "player_index"), tenure)


def rank_score_job(spark: SparkSession, base_dir: str) -> DataFrame:
    peaks = hi.peak_window(read_table(spark, base_dir, "season_stats", nan_to_null_values=False))
    # The index feeds two branches (scores and their position groups); write it once.
    return se.rank_score(cut_lineage(player_index(spark, base_dir), "player_index"), peaks)


def approx_cohort_percentile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    players = read_table(spark, base_dir, "players").withColumn("position_group", position_group("position"))
    out = ap.approx_cohort_percentiles(players, ["gsis_id"], "position_group", "height")
    return out.select("gsis_id", "position_group", F.col("pct").alias("height_pct"))


def approx_distinct_players_by_season_job(spark: SparkSession, base_dir: str) -> DataFrame:
    stats = read_table(spark, base_dir, "season_stats").where(F.col("season_type").isin("REG", "POST"))
    return ap.approx_distinct_by(stats, "season", "player_id")


def approx_yardage_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    stats = read_table(spark, base_dir, "season_stats").where(
        (F.col("season_type") == "REG") & F.col("rushing_yards").isNotNull() & (F.col("player_id") != "00-0000000")
    )
    return ap.approx_quantiles(stats, "season", "rushing_yards")


def snapshot_sink_job(spark: SparkSession, base_dir: str, snapshot_date: dt.date | None = None) -> DataFrame:
    """Snapshot the players table under the shared root and return its manifest."""
    day = snapshot_date or dt.date.today()
    root = new_run_dir(spark, "snapshots")
    return sinks.write_snapshot(read_table(spark, base_dir, "players", nan_to_null_values=False), root, "players", day)


def export_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export players as CSV with a header, read it back with declared types, list differing row copies."""
    players = read_table(spark, base_dir, "players", nan_to_null_values=False)
    path = f"{new_run_dir(spark, 'export')}/players_csv"
    sinks.export_csv(players, path)
    return sinks.reconcile(players, sinks.read_csv(spark, path, PLAYERS), "gsis_id")


TEAM_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT player_id, team, season FROM rosters WHERE team IS NOT NULL),
t AS (SELECT player_id, team, count(*)::BIGINT AS seasons, min(season) AS first_season, max(season) AS last_season
      FROM r GROUP BY player_id, team)
SELECT t.*, count(*) OVER (PARTITION BY player_id)::BIGINT AS team_count FROM t
"""

PEAK_WINDOW_SQL = """
WITH r AS (SELECT DISTINCT * FROM season_stats WHERE season_type = 'REG' AND season BETWEEN 1970 AND 2023),
y AS (SELECT player_id, season,
             sum(coalesce(CASE WHEN isnan(rushing_yards) THEN NULL ELSE rushing_yards END, 0)
               + coalesce(CASE WHEN isnan(receiving_yards) THEN NULL ELSE receiving_yards END, 0)
               + coalesce(CASE WHEN isnan(passing_yards) THEN NULL ELSE passing_yards END, 0)) AS yards
      FROM r GROUP BY player_id, season),
w AS (SELECT a.player_id, a.season, sum(b.yards) AS peak_yards
      FROM y a JOIN y b ON a.player_id = b.player_id AND b.season BETWEEN a.season - 2 AND a.season
      GROUP BY a.player_id, a.season)
SELECT player_id, arg_min(season, (-peak_yards, season)) AS peak_end_season, max(peak_yards)::DOUBLE AS peak_yards
FROM w GROUP BY player_id
"""

PRIMARY_POSITION_SQL = """
WITH r AS (SELECT DISTINCT * FROM rosters WHERE position IS NOT NULL),
g AS (SELECT player_id, position, sum(coalesce(games_active, 0)) AS games FROM r GROUP BY ALL),
o AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY games DESC, position) AS rn FROM g)
SELECT player_id, max(position) FILTER (WHERE rn = 1) AS "primary", max(position) FILTER (WHERE rn = 2) AS secondary
FROM o GROUP BY player_id
"""

IDENTITY_RESOLUTION_SQL = """
WITH k AS (SELECT gsis_id, birth_date,
             regexp_replace(trim(strip_accents(lower(replace(display_name, '.', '')))), '\\s+', ' ', 'g') AS key
           FROM players)
SELECT gsis_id,
       CASE WHEN key IS NULL OR birth_date IS NULL THEN gsis_id
            ELSE min(gsis_id) OVER (PARTITION BY key, birth_date) END AS canonical_id
FROM k
"""

APPROX_DISTINCT_PLAYERS_BY_SEASON_SQL = """
SELECT season, count(DISTINCT player_id)::BIGINT AS players FROM season_stats
WHERE season_type IN ('REG', 'POST') GROUP BY season
"""
