"""Report jobs over the index layout, the biographies and the score table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports as rp
from ..sources.tables import read_table
from .scoring_jobs import score_players_job


def index_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.index_summary(read_table(spark, base_dir, "historical_players"))


def stat_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.stat_coverage(read_table(spark, base_dir, "historical_players"))


def index_quality_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.index_quality_profile(read_table(spark, base_dir, "historical_players"))


def top_positions_job(spark: SparkSession, base_dir: str, k: int = 15) -> DataFrame:
    return rp.top_positions(read_table(spark, base_dir, "players"), "position", k)


def player_summary_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.player_summary_text(read_table(spark, base_dir, "players"))


def score_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.score_summary(score_players_job(spark, base_dir))


def score_source_breakdown_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.score_source_breakdown(score_players_job(spark, base_dir))


def top_scorer_per_position_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.top_scorer_per_position(score_players_job(spark, base_dir))


INDEX_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS players,
       count(*) FILTER (WHERE total_career_games > 10)::BIGINT AS over_10_games,
       count(*) FILTER (WHERE pro_bowls > 0)::BIGINT AS with_pro_bowl,
       count(*) FILTER (WHERE career_tds > 0)::BIGINT AS with_tds,
       count(*) FILTER (WHERE playoff_games > 0)::BIGINT AS with_playoffs,
       count(*) FILTER (WHERE playoff_tds > 0)::BIGINT AS with_playoff_tds,
       count(*) FILTER (WHERE def_solo_tackles > 0 OR def_sacks > 0 OR def_ints > 0)::BIGINT AS with_defense,
       count(*) FILTER (WHERE forty_time IS NOT NULL)::BIGINT AS with_forty,
       count(*) FILTER (WHERE hof_flag)::BIGINT AS hall_of_fame
FROM historical_players
"""

STAT_COVERAGE_SQL = """
SELECT s.statistic, (
  CASE s.statistic
    WHEN 'career_passing_yards' THEN (SELECT count(*) FROM historical_players WHERE career_passing_yards > 0)
    WHEN 'career_rushing_yards' THEN (SELECT count(*) FROM historical_players WHERE career_rushing_yards > 0)
    WHEN 'career_receiving_yards' THEN (SELECT count(*) FROM historical_players WHERE career_receiving_yards > 0)
    WHEN 'def_solo_tackles' THEN (SELECT count(*) FROM historical_players WHERE def_solo_tackles > 0)
    WHEN 'def_sacks' THEN (SELECT count(*) FROM historical_players WHERE def_sacks > 0)
    ELSE (SELECT count(*) FROM historical_players WHERE def_ints > 0) END)::BIGINT AS players
FROM (VALUES ('career_passing_yards'), ('career_rushing_yards'), ('career_receiving_yards'),
             ('def_solo_tackles'), ('def_sacks'), ('def_ints')) s(statistic)
"""

INDEX_QUALITY_PROFILE_SQL = """
SELECT count(*) FILTER (WHERE full_name IS NULL)::BIGINT AS missing_names,
       count(*) FILTER (WHERE primary_pos IS NULL)::BIGINT AS missing_positions,
       min(first_year)::INTEGER AS min_first_year, max(last_year)::INTEGER AS max_last_year
FROM historical_players
"""

TOP_POSITIONS_SQL = """
SELECT position, count(*)::BIGINT AS players FROM players WHERE position IS NOT NULL
GROUP BY position ORDER BY players DESC, position ASC LIMIT 15
"""
