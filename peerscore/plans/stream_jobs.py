"""Streaming jobs: each reads a table folder as a stream, runs it to completion and returns the keyed result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import SCOUT_RATINGS, SEASON_STATS
from ..session import new_run_dir
from ..streaming import feeds


def _run(spark: SparkSession, result: DataFrame, job: str, keys: list[str], schema, run_dir: str | None) -> DataFrame:
    run = run_dir or new_run_dir(spark, job)
    feeds.run_upsert_stream(result, f"{run}/table", f"{run}/checkpoint", schema, keys)
    return feeds.read_keyed_table(spark, f"{run}/table", schema, keys)


def stream_career_totals_job(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    feed = feeds.read_feed(spark, base_dir, "season_stats", SEASON_STATS)
    return _run(spark, feeds.career_totals_stream(feed), "stream_career_totals", ["player_id"], feeds.CAREER_TOTALS, run_dir)


def stream_late_deliveries_job(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    feed = feeds.read_feed(spark, base_dir, "season_stats", SEASON_STATS)
    return _run(spark, feeds.late_deliveries_stream(feed), "stream_late_deliveries", ["season"], feeds.LATE_DELIVERIES, run_dir)


def stream_rating_updates_job(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    feed = feeds.read_feed(spark, base_dir, "scout_ratings", SCOUT_RATINGS)
    keys = ["player_id", "attribute_key", "grader"]
    return _run(spark, feeds.latest_grades_stream(feed), "stream_rating_updates", keys, feeds.LATEST_GRADES, run_dir)


STREAM_LATE_DELIVERIES_SQL = """
SELECT season, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE loaded_at > make_timestamptz(season + 2, 3, 1, 0, 0, 0, 'UTC'))::BIGINT AS late,
       max(loaded_at) AS latest
FROM season_stats GROUP BY season
"""

STREAM_CAREER_TOTALS_SQL = """
WITH r AS (SELECT DISTINCT * FROM season_stats WHERE season_type = 'REG' AND season BETWEEN 1970 AND 2023)
SELECT player_id, coalesce(sum(games), 0)::BIGINT AS games,
       coalesce(sum(CASE WHEN isnan(passing_yards) THEN NULL ELSE passing_yards END), 0)::DOUBLE AS passing_yards,
       coalesce(sum(CASE WHEN isnan(rushing_yards) THEN NULL ELSE rushing_yards END), 0)::DOUBLE AS rushing_yards,
       coalesce(sum(CASE WHEN isnan(receiving_yards) THEN NULL ELSE receiving_yards END), 0)::DOUBLE AS receiving_yards,
       coalesce(sum(passing_tds), 0)::BIGINT AS passing_tds, coalesce(sum(rushing_tds), 0)::BIGINT AS rushing_tds,
       coalesce(sum(receiving_tds), 0)::BIGINT AS receiving_tds,
       min(season) AS first_season, max(season) AS last_season, count(*)::BIGINT AS season_rows
FROM r GROUP BY player_id
"""

STREAM_RATING_UPDATES_SQL = """
SELECT player_id, attribute_key, lower(trim(grader)) AS grader,
       arg_max(rating, (graded_at, rating_id)) AS rating, max(graded_at) AS graded_at
FROM scout_ratings WHERE rating BETWEEN 40 AND 99
GROUP BY player_id, attribute_key, lower(trim(grader))
"""

SEASON_STATS_MERGE_SQL = """
SELECT player_id, season, season_type, recent_team, games, passing_yards, rushing_yards, receiving_yards,
       passing_tds, rushing_tds, receiving_tds, loaded_at
FROM season_stats WHERE season_type IN ('REG', 'POST')
QUALIFY row_number() OVER (PARTITION BY player_id, season, season_type, recent_team ORDER BY loaded_at DESC,
    games DESC NULLS LAST, passing_yards DESC NULLS LAST, rushing_yards DESC NULLS LAST, receiving_yards DESC NULLS LAST,
    passing_tds DESC NULLS LAST, rushing_tds DESC NULLS LAST, receiving_tds DESC NULLS LAST) = 1
"""
