"""Index build jobs: scoped scans, roll-ups, source joins and the 39-column player index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import index as ix
from ..operators.rollups import career_rollup, playoff_rollup, scoped_seasons, season_rollups
from ..session import cut_lineage
from ..sources.bucketed import PlayerTables, bucket_players, forget
from ..sources.tables import read_table


def scoped_source_scan(spark: SparkSession, base_dir: str, mode: str = "full", season_type: str = "REG") -> DataFrame:
    """Season statistics in scope for a full or sample build, of one season type."""
    return scoped_seasons(read_table(spark, base_dir, "season_stats", nan_to_null_values=False), mode, season_type)


def career_rollup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regular-season career lines, seasons 1970-2023."""
    return career_rollup(scoped_seasons(read_table(spark, base_dir, "season_stats"), "full", "REG"))


def playoff_rollup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Playoff career lines, seasons 1970-2023."""
    return playoff_rollup(scoped_seasons(read_table(spark, base_dir, "season_stats"), "full", "POST"))


def combine_first_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-delivered physical-test row per second player id."""
    combine = read_table(spark, base_dir, "combine_results", nan_to_null_values=False)
    return ix.combine_first_per_key(combine)


def draft_honors_join_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ix.draft_honors_join(read_table(spark, base_dir, "players"), read_table(spark, base_dir, "draft_picks"))


def career_games_fallback_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ix.career_games_fallback(
        read_table(spark, base_dir, "players"),
        read_table(spark, base_dir, "season_stats"),
        read_table(spark, base_dir, "draft_picks"),
    )


def touchdown_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ix.touchdown_totals(read_table(spark, base_dir, "draft_picks"))


def sample_limit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 100 players by id."""
    players = read_table(spark, base_dir, "players").select("gsis_id", "display_name", "position")
    return ix.sample_limit(players, "gsis_id")


def player_index(spark: SparkSession, base_dir: str, mode: str = "full") -> DataFrame:
    """The 39-column player index built from the four source tables."""
    return ix.build_player_index(
        read_table(spark, base_dir, "players"),
        read_table(spark, base_dir, "season_stats"),
        read_table(spark, base_dir, "draft_picks"),
        read_table(spark, base_dir, "combine_results"),
        mode,
    )


def build_player_index_job(spark: SparkSession, base_dir: str, out_dir: str | None = None, mode: str = "full") -> DataFrame:
    """Build the index and write it as Parquet under ``out_dir`` (default: a fresh folder under the shared root).

    Returns the written table read back, so later work starts from the files
    rather than recomputing the build.
    """
    from ..session import new_run_dir

    target = out_dir or f"{new_run_dir(spark, 'player_index')}/index"
    player_index(spark, base_dir, mode).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def index_from_buckets(spark: SparkSession, tables: PlayerTables, combine_results: DataFrame) -> DataFrame:
    """The full player index from bucketed tables: careers, biographies and draft rows are joined without a shuffle."""
    careers = spark.table(tables.careers).withColumnRenamed("gsis_id", "player_id")
    combine = ix.combine_first_per_key(ix.scoped_combine(combine_results))
    merged = ix.merge_sources(spark.table(tables.players), careers, spark.table(tables.draft), combine)
    return ix.inclusion_filter(ix.project_with_helpers(merged))


def index_from_buckets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bucket the player tables by id, build the index from them and return it as written."""
    sources = [read_table(spark, base_dir, name) for name in ("players", "season_stats", "draft_picks")]
    tables = bucket_players(*sources, buckets=int(spark.conf.get("spark.sql.shuffle.partitions")))
    index = cut_lineage(index_from_buckets(spark, tables, read_table(spark, base_dir, "combine_results")), "player_index")
    forget(spark, tables)
    return index


def inclusion_filter_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index players meeting any inclusion criterion (the full build's filter step)."""
    return player_index(spark, base_dir, "full")


def index_projection_unfiltered(spark: SparkSession, base_dir: str) -> DataFrame:
    """All merged players with the 39 columns and the draft helper columns, before filtering."""
    seasons = season_rollups(read_table(spark, base_dir, "season_stats"), "full")
    draft = ix.draft_projection(ix.scoped_draft(read_table(spark, base_dir, "draft_picks")))
    combine = ix.combine_first_per_key(ix.scoped_combine(read_table(spark, base_dir, "combine_results")))
    return ix.project_with_helpers(ix.merge_sources(read_table(spark, base_dir, "players"), seasons, draft, combine))


def inclusion_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every merged player with the inclusion verdict, for auditing the filter."""
    return index_projection_unfiltered(spark, base_dir).select("player_id", ix.inclusion_predicate().alias("included"))


CAREER_ROLLUP_SQL = """
SELECT player_id,
       count(season)::BIGINT AS career_seasons,
       coalesce(sum(games), 0)::BIGINT AS career_games,
       min(season) AS first_year, max(season) AS last_year,
       trunc(coalesce(sum(CASE WHEN isnan(passing_yards) THEN NULL ELSE passing_yards END), 0))::BIGINT AS career_passing_yards,
       trunc(coalesce(sum(CASE WHEN isnan(rushing_yards) THEN NULL ELSE rushing_yards END), 0))::BIGINT AS career_rushing_yards,
       trunc(coalesce(sum(CASE WHEN isnan(receiving_yards) THEN NULL ELSE receiving_yards END), 0))::BIGINT AS career_receiving_yards,
       coalesce(sum(passing_tds), 0)::BIGINT AS career_passing_tds,
       coalesce(sum(rushing_tds), 0)::BIGINT AS career_rushing_tds,
       coalesce(sum(receiving_tds), 0)::BIGINT AS career_receiving_tds,
       (coalesce(sum(passing_tds), 0) + coalesce(sum(rushing_tds), 0) + coalesce(sum(receiving_tds), 0))::BIGINT AS career_tds
FROM season_stats
WHERE season_type = 'REG' AND season BETWEEN 1970 AND 2023
GROUP BY player_id
"""

PLAYOFF_ROLLUP_SQL = """
SELECT player_id,
       coalesce(sum(games), 0)::BIGINT AS playoff_games,
       trunc(coalesce(sum(CASE WHEN isnan(passing_yards) THEN NULL ELSE passing_yards END), 0))::BIGINT AS playoff_passing_yards,
       trunc(coalesce(sum(CASE WHEN isnan(rushing_yards) THEN NULL ELSE rushing_yards END), 0))::BIGINT AS playoff_rushing_yards,
       trunc(coalesce(sum(CASE WHEN isnan(receiving_yards) THEN NULL ELSE receiving_yards END), 0))::BIGINT AS playoff_receiving_yards,
       coalesce(sum(passing_tds), 0)::BIGINT AS playoff_passing_tds,
       coalesce(sum(rushing_tds), 0)::BIGINT AS playoff_rushing_tds,
       coalesce(sum(receiving_tds), 0)::BIGINT AS playoff_receiving_tds,
       (coalesce(sum(passing_tds), 0) + coalesce(sum(rushing_tds), 0) + coalesce(sum(receiving_tds), 0))::BIGINT AS playoff_tds
FROM season_stats
WHERE season_type = 'POST' AND season BETWEEN 1970 AND 2023
GROUP BY player_id
"""

SCOPED_SOURCE_SCAN_SQL = """
SELECT * FROM season_stats WHERE season_type = 'REG' AND season BETWEEN 1970 AND 2023
"""

COMBINE_FIRST_PER_KEY_SQL = """
SELECT pfr_id, row_ord, season, ht, wt, forty, bench, vertical, broad_jump, cone, shuttle
FROM (SELECT *, row_number() OVER (PARTITION BY pfr_id ORDER BY row_ord) AS rn
      FROM combine_results WHERE pfr_id IS NOT NULL)
WHERE rn = 1
"""

DRAFT_HONORS_JOIN_SQL = """
SELECT p.gsis_id, d.season AS draft_season, d.pick AS draft_pick, d.probowls AS pro_bowls,
       d.allpro AS all_pros, d.hof AS hof, d.games AS draft_games
FROM players p LEFT JOIN draft_picks d ON p.gsis_id = d.gsis_id
"""

CAREER_GAMES_FALLBACK_SQL = """
WITH c AS (
  SELECT player_id, count(*) AS n, min(season) AS lo, max(season) AS hi, coalesce(sum(games), 0) AS g
  FROM season_stats WHERE season_type = 'REG' AND season BETWEEN 1970 AND 2023 GROUP BY player_id)
SELECT p.gsis_id AS player_id,
       coalesce(p.rookie_season, c.lo, d.season)::INTEGER AS first_year,
       coalesce(p.last_season, c.hi, d."to")::INTEGER AS last_year,
       coalesce(c.n, d.seasons_started, 0)::BIGINT AS career_seasons,
       coalesce(c.g, d.games, 0)::BIGINT AS total_career_games
FROM players p LEFT JOIN c ON p.gsis_id = c.player_id LEFT JOIN draft_picks d ON p.gsis_id = d.gsis_id
"""

TOUCHDOWN_TOTALS_SQL = """
SELECT gsis_id, season, pick,
       (coalesce(pass_tds, 0) + coalesce(rush_tds, 0) + coalesce(rec_tds, 0))::BIGINT AS total_tds
FROM draft_picks WHERE gsis_id IS NOT NULL
"""

SAMPLE_LIMIT_SQL = """
SELECT gsis_id, display_name, position FROM players ORDER BY gsis_id LIMIT 100
"""
