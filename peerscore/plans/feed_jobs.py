"""Feed jobs: normalization of player lists, statistics feed quality, ingestion and merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import normalize as nm
from ..operators import quality as qa
from ..schemas import SEASON_STATS
from ..session import new_run_dir
from ..sources.tables import read_table


def union_historical_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return nm.union_historical(read_table(spark, base_dir, "players"), read_table(spark, base_dir, "historical_players"))


def clean_names_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return nm.clean_names(read_table(spark, base_dir, "players"))


def position_mapping_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return nm.position_mapping_audit(read_table(spark, base_dir, "players"))


def era_buckets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return nm.era_buckets(read_table(spark, base_dir, "players"), read_table(spark, base_dir, "historical_players"))


def _raw_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "season_stats", nan_to_null_values=False)


def feed_quality_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.feed_quality_report(_raw_stats(spark, base_dir), read_table(spark, base_dir, "players"))


def orphan_stat_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.orphan_stat_rows(_raw_stats(spark, base_dir), read_table(spark, base_dir, "players"))


def duplicate_feed_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.duplicate_feed_rows(_raw_stats(spark, base_dir))


def table_constraints_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.table_constraints(read_table(spark, base_dir, "players", nan_to_null_values=False))


def ingest_season_stats(spark: SparkSession, base_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validate the statistics feed; write accepted rows partitioned by season type and season and the
    rejected rows, with a reason, to a quarantine table. Reruns overwrite both, never doubling rows.

    Returns (accepted, quarantined) read back from storage.
    """
    accepted, rejected = qa.split_accepted(_raw_stats(spark, base_dir))
    clean_path, quarantine_path = f"{out_dir}/season_stats", f"{out_dir}/quarantine"
    # A rebalance keeps a season's rows together but splits seasons too large for one task.
    (accepted.hint("rebalance", "season_type", "season").write.mode("overwrite")
     .partitionBy("season_type", "season").parquet(clean_path))
    rejected.write.mode("overwrite").parquet(quarantine_path)
    clean = spark.read.schema(SEASON_STATS).parquet(clean_path).select(*[f.name for f in SEASON_STATS.fields])
    return clean, spark.read.parquet(quarantine_path)


def ingest_season_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_season_stats(spark, base_dir, new_run_dir(spark, "ingest_season_stats"))[0]


def season_stats_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the deliveries as a checkpointed stream into a keyed table; return the final table."""
    from ..streaming import feeds

    run = new_run_dir(spark, "season_stats_merge")
    schema = feeds.merge_schema()
    feed = feeds.read_feed(spark, base_dir, "season_stats", SEASON_STATS)
    feeds.merge_stream(feed, f"{run}/table", f"{run}/checkpoint", schema)
    return feeds.read_keyed_table(spark, f"{run}/table", schema, list(qa.STAT_KEY), combine=qa.latest_per_key)


ERA_BUCKETS_SQL = """
SELECT gsis_id AS player_id, rookie_season AS first_year,
       CASE WHEN rookie_season IS NULL THEN NULL WHEN rookie_season < 1960 THEN 'Pioneer Era (Pre-1960)'
            ELSE CAST((rookie_season // 10) * 10 AS VARCHAR) || 's' END AS era
FROM players
UNION ALL
SELECT player_id, first_year,
       CASE WHEN first_year IS NULL THEN NULL WHEN first_year < 1960 THEN 'Pioneer Era (Pre-1960)'
            ELSE CAST((first_year // 10) * 10 AS VARCHAR) || 's' END
FROM historical_players
"""

UNION_HISTORICAL_SQL = """
SELECT gsis_id AS player_id, display_name AS full_name, position AS primary_pos, birth_date,
       CASE WHEN starts_with(gsis_id, 'HOF-') THEN 'historical' ELSE 'modern' END AS source FROM players
UNION ALL
SELECT player_id, full_name, primary_pos, birth_date,
       CASE WHEN starts_with(player_id, 'HOF-') THEN 'historical' ELSE 'modern' END FROM historical_players
"""

POSITION_MAPPING_AUDIT_SQL = """
SELECT position,
  CASE WHEN position IN ('S','CB','SS','FS','SAF') THEN 'DB' WHEN position IN ('OLB','ILB','MLB') THEN 'LB'
       WHEN position IN ('DE','DT','NT') THEN 'DL' WHEN position IN ('C','G','T','OG','OT') THEN 'OL'
       WHEN position IN ('FB','HB') THEN 'RB' WHEN position = 'LS' THEN 'P'
       WHEN position IN ('QB','RB','WR','TE','OL','DL','LB','DB','K','P') THEN position END AS mapped_to,
  count(*)::BIGINT AS rows
FROM players WHERE position IS NOT NULL GROUP BY position
"""

ORPHAN_STAT_ROWS_SQL = """
SELECT player_id, count(*)::BIGINT AS rows, min(season) AS first_season, max(season) AS last_season
FROM season_stats WHERE player_id NOT IN (SELECT gsis_id FROM players)
GROUP BY player_id
"""

DUPLICATE_FEED_ROWS_SQL = """
SELECT player_id, season, season_type, recent_team, loaded_at, count(*)::BIGINT AS copies
FROM season_stats
GROUP BY player_id, season_type, season, recent_team, games, passing_yards, rushing_yards, receiving_yards,
         passing_tds, rushing_tds, receiving_tds, loaded_at
HAVING count(*) > 1
"""

FEED_QUALITY_REPORT_SQL = """
WITH s AS (SELECT * FROM season_stats),
base AS (
  SELECT season, count(*) AS rows,
         count(*) FILTER (WHERE loaded_at > make_timestamptz(season + 2, 3, 1, 0, 0, 0, 'UTC')) AS late,
         count(*) FILTER (WHERE NOT (season_type IN ('REG', 'POST') AND season BETWEEN 1970 AND 2023)) AS out_of_scope,
         count(*) FILTER (WHERE player_id NOT IN (SELECT gsis_id FROM players)) AS orphans
  FROM s GROUP BY season),
d AS (SELECT season, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM s) GROUP BY season),
c AS (SELECT season, count(*) AS corrected_keys FROM (
        SELECT player_id, season, season_type, recent_team FROM s
        GROUP BY ALL HAVING count(DISTINCT loaded_at) > 1) GROUP BY season)
SELECT base.season, base.rows::BIGINT AS rows, (base.rows - d.distinct_rows)::BIGINT AS repeats,
       coalesce(c.corrected_keys, 0)::BIGINT AS corrected_keys, base.late::BIGINT AS late,
       base.out_of_scope::BIGINT AS out_of_scope, base.orphans::BIGINT AS orphans
FROM base JOIN d USING (season) LEFT JOIN c USING (season)
"""

TABLE_CONSTRAINTS_SQL = """
SELECT gsis_id, rule FROM (
  SELECT gsis_id, 'height_range' AS rule FROM players WHERE isnan(height) OR height NOT BETWEEN 60 AND 90
  UNION ALL SELECT gsis_id, 'weight_range' FROM players WHERE isnan(weight) OR weight NOT BETWEEN 140 AND 400
  UNION ALL SELECT gsis_id, 'season_order' FROM players WHERE rookie_season > last_season
  UNION ALL SELECT gsis_id, 'season_range' FROM players
            WHERE rookie_season NOT BETWEEN 1920 AND 2024 OR last_season NOT BETWEEN 1920 AND 2024
  UNION ALL SELECT gsis_id, 'position_enum' FROM players WHERE position IS NULL OR position NOT IN
            ('QB','RB','HB','FB','WR','TE','C','G','T','OG','OT','DE','DT','NT','OLB','ILB','MLB','LB',
             'CB','S','SS','FS','SAF','DB','K','P','LS')
  UNION ALL SELECT gsis_id, 'name_blank' FROM players WHERE display_name IS NULL OR trim(display_name) = '')
"""


def combine_height_inches(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Height text in inches with a status; rejected rows are written to a quarantine table."""
    from ..functions.measures import height_inches, height_status

    combine = read_table(spark, base_dir, "combine_results")
    parsed = combine.select("row_ord", "ht", height_inches("ht").alias("height_in"), height_status("ht").alias("status"))
    target = quarantine_dir or f"{new_run_dir(spark, 'combine_height')}/quarantine"
    parsed.where(F.col("status") == "rejected").write.mode("overwrite").parquet(target)
    return parsed


def combine_height_inches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return combine_height_inches(spark, base_dir)


COMBINE_HEIGHT_INCHES_SQL = """
WITH t AS (SELECT row_ord, ht, trim(ht) AS h FROM combine_results),
p AS (SELECT row_ord, ht,
        CASE WHEN regexp_full_match(h, '(\\d+)-(\\d+(\\.\\d+)?)')
               THEN CAST(regexp_extract(h, '^(\\d+)-', 1) AS DOUBLE) * 12 + CAST(regexp_extract(h, '-(\\d+(\\.\\d+)?)$', 1) AS DOUBLE)
             WHEN regexp_full_match(h, '(\\d+)''\\s*(\\d+(\\.\\d+)?)"')
               THEN CAST(regexp_extract(h, '^(\\d+)''', 1) AS DOUBLE) * 12 + CAST(regexp_extract(h, '''\\s*(\\d+(\\.\\d+)?)"$', 1) AS DOUBLE)
             WHEN regexp_full_match(h, '\\d+(\\.\\d+)?') THEN CAST(h AS DOUBLE) END AS v
      FROM t)
SELECT row_ord, ht, CASE WHEN v BETWEEN 60 AND 90 THEN v END AS height_in,
       CASE WHEN ht IS NULL THEN 'missing' WHEN v BETWEEN 60 AND 90 THEN 'ok' ELSE 'rejected' END AS status
FROM p
"""
