"""Scoring jobs: cohort percentiles, weighted scores, overrides and the score table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import HISTORICAL_ID_PREFIX, MIN_COHORT, MIN_GAMES, POSITION_WEIGHTS, UNDRAFTED_PICK, UNDRAFTED_SCORE
from ..functions.positions import position_group
from ..functions.sqltext import aggregate_sql, ident, select_sql
from ..operators import overrides as ov
from ..operators import scoring as sc
from ..operators.index import build_player_index
from ..operators.percentiles import Metric, cohort_percentiles, probe_percentiles
from ..operators.rescoring import ScoredPopulation, rescore_population, score_population
from ..schemas import PLAYER_INDEX, SCORES
from ..session import cut_lineage, new_run_dir
from ..sources import curation
from ..sources.tables import read_table
from .index_jobs import player_index


def position_normalize_job(spark: SparkSession, base_dir: str) -> DataFrame:
    players = read_table(spark, base_dir, "players")
    return players.select("gsis_id", "position", position_group("position").alias("position_group"))


def cohort_size_gate_job(spark: SparkSession, base_dir: str, min_size: int = MIN_COHORT) -> DataFrame:
    players = read_table(spark, base_dir, "players").select("gsis_id", position_group("position").alias("position_group"))
    return sc.cohort_size_gate(players, "position_group", min_size).select("gsis_id", "position_group")


def min_games_filter_job(spark: SparkSession, base_dir: str, min_games: int = MIN_GAMES) -> DataFrame:
    hist = read_table(spark, base_dir, "historical_players")
    return sc.min_games_filter(hist, min_games).select("player_id", "total_career_games")


def _players_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    players = read_table(spark, base_dir, "players")
    return players.withColumn("position_group", position_group("position")).where(F.col("position_group").isNotNull())


def cohort_percentile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Height percentile of each player within the position group."""
    long = cohort_percentiles(_players_cohort(spark, base_dir), ["gsis_id"], "position_group", [Metric("height", "height")])
    return long.select("gsis_id", "position_group", F.col("pct").alias("height_pct"))


def draft_pick_score_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draft pick score within the position group: NULL counts as undrafted (999), which scores 10."""
    metric = Metric("draft_pick", "draft_pick", False, fill=UNDRAFTED_PICK, fixed=((UNDRAFTED_PICK, UNDRAFTED_SCORE),))
    long = cohort_percentiles(_players_cohort(spark, base_dir), ["gsis_id"], "position_group", [metric])
    return long.select("gsis_id", "position_group", F.col("pct").alias("pick_score"))


def forty_time_percentile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forty-yard time percentile within the normalized combine position; lower is better."""
    combine = read_table(spark, base_dir, "combine_results").withColumn("position_group", position_group("pos"))
    long = cohort_percentiles(combine, ["row_ord"], "position_group", [Metric("forty_time", "forty", False)])
    return long.select("row_ord", "position_group", F.col("pct").alias("forty_pct"))


def probe_percentile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Historical players' heights scored against modern players of their position group."""
    population = _players_cohort(spark, base_dir).select("position_group", "height")
    probes = read_table(spark, base_dir, "historical_players").withColumn("position_group", position_group("primary_pos"))
    out = probe_percentiles(population, probes, "position_group", "height", ["player_id"], "height_in")
    return out.select("player_id", "position_group", F.col("pct").alias("height_pct"))


def historical_index_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Historical players in index layout, one row per id (the latest delivered row wins)."""
    hist = read_table(spark, base_dir, "historical_players")
    fields = ", ".join(ident(f.name) for f in PLAYER_INDEX.fields)
    latest = aggregate_sql(hist, ["player_id"], [f"max_by(struct({fields}), row_ord) AS r"])
    return select_sql(latest, ["r.*"])


def scoring_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Modern index plus historical players: the population the scoring job ranks."""
    return player_index(spark, base_dir, "full").unionByName(historical_index_rows(spark, base_dir))


def attribute_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All 24 attribute percentiles and the Hall of Fame flag per index row with a position (long form)."""
    cohorted = sc.scoring_input(player_index(spark, base_dir, "full"), 0, 1, materialize=True)
    keyed = cohorted.withColumn("_row", sc.row_key([c for c in cohorted.columns if c != "position"]))
    long = sc.attribute_scores(keyed, ["_row", "player_id"], "position")
    return long.select("player_id", F.col("position").alias("position_group"), "attribute", "value", F.col("pct").alias("score"))


def weighted_score_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Computed legend scores of the modern index (no overrides)."""
    cohorted = sc.scoring_input(player_index(spark, base_dir, "full"), materialize=True)
    return sc.weighted_scores(cohorted)


def curated_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return curation.entries(curation.documents(curation.parse_curation_files(read_table(spark, base_dir, "curation_files"))))


def score_table(
    index: DataFrame,
    ents: DataFrame,
    historical: DataFrame,
    min_games: int = MIN_GAMES,
    min_cohort: int = MIN_COHORT,
    weights: dict[str, dict[str, float]] = POSITION_WEIGHTS,
) -> DataFrame:
    """The whole scoring step over an index: computed scores, overrides, unmatched curated entries."""
    population = sc.scoring_input(index, min_games, min_cohort, materialize=True)
    return with_overrides(sc.weighted_scores(population, weights=weights), population, ents, historical)


def with_overrides(computed: DataFrame, population: DataFrame, ents: DataFrame, historical: DataFrame) -> DataFrame:
    """The score table of computed scores: overrides applied, curated entries without a player in `population` appended."""
    manual = cut_lineage(ov.manual_overrides(ents), "curated")
    scored = ov.apply_overrides(computed.drop("profile"), manual, ov.historical_lookup(historical))
    # Every row of the population is scored, so its ids tell which entries are unmatched.
    return scored.unionByName(ov.unmatched_overrides(manual, population)).select(*[f.name for f in SCORES.fields])


def populations_around(
    spark: SparkSession, base_dir: str, since: str, weights: dict[str, dict[str, float]] = POSITION_WEIGHTS
) -> tuple[ScoredPopulation, ScoredPopulation]:
    """Modern and historical players scored without the statistics delivered from `since` on, then brought up to date with these.

    The second index is built only for players with such deliveries.
    """
    players, stats, draft, combine = (read_table(spark, base_dir, t) for t in ("players", "season_stats", "draft_picks", "combine_results"))
    earlier = F.coalesce(F.col("loaded_at") < F.lit(since).cast("timestamp"), F.lit(False))
    historical = historical_index_rows(spark, base_dir)
    before = build_player_index(players, stats.where(earlier), draft, combine).unionByName(historical)
    old = score_population(before, new_run_dir(spark, "scored"), weights)
    delivered = cut_lineage(stats.where(~earlier).select("player_id").distinct(), "delivered_players")
    theirs = players.join(delivered, players["gsis_id"] == delivered["player_id"], "left_semi")
    after = build_player_index(theirs, stats.join(delivered, "player_id", "left_semi"), draft, combine).unionByName(historical)
    return old, rescore_population(old, delivered, after, new_run_dir(spark, "scored"), weights)


def rescore_deliveries_job(spark: SparkSession, base_dir: str, since: str = "2023-01-01 00:00:00 UTC") -> DataFrame:
    """The score table after the deliveries from `since` on: only positions that these touch are ranked again."""
    scored = populations_around(spark, base_dir, since)[1]
    # Players of positions too small to be scored are no part of the score table.
    ranked = scored.scores.select("player_id").distinct()
    table = with_overrides(scored.scores, ranked, curated_entries(spark, base_dir), read_table(spark, base_dir, "historical_players"))
    return cut_lineage(table, "scores")


def score_players_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the built index and the historical players; write the score table and return it read back."""
    scores = score_table(
        scoring_index(spark, base_dir),
        curated_entries(spark, base_dir),
        read_table(spark, base_dir, "historical_players"),
    )
    return cut_lineage(scores, "scores")


def position_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every player at each position played, with the weights of `score_weights`; the table is written and read back."""
    weights = sc.position_weights(read_table(spark, base_dir, "score_weights"))
    return cut_lineage(sc.position_scores(scoring_index(spark, base_dir), read_table(spark, base_dir, "rosters"), weights), "position_scores")


def override_precedence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Computed scores with curated and historical overrides applied (no appended entries)."""
    computed = sc.weighted_scores(sc.scoring_input(scoring_index(spark, base_dir), materialize=True)).drop("profile")
    manual = ov.manual_overrides(curated_entries(spark, base_dir))
    hist = ov.historical_lookup(read_table(spark, base_dir, "historical_players"))
    return ov.apply_overrides(computed, manual, hist)


def unmatched_overrides_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated entries whose player is not among the scored results, as appended score rows."""
    population = sc.scoring_input(scoring_index(spark, base_dir), materialize=True)
    return ov.unmatched_overrides(ov.manual_overrides(curated_entries(spark, base_dir)), population)


def historical_lookup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ov.historical_lookup(read_table(spark, base_dir, "historical_players"))


def is_historical(player_id: F.Column) -> F.Column:
    return player_id.startswith(HISTORICAL_ID_PREFIX)


POSITION_NORMALIZE_SQL = """
SELECT gsis_id, position,
  CASE WHEN position IN ('S','CB','SS','FS','SAF') THEN 'DB'
       WHEN position IN ('OLB','ILB','MLB') THEN 'LB'
       WHEN position IN ('DE','DT','NT') THEN 'DL'
       WHEN position IN ('C','G','T','OG','OT') THEN 'OL'
       WHEN position IN ('FB','HB') THEN 'RB'
       WHEN position = 'LS' THEN 'P'
       ELSE position END AS position_group
FROM players
"""

_GROUP = """CASE WHEN {c} IN ('S','CB','SS','FS','SAF') THEN 'DB' WHEN {c} IN ('OLB','ILB','MLB') THEN 'LB'
       WHEN {c} IN ('DE','DT','NT') THEN 'DL' WHEN {c} IN ('C','G','T','OG','OT') THEN 'OL'
       WHEN {c} IN ('FB','HB') THEN 'RB' WHEN {c} = 'LS' THEN 'P' ELSE {c} END"""

COHORT_SIZE_GATE_SQL = f"""
WITH g AS (SELECT gsis_id, {_GROUP.format(c='position')} AS position_group FROM players WHERE position IS NOT NULL)
SELECT gsis_id, position_group FROM g
WHERE position_group IN (SELECT position_group FROM g GROUP BY 1 HAVING count(*) >= 3)
"""

MIN_GAMES_FILTER_SQL = """
SELECT player_id, total_career_games FROM historical_players WHERE total_career_games >= 16
"""

COHORT_PERCENTILE_SQL = f"""
WITH g AS (SELECT gsis_id, {_GROUP.format(c='position')} AS position_group,
                  CASE WHEN isnan(height) THEN NULL ELSE height END AS h
           FROM players WHERE position IS NOT NULL)
SELECT a.gsis_id, a.position_group,
       CASE WHEN a.h IS NULL THEN 50.0
            ELSE 100.0 * (SELECT count(*) FROM g b WHERE b.position_group = a.position_group AND b.h < a.h)
                 / (SELECT count(*) FROM g b WHERE b.position_group = a.position_group) END AS height_pct
FROM g a
"""

DRAFT_PICK_SCORE_SQL = f"""
WITH g AS (SELECT gsis_id, {_GROUP.format(c='position')} AS position_group, coalesce(draft_pick, 999) AS p
           FROM players WHERE position IS NOT NULL)
SELECT a.gsis_id, a.position_group,
       CASE WHEN a.p = 999 THEN 10.0
            ELSE 100.0 * (SELECT count(*) FROM g b WHERE b.position_group = a.position_group AND b.p > a.p)
                 / (SELECT count(*) FROM g b WHERE b.position_group = a.position_group) END AS pick_score
FROM g a
"""

FORTY_TIME_PERCENTILE_SQL = f"""
WITH g AS (SELECT row_ord, {_GROUP.format(c='pos')} AS position_group,
                  CASE WHEN isnan(forty) THEN NULL ELSE forty END AS f
           FROM combine_results)
SELECT a.row_ord, a.position_group,
       CASE WHEN a.f IS NULL THEN 50.0
            ELSE 100.0 * (SELECT count(*) FROM g b WHERE b.position_group = a.position_group AND b.f > a.f)
                 / (SELECT count(*) FROM g b WHERE b.position_group = a.position_group) END AS forty_pct
FROM g a
"""

PROBE_PERCENTILE_SQL = f"""
WITH pop AS (SELECT {_GROUP.format(c='position')} AS position_group,
                    CASE WHEN isnan(height) THEN NULL ELSE height END AS h
             FROM players WHERE position IS NOT NULL),
     probe AS (SELECT player_id, {_GROUP.format(c='primary_pos')} AS position_group,
                      CASE WHEN isnan(height_in) THEN NULL ELSE height_in END AS h
               FROM historical_players)
SELECT a.player_id, a.position_group,
       CASE WHEN a.h IS NULL OR (SELECT count(*) FROM pop b WHERE b.position_group = a.position_group) = 0 THEN 50.0
            ELSE 100.0 * (SELECT count(*) FROM pop b WHERE b.position_group = a.position_group AND b.h < a.h)
                 / (SELECT count(*) FROM pop b WHERE b.position_group = a.position_group) END AS height_pct
FROM probe a
"""

HISTORICAL_LOOKUP_SQL = """
SELECT player_id, arg_max(full_name, row_ord) AS full_name FROM historical_players GROUP BY player_id
"""
