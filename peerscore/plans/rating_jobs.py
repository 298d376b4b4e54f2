"""Rating jobs: scout-grade consensus, percentile ratings, audits, exports and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.positions import position_group
from ..operators import ml
from ..operators import ratings as rt
from ..operators.index import combine_first_per_key
from ..operators.normalize import era_label
from ..operators.physical_tests import TESTS, predict_tests
from ..operators.season_rates import season_metrics
from ..session import cut_lineage, new_run_dir
from ..sources.tables import read_table
from .index_jobs import player_index


def scout_rating_consensus_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rt.scout_rating_consensus(read_table(spark, base_dir, "scout_ratings"))


def rating_scale_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rt.rating_scale(read_table(spark, base_dir, "players"))


def rating_histograms_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rt.rating_histograms(read_table(spark, base_dir, "scout_ratings"))


def era_fairness_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rt.era_fairness(read_table(spark, base_dir, "scout_ratings"), read_table(spark, base_dir, "players"))


def outlier_list_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rt.outlier_list(read_table(spark, base_dir, "scout_ratings"))


def era_normalize_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rt.era_normalize(read_table(spark, base_dir, "season_stats"), read_table(spark, base_dir, "players"))


def rating_fallback_job(spark: SparkSession, base_dir: str, only: DataFrame | None = None) -> DataFrame:
    """Ratings of all players, or of those in `only`, from their measures, tier by tier."""
    names = ("players", "season_stats", "combine_results", "draft_picks")
    metrics = cut_lineage(rt.player_metrics(*[read_table(spark, base_dir, name) for name in names]), "player_metrics")
    return rt.rating_fallback(metrics, read_table(spark, base_dir, "rating_recipes"), only)


def build_ratings_job(spark: SparkSession, base_dir: str, only: DataFrame | None = None) -> DataFrame:
    """Rate the attributes of every player, or of those in `only`, by recipe among all peers of era and position.

    The table is written and read back.
    """
    names = ("players", "season_stats", "combine_results", "draft_picks")
    tables = [read_table(spark, base_dir, name) for name in names]
    eras = tables[0].select(F.col("gsis_id").alias("player_id"), era_label(F.col("rookie_season")).alias("era"))
    metrics = cut_lineage(rt.player_metrics(*tables).join(eras, "player_id"), "player_metrics")
    return cut_lineage(rt.era_ratings(metrics, read_table(spark, base_dir, "rating_recipes"), F.col("era"), only=only), "ratings")


def season_metrics_job(spark: SparkSession, base_dir: str, only: DataFrame | None = None) -> DataFrame:
    """Every season's rates of each player, or of those in `only`, among all peers of the same era and position."""
    return season_metrics(read_table(spark, base_dir, "season_stats", nan_to_null_values=False), read_table(spark, base_dir, "players"), only)


def known_player_ranges_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether well-known players' consensus grades lie within the ranges expected of them."""
    consensus = rt.scout_rating_consensus(read_table(spark, base_dir, "scout_ratings"))
    return rt.known_player_ranges(consensus, read_table(spark, base_dir, "golden_players"), read_table(spark, base_dir, "players"))


# Measures that missing physical tests are predicted from: physique, the other tests and career statistics.
TEST_PREDICTORS = (
    "players.height", "players.weight", *(f"combine_results.{test}" for test in TESTS),
    "season_stats.career_games", "season_stats.career_rushing_yards", "season_stats.career_receiving_yards",
    "draft_picks.probowls", "draft_picks.def_solo_tackles", "draft_picks.def_sacks", "draft_picks.def_ints",
)


def predict_physical_tests(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Predictions of the physical tests that players with position, height and weight lack, and the error per test."""
    names = ("players", "season_stats", "combine_results", "draft_picks")
    metrics = rt.player_metrics(*[read_table(spark, base_dir, name) for name in names])
    measures = [F.col(f"`{m}`").alias(m.split(".")[1]) for m in TEST_PREDICTORS]
    known = metrics.select(F.col("player_id").alias("gsis_id"), "position_group", *measures)
    known = known.where("position_group IS NOT NULL AND height IS NOT NULL AND weight IS NOT NULL")
    return predict_tests(known, [m.split(".")[1] for m in TEST_PREDICTORS])


def impute_physical_tests_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every missing physical test, predicted; the error per test on held-out players is written beside the predictions."""
    predicted, errors = predict_physical_tests(spark, base_dir)
    folder = new_run_dir(spark, "physical_tests")
    errors.write.parquet(f"{folder}/errors")
    predicted.write.parquet(f"{folder}/predicted")
    return spark.read.parquet(f"{folder}/predicted")


def player_archetype_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Height and weight (biography) with forty, bench and vertical from the first physical test; complete rows only."""
    players = read_table(spark, base_dir, "players").where(F.col("pfr_id").isNotNull())
    first = combine_first_per_key(read_table(spark, base_dir, "combine_results"))
    j = players.join(first.select("pfr_id", "forty", "bench", "vertical"), "pfr_id")
    feats = j.select("gsis_id", position_group("position").alias("position_group"), "height", "weight", "forty", "bench", "vertical")
    return feats.dropna(subset=list(ml.ARCHETYPE_FEATURES))


def archetype_clusters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ml.archetype_clusters(player_archetype_features(spark, base_dir)).drop("trait")


# Rating adjustment per (archetype trait, attribute), in rating points; clamped to +-5.
ARCHETYPE_MODIFIERS = [
    ("fast", "speed", 3.0), ("fast", "elusiveness", 2.0), ("fast", "pursuit", 2.0),
    ("strong", "strength", 4.0), ("strong", "tackle", 2.0), ("strong", "pass_rush", 2.0),
    ("explosive", "release", 2.0), ("explosive", "ball_skills", 2.0), ("explosive", "coverage", 2.0),
    ("heavy", "run_block", 3.0), ("heavy", "pass_block", 3.0), ("heavy", "speed", -3.0),
]


def archetype_modifiers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scout consensus ratings adjusted by the trait of the player's archetype."""
    consensus = rt.scout_rating_consensus(read_table(spark, base_dir, "scout_ratings"))
    clusters = ml.archetype_clusters(player_archetype_features(spark, base_dir))
    clusters = clusters.select(F.col("gsis_id").alias("player_id"), F.col("trait").alias("archetype"))
    mods = spark.createDataFrame(ARCHETYPE_MODIFIERS, "archetype STRING, attribute_key STRING, modifier DOUBLE")
    return rt.archetype_modifiers(consensus, clusters, F.broadcast(mods))


# Export adapter: attribute -> field of the game format, with scale, clamp range and default.
EXPORT_FIELDS = {
    "awareness": "AWR", "ball_skills": "BSK", "carrying": "CAR", "catching": "CTH", "coverage": "COV", "elusiveness": "ELU",
    "kick_accuracy": "KAC", "kick_power": "KPW", "pass_block": "PBK", "pass_rush": "PRS", "pursuit": "PUR", "release": "RLS",
    "route_running": "RTE", "run_block": "RBK", "speed": "SPD", "strength": "STR", "tackle": "TAK", "throw_accuracy": "THA",
    "throw_power": "THP",
}
EXPORT_ADAPTER = [
    {"attribute_key": a, "field": f, "scale": 1.0, "lo": 40, "hi": 99, "default": 50 if a in ("speed", "strength", "awareness") else 45}
    for a, f in EXPORT_FIELDS.items()
]


def adapter_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    consensus = rt.scout_rating_consensus(read_table(spark, base_dir, "scout_ratings"))
    return rt.adapter_export(consensus, EXPORT_ADAPTER)


def impute_measurements_job(spark: SparkSession, base_dir: str) -> DataFrame:
    players = read_table(spark, base_dir, "players", nan_to_null_values=False).withColumn("position_group", position_group("position"))
    return ml.impute_weight_from_height(players.where(F.col("position_group").isNotNull()))


PREDICTION_FEATURES = [
    "height_in", "weight_lb", "forty_time", "bench_press", "vertical_jump", "draft_pick", "career_seasons",
    "total_career_games", "career_passing_yards", "career_rushing_yards", "career_receiving_yards",
    "career_tds", "def_solo_tackles", "def_sacks", "def_ints", "pro_bowls", "all_pros",
]


def rating_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One feature row per biography: the index columns (unfiltered, first draft row) plus the group."""
    from .index_jobs import index_projection_unfiltered

    idx = index_projection_unfiltered(spark, base_dir)
    per_player = idx.groupBy("player_id").agg(F.min(F.struct(*PREDICTION_FEATURES, "primary_pos")).alias("f"))
    return per_player.select(
        F.col("player_id").alias("gsis_id"),
        position_group(F.col("f.primary_pos")).alias("position_group"),
        # Trees split on a sentinel as well as on a missing flag; MLlib vectors reject NaN.
        *[F.coalesce(F.col(f"f.{c}").cast("double"), F.lit(-1.0)).alias(c) for c in PREDICTION_FEATURES],
    )


def rating_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    grades = rt.valid_grades(read_table(spark, base_dir, "scout_ratings"))
    return grades.groupBy(F.col("player_id").alias("gsis_id"), "attribute_key").agg(F.avg("rating").alias("label"))


def predict_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted grades for every player and attribute of its group that has no valid grade."""
    features = cut_lineage(rating_features(spark, base_dir), "features")
    labels = cut_lineage(rating_labels(spark, base_dir), "grades")
    model = ml.train_rating_model(labels, features, PREDICTION_FEATURES)
    group_attrs = labels.join(features.select("gsis_id", "position_group"), "gsis_id").select("position_group", "attribute_key").distinct()
    wanted = features.join(group_attrs, "position_group").join(labels.select("gsis_id", "attribute_key"), ["gsis_id", "attribute_key"], "left_anti")
    scored = model.transform(wanted)
    return scored.select("gsis_id", "attribute_key", ml.clamp_rating(F.col("prediction")).alias("predicted"))


def predict_ratings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return predict_ratings(spark, base_dir)


SCOUT_RATING_CONSENSUS_SQL = """
WITH v AS (SELECT *, lower(trim(grader)) AS g FROM scout_ratings WHERE rating BETWEEN 40 AND 99),
l AS (SELECT player_id, attribute_key, g, arg_max(rating, (graded_at, rating, rating_id)) AS rating
      FROM v GROUP BY player_id, attribute_key, g)
SELECT player_id, attribute_key, avg(rating)::DOUBLE AS rating, count(*)::BIGINT AS graders
FROM l GROUP BY player_id, attribute_key
"""

RATING_HISTOGRAMS_SQL = """
SELECT attribute_key, (rating // 10 * 10)::INTEGER AS bin, count(*)::BIGINT AS grades
FROM scout_ratings WHERE rating BETWEEN 40 AND 99 GROUP BY ALL
"""

ERA_FAIRNESS_SQL = """
WITH j AS (SELECT r.attribute_key, (p.rookie_season // 10 * 10)::INTEGER AS era, r.rating
           FROM scout_ratings r JOIN players p ON r.player_id = p.gsis_id
           WHERE r.rating BETWEEN 40 AND 99 AND p.rookie_season IS NOT NULL),
o AS (SELECT attribute_key, avg(rating) AS overall FROM j GROUP BY attribute_key)
SELECT j.attribute_key, j.era, avg(j.rating)::DOUBLE AS era_mean, o.overall::DOUBLE AS overall,
       abs(avg(j.rating) - o.overall) > 3 AS flagged
FROM j JOIN o USING (attribute_key) GROUP BY j.attribute_key, j.era, o.overall
"""

OUTLIER_LIST_SQL = """
WITH v AS (SELECT * FROM scout_ratings WHERE rating BETWEEN 40 AND 99),
s AS (SELECT attribute_key, avg(rating) AS m, stddev_pop(rating) AS sd FROM v GROUP BY attribute_key)
SELECT rating_id, attribute_key, rating, CASE WHEN sd > 0 THEN (rating - m) / sd END AS z
FROM v JOIN s USING (attribute_key)
ORDER BY abs(z) DESC NULLS LAST, rating_id LIMIT 100
"""

ERA_NORMALIZE_SQL = """
WITH r AS (SELECT DISTINCT * FROM season_stats WHERE season_type = 'REG' AND season BETWEEN 1970 AND 2023 AND games > 0),
j AS (SELECT r.player_id, r.season, r.recent_team, (r.season // 10 * 10)::INTEGER AS era,
             CASE WHEN p.position IN ('S','CB','SS','FS','SAF') THEN 'DB' WHEN p.position IN ('OLB','ILB','MLB') THEN 'LB'
                  WHEN p.position IN ('DE','DT','NT') THEN 'DL' WHEN p.position IN ('C','G','T','OG','OT') THEN 'OL'
                  WHEN p.position IN ('FB','HB') THEN 'RB' WHEN p.position = 'LS' THEN 'P' ELSE p.position END AS position_group,
             r.rushing_yards / r.games AS rate
      FROM r JOIN players p ON r.player_id = p.gsis_id
      WHERE r.rushing_yards IS NOT NULL AND NOT isnan(r.rushing_yards))
SELECT player_id, season, recent_team, era, position_group, rate,
       CASE WHEN stddev_pop(rate) OVER w > 0 THEN (rate - avg(rate) OVER w) / stddev_pop(rate) OVER w END AS z
FROM j WINDOW w AS (PARTITION BY era, position_group)
"""

IMPUTE_MEASUREMENTS_SQL = """
WITH g AS (SELECT gsis_id,
             CASE WHEN position IN ('S','CB','SS','FS','SAF') THEN 'DB' WHEN position IN ('OLB','ILB','MLB') THEN 'LB'
                  WHEN position IN ('DE','DT','NT') THEN 'DL' WHEN position IN ('C','G','T','OG','OT') THEN 'OL'
                  WHEN position IN ('FB','HB') THEN 'RB' WHEN position = 'LS' THEN 'P' ELSE position END AS position_group,
             CASE WHEN isnan(height) THEN NULL ELSE height END AS h,
             CASE WHEN isnan(weight) THEN NULL ELSE weight END AS w
           FROM players WHERE position IS NOT NULL),
f AS (SELECT position_group, regr_slope(w, h) AS b, regr_intercept(w, h) AS a, regr_count(w, h) AS k FROM g GROUP BY position_group)
SELECT g.gsis_id, g.position_group, CASE WHEN f.k >= 2 AND f.b IS NOT NULL THEN f.a + f.b * g.h END AS weight_filled
FROM g JOIN f USING (position_group) WHERE g.w IS NULL AND g.h IS NOT NULL
"""
