"""Ratings: scout-grade consensus, percentile-derived 40-99 ratings, audits and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import NEUTRAL_SCORE, RATING_RANGE, WHITE_SPACE
from ..functions.positions import position_group
from ..functions.sqltext import text
from .index import DRAFT_COLUMNS, combine_first_per_key
from .percentiles import Metric, cohort_percentiles
from .rollups import career_rollup, scoped_seasons


def valid_grades(ratings: DataFrame, lo: int = RATING_RANGE[0], hi: int = RATING_RANGE[1]) -> DataFrame:
    """Grades with a rating from lo to hi; the grader name is compared trimmed and lower case."""
    return ratings.where(F.col("rating").between(lo, hi)).withColumn("grader_key", F.lower(F.trim(F.col("grader"), F.lit(WHITE_SPACE))))


def latest_grade_per_grader(grades: DataFrame) -> DataFrame:
    """Each grader's latest grade per player and attribute (ties: the higher rating, then the higher id)."""
    return grades.groupBy("player_id", "attribute_key", "grader_key").agg(
        F.max_by(
            F.struct("rating", "graded_at", "rating_id"),
            F.struct("graded_at", "rating", "rating_id"),
        ).alias("g")
    ).select("player_id", "attribute_key", "grader_key", "g.*")


def scout_rating_consensus(ratings: DataFrame) -> DataFrame:
    """Mean of each grader's latest valid grade, per player and attribute, with the grader count."""
    latest = latest_grade_per_grader(valid_grades(ratings))
    return latest.groupBy("player_id", "attribute_key").agg(
        F.avg("rating").alias("rating"), F.count(F.lit(1)).alias("graders")
    )


def rating_from_percentile(pct: F.Column, lo: int = RATING_RANGE[0], hi: int = RATING_RANGE[1]) -> F.Column:
    """lo + pct / 100 * (hi - lo), rounded half up to an integer."""
    return F.floor(F.lit(float(lo)) + pct / 100.0 * (hi - lo) + 0.5).cast("int")


def rating_scale(players: DataFrame, lo: int = RATING_RANGE[0], hi: int = RATING_RANGE[1]) -> DataFrame:
    """Height and weight percentiles within the position group, as 40-99 ratings in long form."""
    cohorted = players.withColumn("position_group", position_group("position"))
    long = cohort_percentiles(cohorted, ["gsis_id"], "position_group", [Metric("height", "height"), Metric("weight", "weight")])
    return long.select(
        "gsis_id",
        F.col("attribute").alias("attribute_key"),
        F.col("pct").alias("percentile"),
        rating_from_percentile(F.col("pct"), lo, hi).alias("rating"),
    )


def rating_histograms(ratings: DataFrame, width: int = 10) -> DataFrame:
    """Valid grades per attribute in ten-point bins labelled by their lower bound."""
    lo, _hi = RATING_RANGE
    grades = valid_grades(ratings)
    bin_lo = (F.floor(F.col("rating") / width) * width).cast("int")
    return grades.groupBy("attribute_key", bin_lo.alias("bin")).agg(F.count(F.lit(1)).alias("grades")).where(F.col("bin") >= lo)


def player_metrics(players: DataFrame, season_stats: DataFrame, combine: DataFrame, draft: DataFrame) -> DataFrame:
    """One row per player with every measure a rating can be made from, as columns named ``table.measure``.

    Physical tests come from the first delivered row; of repeated draft rows the
    greatest value of each measure counts; careers are regular-season totals.
    """

    def measures(df: DataFrame, table: str, key: str) -> DataFrame:
        rest = [c for c in df.columns if c not in ("gsis_id", key)]
        return df.select(F.col(key).alias("player_id"), *[F.col(c).alias(f"{table}.{c}") for c in rest])

    tests = combine_first_per_key(combine).select("pfr_id", "forty", "bench", "vertical", "broad_jump", "cone", "shuttle")
    tested = players.select("gsis_id", "pfr_id").join(tests, "pfr_id").drop("pfr_id")
    counts = [c for c in DRAFT_COLUMNS if c in ("probowls", "allpro", "games", "seasons_started") or c.startswith(("pass_", "rush_", "rec_", "def_"))]
    drafted = draft.where("gsis_id IS NOT NULL").groupBy("gsis_id").agg(*[F.max(c).alias(c) for c in counts])
    body = measures(players.select("gsis_id", "height", "weight"), "players", "gsis_id")
    groups = players.select(F.col("gsis_id").alias("player_id"), position_group("position").alias("position_group"))
    return (
        groups.join(body, "player_id")
        .join(measures(career_rollup(scoped_seasons(season_stats)), "season_stats", "player_id"), "player_id", "left")
        .join(measures(tested, "combine_results", "gsis_id"), "player_id", "left")
        .join(measures(drafted, "draft_picks", "gsis_id"), "player_id", "left")
    )


def _recipe_tiers(metrics: DataFrame, recipes: DataFrame, era: F.Column, name: str, only: DataFrame | None) -> DataFrame:
    """For every attribute that a player's group has recipes for, the lowest tier of which the player has a measure.

    Columns: player_id, position_group, attribute_key and the struct b, null
    without any measure: tier, metrics (their names, sorted) and the weighted
    mean of their percentiles among peers of the same group and `era` as
    points / whole, in exact hundredths. `name` is how a recipe's measure is listed.
    With `only`, a table of player_id, the others are peers but have no rows.
    """
    measure = F.concat_ws(".", "metric_table", "metric")
    steps = recipes.select("position_group", "attribute_key", "tier", "weight", "lower_is_better", measure.alias("metric"), F.expr(name).alias("listed"))
    steps = steps.distinct().where(F.col("metric").isin(metrics.columns))
    # At most two directions of each measure per position group.
    ranked = steps.select("position_group", "metric", "lower_is_better").distinct().collect()
    rated = metrics if only is None else metrics.join(only, "player_id", "left_semi")
    slots = rated.select("player_id", "position_group").join(recipes.select("position_group", "attribute_key").distinct(), "position_group")

    def label(metric: str, lower: bool) -> str:
        return f"{metric} {'down' if lower else 'up'}"

    by_group: dict[str, list[str]] = {}
    for r in ranked:
        by_group.setdefault(r.position_group, []).append(text(label(r.metric, r.lower_is_better)))
    if not by_group:
        return slots.withColumn("b", F.expr("CAST(NULL AS struct<tier: int, points: bigint, whole: bigint, metrics: array<string>>)"))
    # An era's label has no bar, so the group is all that follows the first one.
    cohorted = metrics.where("position_group IS NOT NULL").withColumn("cohort", F.concat(F.coalesce(era, F.lit("")), F.lit("|"), "position_group"))
    group = "substring(_cohort, instr(_cohort, '|') + 1)"
    pairs = " OR ".join(f"({group} = {text(g)} AND attribute IN ({', '.join(sorted(m))}))" for g, m in sorted(by_group.items()))
    directions = sorted({(r.metric, r.lower_is_better) for r in ranked})
    pct = cohort_percentiles(cohorted, ["player_id"], "cohort", [Metric(label(m, low), m, not low) for m, low in directions], long_filter=pairs, only=only)
    pct = pct.where("value IS NOT NULL").withColumn("position_group", F.expr(group.replace("_cohort", "cohort")))
    wanted = steps.withColumn("attribute", F.concat("metric", F.when(F.col("lower_is_better"), " down").otherwise(" up")))
    # Both aggregates below group within a player, so the rows move once.
    found = pct.join(wanted, ["position_group", "attribute"]).repartition("player_id")
    tiers = found.groupBy("player_id", "attribute_key", "tier").agg(
        F.sum(F.col("weight") * F.col("points")).alias("points"),
        (F.sum("weight") * F.max("cohort_n")).alias("whole"),
        F.sort_array(F.collect_list("listed")).alias("metrics"),
    )
    best = tiers.groupBy("player_id", "attribute_key").agg(F.min_by(F.struct("tier", "points", "whole", "metrics"), "tier").alias("b"))
    return slots.join(best, ["player_id", "attribute_key"], "left")


def _recipe_rating(lo: int = RATING_RANGE[0], hi: int = RATING_RANGE[1], neutral: int = NEUTRAL_SCORE) -> F.Column:
    """The rating of b's percentile, exactly rounded half up; the neutral one's where b is null."""
    points, whole = F.coalesce("b.points", F.lit(neutral)), F.coalesce("b.whole", F.lit(1))
    return (F.lit(lo) + F.floor((2 * (hi - lo) * points + 100 * whole) / (200 * whole))).cast("int")


def rating_fallback(metrics: DataFrame, recipes: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """One rating per player and attribute that ``recipes`` has for the player's position group.

    Tiers are tried in order, the direct measure first: the first tier of which
    the player has a measure counts, as the weighted mean of the percentiles of
    those measures among the position group. ``source_tier`` and
    ``metrics_used`` tell what was used. Without any measure the rating is that
    of the neutral percentile, and the tier is NULL. Players of other groups
    have no row. With `only`, a table of player_id, just these players are rated,
    among all their peers.
    """
    return _recipe_tiers(metrics, recipes, F.lit(""), "concat_ws('.', metric_table, metric)", only).select(
        "player_id", "position_group", "attribute_key",
        F.col("b.tier").alias("source_tier"),
        _recipe_rating().alias("rating"),
        F.coalesce("b.metrics", F.array().cast("array<string>")).alias("metrics_used"),
    )


def era_ratings(metrics: DataFrame, recipes: DataFrame, era: F.Column, no_tier: int = 4, only: DataFrame | None = None) -> DataFrame:
    """`rating_fallback` among peers of the same position group and `era`, with the percentile behind each rating.

    Players of an unknown era are peers of each other. Without any measure the
    tier is `no_tier` and the percentile neutral.
    """
    return _recipe_tiers(metrics, recipes, era, "metric", only).select(
        "player_id", "attribute_key",
        _recipe_rating().alias("value"),
        F.coalesce(F.col("b.points") / F.col("b.whole"), F.lit(float(NEUTRAL_SCORE))).alias("percentile"),
        F.coalesce("b.tier", F.lit(no_tier)).cast("int").alias("source_tier"),
        F.coalesce("b.metrics", F.array().cast("array<string>")).alias("metrics_used"),
    )


def roster_ratings(consensus: DataFrame, fallback: DataFrame, attributes: tuple[str, ...]) -> DataFrame:
    """One row per player with a column per attribute: the scouts' consensus, rounded half up, else the fallback rating."""
    scouts = consensus.select("player_id", "attribute_key", F.floor(F.col("rating") + 0.5).cast("int").alias("rating"), F.lit(0).alias("rank"))
    both = scouts.union(fallback.select("player_id", "attribute_key", "rating", F.lit(1)))
    return both.groupBy("player_id").pivot("attribute_key", list(attributes)).agg(F.min_by("rating", "rank"))


def known_player_ranges(ratings: DataFrame, expected: DataFrame, players: DataFrame) -> DataFrame:
    """One row per expected range (player_id, attribute_key, min_rating, max_rating), with the player's name, rating and status.

    status is 'within', 'below' or 'above', both ends of a range included, or
    'not rated'. A null end is no bound.
    """
    names = players.select(F.col("gsis_id").alias("player_id"), F.col("display_name").alias("full_name"))
    # The ranges are a hand-made list, the ratings grow with the players.
    joined = ratings.select("player_id", "attribute_key", "rating").join(expected, ["player_id", "attribute_key"], "right").join(names, "player_id", "left")
    status = F.when(F.col("rating").isNull(), "not rated").when(F.col("rating") < F.col("min_rating"), "below").when(F.col("rating") > F.col("max_rating"), "above")
    return joined.select("player_id", "full_name", "attribute_key", "rating", "min_rating", "max_rating", status.otherwise("within").alias("status"))


def era_fairness(ratings: DataFrame, players: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Era means of each attribute against its all-era mean; flagged when more than ``threshold`` apart.

    Sums and counts are aggregated per (attribute, era) first; the all-era mean is
    then derived from those few rows, so no window runs over grades.
    """
    eras = players.select(F.col("gsis_id").alias("player_id"), (F.floor(F.col("rookie_season") / 10) * 10).cast("int").alias("era"))
    joined = valid_grades(ratings).join(eras, "player_id").where(F.col("era").isNotNull())
    per_era = joined.groupBy("attribute_key", "era").agg(F.sum("rating").alias("_s"), F.count(F.lit(1)).alias("_n"))
    overall = per_era.groupBy("attribute_key").agg((F.sum("_s") / F.sum("_n")).alias("overall"))
    return per_era.join(overall, "attribute_key").select(
        "attribute_key",
        "era",
        (F.col("_s") / F.col("_n")).alias("era_mean"),
        "overall",
        (F.abs(F.col("_s") / F.col("_n") - F.col("overall")) > threshold).alias("flagged"),
    )


def grade_zscores(ratings: DataFrame) -> DataFrame:
    """Valid grades with their z-score within the attribute (population deviation)."""
    grades = valid_grades(ratings)
    stats = grades.groupBy("attribute_key").agg(F.avg("rating").alias("_mean"), F.stddev_pop("rating").alias("_sd"))
    return grades.join(stats, "attribute_key").withColumn(
        "z", F.when(F.col("_sd") > 0, (F.col("rating") - F.col("_mean")) / F.col("_sd"))
    )


def outlier_list(ratings: DataFrame, k: int = 100) -> DataFrame:
    """The k grades with the largest absolute z-score (ties by rating_id); a top-k, not a full sort."""
    z = grade_zscores(ratings)
    return z.orderBy(F.abs(F.col("z")).desc_nulls_last(), F.col("rating_id").asc()).limit(k).select(
        "rating_id", "attribute_key", "rating", "z"
    )


def era_normalize(stats: DataFrame, players: DataFrame) -> DataFrame:
    """Per-season rushing rate as a z-score within (era decade, position group).

    The mean and deviation per (era, group) come from a grouped aggregate joined
    back, rather than a window partitioned by group, so no task holds a whole group.
    """
    lo, hi = 1970, 2023
    rows = (
        stats.where((F.col("season_type") == "REG") & F.col("season").between(lo, hi) & (F.col("games") > 0))
        .distinct()
        .where(F.col("rushing_yards").isNotNull())
    )
    groups = players.select(F.col("gsis_id").alias("player_id"), position_group("position").alias("position_group"))
    rated = rows.join(groups, "player_id").select(
        "player_id", "season", "recent_team",
        (F.floor(F.col("season") / 10) * 10).cast("int").alias("era"),
        "position_group",
        (F.col("rushing_yards") / F.col("games")).alias("rate"),
    )
    stats_by = rated.groupBy("era", "position_group").agg(F.avg("rate").alias("_m"), F.stddev_pop("rate").alias("_sd"))
    # A biography without a position forms its own (NULL) group.
    joined = rated.join(
        stats_by.withColumnsRenamed({"era": "_era", "position_group": "_grp"}),
        (F.col("era") == F.col("_era")) & F.col("position_group").eqNullSafe(F.col("_grp")),
        "left",
    )
    return joined.select(
        "player_id", "season", "recent_team", "era", "position_group", "rate",
        F.when(F.col("_sd") > 0, (F.col("rate") - F.col("_m")) / F.col("_sd")).alias("z"),
    )


def archetype_modifiers(ratings: DataFrame, archetypes: DataFrame, modifiers: DataFrame, limit: float = 5.0) -> DataFrame:
    """Ratings adjusted by (archetype, attribute) modifiers, each adjustment clamped to +-limit and the rating to 40-99."""
    lo, hi = RATING_RANGE
    joined = ratings.join(archetypes, "player_id", "left").join(modifiers, ["archetype", "attribute_key"], "left")
    delta = F.greatest(F.lit(-limit), F.least(F.lit(limit), F.coalesce(F.col("modifier"), F.lit(0.0))))
    return joined.select(
        "player_id", "attribute_key", "archetype",
        F.col("rating").alias("base_rating"),
        delta.alias("adjustment"),
        F.greatest(F.lit(float(lo)), F.least(F.lit(float(hi)), F.col("rating") + delta)).alias("rating"),
    )


def adapter_export(ratings: DataFrame, spec: list[dict]) -> DataFrame:
    """Declarative export: rename, scale, clamp and default each attribute, then pivot to one row per player.

    ``spec`` is the adapter definition: a list of {attribute_key, field, scale,
    lo, hi, default}. Fields are pivoted over the spec's explicit field list, so
    the pivot needs no extra job to discover them; a player without a grade
    for a field gets the field's default, also one whose grades the spec does not list.
    """
    spark = ratings.sparkSession
    spec_df = spark.createDataFrame(
        [(s["attribute_key"], s["field"], float(s["scale"]), float(s["lo"]), float(s["hi"]), float(s["default"])) for s in spec],
        "attribute_key STRING, field STRING, scale DOUBLE, lo DOUBLE, hi DOUBLE, default DOUBLE",
    )
    fields = sorted({s["field"] for s in spec})
    defaults = {s["field"]: float(s["default"]) for s in spec}
    # The adapter spec is a small fixed table.
    mapped = ratings.join(F.broadcast(spec_df), "attribute_key", "left")
    value = F.greatest(F.col("lo"), F.least(F.col("hi"), F.round(F.col("rating") * F.col("scale"))))
    wide = mapped.groupBy("player_id").pivot("field", fields).agg(F.first(value))
    return wide.select("player_id", *[F.coalesce(F.col(f), F.lit(defaults[f])).alias(f) for f in fields])
