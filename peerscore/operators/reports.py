"""Reports over a player index and a score table, each one DataFrame (one pass per report)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COVERAGE_STATISTICS = (
    "career_passing_yards", "career_rushing_yards", "career_receiving_yards",
    "def_solo_tackles", "def_sacks", "def_ints",
)


def index_summary(index: DataFrame) -> DataFrame:
    """Nine headline counts in one aggregation; NULL compares false and repeated ids count each row."""
    return index.agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(F.col("total_career_games") > 10).alias("over_10_games"),
        F.count_if(F.col("pro_bowls") > 0).alias("with_pro_bowl"),
        F.count_if(F.col("career_tds") > 0).alias("with_tds"),
        F.count_if(F.col("playoff_games") > 0).alias("with_playoffs"),
        F.count_if(F.col("playoff_tds") > 0).alias("with_playoff_tds"),
        F.count_if((F.col("def_solo_tackles") > 0) | (F.col("def_sacks") > 0) | (F.col("def_ints") > 0)).alias("with_defense"),
        F.count_if(F.col("forty_time").isNotNull()).alias("with_forty"),
        F.count_if(F.col("hof_flag")).alias("hall_of_fame"),
    ).select(*[F.col(c).cast("bigint").alias(c) for c in (
        "players", "over_10_games", "with_pro_bowl", "with_tds", "with_playoffs",
        "with_playoff_tds", "with_defense", "with_forty", "hall_of_fame")])


def stat_coverage(index: DataFrame, statistics=COVERAGE_STATISTICS) -> DataFrame:
    """Players with a positive value per statistic: one aggregation, then unpivoted (zero counts kept)."""
    wide = index.agg(*[F.count_if(F.col(c) > 0).cast("bigint").alias(c) for c in statistics])
    return wide.unpivot([], list(statistics), "statistic", "players")


def index_quality_profile(index: DataFrame) -> DataFrame:
    """Missing names and positions (blank strings are not missing) and the year span."""
    return index.agg(
        F.count_if(F.col("full_name").isNull()).cast("bigint").alias("missing_names"),
        F.count_if(F.col("primary_pos").isNull()).cast("bigint").alias("missing_positions"),
        F.min("first_year").cast("int").alias("min_first_year"),
        F.max("last_year").cast("int").alias("max_last_year"),
    )


def top_positions(df: DataFrame, column: str = "position", k: int = 15) -> DataFrame:
    """The k most frequent raw codes (NULL excluded); ties at the boundary go to the smaller code."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("position")).agg(
        F.count(F.lit(1)).alias("players")
    )
    return counts.orderBy(F.col("players").desc(), F.col("position").asc()).limit(k)


def _measure(value: F.Column, unit: str, fmt: str) -> F.Column:
    v = F.nanvl(value.cast("double"), F.lit(None).cast("double"))
    return F.when(v.isNotNull(), F.concat(F.format_string(fmt, v), F.lit(unit))).otherwise(F.lit("N/A"))


def player_summary_text(players: DataFrame) -> DataFrame:
    """One readable line per player: name, position, height in inches and weight in pounds, N/A when missing."""
    line = F.concat_ws(
        " | ",
        F.coalesce(F.col("display_name"), F.lit("N/A")),
        F.coalesce(F.col("position"), F.lit("N/A")),
        _measure(F.col("height"), " in", "%.1f"),
        _measure(F.col("weight"), " lbs", "%.0f"),
    )
    return players.select("gsis_id", line.alias("line"))


def score_summary(scores: DataFrame) -> DataFrame:
    """Row count, distinct positions and the score range of a score table."""
    return scores.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("position").alias("positions"),
        F.min("legend_score").alias("min_score"),
        F.max("legend_score").alias("max_score"),
        F.avg("legend_score").alias("mean_score"),
    )


def score_source_breakdown(scores: DataFrame) -> DataFrame:
    """Curated (historical included) and computed counts, and the curated score range."""
    curated = F.col("is_manually_curated")
    return scores.agg(
        F.count_if(curated).alias("curated"),
        F.count_if(~curated).alias("computed"),
        F.min(F.when(curated, F.col("legend_score"))).alias("curated_min"),
        F.max(F.when(curated, F.col("legend_score"))).alias("curated_max"),
    )


def top_scorer_per_position(scores: DataFrame) -> DataFrame:
    """The highest score of each position; ties go to the smaller player id.

    ``min_by`` over (negated score, id) is an ordinary aggregate, so a
    position holding most rows still combines map-side.
    """
    ranked = scores.where(F.col("legend_score").isNotNull()).groupBy("position").agg(
        F.min_by(
            F.struct("player_id", "full_name", "legend_score", "source_tier"),
            F.struct(-F.col("legend_score"), F.col("player_id")),
        ).alias("top")
    )
    return ranked.select("position", "top.*")
