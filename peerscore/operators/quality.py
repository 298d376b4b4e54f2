"""Feed quality: repeats, corrections, late and orphaned deliveries, and biography constraints."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import (
    FULL_SEASONS,
    HEIGHT_RANGE,
    LATE_AFTER_MONTH_DAY,
    LATE_AFTER_YEARS,
    SEASON_RANGE,
    VALID_POSITIONS,
    WEIGHT_RANGE,
    WHITE_SPACE,
)

STAT_KEY = ("player_id", "season", "season_type", "recent_team")


def late_cutoff(season: F.Column) -> F.Column:
    """Midnight UTC of 1 March of season + 2: deliveries after it are late."""
    month, day = LATE_AFTER_MONTH_DAY
    return F.make_timestamp(season + LATE_AFTER_YEARS, F.lit(month), F.lit(day), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def is_late() -> F.Column:
    return F.col("loaded_at") > late_cutoff(F.col("season"))


def in_scope() -> F.Column:
    lo, hi = FULL_SEASONS
    return F.col("season_type").isin("REG", "POST") & F.col("season").between(lo, hi)


def _whole_row_counts(stats: DataFrame) -> DataFrame:
    # Whole-row grouping: NULLs group together and NaN equals NaN (Spark normalizes NaN in keys).
    return stats.groupBy(*stats.columns).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_feed_rows(stats: DataFrame) -> DataFrame:
    """Distinct whole rows delivered more than once, with their copy count."""
    return _whole_row_counts(stats).where(F.col("copies") > 1).select(
        "player_id", "season", "season_type", "recent_team", "loaded_at", "copies"
    )


def orphan_stat_rows(stats: DataFrame, players: DataFrame) -> DataFrame:
    """Statistic ids without a biography: rows per id and their season span.

    The rows are aggregated per id first (combining map-side, so the placeholder
    id costs one row per task), then anti-joined to the biography ids.
    """
    per_id = stats.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("season").alias("first_season"), F.max("season").alias("last_season")
    )
    return per_id.join(players.select(F.col("gsis_id").alias("player_id")), "player_id", "left_anti")


def feed_quality_report(stats: DataFrame, players: DataFrame) -> DataFrame:
    """Per season: rows, repeats, corrected keys, late rows, out-of-scope rows and orphan rows.

    The delivered rows are shuffled once, into one row per distinct whole row
    with its copy count, and reduced to one summary per delivery key (player,
    season, type, team). Every figure is aggregated from those summaries: the
    key holds the season and player, and late and out-of-scope rows are counted
    by copies. Both branches read the same whole-row aggregate, so Spark reuses
    its exchange.
    """
    by_row = _whole_row_counts(stats)
    copies = F.col("copies")
    per_key = by_row.groupBy(*STAT_KEY).agg(
        F.sum(copies).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("loaded_at").alias("versions"),
        F.sum(F.when(is_late(), copies).otherwise(0)).alias("late"),
        F.sum(F.when(~F.coalesce(in_scope(), F.lit(False)), copies).otherwise(0)).alias("out_of_scope"),
    )
    per_season = per_key.groupBy("season").agg(
        F.sum("rows").alias("rows"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("repeats"),
        F.count_if(F.col("versions") > 1).alias("corrected_keys"),
        F.sum("late").alias("late"),
        F.sum("out_of_scope").alias("out_of_scope"),
    )
    per_id = per_key.groupBy("season", "player_id").agg(F.sum("rows").alias("_n"))
    orphans = (
        per_id.join(players.select(F.col("gsis_id").alias("player_id")), "player_id", "left_anti")
        .groupBy("season")
        .agg(F.sum("_n").alias("orphans"))
    )
    out = per_season.join(orphans, "season", "left")
    return out.select(
        "season",
        F.col("rows").cast("bigint"),
        F.col("repeats").cast("bigint"),
        F.col("corrected_keys").cast("bigint"),
        F.col("late").cast("bigint"),
        F.col("out_of_scope").cast("bigint"),
        F.coalesce(F.col("orphans"), F.lit(0)).cast("bigint").alias("orphans"),
    )


def table_constraints(players: DataFrame) -> DataFrame:
    """One row per biography row per broken rule (NULLs break no rule except the position enum)."""
    h, w = F.col("height"), F.col("weight")
    rules = [
        ("height_range", F.isnan(h) | ~h.between(*HEIGHT_RANGE)),
        ("weight_range", F.isnan(w) | ~w.between(*WEIGHT_RANGE)),
        ("season_order", F.col("rookie_season") > F.col("last_season")),
        ("season_range", ~F.col("rookie_season").between(*SEASON_RANGE) | ~F.col("last_season").between(*SEASON_RANGE)),
        ("position_enum", F.col("position").isNull() | ~F.col("position").isin(*VALID_POSITIONS)),
        ("name_blank", F.col("display_name").isNull() | (F.trim(F.col("display_name"), F.lit(WHITE_SPACE)) == "")),
    ]
    broken = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]))
    return players.select("gsis_id", F.explode(broken).alias("rule"))


def acceptance_reason(stats: DataFrame) -> F.Column:
    """NULL for an acceptable statistics row, else the first failed rule."""
    lo, hi = FULL_SEASONS
    return (
        F.when(F.col("player_id").isNull() | (F.trim(F.col("player_id"), F.lit(WHITE_SPACE)) == ""), F.lit("missing player_id"))
        .when(~F.coalesce(F.col("season_type").isin("REG", "POST"), F.lit(False)), F.lit("season_type not REG or POST"))
        .when(~F.coalesce(F.col("season").between(lo, hi), F.lit(False)), F.lit("season out of range"))
        .when(F.col("games") < 0, F.lit("negative games"))
    )


def split_accepted(stats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted distinct rows with NaN yardage as NULL, rejected rows with a reason)."""
    tagged = stats.withColumn("reason", acceptance_reason(stats))
    yards = ["passing_yards", "rushing_yards", "receiving_yards"]
    accepted = (
        tagged.where(F.col("reason").isNull())
        .drop("reason")
        .withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in yards})
        .distinct()
    )
    rejected = tagged.where(F.col("reason").isNotNull())
    return accepted, rejected


def latest_per_key(stats: DataFrame, key=STAT_KEY, order: str = "loaded_at") -> DataFrame:
    """One row per key (NULL team is a key value): the greatest ``order`` wins.

    ``max_by`` is an ordinary aggregate: it combines map-side and is order- and
    batch-independent, which makes replays idempotent.
    """
    rest = [c for c in stats.columns if c not in key]
    agg = stats.groupBy(*key).agg(F.max_by(F.struct(*rest), F.struct(F.col(order), *[F.col(c) for c in rest if c != order])).alias("_w"))
    return agg.select(*key, "_w.*")
