"""Career history from rosters and seasons: team tenure, peak window, primary position."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def team_history(rosters: DataFrame, team_seasons: DataFrame | None = None) -> DataFrame:
    """Per player and team: distinct seasons and their span, plus the player's distinct team count.

    With `team_seasons`, also playoff_seasons: those in which the team made the playoffs.

    Two grouped aggregates (player x team, then player) joined on the player id;
    both combine map-side.
    """
    rows = rosters.where(F.col("team").isNotNull()).select("player_id", "team", "season").distinct()
    figures = [F.count(F.lit(1)).alias("seasons"), F.min("season").alias("first_season"), F.max("season").alias("last_season")]
    if team_seasons is not None:
        made = team_seasons.groupBy("team", "season").agg(F.bool_or("made_playoffs").alias("_made"))
        rows = rows.join(made, ["team", "season"], "left")
        figures.append(F.count_if("_made").alias("playoff_seasons"))
    per_team = rows.groupBy("player_id", "team").agg(*figures)
    teams = per_team.groupBy("player_id").agg(F.count(F.lit(1)).alias("team_count"))
    return per_team.join(teams, "player_id")


def season_yards(stats: DataFrame, lo: int = 1970, hi: int = 2023) -> DataFrame:
    """Scrimmage yards per player and regular season (exact repeats once, NULL and NaN as 0)."""
    rows = stats.where((F.col("season_type") == "REG") & F.col("season").between(lo, hi)).distinct()
    y = sum(F.coalesce(F.nanvl(F.col(c), F.lit(None).cast("double")), F.lit(0.0)) for c in ("rushing_yards", "receiving_yards", "passing_yards"))
    return rows.groupBy("player_id", "season").agg(F.sum(y).alias("yards"))


def peak_window(stats: DataFrame, span: int = 3) -> DataFrame:
    """Best sum over seasons y-2..y for a season y the player has (missing seasons count 0); ties to the earliest y.

    The window is partitioned by player over at most one row per season, so a
    task holds one career; the placeholder id has one row per season too.
    """
    per_season = season_yards(stats)
    w = Window.partitionBy("player_id").orderBy("season").rangeBetween(-(span - 1), 0)
    windows = per_season.withColumn("peak_yards", F.sum("yards").over(w))
    best = windows.groupBy("player_id").agg(
        F.min_by(F.struct("season", "peak_yards"), F.struct(-F.col("peak_yards"), F.col("season"))).alias("b")
    )
    return best.select("player_id", F.col("b.season").alias("peak_end_season"), F.col("b.peak_yards").alias("peak_yards"))


def primary_position(rosters: DataFrame) -> DataFrame:
    """Primary and secondary position by games (NULL games as 0); ties to the alphabetically first code."""
    rows = rosters.distinct().where(F.col("position").isNotNull())
    per_pos = rows.groupBy("player_id", "position").agg(F.sum(F.coalesce(F.col("games_active"), F.lit(0))).alias("games"))
    ranked = per_pos.groupBy("player_id").agg(
        F.sort_array(F.collect_list(F.struct(-F.col("games"), F.col("position")))).alias("_ranked")
    )
    return ranked.select(
        "player_id",
        F.col("_ranked")[0]["position"].alias("primary"),
        F.try_element_at(F.col("_ranked"), F.lit(2))["position"].alias("secondary"),
    )
