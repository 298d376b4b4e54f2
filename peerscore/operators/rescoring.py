"""Scores kept up to date: new rows change value counts, and only the positions they touch are ranked again.

A scored population is a folder of three tables: `rows` (index rows with their
position), `value_counts` (how many rows of a position have each value of an
attribute) and `scores`. An update takes the rows of the players that may have
changed. What they add and remove is summed as signed counts, which are added to
the value counts; positions whose rows are the same as before keep their scores.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import MIN_COHORT, MIN_GAMES, POSITION_WEIGHTS
from ..functions.sqltext import ident
from .joins import broadcast_if_small
from .percentiles import value_counts
from .scoring import attribute_metrics, cohort_size_gate, hof_metric, min_games_filter, weighted_attributes_sql, weighted_scores, with_cohort

COUNTED = ["_cohort", "attribute", "_v"]


@dataclass(frozen=True)
class ScoredPopulation:
    rows: DataFrame
    value_counts: DataFrame
    scores: DataFrame


def read_population(spark: SparkSession, folder: str) -> ScoredPopulation:
    """A population as written; the scores are written last, so an unfinished one cannot be read."""
    scores = spark.read.parquet(f"{folder}/scores")
    return ScoredPopulation(spark.read.parquet(f"{folder}/rows"), spark.read.parquet(f"{folder}/value_counts"), scores)


def _write(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def _members(index: DataFrame, min_games: int) -> DataFrame:
    return with_cohort(min_games_filter(index, min_games)).where("position IS NOT NULL")


def _counts(rows: DataFrame, weights: dict[str, dict[str, float]], sign: str | None = None) -> DataFrame:
    return value_counts(rows, "position", [*attribute_metrics(), hof_metric()], weighted_attributes_sql(weights), sign)


def score_population(
    index: DataFrame, folder: str, weights: dict[str, dict[str, float]] = POSITION_WEIGHTS, min_games: int = MIN_GAMES, min_cohort: int = MIN_COHORT
) -> ScoredPopulation:
    """Score a whole index and write it as a population to a new folder."""
    rows = _write(_members(index, min_games), folder, "rows")
    counts = _write(_counts(rows, weights), folder, "value_counts")
    scores = weighted_scores(cohort_size_gate(rows, "position", min_cohort), weights=weights, counts=counts)
    return ScoredPopulation(rows, counts, _write(scores, folder, "scores"))


def rescore_population(
    before: ScoredPopulation,
    players: DataFrame,
    index: DataFrame,
    folder: str,
    weights: dict[str, dict[str, float]] = POSITION_WEIGHTS,
    min_games: int = MIN_GAMES,
    min_cohort: int = MIN_COHORT,
) -> ScoredPopulation:
    """Replace all rows of `players` (player_id) by their rows in `index` and write the population to a new folder.

    The result equals scoring the changed index as a whole, given the weights
    and limits that `before` was scored with. Rows without a player_id are never
    replaced. Players without rows in `index` leave; repeated rows count each.
    """
    ids = players.select("player_id").distinct()
    new = _members(index.join(ids, "player_id", "left_semi"), min_games).select(before.rows.columns)
    old = before.rows.join(ids, "player_id", "left_semi")
    kept = before.rows.join(ids, "player_id", "left_anti")
    rows = _write(kept.select(before.rows.columns).unionByName(new), folder, "rows")

    signed = new.withColumn("_sign", F.lit(1)).unionByName(old.withColumn("_sign", F.lit(-1)))
    # Rows that are the same before and after cancel out.
    changes = signed.groupBy(*[ident(c) for c in before.rows.columns]).agg(F.sum("_sign").alias("_sign")).where("_sign <> 0")
    changes = _write(changes, folder, "changes")
    summed = before.value_counts.unionByName(_counts(changes, weights, "_sign")).groupBy(COUNTED).agg(F.sum("_cnt").alias("_cnt"))
    counts = _write(summed.where("_cnt <> 0"), folder, "value_counts")

    touched = broadcast_if_small(changes.select("position").distinct())
    ranked = weighted_scores(
        cohort_size_gate(rows.join(touched, "position", "left_semi"), "position", min_cohort),
        weights=weights,
        counts=counts.join(touched.withColumnRenamed("position", "_cohort"), "_cohort", "left_semi"),
    )
    scores = before.scores.join(touched, "position", "left_anti").select(before.scores.columns).unionByName(ranked)
    return ScoredPopulation(rows, counts, _write(scores, folder, "scores"))
