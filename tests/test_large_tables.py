"""Steps whose tasks must not grow with the largest cohort."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from peerscore.operators import ratings, scoring
from peerscore.operators.percentiles import Metric, cohort_percentiles


@pytest.fixture
def big_rows(spark):
    """Rows that count as too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    yield spark.range(100_000).select("id", F.when(F.col("id") > 1, "WR").otherwise("K").alias("position"), (F.col("id") % 7).alias("games"))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def planned(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_size_gate_leaves_rows_where_they_are(big_rows):
    kept = scoring.cohort_size_gate(big_rows, "position")
    assert "SortMergeJoin" not in planned(kept) and "BroadcastHashJoin" in planned(kept)
    assert kept.count() == 99_998


def test_percentiles_leave_rows_where_they_are(big_rows):
    scored = cohort_percentiles(big_rows, ["id"], "position", [Metric("games", "games")])
    assert "SortMergeJoin" not in planned(scored)
    assert scored.where("position = 'K'").select("id", "pct").orderBy("id").collect() == [(0, 0.0), (1, 50.0)]


def test_percentiles_of_some_rows_count_all_peers(spark):
    rows = spark.createDataFrame([(i, "WR", float(i)) for i in range(10)], "id long, position string, games double")
    found = cohort_percentiles(rows, ["id"], "position", [Metric("games", "games")], only=rows.where("id IN (3, 9)").select("id"))
    assert sorted((r.id, r.pct, r.cohort_n) for r in found.collect()) == [(3, 30.0, 10), (9, 90.0, 10)]


def test_some_players_are_rated_among_all_peers(spark):
    metrics = spark.createDataFrame([(str(i), "WR", float(i)) for i in range(10)], "player_id string, position_group string, `players.height` double")
    recipes = spark.createDataFrame(
        [("WR", "catching", 1, "players", "height", 1, False)],
        "position_group string, attribute_key string, tier int, metric_table string, metric string, weight int, lower_is_better boolean",
    )
    some = metrics.where("player_id IN ('3', '9')").select("player_id")
    everyone = {r.player_id: r for r in ratings.rating_fallback(metrics, recipes).collect()}
    found = {r.player_id: r for r in ratings.rating_fallback(metrics, recipes, some).collect()}
    assert len(everyone) == 10 and found == {p: everyone[p] for p in ("3", "9")}
    assert {r.player_id: r.percentile for r in ratings.era_ratings(metrics, recipes, F.lit("1990s"), only=some).collect()} == {"3": 30.0, "9": 90.0}
