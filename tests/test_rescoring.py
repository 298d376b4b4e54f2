"""Scores brought up to date equal scores computed anew."""

import random

import pytest
from pyspark.sql import functions as F

from helpers import rows
from peerscore.operators import rescoring as rs
from peerscore.operators import scoring as sc
from peerscore.plans import scoring_jobs
from peerscore.schemas import PLAYER_INDEX
from peerscore.sources.tables import conform

COLUMNS = "player_id STRING, full_name STRING, primary_pos STRING, height_in DOUBLE, forty_time DOUBLE, draft_pick BIGINT, pro_bowls BIGINT, total_career_games BIGINT, hof_flag BOOLEAN"


def _player(rng, i, position):
    height = rng.choice([None, float("nan"), 70.0, 72.0, 75.0])
    return (f"p{i}", f"Player {i}", position, height, rng.choice([None, 4.4, 4.9]), rng.choice([None, 1, 80, 999]), rng.randint(0, 3), 20, rng.random() < 0.2)


def _index(spark, players):
    return conform(spark.createDataFrame(players, COLUMNS), PLAYER_INDEX)


def test_update_equals_full_scoring(spark, tmp_path):
    rng = random.Random(5)
    players = [_player(rng, i, position) for i, position in enumerate(["QB", "WR", "K", "TE", None] * 12)]
    players += players[:3] + [_player(rng, 900, "LB"), _player(rng, 901, "LB")]
    before = rs.score_population(_index(spark, players), str(tmp_path / "a"))
    assert rows(before.scores) == rows(sc.weighted_scores(sc.scoring_input(_index(spark, players))))

    # p0 gets new figures, p1 moves to another position, p5 leaves, p10 stays as it is, p902 makes the LB group large enough, p903 is new but has too few games.
    gone = {"p0", "p1", "p5", "p10", "p902", "p903"}
    new = [_player(rng, 0, "QB"), _player(rng, 1, "QB"), next(p for p in players if p[0] == "p10"), _player(rng, 902, "LB"), (*_player(rng, 903, "K")[:7], 3, True)]
    after = [p for p in players if p[0] not in gone] + new
    changed = spark.createDataFrame([(p,) for p in gone], "player_id STRING")
    got = rs.rescore_population(rs.read_population(spark, str(tmp_path / "a")), changed, _index(spark, after), str(tmp_path / "b"))
    assert rows(got.scores) == rows(sc.weighted_scores(sc.scoring_input(_index(spark, after))))
    assert {r.position for r in got.scores.collect()} == {"QB", "WR", "K", "TE", "LB"}
    fresh = rs.score_population(_index(spark, after), str(tmp_path / "c"))
    assert rows(got.value_counts) == rows(fresh.value_counts) and rows(got.rows) == rows(fresh.rows)
    # Kickers and tight ends had no change, so they are not ranked again.
    assert {r.position for r in spark.read.parquet(str(tmp_path / "b" / "changes")).collect()} == {"QB", "WR", "LB"}


def test_update_without_changes_ranks_nobody(spark, tmp_path):
    players = [_player(random.Random(i), i, "QB") for i in range(6)]
    before = rs.score_population(_index(spark, players), str(tmp_path / "a"))
    same = rs.rescore_population(before, before.rows.select("player_id"), _index(spark, players), str(tmp_path / "b"))
    assert spark.read.parquet(str(tmp_path / "b" / "changes")).count() == 0
    assert rows(same.scores) == rows(before.scores)
    nobody = rs.rescore_population(before, before.rows.select("player_id"), _index(spark, players).where(F.lit(False)), str(tmp_path / "c"))
    assert nobody.scores.count() == nobody.value_counts.count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_deliveries_lead_to_the_score_table(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert rows(scoring_jobs.rescore_deliveries_job(spark, base)) == rows(scoring_jobs.score_players_job(spark, base))
