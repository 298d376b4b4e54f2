"""Archetype clusters need few passes over the players."""

from __future__ import annotations

import numpy as np

from peerscore.operators import ml


def test_archetypes_start_near_their_end(spark):
    points = np.random.default_rng(3).normal(size=(900, 5)).round(3).tolist()
    players = spark.createDataFrame([(str(i), "WR", *p) for i, p in enumerate(points)], ["gsis_id", "position_group", *ml.ARCHETYPE_FEATURES])
    spark.sparkContext.setJobGroup("archetypes", "archetypes")
    found = ml.archetype_clusters(players).toPandas()
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("archetypes"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(found) == 900 and set(found["cluster"]) == {0, 1, 2, 3}
    assert jobs < 20, jobs


def test_archetypes_of_many_players_need_few_passes(spark):
    points = np.random.default_rng(5).normal(size=(12_000, 5)).round(2)
    players = spark.createDataFrame([(str(i), "WR", *p) for i, p in enumerate(points.tolist())], ["gsis_id", "position_group", *ml.ARCHETYPE_FEATURES])
    spark.sparkContext.setJobGroup("many archetypes", "many archetypes")
    found = ml.archetype_clusters(players).toPandas()
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("many archetypes"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    cluster = found.set_index(found["gsis_id"].astype(int))["cluster"].sort_index().to_numpy()
    z = (points - points.mean(0)) / points.std(0)
    means = np.array([z[cluster == c].mean(0) for c in range(4)])
    assert (((z[:, None] - means) ** 2).sum(2).argmin(1) == cluster).all()
    assert jobs < 60, jobs
