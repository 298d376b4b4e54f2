"""Results keep every row that belongs in them, each once."""

import numpy as np
import pandas as pd
import pytest

from peerscore.operators import ml, ratings, reports, selection
from peerscore.plans import rating_jobs, scoring_jobs


def test_missing_measures_are_not_available(spark):
    rows = [("a", "Ann", "QB", 70.25, 200.0), ("b", None, None, None, None), ("c", "Cy", "K", float("nan"), float("nan"))]
    players = spark.createDataFrame(rows, "gsis_id string, display_name string, position string, height double, weight double")
    lines = {r.gsis_id: r.line for r in reports.player_summary_text(players).collect()}
    assert lines["a"].endswith(" in | 200 lbs") and lines["b"] == "N/A | N/A | N/A | N/A" and lines["c"] == "Cy | K | N/A | N/A"


def test_a_player_takes_one_place(spark):
    # Made-up scores: p1 was delivered twice.
    scores = spark.createDataFrame(
        [("p1", "One", "QB", 90.0), ("p1", "One", "QB", 80.0), ("p2", "Two", "QB", 85.0), ("p3", "Three", "QB", 10.0), ("p4", "Four", None, None)],
        "player_id string, full_name string, position string, legend_score double",
    )
    best = {r.player_id: r.legend_score for r in selection.best_score_per_player(scores).collect()}
    assert best == {"p1": 90.0, "p2": 85.0, "p3": 10.0, "p4": None}


def test_every_graded_player_is_exported(spark):
    grades = spark.createDataFrame([("a", "speed", 80.0), ("b", "unlisted", 70.0)], "player_id string, attribute_key string, rating double")
    rows = {r.player_id: r for r in ratings.adapter_export(grades, rating_jobs.EXPORT_ADAPTER).collect()}
    assert rows["a"].SPD == 80.0 and rows["b"].SPD == 50.0 and len(rows["a"]) == 20


def test_clusters_cost_no_more_than_the_best_of_ten_restarts(spark):
    rng = np.random.default_rng(4)
    rows = [(f"{g}{i}", g, *rng.normal(3 * (i % 5), 1, 5).tolist()) for g in ("QB", "TE") for i in range(90)]
    rows += [(f"e{i}", None, *[float(i % 3)] * 5) for i in range(6)]  # three distinct players, twice each
    players = spark.createDataFrame(rows, "gsis_id string, position_group string, height double, weight double, forty double, bench double, vertical double")
    found = ml.archetype_clusters(players).toPandas()
    assert len(found) == len(rows)
    z = ml.standardize_within(players, "position_group").toPandas().merge(found.drop(columns="position_group"), on="gsis_id")
    columns = [f"z_{c}" for c in ml.ARCHETYPE_FEATURES]

    def cost(x, labels):
        return sum(((x[labels == c] - x[labels == c].mean(0)) ** 2).sum() for c in np.unique(labels))

    for group, members in z.groupby(z["position_group"].fillna("")):
        x, own = members[columns].to_numpy(), members["cluster"].to_numpy()
        best = np.inf
        for _ in range(10):
            centers = x[rng.choice(len(x), 4, replace=False)]
            for _ in range(100):
                labels = ((x[:, None] - centers) ** 2).sum(2).argmin(1)
                centers = np.array([x[labels == c].mean(0) if (labels == c).any() else centers[c] for c in range(4)])
            best = min(best, cost(x, labels))
        assert cost(x, own) <= 1.05 * best + 1e-9, group
        if group == "":
            assert cost(x, own) == pytest.approx(0)


def test_scores_are_written_once_and_cover_the_index(spark, sf001):
    scores = scoring_jobs.score_players_job(spark, sf001)
    assert scores.inputFiles() and scores.count() > 0
    attributes = scoring_jobs.attribute_scores_job(spark, sf001)
    index = scoring_jobs.player_index(spark, sf001, "full")
    from peerscore.functions.positions import position_group

    placed = index.where(position_group("primary_pos").isNotNull()).select("player_id").distinct().count()
    assert attributes.select("player_id").distinct().count() == placed
