"""Ratings from recipes, and the roster export, on made-up rows and small tables."""

from __future__ import annotations

import datetime as dt

import pytest
from peerscore.operators import ratings as rt
from peerscore.schemas import RATING_RECIPES
from peerscore.sources.tables import read_table

METRICS = "player_id STRING, position_group STRING, `players.weight` DOUBLE, `combine_results.forty` DOUBLE, `combine_results.bench` DOUBLE"


def test_first_tier_with_a_measure_counts(spark):
    rows = [
        ("a", "QB", 200.0, 4.5, None),
        ("b", "QB", 220.0, 4.9, 20.0),
        ("c", "QB", 240.0, None, 10.0),
        ("d", "QB", None, None, float("nan")),
        ("e", "K", 190.0, 4.4, None),
        ("f", None, 190.0, 4.4, None),
    ]
    recipes = [
        ("QB", "speed", 1, "combine_results", "forty", True, 1),
        ("QB", "speed", 2, "combine_results", "bench", False, 1),
        ("QB", "speed", 2, "players", "weight", False, 3),
        ("QB", "speed", 2, "players", "unknown", False, 3),
    ]
    got = rt.rating_fallback(spark.createDataFrame(rows, METRICS), spark.createDataFrame(recipes, RATING_RECIPES))
    # Of the four, one is slower than a; two are lighter than c, whose bench is the least; d has no measure.
    assert {r.player_id: (r.source_tier, r.rating, r.metrics_used) for r in got.collect()} == {
        "a": (1, 55, ["combine_results.forty"]),
        "b": (1, 40, ["combine_results.forty"]),
        "c": (2, 62, ["combine_results.bench", "players.weight"]),
        "d": (None, 70, []),
    }
    none = rt.rating_fallback(spark.createDataFrame(rows, METRICS), spark.createDataFrame(recipes[3:], RATING_RECIPES))
    assert {(r.source_tier, r.rating) for r in none.collect()} == {(None, 70)}
