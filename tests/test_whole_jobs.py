"""Position scores, ratings by era, predicted tests, known ranges and committed snapshots against plain versions."""

import datetime as dt
import math
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from peerscore.config import POSITION_ALIASES, RANKED_ATTRIBUTES
from peerscore.operators import history, ratings, scoring, selection
from peerscore.operators.physical_tests import TESTS, predict_tests
from peerscore.plans import rating_jobs, scoring_jobs
from peerscore.sources.tables import read_table


def group(code):
    return POSITION_ALIASES.get(code, code)


def known(value):
    return value is not None and value == value


def plain_score(row, peers, weights):
    """The weighted percentiles of a row among its peers, by counting."""
    total = Fraction(0)
    for attribute, weight in weights.items():
        if attribute == "hof_flag":
            total += weight * (100 if row.hof_flag else 0)
            continue
        column, up = next((c, up) for a, c, up in RANKED_ATTRIBUTES if a == attribute)
        fill = 999 if attribute == "draft_pick" else None
        own = row[column] if known(row[column]) else fill
        values = [p[column] if known(p[column]) else fill for p in peers]
        if own is None:
            total += 50 * weight
        elif own == fill:
            total += 10 * weight
        else:
            worse = sum(v is not None and (v < own if up else v > own) for v in values)
            total += weight * Fraction(100 * worse, len(peers))
    return min(97.0, math.floor(total / sum(weights.values()) * 100 + Fraction(1, 2)) / 100)


def test_position_scores_equal_a_plain_count(spark, sf001):
    weights = scoring.position_weights(read_table(spark, sf001, "score_weights"))
    index = [r for r in scoring_jobs.scoring_index(spark, sf001).collect() if (r.total_career_games or 0) >= 16]
    positions = defaultdict(set)
    for r in read_table(spark, sf001, "rosters").collect():
        positions[r.player_id].add(group(r.position))
    expected = {}
    for r in index:
        positions[r.player_id].add(group(r.primary_pos))
    for position in {p for ps in positions.values() for p in ps if p is not None}:
        peers = [r for r in index if position in positions[r.player_id]]
        if len(peers) < 3:
            continue
        best = {}
        for r in peers:
            score = plain_score(r, peers, weights.get(position, weights["LB"]))
            best[r.player_id] = max(best.get(r.player_id, (score, False)), (score, group(r.primary_pos) == position))
        for place, (player, (score, own)) in enumerate(sorted(best.items(), key=lambda x: (-x[1][0], x[0])), 1):
            expected[player, position] = (score, own, place)
    found = scoring_jobs.position_scores_job(spark, sf001).collect()
    assert {(r.player_id, r.position): (r.legend_score, r.is_primary, r.place) for r in found} == expected
    assert len(found) == len(expected) > 100


def test_weights_of_the_table_change_scores(spark, sf001):
    index = scoring_jobs.scoring_index(spark, sf001)
    entries, historical = scoring_jobs.curated_entries(spark, sf001).limit(0), read_table(spark, sf001, "historical_players").limit(0)
    only_height = {p: {"height": 1} for p in ("LB", "QB", "DB")}
    rows = scoring_jobs.score_table(index, entries, historical, weights=only_height).where("position = 'DB'").collect()
    peers = [r for r in index.collect() if group(r.primary_pos) == "DB" and (r.total_career_games or 0) >= 16]
    expected = sorted((r.player_id, plain_score(r, peers, {"height": 1})) for r in peers)
    assert sorted((r.player_id, r.legend_score) for r in rows) == expected


def test_long_tenure_needs_a_team_in_the_playoffs(spark, sf001):
    from peerscore.schemas import PLAYER_INDEX

    # Made-up players: twelve seasons with one team each, one of which reached the playoffs.
    names = [f.name for f in PLAYER_INDEX.fields]
    base = dict.fromkeys(names) | {"primary_pos": "QB", "career_seasons": 5, "total_career_games": 20, "playoff_games": 3, "hof_flag": False, "pro_bowls": 0, "all_pros": 0}
    index = spark.createDataFrame([tuple((base | {"player_id": p})[n] for n in names) for p in ("won", "lost", "unknown")], PLAYER_INDEX)
    rosters = spark.createDataFrame([(p, 1990 + i, t) for p, t in (("won", "A"), ("lost", "B"), ("unknown", "C")) for i in range(12)], "player_id string, season int, team string")
    records = spark.createDataFrame([("A", 1993, True), ("A", 1994, False), ("B", 1993, False), ("B", 2010, True), ("C", 1993, None)], "team string, season int, made_playoffs boolean")
    paths = selection.qualification_paths(index, history.team_history(rosters, records)).collect()
    assert {r.player_id for r in paths if r.impact} == {"won"} == {r.player_id for r in paths if r.qualifies}
    assert all(r.impact for r in selection.qualification_paths(index, history.team_history(rosters)).collect())


def test_era_ratings_equal_a_plain_count(spark, sf001):
    tables = [read_table(spark, sf001, n) for n in ("players", "season_stats", "combine_results", "draft_picks")]
    metrics = {r.player_id: r for r in ratings.player_metrics(*tables).collect()}
    recipes = [r for r in read_table(spark, sf001, "rating_recipes").collect()]
    years = {r.gsis_id: r.rookie_season for r in tables[0].collect()}

    def era(player):
        year = years[player]
        return None if year is None else max(1950, year // 10 * 10)

    peers = defaultdict(list)
    for p, m in metrics.items():
        peers[m.position_group, era(p)].append(m)
    expected = {}
    for p, m in metrics.items():
        mine = [r for r in recipes if r.position_group == m.position_group]
        for attribute in {r.attribute_key for r in mine}:
            expected[p, attribute] = (70, 50.0, 4, [])
            for tier in (3, 2, 1):
                there = [r for r in mine if r.attribute_key == attribute and r.tier == tier and known(m[f"{r.metric_table}.{r.metric}"])]
                if there:
                    among, points = peers[m.position_group, era(p)], Fraction(0)
                    for r in there:
                        column = f"{r.metric_table}.{r.metric}"
                        worse = sum(known(o[column]) and (o[column] > m[column] if r.lower_is_better else o[column] < m[column]) for o in among)
                        points += r.weight * Fraction(100 * worse, len(among))
                    pct = points / sum(r.weight for r in there)
                    expected[p, attribute] = (math.floor(40 + Fraction(59, 100) * pct + Fraction(1, 2)), float(pct), tier, sorted(r.metric for r in there))
    found = rating_jobs.build_ratings_job(spark, sf001).collect()
    assert len(found) == len(expected) > 500
    for r in found:
        value, pct, tier, used = expected[r.player_id, r.attribute_key]
        assert (r.value, r.source_tier, r.metrics_used) == (value, tier, used) and r.percentile == pytest.approx(pct)


def test_missing_tests_follow_from_the_measures(spark):
    rng = np.random.default_rng(2)
    rows, truth = [], {}
    for i in range(1200):
        g, (h, w) = "AB"[i % 2], rng.normal(size=2)
        tests = [5 * (g == "B") + 2 * h - w + k + rng.normal(0, 0.1) for k in range(len(TESTS))]
        truth[f"p{i}"] = tests
        rows.append((f"p{i}", g, float(h), float(w), *(None if rng.random() < 0.4 else float("nan") if rng.random() < 0.05 else float(t) for t in tests)))
    rows.append(("alone", "C", 1.0, 1.0, *[None] * len(TESTS)))
    measures = ["height", "weight", *TESTS]
    players = spark.createDataFrame(rows, "gsis_id string, position_group string, " + ", ".join(f"{m} double" for m in measures))
    predicted, errors = predict_tests(players, measures)
    found = {(r.gsis_id, r.test): r.predicted for r in predicted.collect()}
    assert set(found) == {(r[0], t) for r in rows for t, v in zip(TESTS, r[4:], strict=True) if not known(v)}
    for e in errors.collect():
        assert e.error < 0.5 and 2 < e.error_of_group_mean < e.error_of_mean
    assert np.sqrt(np.mean([(truth[p][TESTS.index(t)] - v) ** 2 for (p, t), v in found.items() if p != "alone"])) < 0.5
    nobody = predict_tests(players.withColumn("cone", F.lit(None).cast("double")), measures)[0]
    assert nobody.where("test = 'cone'").count() == 0 < nobody.count()


def test_ranges_of_known_players(spark):
    grades = spark.createDataFrame([("a", "speed", 65.0), ("a", "tackle", 64.9), ("b", "speed", 90.5)], "player_id string, attribute_key string, rating double")
    ranges = [("a", "speed", 65, 89), ("a", "tackle", 65, None), ("b", "speed", None, 90), ("c", "speed", 1, 2)]
    expected = spark.createDataFrame(ranges, "player_id string, attribute_key string, min_rating int, max_rating int")
    names = spark.createDataFrame([("a", "Ann"), ("b", None)], "gsis_id string, display_name string")
    found = {(r.player_id, r.attribute_key): r.status for r in ratings.known_player_ranges(grades, expected, names).collect()}
    assert found == {("a", "speed"): "within", ("a", "tackle"): "below", ("b", "speed"): "above", ("c", "speed"): "not rated"}


def test_a_long_chain_needs_few_turns(spark, monkeypatch):
    from peerscore.operators import graph

    turns, real = [], graph.cut_lineage
    monkeypatch.setattr(graph, "cut_lineage", lambda df, name: turns.append(name) or real(df, name))
    order = np.random.default_rng(1).permutation(1000).tolist()
    links = spark.createDataFrame([(max(a, b), min(a, b)) for a, b in zip(order, order[1:], strict=False)], "a long, b long")
    assert {(r.a, r.root) for r in graph.components(links).collect()} == {(i, 0) for i in range(1, 1000)}
    assert len(turns) <= 14
