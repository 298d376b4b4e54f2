"""Weighted legend scores: the published cases, the cap, overrides and the whole scoring step."""

import pytest
from pyspark.sql import functions as F

from peerscore.operators import overrides as ov
from peerscore.operators import scoring as sc
from peerscore.plans.scoring_jobs import score_table
from peerscore.schemas import HISTORICAL_PLAYERS, PLAYER_INDEX
from peerscore.sources.tables import conform


def _combine(spark, position, scores):
    rows = [(1, "p1", "n1", position, a, int(v), 1) for a, v in scores.items()]
    long = spark.createDataFrame(rows, "_row BIGINT, player_id STRING, full_name STRING, position STRING, attribute STRING, points BIGINT, cohort_n BIGINT")
    return sc.combine_points(long).first()["legend_score"]


@pytest.mark.parametrize(
    "position,scores,expected",
    [
        ("QB", {"height": 80, "forty_time": 60, "draft_pick": 90, "pro_bowls": 95, "all_pros": 90, "hof_flag": 100}, 62.37),
        ("WR", {"height": 60, "forty_time": 95, "vertical_jump": 90, "draft_pick": 80, "pro_bowls": 85, "all_pros": 80, "hof_flag": 0}, 63.48),
        ("OL", {"height": 95, "weight": 90, "bench_press": 95, "draft_pick": 70, "pro_bowls": 80, "all_pros": 75, "hof_flag": 0}, 72.79),
        ("XX", {"height": 50, "forty_time": 50}, 50.00),
        ("QB", {"pro_bowls": 80, "hof_flag": 100}, 56.05),
    ],
)
def test_weighted_cases(spark, position, scores, expected):
    assert _combine(spark, position, scores) == expected


def test_cap_at_97(spark):
    attrs = {a: 100 for a in sc.POSITION_WEIGHTS["K"]}
    assert _combine(spark, "K", attrs) == 97.0


def _index(spark, rows, columns):
    df = spark.createDataFrame(rows, columns)
    return conform(df, PLAYER_INDEX)


def _empty_entries(spark):
    return spark.createDataFrame(
        [], "file_name STRING, entry_idx INT, player_id STRING, full_name STRING, legend_score BIGINT, tier BIGINT, "
        "entry_keys ARRAY<STRING>, justification STRING, justification_kind STRING, file_position STRING, file_has_position BOOLEAN",
    )


def _empty_hist(spark):
    return spark.createDataFrame([], HISTORICAL_PLAYERS)


def test_pipeline_case_a(spark):
    cols = "player_id STRING, full_name STRING, primary_pos STRING, height_in DOUBLE, weight_lb DOUBLE, forty_time DOUBLE, draft_pick BIGINT, pro_bowls BIGINT, all_pros BIGINT, total_career_games BIGINT, hof_flag BOOLEAN"
    rows = [
        ("00-001", "A", "QB", 76.0, 225.0, 5.3, 199, 15, 3, 335, True),
        ("00-002", "B", "WR", 74.0, 200.0, 4.5, 16, 13, 10, 303, True),
        ("00-003", "C", "QB", 74.0, 200.0, None, 82, 8, 3, 192, True),
        ("00-004", "D", "WR", 76.0, 210.0, 4.2, 21, 6, 4, 218, True),
        ("00-005", "E", "LB", 75.0, 245.0, 4.6, 2, 10, 8, 184, True),
    ]
    out = score_table(_index(spark, rows, cols), _empty_entries(spark), _empty_hist(spark), min_cohort=1)
    got = {r["player_id"]: (r["legend_score"], r["source_tier"], r["position"]) for r in out.collect()}
    assert got == {
        "00-001": (47.37, 2, "QB"), "00-002": (43.36, 2, "WR"), "00-003": (44.30, 2, "QB"),
        "00-004": (39.45, 2, "WR"), "00-005": (27.04, 2, "LB"),
    }


def test_pipeline_case_b_normalizes_positions(spark):
    cols = "player_id STRING, full_name STRING, primary_pos STRING, height_in DOUBLE, weight_lb DOUBLE, pro_bowls BIGINT, all_pros BIGINT, total_career_games BIGINT, hof_flag BOOLEAN"
    rows = [("00-001", "A", "S", 72.0, 200.0, 9, 5, 174, True), ("00-002", "B", "MLB", 73.0, 250.0, 13, 7, 228, True)]
    out = score_table(_index(spark, rows, cols), _empty_entries(spark), _empty_hist(spark), min_cohort=1)
    got = {r["player_id"]: (r["legend_score"], r["position"]) for r in out.collect()}
    assert got == {"00-001": (35.46, "DB"), "00-002": (33.04, "LB")}


def test_repeated_index_rows_each_keep_their_score(spark):
    cols = "player_id STRING, full_name STRING, primary_pos STRING, height_in DOUBLE, pro_bowls BIGINT, total_career_games BIGINT"
    rows = [("a", "A", "QB", 70.0, 1, 20), ("a", "A", "QB", 70.0, 1, 20), ("b", "B", "QB", 75.0, 0, 30)]
    out = score_table(_index(spark, rows, cols), _empty_entries(spark), _empty_hist(spark), min_cohort=1)
    assert sorted(r["player_id"] for r in out.collect()) == ["a", "a", "b"]
    assert len({r["legend_score"] for r in out.where("player_id = 'a'").collect()}) == 1


def test_cohort_gate_drops_small_cohorts(spark):
    df = spark.createDataFrame([(1, "QB"), (2, "QB"), (3, "WR"), (4, "WR"), (5, "WR"), (6, None)], "id INT, position STRING")
    kept = sc.cohort_size_gate(df, "position", 3)
    assert sorted(r["id"] for r in kept.collect()) == [3, 4, 5]


def _entries(spark, rows):
    return spark.createDataFrame(
        rows,
        "file_name STRING, entry_idx INT, player_id STRING, full_name STRING, legend_score BIGINT, tier BIGINT, "
        "entry_keys ARRAY<STRING>, justification STRING, justification_kind STRING, file_position STRING, file_has_position BOOLEAN",
    )


def test_manual_beats_historical_and_unmatched_are_appended(spark):
    cols = "player_id STRING, full_name STRING, primary_pos STRING, height_in DOUBLE, total_career_games BIGINT"
    rows = [("HOF-1950-001", "Old", "QB", 70.0, 100), ("HOF-1950-002", "Older", "QB", 71.0, 100),
            ("m1", "Modern", "QB", 72.0, 100), ("short", "Short", "QB", 73.0, 15)]
    keys = ["player_id", "full_name", "legend_score", "tier", "justification"]
    # Curated entries made up for the test.
    ents = _entries(spark, [
        ("qb_legends.yaml", 0, "HOF-1950-001", "Old", 100, 1, keys, "great", "STRING", "QB", True),
        ("qb_legends.yaml", 1, "short", "Short", 99, 2, keys, "brief", "STRING", "QB", True),
    ])
    hist = spark.createDataFrame([("HOF-1950-001", "Old H", 1), ("HOF-1950-002", "Older H", 2)], "player_id STRING, full_name STRING, row_ord BIGINT")
    out = score_table(_index(spark, rows, cols), ents, hist, min_cohort=1)
    got = {r["player_id"]: r for r in out.collect()}
    assert got["HOF-1950-001"]["legend_score"] == 100.0 and got["HOF-1950-001"]["curation_tier"] == 1
    assert got["HOF-1950-002"]["legend_score"] == 98.0 and got["HOF-1950-002"]["full_name"] == "Older H"
    assert got["HOF-1950-002"]["curation_tier"] is None and got["HOF-1950-002"]["source_tier"] == 1
    assert got["m1"]["source_tier"] == 2 and got["m1"]["justification"] == "Algorithmic scoring"
    assert got["short"]["justification"] == "brief (ID not found in dataset)" and got["short"]["position"] == "QB"


def test_defaults_keep_explicit_nulls(spark):
    ents = _entries(spark, [
        ("a_legends.yaml", 0, "x", None, None, None, ["player_id", "legend_score"], None, None, None, False),
        ("b_legends.yaml", 0, "x", "Later", 99, 1, ["player_id", "full_name", "legend_score", "tier"], None, None, "QB", True),
    ])
    allrows = {(r["file"], r["player_id"]): r for r in ov.override_defaults(ents).collect()}
    first = allrows[("a_legends.yaml", "x")]
    assert first["legend_score"] is None and first["tier"] == 3 and first["full_name"] == "Unknown Player (x)"
    assert first["justification"] == "Manual curation" and first["position"] == "Unknown"
    winner = ov.manual_overrides(ents).first()
    assert winner["file"] == "b_legends.yaml" and winner["full_name"] == "Later"


@pytest.mark.parametrize("folder", ["odd_dir", "sf001"])
def test_attribute_scores_job_matches_brute_force(spark, request, folder):
    from collections import defaultdict

    from peerscore.config import RANKED_ATTRIBUTES, UNDRAFTED_PICK, UNDRAFTED_SCORE
    from peerscore.plans.scoring_jobs import attribute_scores_job

    rows = attribute_scores_job(spark, request.getfixturevalue(folder)).collect()
    higher = {name: h for name, _, h in RANKED_ATTRIBUTES}
    groups = defaultdict(list)
    for r in rows:
        groups[(r["position_group"], r["attribute"])].append(r)
    for (_, attribute), members in groups.items():
        n = len(members)
        values = [m["value"] for m in members]
        for m in members:
            v = m["value"]
            if attribute == "hof_flag":
                expected = 100.0 if v == 1.0 else 0.0
            elif v is None:
                expected = 50.0
            elif attribute == "draft_pick" and v == UNDRAFTED_PICK:
                expected = float(UNDRAFTED_SCORE)
            else:
                worse = sum(1 for x in values if x is not None and (x < v if higher[attribute] else x > v))
                expected = 100.0 * worse / n
            assert m["score"] == pytest.approx(expected, abs=1e-9), (attribute, m)
