"""Reports on scores, feed intake, rating scale, archetype adjustments, qualification paths and rank scores."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from peerscore.config import POSITION_ALIASES
from peerscore.operators import ratings, reports, selection
from peerscore.plans import curation_jobs, feed_jobs
from peerscore.schemas import CURATION_FILES, PLAYER_INDEX, PLAYERS
from peerscore.sources.tables import read_table

SCORES = "player_id string, full_name string, position string, legend_score double, source_tier int, is_manually_curated boolean"


@pytest.fixture(scope="module")
def scores(spark):
    """Made-up scores with a tie, a missing score and a missing position."""
    rows = [
        ("b", "Bo", "QB", 90.0, 0, False), ("a", "Al", "QB", 90.0, 0, False), ("c", "Cy", "QB", 99.0, 1, True),
        ("d", "Di", "TE", 70.5, 0, False), ("e", "Ed", "TE", None, 2, True), ("f", "Fy", None, 10.0, 0, False), ("g", "Gus", "K", None, 0, False),
    ]
    return spark.createDataFrame(rows, SCORES)


def test_score_reports(scores):
    whole = reports.score_summary(scores).first()
    assert (whole.rows, whole.positions, whole.min_score, whole.max_score) == (7, 3, 10.0, 99.0)
    assert whole.mean_score == pytest.approx((90 + 90 + 99 + 70.5 + 10) / 5)
    assert tuple(reports.score_source_breakdown(scores).first()) == (2, 5, 99.0, 99.0)
    best = {r.position: r.player_id for r in reports.top_scorer_per_position(scores.where("player_id != 'c'")).collect()}
    assert best == {"QB": "a", "TE": "d", None: "f"}


def test_feed_intake_keeps_good_rows_once(spark, odd_dir, tmp_path):
    raw = read_table(spark, odd_dir, "season_stats", nan_to_null_values=False)

    def plain(row):
        return tuple(None if isinstance(v, float) and math.isnan(v) else v for v in row)

    good, bad = set(), 0
    for r in raw.collect():
        fine = r.player_id and r.player_id.strip() and r.season_type in ("REG", "POST") and r.season is not None and 1970 <= r.season <= 2023 and (r.games is None or r.games >= 0)
        if fine:
            good.add(plain(r))
        else:
            bad += 1
    for _ in range(2):  # a rerun replaces the tables
        accepted, rejected = feed_jobs.ingest_season_stats(spark, odd_dir, str(tmp_path))
        rows = [tuple(r) for r in accepted.collect()]
        assert len(rows) == len(good) and set(rows) == good
        assert bad and rejected.count() >= 1 and rejected.where("reason IS NULL").count() == 0


def test_rating_scale_equals_a_plain_count(spark, sf001):
    players = read_table(spark, sf001, "players")
    groups = defaultdict(list)
    for r in players.collect():
        if r.position is not None:
            groups[POSITION_ALIASES.get(r.position, r.position)].append(r)
    expected = {}
    for members in groups.values():
        for r in members:
            for attribute in ("height", "weight"):
                below = sum(o[attribute] is not None and r[attribute] is not None and o[attribute] < r[attribute] for o in members)
                pct = 50.0 if r[attribute] is None else 100 * below / len(members)
                expected[r.gsis_id, attribute] = (pytest.approx(pct), math.floor(40 + pct / 100 * 59 + 0.5))
    found = {(r.gsis_id, r.attribute_key): (r.percentile, r.rating) for r in ratings.rating_scale(players).collect()}
    assert found == expected


def test_archetypes_adjust_by_five_points_at_most(spark):
    grades = spark.createDataFrame([("a", "speed", 80.0), ("a", "tackle", 97.0), ("b", "speed", 41.0), ("c", "speed", 60.0)], "player_id string, attribute_key string, rating double")
    styles = spark.createDataFrame([("a", "fast"), ("b", "heavy")], "player_id string, archetype string")
    changes = spark.createDataFrame([("fast", "speed", 9.0), ("fast", "tackle", 4.0), ("heavy", "speed", -3.0)], "archetype string, attribute_key string, modifier double")
    found = {(r.player_id, r.attribute_key): (r.adjustment, r.rating) for r in ratings.archetype_modifiers(grades, styles, changes).collect()}
    assert found == {("a", "speed"): (5.0, 85.0), ("a", "tackle"): (4.0, 99.0), ("b", "speed"): (-3.0, 40.0), ("c", "speed"): (0.0, 60.0)}


def index_rows(spark, rows):
    names = [f.name for f in PLAYER_INDEX.fields]
    zero = {f.name: 0 for f in PLAYER_INDEX.fields if f.dataType.typeName() == "long"}
    base = dict.fromkeys(names) | zero | {"hof_flag": False, "draft_pick": 999, "def_sacks": 0.0}
    return spark.createDataFrame([tuple((base | r)[n] for n in names) for r in rows], PLAYER_INDEX)


def test_qualification_paths(spark):
    # Made-up careers, one at each side of every limit.
    cases = {
        "peak": [{"pro_bowls": 3, "career_seasons": 8, "total_career_games": 33}, {"all_pros": 1, "total_career_games": 33}, {"hof_flag": True, "total_career_games": 33}],
        "longevity": [{"career_seasons": 12, "pro_bowls": 1}, {"career_seasons": 15}],
        "impact": [{"draft_pick": 10, "career_seasons": 8}],
        None: [
            {"pro_bowls": 3, "career_seasons": 9, "total_career_games": 33}, {"pro_bowls": 3, "career_seasons": 8, "total_career_games": 32},
            {"hof_flag": True, "total_career_games": 32}, {"career_seasons": 14}, {"career_seasons": 11, "pro_bowls": 1},
            {"draft_pick": 11, "career_seasons": 8}, {"draft_pick": 10, "career_seasons": 7},
        ],
    }
    rows, expected = [], {}
    for path, careers in cases.items():
        for career in careers:
            name = f"p{len(rows)}"
            rows.append({"player_id": name, "primary_pos": "QB"} | career)
            expected[name] = {path} - {None}
    # The five best passers qualify after six seasons.
    for i in range(6):
        rows.append({"player_id": f"best{i}", "primary_pos": "QB", "career_passing_yards": 9000 - i, "career_seasons": 6 if i else 5})
        expected[f"best{i}"] = {"impact"} if 0 < i < 5 else set()
    tenure = spark.createDataFrame([], "player_id string, team string, seasons long")
    found = selection.qualification_paths(index_rows(spark, rows), tenure).collect()
    assert {r.player_id: {p for p in ("peak", "longevity", "impact") if r[p]} for r in found} == expected
    assert all(r.qualifies == bool(expected[r.player_id]) for r in found)


def test_rank_score_blends_four_percentiles(spark):
    rows = [{"player_id": f"p{i}", "primary_pos": "RB", "career_rushing_yards": 100 * i, "pro_bowls": 3 - i} for i in range(4)]
    peaks = spark.createDataFrame([("p0", 50.0, 1990), ("p1", 40.0, 1991), ("p2", 90.0, 2003), ("p3", 95.0, 2004)], "player_id string, peak_yards double, peak_end_season int")
    found = {r.player_id: r.rank_score for r in selection.rank_score(index_rows(spark, rows), peaks).collect()}
    share = {"peak": [25, 0, 50, 75], "career": [0, 25, 50, 75], "era": [50, 0, 0, 50], "honors": [75, 50, 25, 0]}
    weights = {"peak": 0.35, "career": 0.35, "era": 0.15, "honors": 0.15}
    assert found == {f"p{i}": pytest.approx(sum(weights[k] * v[i] for k, v in share.items())) for i in range(4)}


def test_validation_verdict_and_written_table(spark, sf001, tmp_path):
    result = curation_jobs.validate_curation(spark, sf001, str(tmp_path / "found"))
    assert not result.passed and result.summary is None
    assert spark.read.parquet(result.path).count() == result.violations.count() > 0
    with pytest.raises(ValueError, match="violations"):
        curation_jobs.validate_curation(spark, sf001, str(tmp_path / "again"), strict=True)
    # A made-up list without faults.
    entries = "".join(f"  - player_id: p{i}\n    full_name: Name {i}\n    legend_score: {98 + i % 3}\n    tier: 1\n" for i in range(32))
    import datetime as dt

    files = spark.createDataFrame([("qb_legends.yaml", f"position: QB\ntarget_count: 32\nlegends:\n{entries}", dt.datetime(2024, 1, 1))], CURATION_FILES)
    files.write.parquet(str(tmp_path / "tables" / "curation_files.parquet"))
    blank = dict.fromkeys(f.name for f in PLAYERS.fields)
    players = spark.createDataFrame([tuple((blank | {"gsis_id": f"p{i}"}).values()) for i in range(32)], PLAYERS)
    players.write.parquet(str(tmp_path / "tables" / "players.parquet"))
    read_table(spark, sf001, "historical_players").write.parquet(str(tmp_path / "tables" / "historical_players.parquet"))
    clean = curation_jobs.validate_curation(spark, str(tmp_path / "tables"), str(tmp_path / "none"), strict=True)
    assert clean.passed and clean.violations.count() == 0
    assert tuple(clean.summary.first()) == (32, 1)
    assert clean.histogram.agg(F.count("*")).first()[0] == 3
