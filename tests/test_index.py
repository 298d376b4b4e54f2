"""Index build: source precedence, fallbacks, inclusion rules and physical-test handling."""

import datetime as dt

from peerscore.functions.measures import height_inches, height_status
from peerscore.operators import index as ix
from peerscore.operators.rollups import career_rollup, playoff_rollup, scoped_seasons, season_rollups
from peerscore.schemas import COMBINE_RESULTS, DRAFT_PICKS, PLAYERS, SEASON_STATS
from pyspark.sql import functions as F

TS = dt.datetime(2020, 5, 1)


def _players(spark, rows):
    return spark.createDataFrame([r + (None,) * (len(PLAYERS) - len(r)) for r in rows], PLAYERS)


def _stats(spark, rows):
    return spark.createDataFrame(rows, SEASON_STATS)


def _draft(spark, rows):
    return spark.createDataFrame([r + (None,) * (len(DRAFT_PICKS) - len(r)) for r in rows], DRAFT_PICKS)


def _combine(spark, rows):
    return spark.createDataFrame(rows, COMBINE_RESULTS)


def _draft_row(gsis, season=2000, pick=None, games=None, rush_yards=None, seasons_started=None):
    return (gsis, season, 1, pick, "TM", 2005, False, 0, 0, games, seasons_started, None, None, rush_yards)


def test_all_null_season_sum_is_zero_and_blocks_draft_fallback(spark):
    players = _players(spark, [("a", None, "A", "RB"), ("b", None, "B", "RB")])
    stats = _stats(spark, [("a", "REG", 2000, "T", 5, None, None, None, 0, 0, 0, TS)])
    draft = _draft(spark, [_draft_row("a", rush_yards=500.0, games=10), _draft_row("b", rush_yards=500.0, games=10)])
    empty = _combine(spark, [])
    index = ix.project_with_helpers(
        ix.merge_sources(players, season_rollups(stats), ix.draft_projection(draft), ix.combine_first_per_key(empty))
    )
    got = {r["player_id"]: r for r in index.collect()}
    assert got["a"]["career_rushing_yards"] == 0 and got["a"]["total_career_games"] == 5
    assert got["b"]["career_rushing_yards"] == 500 and got["b"]["total_career_games"] == 10


def test_two_rows_one_season_count_twice(spark):
    stats = _stats(spark, [("a", "REG", 2000, "T1", 3, 1.9, 2.9, None, 1, None, 0, TS),
                           ("a", "REG", 2000, "T2", 4, 1.9, -0.5, None, 1, 2, 0, TS)])
    r = career_rollup(stats).first()
    assert r["career_seasons"] == 2 and r["career_games"] == 7
    assert r["career_passing_yards"] == 3 and r["career_rushing_yards"] == 2 and r["career_tds"] == 4


def test_inclusion_pick_boundary(spark):
    players = _players(spark, [("p300", None, "A", "QB", None, None, None, None, 300), ("p301", None, "B", "QB", None, None, None, None, 301)])
    empty_stats = _stats(spark, [])
    out = ix.build_player_index(players, empty_stats, _draft(spark, []), _combine(spark, []))
    assert [r["player_id"] for r in out.collect()] == ["p300"]


def test_repeated_draft_rows_multiply_the_player(spark):
    players = _players(spark, [("a", None, "A", "QB")])
    draft = _draft(spark, [_draft_row("a", games=3), _draft_row("a", games=3), _draft_row(None, games=9)])
    assert ix.draft_honors_join(players, draft).count() == 2


def test_first_combine_row_wins_whole(spark):
    rows = [(2, "x", 2000, "n", "QB", "s", "6-2", 200.0, None, 10.0, None, None, None, None),
            (1, "x", 2000, "n", "QB", "s", None, None, 4.5, None, None, None, None, None),
            (3, None, 2000, "n", "QB", "s", "74", 210.0, 4.4, None, None, None, None, None)]
    out = ix.combine_first_per_key(_combine(spark, rows)).collect()
    assert len(out) == 1 and out[0]["row_ord"] == 1 and out[0]["ht"] is None and out[0]["forty"] == 4.5


def test_height_text_forms(spark):
    df = spark.createDataFrame([("6-2",), ("74",), ("6'2\"",), (" 5'11\" ",), ("tall",), ("7-9",), (None,)], "ht STRING")
    got = [(r[0], r[1]) for r in df.select(height_inches("ht"), height_status("ht")).collect()]
    assert got == [(74.0, "ok"), (74.0, "ok"), (74.0, "ok"), (71.0, "ok"), (None, "rejected"), (None, "rejected"), (None, "missing")]


def test_sample_build_keeps_first_hundred_by_id(spark):
    players = _players(spark, [(f"{i:04d}", None, "A", "QB", None, None, None, None, 1) for i in range(150, 0, -1)])
    out = ix.build_player_index(players, _stats(spark, []), _draft(spark, []), _combine(spark, []), mode="sample")
    ids = sorted(r["player_id"] for r in out.collect())
    assert ids == [f"{i:04d}" for i in range(1, 101)]


def test_index_has_declared_layout(spark, sf001):
    from peerscore.plans.index_jobs import player_index
    from peerscore.schemas import PLAYER_INDEX

    df = player_index(spark, sf001)
    assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in PLAYER_INDEX.fields]
    assert df.where(F.col("player_id").isNull()).count() == 0


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_single_pass_rollups_equal_separate_rollups(spark, odd_dir, sf001):
    from peerscore.sources.tables import read_table

    for folder in (odd_dir, sf001):
        stats = read_table(spark, folder, "season_stats")
        # Types outside REG and POST, and players with only one of the two, must not change the result.
        career = career_rollup(scoped_seasons(stats, "full", "REG"))
        playoff = playoff_rollup(scoped_seasons(stats, "full", "POST"))
        joined = career.join(playoff, "player_id", "full")
        single = season_rollups(stats, "full")
        assert single.columns == joined.columns
        assert _rows(single) == _rows(joined)


def test_single_pass_rollups_leave_missing_type_null(spark):
    stats = _stats(spark, [("a", "POST", 2000, "T", 2, None, 10.0, None, 0, 1, 0, TS),
                           ("b", "REG", 2001, "T", 3, None, None, None, 0, 0, 0, TS),
                           ("c", "PRE", 2001, "T", 3, None, None, None, 0, 0, 0, TS)])
    got = {r["player_id"]: r for r in season_rollups(stats).collect()}
    assert set(got) == {"a", "b"}
    assert got["a"]["career_seasons"] is None and got["a"]["career_games"] is None and got["a"]["playoff_games"] == 2
    assert got["a"]["playoff_rushing_yards"] == 10 and got["a"]["playoff_tds"] == 1
    assert got["b"]["playoff_games"] is None and got["b"]["career_seasons"] == 1 and got["b"]["first_year"] == 2001
