"""Selection pool, shortlist, score changes and careers per person, against plain-Python results on made-up rows."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from peerscore.operators import selection as se
from peerscore.operators.rollups import person_careers
from peerscore.plans import pool_jobs
from peerscore.schemas import SEASON_STATS
from peerscore.sources.tables import read_table

SCORES = "player_id STRING, full_name STRING, position STRING, legend_score DOUBLE, is_manually_curated BOOLEAN"

PERSON_CAREERS_SQL = """
WITH named AS (
  SELECT s.* REPLACE (coalesce(p.cluster_id, s.player_id) AS player_id)
  FROM season_stats s LEFT JOIN persons p ON s.player_id = p.gsis_id
  WHERE season_type = 'REG' AND season BETWEEN 1970 AND 2023
), latest AS (
  SELECT * FROM named
  QUALIFY row_number() OVER (PARTITION BY player_id, season, recent_team ORDER BY loaded_at DESC, games DESC NULLS LAST,
    passing_yards DESC NULLS LAST, rushing_yards DESC NULLS LAST, receiving_yards DESC NULLS LAST, passing_tds DESC NULLS LAST,
    rushing_tds DESC NULLS LAST, receiving_tds DESC NULLS LAST) = 1
)
SELECT player_id, (SELECT count(*) FROM persons p WHERE p.cluster_id = latest.player_id), count(DISTINCT season), coalesce(sum(games), 0),
       coalesce(sum(CASE WHEN NOT isnan(passing_yards) THEN passing_yards END), 0),
       coalesce(sum(CASE WHEN NOT isnan(rushing_yards) THEN rushing_yards END), 0),
       coalesce(sum(CASE WHEN NOT isnan(receiving_yards) THEN receiving_yards END), 0),
       coalesce(sum(passing_tds), 0), coalesce(sum(rushing_tds), 0), coalesce(sum(receiving_tds), 0)
FROM latest GROUP BY player_id
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_careers_match_sql(spark, data_root, folder):
    from peerscore.operators.identity import identity_clusters

    base = f"{data_root}/{folder}"
    db = duckdb.connect()
    db.register("persons", identity_clusters(read_table(spark, base, "players")).distinct().toPandas())
    db.execute(f"CREATE VIEW season_stats AS SELECT * FROM '{base}/season_stats.parquet'")
    wanted = {r[0]: tuple(map(float, r[1:])) for r in db.execute(PERSON_CAREERS_SQL).fetchall()}
    rows = pool_jobs.merged_careers_job(spark, base).collect()
    assert len(rows) == len(wanted)
    for r in rows:
        assert tuple(map(float, r[1:])) == pytest.approx(wanted[r.person_id])


def test_person_careers_merge_ids_and_replace_deliveries(spark):
    def stat(player, season, games, day, team="AAA"):
        return (player, "REG", season, team, games, 1.5, float("nan"), None, 1, 0, 0, dt.datetime(2020, 1, day))

    # a and b are one person; the second delivery of 2001 replaces the first, whoever it names.
    rows = [stat("a", 2001, 3, 1), stat("b", 2001, 5, 2), stat("b", 2001, 5, 2), stat("b", 2002, 7, 1, None), stat("x", 2001, 2, 1)]
    persons = spark.createDataFrame([("a", "a", 2), ("b", "a", 2), ("c", "c", 1)], "gsis_id STRING, cluster_id STRING, size BIGINT")
    got = {tuple(r) for r in person_careers(spark.createDataFrame(rows, SEASON_STATS), persons).collect()}
    assert got == {("a", 2, 2, 12, 3.0, 0.0, 0.0, 2, 0, 0), ("x", 0, 1, 2, 1.5, 0.0, 0.0, 1, 0, 0)}


def test_places_and_changes(spark):
    old = [("a", "A", "QB", 90.0, False), ("b", "B", "QB", 90.0, False), ("c", "C", "QB", None, False), ("d", "D", None, 5.0, False)]
    new = [("b", "B", "QB", 90.0, False), ("b", "B", "K", 90.0, False), ("c", "C", "QB", None, False), ("d", "D", None, 5.0, False), ("e", "E", "QB", 95.0, False)]
    before, after = (se.with_places(spark.createDataFrame(rows, SCORES)) for rows in (old, new))
    assert {tuple(r) for r in before.collect()} == {("a", "QB", 90.0, 1), ("b", "QB", 90.0, 2), ("c", "QB", None, 3), ("d", None, 5.0, 1)}
    assert {tuple(r) for r in se.score_changes(before, after).collect()} == {
        ("a", "left", "QB", None, 90.0, None, 1, None),
        ("b", "moved", "QB", "K", 90.0, 90.0, 2, 1),
        ("c", "moved", "QB", "QB", None, None, 3, 2),
        ("e", "entered", None, "QB", None, 95.0, None, 1),
    }
    assert se.score_changes(before, before).count() == 0


def test_shortlist_fills_open_places(spark):
    rows = [("a", "A", "QB", 80.0, False), ("a", "A", "QB", 70.0, False), ("b", "B", "QB", 80.0, False), ("c", "C", "QB", 60.0, False),
            ("m", "M", "QB", 99.0, True), ("k", "K", "K", 50.0, False)]
    manual = spark.createDataFrame([("m", "QB"), ("n", "K"), ("o", "K")], "player_id STRING, position STRING")
    got = se.curation_shortlist(spark.createDataFrame(rows, SCORES), manual, {"QB": 3, "K": 1, "P": 2})
    assert {tuple(r) for r in got.collect()} == {("QB", 1, "a", "A", 80.0, 2), ("QB", 2, "b", "B", 80.0, 2)}


def test_selection_pool_snapshot(spark, sf001, tmp_path):
    day = dt.date(2024, 1, 2)
    pool, manifest, report = pool_jobs.build_selection_pool(spark, sf001, str(tmp_path), day)
    rows = pool.collect()
    assert rows and len({r.player_id for r in rows}) == len(rows) == manifest.first().row_count
    by_position = {}
    for r in sorted(rows, key=lambda r: (r.position, r.place)):
        by_position.setdefault(r.position, []).append(r)
    for members in by_position.values():
        assert [r.place for r in members] == list(range(1, len(members) + 1))
        assert members == sorted(members, key=lambda r: (-(r.legend_score or 0), r.player_id))
    stages = {r.of: r.rows for r in report.collect() if r.figure == "stage"}
    assert stages["selected"] == len(rows) <= stages["scored"] <= stages["candidates"]
    with pytest.raises(Exception, match="ALREADY_EXISTS|already exists"):
        pool_jobs.build_selection_pool(spark, sf001, str(tmp_path), day)
