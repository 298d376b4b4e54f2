"""Quota selection: the top N per quota group against a plain-Python ranking."""

from __future__ import annotations

from peerscore.operators import selection as se

SCORES = "player_id STRING, full_name STRING, position STRING, legend_score DOUBLE"
QUOTAS = "quota_set STRING, position_group STRING, quota BIGINT"


def _scores(spark):
    # Made-up score rows: ties, a null score, a null position and historical ids.
    rows = [
        ("a1", "A1", "QB", 90.0), ("a2", "A2", "QB", 90.0), ("a3", "A3", "QB", 80.0), ("a4", "A4", "QB", None),
        ("b1", "B1", "WR", 70.0), ("b2", "B2", "WR", 75.0),
        ("c1", "C1", None, 99.0),
        ("HOF-1950-001", "H1", "QB", 95.0), ("HOF-1940-002", "H2", "WR", 97.0), ("HOF-1930-003", "H3", "RB", 96.0),
        ("k1", "K1", "K", 60.0),
    ]
    return spark.createDataFrame(rows, SCORES)


def _expected(scores, quotas, has_hist):
    groups = {}
    for pid, name, pos, score in scores:
        group = "HIST" if has_hist and pid.startswith("HOF-") else pos
        if group in quotas:
            groups.setdefault(group, []).append((pid, name, pos, score))
    out = set()
    for group, members in groups.items():
        # Score descending with NULL last, then id ascending.
        members.sort(key=lambda r: (r[3] is None, -(r[3] or 0.0), r[0]))
        for rank, (pid, name, pos, score) in enumerate(members[: quotas[group]], start=1):
            out.add((pid, name, pos, group, score, rank, quotas[group]))
    return out


def test_quota_selection_matches_plain_ranking(spark):
    scores = _scores(spark)
    raw = [tuple(r) for r in scores.collect()]
    quota_rows = [
        ("std", "QB", 3), ("std", "WR", 1), ("std", "K", 5), ("std", "OL", 2),
        ("hist", "QB", 2), ("hist", "WR", 5), ("hist", "HIST", 2),
    ]
    quotas = spark.createDataFrame(quota_rows, QUOTAS)
    for quota_set, has_hist in (("std", False), ("hist", True)):
        wanted = {g: q for s, g, q in quota_rows if s == quota_set}
        got = {tuple(r) for r in se.quota_selection(scores, quotas, quota_set).collect()}
        assert got == _expected(raw, wanted, has_hist)


def test_unknown_quota_set_selects_nobody(spark):
    quotas = spark.createDataFrame([("std", "QB", 3)], QUOTAS)
    assert se.quota_selection(_scores(spark), quotas, "missing").count() == 0


def test_manifest_covers_every_player_once(spark):
    scores = _scores(spark)
    quotas = spark.createDataFrame([("s", "QB", 1), ("s", "WR", 1)], QUOTAS)
    manifest = se.selection_manifest(scores, quotas, "s", flex_places=1)
    rows = manifest.collect()
    assert sorted(r["player_id"] for r in rows) == sorted(r["player_id"] for r in scores.collect())
    status = {r["player_id"]: r["status"] for r in rows}
    assert status["HOF-1950-001"] == "selected" and status["HOF-1940-002"] == "selected"
    # The best historical player left over takes the one flex place.
    assert status["HOF-1930-003"] == "flex"
    assert status["a1"] == "missed" and status["c1"] == "missed"


def test_selection_funnel_counts_and_retention(spark):
    index = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "player_id STRING")
    scores = spark.createDataFrame([("a", "QB"), ("b", "WR"), ("c", "QB")], "player_id STRING, position STRING")
    selection = spark.createDataFrame([("a", "QB"), ("c", "QB")], "player_id STRING, position STRING")
    eras = spark.createDataFrame([("a", "1990s"), ("c", None)], "player_id STRING, era STRING")
    got = {(r["breakdown"], r["key"]): (r["rows"], r["retention"]) for r in se.selection_funnel(index, scores, selection, eras).collect()}
    assert got == {
        ("stage", "index"): (4, 1.0),
        ("stage", "scored"): (3, 0.75),
        ("stage", "selected"): (2, 0.5),
        ("position", "QB"): (2, None),
        ("era", "1990s"): (1, None),
        ("era", None): (1, None),
    }
