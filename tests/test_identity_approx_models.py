"""Identity clusters, approximate statistics and models, checked against exact or held-out results."""

import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from peerscore.plans import analysis_jobs as an
from peerscore.plans import rating_jobs as ra
from peerscore.sources.tables import read_table


def _key(name):
    s = "".join(c for c in unicodedata.normalize("NFKD", name.replace(".", "")) if not unicodedata.combining(c))
    return " ".join(s.lower().split())


def test_identity_clusters_match_union_find(spark, odd_dir):
    players = read_table(spark, odd_dir, "players").select("gsis_id", "pfr_id", "display_name", "birth_date").collect()
    parent = {p["gsis_id"]: p["gsis_id"] for p in players}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra_, rb = find(a), find(b)
        if ra_ != rb:
            parent[max(ra_, rb)] = min(ra_, rb)

    seen = {}
    for p in players:
        keys = []
        if p["display_name"] is not None and p["birth_date"] is not None:
            keys.append(("n", _key(p["display_name"]), p["birth_date"]))
        if p["pfr_id"] is not None:
            keys.append(("p", p["pfr_id"]))
        for k in keys:
            if k in seen:
                union(seen[k], p["gsis_id"])
            else:
                seen[k] = p["gsis_id"]
    members = {}
    for g in parent:
        members.setdefault(find(g), []).append(g)
    expected = {g: (min(members[find(g)]), len(members[find(g)])) for g in parent}
    got = {r["gsis_id"]: (r["cluster_id"], r["size"]) for r in an.identity_clusters_job(spark, odd_dir).collect()}
    assert got == expected


def test_approx_cohort_percentile_within_one_point(spark, sf01):
    exact = {r["gsis_id"]: r["height_pct"] for r in __import__("peerscore.plans.scoring_jobs", fromlist=["x"]).cohort_percentile_job(spark, sf01).collect()}
    approx = {r["gsis_id"]: r["height_pct"] for r in an.approx_cohort_percentile_job(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    assert max(abs(approx[k] - exact[k]) for k in exact) <= 1.0


def test_approx_distinct_within_five_percent(spark, sf01):
    stats = read_table(spark, sf01, "season_stats").where(F.col("season_type").isin("REG", "POST"))
    exact = {r["season"]: r["n"] for r in stats.groupBy("season").agg(F.count_distinct("player_id").alias("n")).collect()}
    got = {r["season"]: r["players"] for r in an.approx_distinct_players_by_season_job(spark, sf01).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[s] - exact[s]) <= 0.05 * exact[s] for s in exact)


def test_approx_quartiles_rank_within_one_percent(spark, sf01):
    stats = read_table(spark, sf01, "season_stats").where(
        (F.col("season_type") == "REG") & F.col("rushing_yards").isNotNull() & (F.col("player_id") != "00-0000000")
    )
    values = {}
    for r in stats.select("season", "rushing_yards").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in an.approx_yardage_quantiles_job(spark, sf01).collect():
        vals = sorted(values[r["season"]])
        n = len(vals)
        lo = sum(1 for v in vals if v < r["value"])
        hi = sum(1 for v in vals if v <= r["value"])
        target = r["q"] * n
        assert r["value"] in vals
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_archetype_members_sit_in_the_nearest_cluster(spark, sf01):
    from peerscore.operators.ml import ARCHETYPE_FEATURES, standardize_within

    feats = ra.player_archetype_features(spark, sf01)
    clusters = ra.archetype_clusters_job(spark, sf01)
    z = standardize_within(feats, "position_group").join(clusters.drop("position_group"), "gsis_id").toPandas()
    cols = [f"z_{c}" for c in ARCHETYPE_FEATURES]
    for _, grp in z.groupby("position_group"):
        cents = grp.groupby("cluster")[cols].mean()
        pts = grp[cols].to_numpy()
        d = ((pts[:, None, :] - cents.to_numpy()[None, :, :]) ** 2).sum(axis=2)
        nearest = cents.index.to_numpy()[d.argmin(axis=1)]
        assert (nearest == grp["cluster"].to_numpy()).mean() >= 0.97


def test_rating_model_beats_the_mean_on_held_out_players(spark, sf01):
    from peerscore.operators.ml import train_rating_model

    labels = ra.rating_labels(spark, sf01)
    features = ra.rating_features(spark, sf01)
    held = F.abs(F.xxhash64("gsis_id")) % 5 == 0
    train, test = labels.where(~held), labels.where(held)
    model = train_rating_model(train, features, ra.PREDICTION_FEATURES)
    pred = model.transform(test.join(features, "gsis_id")).select("attribute_key", "label", "prediction").toPandas()
    means = train.groupBy("attribute_key").agg(F.avg("label").alias("m")).toPandas().set_index("attribute_key")["m"]
    base = pred["attribute_key"].map(means)
    rmse = float(np.sqrt(((pred["prediction"].clip(40, 99) - pred["label"]) ** 2).mean()))
    rmse_base = float(np.sqrt(((base - pred["label"]) ** 2).mean()))
    assert rmse < rmse_base


def test_impute_reproduces_least_squares(spark, sf01):
    players = read_table(spark, sf01, "players").toPandas()
    got = {r["gsis_id"]: r["weight_filled"] for r in ra.impute_measurements_job(spark, sf01).collect()}
    assert got
    from peerscore.config import POSITION_ALIASES

    players["g"] = players["position"].map(lambda p: POSITION_ALIASES.get(p, p) if p is not None else None)
    for g, grp in players.dropna(subset=["g"]).groupby("g"):
        fit = grp.dropna(subset=["height", "weight"])
        if len(fit) < 2 or fit["height"].var() == 0:
            continue
        b, a = np.polyfit(fit["height"], fit["weight"], 1)
        for _, r in grp[grp["weight"].isna() & grp["height"].notna()].iterrows():
            assert got[r["gsis_id"]] == pytest.approx(a + b * r["height"], rel=1e-6)


def test_identity_clusters_follow_a_long_chain(spark):
    import datetime as dt

    from peerscore.operators.identity import identity_clusters
    from peerscore.schemas import PLAYERS

    # Made-up players: p9-p8 share a name and birth date, p8-p7 a second id, p7-p6 a name and
    # birth date, and so on, so the smallest id needs several rounds to reach the far end.
    day = dt.date(1980, 1, 1)
    rows = []
    for i in range(9, 1, -1):
        pair = (9 - i) // 2
        pfr = f"X{(10 - i) // 2}" if i < 9 else None
        rows.append((f"p{i}", pfr, f"Name {pair}", None, None, day, None, None, None, None, None))
    rows.append(("q1", None, "Alone", None, None, day, None, None, None, None, None))
    players = spark.createDataFrame(rows, PLAYERS)
    got = {r["gsis_id"]: (r["cluster_id"], r["size"]) for r in identity_clusters(players).collect()}
    chain = [f"p{i}" for i in range(2, 10)]
    assert {got[p] for p in chain} == {("p2", 8)}
    assert got["q1"] == ("q1", 1)
