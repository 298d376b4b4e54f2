"""Cohort percentiles: exact cases, NULL handling, sentinels, both join plans, and a brute-force check."""

import random

import pytest
from pyspark.sql import functions as F

from peerscore.operators.percentiles import Metric, cohort_percentile_by_rank, cohort_percentiles, probe_percentiles


def _pct(spark, values, higher=True, **metric_kwargs):
    df = spark.createDataFrame([(i, "c", None if v is None else float(v)) for i, v in enumerate(values)], "id INT, cohort STRING, v DOUBLE")
    out = cohort_percentiles(df, ["id"], "cohort", [Metric("v", "v", higher, **metric_kwargs)])
    return [r["pct"] for r in out.orderBy("id").collect()]


def test_strictly_below_share_of_all_rows(spark):
    assert _pct(spark, [10, 20, 30, 40, 50]) == [0.0, 20.0, 40.0, 60.0, 80.0]


def test_lower_is_better(spark):
    assert _pct(spark, [4.3, 4.4, 4.5, 4.6, 4.7], higher=False) == [80.0, 60.0, 40.0, 20.0, 0.0]


def test_ties_share_and_null_scores_neutral_but_counts(spark):
    assert _pct(spark, [10, 20, 20, 30, None]) == [0.0, 20.0, 20.0, 60.0, 50.0]


def test_nan_is_missing(spark):
    assert _pct(spark, [10.0, float("nan"), 30.0]) == [0.0, 50.0, 100 / 3]


def test_undrafted_sentinel(spark):
    got = _pct(spark, [1, 50, 999, None], higher=False, fill=999, fixed=((999, 10),))
    assert got == [75.0, 50.0, 10.0, 10.0]


def test_probe_scores_outside_population(spark):
    pop = spark.createDataFrame([("c", float(v)) for v in (10, 20, 30, 40, 50)], "cohort STRING, v DOUBLE")
    probes = spark.createDataFrame(
        [(1, "c", 30.0), (2, "c", 60.0), (3, "c", 5.0), (4, "c", None), (5, "empty", 25.0)],
        "id INT, cohort STRING, p DOUBLE",
    )
    out = probe_percentiles(pop, probes, "cohort", "v", ["id"], "p")
    assert {r["id"]: r["pct"] for r in out.collect()} == {1: 40.0, 2: 100.0, 3: 0.0, 4: 50.0, 5: 50.0}


@pytest.mark.parametrize("split_hot", [False, True])
def test_matches_brute_force_and_rank_plan(spark, split_hot):
    rnd = random.Random(5)
    data = []
    for i in range(600):
        cohort = rnd.choice(["a", "b", "b", "c"])
        # Many zeros (a hot value), ties and NULLs, as in career statistics.
        v = rnd.choice([0.0, 0.0, 0.0, None, float(rnd.randint(1, 40))])
        data.append((i, cohort, v))
    df = spark.createDataFrame(data, "id INT, cohort STRING, v DOUBLE")
    out = cohort_percentiles(df, ["id"], "cohort", [Metric("v", "v")], split_hot=split_hot, min_hot_rows=1)
    got = {r["id"]: r["pct"] for r in out.collect()}
    for i, c, v in data:
        peers = [x for _, cc, x in data if cc == c]
        expected = 50.0 if v is None else 100.0 * sum(1 for x in peers if x is not None and x < v) / len(peers)
        assert got[i] == pytest.approx(expected)
    ranked = df.withColumn("r", cohort_percentile_by_rank(df, "cohort", "v")).collect()
    assert all(got[r["id"]] == pytest.approx(r["r"]) for r in ranked)


def test_result_does_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(i, f"c{i % 3}", float(i % 17)) for i in range(300)], "id INT, cohort STRING, v DOUBLE")
    a = cohort_percentiles(df, ["id"], "cohort", [Metric("v", "v")]).select("id", "pct")
    b = cohort_percentiles(df.repartition(7, F.rand(3)), ["id"], "cohort", [Metric("v", "v")]).select("id", "pct")
    assert sorted(a.collect()) == sorted(b.collect())
