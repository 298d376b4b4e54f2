"""Season rates among peers, and the running totals that rank them."""

import pytest
from pyspark.sql import functions as F

from peerscore.operators.ordering import number_rows, running_totals
from peerscore.operators.season_rates import SEASON_METRICS_SQL, season_metrics
from peerscore.sources.tables import read_table
from tests.helpers import assert_matches_sql, rows


def both(spark, base_dir):
    return read_table(spark, base_dir, "season_stats", nan_to_null_values=False), read_table(spark, base_dir, "players")


def test_equals_sql(spark, sf01):
    found = season_metrics(*both(spark, sf01))
    assert found.count() > 1000
    assert_matches_sql(found, SEASON_METRICS_SQL, sf01)


def test_odd_rows_and_replayed_deliveries(spark, odd_dir):
    stats, players = both(spark, odd_dir)
    once = rows(season_metrics(stats, players))
    assert once == rows(season_metrics(stats.union(stats.where("season < 2000")), players))
    assert season_metrics(stats.limit(0), players).count() == 0


@pytest.mark.parametrize("parts", ["1", "7"])
def test_running_totals_of_a_group_spread_over_tasks(spark, parts):
    values = spark.range(5000).select(F.when(F.col("id") % 50 != 0, F.lit("big")).alias("g"), F.col("id").alias("v"), (F.col("id") % 5).alias("n"))
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {(r.g, r.v): r.before for r in running_totals(values, ["g"], "v", "n", "before").collect()}
        places = [(r.v, r.place) for r in number_rows(values, [F.desc("v")]).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sums = {"big": 0, None: 0}
    for v in range(5000):
        g = "big" if v % 50 else None
        assert found[g, v] == sums[g]
        sums[g] += v % 5
    assert sorted(places) == [(v, 5000 - v) for v in range(5000)]
