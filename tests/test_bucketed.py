"""The index from bucketed tables equals the index from the sources, and its joins by id move no rows."""

import pytest

from helpers import rows
from peerscore.plans import index_jobs
from peerscore.sources.bucketed import bucket_players, forget
from peerscore.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_index_from_buckets(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    before = {t.name for t in spark.catalog.listTables()}
    assert rows(index_jobs.index_from_buckets_job(spark, base)) == rows(index_jobs.player_index(spark, base))
    assert {t.name for t in spark.catalog.listTables()} == before


def test_joins_by_id_need_no_exchange(spark, sf001):
    tables = bucket_players(*(read_table(spark, sf001, t) for t in ("players", "season_stats", "draft_picks")), buckets=4)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        index = index_jobs.index_from_buckets(spark, tables, read_table(spark, sf001, "combine_results"))
        plan = index._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        forget(spark, tables)
    # Only the join with physical tests, which have another id, shuffles its two sides.
    assert plan.count("SortMergeJoin") == 3
    exchanges = [line for line in plan.splitlines() if "Exchange " in line]
    assert exchanges and all("pfr_id" in line or "_pfr_key" in line for line in exchanges), plan
