"""Streams survive restarts; snapshots refuse overwrite; exports round-trip exactly."""

import datetime as dt
import os
import tempfile

import pytest

from peerscore.plans import stream_jobs as st
from peerscore.sources.tables import read_table


def test_rerun_from_checkpoint_does_not_double_count(spark, sf001):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = st.stream_career_totals_job(spark, sf001, run_dir=run)
    rows_first = sorted(first.collect())
    again = st.stream_career_totals_job(spark, sf001, run_dir=run)
    assert sorted(again.collect()) == rows_first


def test_late_deliveries_restart_keeps_counts(spark, sf001):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    a = sorted(st.stream_late_deliveries_job(spark, sf001, run_dir=run).collect())
    b = sorted(st.stream_late_deliveries_job(spark, sf001, run_dir=run).collect())
    assert a == b and sum(r["rows"] for r in a) == read_table(spark, sf001, "season_stats").count()


def _split_feed(source_dir: str, parts: int = 3) -> tuple[str, str]:
    """Two folders: the season table split into several files (the last repeating earlier rows), and it whole."""
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(source_dir, "season_stats.parquet"))
    split = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    whole = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    step = max(1, -(-table.num_rows // parts))
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(split, f"season_stats_{i}.parquet"))
    # Redelivered rows arrive in a later batch.
    pq.write_table(table.slice(0, min(step, table.num_rows)), os.path.join(split, f"season_stats_{parts}.parquet"))
    pq.write_table(table, os.path.join(whole, "season_stats.parquet"))
    return split, whole


@pytest.mark.parametrize("source", ["odd_dir", "sf001"])
def test_several_batches_equal_the_batch_result(spark, request, source):
    from helpers import assert_matches_sql

    from peerscore.plans import feed_jobs as fe

    # The stream reads the split files one per batch; the SQL reads the whole table.
    split, whole = _split_feed(request.getfixturevalue(source))
    totals = st.stream_career_totals_job(spark, split)
    assert_matches_sql(totals, st.STREAM_CAREER_TOTALS_SQL, whole)
    late = st.stream_late_deliveries_job(spark, split)
    # Every delivery counts, repeats included.
    delivered = sum(spark.read.parquet(os.path.join(split, n)).count() for n in os.listdir(split))
    assert sum(r["rows"] for r in late.collect()) == delivered
    merged = fe.season_stats_merge_job(spark, split)
    assert_matches_sql(merged, st.SEASON_STATS_MERGE_SQL, whole)


@pytest.mark.parametrize("job", ["totals", "merge"])
def test_new_files_after_a_stop_and_compaction(spark, odd_dir, monkeypatch, job):
    from helpers import assert_matches_sql

    from peerscore.operators.quality import STAT_KEY, latest_per_key
    from peerscore.schemas import SEASON_STATS
    from peerscore.streaming import feeds

    monkeypatch.setattr(feeds, "COMPACT_EVERY", 2)
    split, whole = _split_feed(odd_dir)
    run, folder = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    schema, keys, combine, sql = {
        "totals": (feeds.CAREER_TOTALS, ["player_id"], None, st.STREAM_CAREER_TOTALS_SQL),
        "merge": (feeds.merge_schema(), list(STAT_KEY), latest_per_key, st.SEASON_STATS_MERGE_SQL),
    }[job]
    names = sorted(os.listdir(split))
    for some in (names[:1], names[1:]):  # the stream stops after the first file
        for name in some:
            os.link(os.path.join(split, name), os.path.join(folder, name))
        feed = feeds.read_feed(spark, folder, "season_stats", SEASON_STATS)
        if job == "totals":
            st.stream_career_totals_job(spark, folder, run_dir=run)
        else:
            feeds.merge_stream(feed, f"{run}/table", f"{run}/checkpoint", schema)
    assert feeds._committed(spark, f"{run}/table", "up_to")
    feeds.compact(spark, f"{run}/table", schema, keys, combine)
    last = feeds._committed(spark, f"{run}/table", "up_to")[-1]
    assert last == feeds._committed(spark, f"{run}/table", "batch")[-1]
    compacted = spark.read.parquet(f"{run}/table/up_to={last}")
    assert compacted.count() == compacted.select(*keys).distinct().count() > 0
    assert_matches_sql(feeds.read_keyed_table(spark, f"{run}/table", schema, keys, combine), sql, whole)
