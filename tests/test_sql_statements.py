"""Jobs compared with the SQL that states their results, on the smallest tables and on the odd-row copy."""

import os

import pytest

from peerscore.plans import analysis_jobs as an
from peerscore.plans import feed_jobs as fe
from peerscore.plans import index_jobs as ix
from peerscore.plans import rating_jobs as ra
from peerscore.plans import report_jobs as rp
from peerscore.plans import scoring_jobs as sc
from peerscore.plans import stream_jobs as st

from helpers import assert_matches_sql

CASES = [
    (ix.scoped_source_scan, ix.SCOPED_SOURCE_SCAN_SQL),
    (ix.career_rollup_job, ix.CAREER_ROLLUP_SQL),
    (ix.playoff_rollup_job, ix.PLAYOFF_ROLLUP_SQL),
    (ix.combine_first_job, ix.COMBINE_FIRST_PER_KEY_SQL),
    (ix.draft_honors_join_job, ix.DRAFT_HONORS_JOIN_SQL),
    (ix.career_games_fallback_job, ix.CAREER_GAMES_FALLBACK_SQL),
    (ix.touchdown_totals_job, ix.TOUCHDOWN_TOTALS_SQL),
    (ix.sample_limit_job, ix.SAMPLE_LIMIT_SQL),
    (fe.combine_height_inches_job, fe.COMBINE_HEIGHT_INCHES_SQL),
    (rp.index_summary_job, rp.INDEX_SUMMARY_SQL),
    (rp.stat_coverage_job, rp.STAT_COVERAGE_SQL),
    (rp.index_quality_profile_job, rp.INDEX_QUALITY_PROFILE_SQL),
    (rp.top_positions_job, rp.TOP_POSITIONS_SQL),
    (sc.position_normalize_job, sc.POSITION_NORMALIZE_SQL),
    (sc.cohort_size_gate_job, sc.COHORT_SIZE_GATE_SQL),
    (sc.min_games_filter_job, sc.MIN_GAMES_FILTER_SQL),
    (sc.cohort_percentile_job, sc.COHORT_PERCENTILE_SQL),
    (sc.forty_time_percentile_job, sc.FORTY_TIME_PERCENTILE_SQL),
    (sc.draft_pick_score_job, sc.DRAFT_PICK_SCORE_SQL),
    (sc.probe_percentile_job, sc.PROBE_PERCENTILE_SQL),
    (sc.historical_lookup_job, sc.HISTORICAL_LOOKUP_SQL),
    (fe.union_historical_job, fe.UNION_HISTORICAL_SQL),
    (fe.position_mapping_audit_job, fe.POSITION_MAPPING_AUDIT_SQL),
    (fe.era_buckets_job, fe.ERA_BUCKETS_SQL),
    (fe.feed_quality_report_job, fe.FEED_QUALITY_REPORT_SQL),
    (fe.orphan_stat_rows_job, fe.ORPHAN_STAT_ROWS_SQL),
    (fe.duplicate_feed_rows_job, fe.DUPLICATE_FEED_ROWS_SQL),
    (fe.table_constraints_job, fe.TABLE_CONSTRAINTS_SQL),
    (ra.scout_rating_consensus_job, ra.SCOUT_RATING_CONSENSUS_SQL),
    (ra.rating_histograms_job, ra.RATING_HISTOGRAMS_SQL),
    (ra.era_fairness_job, ra.ERA_FAIRNESS_SQL),
    (ra.outlier_list_job, ra.OUTLIER_LIST_SQL),
    (ra.era_normalize_job, ra.ERA_NORMALIZE_SQL),
    (ra.impute_measurements_job, ra.IMPUTE_MEASUREMENTS_SQL),
    (an.team_history_job, an.TEAM_HISTORY_SQL),
    (an.peak_window_job, an.PEAK_WINDOW_SQL),
    (an.primary_position_job, an.PRIMARY_POSITION_SQL),
    (an.identity_resolution_job, an.IDENTITY_RESOLUTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, folder):
    sf_dir = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir)


STREAM_CASES = [
    (st.stream_career_totals_job, st.STREAM_CAREER_TOTALS_SQL),
    (st.stream_late_deliveries_job, st.STREAM_LATE_DELIVERIES_SQL),
    (st.stream_rating_updates_job, st.STREAM_RATING_UPDATES_SQL),
    (fe.season_stats_merge_job, st.SEASON_STATS_MERGE_SQL),
]


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_matches_batch_sql(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)
