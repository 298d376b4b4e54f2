"""Curated list ingest and checks, on invented YAML files."""

import datetime as dt

import pytest

from peerscore.operators import validation as va
from peerscore.sources import curation

# Curated list files made up for the test, with deliberate mistakes.
QB = """position: QB
legends:
  - player_id: "00-1"
    full_name: "Able Arm"
    legend_score: 97
    tier: 1
  - player_id: "00-2"
    full_name: "Big Boot"
    legend_score: 99.0
    tier: true
  - player_id: "00-3"
    legend_score: "99"
    tier: 2
  - player_id: "00-1"
    full_name: "Able Again"
    legend_score: null
    tier: 4
    justification: "   "
"""
WR = """position: WR
target_count: 64
legends:
  - player_id: "00-2"
    full_name: "Big Boot"
    legend_score: 100
    tier: 1
  - full_name: "No Id"
    legend_score: 98
    tier: 3
"""
FILES = [
    ("qb_legends.yaml", QB),
    ("wr_legends.yaml", WR),
    ("empty_legends.yaml", ""),
    ("broken_legends.yaml", "position: LB\nlegends:\n  - player_id: [oops\n"),
    ("notes.md", "not a list"),
]


@pytest.fixture(scope="module")
def docs(spark):
    df = spark.createDataFrame([(n, c, dt.datetime(2026, 1, 1)) for n, c in FILES], "file_name STRING, content STRING, modified_at TIMESTAMP")
    return curation.documents(curation.parse_curation_files(df)).cache()


@pytest.fixture(scope="module")
def ents(docs):
    return curation.entries(docs).cache()


def test_unreadable_files_are_reported_and_others_ignored(docs):
    got = {r["file_name"]: r["status"] for r in docs.collect()}
    assert got == {"qb_legends.yaml": "ok", "wr_legends.yaml": "ok", "empty_legends.yaml": "empty", "broken_legends.yaml": "unparsable"}


def test_ranges_fail_for_text_decimal_boolean_null_and_out_of_range(ents):
    got = sorted((r["file"], r["entry_idx"], r["field"]) for r in va.check_entry_ranges(ents).collect())
    assert got == [
        ("qb_legends.yaml", 0, "legend_score"),
        ("qb_legends.yaml", 1, "legend_score"),
        ("qb_legends.yaml", 1, "tier"),
        ("qb_legends.yaml", 2, "legend_score"),
        ("qb_legends.yaml", 3, "legend_score"),
        ("qb_legends.yaml", 3, "tier"),
    ]


def test_missing_target_fails_target_rule_but_not_count_rule(docs):
    assert [(r["file"], r["required"]) for r in va.check_declared_target(docs).collect()] == [("qb_legends.yaml", 32)]
    counts = [(r["file"], r["entries"]) for r in va.check_entry_count(docs).collect()]
    assert counts == [("wr_legends.yaml", 2)]


def test_missing_keys(docs, ents):
    assert sorted((r["file"], r["field"]) for r in va.check_document_fields(docs).collect()) == [("qb_legends.yaml", "target_count")]
    got = sorted((r["file"], r["entry_idx"], r["field"]) for r in va.check_entry_fields(ents).collect())
    assert got == [("qb_legends.yaml", 2, "full_name"), ("wr_legends.yaml", 1, "player_id")]


def test_duplicates_within_and_across_files(ents):
    got = {r["player_id"]: (r["occurrences"], [tuple(x) for x in r["locations"]]) for r in va.check_duplicate_ids(ents).collect()}
    assert got == {
        "00-1": (2, [("qb_legends.yaml", 0), ("qb_legends.yaml", 3)]),
        "00-2": (2, [("qb_legends.yaml", 1), ("wr_legends.yaml", 0)]),
    }


def test_unknown_ids_report_absent_id_as_empty(spark, ents):
    known = spark.createDataFrame([("00-1",), ("00-3",)], "player_id STRING")
    got = sorted((r["file"], r["entry_idx"], r["player_id"]) for r in va.check_unknown_ids(ents, known).collect())
    assert got == [("qb_legends.yaml", 1, "00-2"), ("wr_legends.yaml", 0, "00-2"), ("wr_legends.yaml", 1, "")]


def test_score_histogram_keeps_value_types(ents):
    got = {r["legend_score"]: r["entries"] for r in va.curation_score_histogram(ents).collect()}
    assert got == {"97": 1, "99.0": 1, '"99"': 1, None: 1, "100": 1, "98": 1}


def test_summary_and_guidelines(docs, ents):
    s = va.curation_summary(docs).first()
    assert (s["entries"], s["positions"]) == (6, 2)
    rules = sorted((r["rule"], r["file"], r["entry_idx"], r["value"]) for r in va.curation_guidelines(docs, ents).collect())
    assert ("justification", "qb_legends.yaml", 3, None) in rules
    assert ("tier1_count", "qb_legends.yaml", None, 1) in rules
    assert ("tier2_count", "wr_legends.yaml", None, 0) in rules


def test_all_violations_include_unreadable_rows(spark, docs, ents):
    known = spark.createDataFrame([("00-1",)], "player_id STRING")
    rules = [r["rule"] for r in va.all_violations(docs, ents, known).collect()]
    assert rules.count("unreadable") == 2 and "duplicate_id" in rules and "target" in rules and "count" in rules
