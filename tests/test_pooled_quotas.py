"""Shared quotas: places against a plain one-by-one assignment."""

from __future__ import annotations

import random

import pytest

from peerscore.operators.pooled_quotas import Pool, pooled_selection, pools_from_quotas

SCORES = "player_id STRING, position STRING, legend_score DOUBLE"


def _one_by_one(scores, pools):
    """Players apply one at a time; whoever no longer fits applies elsewhere."""
    pool_of = {g: p for p in pools for g in p.most}
    choices = {}
    for who, group, score in scores:
        if group in pool_of and who is not None:
            choices.setdefault(who, {}).setdefault(group, []).append(float("inf") if score is None else -score)
    left = {who: sorted((min(s), g) for g, s in by_group.items()) for who, by_group in choices.items()}
    held, waiting = {}, list(left)
    while waiting:
        who = waiting.pop()
        if not left[who]:
            continue
        held[who] = left[who].pop(0)
        pool = pool_of[held[who][1]]
        group = sorted((s, w) for w, (s, g) in held.items() if g == held[who][1])
        out = group[pool.most[held[who][1]] :]
        if not out:
            out = sorted((s, w) for w, (s, g) in held.items() if g in pool.most)[pool.places :]
        for _, w in out:
            del held[w]
            waiting.append(w)
    return {(who, group) for who, (_, group) in held.items()}


@pytest.mark.parametrize("seed", range(4))
def test_places_equal_a_one_by_one_assignment(spark, seed):
    rng = random.Random(seed)
    pools = [Pool("front", 7, {"DL": 5, "LB": 4}), Pool("QB", 3, {"QB": 3}), Pool("kick", 4, {"K": 3, "P": 3})]
    groups = ["DL", "LB", "QB", "K", "P", "WR", None]
    # Made-up scores with many ties, repeated rows and missing values.
    rows = [(f"p{rng.randrange(40):02}", rng.choice(groups), rng.choice([None, *map(float, range(60, 75))])) for _ in range(110)]
    rows += [(None, "QB", 99.0), rows[0]]
    found = pooled_selection(spark.createDataFrame(rows, SCORES), pools).collect()
    assert {(r.player_id, r.position) for r in found} == _one_by_one(rows, pools)
    assert len({r.player_id for r in found}) == len(found)


def test_empty_inputs_place_nobody(spark):
    none = spark.createDataFrame([], SCORES)
    assert pooled_selection(none, [Pool("QB", 3, {"QB": 3})]).count() == 0
    assert pooled_selection(none, []).columns == pooled_selection(none, [Pool("QB", 3, {"QB": 3})]).columns


def test_groups_of_a_pool_put_their_quotas_together(spark):
    rows = [("a", "DL", 8), ("a", "LB", 4), ("a", "QB", 2), ("a", "HIST", 5), ("b", "K", 1)]
    quotas = spark.createDataFrame(rows, "quota_set STRING, position_group STRING, quota INT")
    pools = {p.name: p for p in pools_from_quotas(quotas, "a", {"front": ("DL", "LB")}, 0.25)}
    assert pools == {"front": Pool("front", 12, {"DL": 10, "LB": 5}), "QB": Pool("QB", 2, {"QB": 2})}
