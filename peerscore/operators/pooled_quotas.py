"""Selection with places that several position groups share, for players who can fill more than one position."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .selection import HIST_GROUP, quota_table


class Pool(NamedTuple):
    """Places that position groups share, and the most of them that each group may take."""

    name: str
    places: int
    most: dict[str, int]


def pools_from_quotas(quotas: DataFrame, quota_set: str, shared: dict[str, tuple[str, ...]], stretch: float = 0.25) -> list[Pool]:
    """Pools of a quota set: the groups of each entry of `shared` put their quotas together, other groups stay alone.

    A group may exceed its own quota by the share `stretch`, at the cost of the
    others in its pool. The quota for historical players is no position's and is left out.
    """
    own = {r.quota_group: r.quota for r in quota_table(quotas, quota_set).collect() if r.quota_group != HIST_GROUP and r.quota}
    pool_of = {group: name for name, groups in shared.items() for group in groups}
    pools: dict[str, dict[str, int]] = {}
    for group, quota in sorted(own.items()):
        pools.setdefault(pool_of.get(group, group), {})[group] = quota
    return [
        Pool(name, sum(most.values()), {g: int(q * (1 + stretch)) for g, q in most.items()} if len(most) > 1 else most)
        for name, most in pools.items()
    ]


def _map(values: dict[str, object]) -> F.Column:
    return F.create_map(*[x if isinstance(x, F.Column) else F.lit(x) for pair in values.items() for x in pair])


def _applicants(players: DataFrame, limits: dict[str, tuple[float, str]]) -> DataFrame:
    """Players with the best of their positions whose limit they reach (`choice`); the others drop out."""
    choices = F.col("choices")
    if limits:
        limit = _map({g: F.struct(F.lit(down).alias("down"), F.lit(who).alias("player_id")) for g, (down, who) in limits.items()})
        rank = lambda c: F.struct(c["down"].alias("down"), F.col("player_id").alias("player_id"))
        choices = F.filter(choices, lambda c: F.coalesce(rank(c) <= F.try_element_at(limit, c["position"]), F.lit(True)))
    return players.withColumn("choice", F.get(choices, 0)).where("choice IS NOT NULL")


def _placed(applicants: DataFrame, pools: list[Pool]) -> DataFrame:
    """The best applicants of every group, and of those the best of every pool."""
    pool_of = {g: p.name for p in pools for g in p.most}
    most = {g: n for p in pools for g, n in p.most.items()}
    places = {p.name: p.places for p in pools}
    rows = applicants.select("player_id", "choice.position", "choice.down", F.element_at(_map(pool_of), F.col("choice.position")).alias("pool"))
    for key, limits, rank in (("position", most, "group_rank"), ("pool", places, "pool_rank")):
        best_first = Window.partitionBy(key).orderBy("down", "player_id")
        # The literal bound lets every task drop all but its own best before the shuffle.
        rows = rows.withColumn(rank, F.row_number().over(best_first)).where(F.col(rank) <= max(limits.values()))
        rows = rows.where(F.col(rank) <= F.element_at(_map(limits), F.col(key)))
    return rows


def pooled_selection(scores: DataFrame, pools: list[Pool]) -> DataFrame:
    """Give players places at their best position that has one for them: (player_id, position, pool, legend_score, group_rank, pool_rank).

    `scores` has player_id, position and legend_score, with a row for every
    position that a player can fill. A player takes one place. Nobody is left
    out, or placed at a lesser position, while someone with a lower score holds
    a place that the player would rather have. Ties go to the smaller id, or for
    one player to the alphabetically first position; missing scores come last.

    Players apply for their best position, and those turned away for their next
    one. What is kept between turns is only the last player admitted to each full
    group: whoever ranks below is turned away for good, so each turn reads fewer players.
    """
    spark = scores.sparkSession
    groups = [g for p in pools for g in p.most]
    if not groups:
        return spark.createDataFrame([], "player_id STRING, position STRING, pool STRING, legend_score DOUBLE, group_rank INT, pool_rank INT")
    score = F.nanvl(F.col("legend_score").cast("double"), F.lit(None).cast("double"))
    best = scores.where(F.col("position").isin(groups) & F.col("player_id").isNotNull()).groupBy("player_id", "position").agg(F.max(score).alias("s"))
    choice = F.struct(F.coalesce(-F.col("s"), F.lit(float("inf"))).alias("down"), "position")
    players = cut_lineage(best.groupBy("player_id").agg(F.array_sort(F.collect_list(choice)).alias("choices")), "choices")
    limits: dict[str, tuple[float, str]] = {}
    while True:
        last = F.max(F.struct("down", "player_id")).alias("last")
        full = _placed(_applicants(players, limits), pools).groupBy("pool", "position").agg(F.count(F.lit(1)).alias("n"), last).collect()
        found = dict(limits)
        for pool in pools:
            mine = {r.position: (r.n, tuple(r.last)) for r in full if r.pool == pool.name}
            pool_full = sum(n for n, _ in mine.values()) == pool.places
            for group, most in pool.most.items():
                ends = [limits[group]] if group in limits else []
                ends += [mine[group][1]] if group in mine and mine[group][0] == most else []
                ends += [max(end for _, end in mine.values())] if pool_full and mine else []
                if ends:
                    found[group] = min(ends)
        if found == limits:
            break
        limits = found
        players = cut_lineage(_applicants(players, limits).drop("choice"), "choices")
    down = F.col("down")
    return _placed(_applicants(players, limits), pools).select(
        "player_id", "position", "pool", F.when(down != float("inf"), -down).alias("legend_score"), "group_rank", "pool_rank"
    )
