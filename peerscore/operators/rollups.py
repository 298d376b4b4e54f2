"""Season statistics in scope, and their roll-up to career and playoff lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import FULL_SEASONS, SAMPLE_SEASONS
from ..functions.sqltext import aggregate_sql, text
from .quality import latest_per_key

YARDS = ("passing_yards", "rushing_yards", "receiving_yards")
TDS = ("passing_tds", "rushing_tds", "receiving_tds")


def season_scope(mode: str) -> tuple[int, int]:
    if mode == "full":
        return FULL_SEASONS
    if mode == "sample":
        return SAMPLE_SEASONS
    raise ValueError(f"mode must be 'full' or 'sample', not {mode!r}")


def scoped_seasons(season_stats: DataFrame, mode: str = "full", season_type: str = "REG") -> DataFrame:
    """Rows of one season type within the build's season range; both filters reach the scan."""
    lo, hi = season_scope(mode)
    return season_stats.where(f"season_type = {text(season_type)} AND season BETWEEN {int(lo)} AND {int(hi)}")


def _zero_sum(c: str) -> str:
    # A sum over only NULL (or NaN) values is 0 here, never NULL.
    v = f"nanvl({c}, CAST(NULL AS DOUBLE))" if c in YARDS else c
    return f"coalesce(sum({v}), 0)"


def _totals(prefix: str) -> list[str]:
    sums = [f"CAST({_zero_sum('games')} AS BIGINT) AS {prefix}_games"]
    sums += [f"CAST({_zero_sum(c)} AS BIGINT) AS {prefix}_{c}" for c in (*YARDS, *TDS)]
    tds = " + ".join(f"CAST({_zero_sum(c)} AS BIGINT)" for c in TDS)
    return sums + [f"{tds} AS {prefix}_tds"]


def career_rollup(regular: DataFrame, key: str = "player_id") -> DataFrame:
    """One career line per player from regular-season rows (every row counts, repeats included).

    Partial aggregation runs before the shuffle, so a player holding a large share
    of the rows (the placeholder id) costs one combined row per map task.
    """
    return aggregate_sql(
        regular,
        [key],
        [
            "count(season) AS career_seasons",
            f"CAST({_zero_sum('games')} AS BIGINT) AS career_games",
            "min(season) AS first_year",
            "max(season) AS last_year",
            *[f"CAST({_zero_sum(c)} AS BIGINT) AS career_{c}" for c in (*YARDS, *TDS)],
            " + ".join(f"CAST({_zero_sum(c)} AS BIGINT)" for c in TDS) + " AS career_tds",
        ],
    )


def playoff_rollup(playoffs: DataFrame, key: str = "player_id") -> DataFrame:
    """One playoff line per player from post-season rows."""
    return aggregate_sql(playoffs, [key], _totals("playoff"))



def season_rollups(season_stats: DataFrame, mode: str = "full", key: str = "player_id") -> DataFrame:
    """Career and playoff lines per player from one scan of the season table.

    Equal to :func:`career_rollup` of the regular-season rows outer-joined with
    :func:`playoff_rollup` of the post-season rows, but the fact table is read
    and shuffled once: each aggregate is filtered to its season type. A player
    without rows of a type has NULL in that type's columns, as a missing join
    side would.
    """
    lo, hi = season_scope(mode)
    scoped = season_stats.where(f"season_type IN ('REG', 'POST') AND season BETWEEN {int(lo)} AND {int(hi)}")

    def columns(season_type: str, prefix: str) -> list[str]:
        only = f"FILTER (WHERE season_type = {text(season_type)})"

        def total(c: str) -> str:
            v = f"nanvl({c}, CAST(NULL AS DOUBLE))" if c in YARDS else c
            return f"CAST(coalesce(sum({v}) {only}, 0) AS BIGINT)"

        cols = [(f"{prefix}_games", total("games"))]
        if season_type == "REG":
            cols = [(f"{prefix}_seasons", f"count(season) {only}"), *cols,
                    ("first_year", f"min(season) {only}"), ("last_year", f"max(season) {only}")]
        cols += [(f"{prefix}_{c}", total(c)) for c in (*YARDS, *TDS)]
        cols.append((f"{prefix}_tds", " + ".join(total(c) for c in TDS)))
        present = f"count(1) {only} > 0"
        return [f"CASE WHEN {present} THEN {expr} END AS {alias}" for alias, expr in cols]

    return aggregate_sql(scoped, [key], [*columns("REG", "career"), *columns("POST", "playoff")])


def person_careers(stats: DataFrame, persons: DataFrame) -> DataFrame:
    """Regular-season totals per person, from the latest delivery of each season and team.

    `persons` maps each gsis_id to its cluster_id and the cluster's size; other
    ids stand for themselves. Deliveries are reduced per id first, so that an id
    with very many rows has few left when it meets its person.
    """
    delivered = latest_per_key(scoped_seasons(stats, "full", "REG"))
    named = delivered.join(persons.withColumnRenamed("gsis_id", "player_id"), "player_id", "left")
    mine = named.withColumn("player_id", F.coalesce("cluster_id", "player_id")).drop("cluster_id", "size")
    totals = aggregate_sql(
        latest_per_key(mine),
        ["player_id"],
        ["count(DISTINCT season) AS seasons"]
        + [f"CAST({_zero_sum(c)} AS {'DOUBLE' if c in YARDS else 'BIGINT'}) AS {c}" for c in ("games", *YARDS, *TDS)],
    )
    sizes = persons.select(F.col("cluster_id").alias("player_id"), "size").distinct()
    return totals.join(sizes, "player_id", "left").select(
        F.col("player_id").alias("person_id"), F.coalesce("size", F.lit(0)).cast("bigint").alias("ids"), *totals.columns[1:]
    )
