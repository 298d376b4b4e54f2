"""Every season's rates of each player, ranked among peers of the same era and position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.positions import position_group
from ..session import cut_lineage
from .ordering import running_totals
from .quality import latest_per_key
from .rollups import TDS, YARDS, scoped_seasons

PEERS = ["metric", "position", "era"]


def season_rates(stats: DataFrame, players: DataFrame) -> DataFrame:
    """Rates per game of every player, season and metric: (player_id, season, metric, position, era, games, rate).

    Of repeated deliveries the latest counts. A team's row without the metric or
    its games is left out for that metric, and so are seasons without games,
    players without a position and ids without a biography.
    """
    groups = players.where("position IS NOT NULL").select(F.col("gsis_id").alias("player_id"), position_group("position").alias("position"))
    rows = latest_per_key(scoped_seasons(stats, "full", "REG"))

    def total(metric: str) -> F.Column:
        value = F.nanvl(F.col(metric).cast("double"), F.lit(None).cast("double"))
        known = value.isNotNull() & F.col("games").isNotNull()
        games, amount = F.sum(F.when(known, F.col("games"))), F.sum(F.when(known, value))
        return F.struct(F.lit(metric).alias("metric"), games.alias("games"), amount.alias("amount"))

    per_season = rows.groupBy("player_id", "season").agg(F.array(*map(total, (*YARDS, *TDS))).alias("metrics"))
    named = per_season.join(groups, "player_id").select("player_id", "season", "position", F.inline("metrics")).where("games > 0")
    era = (F.floor(F.col("season") / 10) * 10).cast("int").alias("era")
    return named.select("player_id", "season", "metric", "position", era, F.col("games").cast("bigint"), (F.col("amount") / F.col("games")).alias("rate"))


def season_metrics(stats: DataFrame, players: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """`season_rates` with the share of peers that are strictly lower, in percent, and the z-score among peers.

    Peers are all rows of the same metric, position group and era, the row
    itself included. z is null where all peers are equal. With `only`, a table
    of player_id, just the rows of these players are returned.
    """
    rates = cut_lineage(season_rates(stats, players), "season_rates")
    counts = rates.groupBy(*PEERS, "rate").agg(F.count("*").alias("n"))
    ranks = cut_lineage(running_totals(counts, PEERS, "rate", "n", "lower").drop("n"), "lower_peers")
    spread = F.when(F.min("rate") < F.max("rate"), F.stddev_pop("rate"))
    # A few rows per position group and decade.
    peers = rates.groupBy(*PEERS).agg(F.count("*").alias("peers"), F.avg("rate").alias("mean"), spread.alias("spread"))
    percentile = (100.0 * F.col("lower") / F.col("peers")).alias("percentile")
    wanted = rates if only is None else rates.join(only, "player_id", "left_semi")
    return wanted.join(ranks, [*PEERS, "rate"]).join(peers, PEERS).select(
        *rates.columns, percentile, ((F.col("rate") - F.col("mean")) / F.col("spread")).alias("z")
    )


#: The same as plain SQL, by comparing every row with all its peers.
SEASON_METRICS_SQL = """
WITH latest AS (
  SELECT * FROM season_stats WHERE season_type = 'REG' AND season BETWEEN 1970 AND 2023
  QUALIFY row_number() OVER (PARTITION BY player_id, season, recent_team ORDER BY loaded_at DESC, games DESC NULLS LAST,
    passing_yards DESC NULLS LAST, rushing_yards DESC NULLS LAST, receiving_yards DESC NULLS LAST,
    passing_tds DESC NULLS LAST, rushing_tds DESC NULLS LAST, receiving_tds DESC NULLS LAST) = 1),
long AS (UNPIVOT (SELECT player_id, season, games, passing_yards, rushing_yards, receiving_yards, passing_tds::DOUBLE AS passing_tds,
    rushing_tds::DOUBLE AS rushing_tds, receiving_tds::DOUBLE AS receiving_tds FROM latest)
  ON passing_yards, rushing_yards, receiving_yards, passing_tds, rushing_tds, receiving_tds INTO NAME metric VALUE amount),
rates AS (
  SELECT l.player_id, l.season, l.metric,
    CASE WHEN p.position IN ('S','CB','SS','FS','SAF') THEN 'DB' WHEN p.position IN ('OLB','ILB','MLB') THEN 'LB'
         WHEN p.position IN ('DE','DT','NT') THEN 'DL' WHEN p.position IN ('C','G','T','OG','OT') THEN 'OL'
         WHEN p.position IN ('FB','HB') THEN 'RB' WHEN p.position = 'LS' THEN 'P' ELSE p.position END AS position,
    (l.season // 10 * 10)::INTEGER AS era, sum(l.games)::BIGINT AS games, sum(l.amount) / sum(l.games) AS rate
  FROM long l JOIN players p ON p.gsis_id = l.player_id
  WHERE p.position IS NOT NULL AND l.games IS NOT NULL AND NOT isnan(l.amount)
  GROUP BY ALL HAVING sum(l.games) > 0)
SELECT *, 100.0::DOUBLE * (rank() OVER (PARTITION BY metric, position, era ORDER BY rate) - 1) / count(*) OVER w AS percentile,
  CASE WHEN min(rate) OVER w < max(rate) OVER w THEN (rate - avg(rate) OVER w) / stddev_pop(rate) OVER w END AS z
FROM rates WINDOW w AS (PARTITION BY metric, position, era)
"""
