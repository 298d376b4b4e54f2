"""Player tables bucketed by id: shuffled once when written, then joined again and again where they lie."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..operators.index import draft_projection, scoped_draft
from ..operators.rollups import season_rollups
from ..session import new_run_dir


@dataclass(frozen=True)
class PlayerTables:
    """Names of tables in the session's catalog, with equal buckets of gsis_id."""

    players: str
    careers: str
    draft: str


def write_bucketed(df: DataFrame, name: str, key: str, buckets: int) -> str:
    """Write `df` under the shared folder as a table sorted within buckets of `key`; returns the table's unique name.

    Each bucket is one file. Keys should be spread evenly, as a bucket is read by one task.
    """
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex}"
    path = f"{new_run_dir(spark, 'bucketed')}/{name}"
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table)
    return table


def bucket_players(players: DataFrame, season_stats: DataFrame, draft_picks: DataFrame, buckets: int) -> PlayerTables:
    """Biographies, career and playoff lines, and draft rows in the same buckets.

    Season rows are rolled up first: one id may hold a tenth of them, but has
    one career line. Draft rows without an id match no player and are left out.
    """
    careers = season_rollups(season_stats).withColumnRenamed("player_id", "gsis_id").where("gsis_id IS NOT NULL")
    return PlayerTables(
        write_bucketed(players, "players", "gsis_id", buckets),
        write_bucketed(careers, "careers", "gsis_id", buckets),
        write_bucketed(draft_projection(scoped_draft(draft_picks)).where("gsis_id IS NOT NULL"), "draft", "gsis_id", buckets),
    )


def forget(spark: SparkSession, tables: PlayerTables) -> None:
    """Take the tables out of the catalog; their files stay in the shared folder."""
    for name in (tables.players, tables.careers, tables.draft):
        spark.sql(f"DROP TABLE {name}")
