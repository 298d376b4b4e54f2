"""Identity resolution: duplicate player ids that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import match_key
from .graph import components


def identity_resolution(players: DataFrame) -> DataFrame:
    """canonical_id = the smallest id among rows sharing a match key (cleaned name) and birth date.

    Rows without a name or birth date keep their own id. The group minimum is a
    grouped aggregate joined back, not a window, so it combines map-side.
    """
    keyed = players.select("gsis_id", match_key("display_name").alias("_key"), "birth_date")
    groups = (
        keyed.where(F.col("_key").isNotNull() & F.col("birth_date").isNotNull())
        .groupBy("_key", "birth_date")
        .agg(F.min("gsis_id").alias("canonical_id"))
    )
    joined = keyed.join(groups, ["_key", "birth_date"], "left")
    return joined.select("gsis_id", F.coalesce(F.col("canonical_id"), F.col("gsis_id")).alias("canonical_id"))


def identity_clusters(players: DataFrame) -> DataFrame:
    """Connected components of players linked by (cleaned name, birth date) or by pfr_id: (gsis_id, cluster_id, size).

    cluster_id is the least id of the component and size its number of rows. Of
    the players who share a key each is linked to the least, so a key that very
    many share has one link per player.
    """
    named = F.when(
        F.col("display_name").isNotNull() & F.col("birth_date").isNotNull(),
        F.concat(F.lit("n|"), match_key("display_name"), F.lit("|"), F.col("birth_date").cast("string")),
    )
    keys = F.array_compact(F.array(named, F.when(F.col("pfr_id").isNotNull(), F.concat(F.lit("p|"), F.col("pfr_id")))))
    keyed = players.select("gsis_id", F.explode(keys).alias("key"))
    least = keyed.groupBy("key").agg(F.min("gsis_id").alias("b"), F.max("gsis_id").alias("_last")).where("b < _last").drop("_last")
    links = keyed.join(least, "key").select(F.col("gsis_id").alias("a"), "b").where("a > b").distinct()
    roots = components(links).select(F.col("a").alias("gsis_id"), "root")
    labels = players.select("gsis_id").join(roots, "gsis_id", "left").select("gsis_id", F.coalesce("root", "gsis_id").alias("cluster_id"))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "cluster_id").select("gsis_id", "cluster_id", "size")
