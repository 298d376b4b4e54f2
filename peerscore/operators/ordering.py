"""Places and running totals over whole ordered tables, without a task that holds them.

A window without a partition, or over one huge group, runs in a single task.
Here the rows are range-partitioned in their order, each part is numbered or
summed on its own, and the parts are put together by one offset per part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

BEFORE = (Window.unboundedPreceding, -1)


def number_rows(df: DataFrame, order: list[Column | str], name: str = "place") -> DataFrame:
    """Add `name`: the place of every row, from 1, in the order given.

    The order should tell most rows apart, so that no part is hot; rows that are
    equal in it take their places in any order.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id is the number of the part, then 33 bits for the row's place in it.
    placed = cut_lineage(ordered.withColumn("_at", F.monotonically_increasing_id()), "ordered")
    sizes = placed.groupBy(F.shiftright("_at", 33).alias("_part")).agg(F.count("*").alias("_n"))
    before = sizes.select("_part", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(*BEFORE)), F.lit(0)).alias("_before"))
    # One row per part: as small as the list of the table's files.
    joined = placed.withColumn("_part", F.shiftright("_at", 33)).join(F.broadcast(before), "_part")
    place = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return joined.select(*df.columns, place.alias(name))


def running_totals(df: DataFrame, group: list[str], order: str, count: str, name: str) -> DataFrame:
    """Add `name`: the total of `count` over the rows of the same group that come before, 0 for the first.

    A row's group and `order` value must be its own. A group of any size is
    spread over several tasks; null is a group like any other.
    """
    parts = df.repartitionByRange(*group, order).withColumn("_part", F.spark_partition_id())
    placed = cut_lineage(parts, "value_counts")
    within = Window.partitionBy(*group, "_part")
    sizes = placed.groupBy(*group, "_part").agg(F.sum(count).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(*BEFORE)
    offsets = sizes.select(F.struct(*group).alias("_group"), F.col("_part").alias("_of_part"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    own = placed.withColumn("_own", F.coalesce(F.sum(count).over(within.orderBy(order).rowsBetween(*BEFORE)), F.lit(0)))
    same = F.struct(*group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of_part"))
    return own.join(offsets, same).select(*df.columns, (F.col("_own") + F.col("_before")).alias(name))
