"""Approximate statistics for very large inputs, with stated error bounds.

All use mergeable sketches (``percentile_approx``, ``approx_count_distinct``)
that aggregate map-side, so a cohort or season holding most rows never lands
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import NEUTRAL_SCORE


def approx_cohort_percentiles(
    df: DataFrame, keys: list[str], cohort: str, value: str, grid_steps: int = 400, accuracy: int = 20000
) -> DataFrame:
    """Strictly-below percentiles within a cohort from a quantile sketch.

    Per cohort, ``grid_steps + 1`` quantiles are taken with rank error
    1/accuracy; a value's share strictly below is the share of grid quantiles
    strictly below it (error at most 1/grid_steps plus the sketch error),
    rescaled by the share of non-null rows. NULL and NaN values score exactly 50.
    """
    v = F.nanvl(F.col(value).cast("double"), F.lit(None).cast("double"))
    grid = [i / grid_steps for i in range(grid_steps + 1)]
    base = df.where(F.col(cohort).isNotNull()).withColumn("_v", v)
    sketch = base.groupBy(cohort).agg(
        F.percentile_approx("_v", grid, accuracy).alias("_q"),
        F.count(F.lit(1)).alias("_n"),
        F.count("_v").alias("_nn"),
    )
    joined = base.join(sketch, cohort)
    # Grid points strictly below the value, each worth 1/grid_steps of the non-null rows,
    # counted halfway between the last point below and the first point not below.
    below = F.size(F.filter(F.col("_q"), lambda q: q < F.col("_v")))
    share = F.greatest(F.lit(0.0), (below - F.lit(0.5)) / grid_steps)
    share = F.when(below == 0, F.lit(0.0)).otherwise(F.least(share, F.lit(1.0)))
    pct = F.when(F.col("_v").isNull(), F.lit(float(NEUTRAL_SCORE))).otherwise(100.0 * share * F.col("_nn") / F.col("_n"))
    return joined.select(*keys, cohort, pct.alias("pct"))


def approx_distinct_by(df: DataFrame, group: str, column: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per group (relative standard deviation ``rsd``)."""
    return df.groupBy(group).agg(F.approx_count_distinct(column, rsd).alias("players"))


def approx_quantiles(df: DataFrame, group: str, column: str, qs=(0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group (rank error 1/accuracy), one row per group and q."""
    agg = df.groupBy(group).agg(F.percentile_approx(column, list(qs), accuracy).alias("_vals"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return agg.select(group, F.inline(F.arrays_zip(qarr.alias("q"), F.col("_vals").alias("value"))))
