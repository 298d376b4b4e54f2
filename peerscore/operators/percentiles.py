"""Cohort percentiles: the share of a cohort strictly worse than each row.

Definition: for a row with value v in cohort c, ``pct = 100 * (rows of c with a
value strictly worse than v) / (all rows of c)``. The denominator counts every
cohort row, the row itself and rows without a value included; a row without a
value scores a neutral 50. Ties share a value, the lowest value scores 0 and
the highest stays below 100.

Plan (histogram plan). Values are unpivoted to long form, counted per
(cohort, attribute, value), and an exclusive running sum over the distinct
values gives the strictly-worse count of each value. The counting combines
map-side, and the sum of one large cohort is spread over several tasks. The
counts, and the sizes of the cohorts, are written before they are joined back to
the rows, so Spark knows their size and, where they are small, leaves the rows
where they are. A value that holds a large share of a cohort (zeros are
common) makes one join partition hot: adaptive execution's skew join splits
that partition of the row side, and when it is switched off the hot values are
split off explicitly and joined through a broadcast of at most ``hot_share``
entries per (cohort, attribute). No row-at-a-time Python runs anywhere.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import NEUTRAL_SCORE
from ..functions.sqltext import ident, select_sql, text
from ..session import cut_lineage
from .ordering import running_totals


@dataclass(frozen=True)
class Metric:
    """One ranked attribute.

    ``fill`` replaces NULL before ranking (the value is then a real, ranked
    value). ``fixed`` maps values to fixed scores: such rows score the fixed
    value instead of their percentile, while still counting as peers of other
    rows (an undrafted pick scores 10; a Hall of Fame flag scores 100 or 0).
    """

    name: str
    column: str
    higher_better: bool = True
    fill: float | None = None
    fixed: tuple[tuple[float, int], ...] = ()

    def value_sql(self) -> str:
        """The ranked value as SQL: a double, NaN read as NULL, then the fill."""
        v = f"nanvl(CAST({ident(self.column)} AS DOUBLE), CAST(NULL AS DOUBLE))"
        return f"coalesce({v}, CAST({float(self.fill)!r} AS DOUBLE))" if self.fill is not None else v

    def value(self) -> Column:
        return F.expr(self.value_sql())


def _unpivot(df: DataFrame, keys: list[str], cohort: str, metrics: list[Metric]) -> DataFrame:
    """One row per input row and metric: (keys, _cohort, attribute, value, _v) with _v oriented so higher is better."""
    entries = []
    for m in metrics:
        v = m.value_sql()
        oriented = v if m.higher_better else f"-({v})"
        entries.append(f"named_struct('attribute', {text(m.name)}, 'value', {v}, '_v', {oriented})")
    return select_sql(
        df,
        [*[ident(k) for k in keys], f"{ident(cohort)} AS _cohort", f"inline(array({', '.join(entries)}))"],
    )


def _count_values(long: DataFrame, count: Column) -> DataFrame:
    return long.where(F.col("_v").isNotNull()).groupBy("_cohort", "attribute", "_v").agg(count.alias("_cnt"))


def value_counts(df: DataFrame, cohort: str, metrics: list[Metric], long_filter: str | None = None, sign: str | None = None) -> DataFrame:
    """How many rows of each cohort have each value: (_cohort, attribute, _v, _cnt), with _v oriented so higher is better.

    With ``sign``, a column of 1 for added and -1 for removed rows, the counts
    are the changes that these rows make.
    """
    long = _unpivot(df.where(F.col(ident(cohort)).isNotNull()), [sign] if sign else [], cohort, metrics)
    if long_filter is not None:
        long = long.where(long_filter)
    return _count_values(long, F.sum(sign).cast("bigint") if sign else F.count(F.lit(1)))


def _adaptive_skew_join(df: DataFrame) -> bool:
    conf = df.sparkSession.conf
    return (
        conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
        and conf.get("spark.sql.adaptive.skewJoin.enabled", "true").lower() == "true"
    )


def cohort_percentiles(
    df: DataFrame,
    keys: list[str],
    cohort: Column | str,
    metrics: list[Metric],
    *,
    hot_share: int = 64,
    min_hot_rows: int = 100_000,
    neutral: int = NEUTRAL_SCORE,
    long_filter=None,
    split_hot: bool | None = None,
    counts: DataFrame | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Long-form percentiles: one row per input row (with a non-null cohort) and metric.

    Columns: ``keys``, ``cohort``, ``attribute``, ``value``, ``worse`` (strictly
    worse peers, NULL without a value), ``cohort_n``, ``points`` (the exact
    integer ``pct * cohort_n``) and ``pct``. ``long_filter``, a SQL predicate
    over ``_cohort`` and ``attribute``, may drop (cohort, attribute) pairs that
    need no ranking before any work. ``counts``, the :func:`value_counts` of the
    same rows, saves counting them where a table of them is kept. ``only`` has
    the ids, in columns named as some of ``keys``, of the rows to return; all
    rows of ``df`` are still their peers.
    """
    if isinstance(cohort, str):
        cohort_name = cohort
    else:
        cohort_name = "_cohort_in"
        df = df.withColumn(cohort_name, cohort)
    cohort_col = F.col(ident(cohort_name))
    base = df.where(cohort_col.isNotNull())
    long = _unpivot(base, keys, cohort_name, metrics)
    if long_filter is not None:
        long = long.where(long_filter)
    sizes = cut_lineage(base.groupBy(cohort_col.alias("_cohort")).agg(F.count(F.lit(1)).alias("cohort_n")), "cohort_sizes")

    hist = counts if counts is not None else _count_values(long, F.count(F.lit(1)))
    worse = cut_lineage(running_totals(hist, ["_cohort", "attribute"], "_v", "_cnt", "worse"), "worse_peers")
    if only is not None:
        long = long.join(only, only.columns, "left_semi")

    join_keys = ["_cohort", "attribute", "_v"]
    if split_hot is None:
        split_hot = not _adaptive_skew_join(df)
    if split_hot:
        # Values holding a large share of a cohort go through a broadcast of at
        # most hot_share entries per (cohort, attribute); the rest shuffle-join.
        hot = (
            worse.join(sizes, "_cohort")
            .where((F.col("_cnt") >= min_hot_rows) & (F.col("_cnt") * hot_share >= F.col("cohort_n")))
            .select(*join_keys, F.col("worse").alias("_hot_worse"))
        )
        tagged = long.join(F.broadcast(hot), join_keys, "left")
        from_hot = tagged.where(F.col("_hot_worse").isNotNull()).withColumnRenamed("_hot_worse", "worse")
        from_rest = (
            tagged.where(F.col("_hot_worse").isNull())
            .drop("_hot_worse")
            .join(worse.select(*join_keys, "worse"), join_keys, "left")
        )
        scored = from_hot.unionByName(from_rest).join(sizes, "_cohort")
    else:
        # Adaptive execution splits a hot value's partition of the row side
        # (skew join); the count side has one row per value.
        scored = long.join(worse.select(*join_keys, "worse"), join_keys, "left").join(sizes, "_cohort")

    # Fixed scores as one CASE over (attribute, value) pairs: no per-row lookup structure.
    fixed_cases = [
        f"WHEN attribute = {text(m.name)} AND value = {float(v)!r} THEN {int(sc)}" for m in metrics for v, sc in m.fixed
    ]
    fixed_score = f"CASE {' '.join(fixed_cases)} END" if fixed_cases else "CAST(NULL AS BIGINT)"
    points = (
        f"CASE WHEN value IS NULL THEN {int(neutral)} * cohort_n "
        f"WHEN ({fixed_score}) IS NOT NULL THEN ({fixed_score}) * cohort_n "
        "ELSE worse * 100 END"
    )
    out_cohort = cohort if isinstance(cohort, str) else "cohort"
    return select_sql(
        scored,
        [
            *[ident(k) for k in keys],
            f"_cohort AS {ident(out_cohort)}",
            "attribute",
            "value",
            "worse",
            "cohort_n",
            f"CAST({points} AS BIGINT) AS points",
            f"CAST({points} AS DOUBLE) / cohort_n AS pct",
        ],
    )


def cohort_percentile_by_rank(df: DataFrame, cohort: str, column: str, higher_better: bool = True, neutral: float = NEUTRAL_SCORE) -> Column:
    """The same percentile as a window expression (one sort per attribute).

    Kept as a compact cross-check of the histogram plan; a window partitioned by
    cohort runs in as many tasks as there are cohorts.
    """
    v = F.nanvl(F.col(column).cast("double"), F.lit(None).cast("double"))
    order = v.asc_nulls_last() if higher_better else v.desc_nulls_last()
    w = Window.partitionBy(cohort).orderBy(order)
    n = F.count(F.lit(1)).over(Window.partitionBy(cohort))
    return F.when(v.isNull(), F.lit(float(neutral))).otherwise((F.rank().over(w) - 1) * 100.0 / n)


def probe_percentiles(
    population: DataFrame,
    probes: DataFrame,
    cohort: str,
    value: str,
    probe_keys: list[str],
    probe_value: str,
    *,
    higher_better: bool = True,
    neutral: float = NEUTRAL_SCORE,
) -> DataFrame:
    """Percentiles of values that are not part of the population they are scored against.

    The population's value histogram is unioned with the distinct probe values
    (count 0, sorted before equal population values), so one running sum gives
    each probe the number of population rows strictly worse. A probe may reach
    100; an empty population or a NULL probe scores ``neutral``.
    """

    def oriented(c: str) -> Column:
        v = F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
        return v if higher_better else -v

    sizes = population.groupBy(cohort).agg(F.count(F.lit(1)).alias("_n"))
    hist = (
        population.where(oriented(value).isNotNull())
        .groupBy(cohort, oriented(value).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_cnt"))
        .withColumn("_is_probe", F.lit(1))
    )
    probe_values = (
        probes.where(oriented(probe_value).isNotNull() & F.col(cohort).isNotNull())
        .select(cohort, oriented(probe_value).alias("_v"))
        .distinct()
        .withColumn("_cnt", F.lit(0).cast("bigint"))
        .withColumn("_is_probe", F.lit(0))
    )
    # A probe stands before the equal value of the population.
    values = hist.unionByName(probe_values).withColumn("_order", F.struct("_v", "_is_probe"))
    below = running_totals(values, [cohort], "_order", "_cnt", "_worse").where(F.col("_is_probe") == 0).select(cohort, "_v", "_worse")
    scored = (
        probes.withColumn("_v", oriented(probe_value))
        .join(below, [cohort, "_v"], "left")
        .join(sizes, cohort, "left")
    )
    pct = F.when(F.col("_v").isNull() | F.coalesce(F.col("_n"), F.lit(0)).__eq__(0), F.lit(float(neutral))).otherwise(
        F.col("_worse") * 100.0 / F.col("_n")
    )
    return scored.select(*probe_keys, cohort, pct.alias("pct"))
