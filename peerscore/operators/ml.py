"""Models over the player tables: measurement imputation, archetype clusters and rating prediction.

Imputation is a grouped least-squares fit from SQL aggregates. Clustering
aggregates sums per center over all partitions; prediction uses an MLlib estimator.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import RATING_RANGE
from ..session import cut_lineage


def impute_weight_from_height(players: DataFrame, group: str = "position_group") -> DataFrame:
    """Per group, weight = a + b * height by ordinary least squares; filled for rows lacking a weight.

    ``regr_slope`` / ``regr_intercept`` are mergeable aggregates (one pass,
    map-side combine). Groups with fewer than two fitting rows or no height
    variance give NULL.
    """
    h = F.nanvl(F.col("height"), F.lit(None).cast("double"))
    w = F.nanvl(F.col("weight"), F.lit(None).cast("double"))
    base = players.withColumn("_h", h).withColumn("_w", w)
    fits = base.groupBy(group).agg(
        F.regr_slope("_w", "_h").alias("_b"),
        F.regr_intercept("_w", "_h").alias("_a"),
        F.regr_count("_w", "_h").alias("_k"),
    )
    missing = base.where(F.col("_w").isNull() & F.col("_h").isNotNull())
    out = missing.join(fits, group, "left")
    filled = F.when((F.col("_k") >= 2) & F.col("_b").isNotNull(), F.col("_a") + F.col("_b") * F.col("_h"))
    return out.select("gsis_id", group, filled.alias("weight_filled"))


ARCHETYPE_FEATURES = ("height", "weight", "forty", "bench", "vertical")


def standardize_within(df: DataFrame, group: str, features=ARCHETYPE_FEATURES) -> DataFrame:
    """z-scores of each feature within the group (population deviation; 0 when constant); a NULL group is a group."""
    stats = df.groupBy(F.col(group).alias("_group")).agg(
        *[F.avg(c).alias(f"_m_{c}") for c in features], *[F.stddev_pop(c).alias(f"_s_{c}") for c in features]
    )
    j = df.join(stats, F.col(group).eqNullSafe(F.col("_group")))
    return j.select(
        *[c for c in df.columns],
        *[F.coalesce(F.try_divide(F.col(c) - F.col(f"_m_{c}"), F.col(f"_s_{c}")), F.lit(0.0)).alias(f"z_{c}") for c in features],
    )


def _first_centers(points: np.ndarray, k: int, restarts: int) -> np.ndarray:
    """Starting centers (restart, cluster, feature): points far from each other, by k-means++."""
    rng = np.random.default_rng(0)
    centers = np.empty((restarts, k, points.shape[1]))
    for r in range(restarts):
        nearest = np.full(len(points), np.inf)
        for c in range(k):
            weight = nearest if 0 < nearest.sum() < np.inf else np.ones(len(points))
            centers[r, c] = points[rng.choice(len(points), p=weight / weight.sum())]
            nearest = np.minimum(nearest, ((points - centers[r, c]) ** 2).sum(1))
    return centers


def _distances(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances (point, restart, cluster), summed feature by feature to stay small."""
    far = np.zeros((len(x), *centers.shape[:2]))
    for i in range(x.shape[1]):
        far += (x[:, i, None, None] - centers[None, :, :, i]) ** 2
    return far


def _totals(x: np.ndarray, far: np.ndarray, counted: np.ndarray | bool = True) -> np.ndarray:
    """Per restart and cluster: how many `counted` points are nearest to its center, their squared distance and their sum."""
    mine = ((far.argmin(2)[:, :, None] == np.arange(far.shape[2])) & counted).astype(float)
    return np.concatenate([mine.sum(0)[..., None], (mine * far).sum(0)[..., None], np.tensordot(mine, x, (0, 0))], axis=2)


def _moved(centers: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The means of the clusters' points; a center without points stays."""
    n = totals[..., :1]
    return np.where(n > 0, totals[..., 2:] / np.maximum(n, 1), centers)


def _still(centers: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """Restarts of which no center moved."""
    return np.isclose(moved, centers, rtol=0, atol=1e-9).all((1, 2))


def _settled_centers(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Centers moved until they stand still among `points`; restarts that end in the same clusters are kept once."""
    while not _still(centers, moved := _moved(centers, _totals(points, _distances(points, centers)))).all():
        centers = moved
    alike = [np.array(sorted(c.round(6).tolist())) for c in centers]
    return centers[np.sort(np.unique(alike, axis=0, return_index=True)[1])]


def _margins(far: np.ndarray) -> np.ndarray:
    """How much farther than its nearest center the next one is (point, restart)."""
    if far.shape[2] == 1:
        return np.full(far.shape[:2], np.inf)
    two = np.sqrt(np.partition(far, 1, axis=2)[..., :2])
    return two[..., 1] - two[..., 0]


def _reach(points: np.ndarray, centers: np.ndarray, n: float, border: int) -> np.ndarray:
    """Per restart, how far centers may move while about `border` of the group's `n` players can change cluster.

    `points` are some of the players, too few to tell small shares: these are taken as proportional to the margin.
    """
    if n <= border:
        return np.full(len(centers), np.inf)
    share = max(border / n, 0.02)
    return np.quantile(_margins(_distances(points, centers)), share, axis=0) * (border / n / share) / 2


def _advance(start: np.ndarray, inner: np.ndarray, near: np.ndarray, reach: float) -> tuple[np.ndarray, float, float]:
    """Move one restart's centers until they stand still or are farther than `reach` from `start`: (centers, cost, last step).

    `inner` totals the points that stay in their cluster that long; `near` has all others.
    """
    centers = start
    while True:
        totals = inner + _totals(near, _distances(near, centers[None]))[0]
        moved = _moved(centers, totals)
        step = np.sqrt(((moved - centers) ** 2).sum(1)).max()
        still = _still(centers[None], moved[None])[0]
        if still or np.sqrt(((moved - start) ** 2).sum(1)).max() > reach:
            # The inner points' distances were taken from where the centers started.
            shift, n = start - centers, inner[:, :1]
            return moved, totals[:, 1].sum() + (2 * shift * (inner[:, 2:] - n * start) + n * shift**2).sum(), 0.0 if still else step
        centers = moved


def archetype_clusters(
    features: DataFrame, group: str = "position_group", k: int = 4, restarts: int = 20, starts: int = 1_000, features_cols=ARCHETYPE_FEATURES,
    border: int = 5_000,
) -> DataFrame:
    """k-means clusters per group on standardized features: (gsis_id, group, cluster, trait).

    All groups and restarts advance together, one aggregation over all players
    per step, until no center moves; those that stand still drop out, and each
    group keeps its cheapest restart. Starting centers are clusters of at most
    ``starts`` players per group, chosen by hash, so few steps are left. Once centers
    move little, only players between two of them can change cluster: a pass then
    totals the others and returns these, about ``border`` per group and restart, and
    many steps are made with them before the next pass. A group with
    up to k distinct players has one cluster for each. ``trait`` names the
    cluster by what its center stands out in, whatever its number.
    """
    cols = [f"z_{c}" for c in features_cols]
    standard = standardize_within(features, group, features_cols).select("gsis_id", F.col(group).alias("_group"), *cols)
    # The table is small for its work: one file per core, each ordered so that a batch holds few groups.
    cores = features.sparkSession.sparkContext.defaultParallelism
    z = cut_lineage(standard.repartition(cores).sortWithinPartitions("_group"), "features")
    order = Window.partitionBy("_group").orderBy(F.xxhash64("gsis_id"), "gsis_id")
    some = z.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= starts).orderBy("_group", "_n").toPandas()
    points = {g: rows[cols].to_numpy() for g, rows in some.groupby(some["_group"].fillna(""))}
    centers = {g: _settled_centers(p, _first_centers(p, k, restarts)) for g, p in points.items()}
    cost = {g: np.zeros(len(c)) for g, c in centers.items()}
    moving = {g: np.arange(len(c)) for g, c in centers.items()}
    reach = {g: np.zeros(len(c)) for g, c in centers.items()}

    while moving:
        now = {g: (centers[g][r], reach[g][r]) for g, r in moving.items()}

        def sums(batches, now=now):
            inner, near = {}, {}
            for batch in batches:
                for g, rows in batch.groupby(batch["_group"].fillna("")):
                    x, (at, far_off) = rows[cols].to_numpy(), now[g]
                    far = _distances(x, at)
                    open_ = np.zeros(far.shape[:2], bool)
                    if (some_near := far_off > 0).any():
                        open_[:, some_near] = _margins(far[:, some_near]) <= 2 * far_off[some_near]
                    inner[g] = inner.get(g, 0) + _totals(x, far, ~open_[..., None])
                    near.setdefault(g, []).append([x[o].tobytes() for o in open_.T])
            out = [(g, r, t[r].tobytes(), b"".join(n[r] for n in near[g])) for g, t in inner.items() for r in range(len(t))]
            yield pd.DataFrame(out, columns=["g", "r", "inner", "near"])

        rows = z.select("_group", *cols).where(F.coalesce("_group", F.lit("")).isin(list(now)))
        inner = {g: np.zeros((*at.shape[:2], len(cols) + 2)) for g, (at, _) in now.items()}
        near = {g: [b""] * len(at) for g, (at, _) in now.items()}
        for g, r, total, found in rows.mapInPandas(sums, "g string, r int, inner binary, near binary").collect():
            inner[g][r] += np.frombuffer(total).reshape(inner[g][r].shape)
            near[g][r] += bytes(found)
        for g, (at, far_off) in now.items():
            n = inner[g][0, :, 0].sum() + len(near[g][0]) / 8 / len(cols)
            steps = np.zeros(len(at))
            for i, r in enumerate(moving[g]):
                centers[g][r], cost[g][r], steps[i] = _advance(at[i], inner[g][i], np.frombuffer(near[g][i]).reshape(-1, len(cols)), far_off[i])
            moving[g], steps = moving[g][steps > 0], steps[steps > 0]
            if not len(steps):
                del moving[g]
                continue
            next_reach = _reach(points[g], centers[g][moving[g]], n, border)
            reach[g][moving[g]] = np.where(next_reach > 3 * steps, next_reach, 0)
    best = {g: centers[g][[cost[g].argmin()]] for g in centers}
    names = {g: np.array([archetype_trait(dict(zip(features_cols, center, strict=True))) for center in best[g][0]]) for g in best}

    def assign(batches):
        for batch in batches:
            for g, rows in batch.groupby(batch["_group"].fillna("")):
                cluster = _distances(rows[cols].to_numpy(), best[g]).argmin(2)[:, 0]
                yield pd.DataFrame({"gsis_id": rows["gsis_id"], group: rows["_group"], "cluster": cluster, "trait": names[g][cluster]})

    return z.mapInPandas(assign, f"gsis_id string, {group} string, cluster int, trait string")


def archetype_trait(center: dict[str, float]) -> str:
    """What a cluster center (z-scores) stands out in: fast, strong, explosive or heavy."""
    traits = {"fast": -center["forty"], "strong": center["bench"], "explosive": center["vertical"], "heavy": center["weight"]}
    return max(traits, key=traits.get)


def train_rating_model(labels: DataFrame, features: DataFrame, feature_cols: list[str], seed: int = 7, max_iter: int = 40):
    """Gradient-boosted trees from player features (plus the attribute as a category) to the mean grade."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    data = labels.join(features, "gsis_id")
    stages = [
        StringIndexer(inputCols=["attribute_key", "position_group"], outputCols=["_attr_i", "_grp_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_attr_i", "_grp_i"], outputCols=["_attr_v", "_grp_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["_attr_v", "_grp_v", *feature_cols], outputCol="features", handleInvalid="keep"),
        GBTRegressor(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=5, seed=seed),
    ]
    return Pipeline(stages=stages).fit(data)


def clamp_rating(c: F.Column) -> F.Column:
    lo, hi = RATING_RANGE
    return F.greatest(F.lit(float(lo)), F.least(F.lit(float(hi)), c))
