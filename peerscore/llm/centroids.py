"""Centroid clustering of integer vectors; stored bounds spare most of them a comparison with every centroid.

All arithmetic on vectors is exact, so a run gives the same clusters however
Spark divides the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscore.session import cut_lineage

#: Components at most this large keep every squared distance within 64 bits.
LARGEST = 2**27


def integer_vectors(rows: DataFrame, dims: int, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Vectors (vec_id, vector) of exactly `dims` components, each turned into floor(scale * x).

    Rows with a null vector, another length, or a null or non-finite component
    are left out, and so are those with a component beyond `LARGEST`, whose
    distances would not fit. Repeated rows and null ids stay.
    """
    scaled = rows.select(F.col(id_col).alias("vec_id"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("v"), F.col(vector_col).alias("x"))
    # The comparison is null for a null and false for NaN and infinity; both leave the row out.
    sound = (F.size("x") == dims) & F.forall("x", lambda x: F.coalesce(F.abs(x.cast("double") * scale) <= LARGEST, F.lit(False)))
    return scaled.filter(sound).select("vec_id", F.col("v").cast("array<int>").alias("vector"))


def first_by_hash(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors whose `<seed>:<vec_id>` has the least SHA-256, in that order: all if there are fewer. Null ids are skipped."""
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    found = vectors.select(rank.alias("h"), "vector").filter("h IS NOT NULL").orderBy("h", "vector").limit(k).collect()
    return np.array([r.vector for r in found], np.int64)


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows of x to all centroids."""
    largest = max(int(np.abs(a).max(initial=0)) for a in (x, centroids))
    # Doubles hold these sums exactly and multiply faster.
    kind = np.float64 if 4 * largest**2 * x.shape[1] < 2**53 else np.int64
    x, centroids = x.astype(kind), centroids.astype(kind)
    return ((x * x).sum(1)[:, None] - 2 * (x @ centroids.T) + (centroids * centroids).sum(1)).astype(np.int64)


class Bounds:
    """What the kept centroids of all rounds say about distances that were measured in an earlier one.

    A centroid is now at most as far from where it stood in round r as the
    straight line between the two places, which is never longer than the path
    it took over the rounds.
    """

    def __init__(self, history: list[np.ndarray]):
        self.now = history[-1]
        moved = np.array([np.sqrt(((self.now - then) ** 2).sum(1, dtype=np.float64)) for then in history])
        self.moved = moved
        # The farthest that any centroid but the own one has moved.
        self.others = np.zeros_like(moved)
        if moved.shape[1] > 1:
            top = np.sort(moved, 1)[:, -2:]
            self.others = np.where(moved.argmax(1)[:, None] == np.arange(moved.shape[1]), top[:, :1], top[:, 1:])

    def hold(self, cluster: np.ndarray, own: np.ndarray, own_round: np.ndarray, other: np.ndarray, other_round: np.ndarray) -> np.ndarray:
        """Where the own centroid is surely still nearer than all others; ties and rounding never count as sure."""
        upper = np.sqrt(own) + self.moved[own_round, cluster]
        lower = np.sqrt(other) - self.others[other_round, cluster]
        return upper * (1 + 1e-9) < lower

    def update(self, x: np.ndarray, cluster: np.ndarray, own: np.ndarray, own_round: np.ndarray, other: np.ndarray, other_round: np.ndarray) -> int:
        """Assign the rows of x to their nearest centroids, the smaller number at a tie; the state is changed in place.

        Rows whose bounds fail are measured to their own centroid, and where
        that does not settle it, to all. Returns how many were.
        """
        present = len(self.moved) - 1
        open_rows = np.flatnonzero(~self.hold(cluster, own, own_round, other, other_round))
        own[open_rows] = ((x[open_rows] - self.now[cluster[open_rows]]) ** 2).sum(1)
        own_round[open_rows] = present
        state = (a[open_rows] for a in (cluster, own, own_round, other, other_round))
        open_rows = open_rows[~self.hold(*state)]
        every = squared_distances(x[open_rows], self.now)
        nearest = every.argmin(1)
        rows = np.arange(len(open_rows))
        cluster[open_rows], own[open_rows] = nearest, every[rows, nearest]
        every[rows, nearest] = np.iinfo(np.int64).max
        other[open_rows], other_round[open_rows] = every.min(1, initial=np.iinfo(np.int64).max), present
        return len(open_rows)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.int64).reshape(len(vectors), -1)


def assign(state: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """Every vector's state after assignment to the last centroids of `history`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = Bounds(history)
        for batch in batches:
            if len(batch):
                columns = [batch.column(i).to_numpy().copy() for i in range(2, 7)]
                bounds.update(_matrix(batch.column(1)), *columns)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, columns)], names=batch.schema.names)

    return state.mapInArrow(run, state.schema)


def mean_vectors(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floored mean of every cluster's vectors; an empty cluster keeps its centroid.

    Tasks add up their own vectors first: what is shuffled and returned has the size of the centroids.
    """
    k, dims = centroids.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            x, cluster = _matrix(batch.column(1)), batch.column(0).to_numpy()
            order = np.argsort(cluster, kind="stable")
            found, starts = np.unique(cluster[order], return_index=True)
            if len(found):
                sums[found] += np.add.reduceat(x[order], starts)
            sizes += np.bincount(cluster, minlength=k)
        cells = {"cluster": np.repeat(np.arange(k), dims), "dim": np.tile(np.arange(dims), k), "total": sums.ravel(), "n": np.repeat(sizes, dims)}
        yield pa.RecordBatch.from_pydict(cells)

    parts = state.select("cluster", "vector").mapInArrow(totals, "cluster long, dim long, total long, n long")
    means = centroids.copy()
    for r in parts.groupBy("cluster", "dim").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).filter("n > 0").collect():
        means[r.cluster, r.dim] = r.total // r.n
    return means


def cluster(vectors: DataFrame, starts: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Cluster (vec_id, vector) rows: `rounds` times assign all and move the centroids, then assign once more.

    Returns the rows (vec_id, cluster, distance), distance squared and exact, and
    the final centroids. Without rows or starts the result is empty.

    Every vector keeps its distance to the own centroid and the least to any
    other, with the rounds in which they were measured. Each assignment is
    written, so a lost executor repeats one round at most.
    """
    fresh = {"cluster": "0", "own": "0L", "own_round": "0", "other": "0L", "other_round": "0"}
    state = vectors.select("vec_id", "vector", *(F.expr(v).alias(c) for c, v in fresh.items()))
    if not len(starts):
        return state.limit(0).select("vec_id", "cluster", F.col("own").alias("distance")), starts
    history = [starts]
    for _ in range(rounds):
        state = cut_lineage(assign(state, history), "vectors")
        history.append(mean_vectors(state, history[-1]))
    final = history[-1]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                own = ((_matrix(batch.column(1)) - final[batch.column(2).to_numpy()]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(own)], names=["vec_id", "cluster", "distance"])

    schema = state.select("vec_id", "cluster", F.col("own").alias("distance")).schema
    return cut_lineage(assign(state, history).mapInArrow(measured, schema), "clusters"), final


def with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add cluster_inertia and inertia, the distances summed over the cluster and over all, and the centroid's SHA-256.

    The digest is that of its components in decimal, joined by commas.
    """
    sums = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(c, t, sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for c, t in sums.items()]
    table = assigned.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", *table.columns[1:])
