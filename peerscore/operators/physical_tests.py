"""Prediction of physical tests that a player never took, from physique, other tests and career statistics.

Every position group has a linear model per test. Its normal equations are sums
over players, so tasks add up their own and only matrices are collected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

TESTS = ("forty", "bench", "vertical", "broad_jump", "cone", "shuttle")

#: How strongly fits may be held near the position group's mean, in players; the best for each test is used.
PENALTIES = (1.0, 10.0, 100.0, 1_000.0, 10_000.0, 1e9)

#: A group's mean counts as if this many average players were added, for groups in which few took a test.
PRIOR_PLAYERS = 0.5


class TestModel:
    """Linear predictions of each test from standardized measures, per position group.

    `scales` has the mean and deviation of every measure by group. A measure
    that a player lacks counts as the group's mean.
    """

    __test__ = False

    def __init__(self, measures: list[str], scales: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.measures, self.scales = measures, scales
        self.weights: dict[tuple[str, int], np.ndarray] = {}
        self.means = np.full(len(TESTS), np.nan)

    def standard(self, group: str, values: np.ndarray) -> np.ndarray:
        """A constant and the group's standardized measures; missing ones are 0."""
        mean, deviation = self.scales[group]
        return np.c_[np.ones(len(values)), np.nan_to_num((values - mean) / deviation)]

    def fit(self, moments: np.ndarray, t: int, penalty: float, mean: float) -> np.ndarray:
        """Weights of test number t from the sums of products of the constant, the measures and the test."""
        left, right = moments[:-1, :-1].copy(), moments[:-1, -1].copy()
        own = 1 + self.measures.index(TESTS[t])
        left[own], left[:, own], right[own] = 0, 0, 0
        left += np.diag([PRIOR_PLAYERS] + [penalty] * len(self.measures))
        right[0] += PRIOR_PLAYERS * mean
        return np.linalg.solve(left, right)

    def predict(self, group: str, t: int, values: np.ndarray) -> np.ndarray:
        """Test number t for players of a group; the mean of all players where nobody of the group took it."""
        if (group, t) not in self.weights:
            return np.full(len(values), self.means[t])
        return self.standard(group, values) @ self.weights[group, t]


def _scales(players: DataFrame, measures: list[str]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Mean and deviation of every measure by group; constant or unknown ones have the deviation 1."""
    found = {}
    for group, *values in players.groupBy("position_group").agg(*[f(c) for c in measures for f in (F.avg, F.stddev_pop)]).collect():
        mean, deviation = np.array(values, float).reshape(-1, 2).T
        found[group] = mean, np.where(deviation > 0, deviation, 1.0)
    return found


def _moments(players: DataFrame, model: TestModel) -> dict[tuple[int, str, int], np.ndarray]:
    """Sums of products of a constant, all measures and a test over the players who took it, by fold, group and test.

    Tasks add up their own; what is collected has the size of the models.
    """
    columns, size = model.measures, len(model.measures) + 2
    upper = np.triu_indices(size)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for (fold, group), rows in batch.groupby(["fold", "position_group"]):
                values = rows[columns].to_numpy(float)
                x = model.standard(group, values)
                for t, test in enumerate(TESTS):
                    y = values[:, columns.index(test)]
                    took = ~np.isnan(y)
                    if took.any():
                        z = np.c_[x[took], y[took]]
                        total[fold, group, t] = total.get((fold, group, t), 0) + (z.T @ z)[upper]
        for (fold, group, t), m in total.items():
            yield pd.DataFrame({"fold": fold, "position_group": group, "test": t, "cell": np.arange(len(m)), "value": m})

    parts = players.mapInPandas(sums, "fold int, position_group string, test int, cell int, value double")
    cells = parts.groupBy("fold", "position_group", "test", "cell").agg(F.sum("value").alias("value")).toPandas()
    found = {}
    for key, rows in cells.groupby(["fold", "position_group", "test"]):
        m = np.zeros((size, size))
        m[upper] = rows.sort_values("cell")["value"]
        found[key] = m + np.triu(m, 1).T
    return found


def _squared_error(moments: np.ndarray, weights: np.ndarray) -> float:
    """The squared error of weights, summed over the players of whom `moments` are the sums."""
    w = np.r_[weights, -1.0]
    return float(w @ moments @ w)


def predict_tests(players: DataFrame, measures: list[str], folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """Fill every missing test of each player: (predictions, errors).

    `players` has gsis_id, position_group and numeric `measures`, among them
    the tests; rows need a group. Predictions are (gsis_id, test, predicted),
    never null; a test that nobody took is not predicted.

    Players are dealt into folds by hash of their id, and each fold is predicted
    by models that never saw its tests. That error chooses how far a test's
    models may stray from the group means, and is reported as (test, players,
    error, error_of_mean, error_of_group_mean): root mean squares, the last two
    of guessing the mean of all players or of the group. All follow from the
    same sums, in one pass. The final models learn from everybody.
    """
    numbers = [F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in measures]
    fold = F.pmod(F.xxhash64("gsis_id"), F.lit(folds)).cast("int").alias("fold")
    table = cut_lineage(players.select("gsis_id", "position_group", fold, *numbers), "measures")
    model = TestModel(measures, _scales(table, measures))
    moments, report = _moments(table, model), []

    def added(t: int, group: str | None = None, without: int | None = None) -> np.ndarray:
        return sum((m for (f, g, u), m in moments.items() if u == t and f != without and group in (None, g)), np.zeros((len(measures) + 2,) * 2))

    for t, test in enumerate(TESTS):
        everybody = added(t)
        if not everybody[0, 0]:
            continue
        model.means[t] = everybody[0, -1] / everybody[0, 0]
        errors = dict.fromkeys(("mean", "group", *PENALTIES), 0.0)
        constant = np.eye(1, len(measures) + 1)[0]
        for (f, group, u), own in moments.items():
            if u != t:
                continue
            rest, seen = added(t, group, f), added(t, without=f)
            mean = seen[0, -1] / seen[0, 0] if seen[0, 0] else 0.0
            errors["mean"] += _squared_error(own, constant * mean)
            errors["group"] += _squared_error(own, constant * (rest[0, -1] / rest[0, 0] if rest[0, 0] else mean))
            for penalty in PENALTIES:
                errors[penalty] += _squared_error(own, model.fit(rest, t, penalty, mean))
        best = min(PENALTIES, key=errors.get)
        report.append((test, int(round(everybody[0, 0])), *(float(np.sqrt(errors[k] / everybody[0, 0])) for k in (best, "mean", "group"))))
        for group in {g for _, g, u in moments if u == t}:
            model.weights[group, t] = model.fit(added(t, group), t, best, model.means[t])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, rows in batch.groupby("position_group"):
                values = rows[measures].to_numpy(float)
                for t, test in enumerate(TESTS):
                    lacks = np.isnan(values[:, measures.index(test)])
                    yield pd.DataFrame({"gsis_id": rows["gsis_id"][lacks], "test": test, "predicted": model.predict(group, t, values[lacks])})

    predicted = table.mapInPandas(run, "gsis_id string, test string, predicted double").where("predicted IS NOT NULL AND NOT isnan(predicted)")
    errors = table.sparkSession.createDataFrame(report, "test string, players long, error double, error_of_mean double, error_of_group_mean double")
    return predicted, errors
