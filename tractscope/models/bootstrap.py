"""Bootstrap refits of a logistic regression, solved on the executors.

The model table holds one row per area, so one task can keep it whole while it refits its share of
the replicates. A replicate's draws come from the seed and its own number alone: they don't depend
on partitions, on tasks that are run again or on the other replicates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractscope.models.design import Design
from tractscope.models.linalg import independent_columns
from tractscope.session import python_tasks_ready

REFITS = "replicate int, term string, converged boolean, estimate double"

#: Most values (rows times columns) that a task may hold: 400 MB. A country's census tracts come to a hundredth of it.
MOST_VALUES = 50_000_000

#: A fit whose linear predictor still moves after this many steps has no finite maximum: its odds double with every step.
STEPS = 40

#: Steps in which a resample's maximum is reached from the estimates on all rows, if it is near.
NEAR_STEPS = 10

#: Least curvature of a resample, in any direction, as a share of that of all rows: below it, columns may depend on each other.
LEAST_CURVATURE = 1e-3


def logistic_maximum(x: np.ndarray, y: np.ndarray, counts: np.ndarray) -> np.ndarray | None:
    """Maximum-likelihood coefficients of rows that count ``counts`` times, or None without a finite maximum.

    Columns that are linear combinations of earlier ones get NaN.
    """
    found, drawn = np.full(x.shape[1], np.nan), counts > 0
    x, y, counts = x[drawn], y[drawn], counts[drawn]
    r = np.linalg.qr(x * np.sqrt(counts)[:, None], mode="r")
    kept = independent_columns(r, list(range(x.shape[1])))
    x, sign = x[:, kept], 2 * y - 1
    loss = lambda eta: np.sum(counts * np.logaddexp(0, -sign * eta))
    beta, eta = np.zeros(len(kept)), np.zeros(len(y))
    for _ in range(STEPS):
        # of each row: the gradient over the curvature, which stays exact where the probability is almost 0 or 1
        pull = sign * (1 + np.exp(-sign * eta))
        root = np.sqrt(counts) / (np.exp(eta / 2) + np.exp(-eta / 2))
        q, r = np.linalg.qr(x * root[:, None])
        if not np.all(np.abs(np.diag(r)) > 0):
            return None
        step = np.linalg.solve(r, q.T @ (pull * root))
        move = x @ step
        if not np.all(np.isfinite(move)):
            return None
        size, before = 1.0, loss(eta)
        while size > 1e-6 and loss(eta + size * move) > before * (1 + 1e-12):
            size /= 2
        beta, eta = beta + size * step, eta + size * move
        if np.max(np.abs(move), initial=0.0) < 1e-8:
            found[kept] = beta
            return found
    return None


class Refits:
    """Refits of one model to resamples of its rows, each sought from the estimates on all rows.

    A resample of many rows has its maximum close by: a few Newton steps in columns that are orthonormal there reach it, without
    factoring the rows. Resamples that lack a column's spread, or whose maximum is far or missing, are solved from the start.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.x, self.y, self.all_rows = x, y, logistic_maximum(x, y, np.ones(len(y)))
        if self.all_rows is not None:
            self.kept = np.flatnonzero(~np.isnan(self.all_rows))
            self.eta = x[:, self.kept] @ self.all_rows[self.kept]
            root = 1 / (np.exp(self.eta / 2) + np.exp(-self.eta / 2))
            self.to_columns = np.linalg.inv(np.linalg.qr(x[:, self.kept] * root[:, None], mode="r"))
            self.q = x[:, self.kept] @ self.to_columns

    def maximum(self, counts: np.ndarray) -> np.ndarray | None:
        """As :func:`logistic_maximum` of the rows."""
        change = None if self.all_rows is None else self._change(counts)
        if change is None:
            return logistic_maximum(self.x, self.y, counts)
        found = self.all_rows.copy()
        found[self.kept] += self.to_columns @ change
        return found

    def _change(self, counts: np.ndarray) -> np.ndarray | None:
        eta, change = self.eta, np.zeros(len(self.kept))
        for _ in range(NEAR_STEPS):
            p = 1 / (1 + np.exp(-eta))
            curvature = self.q.T @ (self.q * (counts * p * (1 - p))[:, None])
            if not np.all(np.isfinite(curvature)) or np.linalg.eigvalsh(curvature)[0] < LEAST_CURVATURE:
                return None
            step = np.linalg.solve(curvature, self.q.T @ (counts * (self.y - p)))
            move = self.q @ step
            change, eta = change + step, eta + move
            if np.max(np.abs(move), initial=0.0) < 1e-8:
                return change
        return None


def resampled_fits(df: DataFrame, design: Design, label: str, key: str, replicates: int, seed: int,
                   tasks: int = 64) -> DataFrame:
    """One row per replicate (from 1) and term: the coefficient refitted to as many rows as ``df`` has, drawn with replacement.

    ``key`` names the rows. ``converged`` tells whether the replicate's likelihood has a finite maximum; estimates
    are NULL where it has none, and for a term that is a linear combination of earlier ones in the resample.
    """
    columns = [key, label, *design.covariates]
    if df.count() * len(columns) > MOST_VALUES:
        raise ValueError("the model table is too large to resample: aggregate it to one row per area first")

    def refit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(key if rows[key].is_unique else columns, kind="stable")
        x, y, n = design.matrix(rows), rows[label].to_numpy(dtype="float64"), len(rows)
        out = []
        with np.errstate(over="ignore", invalid="ignore"):
            refits = Refits(x, y)
        for replicate in range(int(rows["share"].iloc[0]) + 1, replicates + 1, tasks):
            draws = np.random.default_rng([seed, replicate]).integers(0, n, n)
            with np.errstate(over="ignore", invalid="ignore"):
                beta = refits.maximum(np.bincount(draws, minlength=n).astype("float64"))
            estimates = [None] * design.width if beta is None else [None if np.isnan(b) else b for b in beta]
            out.append(pd.DataFrame({"replicate": replicate, "term": design.names, "converged": beta is not None,
                                     "estimate": pd.Series(estimates, dtype="object")}))
        return pd.concat(out) if out else pd.DataFrame(columns=["replicate", "term", "converged", "estimate"])

    python_tasks_ready(df.sparkSession)
    shares = F.explode(F.sequence(F.lit(0), F.lit(min(tasks, replicates) - 1)))
    return (df.select(*columns, shares.alias("share")).repartition(tasks, "share")
            .groupBy("share").applyInPandas(refit, REFITS))
