"""Tall-skinny QR over a DataFrame, grouped by model, fold or replicate.

Each task turns its rows into one or more dense blocks (a design matrix, with
the response as the last column, optionally scaled by square-root weights) and
emits only the ``R`` factor of each block, plus a few running sums.  A
grouped step stacks the partial ``R`` factors of a group and factors them
again.  The data never leave the executors; the Spark driver receives one
small triangular matrix per group.  QR keeps full precision where a Gram
matrix would square the condition number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractscope.session import python_tasks_ready

BlockFn = Callable[[pd.DataFrame], Iterator[tuple[str, np.ndarray, np.ndarray]]]

_PARTIAL = "g string, k int, p int, r array<double>, s array<double>"


def _r_factor(a: np.ndarray) -> np.ndarray:
    if a.shape[0] == 0:
        return np.zeros((0, a.shape[1]))
    return np.linalg.qr(a, mode="r")


def grouped_r(df: DataFrame, block_fn: BlockFn, columns: list[str], expected_doubles: int | None = None,
              driver_combine_doubles: int = 4_000_000) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Per group: (R factor of all its stacked blocks, element-wise sum of its extra sums).

    ``block_fn`` maps a pandas batch (of ``columns``) to ``(group, block, sums)``
    items; blocks of one group must share their width.  When the caller bounds
    the partial factors (``expected_doubles`` per partition) and the bound times
    the partition count is small, they are stacked on the Spark driver instead of
    through a second shuffle.
    """

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[str, list] = {}
        for pdf in batches:
            for g, block, sums in block_fn(pdf):
                if g in acc:
                    r_prev, s_prev = acc[g]
                    acc[g] = [_r_factor(np.vstack([r_prev, block])), s_prev + sums]
                else:
                    acc[g] = [_r_factor(block), np.asarray(sums, dtype="float64")]
        if acc:
            yield pd.DataFrame({
                "g": list(acc), "k": [v[0].shape[0] for v in acc.values()], "p": [v[0].shape[1] for v in acc.values()],
                "r": [v[0].ravel().tolist() for v in acc.values()], "s": [v[1].tolist() for v in acc.values()]})

    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for g, sub in pdf.groupby("g", sort=False):
            p = int(sub["p"].iloc[0])
            blocks = [np.asarray(r, dtype="float64").reshape(int(k), p) for r, k in zip(sub["r"], sub["k"])]
            r = _r_factor(np.vstack(blocks))
            s = np.sum([np.asarray(x, dtype="float64") for x in sub["s"]], axis=0)
            out.append((g, r.shape[0], p, r.ravel().tolist(), s.tolist()))
        return pd.DataFrame(out, columns=["g", "k", "p", "r", "s"])

    python_tasks_ready(df.sparkSession)
    parts = df.select(*columns).mapInPandas(partial, _PARTIAL)
    if expected_doubles is not None and expected_doubles * df.rdd.getNumPartitions() <= driver_combine_doubles:
        # Partial factors are model-sized (partitions x groups x p^2 doubles, checked above): stack them here.
        pdf = parts.toPandas()
        rows = combine(pdf).to_dict("records") if len(pdf) else []
    else:
        # Many small groups (replicates, candidates) share one pandas call per hash bucket.
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = (parts.withColumn("_b", F.pmod(F.xxhash64("g"), F.lit(buckets)))
                .groupBy("_b").applyInPandas(combine, _PARTIAL).collect())
    return {r["g"]: (np.asarray(r["r"], dtype="float64").reshape(r["k"], r["p"]), np.asarray(r["s"], dtype="float64"))
            for r in rows}


def stack_r(factors: list[np.ndarray]) -> np.ndarray:
    """R factor of the union of row sets given their R factors."""
    p = max(f.shape[1] for f in factors)
    return _r_factor(np.vstack([f for f in factors if f.shape[0]])) if any(f.shape[0] for f in factors) \
        else np.zeros((0, p))


#: A column is constant if its spread around its mean is below this share of its size: rounding noise.
NO_SPREAD = 1e-12


def row_count(r: np.ndarray) -> float:
    """Number of rows behind an R factor whose first column is the intercept."""
    return float(round(r[0, 0] ** 2)) if r.shape[0] else 0.0


def has_spread(r: np.ndarray, p: int) -> np.ndarray:
    """Which of the ``p`` columns after the intercept vary, from an R factor of ``[1, X, ...]``."""
    return np.linalg.norm(r[1:, 1:p + 1], axis=0) > NO_SPREAD * np.linalg.norm(r[:, 1:p + 1], axis=0)


def independent_columns(r: np.ndarray, columns: list[int], tol: float = 1e-9, base: int | None = 0) -> list[int]:
    """Columns kept left to right: a column is dropped when, within relative ``tol``,
    it is a linear combination of the kept columns before it.

    ``r`` is an R factor of the data, so column norms and projections equal
    those of the data columns.  The reference size of a column is its norm
    after removing the ``base`` column (the intercept), or its plain norm.
    """
    m = r.shape[0]
    q = np.zeros((m, 0))
    kept: list[int] = []
    qb = None
    if base is not None and base in columns and m:
        b = r[:, base]
        nb = np.linalg.norm(b)
        qb = b / nb if nb > 0 else None
    for j in columns:
        c = r[:, j].copy() if m else np.zeros(0)
        res = c - q @ (q.T @ c)
        res = res - q @ (q.T @ res)
        nr = np.linalg.norm(res)
        if qb is not None and j != base:
            ref = np.linalg.norm(c - qb * (qb @ c))
        else:
            ref = np.linalg.norm(c)
        if ref > NO_SPREAD * np.linalg.norm(c) and nr > tol * ref:
            kept.append(j)
            q = np.column_stack([q, res / nr])
    return kept


def solve_ls(r: np.ndarray, cols: list[int], y: int) -> tuple[np.ndarray, float, np.ndarray]:
    """Least squares of column ``y`` on ``cols`` from an R factor: (coefficients, RSS, R of cols)."""
    a = r[:, cols]
    rk = _r_factor(np.column_stack([a, r[:, y]]))
    k = len(cols)
    rxx, rxy = rk[:k, :k], rk[:k, k]
    beta = np.linalg.solve(rxx, rxy) if k else np.zeros(0)
    rss = float(np.sum(rk[k:, k] ** 2)) if rk.shape[0] > k else 0.0
    return beta, rss, rxx


def inverse_gram(rxx: np.ndarray) -> np.ndarray:
    """``(X'X)^-1`` from the triangular factor of ``X``."""
    inv = np.linalg.inv(rxx)
    return inv @ inv.T


def unexplained_shares(r: np.ndarray, p: int, tol: float = 1e-9) -> list[float | None]:
    """For each of the ``p`` columns after the intercept: the share of its spread that the other columns leave unexplained.

    0 below ``tol``, None for a column without spread; ``r`` is an R factor of ``[1, X, ...]``.
    """
    out: list[float | None] = []
    for j, spread in enumerate(has_spread(r, p), 1):
        others = independent_columns(r, [i for i in range(p + 1) if i != j])
        q, _ = np.linalg.qr(r[:, others])
        left = r[:, j] - q @ (q.T @ r[:, j])
        share = float(np.sum((left - q @ (q.T @ left)) ** 2) / np.sum(r[1:, j] ** 2)) if spread else None
        out.append(0.0 if share is not None and share < tol else share)
    return out
