"""Penalized-spline trend curves with pointwise 95% bands, one per variable.

A trend is a cubic B-spline over equal pieces of the variable's range, with a penalty on the bends between
neighbouring coefficients. Restricted maximum likelihood picks the penalty, from a straight line to
a curve that follows every piece. One grouped pass over the rows yields a small R factor per
variable; the choice of the penalty, the fit and the band need nothing else.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractscope.models.linalg import NO_SPREAD, grouped_r

Z95 = 1.959963984540054

#: Equal pieces of a variable's range; more only cost time, since the penalty decides how far the curve bends.
PIECES = 20


def spline_basis(u: np.ndarray, pieces: int = PIECES) -> np.ndarray:
    """Cubic B-splines over equal pieces of [0, 1]: four of the ``pieces + 3`` columns are non-zero in a row."""
    piece = np.minimum((u * pieces).astype(int), pieces - 1)
    t = u * pieces - piece
    weights = [(1 - t) ** 3, 3 * t ** 3 - 6 * t ** 2 + 4, -3 * t ** 3 + 3 * t ** 2 + 3 * t + 1, t ** 3]
    basis = np.zeros((len(u), pieces + 3))
    for i, w in enumerate(weights):
        basis[np.arange(len(u)), piece + i] = w / 6
    return basis


class PenalizedFit:
    """Least squares with penalty ``strength`` on the second differences of the coefficients, from the R factor of ``[B, y]``."""

    def __init__(self, r: np.ndarray, n: float, strength: float):
        p = r.shape[1] - 1
        r = np.vstack([r, np.zeros((max(p + 1 - len(r), 0), p + 1))])
        bends = np.diff(np.eye(p), 2, axis=0)
        q, self.root = np.linalg.qr(np.vstack([r[:p, :p], np.sqrt(strength) * bends]))
        self.beta = np.linalg.solve(self.root, q[:p].T @ r[:p, p])
        rss = float(np.sum((r[:, p] - r[:, :p] @ self.beta) ** 2))
        penalized = rss + strength * float(np.sum((bends @ self.beta) ** 2))
        floor = 1e-20 * float(np.sum(r[:, p] ** 2)) + 1e-300
        #: -2 log restricted likelihood, but for a constant
        self.criterion = ((n - 2) * np.log(penalized + floor) + 2 * np.sum(np.log(np.abs(np.diag(self.root))))
                          - (p - 2) * np.log(strength))
        free = n - float(np.sum(q[:p] ** 2))
        self.variance = rss / free if free > 1e-6 * n else None

    def at(self, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
        """Fitted values and their standard errors (None where the curve takes up all rows)."""
        if self.variance is None:
            return basis @ self.beta, None
        return basis @ self.beta, np.sqrt(self.variance * np.sum(np.linalg.solve(self.root.T, basis.T) ** 2, axis=0))


def best_fit(r: np.ndarray, n: float) -> PenalizedFit:
    """The fit with the most likely penalty: the best of a coarse grid, then of ever finer ones around it."""
    centre, width = np.log(max(n, 1.0)), 18.0
    while width > 1e-4:
        fits = [(PenalizedFit(r, n, np.exp(s)), s) for s in np.linspace(centre - width, centre + width, 25)]
        centre, width = min(fits, key=lambda f: f[0].criterion)[1], width / 10
    return PenalizedFit(r, n, np.exp(centre))


def spline_trends(long: DataFrame, points: int = 50) -> list[tuple]:
    """Rows ``(variable, i, x, fit, lower, upper)`` from ``long`` rows ``variable, value, y`` without NULLs.

    A variable that is constant but for rounding has no trend and gives no rows.
    """
    ranges = {r["variable"]: (r["lo"], r["hi"])
              for r in long.groupBy("variable").agg(F.min("value").alias("lo"), F.max("value").alias("hi")).collect()}
    ranges = {v: (lo, hi) for v, (lo, hi) in ranges.items() if hi - lo > NO_SPREAD * max(abs(lo), abs(hi))}

    def blocks(pdf: pd.DataFrame):
        for v, sub in pdf.groupby("variable", sort=False):
            if v in ranges:
                lo, hi = ranges[v]
                u = (sub["value"].to_numpy(dtype="float64") - lo) / (hi - lo)
                yield v, np.column_stack([spline_basis(u), sub["y"].to_numpy(dtype="float64")]), np.array([len(sub)])

    rows, grid = [], np.linspace(0.0, 1.0, points)
    for v, (r, sums) in grouped_r(long, blocks, ["variable", "value", "y"]).items():
        lo, hi = ranges[v]
        fit, error = best_fit(r, float(sums[0])).at(spline_basis(grid))
        for i, (u, f) in enumerate(zip(grid, fit)):
            band = (None, None) if error is None else (float(f - Z95 * error[i]), float(f + Z95 * error[i]))
            rows.append((v, i, float(lo + u * (hi - lo)), float(f), *band))
    return rows
