"""Logistic regression by iteratively reweighted least squares on Spark.

Every IRLS iteration is one pass over rows: each task forms the weighted
working response for every model in a batch and emits the R factor of
``sqrt(w) [X z]`` per model.  All models advance together, so
the number of passes grows with iterations, not with the number of models.

The candidate term sets of a stepwise search are parts of one full design.
They share an orthonormal basis of its columns (:class:`Basis`), in which the
curvatures of all candidates are one matrix product and need no factoring of rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tractscope.functions.distributions import normal_two_sided
from tractscope.models.design import Design
from tractscope.models.linalg import grouped_r, independent_columns, inverse_gram


@dataclass
class Model:
    design: Design
    cols: list[int]                      # kept design columns
    beta: np.ndarray | None = None
    deviance: float = float("inf")
    converged: bool = False
    failed: bool = False
    iterations: int = 0
    step: np.ndarray | None = None       # last change of beta
    subset: tuple[str, object] | None = None   # (column, value): fit only on these rows


def _irls_pass(df: DataFrame, models: dict[str, Model], label: str, columns: list[str]):
    """One IRLS pass for all active models: R factor of the weighted system and the deviance."""
    specs = {k: (m.design, m.cols, None if m.beta is None else m.beta.copy(), m.subset) for k, m in models.items()}
    subset_cols = sorted({m.subset[0] for m in models.values() if m.subset})
    cols = list(columns) + [label] + subset_cols

    def blocks(pdf_all: pd.DataFrame):
        mats: dict = {}
        for key, (design, kept, beta, subset) in specs.items():
            if subset is None:
                pdf, skey = pdf_all, None
            else:
                skey = subset
                pdf = pdf_all[pdf_all[subset[0]] == subset[1]]
            y = pdf[label].to_numpy(dtype="float64")
            if (design, skey) not in mats:
                mats[(design, skey)] = design.matrix(pdf)
            x = mats[(design, skey)][:, kept]
            if beta is None:
                mu = (y + 0.5) / 2.0
                eta = np.log(mu / (1 - mu))
            else:
                eta = x @ beta
                with np.errstate(over="ignore"):
                    mu = 1.0 / (1.0 + np.exp(-eta))
            mu = np.clip(mu, 1e-300, 1 - 1e-16)
            w = mu * (1 - mu)
            z = eta + (y - mu) / w
            with np.errstate(over="ignore", invalid="ignore"):
                dev = -2.0 * float(np.sum(y * np.log(mu) + (1 - y) * np.log1p(-mu)))
            sw = np.sqrt(w)
            yield key, np.column_stack([x * sw[:, None], z * sw]), np.array([dev, len(y), float(np.sum(y))])

    width = max((len(m.cols) + 1 for m in models.values()), default=1)
    return grouped_r(df, blocks, cols, expected_doubles=len(specs) * width * width)


#: Rows whose products of two columns are held at once: they fit into a core's cache.
CHUNK = 500


class Basis:
    """Orthonormal basis of a full design's columns on one group of rows, from the R factor of those rows."""

    def __init__(self, full: Design, r: np.ndarray):
        self.full, self.r = full, r
        self.kept = independent_columns(r, list(range(full.width)), base=0)
        self.q, upper = np.linalg.qr(r[:, self.kept])
        self.to_basis = np.linalg.inv(upper)

    def rows(self, pdf: pd.DataFrame) -> np.ndarray:
        return self.full.matrix(pdf)[:, self.kept] @ self.to_basis

    def coordinates(self, model: Model) -> np.ndarray:
        """The model's design columns in this basis."""
        return self.q.T @ self.r[:, [self.full.names.index(model.design.names[c]) for c in model.cols]]


def _shared_pass(df: DataFrame, models: dict[str, Model], label: str, columns: list[str], bases: dict[tuple, Basis]):
    """One IRLS pass for all active models in the bases of their rows: curvature, pull and deviance per model."""
    groups = {s: [k for k, m in models.items() if m.subset == s] for s in {m.subset for m in models.values()}}
    specs = []
    for (column, value), keys in groups.items():
        basis = bases[column, value]
        begun = np.array([models[k].beta is not None for k in keys])
        theta = np.column_stack([basis.coordinates(models[k]) @ models[k].beta if b else np.zeros(len(basis.kept)) for k, b in zip(keys, begun)])
        specs.append((column, value, basis, begun, theta, np.triu_indices(len(basis.kept))))

    def blocks(pdf_all: pd.DataFrame):
        for column, value, basis, begun, theta, (i, j) in specs:
            pdf = pdf_all[pdf_all[column] == value]
            y, q = pdf[label].to_numpy(dtype="float64")[:, None], basis.rows(pdf)
            eta = np.where(begun, q @ theta, np.log((y + 0.5) / (1.5 - y)))
            with np.errstate(over="ignore"):
                mu = np.clip(1.0 / (1.0 + np.exp(-eta)), 1e-300, 1 - 1e-16)
            w = mu * (1 - mu)
            pull = q.T @ (y - mu + np.where(begun, 0.0, w * eta))
            dev = -2.0 * np.log(np.abs(1 - y - mu)).sum(axis=0)
            curvature, columns_first = np.zeros((len(i), len(begun))), np.ascontiguousarray(q.T)
            for at in range(0, len(q), CHUNK):
                part = columns_first[:, at:at + CHUNK]
                curvature += (part[i] * part[j]) @ w[at:at + CHUNK]
            yield str(value), np.zeros((0, 1)), np.vstack([curvature, pull, dev]).ravel()

    size = sum((len(i) + len(theta) + 1) * theta.shape[1] for *_, theta, (i, _) in specs)
    sums = grouped_r(df, blocks, [*columns, label, *sorted({s[0] for s in specs})], expected_doubles=size)
    out = {}
    for (_, value), keys in groups.items():
        _, _, basis, _, theta, (i, j) = next(s for s in specs if s[1] == value)
        if str(value) not in sums:
            continue
        table = sums[str(value)][1].reshape(-1, len(keys))
        for k, column in zip(keys, table.T):
            h = np.zeros((len(theta), len(theta)))
            h[i, j] = h[j, i] = column[:len(i)]
            out[k] = h, column[len(i):-1], float(column[-1])
    return out


def _next_betas(df: DataFrame, models: dict[str, Model], label: str, columns: list[str], bases: dict[tuple, Basis] | None):
    """Per model with rows: its deviance and a function that solves for its next coefficients."""
    if bases is None:
        def solve(m: Model, r: np.ndarray) -> np.ndarray:
            p = len(m.cols)
            return np.linalg.solve(r[:p, :p], r[:p, p]) if p else np.zeros(0)
        return {k: (float(s[0]), lambda m, r=r: solve(m, r)) for k, (r, s) in _irls_pass(df, models, label, columns).items()}

    def step(m: Model, h: np.ndarray, pull: np.ndarray) -> np.ndarray:
        u, upper = np.linalg.qr(bases[m.subset].coordinates(m))
        change = np.linalg.solve(upper, np.linalg.solve(u.T @ h @ u, u.T @ pull))
        return change if m.beta is None else m.beta + change
    return {k: (dev, lambda m, h=h, g=g: step(m, h, g)) for k, (h, g, dev) in _shared_pass(df, models, label, columns, bases).items()}


def fit_many(df: DataFrame, models: dict[str, Model], label: str, columns: list[str], max_iter: int = 25,
             tol: float = 1e-10, bases: dict[tuple, Basis] | None = None) -> dict[str, Model]:
    """Advance every model by IRLS until each converges (R's deviance criterion) or fails.

    With ``bases``, one for each ``subset`` of the models, many parts of one full design are fitted at little more than the cost of one.
    """
    active = {k: m for k, m in models.items() if not m.converged and not m.failed}
    while active:
        res = _next_betas(df, active, label, columns, bases)
        for k, m in list(active.items()):
            if k not in res:
                m.failed = True
                active.pop(k)
                continue
            dev, solved = res[k]
            try:
                beta = solved(m)
            except np.linalg.LinAlgError:
                m.failed = True
                active.pop(k)
                continue
            if m.beta is not None and abs(dev - m.deviance) / (abs(dev) + 0.1) < tol:
                m.converged, m.deviance = True, dev
                if np.all(np.isfinite(beta)):
                    m.step, m.beta = beta - m.beta, beta
                active.pop(k)
                continue
            if not np.all(np.isfinite(beta)) or m.iterations >= max_iter:
                m.failed = True
                active.pop(k)
                continue
            m.beta, m.deviance = beta, dev
            m.iterations += 1
    return models


def design_factor(df: DataFrame, design: Design, label: str) -> np.ndarray:
    """R factor of the unweighted design (one pass)."""
    def blocks(pdf):
        yield "x", design.matrix(pdf), np.array([0.0])
    r, _ = grouped_r(df, blocks, list(design.covariates) + [label])["x"]
    return r


def design_factors_by(df: DataFrame, design: Design, label: str, by: str) -> dict[str, np.ndarray]:
    """R factor of the unweighted design for each value of ``by`` (one pass)."""
    def blocks(pdf):
        for g, sub in pdf.groupby(by, sort=False):
            yield str(g), design.matrix(sub), np.array([0.0])
    return {g: r for g, (r, _) in grouped_r(df, blocks, list(design.covariates) + [label, by]).items()}


def aliasing(df: DataFrame, design: Design, label: str) -> list[int]:
    """Kept design columns (left to right) from the unweighted design."""
    return independent_columns(design_factor(df, design, label), list(range(design.width)), base=0)


#: Largest total change of the linear predictor in the last step of a fit that has reached its maximum.
SETTLED = 0.01


def has_maximum(model: Model, r: np.ndarray) -> bool:
    """Whether the fit settled at finite estimates; ``r`` is the R factor of its design.

    When covariates separate the classes, the deviance settles while every step still moves
    the separated rows' linear predictor by about one, without end.
    """
    return bool(model.converged and model.step is not None and np.linalg.norm(r[:, model.cols] @ model.step) < SETTLED)


@dataclass
class LogisticSummary:
    names: list[str]
    estimates: list[float | None]
    std_errors: list[float | None]
    deviance: float
    null_deviance: float
    n: float
    kept: int
    settled: bool = True                 # False when the likelihood has no finite maximum

    @property
    def reported(self) -> list[float | None]:
        """The estimates, or NULLs where the covariates separate the classes: then none maximizes the likelihood.

        The deviance has its limit all the same, and ``estimates`` still rank the rows.
        """
        return self.estimates if self.settled else [None] * len(self.estimates)

    @property
    def aic(self) -> float:
        return self.deviance + 2 * self.kept


def summarize(df: DataFrame, model: Model, label: str, columns: list[str]) -> LogisticSummary:
    """Estimates with standard errors from the Fisher information at the estimate (one more pass)."""
    res = _irls_pass(df, {"final": model}, label, columns)["final"]
    r, sums = res
    p = len(model.cols)
    cov = inverse_gram(r[:p, :p]) if p else np.zeros((0, 0))
    n, sy = float(sums[1]), float(sums[2])
    ybar = sy / n
    null_dev = 0.0
    if 0 < ybar < 1:
        null_dev = -2.0 * (sy * math.log(ybar) + (n - sy) * math.log(1 - ybar))
    est: list[float | None] = [None] * model.design.width
    se: list[float | None] = [None] * model.design.width
    for i, j in enumerate(model.cols):
        est[j] = float(model.beta[i])
        se[j] = float(math.sqrt(cov[i, i]))
    return LogisticSummary(list(model.design.names), est, se, float(sums[0]), null_dev, n, p)


def summary_rows(s: LogisticSummary) -> list[tuple]:
    rows = []
    for name, b, e in zip(s.names, s.reported, s.std_errors):
        z = b / e if (b is not None and e) else None
        rows.append((name, b, e if b is not None else None, z, normal_two_sided(z) if z is not None else None, s.null_deviance, s.deviance,
                     int(s.n) - 1, int(s.n) - s.kept, s.aic))
    return rows
