"""Least squares, ridge and lasso from R factors, with fold-wise cross-validation.

One data pass (``grouped_r`` keyed by fold) gives each fold's R factor of
``[design, y]``.  The training set of a fold is the stack of the other folds'
factors, its held-out squared error is ``||R_fold v||^2`` for the coefficient
vector ``v = (-b, 1)``, so every fit, penalty and fold is scored without
another pass over rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractscope.models.design import Design
from tractscope.models.linalg import grouped_r, has_spread, independent_columns, inverse_gram, row_count, solve_ls, stack_r
from tractscope.session import python_tasks_ready

ALIAS_TOL = 1e-9


def penalty_grid(n: int = 51, hi: float = 3.0, step: float = 0.1) -> list[float]:
    """``lambda_i = 10^(hi - i step)`` for ``i = 0 .. n-1``."""
    return [10 ** (hi - i * step) for i in range(n)]


def design_r(df: DataFrame, designs: dict[str, Design], label: str, group: str | None = None) -> dict:
    """R factor of ``[design, label]`` per design and group value, all from one pass over rows.

    Returns ``{design_name: {group_value: R}}`` (group value ``'all'`` without ``group``).
    """
    cov = sorted({c for d in designs.values() for c in d.covariates})
    cols = cov + [label] + ([group] if group else [])

    def blocks(pdf: pd.DataFrame):
        keyed = [("all", pdf)] if group is None else [(str(g), sub) for g, sub in pdf.groupby(group, sort=False)]
        for g, sub in keyed:
            y = sub[label].to_numpy(dtype="float64")
            for name, d in designs.items():
                yield f"{name}|{g}", np.column_stack([d.matrix(sub), y]), np.array([float(len(sub))])

    out: dict[str, dict[str, np.ndarray]] = {n: {} for n in designs}
    width = max(d.width for d in designs.values()) + 1
    bound = len(designs) * width * width * (16 if group else 1)
    for key, (r, _) in grouped_r(df, blocks, cols, expected_doubles=bound).items():
        name, g = key.split("|", 1)
        out[name][g] = r
    return out


@dataclass
class LinearFit:
    names: list[str]
    kept: list[int]
    beta: np.ndarray          # coefficients of the kept columns
    rss: float
    n: float
    tss: float
    rxx: np.ndarray

    def estimates(self) -> list[float | None]:
        out: list[float | None] = [None] * len(self.names)
        for j, b in zip(self.kept, self.beta):
            out[j] = float(b)
        return out

    def full_vector(self) -> np.ndarray:
        v = np.zeros(len(self.names))
        v[self.kept] = self.beta
        return v


def fit_ols(r: np.ndarray, names: list[str], tol: float = ALIAS_TOL) -> LinearFit:
    """OLS of the last column on the others (first is the intercept), aliased terms dropped."""
    p = len(names)
    kept = independent_columns(r, list(range(p)), tol=tol, base=0)
    beta, rss, rxx = solve_ls(r, kept, p)
    n = row_count(r)
    y = r[:, p]
    q0 = r[:, 0] / abs(r[0, 0]) * np.sign(r[0, 0]) if r.shape[0] and r[0, 0] else None
    tss = float(np.sum((y - q0 * (q0 @ y)) ** 2)) if q0 is not None else float(np.sum(y ** 2))
    return LinearFit(list(names), kept, beta, rss, n, tss, rxx)


def ols_inference(fit: LinearFit) -> dict:
    """Standard errors, t tests and fit statistics of an OLS fit."""
    from tractscope.functions.distributions import t_two_sided
    p = len(fit.kept)
    df_res = fit.n - p
    sigma = math.sqrt(fit.rss / df_res) if df_res > 0 else float("nan")
    cov = inverse_gram(fit.rxx) * sigma ** 2 if p else np.zeros((0, 0))
    se = np.sqrt(np.diag(cov)) if p else np.zeros(0)
    r2 = 1 - fit.rss / fit.tss if fit.tss > 0 else None
    adj = 1 - (1 - r2) * (fit.n - 1) / df_res if (r2 is not None and df_res > 0) else None
    fstat = (r2 / (p - 1)) / ((1 - r2) / df_res) if (r2 is not None and p > 1 and df_res > 0 and r2 < 1) else None
    rows = []
    for j, name in enumerate(fit.names):
        if j in fit.kept:
            k = fit.kept.index(j)
            est, s = float(fit.beta[k]), float(se[k])
            t = est / s if s > 0 else None
            rows.append((name, est, s, t, t_two_sided(t, df_res) if t is not None else None))
        else:
            rows.append((name, None, None, None, None))
    return {"rows": rows, "sigma": sigma, "r_squared": r2, "adj_r_squared": adj, "f_statistic": fstat,
            "df_residual": int(df_res)}


def held_out_sse(r_fold: np.ndarray, coef: np.ndarray) -> float:
    """Squared error of the fold's rows for full-length coefficients ``coef`` (no data pass)."""
    v = np.append(-coef, 1.0)
    return float(np.sum((r_fold @ v) ** 2)) if r_fold.shape[0] else 0.0


def centred_moments(r: np.ndarray):
    """Means, centred cross-products and n from an R factor whose first column is the intercept."""
    n = row_count(r)
    means = r[0, 1:] / r[0, 0]
    rc = r[1:, 1:]
    return n, means, rc.T @ rc


def _standardized(r: np.ndarray):
    n, means, s = centred_moments(r)
    p = len(means) - 1
    sd = np.sqrt(np.maximum(np.diag(s)[:p], 0.0) / n)
    sy = math.sqrt(max(s[p, p], 0.0) / n)
    live = np.where(has_spread(r, p))[0]
    c = s[np.ix_(live, live)] / (n * np.outer(sd[live], sd[live]))
    cy = s[live, p] / (n * sd[live])
    return n, means, sd, sy, live, c, cy


def _to_original(b_live, live, sd, means, p) -> np.ndarray:
    est = np.zeros(p)
    est[live] = b_live / sd[live]
    intercept = means[p] - float(est @ means[:p])
    return np.concatenate([[intercept], est])


def ridge_path(r: np.ndarray, lambdas: list[float]) -> list[np.ndarray]:
    """Ridge on standardized covariates (population sd) for each lambda; original-scale coefficients."""
    n, means, sd, sy, live, c, cy = _standardized(r)
    p = len(sd)
    out = []
    for lam in lambdas:
        pen = lam / sy if sy > 0 else 0.0
        b = np.linalg.solve(c + pen * np.eye(len(live)), cy) if len(live) else np.zeros(0)
        out.append(_to_original(b, live, sd, means, p))
    return out


def lasso_path(r: np.ndarray, lambdas: list[float], tol: float = 1e-13, max_sweeps: int = 200000) -> list[np.ndarray]:
    """Lasso by cyclic coordinate descent on the standardized moments, warm-started along the path."""
    n, means, sd, sy, live, c, cy = _standardized(r)
    p = len(sd)
    b = np.zeros(len(live))
    out = []
    for lam in lambdas:
        for _ in range(max_sweeps):
            delta = 0.0
            for j in range(len(live)):
                rho = cy[j] - c[j] @ b + c[j, j] * b[j]
                new = math.copysign(max(abs(rho) - lam, 0.0), rho) / c[j, j]
                delta = max(delta, abs(new - b[j]))
                b[j] = new
            if delta <= tol * max(1.0, float(np.max(np.abs(b))) if len(b) else 1.0):
                break
        out.append(_to_original(b.copy(), live, sd, means, p))
    return out


def fold_training(folds: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Training-set R factor of each fold: the stack of every other fold's factor."""
    return {f: stack_r([r for g, r in folds.items() if g != f]) for f in folds}


def score_groups(df: DataFrame, design: Design, label: str, group: str, coefs: dict[str, np.ndarray]) -> DataFrame:
    """Per group: n, sums of error, |error|, squared error and the moments of y and the prediction.

    Coefficients (one small vector per group) ship with the task closure.
    """
    cols = list(design.covariates) + [label, group]

    def score(batches):
        for pdf in batches:
            out = []
            for g, sub in pdf.groupby(group, sort=False):
                b = coefs.get(str(g))
                if b is None:
                    continue
                y = sub[label].to_numpy(dtype="float64")
                yhat = design.matrix(sub) @ b
                e = y - yhat
                out.append((str(g), float(len(y)), float(e.sum()), float(np.abs(e).sum()), float((e * e).sum()),
                            float(y.sum()), float((y * y).sum()), float(yhat.sum()), float((yhat * yhat).sum()),
                            float((y * yhat).sum())))
            if out:
                yield pd.DataFrame(out, columns=["g", "n", "se", "sae", "sse", "sy", "syy", "sp", "spp", "syp"])

    schema = "g string, n double, se double, sae double, sse double, sy double, syy double, sp double, spp double, syp double"
    python_tasks_ready(df.sparkSession)
    parts = df.select(*cols).mapInPandas(score, schema)
    return parts.groupBy("g").agg(*[F.sum(c).alias(c) for c in ["n", "se", "sae", "sse", "sy", "syy", "sp", "spp", "syp"]])


def fold_metric_rows(sums: list) -> list[tuple]:
    """(fold, n, rmse, mae, squared correlation of observed and predicted) from :func:`score_groups` rows."""
    out = []
    for s in sums:
        n = s["n"]
        vy = s["syy"] - s["sy"] ** 2 / n
        vp = s["spp"] - s["sp"] ** 2 / n
        cyp = s["syp"] - s["sy"] * s["sp"] / n
        rel = 1e-12
        rsq = (cyp * cyp / (vy * vp)) if (vy > rel * max(s["syy"], 1e-300) and vp > rel * max(s["spp"], 1e-300)) else None
        out.append((int(s["g"]), int(n), math.sqrt(s["sse"] / n), s["sae"] / n, rsq))
    return out
