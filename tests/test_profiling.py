import math

import numpy as np
import pytest
from conftest import assert_same, data_dir, duck_query
from pyspark.sql import functions as F

from tractscope.functions.distributions import t_two_sided
from tractscope.models.smooth import spline_trends
from tractscope.operators import profile as P
from tractscope.plans import profiling
from tractscope.plans.reference_sql import reference_sql

SQL_JOBS = ["summary_stats", "constant_feature_columns", "class_mean_profile", "class_density_totals",
            "class_balance", "duration_histogram", "column_histograms", "standardize_features", "correlation_pairs"]


@pytest.mark.parametrize("base", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SQL_JOBS)
def test_profiling_jobs_match_reference_sql(spark, base, name):
    b = data_dir(base)
    df = getattr(profiling, name)(spark, b)
    assert_same(df, duck_query(b, reference_sql(name)), df.columns)


def test_t_tail_known_values():
    assert math.isclose(t_two_sided(2.0, 10), 0.07338803477074, rel_tol=1e-10)
    assert math.isclose(t_two_sided(1.0, 1), 0.5, rel_tol=1e-12)


def test_correlation_tests_against_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal(40)
    y = 0.5 * x + rng.standard_normal(40)
    z = np.full(40, 2.0)  # a constant column has no correlation
    rows = [(float(a), float(b), float(c) if i % 7 else None) for i, (a, b, c) in enumerate(zip(x, y, z))]
    df = spark.createDataFrame(rows, "x double, y double, z double")
    out = {(r.x, r.y): r for r in P.correlation_tests(df, ["x", "y", "z"]).collect()}
    r = np.corrcoef(x, y)[0, 1]
    assert math.isclose(out[("x", "y")].r, r, rel_tol=1e-10) and out[("y", "x")].r == out[("x", "y")].r
    t = r * math.sqrt(38 / (1 - r * r))
    assert math.isclose(out[("x", "y")].p, t_two_sided(t, 38), rel_tol=1e-9)
    assert out[("x", "z")].r is None and out[("x", "z")].p is None and out[("x", "z")].n == 34


def test_kernel_density_against_numpy(spark):
    v = np.array([0.0, 1.0, 1.5, 4.0, 10.0])
    df = spark.createDataFrame([(float(a),) for a in v] + [(None,)], "a double")
    got = sorted((r.i, r.x, r.density) for r in P.kernel_density(df, ["a"]).collect())
    s = v.std(ddof=1)
    q1, q3 = np.percentile(v, [25, 75])
    h = 0.9 * min(s, (q3 - q1) / 1.34) * len(v) ** -0.2
    g = np.linspace(v.min(), v.max(), 512)
    dens = np.exp(-((g[:, None] - v[None, :]) / h) ** 2 / 2).sum(1) / (len(v) * h * math.sqrt(2 * math.pi))
    assert len(got) == 512
    assert np.allclose([d for _, _, d in got], dens, rtol=1e-9, atol=1e-15)


def _loess_numpy(x, y, g, span=0.75):
    d = np.sort(np.abs(x - g))[int(math.floor(span * len(x))) - 1]
    u = x - g
    w = np.where(np.abs(u) < d, (1 - (np.abs(u) / d) ** 3) ** 3, 0.0)
    X = np.vstack([np.ones_like(u), u, u * u]).T
    A = X.T @ (w[:, None] * X)
    return np.linalg.solve(A, X.T @ (w * y))[0]


def test_loess_against_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(0, 10, 60)
    y = np.sin(x) + 0.1 * rng.standard_normal(60)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "a double, y double")
    got = sorted((r.i, r.x, r.fit) for r in P.loess(df, "y", ["a"]).collect())
    assert len(got) == 80
    for i, gx, fit in got[::7]:
        assert math.isclose(fit, _loess_numpy(x, y, gx), rel_tol=1e-7, abs_tol=1e-9)


def test_interaction_candidates_once_per_pair(spark):
    b = data_dir("sf0.01")
    pairs = profiling.correlation_pairs(spark, b).count()
    cands = profiling.interaction_candidates(spark, b)
    assert cands.count() * 2 == pairs
    assert cands.where(F.col("x") >= F.col("y")).count() == 0


def dense_trend(u, y, grid, pieces=20):
    """Penalized cubic spline from the whole design by normal equations, its penalty by a plain scan of the restricted likelihood."""
    knots = np.arange(-3, pieces + 4) / pieces

    def basis(v):
        b = [((v >= a) & (v < c)).astype(float) for a, c in zip(knots, knots[1:])]
        for d in (1, 2, 3):
            b = [(v - knots[i]) / (knots[i + d] - knots[i]) * b[i]
                 + (knots[i + d + 1] - v) / (knots[i + d + 1] - knots[i + 1]) * b[i + 1] for i in range(len(b) - 1)]
        return np.column_stack(b)

    b, n, p = basis(u), len(u), pieces + 3
    s = np.diff(np.eye(p), 2, axis=0)
    s = s.T @ s
    best = None
    for log_l in np.arange(np.log(n) - 18, np.log(n) + 18, 0.03):
        a = b.T @ b + np.exp(log_l) * s
        beta = np.linalg.solve(a, b.T @ y)
        pen = np.sum((y - b @ beta) ** 2) + np.exp(log_l) * beta @ s @ beta
        score = (n - 2) * np.log(pen) + np.linalg.slogdet(a)[1] - (p - 2) * log_l
        if best is None or score < best[0]:
            cov = np.linalg.inv(a) * np.sum((y - b @ beta) ** 2) / (n - np.trace(np.linalg.solve(a, b.T @ b)))
            best = score, basis(grid) @ beta, np.sqrt(np.einsum("ij,jk,ik->i", basis(grid), cov, basis(grid)))
    return best[1:]


def test_trends_equal_a_dense_penalized_fit(spark):
    rng = np.random.default_rng(11)
    u = rng.random(300)
    wave, line = np.sin(9 * u) + 0.3 * rng.normal(size=300), 2 * u + 0.3 * rng.normal(size=300)
    rare = np.where(rng.random(300) < 0.97, 0.0, rng.random(300))          # nearly constant
    data = {"wave": (3 + 5 * u, wave), "line": (u, line), "rare": (rare, line), "fixed": (np.full(300, 0.1), line)}
    rows = [(v, float(a), float(b)) for v, (x, y) in data.items() for a, b in zip(x, y)]
    got = {}
    for v, _, x, *rest in sorted(spline_trends(spark.createDataFrame(rows, "variable string, value double, y double"))):
        got.setdefault(v, []).append(rest)
    assert set(got) == {"wave", "line", "rare"}
    for v, curve in got.items():
        x, y = data[v]
        fit, error = dense_trend((x - x.min()) / (x.max() - x.min()), y, np.linspace(0, 1, 50))
        fits, lower, upper = np.array(curve).T
        assert np.allclose(fits, fit, atol=2e-3) and np.allclose((upper - lower) / 2, 1.959964 * error, rtol=2e-2, atol=1e-4), v
    straight = np.array(got["line"])[:, 0]
    assert np.max(np.abs(np.diff(straight, 2))) < 0.01 < np.max(np.abs(np.diff(np.array(got["wave"])[:, 0], 2)))


def test_smooth_trends_cover_every_family_variable_that_varies(spark):
    rows = profiling.smooth_trends(spark, data_dir("sf0.01")).collect()
    varying = {r.variable for r in profiling.constant_feature_columns(spark, data_dir("sf0.01")).collect() if r.kept}
    assert {r.variable for r in rows} >= varying & {c for f in profiling.FAMILIES.values() for c in f}
    assert all(r.lower <= r.fit <= r.upper for r in rows if r.lower is not None)
