import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tractscope.models import linear as L
from tractscope.models import logistic as LG
from tractscope.models.design import Design, all_pairs
from tractscope.operators.ordering import global_rank, rank_within
from tractscope.plans.classification import auc_table, metric_rows


def _frame(spark, n=120, seed=7, fold_k=None):
    rng = np.random.default_rng(seed)
    a = rng.uniform(0, 1, n)
    c = rng.normal(0, 2, n)
    d = rng.uniform(0, 5, n)
    y = 2 + 3 * a + 0.5 * c - 0.2 * d + 0.3 * a * c + rng.normal(0, 0.5, n)
    rows = [(float(a[i]), float(1 - a[i]), float(c[i]), float(d[i]), float(y[i]), int(i % (fold_k or 1)) + 1)
            for i in range(n)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, label double, fold int")
    return df, np.column_stack([a, 1 - a, c, d]), y


def test_ols_drops_aliased_term_and_matches_numpy(spark):
    df, x, y = _frame(spark)
    d = Design(("a", "b", "c", "d"))
    r = L.design_r(df, {"m": d}, "label")["m"]["all"]
    fit = L.fit_ols(r, list(d.names))
    est = fit.estimates()
    assert est[2] is None  # b = 1 - a is aliased with the intercept and a
    xm = np.column_stack([np.ones(len(y)), x[:, 0], x[:, 2], x[:, 3]])
    want, *_ = np.linalg.lstsq(xm, y, rcond=None)
    got = [est[0], est[1], est[3], est[4]]
    assert np.allclose(got, want, rtol=1e-9, atol=1e-10)
    assert math.isclose(fit.rss, float(np.sum((y - xm @ want) ** 2)), rel_tol=1e-9)


def test_interactions_match_numpy(spark):
    df, x, y = _frame(spark)
    d = Design(("a", "c", "d"), (), all_pairs(["a", "c", "d"]))
    fit = L.fit_ols(L.design_r(df, {"m": d}, "label")["m"]["all"], list(d.names))
    a, c, dd = x[:, 0], x[:, 2], x[:, 3]
    xm = np.column_stack([np.ones(len(y)), a, c, dd, a * c, a * dd, c * dd])
    want, *_ = np.linalg.lstsq(xm, y, rcond=None)
    assert list(d.names)[4:] == ["a:c", "a:d", "c:d"]
    assert np.allclose(fit.estimates(), want, rtol=1e-8, atol=1e-10)


def test_ridge_closed_form_and_lasso_kkt(spark):
    df, x, y = _frame(spark)
    d = Design(("a", "c", "d"))
    r = L.design_r(df, {"m": d}, "label")["m"]["all"]
    xs = x[:, [0, 2, 3]]
    n = len(y)
    mu, sd = xs.mean(0), xs.std(0)
    z = (xs - mu) / sd
    yc = y - y.mean()
    lam = 0.3
    b = np.linalg.solve(z.T @ z / n + lam / y.std() * np.eye(3), z.T @ yc / n)
    ridge = L.ridge_path(r, [lam])[0]
    assert np.allclose(ridge[1:], b / sd, rtol=1e-9)
    assert math.isclose(ridge[0], y.mean() - float((b / sd) @ mu), rel_tol=1e-9)
    las = L.lasso_path(r, [0.05])[0]
    bl = las[1:] * sd
    grad = z.T @ (yc - z @ bl) / n
    for j in range(3):
        if abs(bl[j]) > 1e-12:
            assert math.isclose(grad[j], 0.05 * np.sign(bl[j]), rel_tol=1e-6, abs_tol=1e-9)
        else:
            assert abs(grad[j]) <= 0.05 + 1e-9


def test_fold_cv_matches_explicit_refits(spark):
    df, x, y = _frame(spark, fold_k=5)
    d = Design(("a", "c", "d"))
    folds = L.design_r(df, {"m": d}, "label", "fold")["m"]
    train = L.fold_training(folds)
    fold = np.arange(len(y)) % 5 + 1
    xm = np.column_stack([np.ones(len(y)), x[:, 0], x[:, 2], x[:, 3]])
    sse_want = sse_got = 0.0
    for f in range(1, 6):
        tr, te = fold != f, fold == f
        b, *_ = np.linalg.lstsq(xm[tr], y[tr], rcond=None)
        sse_want += float(np.sum((y[te] - xm[te] @ b) ** 2))
        coef = L.fit_ols(train[str(f)], list(d.names)).full_vector()
        sse_got += L.held_out_sse(folds[str(f)], coef)
    assert math.isclose(sse_got, sse_want, rel_tol=1e-9)


def test_logistic_matches_newton(spark):
    rng = np.random.default_rng(11)
    n = 400
    x1, x2 = rng.normal(size=n), rng.uniform(0, 3, n)
    p = 1 / (1 + np.exp(-(-0.5 + 1.2 * x1 - 0.7 * x2)))
    yv = (rng.uniform(size=n) < p).astype(float)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(x1, x2, yv)],
                               "x1 double, x2 double, label double")
    design = Design(("x1", "x2"))
    model = LG.Model(design, LG.aliasing(df, design, "label"))
    LG.fit_many(df, {"m": model}, "label", ["x1", "x2"])
    s = LG.summarize(df, model, "label", ["x1", "x2"])
    xm = np.column_stack([np.ones(n), x1, x2])
    beta = np.zeros(3)
    for _ in range(50):
        mu = 1 / (1 + np.exp(-xm @ beta))
        w = mu * (1 - mu)
        beta = beta + np.linalg.solve(xm.T @ (w[:, None] * xm), xm.T @ (yv - mu))
    mu = 1 / (1 + np.exp(-xm @ beta))
    cov = np.linalg.inv(xm.T @ ((mu * (1 - mu))[:, None] * xm))
    assert np.allclose(s.estimates, beta, rtol=1e-7)
    assert np.allclose(s.std_errors, np.sqrt(np.diag(cov)), rtol=1e-6)
    dev = -2 * np.sum(yv * np.log(mu) + (1 - yv) * np.log(1 - mu))
    assert math.isclose(s.deviance, dev, rel_tol=1e-9)


def test_auc_example_and_metrics(spark):
    scores = spark.createDataFrame([("m", 0, 0.1), ("m", 0, 0.5), ("m", 1, 0.5), ("m", 1, 0.9)],
                                   "model string, observed int, score double")
    assert auc_table(scores, ["m"]).first()["auc"] == pytest.approx(0.875)
    m = dict(metric_rows({(0, 0): 70, (0, 1): 10, (1, 0): 15, (1, 1): 5}))
    assert m["loss"] == pytest.approx(0.25) and m["sensitivity"] == pytest.approx(0.25)
    assert m["specificity"] == pytest.approx(0.875) and m["precision"] == pytest.approx(1 / 3)


def test_global_rank_is_consecutive_and_stratified_folds_balance(spark):
    df = spark.range(0, 1000).select(F.col("id"), (F.col("id") % 3 == 0).cast("int").alias("label"),
                                     F.md5(F.col("id").cast("string")).alias("h"))
    ranks = sorted(r.rank for r in global_rank(df, [F.col("h")]).collect())
    assert ranks == list(range(1, 1001))
    rw = rank_within(df, ["label"], [F.col("h")], "r").groupBy("label").agg(F.min("r"), F.max("r"), F.count("*"))
    for row in rw.collect():
        assert row[1] == 1 and row[2] == row[3]


def _np_logit(x, y):
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        mu = 1 / (1 + np.exp(-x @ beta))
        w = mu * (1 - mu)
        step = np.linalg.solve(x.T @ (w[:, None] * x), x.T @ (y - mu))
        beta = beta + step
        if np.max(np.abs(step)) < 1e-12:
            break
    mu = 1 / (1 + np.exp(-x @ beta))
    return -2 * np.sum(y * np.log(mu) + (1 - y) * np.log(1 - mu))


def _np_stepwise(cols, data, y):
    def aic(terms):
        x = np.column_stack([np.ones(len(y))] + [data[t] for t in terms])
        return _np_logit(x, y) + 2 * x.shape[1]
    current = list(cols)
    best_aic = aic(current)
    while True:
        moves = []
        for c in cols:
            terms = [t for t in current if t != c] if c in current else [t for t in cols if t in current or t == c]
            moves.append((aic(terms), cols.index(c), terms))
        a, _, terms = min(moves, key=lambda m: (m[0], m[1]))
        if not a < best_aic - 1e-9:
            return current, best_aic
        current, best_aic = terms, a


def test_stepwise_matches_numpy_search(spark):
    from tractscope.plans.classification import stepwise
    rng = np.random.default_rng(21)
    n = 300
    cols = ["x1", "x2", "x3", "x4", "x5"]
    data = {c: rng.normal(size=n) for c in cols}
    split = np.where(np.arange(n) % 3 == 0, "test", "train")
    eta = 0.3 + 1.0 * data["x1"] - 0.8 * data["x3"] + 0.1 * data["x5"]
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-eta))).astype(float)
    rows = [tuple(float(data[c][i]) for c in cols) + (float(y[i]), str(split[i])) for i in range(n)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols) + ", label double, split string")
    got = stepwise(df, cols)
    for s in ["train", "test"]:
        m = split == s
        terms, want_aic = _np_stepwise(cols, {c: v[m] for c, v in data.items()}, y[m])
        g_terms, g_model = got[s]
        assert g_terms == terms
        assert math.isclose(g_model.deviance + 2 * len(g_model.cols), want_aic, rel_tol=1e-7)


def test_stepwise_factors_each_row_once(spark, monkeypatch):
    """All candidates share one basis, found in one pass, also where a column repeats another."""
    from tractscope.models import logistic
    from tractscope.plans.classification import stepwise
    rng = np.random.default_rng(5)
    n, cols = 400, ["x1", "x2", "x3", "twice_x1"]
    x = rng.normal(size=(n, 3))
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-x[:, 0]))).astype(float)
    df = spark.createDataFrame([(*map(float, r), 2 * float(r[0]), float(v), "ab"[i % 2]) for i, (r, v) in enumerate(zip(x, y))],
                               ", ".join(f"{c} double" for c in cols) + ", label double, split string")
    factored, grouped = [], logistic.grouped_r

    def counted(rows, blocks, columns, **more):
        factored.extend(len(block) for _, block, _ in blocks(rows.select(*columns).toPandas()))
        return grouped(rows, blocks, columns, **more)

    monkeypatch.setattr(logistic, "grouped_r", counted)
    found = stepwise(df, cols)
    assert sum(factored) == n
    for i, split in enumerate("ab"):
        terms, model = found[split]
        part = np.column_stack([np.ones(n), x, 2 * x[:, 0]])[i::2][:, [0, *(1 + cols.index(t) for t in terms)]][:, model.cols]
        assert math.isclose(model.deviance, _np_logit(part, y[i::2]), rel_tol=1e-9)
