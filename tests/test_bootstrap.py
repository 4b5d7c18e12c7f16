import numpy as np
import pytest
from conftest import data_dir

from tractscope.models.bootstrap import Refits, logistic_maximum, resampled_fits
from tractscope.models.design import Design
from tractscope.plans import classification as C


def newton(x, y):
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta = beta + np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p))
    return beta


def made_up(n=120, seed=3):
    rng = np.random.default_rng(seed)
    a, b = rng.normal(size=n), rng.normal(size=n)
    return a, b, (rng.random(n) < 1 / (1 + np.exp(-(0.5 + a - 0.7 * b)))).astype(float)


def test_maximum_equals_newton_on_repeated_rows():
    a, b, y = made_up()
    x, counts = np.column_stack([np.ones(len(y)), a, b, a + b]), np.arange(len(y)) % 3
    got = logistic_maximum(x, y, counts.astype(float))
    want = newton(np.repeat(x[:, :3], counts, axis=0), np.repeat(y, counts))
    assert np.allclose(got[:3], want, atol=1e-7) and np.isnan(got[3])


@pytest.mark.parametrize("y, finite", [([0, 0, 0, 1, 1, 1], False), ([0, 0, 1, 1, 1, 1], False), ([1] * 6, False), ([0, 1, 0, 1, 0, 1], True)])
def test_separated_classes_have_no_maximum(y, finite):
    x = np.column_stack([np.ones(6), [0, 1, 2, 2, 4, 5]])
    assert (logistic_maximum(x, np.array(y, float), np.ones(6)) is not None) is finite


def test_refits_of_many_rows_start_from_the_fit_to_all(monkeypatch):
    """Their maximum is near: no resample has its rows factored again, and each gets the estimates of a fit from the start."""
    a, b, y = made_up(2000)
    x, rng = np.column_stack([np.ones(len(y)), a, b, a + b]), np.random.default_rng(8)
    resamples = [np.bincount(rng.integers(0, len(y), len(y)), minlength=len(y)).astype(float) for _ in range(20)]
    want, refits, factor, factored = [logistic_maximum(x, y, c) for c in resamples], Refits(x, y), np.linalg.qr, []
    monkeypatch.setattr(np.linalg, "qr", lambda m, *rest, **more: factored.append(len(m)) or factor(m, *rest, **more))
    assert np.allclose([refits.maximum(c) for c in resamples], want, rtol=1e-9, atol=1e-12, equal_nan=True) and not factored


def test_refits_find_columns_without_spread_and_separated_resamples():
    x, y = np.column_stack([np.ones(8), [0, 1, 2, 3, 4, 5, 6, 7], [0, 0, 0, 0, 0, 0, 0, 1]]), np.array([0, 1, 0, 1, 0, 1, 1, 0], float)
    for counts in ([1, 1, 2, 1, 1, 1, 1, 0], [2, 0, 2, 0, 1, 1, 2, 0], [1] * 8, [3, 2, 0, 1, 0, 0, 0, 2]):
        got, want = (f(np.array(counts, float)) for f in (Refits(x, y).maximum, lambda c: logistic_maximum(x, y, c)))
        assert (got is None) == (want is None) and (got is None or np.allclose(got, want, equal_nan=True))


def test_refits_do_not_depend_on_partitions(spark):
    a, b, y = made_up()
    rows = [(f"t{i}", float(a[i]), float(b[i]), float(y[i])) for i in range(len(y))]
    df = spark.createDataFrame(rows, "k string, a double, b double, label double")
    fits = lambda d: {(r.replicate, r.term): r.estimate for r in resampled_fits(d, Design(("a", "b")), "label", "k", 30, 1).collect()}
    one, other = fits(df.coalesce(1)), fits(df.orderBy("b").repartition(7))
    assert one == other and len(one) == 90 and len({v for (_, t), v in one.items() if t == "a"}) == 30


def test_intervals_agree_with_an_independent_bootstrap(spark):
    base = data_dir("sf0.1")
    intervals = {r.coefficient: r for r in C.bootstrap_intervals(spark, base).collect()}
    terms = [t for t, r in intervals.items() if r.value is not None]
    train = C.rows_of(spark, base, "train").toPandas()
    x, y = np.column_stack([np.ones(len(train)) if t == "(Intercept)" else train[t] for t in terms]), train.label.to_numpy()
    assert np.allclose(newton(x, y), [intervals[t].value for t in terms], rtol=1e-5)
    rng, fits = np.random.default_rng(12345), []
    for _ in range(2000):
        rows = rng.integers(0, len(y), len(y))
        fits.append(newton(x[rows], y[rows]))
    for i, t in enumerate(terms):
        r, b = intervals[t], np.array(fits)[:, i]
        width = 2 * 1.959964 * b.std(ddof=1)
        assert abs(r.lower_ci - (2 * r.value - b.mean() - width / 2)) < 0.1 * width, t
        assert abs(r.upper_ci - (2 * r.value - b.mean() + width / 2)) < 0.1 * width, t
    refits = C.bootstrap_coefficients(spark, base).toPandas()
    assert len(refits) == 2000 * len(intervals) and refits.groupby("replicate").converged.nunique().max() == 1
