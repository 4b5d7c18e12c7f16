import datetime as dt
import math
from dataclasses import replace

import numpy as np
import pytest
from conftest import data_dir

from tractscope.models import logistic
from tractscope.plans import classification, outlook, regression
from tractscope.plans.features import area_profile
from tractscope.plans.flagship import REGRESSION_COVARIATES, frame


def test_refit_errors_equal_weighted_least_squares():
    rng = np.random.default_rng(3)
    months = [dt.date(2019, 12, 1), dt.date(2020, 1, 1), dt.date(2020, 3, 1)]
    data = {}
    for m in months:
        x = np.column_stack([np.ones(30), rng.normal(size=(30, 2))])
        data[m] = x, x @ [1.0, 2.0, -1.0] + rng.normal(size=30)
    factors = {m: np.linalg.qr(np.column_stack([x, y]), mode="r") for m, (x, y) in data.items()}
    rows = outlook.refit_errors(factors, {months[0]: 0, months[1]: 3, months[2]: 4}, 3, half_life=3.0)
    assert [r[:3] for r in rows] == [(months[0], 0, 30), (months[1], 30, 30), (months[2], 60, 30)]
    assert rows[0][3:] == (None, None, None) and rows[1][3:5] == (None, None)
    x, y = (np.concatenate([data[m][i] for m in months[:2]]) for i in (0, 1))
    age = np.repeat([3, 2], 30)
    xt, yt = data[months[2]]
    rmse = lambda p: math.sqrt(np.mean((yt - p) ** 2))
    for got, w in [(rows[2][3], np.ones(60)), (rows[2][4], 0.5 ** (age / 3.0))]:
        beta = np.linalg.lstsq(x * np.sqrt(w)[:, None], y * np.sqrt(w), rcond=None)[0]
        assert math.isclose(got, rmse(xt @ beta), rel_tol=1e-9)
    assert math.isclose(rows[2][5], rmse(y.mean()), rel_tol=1e-9)


@pytest.mark.parametrize("separated", [False, True])
def test_logistic_fit_knows_whether_it_has_a_maximum(spark, separated):
    rows = [(float(i % 10), float((i % 10 >= 5) if separated else (i * 7 % 10 < i % 10))) for i in range(60)]
    df = spark.createDataFrame(rows, "x double, label double")
    model, settled = classification.fit_logistic(df, ["x"])
    assert settled is not separated
    summary = replace(logistic.summarize(df, model, "label", ["x"]), settled=settled)
    for _, estimate, error, z, p, _, deviance, *_ in logistic.summary_rows(summary):
        assert [v is None for v in (estimate, error, z, p)] == [separated] * 4 and (deviance < 1e-3) is separated


def test_outlook_covers_every_tract_and_agrees_with_the_test_scores(spark):
    b = data_dir("sf0.01")
    got = {r.GEOID: r for r in outlook.tract_outlook(spark, b).collect()}
    assert set(got) == {r.GEOID for r in area_profile(spark, b, state="06").select("GEOID").collect()}
    scored = regression.score_test_rows(spark, b).collect()
    assert scored and all(math.isclose(got[r.GEOID].expected_duration_hr, r.predicted, rel_tol=1e-9) for r in scored)


def test_regression_components_are_those_of_the_correlation_matrix(spark):
    b = data_dir("sf0.01")
    rows = regression.regression_components(spark, b).collect()
    train = frame(spark, b, "regression", "train").toPandas()
    x = train[REGRESSION_COVARIATES].astype(float)
    x[list(regression.LOGGED)] = np.log10(x[list(regression.LOGGED)] + 1)
    x = x.loc[:, x.max() > x.min()]
    values = np.linalg.eigvalsh(np.corrcoef(x.to_numpy().T))[::-1]
    sdev = {r.component: r.sdev for r in rows}
    assert np.allclose([sdev[i + 1] ** 2 for i in range(len(sdev))], values[:len(sdev)])
    load = np.array([[r.loading for r in rows if r.component == c] for c in sorted(sdev)])
    assert np.allclose(load @ np.corrcoef(x.to_numpy().T), load * values[:len(sdev), None])
    assert all(math.isclose(r.variance, x[r.variable].var(), rel_tol=1e-9) for r in rows)
