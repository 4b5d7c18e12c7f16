"""Regression jobs: least squares ladder, penalized paths, cross-validation and holdout.

All models are fitted on the regression train rows of the flagship table.
Each job makes at most one or two passes over rows; fits, penalties and folds
are resolved from the R factors those passes return.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractscope.functions.columns import log10_plus_one, md5_rank_key
from tractscope.models import linear as L
from tractscope.models.design import INTERCEPT, Design, all_pairs
from tractscope.models.linalg import row_count
from tractscope.models.pca import components_from_r, score_columns
from tractscope.operators.ordering import global_rank, rank_within
from tractscope.plans.flagship import FRAMES, REGRESSION_COVARIATES, frame
from tractscope.plans.memo import session_memo
from tractscope.plans.profiling import interaction_candidates
from tractscope.session import scratch_path
from tractscope.sources.files import result_store

LOGGED = ("prop_latino", "prop_less_than_hs")
LABEL = "label"
FOLD_SEED = 572


def designs(pairs: tuple = ()) -> dict[str, Design]:
    cov = tuple(REGRESSION_COVARIATES)
    out = {
        "baseline": Design(cov),
        "logged": Design(cov, LOGGED),
        "interactions": Design(cov, (), all_pairs(list(cov))),
        "logged_interactions": Design(cov, LOGGED, all_pairs(list(cov))),
    }
    if pairs:
        out["selected_interactions"] = Design(cov, LOGGED, pairs)
    return out


@session_memo
def selected_pairs(spark: SparkSession, base: str) -> tuple:
    """Interaction candidate pairs among the regression covariates, in term order."""
    rows = (interaction_candidates(spark, base)
            .where(F.col("x").isin(REGRESSION_COVARIATES) & F.col("y").isin(REGRESSION_COVARIATES))
            .orderBy("term").select("x", "y", "term").collect())
    order = {c: i for i, c in enumerate(REGRESSION_COVARIATES)}
    # A product's value does not depend on the factor order; keep the term's spelling.
    return tuple((r["x"], r["y"]) for r in rows if r["x"] in order and r["y"] in order)


def assign_folds_frame(df: DataFrame, k: int, seed: int, stratify: bool) -> DataFrame:
    """Add ``fold``: rows ranked by a seeded key hash (within label when stratified), dealt round-robin."""
    h = df.withColumn("_h", md5_rank_key(f"{seed}:fold", "GEOID"))
    order = [F.col("_h"), F.col("GEOID")]
    ranked = rank_within(h, ["label"], order, "_r") if stratify else global_rank(h, order, "_r")
    return ranked.withColumn("fold", (((F.col("_r") - 1) % k) + 1).cast("int")).drop("_h", "_r")


def assign_folds(spark: SparkSession, base: str, k: int = 10, seed: int = FOLD_SEED) -> DataFrame:
    """Reproducible cross-validation folds for the train rows of each model frame."""
    out = None
    for name in FRAMES:
        f = assign_folds_frame(frame(spark, base, name, "train"), k, seed, stratify=(name == "classification"))
        f = f.select("frame", "GEOID", "fold")
        out = f if out is None else out.unionByName(f)
    return out


def regression_train(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return assign_folds_frame(frame(spark, base, "regression", "train"), k, FOLD_SEED, stratify=False)


@session_memo
def train_factors(spark: SparkSession, base: str) -> dict:
    """R factors of every regression design on the full train rows."""
    df = frame(spark, base, "regression", "train")
    return {n: g["all"] for n, g in L.design_r(df, designs(selected_pairs(spark, base)), LABEL).items()}


@session_memo
def fold_factors(spark: SparkSession, base: str, k: int = 10, which: tuple = ()) -> dict:
    """Per design, the R factor of each fold's rows (one pass over rows)."""
    ds = designs(selected_pairs(spark, base))
    if which:
        ds = {n: d for n, d in ds.items() if n in which}
    return L.design_r(regression_train(spark, base, k), ds, LABEL, "fold")


@session_memo
def fits(spark: SparkSession, base: str) -> dict[str, L.LinearFit]:
    ds = designs(selected_pairs(spark, base))
    return {n: L.fit_ols(r, list(ds[n].names)) for n, r in train_factors(spark, base).items()}


def _rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def ols_fit(spark: SparkSession, base: str) -> DataFrame:
    """Main-effects least squares, raw and logged covariates."""
    f = fits(spark, base)
    rows = [(v, name, est) for v, m in [("raw", "baseline"), ("logged", "logged")]
            for name, est in zip(f[m].names, f[m].estimates())]
    return _rows(spark, rows, "variant string, term string, estimate double")


def ols_summary(spark: SparkSession, base: str) -> DataFrame:
    """Inference table of the main-effects fits."""
    f = fits(spark, base)
    rows = []
    for v, m in [("raw", "baseline"), ("logged", "logged")]:
        inf = L.ols_inference(f[m])
        for term, est, se, t, p in inf["rows"]:
            rows.append((v, term, est, se, t, p, inf["sigma"], inf["r_squared"], inf["adj_r_squared"],
                         inf["f_statistic"], inf["df_residual"]))
    return _rows(spark, rows, "variant string, term string, estimate double, std_error double, t_value double, "
                              "p_value double, sigma double, r_squared double, adj_r_squared double, "
                              "f_statistic double, df_residual long")


def ols_all_interactions(spark: SparkSession, base: str) -> DataFrame:
    """Least squares with every pairwise product, raw and logged."""
    f = fits(spark, base)
    rows = [(v, name, est) for v, m in [("raw", "interactions"), ("logged", "logged_interactions")]
            for name, est in zip(f[m].names, f[m].estimates())]
    return _rows(spark, rows, "variant string, term string, estimate double")


def ols_selected_interactions(spark: SparkSession, base: str) -> DataFrame:
    """Logged least squares plus the products of strongly correlated covariate pairs."""
    f = fits(spark, base).get("selected_interactions") or fits(spark, base)["logged"]
    return _rows(spark, list(zip(f.names, f.estimates())), "term string, estimate double")


MODEL_ORDER = ["baseline", "logged", "interactions", "logged_interactions", "selected_interactions"]


def _model_fit(f: dict, name: str) -> L.LinearFit:
    return f.get(name) or f["logged"]


def regression_metrics(spark: SparkSession, base: str) -> DataFrame:
    """In-sample RMSE and R-squared of each least-squares model."""
    f = fits(spark, base)
    rows = []
    for m in MODEL_ORDER:
        fit = _model_fit(f, m)
        rows.append((m, int(fit.n), math.sqrt(fit.rss / fit.n), (1 - fit.rss / fit.tss) if fit.tss > 0 else None))
    return _rows(spark, rows, "model string, n long, rmse double, rsquare double")


def _path_rows(paths, names, grid):
    return [(i, lam, term, float(v)) for i, (lam, coef) in enumerate(zip(grid, paths)) for term, v in zip(names, coef)]


def ridge_path(spark: SparkSession, base: str) -> DataFrame:
    """Ridge coefficients on the logged covariates over the 51-value penalty grid."""
    grid = L.penalty_grid()
    names = list(designs()["logged"].names)
    paths = L.ridge_path(train_factors(spark, base)["logged"], grid)
    return _rows(spark, _path_rows(paths, names, grid), "i int, lambda double, term string, estimate double")


def lasso_path(spark: SparkSession, base: str) -> DataFrame:
    """Lasso coefficients on the logged covariates over the 51-value penalty grid."""
    grid = L.penalty_grid()
    names = list(designs()["logged"].names)
    paths = L.lasso_path(train_factors(spark, base)["logged"], grid)
    return _rows(spark, _path_rows(paths, names, grid), "i int, lambda double, term string, estimate double")


@session_memo
def lambda_cv(spark: SparkSession, base: str, k: int = 10) -> dict:
    """Per penalty: held-out MSE curve and its standard error over the grid."""
    grid = L.penalty_grid()
    folds = fold_factors(spark, base, k, ("logged",))["logged"]
    train = L.fold_training(folds)
    n = sum(row_count(r) for r in folds.values())
    out = {}
    for pen, path_fn in [("ridge", L.ridge_path), ("lasso", L.lasso_path)]:
        sse = np.zeros((len(grid), len(folds)))
        nf = np.zeros(len(folds))
        for j, (f, rf) in enumerate(sorted(folds.items())):
            nf[j] = float(rf[0, 0] ** 2)
            for i, coef in enumerate(path_fn(train[f], grid)):
                sse[i, j] = L.held_out_sse(rf, coef)
        mse = sse.sum(axis=1) / n
        se = np.std(sse / nf, axis=1, ddof=1) / math.sqrt(len(folds))
        best = min(range(len(grid)), key=lambda i: (round(mse[i], 12), i))
        out[pen] = {"mse": mse, "se": se, "best": best}
    return out


def cv_select_lambda(spark: SparkSession, base: str) -> DataFrame:
    """Ridge and lasso penalties chosen by ten-fold cross-validated MSE."""
    grid = L.penalty_grid()
    cv = lambda_cv(spark, base)
    rows = [(pen, i, grid[i], float(c["mse"][i]), float(c["se"][i]), i == c["best"])
            for pen, c in cv.items() for i in range(len(grid))]
    return _rows(spark, rows, "penalty string, i int, lambda double, cv_mse double, cv_se double, chosen boolean")


@session_memo
def cv_errors(spark: SparkSession, base: str, k: int = 10) -> dict[str, float]:
    """Pooled ten-fold CV error of each of the seven models."""
    ds = designs(selected_pairs(spark, base))
    folds = fold_factors(spark, base, k)
    grid = L.penalty_grid()
    cv = lambda_cv(spark, base, k)
    out = {}
    for m in MODEL_ORDER + ["ridge", "lasso"]:
        dname = m if m in folds else "logged"
        fr = folds[dname]
        train = L.fold_training(fr)
        sse, n = 0.0, 0.0
        for f, rf in fr.items():
            if m == "ridge":
                coef = L.ridge_path(train[f], [grid[cv["ridge"]["best"]]])[0]
            elif m == "lasso":
                coef = L.lasso_path(train[f], [grid[cv["lasso"]["best"]]])[0]
            else:
                coef = L.fit_ols(train[f], list(ds[dname].names)).full_vector()
            sse += L.held_out_sse(rf, coef)
            n += float(rf[0, 0] ** 2)
        out[m] = math.sqrt(sse / n)
    return out


def cv_pooled_error(spark: SparkSession, base: str) -> DataFrame:
    """Ten-fold CV prediction error of each regression model, pooled over all rows."""
    return _rows(spark, list(cv_errors(spark, base).items()), "model string, cv_error double")


def cv_fold_metrics(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Per-fold RMSE, MAE and squared correlation of the logged model refitted on the other folds."""
    d = designs()["logged"]
    folds = fold_factors(spark, base, k, ("logged",))["logged"]
    train = L.fold_training(folds)
    coefs = {f: L.fit_ols(train[f], list(d.names)).full_vector() for f in folds}
    sums = L.score_groups(regression_train(spark, base, k), d, LABEL, "fold", coefs).collect()
    return _rows(spark, L.fold_metric_rows(sums), "fold int, n long, rmse double, mae double, rsquared double")


def regression_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Seven models by in-sample RMSE, R-squared and ten-fold CV error; stored as a table."""
    f = fits(spark, base)
    cv = cv_errors(spark, base)
    grid = L.penalty_grid()
    lam = lambda_cv(spark, base)
    r_log = train_factors(spark, base)["logged"]
    rows = []
    for m in MODEL_ORDER:
        fit = _model_fit(f, m)
        rows.append((m, math.sqrt(fit.rss / fit.n), (1 - fit.rss / fit.tss) if fit.tss > 0 else None, cv[m]))
    tss = f["logged"].tss
    n = f["logged"].n
    for m, fn in [("ridge", L.ridge_path), ("lasso", L.lasso_path)]:
        coef = fn(r_log, [grid[lam[m]["best"]]])[0]
        sse = L.held_out_sse(r_log, coef)
        rows.append((m, math.sqrt(sse / n), (1 - sse / tss) if tss > 0 else None, cv[m]))
    df = _rows(spark, rows, "model string, RMSE double, Rsquare double, CVerror double")
    return result_store(df, scratch_path(spark, "regression_leaderboard"))


def linear_predictor(names: list[str], est: list, logged: tuple) -> F.Column:
    expr = F.lit(0.0)
    for name, b in zip(names, est):
        if b is None:
            continue
        if name == INTERCEPT:
            expr = expr + F.lit(b)
        else:
            x = log10_plus_one(name) if name in logged else F.col(name)
            expr = expr + F.lit(b) * x
    return expr


def score_test_rows(spark: SparkSession, base: str) -> DataFrame:
    """Predictions of the logged least-squares model for the regression test rows."""
    fit = fits(spark, base)["logged"]
    test = frame(spark, base, "regression", "test")
    return test.select("GEOID", F.col("label").alias("observed"),
                       linear_predictor(fit.names, fit.estimates(), LOGGED).alias("predicted"))


def holdout_regression(spark: SparkSession, base: str) -> DataFrame:
    """Holdout RMSE and R-squared of the logged model; the test predictions are written to a table."""
    path = scratch_path(spark, "test_predictions")
    score_test_rows(spark, base).write.mode("overwrite").parquet(path)
    pred = spark.read.parquet(path)
    n_train = int(fits(spark, base)["logged"].n)
    mean_obs = pred.select(F.avg("observed")).scalar()
    e = F.col("observed") - F.col("predicted")
    sse, sst = F.sum(e * e), F.sum(F.pow(F.col("observed") - mean_obs, 2))
    return pred.agg(F.lit(n_train).cast("long").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
                    F.sqrt(F.avg(e * e)).alias("rmse"),
                    F.when(sst > 0, F.lit(1.0) - sse / sst).alias("rsquare"))


def cv_ridge_interactions(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Five-fold CV ridge over all pairwise interactions (logged), standardized inside each fold."""
    grid = L.penalty_grid()
    d = {"ridge_interactions": designs()["logged_interactions"]}
    folds = L.design_r(regression_train(spark, base, k), d, LABEL, "fold")["ridge_interactions"]
    train = L.fold_training(folds)
    sse = np.zeros((len(grid), len(folds)))
    nf = np.zeros(len(folds))
    for j, (f, rf) in enumerate(sorted(folds.items())):
        nf[j] = float(rf[0, 0] ** 2)
        for i, coef in enumerate(L.ridge_path(train[f], grid)):
            sse[i, j] = L.held_out_sse(rf, coef)
    mse = sse.sum(axis=1) / nf.sum()
    se = np.std(sse / nf, axis=1, ddof=1) / math.sqrt(len(folds))
    best = min(range(len(grid)), key=lambda i: (round(mse[i], 12), i))
    rows = [(i, grid[i], float(math.sqrt(mse[i])), float(mse[i]), float(se[i]), i == best) for i in range(len(grid))]
    return _rows(spark, rows, "i int, lambda double, cv_rmse double, cv_mse double, cv_se double, chosen boolean")


def pca_regression(spark: SparkSession, base: str, components: int = 17, k: int = 10) -> DataFrame:
    """Ten-fold CV of least squares with all pairwise products of the first 17 principal components."""
    cov = list(REGRESSION_COVARIATES)
    raw = {"raw": Design(tuple(cov))}
    r = L.design_r(frame(spark, base, "regression", "train"), raw, LABEL)["raw"]["all"]
    pca = components_from_r(r, cov)
    df = regression_train(spark, base, k)
    pcs = [f"pc{j + 1}" for j in range(min(components, len(pca.variables)))]
    scored = df.select("GEOID", "label", "fold", *score_columns(pca, pcs))
    design = Design(tuple(pcs), (), all_pairs(pcs))
    folds = L.design_r(scored, {"pcr": design}, LABEL, "fold")["pcr"]
    train = L.fold_training(folds)
    coefs = {f: L.fit_ols(train[f], list(design.names)).full_vector() for f in folds}
    sums = L.score_groups(scored, design, LABEL, "fold", coefs).collect()
    return _rows(spark, L.fold_metric_rows(sums), "fold int, n long, rmse double, mae double, rsquared double")


def regression_components(spark: SparkSession, base: str, components: int = 17, out_dir: str | None = None) -> DataFrame:
    """Principal components of the logged regression covariates: loadings, spread and variance shares.

    The train rows' scores on the first ``components`` are written, with the label, under ``out_dir``.
    """
    cov = list(REGRESSION_COVARIATES)
    train = frame(spark, base, "regression", "train")
    pca = components_from_r(train_factors(spark, base)["logged"], cov)
    kept = [j for j, v in enumerate(pca.eigenvalues) if v >= 1e-9 * pca.eigenvalues[0]]
    shares = pca.eigenvalues / pca.eigenvalues.sum()
    logged = train.withColumns({c: log10_plus_one(c) for c in LOGGED})
    scores = logged.select("GEOID", F.col(LABEL).alias("median_outage_duration_hr"),
                           *score_columns(pca, [f"pc{j + 1}" for j in kept[:components]]))
    result_store(scores, f"{out_dir or scratch_path(spark, 'regression_components')}/scores")
    rows = [(j + 1, v, float(pca.loadings[i, j]), math.sqrt(pca.eigenvalues[j]), float(shares[j]),
             float(shares[:j + 1].sum()), float(pca.sds[i] ** 2)) for j in kept for i, v in enumerate(pca.variables)]
    return _rows(spark, rows, "component int, variable string, loading double, sdev double, variance_share double, "
                              "cumulative_share double, variance double")


__all__ = ["assign_folds", "ols_fit", "ols_summary", "ols_all_interactions", "ols_selected_interactions",
           "ridge_path", "lasso_path", "regression_metrics", "score_test_rows", "holdout_regression",
           "regression_leaderboard", "cv_pooled_error", "cv_fold_metrics", "cv_select_lambda",
           "cv_ridge_interactions", "pca_regression", "regression_components"]
