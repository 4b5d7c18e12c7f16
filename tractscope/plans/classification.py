"""Classification jobs: logistic regression, PCA + nearest neighbours, evaluation and inference.

The models use the complete classification rows of the flagship table.  Row
passes run on Spark (IRLS passes, PCA moments, neighbour search, scoring);
the Spark driver only holds coefficients, p x p factors and small metric tables.
"""

from __future__ import annotations

import math
import warnings
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractscope.models import logistic as LG
from tractscope.models.bootstrap import REFITS, resampled_fits
from tractscope.models.design import INTERCEPT, Design
from tractscope.models.knn import knn_votes, votes_at
from tractscope.models.linalg import grouped_r, independent_columns, unexplained_shares
from tractscope.models.pca import components_from_r, score_columns
from tractscope.operators.ordering import running_sums
from tractscope.plans.flagship import COVARIATES, frame
from tractscope.plans.memo import session_memo
from tractscope.plans.regression import FOLD_SEED, assign_folds_frame, designs
from tractscope.session import scratch_path

LABEL = "label"
PCS = 7
METRICS = ["loss", "sensitivity", "specificity", "precision", "type_i", "type_ii", "false_discovery"]
BOOT_SEED = 572
Z95 = 1.959963984540054


def rows_of(spark: SparkSession, base: str, split: str) -> DataFrame:
    return frame(spark, base, "classification", split)


# ---- logistic ----------------------------------------------------------------

def fit_logistic(df: DataFrame, covariates: list[str]) -> tuple[LG.Model, bool]:
    """The fitted model, and whether its likelihood has a finite maximum."""
    design = Design(tuple(covariates))
    r = LG.design_factor(df, design, LABEL)
    model = LG.Model(design, independent_columns(r, list(range(design.width)), base=0))
    LG.fit_many(df, {"m": model}, LABEL, covariates)
    return model, LG.has_maximum(model, r)


@session_memo
def logistic_model(spark: SparkSession, base: str) -> LG.LogisticSummary:
    df = rows_of(spark, base, "train")
    model, settled = fit_logistic(df, COVARIATES)
    if not settled:
        warnings.warn("the covariates separate the classes: the logistic estimates have no finite maximum", stacklevel=2)
    return replace(LG.summarize(df, model, LABEL, COVARIATES), settled=settled)


def logistic_fit(spark: SparkSession, base: str) -> DataFrame:
    """Logistic regression of the size flag on all 24 covariates.

    Aliased terms are NULL, and so are all terms when the covariates separate the classes.
    """
    s = logistic_model(spark, base)
    return spark.createDataFrame(list(zip(s.names, s.reported)), "term string, estimate double")


def logistic_summary(spark: SparkSession, base: str) -> DataFrame:
    """Standard errors, z tests, deviances and AIC of the full logistic model; separated classes leave only deviances and AIC."""
    rows = LG.summary_rows(logistic_model(spark, base))
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, z_value double, "
                                       "p_value double, null_deviance double, residual_deviance double, "
                                       "df_null long, df_residual long, aic double")


def probability(names: list[str], estimates: list) -> F.Column:
    eta = F.lit(0.0)
    for name, b in zip(names, estimates):
        if b is None:
            continue
        eta = eta + (F.lit(b) if name == INTERCEPT else F.lit(b) * F.col(name))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


def logistic_scores(spark: SparkSession, base: str) -> DataFrame:
    s = logistic_model(spark, base)
    return rows_of(spark, base, "train").select("GEOID", F.col("label").cast("int").alias("observed"),
                                                probability(s.names, s.estimates).alias("score"))


def confusion_cells(pred: DataFrame, observed: str = "observed", predicted: str = "predicted") -> DataFrame:
    """All four (observed, predicted) cells with counts, zeros included."""
    counts = pred.groupBy(F.col(observed).cast("int").alias("observed"),
                          F.col(predicted).cast("int").alias("predicted")).agg(F.count(F.lit(1)).alias("rows"))
    cells = pred.sparkSession.createDataFrame([(o, p) for o in (0, 1) for p in (0, 1)], "observed int, predicted int")
    return cells.join(counts, ["observed", "predicted"], "left").select(
        "observed", "predicted", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Observed vs predicted class of the full logistic model on its train rows (p > 0.5)."""
    scores = logistic_scores(spark, base).withColumn("predicted", (F.col("score") > 0.5).cast("int"))
    return confusion_cells(scores)


def metric_rows(cells: dict[tuple[int, int], int]) -> list[tuple[str, float | None]]:
    tn, fp, fn, tp = (cells.get(k, 0) for k in [(0, 0), (0, 1), (1, 0), (1, 1)])
    div = lambda a, b: (a / b) if b else None
    return [("loss", div(fp + fn, tn + fp + fn + tp)), ("sensitivity", div(tp, tp + fn)),
            ("specificity", div(tn, tn + fp)), ("precision", div(tp, tp + fp)), ("type_i", div(fp, fp + tn)),
            ("type_ii", div(fn, fn + tp)), ("false_discovery", div(fp, fp + tp))]


def _cells(df: DataFrame) -> dict:
    return {(r["observed"], r["predicted"]): r["rows"] for r in df.collect()}


# ---- PCA and neighbours ------------------------------------------------------

@session_memo
def pca_model(spark: SparkSession, base: str):
    df = rows_of(spark, base, "train")
    design = Design(tuple(COVARIATES))

    def blocks(pdf):
        yield "x", design.matrix(pdf), np.array([0.0])

    r, _ = grouped_r(df, blocks, list(COVARIATES))["x"]
    return components_from_r(r, list(COVARIATES))


def pca_fit(spark: SparkSession, base: str) -> DataFrame:
    """Loadings of the standardized classification covariates (constant ones left out)."""
    pca = pca_model(spark, base)
    rows = [(j + 1, v, float(pca.loadings[i, j])) for j in range(len(pca.variables))
            for i, v in enumerate(pca.variables)]
    return spark.createDataFrame(rows, "component int, variable string, loading double")


def pca_variance(spark: SparkSession, base: str) -> DataFrame:
    """Standard deviation, variance share and cumulative share of each component."""
    ev = pca_model(spark, base).eigenvalues
    total = float(ev.sum())
    cum = np.cumsum(ev) / total
    rows = [(j + 1, float(math.sqrt(v)), float(v / total), float(c)) for j, (v, c) in enumerate(zip(ev, cum))]
    return spark.createDataFrame(rows, "component int, sdev double, variance_share double, cumulative_share double")


def projected(spark: SparkSession, base: str, split: str, components: int = PCS) -> DataFrame:
    pca = pca_model(spark, base)
    names = [f"pc{j + 1}" for j in range(min(components, len(pca.variables)))]
    df = rows_of(spark, base, split)
    return df.select("GEOID", F.col("label").cast("int").alias("label"), *score_columns(pca, names))


def pca_scores(spark: SparkSession, base: str, components: int = PCS) -> DataFrame:
    """Train rows scored on the first seven components, with their label."""
    return projected(spark, base, "train", components)


def _pcs(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("pc")]


@session_memo
def cv_votes(spark: SparkSession, base: str, k: int = 10):
    """Out-of-fold votes of every train row for every neighbour count up to sqrt(n)."""
    train = projected(spark, base, "train")
    folds = assign_folds_frame(rows_of(spark, base, "train"), k, FOLD_SEED, stratify=True).select("GEOID", "fold")
    pts = train.join(folds, "GEOID")
    path = scratch_path(spark, "cv_votes")
    n = pts.count()
    k_max = max(1, int(math.isqrt(n)))
    votes = knn_votes(pts.withColumnRenamed("GEOID", "qid"), pts, _pcs(train), k_max, qid="qid",
                      qgroup="fold", rgroup="fold")
    lab = pts.select(F.col("GEOID").alias("qid"), "fold", F.col("label").alias("observed"))
    votes.join(lab, "qid").write.mode("overwrite").parquet(path)
    return path, k_max


@session_memo
def chosen_k(spark: SparkSession, base: str) -> int:
    rows = cv_select_k(spark, base).where("chosen").collect()
    return int(rows[0]["k"])


def accuracy_by_k(votes: DataFrame, k_max: int) -> DataFrame:
    """Mean over folds of the accuracy at each ``k``, from ``levels``, ``observed`` and ``fold`` of each row.

    Each row only tells where its prediction turns right or wrong as ``k`` grows; sums of these turns give every ``k``.
    """
    def right(level):
        return ((level["votes"] * 2 > level["upto"]).cast("int") == F.col("observed")).cast("int")

    def turn(level, i):
        before = F.get("levels", i - 1)
        return F.struct((F.coalesce(before["upto"], F.lit(0)) + 1).cast("int").alias("k"),
                        (right(level) - F.coalesce(right(before), F.lit(0))).alias("turn"))

    turns = (votes.select("fold", F.inline(F.filter(F.transform("levels", turn), lambda t: t["turn"] != 0)))
             .groupBy("fold", "k").agg(F.sum("turn").alias("turn")))
    every = votes.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(k_max))))
    so_far = F.sum(F.coalesce("turn", F.lit(0))).over(Window.partitionBy("fold").orderBy("k"))
    return (every.join(turns, ["fold", "k"], "left").select("k", (so_far / F.col("n")).alias("acc"))
            .groupBy("k").agg(F.avg("acc").alias("accuracy")))


def cv_select_k(spark: SparkSession, base: str) -> DataFrame:
    """Ten-fold cross-validated accuracy for each neighbour count; the best (smallest on ties) is chosen."""
    path, k_max = cv_votes(spark, base)
    acc = accuracy_by_k(spark.read.parquet(path), k_max)
    best = acc.select(F.max(F.round("accuracy", 12))).scalar()
    first = acc.where(F.round("accuracy", 12) == best).select(F.min("k")).scalar()
    return acc.select("k", "accuracy", (F.col("k") == first).alias("chosen"))


def oof_predictions(spark: SparkSession, base: str) -> DataFrame:
    path, _ = cv_votes(spark, base)
    return votes_at(spark.read.parquet(path), chosen_k(spark, base))


def cv_confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Out-of-fold confusion cells at the chosen k, as counts and percentages."""
    cells = confusion_cells(oof_predictions(spark, base))
    total = rows_of(spark, base, "train").count()
    return cells.withColumn("percent", F.lit(100.0) * F.col("rows") / F.lit(total))


def classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Seven metrics for the logistic model (train) and the neighbour classifier (out of fold)."""
    rows = [("logistic", m, v) for m, v in metric_rows(_cells(confusion_matrix(spark, base)))]
    rows += [("knn", m, v) for m, v in metric_rows(_cells(cv_confusion_matrix(spark, base).drop("percent")))]
    return spark.createDataFrame(rows, "model string, metric string, value double")


def classifier_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Metrics side by side: base = logistic, final = neighbours."""
    m = classification_metrics(spark, base)
    order = F.create_map(*[x for i, k in enumerate(METRICS) for x in (F.lit(k), F.lit(i))])
    return (m.groupBy("metric").agg(F.max(F.when(F.col("model") == "logistic", F.col("value"))).alias("base"),
                                    F.max(F.when(F.col("model") == "knn", F.col("value"))).alias("final"))
            .orderBy(F.element_at(order, F.col("metric"))))


def knn_classify(spark: SparkSession, base: str, exact: bool = True) -> DataFrame:
    """Test rows classified by the chosen-k neighbour vote among the train points."""
    train = projected(spark, base, "train")
    test = projected(spark, base, "test")
    k = chosen_k(spark, base)
    votes = knn_votes(test.withColumnRenamed("GEOID", "qid"), train, _pcs(train), k, qid="qid", exact=exact)
    v = votes_at(votes, k).select(F.col("qid").alias("GEOID"), "vote_share", "predicted")
    # With fewer than k train points there is no vote, but still a row.
    return test.select("GEOID").join(v, "GEOID", "left").select(
        "GEOID", "vote_share", F.coalesce(F.col("predicted"), F.lit(0)).cast("int").alias("predicted"))


def approx_knn_classify(spark: SparkSession, base: str) -> DataFrame:
    """Approximate neighbour classification: only the nearest leaves are searched."""
    return knn_classify(spark, base, exact=False).select("GEOID", "predicted")


def holdout_classification(spark: SparkSession, base: str) -> DataFrame:
    """Metrics of the tuned neighbour classifier on train (itself included) and on the test rows."""
    k = chosen_k(spark, base)
    path = scratch_path(spark, "knn_test_predictions")
    knn_classify(spark, base).write.mode("overwrite").parquet(path)
    test_pred = spark.read.parquet(path).join(
        projected(spark, base, "test").select("GEOID", F.col("label").alias("observed")), "GEOID")
    train = projected(spark, base, "train")
    tv = knn_votes(train.withColumnRenamed("GEOID", "qid"), train, _pcs(train), k, qid="qid")
    train_pred = votes_at(tv, k).join(train.select(F.col("GEOID").alias("qid"),
                                                   F.col("label").alias("observed")), "qid")
    rows = []
    for split, pred in [("train", train_pred), ("test", test_pred)]:
        cells = _cells(confusion_cells(pred))
        rows += [(split, m, v) for m, v in metric_rows(cells)]
        rows += [(split, "k", float(k)), (split, "rows", float(sum(cells.values())))]
    return spark.createDataFrame(rows, "split string, metric string, value double")


# ---- ROC ---------------------------------------------------------------------

def round_significant(c: F.Column, digits: int = 12) -> F.Column:
    """Round to ``digits`` significant digits (decade by decade, as ``round`` needs a literal scale)."""
    expr = F.when(c.isNull() | (c == 0), c)
    for e in range(15, -40, -1):
        expr = expr.when(F.abs(c) >= F.lit(10.0 ** e), F.round(c, digits - 1 - e))
    return expr.otherwise(c)


def model_scores(spark: SparkSession, base: str) -> DataFrame:
    lg = logistic_scores(spark, base).select(F.lit("logistic").alias("model"), "observed", "score")
    kn = oof_predictions(spark, base).select(F.lit("knn").alias("model"), "observed",
                                            F.col("vote_share").alias("score"))
    return lg.unionByName(kn).withColumn("score", round_significant(F.col("score")))


def _roc_levels(scores: DataFrame, model: str) -> DataFrame:
    lv = scores.where(F.col("model") == model).groupBy("score").agg(
        F.count_if(F.col("observed") == 1).alias("pos"), F.count_if(F.col("observed") == 0).alias("neg"))
    return running_sums(lv, [F.col("score").desc()], {"p": F.col("pos"), "n": F.col("neg")})


def roc_points(scores: DataFrame, models: list[str]) -> DataFrame:
    """ROC points per model from ``(model, observed, score)`` rows: one per distinct score, plus the origin."""
    spark = scores.sparkSession
    out = None
    for model in models:
        lv = _roc_levels(scores, model)
        tot = scores.where(F.col("model") == model).agg(F.count_if(F.col("observed") == 1).alias("P"),
                                                        F.count_if(F.col("observed") == 0).alias("N")).first()
        P, N = tot["P"], tot["N"]
        pts = lv.select(F.lit(model).alias("model"), F.col("score").alias("threshold"),
                        (F.col("cum_p") / F.lit(P) if P else F.lit(None).cast("double")).alias("tpr"),
                        (F.col("cum_n") / F.lit(N) if N else F.lit(None).cast("double")).alias("fpr"))
        origin = spark.createDataFrame([(model, None, 0.0 if P else None, 0.0 if N else None)],
                                       "model string, threshold double, tpr double, fpr double")
        part = pts.unionByName(origin)
        out = part if out is None else out.unionByName(part)
    return out


def auc_table(scores: DataFrame, models: list[str]) -> DataFrame:
    """P(score of a positive > score of a negative), ties counting half, per model."""
    rows = []
    for model in models:
        lv = _roc_levels(scores, model)
        # cum_n counts negatives at or above a level; those strictly above are cum_n - neg.
        agg = lv.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                     F.sum(F.col("pos") * (F.col("cum_n") - F.col("neg") * 0.5)).alias("above")).first()
        P, N = agg["P"] or 0, agg["N"] or 0
        rows.append((model, (P * N - agg["above"]) / (P * N) if P and N else None))
    return scores.sparkSession.createDataFrame(rows, "model string, auc double")


def roc_curve(spark: SparkSession, base: str) -> DataFrame:
    """ROC points of the logistic probabilities and the out-of-fold neighbour vote shares."""
    return roc_points(model_scores(spark, base), ["logistic", "knn"])


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """Area under the ROC curve of both classifiers."""
    return auc_table(model_scores(spark, base), ["logistic", "knn"])


# ---- stepwise AIC and bootstrap ---------------------------------------------

def _aic(model: LG.Model) -> float:
    return model.deviance + 2 * len(model.cols)


def stepwise(df: DataFrame, covariates: list[str], by: str = "split") -> dict[str, tuple[list[str], LG.Model]]:
    """Both-direction stepwise AIC from the full model, run for every value of ``by`` at once.

    Every IRLS pass serves all candidate moves of all groups (train and test),
    so a step costs the same number of passes however many candidates it has.
    """
    full = Design(tuple(covariates))
    factors = LG.design_factors_by(df, full, LABEL, by)
    bases = {(by, g): LG.Basis(full, r) for g, r in factors.items()}

    def model_for(group: str, terms: list[str], warm: LG.Model | None) -> LG.Model:
        d = full.subset(terms)
        idx = [full.names.index(n) for n in d.names]
        kept = set(independent_columns(factors[group], idx, base=0))
        cols = [i for i, j in enumerate(idx) if j in kept]
        m = LG.Model(d, cols, subset=(by, group))
        if warm is not None and warm.beta is not None:
            prev = {warm.design.names[c]: b for c, b in zip(warm.cols, warm.beta)}
            m.beta = np.array([prev.get(d.names[c], 0.0) for c in cols])
        return m

    def move(current: list[str], c: str) -> list[str]:
        return [t for t in current if t != c] if c in current else [t for t in covariates if t in current or t == c]

    groups = sorted(factors)
    current = {g: list(covariates) for g in groups}
    cur = {g: model_for(g, current[g], None) for g in groups}
    LG.fit_many(df, {g: m for g, m in cur.items()}, LABEL, covariates, bases=bases)
    open_ = [g for g in groups if not cur[g].failed]
    while open_:
        cands = {f"{g}|{c}": model_for(g, move(current[g], c), cur[g]) for g in open_ for c in covariates}
        LG.fit_many(df, cands, LABEL, covariates, bases=bases)
        still = []
        for g in open_:
            best = None
            for c in covariates:
                m = cands[f"{g}|{c}"]
                if m.failed:
                    continue
                a = _aic(m)
                if best is None or a < best[0] - 1e-9:
                    best = (a, c, m)
            if best is not None and best[0] < _aic(cur[g]) - 1e-9:
                current[g], cur[g] = move(current[g], best[1]), best[2]
                still.append(g)
        open_ = still
    return {g: (current[g], cur[g]) for g in groups}


@session_memo
def stepwise_results(spark: SparkSession, base: str):
    df = frame(spark, base, "classification", None)
    out = {}
    for split, (terms, model) in stepwise(df, list(COVARIATES)).items():
        rows = df.where(F.col("split") == split)
        model.subset = None
        out[split] = (terms, LG.summarize(rows, model, LABEL, list(COVARIATES)))
    return out


def stepwise_terms(spark: SparkSession, base: str, split: str):
    return stepwise_results(spark, base)[split]


def stepwise_aic(spark: SparkSession, base: str) -> DataFrame:
    """Terms chosen by stepwise AIC (both directions) on train and on test, with estimates and AIC."""
    rows = []
    for split in ["train", "test"]:
        _, s = stepwise_terms(spark, base, split)
        rows += [(split, n, e, s.aic) for n, e in zip(s.names, s.estimates)]
    return spark.createDataFrame(rows, "split string, term string, estimate double, aic double")


@session_memo
def bootstrap_table(spark: SparkSession, base: str, replicates: int, seed: int) -> str:
    """Folder with the refits of the reduced model, written once for all that is inferred from them."""
    terms, _ = stepwise_terms(spark, base, "train")
    path = scratch_path(spark, "bootstrap-coefficients")
    resampled_fits(rows_of(spark, base, "train"), Design(tuple(terms)), LABEL, "GEOID", replicates, seed).write.parquet(path)
    return path


def bootstrap_coefficients(spark: SparkSession, base: str, replicates: int = 2000, seed: int = BOOT_SEED) -> DataFrame:
    """Coefficients of the reduced logistic model refitted to each of ``replicates`` resamples of its rows.

    One row per replicate and term. A replicate whose likelihood has no finite maximum is marked by ``converged``.
    """
    return spark.read.schema(REFITS).parquet(bootstrap_table(spark, base, replicates, seed))


def bootstrap_intervals(spark: SparkSession, base: str, replicates: int = 2000, seed: int = BOOT_SEED) -> DataFrame:
    """Normal-approximation 95% bootstrap intervals of the reduced logistic model's coefficients.

    ``failed`` counts the replicates without a finite maximum, which are left out. Terms that the model
    can't tell from earlier ones have no value and no bounds.
    """
    _, model = stepwise_terms(spark, base, "train")
    values = spark.createDataFrame(list(zip(model.names, model.estimates)), "coefficient string, value double")
    spread = (bootstrap_coefficients(spark, base, replicates, seed).groupBy(F.col("term").alias("coefficient"))
              .agg(F.avg("estimate").alias("mean"), F.stddev_samp("estimate").alias("sd"), F.count_if(~F.col("converged")).alias("failed")))
    centre, half = 2 * F.col("value") - F.col("mean"), Z95 * F.col("sd")
    return values.join(spread, "coefficient").select("coefficient", "value", F.lit(0.95).alias("conf"), (centre - half).alias("lower_ci"),
                                                     (centre + half).alias("upper_ci"), "failed")


def collinearity_report(spark: SparkSession, base: str) -> DataFrame:
    """Variance inflation of each covariate in the logged regression and in the reduced logistic model.

    ``unexplained`` is the share of a covariate's spread that the model's other covariates don't explain.
    """
    reduced = stepwise_terms(spark, base, "train")[1]
    kept = [n for n, e in zip(reduced.names, reduced.estimates) if e is not None and n != INTERCEPT]
    models = [("regression", designs()["logged"]), ("logistic", Design(tuple(kept)))]
    rows = []
    for name, design in models:
        factor = LG.design_factor(frame(spark, base, "classification" if name == "logistic" else name), design, LABEL)
        for variable, share in zip(design.covariates, unexplained_shares(factor, len(design.covariates))):
            rows.append((name, variable, share, 1 / share if share else None))
    return spark.createDataFrame(rows, "model string, variable string, unexplained double, variance_inflation double")
