"""Profiling, correlation and exploratory jobs over the flagship train rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractscope.models.smooth import spline_trends
from tractscope.operators import profile as P
from tractscope.plans.flagship import COVARIATES, NUMERIC_COLUMNS, OUTCOMES, REGRESSION_COVARIATES, frame, train_rows

FAMILIES = {
    "race": ["prop_white", "prop_black_or_african_american", "prop_american_indian_and_alaska_native", "prop_asian",
             "prop_native_hawaiian_and_other_pacific_islander", "prop_some_other_race", "prop_multi_racial",
             "prop_latino"],
    "income": ["prop_eli", "prop_hi", "prop_li", "prop_mi", "prop_vli"],
    "education": ["prop_college", "prop_high_school", "prop_less_than_hs"],
    "tenure": ["prop_owner", "prop_renter"],
    "vacancy": ["rental_vacancy_rate", "owner_vacancy_rate"],
}


def classification_train(spark: SparkSession, base: str) -> DataFrame:
    return frame(spark, base, "classification", "train").withColumn("class", F.col("label").cast("int"))


def summary_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per-column min, quartiles, mean, max and NULL count of the train rows."""
    return P.summary_stats(train_rows(spark, base), NUMERIC_COLUMNS)


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Long column profile of the train rows, with text statistics for GEOID."""
    t = train_rows(spark, base)
    return P.numeric_profile(t, NUMERIC_COLUMNS).unionByName(P.text_profile(t, "GEOID"))


def correlation_tests(spark: SparkSession, base: str) -> DataFrame:
    """Pearson r, n and p for every ordered pair of numeric flagship columns (train rows)."""
    return P.correlation_tests(train_rows(spark, base), NUMERIC_COLUMNS)


def significant_predictors(spark: SparkSession, base: str, alpha: float = 0.05) -> DataFrame:
    """Per outcome, covariates with p < alpha, strongest |r| first."""
    c = correlation_tests(spark, base).where(F.col("x").isin(OUTCOMES) & F.col("y").isin(COVARIATES)
                                             & (F.col("p") < alpha))
    c = c.select(F.col("x").alias("outcome"), F.col("y").alias("predictor"), "r", "p")
    return P.rank_in_small_groups(c, ["outcome"], [F.abs("r").desc(), F.col("predictor")])


def correlation_pairs(spark: SparkSession, base: str, threshold: float = 0.6) -> DataFrame:
    """Ordered covariate pairs with |r| above the threshold."""
    c = P.correlation_tests(train_rows(spark, base), COVARIATES)
    return c.where(F.abs("r") > threshold).select("x", "y", "r")


def interaction_candidates(spark: SparkSession, base: str, threshold: float = 0.6) -> DataFrame:
    """Each strongly correlated covariate pair once (x < y), as an 'x:y' term."""
    pairs = correlation_pairs(spark, base, threshold)
    return pairs.where(F.col("x") < F.col("y")).withColumn("term", F.concat_ws(":", "x", "y"))


def constant_feature_columns(spark: SparkSession, base: str) -> DataFrame:
    """Sample variance of each classification covariate on train rows; kept when > 0."""
    long = P.to_long(classification_train(spark, base), COVARIATES)
    v = long.groupBy("variable").agg(F.var_samp("value").alias("variance"))
    return v.withColumn("kept", F.coalesce(F.col("variance") > 0, F.lit(False)))


def column_variances(spark: SparkSession, base: str) -> DataFrame:
    """Sample variance per classification covariate over distinct train rows, ranked descending."""
    t = classification_train(spark, base).select("label", *COVARIATES).distinct()
    v = P.to_long(t, COVARIATES).groupBy("variable").agg(F.var_samp("value").alias("variance"))
    return P.rank_in_small_groups(v.withColumn("_all", F.lit(1)), ["_all"],
                                  [F.col("variance").desc_nulls_last(), F.col("variable")]).drop("_all")


def class_mean_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean of each feature-family variable per outage-size class."""
    cols = [c for fam in FAMILIES.values() for c in fam]
    long = P.to_long(classification_train(spark, base), cols, ["class"])
    fam = F.create_map(*[x for f, cs in FAMILIES.items() for c in cs for x in (F.lit(c), F.lit(f))])
    return (long.groupBy("class", "variable").agg(F.avg("value").alias("mean"))
            .select("class", F.element_at(fam, F.col("variable")).alias("family"), "variable", "mean"))


def class_density_totals(spark: SparkSession, base: str) -> DataFrame:
    """Total population and outage density per class."""
    return classification_train(spark, base).groupBy("class").agg(
        F.sum("pop_density_sq_km").alias("total_pop_density"), F.sum("n_outages_sq_km").alias("total_outage_density"))


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    """Row count and share of each class on the classification train rows."""
    t = classification_train(spark, base)
    total = t.select(F.count(F.lit(1))).scalar()
    return t.groupBy("class").agg(F.count(F.lit(1)).alias("rows")).withColumn("share", F.col("rows") / total)


def duration_histogram(spark: SparkSession, base: str, bins: int = 100) -> DataFrame:
    """100-bin histogram of tract median outage duration on the train rows."""
    return P.histogram(train_rows(spark, base), "median_outage_duration_hr", bins)


def kernel_density(spark: SparkSession, base: str) -> DataFrame:
    """Gaussian kernel density curve of each numeric flagship column (train rows)."""
    return P.kernel_density(train_rows(spark, base), NUMERIC_COLUMNS)


def loess_curve(spark: SparkSession, base: str) -> DataFrame:
    """Local quadratic smooth of median duration against each covariate on an 80-point grid."""
    return P.loess(train_rows(spark, base), "median_outage_duration_hr", COVARIATES)


def standardize_features(spark: SparkSession, base: str) -> DataFrame:
    """Regression covariates centred and scaled by train mean and sample sd, long form."""
    return P.standardize_long(frame(spark, base, "regression", "train"), "GEOID", REGRESSION_COVARIATES)


def pair_grid(spark: SparkSession, base: str, top: int = 10, bins: int = 10) -> DataFrame:
    """Scatter-matrix data: for each outcome and its ten strongest predictors, every pair's
    correlation and 2-D binned point counts (10 x 10 bins over each variable's range)."""
    t = train_rows(spark, base)
    corr = P.correlation_tests(t, NUMERIC_COLUMNS)
    ranked = P.rank_in_small_groups(
        corr.where(F.col("x").isin(OUTCOMES) & F.col("y").isin(COVARIATES) & F.col("r").isNotNull()),
        ["x"], [F.abs("r").desc(), F.col("y")])
    chosen = {o: [o] for o in OUTCOMES}
    for r in ranked.where(F.col("rank") <= top).orderBy("x", "rank").collect():
        chosen[r["x"]].append(r["y"])
    pairs = [(o, a, b) for o, vs in chosen.items() for i, a in enumerate(vs) for b in vs[i + 1:]]
    cols = sorted({v for vs in chosen.values() for v in vs})
    rng = t.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()

    def binned(c):
        lo, hi = rng[f"lo_{c}"], rng[f"hi_{c}"]
        if lo is None or hi is None or hi <= lo:
            return F.when(F.col(c).isNotNull(), F.lit(0))
        return F.least(F.lit(bins - 1), F.floor((F.col(c) - F.lit(lo)) / F.lit((hi - lo) / bins))).cast("int")

    pos = {c: i for i, c in enumerate(cols)}
    # A constant table of pairs (folded to a literal) indexes one array of per-row bins.
    pair_lits = F.array(*[F.struct(F.lit(o).alias("outcome"), F.lit(pos[a]).alias("i"), F.lit(pos[b]).alias("j"))
                          for o, a, b in pairs])
    names = F.array(*[F.lit(c) for c in cols])
    with_bins = t.select(F.array(*[binned(c) for c in cols]).alias("_b"))
    counts = (with_bins.select("_b", F.explode(pair_lits).alias("p"))
              .select(F.col("p.outcome").alias("outcome"), names[F.col("p.i")].alias("x"), names[F.col("p.j")].alias("y"),
                      F.col("_b")[F.col("p.i")].alias("bin_x"), F.col("_b")[F.col("p.j")].alias("bin_y"))
              .where(F.col("bin_x").isNotNull() & F.col("bin_y").isNotNull())
              .groupBy("outcome", "x", "y", "bin_x", "bin_y").agg(F.count(F.lit(1)).alias("rows")))
    r = corr.select("x", "y", "r", "n")
    return counts.join(r, ["x", "y"], "left").select("outcome", "x", "y", "r", "n", "bin_x", "bin_y", "rows")


def smooth_trends(spark: SparkSession, base: str, points: int = 50) -> DataFrame:
    """Smooth trend of median duration on each feature-family variable, as bent as the data ask for, with a 95% band."""
    fam = {c: f for f, cs in FAMILIES.items() for c in cs}
    t = train_rows(spark, base).withColumn("y", F.col("median_outage_duration_hr"))
    long = P.to_long(t, list(fam), ["y"]).where(F.col("value").isNotNull() & F.col("y").isNotNull())
    rows = [(fam[v], v, *rest) for v, *rest in spline_trends(long, points)]
    return spark.createDataFrame(rows, "family string, variable string, i int, x double, fit double, "
                                       "lower double, upper double")


def column_histograms(spark: SparkSession, base: str, bins: int = 8) -> DataFrame:
    """Small histogram of every numeric flagship column on the train rows: the shape that a column profile shows."""
    return P.small_histograms(train_rows(spark, base), NUMERIC_COLUMNS, bins)
