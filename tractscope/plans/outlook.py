"""What to expect: predictions for every surveyed tract, and how well monthly refits would have predicted."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractscope.functions.columns import safe_div
from tractscope.models import linear as L
from tractscope.models.design import Design
from tractscope.models.linalg import row_count, stack_r
from tractscope.operators.outages import clean_extract
from tractscope.operators.quantiles import grouped_medians
from tractscope.plans.classification import logistic_model, probability
from tractscope.plans.features import DEFAULT_STATE, area_profile
from tractscope.plans.flagship import COVARIATES, REGRESSION_COVARIATES
from tractscope.plans.outages import geocode, geocode_outages
from tractscope.plans.regression import LOGGED, fits, linear_predictor
from tractscope.session import scratch_path
from tractscope.sources.files import result_store
from tractscope.sources.tables import read_table, zone_scan


def _complete(columns: list[str]) -> Column:
    return reduce(lambda a, c: a & c, [F.col(c).isNotNull() for c in columns])


def tract_outlook(spark: SparkSession, base: str, state: str | None = DEFAULT_STATE) -> DataFrame:
    """Expected outage duration and chance of large outages per surveyed tract, with or without outages so far.

    A prediction is NULL where one of its model's covariates is; the chance is NULL
    throughout when the logistic likelihood has no finite maximum.
    """
    counts = geocode_outages(spark, base).groupBy("GEOID").agg(F.count("*").alias("n_outages"))
    tracts = area_profile(spark, base, state=state).join(counts, "GEOID", "left").fillna(0, ["n_outages"])
    tracts = result_store(tracts.withColumn("n_outages_sq_km", safe_div(F.col("n_outages").cast("double"), "land_area_sq_km")),
                          scratch_path(spark, "tract-covariates"))
    duration, large = fits(spark, base)["logged"], logistic_model(spark, base)
    chance = probability(large.names, large.estimates) if large.settled else F.lit(None).cast("double")
    return tracts.select(
        "GEOID", "n_outages",
        F.when(_complete(REGRESSION_COVARIATES), linear_predictor(duration.names, duration.estimates(), LOGGED))
        .alias("expected_duration_hr"),
        F.when(_complete(COVARIATES), chance).alias("large_outage_probability"))


def refit_errors(factors: dict, tracts_before: dict, width: int, half_life: float) -> list[tuple]:
    """Errors of each month's predictions by models of the months before.

    ``factors`` maps a month to the R factor of its rows' ``[design, label]``.  Factors of
    earlier months, scaled by the root of their weight, stack to the factor of a weighted
    fit, so no fit needs another pass over rows.
    """
    names = [str(i) for i in range(width)]
    rows = []
    for month in sorted(factors):
        test, n_test = factors[month], row_count(factors[month])
        earlier = {m: r for m, r in factors.items() if m < month}

        def rmse(coefficients: np.ndarray) -> float:
            return math.sqrt(L.held_out_sse(test, coefficients) / n_test)

        def refit(weight) -> float:
            return rmse(L.fit_ols(stack_r([math.sqrt(weight(m)) * r for m, r in earlier.items()]), names).full_vector())

        age = lambda m: (month.year - m.year) * 12 + month.month - m.month
        equal = recent = mean = None
        if earlier:
            r = stack_r(list(earlier.values()))
            mean = rmse(np.array([r[0, width] / r[0, 0]] + [0.0] * (width - 1)))
        if tracts_before[month] > width:
            equal, recent = refit(lambda m: 1.0), refit(lambda m: 0.5 ** (age(m) / half_life))
        rows.append((month, int(sum(map(row_count, earlier.values()))), int(n_test), equal, recent, mean))
    return rows


def monthly_refit(spark: SparkSession, base: str, half_life: float = 3.0, state: str | None = DEFAULT_STATE) -> DataFrame:
    """Refit the duration model each month on the months before and score it on that month.

    ``rmse_recent`` halves a month's weight every ``half_life`` months; ``rmse_mean`` predicts the plain mean.
    """
    covariates = [c for c in REGRESSION_COVARIATES if c != "n_outages_sq_km"]  # it counts later outages too
    clean = clean_extract(read_table(spark, base, "outage_records"), keep=("earliest",)).where(F.col("issue").isNull())
    located = geocode(clean, zone_scan(spark, base), keep=("earliest",)).where(F.col("GEOID").isNotNull())
    located = result_store(located.select("GEOID", F.trunc("earliest", "month").alias("month"), "outage_duration_hr"),
                           scratch_path(spark, "monthly-outages"))
    medians = grouped_medians(located, ["GEOID", "month"], ["outage_duration_hr"], ["label"])
    rows = medians.join(area_profile(spark, base, state=state), "GEOID").where(_complete(covariates))
    rows = result_store(rows.select("GEOID", "month", "label", *covariates), scratch_path(spark, "tract-months"))
    design = Design(tuple(covariates), LOGGED)
    found = L.design_r(rows, {"logged": design}, "label", "month")["logged"]
    # one row per calendar month from here on
    first = rows.groupBy("GEOID").agg(F.min("month").alias("first")).groupBy("first").count().collect()
    months = {str(r["month"]): r["month"] for r in rows.select("month").distinct().collect()}
    before = {m: sum(r["count"] for r in first if r["first"] < m) for m in months.values()}
    result = refit_errors({months[m]: r for m, r in found.items()}, before, design.width, half_life)
    return spark.createDataFrame(result, "month date, n_train long, n_test long, rmse_equal double, rmse_recent double, rmse_mean double")
