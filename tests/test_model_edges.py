"""Edge cases of the models, the profile and the caches on small made-up tables."""

import math
import shutil

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from tractscope.functions.distributions import t_two_sided
from tractscope.models.linalg import unexplained_shares
from tractscope.operators import spatial
from tractscope.operators.outages import clean_extract
from tractscope.operators.profile import numeric_profile
from tractscope.plans import classification, flagship
from tractscope.plans.flagship import REGRESSION_COVARIATES


def _rows(spark, n, parts=3):
    rng = np.random.default_rng(n)
    x = rng.normal(size=(n, 2))
    y = 2 * x[:, 0] - x[:, 1] + rng.normal(size=n)
    return spark.createDataFrame([(float(a), float(b), 1.0, 0.3, float(c)) for (a, b), c in zip(x, y)],
                                 "a double, b double, one double, third double, y double").repartition(parts)


@pytest.mark.parametrize("df", [1, 2, 7, 30, 2000])
@pytest.mark.parametrize("t", [1e-6, 0.7, 2.4, 2.5, 9.0, 60.0])
def test_t_tail_equals_its_integral(df, t):
    # substituting u = atan(x / sqrt(df)) leaves a smooth integrand on a bounded range
    scale = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(math.pi)
    low, n = math.atan(t / math.sqrt(df)), 400
    nodes, weights = np.polynomial.legendre.leggauss(n)
    high = min(math.pi / 2, low + 40 / math.sqrt(df)) if df > 100 else math.pi / 2
    u = (high - low) / 2 * nodes + (high + low) / 2
    want = 2 * scale * (high - low) / 2 * float(weights @ np.cos(u) ** (df - 1))
    assert math.isclose(t_two_sided(t, df), want, rel_tol=1e-9, abs_tol=1e-250)


def test_profile_keeps_all_rows_of_a_null_column(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "x double, gone double")
    rows = {(r["variable"], r["stat"]): r["value"] for r in numeric_profile(df, ["x", "gone"]).collect()}
    assert len(rows) == 18 and rows["gone", "p50"] is None and rows["x", "p50"] == 1.5


def test_a_stretch_run_twice_is_two_segments(spark):
    df = spark.createDataFrame([(1, [[(0.0, 0.0), (1.0, 0.0), (0.0, 0.0), (1.0, 0.0)]])], "line_id long, paths array<array<struct<x: double, y: double>>>")
    segments = spatial.line_segments(df)
    assert segments.count() == 3
    zones = spark.createDataFrame([("z", [[(-1.0, -1.0), (2.0, -1.0), (2.0, 2.0), (-1.0, 2.0), (-1.0, -1.0)]])],
                                  "GEOID string, rings array<array<struct<x: double, y: double>>>")
    assert spatial.segment_candidates(segments, spatial.GridIndex(zones)).count() == 3


def test_extract_reads_few_columns_and_does_not_sort(spark):
    plan = clean_extract(spark.read.parquet(f"{data_dir('sf0.001')}/outage_records.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan and "crewCurrentStatus" not in plan.split("ReadSchema")[1]


def test_new_landings_renew_the_flagship_table(spark, tmp_path):
    b = data_dir("sf0.001")
    for name in ("tract_shapes", "acs_estimates", "census_counts", "variable_catalog"):
        shutil.copy(f"{b}/{name}.parquet", tmp_path)
    records = spark.read.parquet(f"{b}/outage_records.parquet")
    half = F.col("outage_id") % 2 == 0
    records.where(half).write.parquet(str(tmp_path / "outage_records.parquet"))
    table = lambda base: sorted(map(str, flagship.area_event_table_job(spark, base).collect()))
    first = table(str(tmp_path))
    records.where(~half).write.mode("append").parquet(str(tmp_path / "outage_records.parquet"))
    assert first != table(str(tmp_path)) == table(b)


def test_unexplained_shares_equal_regressions_on_the_others():
    rng = np.random.default_rng(8)
    x = rng.normal(size=(80, 6))
    x[:, 2] += 3 * x[:, 0]
    x[:, 3] = x[:, 1] - 2 * x[:, 4] + 5          # a combination of two others
    x[:, 5] = 7.0                                # no spread
    one = np.ones((80, 1))
    got = unexplained_shares(np.linalg.qr(np.hstack([one, x]), mode="r"), 6)
    for j in range(6):
        others = np.hstack([one, np.delete(x, j, axis=1)])
        rss = np.sum((x[:, j] - others @ np.linalg.lstsq(others, x[:, j], rcond=None)[0]) ** 2)
        want = None if j == 5 else 0.0 if j in (1, 3, 4) else rss / np.sum((x[:, j] - x[:, j].mean()) ** 2)
        assert got[j] == want or math.isclose(got[j], want, rel_tol=1e-8), j


def test_collinearity_covers_both_models(spark):
    rows = classification.collinearity_report(spark, data_dir("sf0.1")).collect()
    assert [r.variable for r in rows if r.model == "regression"] == REGRESSION_COVARIATES
    kept = {r.term for r in classification.stepwise_aic(spark, data_dir("sf0.1")).where("split = 'train' AND estimate IS NOT NULL").collect()}
    assert {r.variable for r in rows if r.model == "logistic"} == kept - {"(Intercept)"}
    assert all(0 < r.unexplained <= 1 and math.isclose(r.variance_inflation, 1 / r.unexplained) for r in rows if r.unexplained)
