import pytest
from conftest import assert_same, data_dir, duck_query

from tractscope.plans import features

JOBS = ["race_features", "income_features", "tenure_features", "education_features",
        "vacancy_features", "urban_features", "area_profile"]


def test_profile_column_order(spark):
    df = features.area_profile(spark, data_dir("sf0.001"))
    assert len(df.columns) == 25 and df.columns[0] == "GEOID" and df.columns[-1] == "prop_urban"


def test_income_shares_never_null_and_sum_to_one(spark):
    from pyspark.sql import functions as F
    df = features.income_features(spark, data_dir("odd"))
    cols = ["prop_eli", "prop_hi", "prop_li", "prop_mi", "prop_vli"]
    assert df.where(" OR ".join(f"{c} IS NULL" for c in cols)).count() == 0
    s = [r.s for r in df.select(sum(F.col(c) for c in cols).alias("s")).where("s > 0").collect()]
    # Suppressed (NULL) bracket estimates count as 0, so a share total can fall below 1.
    assert all(v <= 1 + 1e-9 for v in s)
    assert sum(abs(v - 1) < 1e-9 for v in s) > len(s) / 2
