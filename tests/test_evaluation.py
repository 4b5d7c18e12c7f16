"""Components, folds and ROC points on small made-up tables, against NumPy and plain counting."""

import hashlib

import numpy as np
import pytest
from tractscope.plans.classification import roc_points
from tractscope.plans.regression import assign_folds_frame


@pytest.mark.parametrize("stratify", [False, True])
def test_folds_follow_the_seeded_digest(spark, stratify):
    rows = [(f"{i:011d}", i % 3 % 2) for i in range(47)]
    got = {r.GEOID: r.fold for r in assign_folds_frame(spark.createDataFrame(rows, "GEOID string, label int"), 5, 572, stratify).collect()}
    for label in (0, 1) if stratify else (None,):
        members = [g for g, l in rows if label is None or l == label]
        members.sort(key=lambda g: hashlib.md5(f"572:fold:{g}".encode()).hexdigest())
        assert [got[g] for g in members] == [i % 5 + 1 for i in range(len(members))]


def test_roc_points_count_rows_at_or_above_each_score(spark):
    rows = [("m", 0, 0.1), ("m", 0, 0.5), ("m", 1, 0.5), ("m", 1, 0.9), ("m", 0, 0.9)]
    found = roc_points(spark.createDataFrame(rows, "model string, observed int, score double"), ["m"]).collect()
    assert {(r.threshold, r.tpr, round(r.fpr, 9)) for r in found} == {
        (None, 0.0, 0.0), (0.9, 0.5, round(1 / 3, 9)), (0.5, 1.0, round(2 / 3, 9)), (0.1, 1.0, 1.0)}
