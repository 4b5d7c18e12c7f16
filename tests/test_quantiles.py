"""Exact grouped quantiles against a brute-force sort, with a hot key, massive ties,
a NULL key and an all-NULL group; small windows force the bracket narrowing rounds."""

import math
import random

import pytest

from tractscope.operators.quantiles import exact_quantiles, grouped_medians

PROBS = [0.0, 0.25, 0.5, 0.9, 1.0]


def _rows():
    rnd = random.Random(7)
    rows = [("hot", float(rnd.randint(0, 500)) if i % 3 else rnd.random()) for i in range(6000)]
    rows += [("cold", rnd.gauss(0.0, 1.0)) for _ in range(25)]
    rows += [("ties", 1.0)] * 3000 + [("ties", 2.0)] * 7
    rows += [(None, 3.0), (None, 5.0), ("empty", None), ("one", 4.5)]
    return rows


def _brute(vals, q):
    v = sorted(x for x in vals if x is not None)
    if not v:
        return None
    h = 1 + q * (len(v) - 1)
    lo, hi = math.floor(h), math.ceil(h)
    return v[lo - 1] + (h - lo) * (v[hi - 1] - v[lo - 1])


@pytest.mark.parametrize("max_window", [1_000_000, 40, 2])
def test_exact_quantiles_match_sorting(spark, max_window):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, x double")
    got = {(r["k"], r["q"]): r["value"] for r in
           exact_quantiles(df, ["k"], ["x"], PROBS, accuracy=100, small_group=10, max_window=max_window).collect()}
    groups: dict = {}
    for k, x in rows:
        groups.setdefault(k, []).append(x)
    want = {(k, q): _brute(v, q) for k, v in groups.items() for q in PROBS if _brute(v, q) is not None}
    assert set(got) == set(want)
    for key, w in want.items():
        assert math.isclose(got[key], w, rel_tol=1e-12, abs_tol=1e-12), (key, got[key], w)


def test_grouped_medians_keep_the_null_group(spark):
    df = spark.createDataFrame([(None, 1.0, None), (None, 4.0, 2.0), ("a", None, None)], "k string, x double, y double")
    got = {r["k"]: (r["mx"], r["my"]) for r in grouped_medians(df, ["k"], ["x", "y"], ["mx", "my"]).collect()}
    assert got == {None: (2.5, 2.0)}
