"""Scalar column helpers on small hand-made rows, odd values included."""

import math

from tractscope.functions.columns import (bracket_upper_bound, display_label, log10_plus_one, normalize_label,
                                          range_midpoint, relative_band, safe_div, share_of_total, strip_pattern)


def _one(spark, rows, schema, **cols):
    df = spark.createDataFrame(rows, schema)
    return [r.asDict() for r in df.select(*[c.alias(n) for n, c in cols.items()]).collect()]


def test_bracket_upper_bound(spark):
    labels = [("Estimate!!Total:!!Less than $10,000",), ("Estimate!!Total:!!$10,000 to $14,999",),
              ("Estimate!!Total:!!$200,000 or more",), ("Estimate!!Total:",), (None,)]
    got = [r["b"] for r in _one(spark, labels, "label string", b=bracket_upper_bound("label"))]
    assert got == [10000.0, 14999.0, 500000.0, None, None]


def test_label_text_helpers(spark):
    rows = [("Estimate!!Total  households",), ("prop_less_than_hs",), (None,)]
    got = _one(spark, rows, "t string", n=normalize_label("t"), d=display_label("t"), u=display_label("t", upper=True))
    assert got[0]["n"] == "est_total_households"
    assert (got[1]["d"], got[1]["u"]) == ("Less Than Hs", "LESS THAN HS")
    assert got[2] == {"n": None, "d": None, "u": None}


def test_strip_pattern_all_or_first(spark):
    got = _one(spark, [("a-b-c",)], "t string", all=strip_pattern("t", "-"), first=strip_pattern("t", "-", True))
    assert got == [{"all": "abc", "first": "ab-c"}]


def test_division_guards_and_shares(spark):
    rows = [(1.0, 4.0), (2.0, 0.0), (None, 3.0)]
    shares = share_of_total(["a"], "tot")
    got = _one(spark, rows, "a double, tot double", q=safe_div("a", "tot"), s=shares["prop_a"],
               m=range_midpoint("a", "tot"), g=log10_plus_one("a"))
    assert [r["q"] for r in got] == [0.25, None, None]
    assert [r["s"] for r in got] == [0.25, None, None]
    assert [r["m"] for r in got] == [2.5, 1.0, None]
    assert math.isclose(got[0]["g"], math.log10(2.0)) and got[2]["g"] is None


def test_relative_band_edges(spark):
    # Bounds exactly on a cut fall in the lower band; NULL benchmark gives NULL.
    rows = [(30.0, 100.0), (30.01, 100.0), (80.0, 100.0), (120.0, 100.0), (120.5, 100.0), (5.0, None)]
    got = [r["b"] for r in _one(spark, rows, "v double, ami double", b=relative_band("v", "ami"))]
    assert got == ["eli", "vli", "li", "mi", "hi", None]
