import json

import pytest
from conftest import assert_same, data_dir, duck_query
from pyspark.sql import functions as F

from tractscope.plans import landings
from tractscope.plans.reference_sql import reference_sql
from tractscope.sources.geojson import read_features
from tractscope.sources.survey_store import load_release, survey_parts
from tractscope.sources.tables import SCHEMAS


@pytest.mark.parametrize("base", ["sf0.01", "odd"])
def test_survey_store_matches_reference_sql(spark, base):
    df = landings.survey_store(spark, data_dir(base))
    assert_same(df, duck_query(data_dir(base), reference_sql("survey_store")), df.columns)


def _release(spark, year, states, value, areas=3):
    rows = [(f"{i:05d}", "n", "B25003_001", value, 1.0, year, "acs5", "tract", s) for s in states for i in range(areas)]
    return spark.createDataFrame(rows + rows[:1], SCHEMAS["acs_estimates"])


def test_a_release_replaces_only_its_own_part(spark, tmp_path):
    store, states = str(tmp_path / "store"), ["06", "6", "", " 06", "or", "OR"]
    for year in (2018, 2019):
        load_release(_release(spark, year, states, 1.0), store)
    files = lambda: {p for p in (tmp_path / "store").rglob("*.parquet")}
    before = files()
    for _ in range(2):                                                     # the same release again changes nothing
        load_release(_release(spark, 2019, [""], 2.0, areas=2), store)
        got = {(r.year, r.state): (r["n"], r.v) for r in
               survey_parts(spark, store).groupBy("year", "state").agg(F.count("*").alias("n"), F.max("estimate").alias("v")).collect()}
        assert got == {(y, s): (2, 2.0) if (y, s) == (2019, "") else (3, 1.0) for y in (2018, 2019) for s in states}
    untouched = {p for p in before if p.parent in {q.parent for q in before & files()}}
    assert len({p.parent for p in before - files()}) == 1 and untouched <= files()


def test_only_the_wanted_parts_are_read(spark, tmp_path):
    load_release(_release(spark, 2018, ["06", "41"], 1.0), str(tmp_path / "s"))
    wanted = survey_parts(spark, str(tmp_path / "s"), years=[2018], states=["41"])
    assert {r.state for r in wanted.collect()} == {"41"}
    assert len(spark.read.parquet(*wanted.inputFiles()).collect()) == 6
    assert "PartitionFilters: [isnotnull" in wanted._jdf.queryExecution().executedPlan().toString()


SQUARE = [[0.5, 0.0], [4.0, 0.0], [4.0, 4.0], [0.5, 0.0]]


def _lines(tmp_path, lines):
    (tmp_path / "shapes.txt").write_text("\n".join(x if isinstance(x, str) else json.dumps(x) for x in lines))
    return str(tmp_path / "shapes.txt")


def _feature(kind, coordinates, **properties):
    return {"type": "Feature", "properties": properties, "geometry": {"type": kind, "coordinates": coordinates}}


def test_broken_features_are_set_aside_with_their_text(spark, tmp_path):
    good = [_feature("MultiPolygon", [[SQUARE, SQUARE], [SQUARE]], GEOID="06000000001", name="x"),
            _feature("Polygon", [[[*p, 7.0] for p in SQUARE]], GEOID="06000000002")]
    bad = [json.dumps(good[0])[:80], "nonsense", "{}", "[]", _feature("Polygon", [SQUARE]), _feature("Point", [0.0, 1.0], GEOID="1"),
           _feature("Polygon", [], GEOID="1"), _feature("Polygon", [[[1.0]]], GEOID="1"), _feature("Polygon", "x", GEOID="1"),
           {"type": "Feature", "properties": {"GEOID": "1"}, "geometry": None}]
    shapes, broken = read_features(spark, _lines(tmp_path, [good[0], *bad, "", good[1]]), "GEOID")
    got = {r.GEOID: r for r in shapes.collect()}
    assert {g: (r.polygons, r.holes, len(r.rings)) for g, r in got.items()} == {"06000000001": (2, 1, 3), "06000000002": (1, 0, 1)}
    assert [[p.x, p.y] for p in got["06000000002"].rings[0]] == SQUARE
    assert sorted(r.text for r in broken.collect()) == sorted(x if isinstance(x, str) else json.dumps(x) for x in bad)


def test_lines_of_one_and_several_parts(spark, tmp_path):
    path = _lines(tmp_path, [_feature("LineString", SQUARE, id=7), _feature("MultiLineString", [SQUARE, SQUARE[:2]], id=8)])
    shapes, broken = read_features(spark, path, "id", "lines")
    assert {r.id: [len(p) for p in r.paths] for r in shapes.collect()} == {"7": [4], "8": [4, 2]} and broken.isEmpty()
