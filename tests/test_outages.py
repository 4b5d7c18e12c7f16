import pytest
from conftest import assert_same, data_dir, duck_query
from pyspark.sql import functions as F

from tractscope.plans import flagship, hot_spots, outages
from tractscope.plans.reference_sql import reference_sql

JOBS = {
    "clean_outage_extract": outages.clean_outage_extract,
    "geocode_outages": outages.geocode_outages,
    "outage_quality_report": outages.outage_quality_report,
    "outage_cause_mix": outages.outage_cause_mix,
    "area_event_table": flagship.area_event_table_job,
    "split_model_tables": flagship.split_model_tables,
    "model_frames": flagship.model_frames,
    "tracts_without_outages": flagship.tracts_without_outages,
    "incomplete_area_rows": flagship.incomplete_area_rows,
    "outage_hot_spots": hot_spots.outage_hot_spots,
}


@pytest.mark.parametrize("base", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", list(JOBS))
def test_outage_jobs_match_reference_sql(spark, base, name):
    b = data_dir(base)
    df = JOBS[name](spark, b)
    assert_same(df, duck_query(b, reference_sql(name)), df.columns)


def test_geocode_without_broadcast_matches(spark):
    b = data_dir("sf0.01")
    a = outages.geocode_outages(spark, b, broadcast_bytes=0)
    assert_same(a, duck_query(b, reference_sql("geocode_outages")), a.columns)


def test_point_in_polygon_edge_cases(spark):
    from tractscope.operators.spatial import point_in_polygon_join
    sq = lambda x0, y0, s: [[{"x": x0, "y": y0}, {"x": x0 + s, "y": y0}, {"x": x0 + s, "y": y0 + s},
                             {"x": x0, "y": y0 + s}, {"x": x0, "y": y0}]]
    ring_with_hole = sq(0.0, 0.0, 4.0) + sq(1.0, 1.0, 2.0)
    zones = spark.createDataFrame(
        [("A", ring_with_hole), ("B", sq(4.0, 0.0, 4.0)), ("C", sq(1.0, 1.0, 2.0))],
        "GEOID string, rings array<array<struct<x:double,y:double>>>")
    pts = spark.createDataFrame(
        [(1, 0.5, 0.5), (2, 2.0, 2.0), (3, 9.0, 9.0), (4, 4.0, 2.0), (5, None, None), (6, 4.0, 0.0)],
        "id long, longitude double, latitude double")
    want = [(1, "A"), (2, "C"), (3, None), (4, "A"), (4, "B"), (5, None), (6, "A"), (6, "B")]
    # inside; in A's hole (so in enclave C); outside; on the shared edge; null point; shared corner
    assert sorted((r.id, r.GEOID) for r in point_in_polygon_join(pts, zones).collect()) == want
    # Above the broadcast bound, keyed points probe all grid levels in one join of narrow rows.
    keyed = point_in_polygon_join(pts, zones, point_key="id", broadcast_bytes=0, base=0.5)
    assert "_lv" in keyed._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.id, r.GEOID) for r in keyed.collect()) == want


def test_far_islands_make_no_candidates_of_what_lies_between(spark):
    from tractscope.operators.spatial import GridIndex, point_in_polygon_join
    sq = lambda x, y, s: [(x, y), (x + s, y), (x + s, y + s), (x, y + s), (x, y)]
    # twenty tracts, each with an island far to the north; the first has a hole, and its row is there twice
    rows = [(f"t{i:02d}", [sq(float(i), 0.0, 1.0), sq(float(i), 100.0, 0.25)] + ([sq(0.25, 0.25, 0.5)] if i == 0 else [])) for i in range(20)]
    zones = spark.createDataFrame(rows + rows[:1], "GEOID string, rings array<array<struct<x:double,y:double>>>")
    cells = GridIndex(zones).cells().where("cx = floor(10.5 / cell) AND cy = floor(50.5 / cell)")
    assert cells.count() == 0
    pts = spark.createDataFrame([(1, 10.5, 50.5), (2, 0.5, 0.5), (3, 0.25, 0.5), (4, 0.1, 0.1), (5, 7.2, 100.1), (6, 3.0, 0.5), (6, 3.0, 0.5)],
                                "id long, longitude double, latitude double")
    want = [(1, None), (2, None), (3, "t00"), (4, "t00"), (5, "t07"), (6, "t02"), (6, "t02"), (6, "t03"), (6, "t03")]
    for how in ({}, {"point_key": "id", "broadcast_bytes": 0}):
        assert sorted(((r.id, r.GEOID) for r in point_in_polygon_join(pts, zones, **how).collect())) == want


def test_split_sizes(spark):
    df = flagship.split_model_tables(spark, data_dir("sf0.01"))
    n = df.count()
    assert df.where(F.col("split") == "test").count() == int(0.2 * n)


def test_cause_mix_shares_sum_to_one_per_tract(spark):
    # Made-up geocoded rows: a NULL tract, a NULL cause and a tract split over two causes.
    rows = [(1, "a", "wind"), (2, "a", "wind"), (3, "a", None), (4, None, "tree"), (5, "b", "tree")]
    df = spark.createDataFrame(rows, "outage_id long, GEOID string, cause string")
    got = {(r.GEOID, r.cause): (r.n_outages, r.tract_outages, r.share) for r in outages.cause_mix(df).collect()}
    assert got == {("a", "wind"): (2, 3, 2 / 3), ("a", None): (1, 3, 1 / 3), (None, "tree"): (1, 1, 1.0),
                   ("b", "tree"): (1, 1, 1.0)}
