import math

import duckdb
from conftest import data_dir
from pyspark.sql import functions as F

from tractscope.plans import lines

R_MERC = 6378137.0
R_EARTH = 6371008.8


def _lonlat(p):
    return math.degrees(p["x"] / R_MERC), math.degrees(math.atan(math.sinh(p["y"] / R_MERC)))


def _orient(p, q, r):
    v = (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])
    return (v > 0) - (v < 0)


def _on(p, q, r):
    return min(p[0], q[0]) <= r[0] <= max(p[0], q[0]) and min(p[1], q[1]) <= r[1] <= max(p[1], q[1])


def _meets(p, q, a, b):
    o1, o2, o3, o4 = _orient(p, q, a), _orient(p, q, b), _orient(a, b, p), _orient(a, b, q)
    if o1 * o2 < 0 and o3 * o4 < 0:
        return True
    return ((o1 == 0 and _on(p, q, a)) or (o2 == 0 and _on(p, q, b)) or (o3 == 0 and _on(a, b, p))
            or (o4 == 0 and _on(a, b, q)))


def _inside(pt, rings):
    c = 0
    for r in rings:
        for i in range(len(r) - 1):
            a, b = r[i], r[i + 1]
            if (a[1] > pt[1]) != (b[1] > pt[1]) and pt[0] < (b[0] - a[0]) * (pt[1] - a[1]) / (b[1] - a[1]) + a[0]:
                c += 1
    return c % 2 == 1


def _load(base):
    con = duckdb.connect()
    tr = con.execute(f"SELECT GEOID, rings FROM '{base}/tract_shapes.parquet'").fetchall()
    ln = con.execute(f"SELECT line_id, Owner, paths FROM '{base}/power_lines.parquet'").fetchall()
    tracts = {g: [[(p["x"], p["y"]) for p in r] for r in rings] for g, rings in tr}
    segs = []
    for lid, owner, paths in ln:
        if owner is None or owner.strip().lower() != "sierra crest power" or not paths:
            continue
        for path in paths:
            pts = [_lonlat(p) for p in path]
            segs += [(lid, pts[i], pts[i + 1]) for i in range(len(pts) - 1)]
    return tracts, segs


def test_line_tract_pairs_brute_force(spark):
    base = data_dir("sf0.01")
    tracts, segs = _load(base)
    want = set()
    for lid, p, q in segs:
        for g, rings in tracts.items():
            if any(_meets(p, q, r[i], r[i + 1]) for r in rings for i in range(len(r) - 1)) or _inside(p, rings):
                want.add((lid, g))
    got = {(r.line_id, r.GEOID) for r in lines.line_tract_pairs(spark, base).collect()}
    assert got == want


def _hav(a, b):
    p1, p2 = math.radians(a[1]), math.radians(b[1])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[0] - a[0]) / 2) ** 2
    return 2 * R_EARTH * math.asin(min(1.0, math.sqrt(h)))


def test_line_length_brute_force(spark):
    base = data_dir("sf0.01")
    tracts, segs = _load(base)
    want = {g: 0.0 for g in tracts}
    for lid, p, q in segs:
        for g, rings in tracts.items():
            ts = {0.0, 1.0}
            for r in rings:
                for i in range(len(r) - 1):
                    a, b = r[i], r[i + 1]
                    den = (q[0] - p[0]) * (b[1] - a[1]) - (q[1] - p[1]) * (b[0] - a[0])
                    if den == 0:
                        continue
                    t = ((a[0] - p[0]) * (b[1] - a[1]) - (a[1] - p[1]) * (b[0] - a[0])) / den
                    u = ((a[0] - p[0]) * (q[1] - p[1]) - (a[1] - p[1]) * (q[0] - p[0])) / den
                    if 0 < t < 1 and 0 <= u <= 1:
                        ts.add(t)
            ts = sorted(ts)
            for t0, t1 in zip(ts, ts[1:]):
                tm = (t0 + t1) / 2
                mid = (p[0] + tm * (q[0] - p[0]), p[1] + tm * (q[1] - p[1]))
                if _inside(mid, rings):
                    a = (p[0] + t0 * (q[0] - p[0]), p[1] + t0 * (q[1] - p[1]))
                    b = (p[0] + t1 * (q[0] - p[0]), p[1] + t1 * (q[1] - p[1]))
                    want[g] += _hav(a, b) / 1000
    got = {r.GEOID: r.line_km for r in lines.line_length_by_tract(spark, base).collect()}
    assert set(got) == set(want)
    for g in want:
        assert math.isclose(got[g], want[g], rel_tol=1e-9, abs_tol=1e-9), (g, got[g], want[g])


SQUARE = [[(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)], [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 2.0), (1.0, 1.0)]]


def _mercator(p):
    return {"x": math.radians(p[0]) * R_MERC, "y": math.asinh(math.tan(math.radians(p[1]))) * R_MERC}


def _clipped(spark, tmp_path, lines_in):
    """Pieces of hand-made lines (id, owner, lon/lat paths) in one square tract with a hole."""
    zones = [("06000000001", 1.0, [[{"x": x, "y": y} for x, y in r] for r in SQUARE])]
    spark.createDataFrame(zones, "GEOID string, ALAND double, rings array<array<struct<x:double,y:double>>>") \
        .write.parquet(f"{tmp_path}/tract_shapes")
    rows = [(i, o, [[_mercator(p) for p in path] for path in paths] if paths is not None else None) for i, o, paths in lines_in]
    spark.createDataFrame(rows, "line_id long, Owner string, paths array<array<struct<x:double,y:double>>>") \
        .write.parquet(f"{tmp_path}/power_lines")
    out = {}
    for r in lines.clip_lines(spark, str(tmp_path)).orderBy("line_id", "piece").collect():
        out.setdefault(r.line_id, []).append([(round(q.x, 6), round(q.y, 6)) for q in r.path])
    return out


def test_clipped_lines_are_unbroken_stretches_in_line_order(spark, tmp_path):
    owner = "\tSierra Crest POWER\n"
    got = _clipped(spark, tmp_path, [
        (1, owner, [[(-1, 3), (3, 3), (3, 3), (3, 5), (3.5, 5), (3.5, 3)]]),         # leaves and comes back, one vertex twice
        (2, owner, [[(0.5, 1.5), (3, 1.5)], [(3, 0.5), (3, -1)]]),                   # through the hole, then a second path
        (3, owner, [[(2, 3), (4, 3.5), (2, 3.8)]]),                                  # touches the border from inside
        (4, owner, [[(5, 3), (4, 3.5), (5, 3.8)]]),                                  # touches it from outside
        (5, "another", [[(1, 3), (3, 3)]]), (6, None, [[(1, 3), (3, 3)]]), (7, owner, []), (8, owner, None)])
    assert got[1] == [[(0, 3), (3, 3), (3, 4)], [(3.5, 4), (3.5, 3)]]
    assert got[2] == [[(0.5, 1.5), (1, 1.5)], [(2, 1.5), (3, 1.5)], [(3, 0.5), (3, 0)]]
    assert got[3] == [[(2, 3), (4, 3.5), (2, 3.8)]]
    assert set(got) == {1, 2, 3}


def test_clipped_lengths_add_up_to_the_length_per_tract(spark):
    base = data_dir("sf0.01")
    want = {r.GEOID: r.line_km for r in lines.line_length_by_tract(spark, base).collect() if r.line_km > 0}
    got = {}
    for r in lines.clip_lines(spark, base).collect():
        got[r.GEOID] = got.get(r.GEOID, 0.0) + r.length_km
        along = sum(_hav((a.x, a.y), (b.x, b.y)) for a, b in zip(r.path, r.path[1:])) / 1000
        assert math.isclose(along, r.length_km, rel_tol=1e-9)
        assert all(a != b for a, b in zip(r.path, r.path[1:]))
    assert set(got) == set(want) and all(math.isclose(got[g], want[g], rel_tol=1e-9) for g in want)


def test_area_event_lines_joins_lengths_to_every_flagship_row(spark):
    from tractscope.plans.flagship import area_event_table_job
    base = data_dir("sf0.01")
    joined = {r.GEOID: r.line_km for r in lines.area_event_lines(spark, base).collect()}
    table = [r.GEOID for r in area_event_table_job(spark, base).collect()]
    km = {r.GEOID: r.line_km for r in lines.line_length_by_tract(spark, base).collect()}
    assert sorted(joined, key=str) == sorted(table, key=str)
    assert all(joined[g] == km.get(g) for g in joined)


def test_a_slanting_segment_meets_only_tracts_along_its_course(spark):
    from tractscope.operators.spatial import GridIndex, segment_candidates
    sq = lambda x, y: [[(x, y), (x + 1.0, y), (x + 1.0, y + 1.0), (x, y + 1.0), (x, y)]]
    zones = spark.createDataFrame([(f"{i}-{j}", sq(float(i), float(j))) for i in range(12) for j in range(12)],
                                  "GEOID string, rings array<array<struct<x: double, y: double>>>")
    segments = spark.createDataFrame([(1, 0.3, 0.4, 11.3, 11.4)], "line_id long, ax double, ay double, bx double, by double")
    found = {r.zkey for r in segment_candidates(segments, GridIndex(zones)).collect()}
    assert {f"{i}-{i}" for i in range(12)} | {f"{i}-{i + 1}" for i in range(11)} <= found and len(found) < 72


def test_few_bytes_of_lines_are_dealt_to_many_tasks(spark):
    path = [[{"x": 0.0, "y": 0.0}, {"x": 10.0, "y": 5.0}, {"x": 20.0, "y": 0.0}]]
    rows = spark.createDataFrame([(i, "Owner", path) for i in range(200)], "line_id long, Owner string, paths array<array<struct<x: double, y: double>>>")
    segments = lines.owner_segments(rows.coalesce(1), "owner")
    assert segments.count() == 400
    assert segments.select(F.spark_partition_id()).distinct().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))
