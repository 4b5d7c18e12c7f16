"""Planar spatial joins on nested-array geometry.

Polygons are ``rings: array<array<struct<x,y>>>`` (closed rings, even-odd rule,
so holes and island parts need no special casing); lines are ``paths`` of the
same type.  Spark has no spatial predicate, so a bare predicate join would be a
nested loop.  Instead the rings of the zones are indexed on a multi-level square grid: each
ring is assigned the smallest level whose cell is at least as large as its bounding box, so it
covers at most 2 x 2 cells and shares them only with rings of about its size, however
dense these lie.  A zone's far islands so don't make it a candidate for all that lies between.
A point probes one cell per level.  The probe is an equi-join on the cell key; exact edge
tests run on the few candidates with higher-order functions, all JVM-side.

The zone index is dimension-sized (tracts, not events).  When its estimated
size is under ``broadcast_bytes`` it is broadcast, so the event side never
shuffles and a tract holding a third of all events costs no skew; above that
keyed points send narrow probe rows through one shuffled join for all grid
levels, whose skewed partitions AQE's skew-join handling splits.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
#: Zones smaller than this level's cell share its cells.
LOWEST_LEVEL = -6
EARTH_RADIUS_M = 6371008.8          # mean Earth radius for great-circle lengths
WEB_MERCATOR_R = 6378137.0          # sphere radius of the Web Mercator projection

_ALL_X = "flatten(transform(rings, r -> transform(r, p -> p.x)))"
_ALL_Y = "flatten(transform(rings, r -> transform(r, p -> p.y)))"

# Edge index list of a ring: 0 .. size - 2 (empty for degenerate rings).
_EDGES = "filter(sequence(0, greatest(size(r) - 2, 0)), i -> i < size(r) - 1)"


def on_boundary_sql(px: str, py: str, rings: str) -> str:
    """SQL: the point lies exactly on some ring edge or vertex."""
    return (f"exists({rings}, r -> exists({_EDGES}, i -> "
            f"(r[i+1].x - r[i].x) * ({py} - r[i].y) - (r[i+1].y - r[i].y) * ({px} - r[i].x) = 0 "
            f"AND {px} BETWEEN least(r[i].x, r[i+1].x) AND greatest(r[i].x, r[i+1].x) "
            f"AND {py} BETWEEN least(r[i].y, r[i+1].y) AND greatest(r[i].y, r[i+1].y)))")


def crossings_sql(px: str, py: str, rings: str) -> str:
    """SQL: number of ring edges a ray from the point towards +x crosses (even-odd rule)."""
    return (f"aggregate({rings}, 0, (acc, r) -> acc + size(filter({_EDGES}, i -> "
            f"((r[i].y > {py}) <> (r[i+1].y > {py})) AND "
            f"{px} < try_divide((r[i+1].x - r[i].x) * ({py} - r[i].y), r[i+1].y - r[i].y) + r[i].x)))")


def edges_sql(rings: str) -> str:
    """SQL: the edges ``{ax, ay, bx, by}`` of all rings in one array."""
    return (f"flatten(transform({rings}, r -> transform({_EDGES}, i -> "
            f"named_struct('ax', r[i].x, 'ay', r[i].y, 'bx', r[i+1].x, 'by', r[i+1].y))))")


def side_sql(px: str, py: str, edges: str) -> str:
    """SQL: 2 if the point lies on one of the edges, else 1 if it is inside (even-odd), else 0.

    One pass over the edges, with the parity of those crossed by a ray towards +x. Edges
    wholly above or below the point change neither.
    """
    return (f"aggregate({edges}, 0, (acc, e) -> CASE "
            f"WHEN acc = 2 OR (e.ay > {py} AND e.by > {py}) OR (e.ay < {py} AND e.by < {py}) THEN acc "
            f"WHEN (e.bx - e.ax) * ({py} - e.ay) - (e.by - e.ay) * ({px} - e.ax) = 0 "
            f"AND {px} BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx) "
            f"AND {py} BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by) THEN 2 "
            f"WHEN ((e.ay > {py}) <> (e.by > {py})) AND "
            f"{px} < try_divide((e.bx - e.ax) * ({py} - e.ay), e.by - e.ay) + e.ax THEN 1 - acc ELSE acc END)")


def inside_sql(px: str, py: str, rings: str) -> str:
    """SQL: the point is inside by the even-odd rule (boundary not included)."""
    return f"({crossings_sql(px, py, rings)} % 2 = 1)"


def with_bounds(zones: DataFrame, geom: str = "rings") -> DataFrame:
    """Add the bounding box ``xmin, xmax, ymin, ymax`` of the geometry column."""
    xs = _ALL_X.replace("rings", geom)
    ys = _ALL_Y.replace("rings", geom)
    return zones.withColumns({
        "xmin": F.expr(f"array_min({xs})"), "xmax": F.expr(f"array_max({xs})"),
        "ymin": F.expr(f"array_min({ys})"), "ymax": F.expr(f"array_max({ys})"),
    })


#: Closed rings can be tested one by one; a zone with an open one stays whole.
_PARTS = ("IF(forall(rings, r -> size(r) > 0 AND r[0] = element_at(r, -1)), transform(rings, r -> array(r)), array(rings))")


class GridIndex:
    """Multi-level grid over the bounding boxes of the zones' rings.

    ``base`` is the level-0 cell side and ``factor`` the growth per level; rings
    pick the smallest level whose cell side is at least their box size. Levels below 0
    hold the rings that are smaller than most.
    """

    def __init__(self, zones: DataFrame, key: str = "GEOID", factor: float = 4.0,
                 base: float | None = None, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES):
        self.key = key
        self.factor = factor
        self.zones = zones.select(F.col(key).alias("key"), "rings", F.xxhash64("rings").alias("id")).distinct()
        z = with_bounds(self.zones.select("key", "id", F.posexplode(F.expr(_PARTS)).alias("part", "rings"))).where(F.col("xmin").isNotNull())
        z = z.withColumn("_size", F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin")))
        stats = z.agg(F.percentile_approx("_size", 0.5).alias("med"),
                      F.sum(F.expr("size(flatten(rings))")).alias("verts"), F.count("*").alias("n")).first()
        med = stats["med"] or 0.0
        self.base = float(base) if base else (med if med > 0 else 1.0)
        lvl = F.when(F.col("_size") <= F.lit(self.cell_size(LOWEST_LEVEL)), F.lit(LOWEST_LEVEL)).otherwise(
            F.ceil(F.log(F.col("_size") / F.lit(self.base)) / F.lit(math.log(factor))).cast("int"))
        z = z.withColumn("level", lvl).withColumn("cell", F.lit(self.base) * F.pow(F.lit(factor), F.col("level")))
        self.parts = z
        self.levels = [r["level"] for r in z.select("level").distinct().orderBy("level").collect()] if stats["n"] else []
        # Each ring covers at most 4 cells; estimate the broadcast payload from its edges.
        self.estimated_bytes = int(4 * (16 * (stats["verts"] or 0) + 96 * (stats["n"] or 0)))
        self.broadcast = self.estimated_bytes <= broadcast_bytes

    def cell_size(self, level: int) -> float:
        return self.base * self.factor ** level

    def cells(self, lowest: int = LOWEST_LEVEL) -> DataFrame:
        """One row per (level, cell, ring) that the ring's box touches; ``lowest`` takes the rings of all levels below it."""
        c = F.col("cell")
        return (self.parts.withColumns({"cell": F.greatest("cell", F.lit(self.cell_size(lowest))), "level": F.greatest("level", F.lit(lowest))})
                .withColumn("cx", F.explode(F.sequence(F.floor(F.col("xmin") / c), F.floor(F.col("xmax") / c))))
                .withColumn("cy", F.explode(F.sequence(F.floor(F.col("ymin") / c), F.floor(F.col("ymax") / c)))))

    def _cell_table(self, level: int) -> DataFrame:
        return (self.cells().where(F.col("level") == level)
                .groupBy("cx", "cy")
                .agg(F.collect_list(F.struct("key", "id", "part", "xmin", "xmax", "ymin", "ymax",
                                             F.expr(edges_sql("rings")).alias("edges"))).alias("_rings")))

    def level_table(self, level: int) -> DataFrame:
        """Cell key to the array of its rings, for one level (hinted broadcast when small)."""
        t = getattr(self, "_kept", {}).get(level)
        if t is None:
            t = self._cell_table(level)
        return F.broadcast(t) if self.broadcast else t

    def persist(self) -> "GridIndex":
        """Keep the per-level cell tables in executor storage for jobs that probe many times."""
        self._kept = {lv: self._cell_table(lv).persist() for lv in self.levels}
        return self

    def unpersist(self) -> None:
        for t in getattr(self, "_kept", {}).values():
            t.unpersist()
        self._kept = {}

    def covering(self, points: DataFrame, x: str, y: str) -> DataFrame:
        """Add ``_keys``: the keys of all zones that cover the point."""
        df = points
        for lv in self.levels:
            s = F.lit(self.cell_size(lv))
            t = self.level_table(lv).withColumnsRenamed({"cx": "_cx", "cy": "_cy"})
            # the geometry goes before the next level, only what was found is carried on
            df = (df.withColumns({"_cx": F.floor(F.col(x) / s), "_cy": F.floor(F.col(y) / s)}).join(t, ["_cx", "_cy"], "left")
                  .withColumn(f"_in{lv}", _rings_around(x, y)).drop("_cx", "_cy", "_rings"))
        if not self.levels:
            return df.withColumn("_keys", F.lit(None).cast("array<string>"))
        found = F.flatten(F.array_compact(F.array(*[f"_in{lv}" for lv in self.levels])))
        covers = "filter(_in, a -> a.side = 2 OR size(filter(_in, b -> b.key <=> a.key AND b.id = a.id)) % 2 = 1)"
        return (df.withColumn("_in", found).drop(*[f"_in{lv}" for lv in self.levels])
                .withColumn("_keys", F.array_distinct(F.expr(f"transform({covers}, a -> a.key)"))).drop("_in"))


def _rings_around(x: str, y: str) -> Column:
    """The rings of ``_rings`` that hold the point, and on which ``side`` of them it lies (:func:`side_sql`)."""
    boxed = f"filter(_rings, z -> {x} BETWEEN z.xmin AND z.xmax AND {y} BETWEEN z.ymin AND z.ymax)"
    sides = f"transform({boxed}, z -> named_struct('key', z.key, 'id', z.id, 'part', z.part, 'side', {side_sql(x, y, 'z.edges')}))"
    return F.expr(f"filter({sides}, z -> z.side > 0)")


def point_in_polygon_join(points: DataFrame, zones: DataFrame, x: str = "longitude", y: str = "latitude",
                          key: str = "GEOID", index: GridIndex | None = None, point_key: str | None = None,
                          **grid_args) -> DataFrame:
    """Left join points to every zone that covers them (inside or on an edge).

    A point on an edge shared by two zones gets both; a point in no zone, or
    with a NULL coordinate, keeps one row with a NULL key.  No shuffle of the
    point side when the index is broadcast.  Above the broadcast bound, a
    ``point_key`` (one location per key value) lets only narrow probe rows
    go through the zone join, so the full point rows shuffle once, for the
    final join, instead of once per grid level.
    """
    idx = index if index is not None else GridIndex(zones, key=key, **grid_args)
    if not idx.broadcast and point_key is not None and len(idx.levels) > 1:
        return _keyed_join(points, idx, x, y, key, point_key)
    return idx.covering(points, x, y).withColumn(key, F.explode_outer("_keys")).drop("_keys")


def _keyed_join(points: DataFrame, idx: GridIndex, x: str, y: str, key: str, point_key: str) -> DataFrame:
    """Probe every grid level in one equi-join of narrow rows, then attach the matches by ``point_key``."""
    cells = F.array(*[F.struct(F.lit(lv).alias("_lv"),
                               F.floor(F.col("_x") / F.lit(idx.cell_size(lv))).alias("_cx"),
                               F.floor(F.col("_y") / F.lit(idx.cell_size(lv))).alias("_cy")) for lv in idx.levels])
    probes = (points.select(F.col(point_key).alias("_pk"), F.col(x).alias("_x"), F.col(y).alias("_y"))
              .where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
              .select("_pk", "_x", "_y", F.explode(cells).alias("_c"))
              .select("_pk", "_x", "_y", "_c._lv", "_c._cx", "_c._cy"))
    tables = [idx.level_table(lv).select(F.lit(lv).alias("_lv"), F.col("cx").alias("_cx"),
                                         F.col("cy").alias("_cy"), "_rings")
              for lv in idx.levels]
    table = tables[0]
    for t in tables[1:]:
        table = table.unionByName(t)
    matches = (probes.join(table, ["_lv", "_cx", "_cy"])
               .select("_pk", F.inline(_rings_around("_x", "_y"))).distinct()
               .groupBy("_pk", "key", "id").agg(F.max("side").alias("side"), F.count(F.lit(1)).alias("n"))
               .where("side = 2 OR n % 2 = 1").select("_pk", F.col("key").alias(key)).distinct())
    return points.join(matches, points[point_key].eqNullSafe(matches["_pk"]), "left").drop("_pk")


def mercator_to_lonlat(paths: Column) -> Column:
    """Web Mercator metres to lon/lat degrees on its sphere (no datum shift)."""
    r = WEB_MERCATOR_R
    return F.transform(paths, lambda p: F.transform(p, lambda v: F.struct(
        F.degrees(v["x"] / F.lit(r)).alias("x"),
        F.degrees(F.atan(F.sinh(v["y"] / F.lit(r)))).alias("y"))))


def line_segments(lines: DataFrame, key: str = "line_id", paths: str = "paths") -> DataFrame:
    """One row per segment ``(key, path, step, ax, ay, bx, by)`` joining consecutive path vertices.

    ``path`` and ``step`` number it, so a stretch that a line runs twice is two segments.
    """
    p = lines.select(key, F.posexplode(paths).alias("path", "_p"))
    s = p.select(key, "path", F.posexplode(F.expr("filter(sequence(0, greatest(size(_p) - 2, 0)), i -> i < size(_p) - 1)"))
                 .alias("_i", "_j"), "_p")
    return s.select(key, "path", F.col("_j").alias("step"), F.col("_p")[F.col("_j")]["x"].alias("ax"), F.col("_p")[F.col("_j")]["y"].alias("ay"),
                    F.col("_p")[F.col("_j") + 1]["x"].alias("bx"), F.col("_p")[F.col("_j") + 1]["y"].alias("by"))


def segment_candidates(segments: DataFrame, index: GridIndex) -> DataFrame:
    """Distinct ``(segment, zone)`` pairs that may meet, via the grid index: their boxes do, in a cell that the segment runs through.

    The pairs are found and de-duplicated without the zones' rings, which join them last.
    """
    slope = F.try_divide(F.col("by") - F.col("ay"), F.col("bx") - F.col("ax"))
    out = []
    for lv in sorted({max(lv, 0) for lv in index.levels}):  # a long segment runs through too many smaller cells
        s = F.lit(index.cell_size(lv))
        at = lambda column: F.col("ay") + slope * (F.greatest(F.least("ax", "bx"), F.least(F.greatest("ax", "bx"), column * s)) - F.col("ax"))
        low, high = F.least("ay", "by"), F.greatest("ay", "by")
        # where the segment enters and leaves a column of cells; a hair more, since rounding may put it beside the border
        ends, hair = (F.coalesce(at(F.col("cx")), low), F.coalesce(at(F.col("cx") + 1), high)), s * 1e-6
        rows = F.sequence(F.floor(F.greatest(low, F.least(*ends) - hair) / s), F.floor(F.least(high, F.greatest(*ends) + hair) / s))
        e = (segments.withColumn("cx", F.explode(F.sequence(F.floor(F.least("ax", "bx") / s), F.floor(F.greatest("ax", "bx") / s))))
             .withColumn("cy", F.explode(rows)))
        t = index.cells(lowest=0).where(F.col("level") == lv).select("cx", "cy", F.col("key").alias("zkey"), "id", "xmin", "xmax", "ymin", "ymax")
        out.append(e.join(F.broadcast(t) if index.broadcast else t, ["cx", "cy"])
                   .where("least(ax, bx) <= xmax AND greatest(ax, bx) >= xmin AND least(ay, by) <= ymax AND greatest(ay, by) >= ymin")
                   .select(*segments.columns, "zkey", "id"))
    if not out:
        return None
    rings = index.zones.select(F.col("key").alias("zkey"), "id", F.struct("rings").alias("z"))
    return reduce(DataFrame.unionByName, out).distinct().join(F.broadcast(rings) if index.broadcast else rings, ["zkey", "id"]).drop("id")


def segment_touches_sql(rings: str) -> str:
    """SQL: the segment (ax,ay)-(bx,by) meets some ring edge (crossing, touching or overlapping)."""
    o = lambda px, py, qx, qy, rx, ry: f"sign(({qx} - {px}) * ({ry} - {py}) - ({qy} - {py}) * ({rx} - {px}))"
    on = lambda px, py, qx, qy, rx, ry: (f"({rx} BETWEEN least({px}, {qx}) AND greatest({px}, {qx}) AND "
                                         f"{ry} BETWEEN least({py}, {qy}) AND greatest({py}, {qy}))")
    p, q = ("ax", "ay"), ("bx", "by")
    a, b = ("r[i].x", "r[i].y"), ("r[i+1].x", "r[i+1].y")
    o1, o2 = o(*p, *q, *a), o(*p, *q, *b)
    o3, o4 = o(*a, *b, *p), o(*a, *b, *q)
    cond = (f"(({o1} * {o2} < 0 AND {o3} * {o4} < 0) "
            f"OR ({o1} = 0 AND {on(*p, *q, *a)}) OR ({o2} = 0 AND {on(*p, *q, *b)}) "
            f"OR ({o3} = 0 AND {on(*a, *b, *p)}) OR ({o4} = 0 AND {on(*a, *b, *q)}))")
    return f"exists({rings}, r -> exists({_EDGES}, i -> {cond}))"


def crossing_params_sql(rings: str) -> str:
    """SQL: sorted distinct parameters t in (0, 1) where the segment crosses ring edges, with 0 and 1."""
    # Segment P + t (Q - P) against edge A + u (B - A).
    den = "((bx - ax) * (r[i+1].y - r[i].y) - (by - ay) * (r[i+1].x - r[i].x))"
    t = f"try_divide((r[i].x - ax) * (r[i+1].y - r[i].y) - (r[i].y - ay) * (r[i+1].x - r[i].x), {den})"
    u = f"try_divide((r[i].x - ax) * (by - ay) - (r[i].y - ay) * (bx - ax), {den})"
    # most edges lie beside the segment, which their ends tell at once; a hair more, since rounding may put a touch beside the border
    beside = " OR ".join(f"(r[i].{c} {less} s.{end} AND r[i+1].{c} {less} s.{end})"
                         for c, less, end in [("x", "<", "x0"), ("x", ">", "x1"), ("y", "<", "y0"), ("y", ">", "y1")])
    ts = (f"flatten(transform({rings}, r -> transform(filter({_EDGES}, i -> NOT ({beside}) AND {den} <> 0 "
          f"AND {t} > 0 AND {t} < 1 AND {u} >= 0 AND {u} <= 1), i -> {t})))")
    box = ("named_struct('x0', least(ax, bx) - 1e-9, 'x1', greatest(ax, bx) + 1e-9, "
           "'y0', least(ay, by) - 1e-9, 'y1', greatest(ay, by) + 1e-9)")
    return f"array_sort(array_distinct(concat(array(0D), flatten(transform(array({box}), s -> {ts})), array(1D))))"


def inside_stretches_sql(ts: str, rings: str) -> str:
    """SQL: the longest stretches ``{t0, t1}`` of the segment inside the rings, given its crossing parameters ``ts``.

    Neighbouring parts that are both inside count as one: the segment only touched the border between them.
    """
    mid = f"({ts}[k] + {ts}[k + 1]) / 2"
    parts = (f"transform(sequence(0, size({ts}) - 2), k -> named_struct('t0', {ts}[k], 't1', {ts}[k + 1], "
             f"'x', ax + {mid} * (bx - ax), 'y', ay + {mid} * (by - ay)))")
    grown = ("CASE WHEN size(acc) > 0 AND element_at(acc, -1).t1 = s.t0 "
             "THEN concat(slice(acc, 1, size(acc) - 1), array(struct(element_at(acc, -1).t0 AS t0, s.t1 AS t1))) "
             "ELSE concat(acc, array(struct(s.t0 AS t0, s.t1 AS t1))) END")
    return (f"aggregate(filter({parts}, s -> {inside_sql('s.x', 's.y', rings)}), CAST(array() AS array<struct<t0: double, t1: double>>), "
            f"(acc, s) -> {grown})")


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two lon/lat points on a sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
