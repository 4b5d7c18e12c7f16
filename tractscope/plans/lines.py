"""Power-line overlay jobs: which tracts a line passes through, its length and its clipped course in each, the line nearest an outage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractscope.functions.columns import trimmed
from tractscope.operators import spatial as G
from tractscope.sources.tables import line_scan, zone_scan

DEFAULT_OWNER = "Sierra Crest Power"
CLIPPED = "line_id long, GEOID string, piece int, path array<struct<x: double, y: double>>, length_km double"


def owned_by(owner: str) -> F.Column:
    """Whether a line's ``Owner`` is ``owner``, ignoring case and outer white space."""
    return F.lower(trimmed("Owner")) == F.lower(trimmed(F.lit(owner)))


def owner_segments(lines: DataFrame, owner: str) -> DataFrame:
    """Segments (lon/lat) of one owner's lines.

    The lines are few bytes but much work, so they are dealt to as many tasks as a shuffle has, however small that makes them.
    """
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = lines.where(owned_by(owner)).repartition(tasks, "line_id")
    own = own.withColumn("paths", G.mercator_to_lonlat(F.col("paths")))
    return G.line_segments(own, "line_id", "paths")


def _candidates(spark: SparkSession, base: str, owner: str):
    zones = zone_scan(spark, base)
    index = G.GridIndex(zones)
    segs = owner_segments(line_scan(spark, base), owner)
    return zones, G.segment_candidates(segs, index)


def line_tract_pairs(spark: SparkSession, base: str, owner: str = DEFAULT_OWNER) -> DataFrame:
    """(line_id, GEOID) for every tract a segment of the owner's lines crosses, touches or enters."""
    _, cand = _candidates(spark, base, owner)
    if cand is None:
        return spark.createDataFrame([], "line_id long, GEOID string")
    hit = F.expr(f"{G.segment_touches_sql('z.rings')} OR {G.inside_sql('ax', 'ay', 'z.rings')}")
    return cand.where(hit).select("line_id", F.col("zkey").alias("GEOID")).distinct()


def _piece_length_sql(rings: str) -> str:
    ts = G.crossing_params_sql(rings)
    mx = "(ax + (pc.t0 + pc.t1) / 2 * (bx - ax))"
    my = "(ay + (pc.t0 + pc.t1) / 2 * (by - ay))"
    x0, y0 = "(ax + pc.t0 * (bx - ax))", "(ay + pc.t0 * (by - ay))"
    x1, y1 = "(ax + pc.t1 * (bx - ax))", "(ay + pc.t1 * (by - ay))"
    hav = (f"2 * {G.EARTH_RADIUS_M} * asin(least(1D, sqrt(pow(sin(radians({y1} - {y0}) / 2), 2) + "
           f"cos(radians({y0})) * cos(radians({y1})) * pow(sin(radians({x1} - {x0}) / 2), 2))))")
    pieces = (f"transform(sequence(0, size(_ts) - 2), k -> named_struct('t0', _ts[k], 't1', _ts[k + 1]))")
    return (f"aggregate({pieces}, 0D, (acc, pc) -> acc + IF({G.inside_sql(mx, my, rings)}, {hav}, 0D))",
            ts)


def line_length_by_tract(spark: SparkSession, base: str, owner: str = DEFAULT_OWNER) -> DataFrame:
    """Kilometres of the owner's lines inside each tract (0 where none), cutting segments at ring edges."""
    zones, cand = _candidates(spark, base, owner)
    all_tracts = zones.select("GEOID")
    if cand is None:
        return all_tracts.select("GEOID", F.lit(0.0).alias("line_km"))
    length_sql, ts_sql = _piece_length_sql("z.rings")
    pieces = cand.withColumn("_ts", F.expr(ts_sql)).withColumn("_m", F.expr(length_sql))
    per = pieces.groupBy(F.col("zkey").alias("GEOID")).agg((F.sum("_m") / 1000.0).alias("km"))
    return all_tracts.join(per, "GEOID", "left").select("GEOID", F.coalesce(F.col("km"), F.lit(0.0)).alias("line_km"))


def stretches_inside(candidates: DataFrame) -> DataFrame:
    """One row per segment and unbroken stretch of it inside a tract.

    ``joins`` tells that the stretch goes on from the end of the segment before.
    """
    # where a vertex lies on a border, rounding puts the crossing a hair beside it: a stretch of that length is none
    inner = (candidates
             .withColumn("_ts", F.array_distinct(F.transform(F.expr(G.crossing_params_sql("z.rings")), lambda t: F.round(t, 12))))
             .select("line_id", F.col("zkey").alias("GEOID"), "path", "seq", "ax", "ay", "bx", "by",
                     F.explode(F.expr(G.inside_stretches_sql("_ts", "z.rings"))).alias("s")))
    # at parameters 0 and 1 the stretch has the line's own vertices, not rounded copies of them
    at = lambda t, a, b: F.when(t == 0, F.col(a)).when(t == 1, F.col(b)).otherwise(F.col(a) + t * (F.col(b) - F.col(a)))
    point = lambda t: F.struct(at(t, "ax", "bx").alias("x"), at(t, "ay", "by").alias("y"))
    t0, t1 = F.col("s.t0"), F.col("s.t1")
    rows = inner.select("line_id", "GEOID", "path", "seq", t0.alias("t0"), t1.alias("t1"), point(t0).alias("a"), point(t1).alias("b"))
    along = Window.partitionBy("line_id", "GEOID").orderBy("path", "seq", "t0")
    before = lambda c: F.lag(c).over(along)
    joins = (F.col("t0") == 0) & (before("t1") == 1) & (before("path") == F.col("path")) & (before("seq") == F.col("seq") - 1)
    return rows.withColumn("joins", F.coalesce(joins, F.lit(False)))


def clip_lines(spark: SparkSession, base: str, owner: str = DEFAULT_OWNER) -> DataFrame:
    """The owner's lines cut at tract borders: each unbroken stretch inside a tract as a path of its own.

    One row per line, tract and piece with its points and great-circle length. Pieces are numbered
    along the line; where a line only touches the border, its piece goes on.
    """
    # a vertex that is repeated in a row adds nothing to a line's course
    segments = owner_segments(line_scan(spark, base), owner).where("ax <> bx OR ay <> by")
    segments = segments.withColumn("seq", F.row_number().over(Window.partitionBy("line_id", "path").orderBy("step")))
    cand = G.segment_candidates(segments, G.GridIndex(zone_scan(spark, base)))
    if cand is None:
        return spark.createDataFrame([], CLIPPED)
    along = Window.partitionBy("line_id", "GEOID").orderBy("path", "seq", "t0")
    parts = stretches_inside(cand).withColumn("piece", F.sum(F.when(F.col("joins"), 0).otherwise(1)).over(along).cast("int"))
    km = G.haversine_m(F.col("a.x"), F.col("a.y"), F.col("b.x"), F.col("b.y")) / 1000.0
    parts = parts.groupBy("line_id", "GEOID", "piece").agg(
        F.array_sort(F.collect_list(F.struct("path", "seq", "a", "b"))).alias("p"), F.sum(km).alias("length_km"))
    points = F.concat(F.array(F.col("p")[0]["a"]), F.transform("p", lambda s: s["b"]))
    return parts.select("line_id", "GEOID", "piece", points.alias("path"), "length_km")


def area_event_lines(spark: SparkSession, base: str, owner: str = DEFAULT_OWNER) -> DataFrame:
    """The flagship per-tract event table with the owner's line kilometres inside each tract.

    Joins the clipped line length to the outage rollup, so line exposure can sit
    beside the demographic covariates; the NULL-tract group gets NULL.
    """
    from tractscope.plans.flagship import FLAGSHIP_COLUMNS, flagship
    km = line_length_by_tract(spark, base, owner)
    return flagship(spark, base).select(*FLAGSHIP_COLUMNS).join(km, "GEOID", "left")
