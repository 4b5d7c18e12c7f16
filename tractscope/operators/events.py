"""Groups located outages that overlap in time and lie close together.

Three steps widen the groups, so that a dense place does not need every pair:
overlapping outages at one point form a run; overlapping runs in one grid cell
form an island, as a cell is small enough for all its points to be close; and
islands of nearby cells are linked where two of their runs overlap and lie
within the distance.  Linked islands are then joined into events.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractscope.operators.components import connected_components
from tractscope.session import scratch_path
from tractscope.sources.files import result_store

EARTH_RADIUS_KM = 6371.0088
POINT, CELL = ["_x", "_y", "_z"], ["_cx", "_cy", "_cz"]


def overlapping(spans: DataFrame, place: list[str], group: str) -> DataFrame:
    """Add ``group``: the smallest ``_id`` among the spans of a place that overlap directly or through others."""
    order = Window.partitionBy(*place).orderBy("_start", "_id")
    gap = F.col("_start") > F.max("_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = spans.withColumn("_gap", F.coalesce(gap, F.lit(False)).cast("int"))
    numbered = numbered.withColumn("_run", F.sum("_gap").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.withColumn(group, F.min("_id").over(Window.partitionBy(*place, "_run"))).drop("_gap", "_run")


def linked_events(outages: DataFrame, distance_km: float, key: str = "outage_id", start: str = "earliest",
                  end: str = "latest", x: str = "longitude", y: str = "latitude") -> DataFrame:
    """``key`` and ``event_id``, the smallest key of its event, for every outage.

    Outages need coordinates and a span that does not end before it starts.
    Distances follow the sphere; both limits are inclusive.
    """
    chord = 2 * EARTH_RADIUS_KM * math.sin(distance_km / (2 * EARTH_RADIUS_KM))
    side = chord / math.sqrt(3) * (1 - 1e-9)  # the diagonal of a cell is within the distance
    lon, lat = F.radians(x), F.radians(y)
    xyz = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    spans = outages.select(F.col(key).alias("_id"), F.col(start).alias("_start"), F.col(end).alias("_end"),
                           *[(c * EARTH_RADIUS_KM).alias(n) for c, n in zip(xyz, POINT)])
    members = result_store(overlapping(spans, POINT, "_point_run"), scratch_path(outages.sparkSession, "point-runs"))
    runs = members.groupBy(F.col("_point_run").alias("_id"), *POINT).agg(F.min("_start").alias("_start"), F.max("_end").alias("_end"))
    runs = runs.withColumns({c: F.floor(F.col(p) / side) for c, p in zip(CELL, POINT)})
    runs = result_store(overlapping(runs, CELL, "_island"), scratch_path(outages.sparkSession, "islands"))

    cells = runs.select(*CELL).distinct()
    steps = [(i, j, k) for i in range(-2, 3) for j in range(-2, 3) for k in range(-2, 3) if (i, j, k) > (0, 0, 0)]
    near = cells.select(*CELL, F.inline(F.array(*[
        F.struct(*[(F.col(c) + F.lit(d)).alias(f"{c}2") for c, d in zip(CELL, step)]) for step in steps])))
    near = near.join(cells.toDF(*[f"{c}2" for c in CELL]), [f"{c}2" for c in CELL])
    # runs meet on the days that both cover
    daily = runs.withColumn("_day", F.explode(F.sequence(F.to_date("_start"), F.to_date("_end"))))
    other = daily.toDF(*[c if c == "_day" else f"{c}2" for c in daily.columns])
    apart = sum(((F.col(p) - F.col(f"{p}2")) * (F.col(p) - F.col(f"{p}2")) for p in POINT), F.lit(0.0))
    links = (daily.join(near, CELL).join(other, [*[f"{c}2" for c in CELL], "_day"])
             .where((F.col("_start") <= F.col("_end2")) & (F.col("_start2") <= F.col("_end")) & (apart <= chord * chord))
             .select(F.col("_island").alias("a"), F.col("_island2").alias("b")).distinct())
    roots = connected_components(links)
    return (members.select("_id", "_point_run").join(runs.select(F.col("_id").alias("_point_run"), "_island"), "_point_run")
            .join(roots, F.col("_island") == F.col("node"), "left")
            .select(F.col("_id").alias(key), F.coalesce("root", "_island").alias("event_id")))
