"""Shapes that arrive as GeoJSON, one feature per line of text.

Broken records are set aside with their text instead of stopping the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURE = ("type string, properties map<string, string>, geometry struct<type: string, coordinates: string>, "
           "unreadable string")
POSITIONS = "array<array<double>>"

#: For each shape: the simple type, the one with several parts, and the type of the latter's coordinates.
SHAPES = {"polygons": ("Polygon", "MultiPolygon", f"array<array<{POSITIONS}>>"),
          "lines": ("LineString", "MultiLineString", f"array<{POSITIONS}>")}


def _points(positions: Column) -> Column:
    return F.transform(positions, lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))


def read_features(spark: SparkSession, path: str, key: str, shape: str = "polygons") -> tuple[DataFrame, DataFrame]:
    """Features with their ``key`` property and their shape, and the lines that are not such features as ``text``.

    Polygons come as ``rings`` of all their parts (outer rings and holes, for the even-odd rule) with the number of
    ``polygons`` and ``holes``; lines come as ``paths``. Of a position with more than two numbers, the first two count.
    Blank lines are neither.
    """
    single, multiple, nested = SHAPES[shape]
    record = F.from_json("text", FEATURE, {"columnNameOfCorruptRecord": "unreadable"})
    kind, text = F.col("f.geometry.type"), F.col("f.geometry.coordinates")
    parts = F.from_json(F.when(kind == single, F.concat(F.lit("["), text, F.lit("]"))).when(kind == multiple, text), nested)
    lines = (spark.read.text(path).select(F.col("value").alias("text")).where(F.trim("text") != "")
             .withColumn("f", record).withColumn("parts", parts))
    paths = F.flatten("parts") if shape == "polygons" else F.col("parts")
    whole = F.size(paths) > 0
    for ok in [F.size("parts") > 0, F.forall(paths, lambda p: F.forall(p, lambda xy: F.isnotnull(F.try_element_at(xy, F.lit(2))) & xy[0].isNotNull()))]:
        whole = whole & ok
    name = F.try_element_at("f.properties", F.lit(key))
    good = F.coalesce(F.isnull("f.unreadable") & (F.col("f.type") == "Feature") & name.isNotNull() & whole, F.lit(False))
    lines = lines.withColumn("good", good)
    points = F.transform(paths, _points)
    shapes = ([points.alias("rings"), F.size("parts").alias("polygons"), (F.size(paths) - F.size("parts")).alias("holes")]
              if shape == "polygons" else [points.alias("paths")])
    return lines.where("good").select(name.alias(key), *shapes), lines.where("NOT good").select("text")
