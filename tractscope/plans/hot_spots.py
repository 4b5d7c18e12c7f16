"""Clusters of neighbouring tracts where outages last unusually long or short."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractscope.plans.flagship import flagship
from tractscope.sources.tables import zone_scan

#: Two-sided 5% bound of the standard normal distribution.
UNUSUAL = 1.959964


def neighbours(zones: DataFrame) -> DataFrame:
    """``GEOID`` and ``other`` of all tracts whose rings have a vertex in common; a vertex has few tracts, so the pairs stay few."""
    corners = zones.select("GEOID", F.explode(F.array_distinct(F.flatten("rings"))).alias("p")).select("GEOID", "p.x", "p.y")
    others = corners.withColumnRenamed("GEOID", "other")
    return corners.join(others, ["x", "y"]).where("GEOID <> other").select("GEOID", "other").distinct()


def local_clusters(values: DataFrame, pairs: DataFrame, value: str) -> DataFrame:
    """Getis-Ord score of each tract: how far the values of it and its neighbours lie from what chance would give.

    ``z`` is NULL when all values are equal or all tracts are neighbours.
    """
    s = values.agg(F.avg(value).alias("m"), F.stddev_pop(value).alias("s"), F.count(value).alias("n"),
                   (F.min(value) < F.max(value)).alias("varied")).first()
    around = (pairs.join(values.select(F.col("GEOID").alias("other"), F.col(value).alias("v")), "other")
              .groupBy("GEOID").agg(F.count("v").alias("neighbours"), F.sum("v").alias("around")))
    rows = values.join(around, "GEOID", "left").fillna(0, ["neighbours", "around"])
    w = F.col("neighbours") + 1
    z = F.lit(None).cast("double")
    if s["varied"]:
        spread = s["s"] * F.sqrt((s["n"] * w - w * w) / (s["n"] - 1))
        z = F.when(w < s["n"], (F.col(value) + F.col("around") - s["m"] * w) / spread)
    return rows.withColumn("z", z)


def outage_hot_spots(spark: SparkSession, base: str) -> DataFrame:
    """Per tract with outages: its median duration, its neighbours among such tracts, and whether it lies in a cluster of long or short outages."""
    tracts = flagship(spark, base).where("GEOID IS NOT NULL").select("GEOID", F.col("median_outage_duration_hr").alias("duration_hr"))
    found = local_clusters(tracts, neighbours(zone_scan(spark, base).join(tracts, "GEOID", "left_semi")), "duration_hr")
    cluster = F.when(F.col("z") > UNUSUAL, "long").when(F.col("z") < -UNUSUAL, "short")
    return found.select("GEOID", "duration_hr", "neighbours", "z", cluster.alias("cluster"))
