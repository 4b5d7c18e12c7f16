"""Tables that are loaded from outside: survey releases and tract boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractscope.plans.outages import clean_outage_extract, geocode
from tractscope.session import scratch_path
from tractscope.sources.files import result_store
from tractscope.sources.geojson import read_features
from tractscope.sources.survey_store import load_release, survey_parts
from tractscope.sources.tables import read_table


def survey_store(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Load the landed survey estimates into the table stored by year and state, and report on each stored part.

    With ``store`` the table stays there, and a later release replaces only its own parts.
    """
    store = store or scratch_path(spark, "survey-store")
    load_release(read_table(spark, base, "acs_estimates"), store)
    return survey_parts(spark, store).groupBy("year", "state").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("GEOID").alias("areas"), F.count_distinct("variable").alias("variables"),
        F.count_if(F.col("estimate").isNull() | F.isnan("estimate")).alias("missing_estimates"))


def import_boundaries(spark: SparkSession, base: str, boundaries: str, quarantine: str | None = None) -> DataFrame:
    """Read tract boundaries from GeoJSON lines and count the ended outages inside each.

    Lines that are no complete feature with a GEOID are written to ``quarantine`` with their text.
    """
    shapes, broken = read_features(spark, boundaries, "GEOID")
    broken.write.parquet(quarantine or scratch_path(spark, "boundary-quarantine"))
    shapes = result_store(shapes, scratch_path(spark, "boundaries"))
    found = geocode(clean_outage_extract(spark, base), shapes).groupBy("GEOID").agg(F.count(F.lit(1)).alias("outages"))
    return shapes.join(found, "GEOID", "left").select("GEOID", "polygons", "holes", F.coalesce("outages", F.lit(0)).cast("long").alias("outages"))
