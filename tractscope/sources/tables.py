"""Declared schemas and readers for the landed outage, shape and survey tables.

Every reader declares its schema (so an 11-digit GEOID stays text and never
loses its leading zero) and turns NaN into NULL, because Spark ranks NaN above
every number and the jobs treat it as missing.  Filters are applied right after
the scan so Parquet row-group pruning and column pruning reach the files.
"""

from __future__ import annotations

import functools
import operator
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
PATHS = T.ArrayType(T.ArrayType(POINT))

SCHEMAS: dict[str, T.StructType] = {
    "outage_records": T.StructType([
        T.StructField("outage_id", T.LongType()),
        T.StructField("earliest", T.TimestampType()),
        T.StructField("latest", T.TimestampType()),
        T.StructField("possible_duration_hours", T.DoubleType()),
        T.StructField("probably_ended", T.ByteType()),
        T.StructField("min_estCustAffected", T.DoubleType()),
        T.StructField("max_estCustAffected", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("regionName", T.StringType()),
        T.StructField("cause", T.StringType()),
        T.StructField("crewCurrentStatus", T.StringType()),
        T.StructField("hazardFlag", T.ByteType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]),
    "outage_snapshots": T.StructType([
        T.StructField("scraped_at", T.TimestampType()),
        T.StructField("outage_id", T.LongType()),
        T.StructField("est_cust_affected", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("regionName", T.StringType()),
        T.StructField("cause", T.StringType()),
        T.StructField("crewCurrentStatus", T.StringType()),
        T.StructField("current_etor", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]),
    "tract_shapes": T.StructType([
        T.StructField("GEOID", T.StringType()),
        T.StructField("STATEFP", T.StringType()),
        T.StructField("COUNTYFP", T.StringType()),
        T.StructField("TRACTCE", T.StringType()),
        T.StructField("NAMELSAD", T.StringType()),
        T.StructField("ALAND", T.DoubleType()),
        T.StructField("AWATER", T.DoubleType()),
        T.StructField("INTPTLAT", T.DoubleType()),
        T.StructField("INTPTLON", T.DoubleType()),
        T.StructField("rings", PATHS),
    ]),
    "power_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("Owner", T.StringType()),
        T.StructField("kV", T.DoubleType()),
        T.StructField("Status", T.StringType()),
        T.StructField("paths", PATHS),
    ]),
    "acs_estimates": T.StructType([
        T.StructField("GEOID", T.StringType()),
        T.StructField("NAME", T.StringType()),
        T.StructField("variable", T.StringType()),
        T.StructField("estimate", T.DoubleType()),
        T.StructField("moe", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("geography", T.StringType()),
        T.StructField("state", T.StringType()),
    ]),
    "census_counts": T.StructType([
        T.StructField("GEOID", T.StringType()),
        T.StructField("variable", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("sumfile", T.StringType()),
    ]),
    "variable_catalog": T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("concept", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("dataset", T.StringType()),
    ]),
}


def nan_as_null(c: Column) -> Column:
    """NULL for NaN, the value otherwise."""
    return F.when(~F.isnan(c), c)


def table_path(base: str, name: str) -> str:
    """Location of a landed table: ``<base>/<name>.parquet`` or a folder ``<base>/<name>``."""
    single = os.path.join(base, f"{name}.parquet")
    if "://" in base or os.path.exists(single):
        return single
    return os.path.join(base, name)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan a landed table with its declared schema; NaN doubles become NULL."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(base, name))
    doubles = [f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)]
    if doubles:
        df = df.withColumns({c: nan_as_null(F.col(c)) for c in doubles})
    return df


def survey_scan(spark: SparkSession, base: str, year: int = 2018, dataset: str = "acs5",
                geography: str = "tract", state: str | None = None,
                tables: list[str] | None = None, measures: tuple[str, ...] = ("estimate",)) -> DataFrame:
    """Long survey rows ``(GEOID, variable, measures...)`` for one request.

    The request arguments (year, dataset, geography, state and table prefixes)
    are pushed to the scan, the way a census download would be parameterized.
    """
    df = read_table(spark, base, "acs_estimates")
    cond = (F.col("year") == year) & (F.col("dataset") == dataset) & (F.col("geography") == geography)
    if state is not None:
        cond = cond & (F.col("state") == state)
    if tables:
        cond = cond & functools.reduce(operator.or_, [F.col("variable").startswith(t) for t in tables])
    return df.where(cond).select("GEOID", "variable", *measures)


def census_count_scan(spark: SparkSession, base: str, year: int = 2010, sumfile: str = "sf1",
                      variables: list[str] | None = None, state: str | None = None) -> DataFrame:
    """Decennial counts ``(GEOID, variable, value)`` for one request; a state's GEOIDs start with its code."""
    df = read_table(spark, base, "census_counts")
    cond = (F.col("year") == year) & (F.col("sumfile") == sumfile)
    if variables:
        cond = cond & F.col("variable").isin(list(variables))
    if state is not None:
        cond = cond & F.col("GEOID").startswith(state)
    return df.where(cond).select("GEOID", "variable", "value")


def catalog_scan(spark: SparkSession, base: str, year: int = 2018, dataset: str = "acs5") -> DataFrame:
    """Variable code to label dictionary for one vintage."""
    df = read_table(spark, base, "variable_catalog")
    return (df.where((F.col("year") == year) & (F.col("dataset") == dataset))
            .select("name", "label").dropDuplicates(["name"]))


def zone_scan(spark: SparkSession, base: str) -> DataFrame:
    """Tract polygons with land area: ``GEOID, ALAND, rings``."""
    return read_table(spark, base, "tract_shapes").select("GEOID", "ALAND", "rings")


def line_scan(spark: SparkSession, base: str) -> DataFrame:
    """Transmission lines in Web Mercator metres: ``line_id, Owner, paths``."""
    return read_table(spark, base, "power_lines").select("line_id", "Owner", "paths")
