"""Outage extract jobs: cleaning, geocoding, validation counts and tract summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractscope.operators.outages import clean_extract, latest_landing
from tractscope.operators.spatial import point_in_polygon_join
from tractscope.session import scratch_path
from tractscope.sources.tables import read_table, zone_scan

GEOCODED_COLUMNS = ["outage_id", "GEOID", "outage_duration_hr", "mean_cust_affected"]


def clean_outage_extract(spark: SparkSession, base: str) -> DataFrame:
    """One clean row per ended outage with its validation issue (lazy)."""
    return clean_extract(read_table(spark, base, "outage_records"))


def write_clean_extract(clean: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the clean table and the quarantine (rows with an issue).

    Both writes overwrite their folder, so rerunning after a stop replaces the
    output instead of duplicating rows.
    """
    clean_path, quarantine_path = f"{out_dir}/clean_outages", f"{out_dir}/quarantine"
    clean.write.mode("overwrite").parquet(clean_path)
    stored = clean.sparkSession.read.parquet(clean_path)
    stored.where(F.col("issue").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    return clean_path, quarantine_path


def clean_outage_extract_job(spark: SparkSession, base: str) -> DataFrame:
    """Clean the extract, persist clean and quarantine tables, return the clean table."""
    out = scratch_path(spark, "clean_outage_extract")
    clean_path, _ = write_clean_extract(clean_outage_extract(spark, base), out)
    return spark.read.parquet(clean_path)


def geocode(clean: DataFrame, zones: DataFrame, keep: tuple[str, ...] = (), **grid_args) -> DataFrame:
    """Clean outages joined to the tract(s) covering their point; unmatched keep a NULL GEOID."""
    pts = clean.select("outage_id", "outage_duration_hr", "mean_cust_affected", "longitude", "latitude", *keep)
    return point_in_polygon_join(pts, zones, x="longitude", y="latitude", key="GEOID", point_key="outage_id",
                                 **grid_args) \
        .select(*GEOCODED_COLUMNS, *keep)


def geocode_outages(spark: SparkSession, base: str, **grid_args) -> DataFrame:
    """Geocoded outages (lazy)."""
    return geocode(clean_outage_extract(spark, base), zone_scan(spark, base), **grid_args)


def geocode_outages_job(spark: SparkSession, base: str) -> DataFrame:
    """Geocode the clean extract and write the geocoded table; returns it."""
    path = scratch_path(spark, "geocoded_outages")
    geocode_outages(spark, base).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def quality_report(records: DataFrame, clean: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Rows removed or flagged at each validation check, always all eight checks."""
    landings = records.groupBy("outage_id", "extracted_at").agg(
        F.count(F.lit(1)).alias("copies"), F.max("probably_ended").alias("pe"))
    per_outage = landings.groupBy("outage_id").agg(
        F.count(F.lit(1)).alias("n_landings"), F.sum("copies").alias("n_rows"),
        F.max_by("pe", "extracted_at").alias("latest_pe"))
    load = per_outage.agg(
        (F.sum("n_rows") - F.sum("n_landings")).alias("repeated_rows"),
        (F.sum("n_landings") - F.count(F.lit(1))).alias("superseded_landings"),
        F.count_if(F.coalesce(F.col("latest_pe") != 1, F.lit(True))).alias("not_ended"))
    issues = clean.agg(*[F.count_if(F.col("issue") == k).alias(k)
                         for k in ("no_location", "bad_duration", "bad_customers")])
    per_point = geocoded.join(clean.select("outage_id", "latitude", "longitude"), "outage_id").groupBy("outage_id").agg(
        F.count("GEOID").alias("matches"),
        F.max(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("located"))
    spatial = per_point.agg(
        F.count_if(F.col("located") & (F.col("matches") == 0)).alias("outside_tracts"),
        F.count_if(F.col("matches") >= 2).alias("multi_tract"))
    def long(one_row: DataFrame, names: list[str]) -> DataFrame:
        stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("check"),
                                               F.coalesce(F.col(c), F.lit(0)).cast("long").alias("rows"))
                                      for c in names]))
        return one_row.select(stacked.alias("s")).select("s.check", "s.rows")

    return (long(load, ["repeated_rows", "superseded_landings", "not_ended"])
            .unionByName(long(issues, ["no_location", "bad_duration", "bad_customers"]))
            .unionByName(long(spatial, ["outside_tracts", "multi_tract"])))


def outage_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Validation counts for monitoring one extract load."""
    records = read_table(spark, base, "outage_records")
    clean = clean_extract(records)
    return quality_report(records, clean, geocode(clean, zone_scan(spark, base)))


def cause_mix(geocoded: DataFrame) -> DataFrame:
    """Per tract (NULL tract included) and cause (NULL cause included): outage count and share of the tract.

    The count aggregates map-side, so a tract holding most outages costs one
    partial row per task; the tract total then runs over at most one row per
    cause of the tract.
    """
    per = geocoded.groupBy("GEOID", "cause").agg(F.count(F.lit(1)).alias("n_outages"))
    total = F.sum("n_outages").over(Window.partitionBy("GEOID"))
    return per.select("GEOID", "cause", "n_outages", total.alias("tract_outages"),
                      (F.col("n_outages") / total).alias("share"))


def outage_cause_mix(spark: SparkSession, base: str) -> DataFrame:
    """Share of each tract's ended outages by the cause on the outage's latest landing."""
    clean = clean_extract(read_table(spark, base, "outage_records"), keep=("cause",))
    return cause_mix(geocode(clean, zone_scan(spark, base), keep=("cause",)))


def approx_duration_quantiles(geocoded: DataFrame, probs=(0.5, 0.9, 0.99), accuracy: int = 1000) -> DataFrame:
    """Per tract: exact count and sketch quantiles of duration (mergeable, so skew-tolerant)."""
    q = F.percentile_approx("outage_duration_hr", list(probs), accuracy)
    return (geocoded.groupBy("GEOID").agg(F.count(F.lit(1)).alias("n_outages"), q.alias("_q"))
            .select("GEOID", "n_outages", *[F.col("_q")[i].alias(n) for i, n in
                                           enumerate(["p50_duration_hr", "p90_duration_hr", "p99_duration_hr"])]))


def approx_tract_duration_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate duration quantiles per tract over all geocoded outages."""
    return approx_duration_quantiles(geocode_outages(spark, base))


__all__ = ["clean_outage_extract", "clean_outage_extract_job", "geocode_outages", "geocode_outages_job",
           "outage_quality_report", "outage_cause_mix", "approx_tract_duration_quantiles", "latest_landing"]
