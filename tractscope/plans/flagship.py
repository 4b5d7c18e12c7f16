"""The flagship per-tract event table, its train/test split and the model frames.

The flagship table is small (one row per tract with events) but sits on top of
the geocoding of every outage.  :func:`flagship` writes it, with its
split, once per session and state of the landed files, under the shared checkpoint folder,
so the dozens of profiling and modelling jobs that read it do not redo the
spatial join and lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractscope.functions.columns import md5_rank_key, safe_div
from tractscope.operators.ordering import global_rank
from tractscope.operators.quantiles import grouped_medians
from tractscope.operators.survey import PROFILE_COLUMNS
from tractscope.plans import features, outages
from tractscope.plans.memo import kept, landed_files
from tractscope.session import scratch_path
from tractscope.sources.files import csv_sink

OUTCOMES = ["median_outage_duration_hr", "above_median_cust_affected"]
COVARIATES = [c for c in PROFILE_COLUMNS[1:] if c != "land_area_sq_km"] + ["n_outages_sq_km"]
FLAGSHIP_COLUMNS = ["GEOID"] + OUTCOMES + COVARIATES
NUMERIC_COLUMNS = OUTCOMES + COVARIATES
REGRESSION_DROPPED = ["prop_white", "prop_eli", "prop_college", "prop_owner", "rental_vacancy_rate", "prop_rural"]
REGRESSION_COVARIATES = [c for c in COVARIATES if c not in REGRESSION_DROPPED]
FRAMES = {
    "classification": ("above_median_cust_affected", COVARIATES),
    "regression": ("median_outage_duration_hr", REGRESSION_COVARIATES),
}
SPLIT_SEED = 572
TEST_FRACTION = 0.2


def event_rollup(geocoded: DataFrame) -> DataFrame:
    """Per GEOID (NULL is a group): event count and exact medians of duration and size."""
    counts = geocoded.groupBy("GEOID").agg(F.count(F.lit(1)).alias("n"))
    med = grouped_medians(geocoded, ["GEOID"], ["outage_duration_hr", "mean_cust_affected"], ["d", "m"])
    return counts.join(med, counts["GEOID"].eqNullSafe(med["GEOID"]), "left").select(counts["GEOID"], "n", "d", "m")


def area_event_table(rollup: DataFrame, profile: DataFrame) -> DataFrame:
    """Medians, above-median size flag, profile and events per km2 for each tract with events."""
    overall = rollup.where(F.col("m").isNotNull()).select(F.median("m")).scalar()
    df = rollup.join(profile, "GEOID", "left")
    flag = F.when(F.col("m") > overall, F.lit(1)).otherwise(F.lit(0)).cast("int")
    return df.select(
        "GEOID",
        F.coalesce(F.col("d"), F.lit(0.0)).alias("median_outage_duration_hr"),
        flag.alias("above_median_cust_affected"),
        *[c for c in COVARIATES if c != "n_outages_sq_km"],
        safe_div(F.col("n").cast("double"), F.col("land_area_sq_km")).alias("n_outages_sq_km"))


def assign_split(table: DataFrame, seed: int = SPLIT_SEED, fraction: float = TEST_FRACTION) -> DataFrame:
    """Add ``split``: the ``floor(fraction * n)`` rows with the smallest seeded key hash are 'test'.

    The hash rank is global and exact under any partitioning.
    """
    n = table.count()
    k = int(fraction * n)
    ranked = global_rank(table.withColumn("_h", md5_rank_key(seed, "GEOID")),
                         [F.col("_h"), F.col("GEOID").asc_nulls_last()], "_r")
    return ranked.withColumn("split", F.when(F.col("_r") <= k, "test").otherwise("train")).drop("_h", "_r")


def frame_rows(table: DataFrame, frame: str) -> DataFrame:
    """Complete rows of one model frame: ``frame, GEOID, split, label`` plus its covariates."""
    label, covs = FRAMES[frame]
    cond = F.col(label).isNotNull()
    for c in covs:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    return table.where(cond).select(F.lit(frame).alias("frame"), "GEOID", "split",
                                    F.col(label).cast("double").alias("label"), *covs)


def build_flagship(spark: SparkSession, base: str) -> DataFrame:
    geocoded_path = scratch_path(spark, "geocoded")
    outages.geocode_outages(spark, base).write.mode("overwrite").parquet(geocoded_path)
    geocoded = spark.read.parquet(geocoded_path)
    # The rollup feeds both the overall median and the table: write it once rather than compute it twice.
    rollup_path = scratch_path(spark, "event_rollup")
    event_rollup(geocoded).write.mode("overwrite").parquet(rollup_path)
    table_path = scratch_path(spark, "area_event_table")
    area_event_table(spark.read.parquet(rollup_path), features.area_profile(spark, base)).write.mode("overwrite") \
        .parquet(table_path)
    return assign_split(spark.read.parquet(table_path))


def flagship(spark: SparkSession, base: str) -> DataFrame:
    """Flagship table with its ``split`` column, written once per session and state of the landed files."""
    def build() -> str:
        path = scratch_path(spark, "flagship")
        build_flagship(spark, base).write.parquet(path)
        return path

    return spark.read.parquet(kept(("flagship", spark.sparkContext.applicationId, landed_files(spark, base)), build))


def train_rows(spark: SparkSession, base: str) -> DataFrame:
    return flagship(spark, base).where(F.col("split") == "train")


def frame(spark: SparkSession, base: str, name: str, split: str | None = "train") -> DataFrame:
    df = frame_rows(flagship(spark, base), name)
    return df if split is None else df.where(F.col("split") == split)


# ---- registered jobs -------------------------------------------------------

def area_event_table_job(spark: SparkSession, base: str) -> DataFrame:
    """Flagship: per tract with outages, median duration, size flag, profile, outages per km2."""
    return flagship(spark, base).select(*FLAGSHIP_COLUMNS)


def split_model_tables(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """80/20 train/test split of the flagship table; writes train, test and event-free tracts as CSV."""
    table = flagship(spark, base)
    out = out_dir or scratch_path(spark, "model_tables")
    csv_sink(table.where(F.col("split") == "train").select(*FLAGSHIP_COLUMNS), f"{out}/train")
    csv_sink(table.where(F.col("split") == "test").select(*FLAGSHIP_COLUMNS), f"{out}/test")
    csv_sink(tracts_without_events(spark, base), f"{out}/tracts_without_outages")
    return table.select("GEOID", "split")


def model_frames(spark: SparkSession, base: str) -> DataFrame:
    """Complete rows per model frame with split and label."""
    table = flagship(spark, base)
    return frame_rows(table, "classification").select("frame", "GEOID", "split", "label").unionByName(
        frame_rows(table, "regression").select("frame", "GEOID", "split", "label"))


def tracts_without_events(spark: SparkSession, base: str) -> DataFrame:
    profile = features.area_profile(spark, base).select("GEOID").where(F.col("GEOID").isNotNull()).distinct()
    hit = flagship(spark, base).select("GEOID").where(F.col("GEOID").isNotNull())
    return profile.join(hit, "GEOID", "left_anti")


def tracts_without_outages(spark: SparkSession, base: str) -> DataFrame:
    """Surveyed tracts where no outage was recorded; also written as CSV."""
    df = tracts_without_events(spark, base)
    path = csv_sink(df, scratch_path(spark, "tracts_without_outages"))
    from pyspark.sql import types as T
    from tractscope.sources.files import csv_scan
    return csv_scan(spark, path, T.StructType([T.StructField("GEOID", T.StringType())]))


def incomplete_area_rows(spark: SparkSession, base: str) -> DataFrame:
    """Flagship rows with any missing value, ranked by white share (desc), then GEOID."""
    t = flagship(spark, base).select(*FLAGSHIP_COLUMNS)

    def missing(c: str):
        dt = dict(t.dtypes)[c]
        m = F.col(c).isNull()
        return (m | F.isnan(c)) if dt == "double" else m

    nulls = sum(F.when(missing(c), 1).otherwise(0) for c in FLAGSHIP_COLUMNS)
    rows = t.withColumn("null_columns", nulls.cast("int")).where(F.col("null_columns") > 0)
    ranked = global_rank(rows, [F.col("prop_white").desc_nulls_last(), F.col("GEOID").asc_nulls_last()])
    return ranked.select("GEOID", "null_columns", "rank")
