"""Who loses power, for how long and when it comes back: outages by population group, shutoff events, promised restoration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractscope.functions.columns import trimmed
from tractscope.operators.events import linked_events
from tractscope.operators.outages import clean_extract
from tractscope.operators.quantiles import grouped_medians
from tractscope.operators.survey import URBAN_COLUMNS, pivot_values
from tractscope.plans.features import DEFAULT_STATE, SHARE_TOTALS, area_profile
from tractscope.plans.outages import clean_outage_extract, geocode
from tractscope.session import scratch_path
from tractscope.sources.files import result_store
from tractscope.sources.tables import census_count_scan, read_table, survey_scan, zone_scan

HOMES = "B25003_001"
#: Total line that each group's share divides by; the homes stand for everyone.
GROUP_TOTALS = {"all": HOMES, **SHARE_TOTALS, **{c: "P002001" for c in URBAN_COLUMNS}}


def burden_by_group(tracts: DataFrame) -> DataFrame:
    """Members and member-weighted means of ``interruptions`` and ``hours`` per group, one row per group at all times.

    ``tracts`` holds a share per group (``all`` is 1) and the total lines.
    """
    members = {g: F.coalesce(F.col(g) * F.col(total), F.lit(0.0)) for g, total in GROUP_TOTALS.items()}
    sums = tracts.agg(*[F.coalesce(F.sum(m * F.col(of) if of else m), F.lit(0.0)).alias(f"{g}|{of}")
                        for g, m in members.items() for of in ("", "interruptions", "hours")])
    mean = lambda g, of: F.try_divide(F.col(f"`{g}|{of}`"), F.nullif(F.col(f"`{g}|`"), F.lit(0.0)))
    return sums.select(F.inline(F.array(*[
        F.struct(F.lit(g).alias("group_name"), F.col(f"`{g}|`").alias("members"),
                 mean(g, "interruptions").alias("interruptions_per_home"), mean(g, "hours").alias("hours_per_home"))
        for g in members])))


def outage_burden_by_group(spark: SparkSession, base: str, state: str | None = DEFAULT_STATE) -> DataFrame:
    """Interruptions and hours without power per home, averaged over the members of each population group."""
    outages = geocode(clean_outage_extract(spark, base), zone_scan(spark, base), keep=("issue",))
    homes_out = F.when(F.col("issue").isNull(), F.col("mean_cust_affected"))
    hit = outages.where(F.col("GEOID").isNotNull()).groupBy("GEOID").agg(
        F.coalesce(F.sum(homes_out), F.lit(0.0)).alias("_out"),
        F.coalesce(F.sum(homes_out * F.col("outage_duration_hr")), F.lit(0.0)).alias("_hours"))
    surveyed = sorted(set(SHARE_TOTALS.values()))
    totals = pivot_values(survey_scan(spark, base, tables=surveyed), surveyed, value_col="estimate").drop("has_rows")
    people = pivot_values(census_count_scan(spark, base, variables=["P002001"]), ["P002001"]).drop("has_rows")
    tracts = (hit.join(totals.where(F.col(HOMES) > 0), "GEOID").join(people, "GEOID", "left")
              .join(area_profile(spark, base, state=state), "GEOID", "left"))
    return burden_by_group(tracts.withColumns({
        "all": F.lit(1.0), "interruptions": F.col("_out") / F.col(HOMES), "hours": F.col("_hours") / F.col(HOMES)}))


def shutoff_events(spark: SparkSession, base: str, distance_km: float = 5.0, cause: str = "public safety shutoff") -> DataFrame:
    """Public-safety shutoffs that overlap in time and lie close together, as events."""
    clean = clean_extract(read_table(spark, base, "outage_records"), keep=("cause", "earliest", "latest"))
    shutoffs = clean.where((F.lower(F.regexp_replace("cause", r"^\s+|\s+$", "")) == cause) & F.col("latitude").isNotNull()
                           & F.col("longitude").isNotNull() & (F.col("latest") >= F.col("earliest")))
    shutoffs = result_store(shutoffs, scratch_path(spark, "shutoffs"))
    events = result_store(linked_events(shutoffs, distance_km), scratch_path(spark, "shutoff-events"))
    tracts = (geocode(shutoffs, zone_scan(spark, base)).where(F.col("GEOID").isNotNull()).join(events, "outage_id")
              .select("event_id", "GEOID").distinct().groupBy("event_id").agg(F.count("*").alias("tracts")))
    spans = shutoffs.join(events, "outage_id").groupBy("event_id").agg(
        F.count("*").alias("outages"), F.min("earliest").alias("started_at"), F.max("latest").alias("ended_at"),
        F.sum("mean_cust_affected").alias("customers"))
    return spans.join(tracts, "event_id", "left").select(
        "event_id", "outages", "started_at", "ended_at", F.coalesce("tracts", F.lit(0)).cast("long").alias("tracts"), "customers")


def restoration_estimate_error(spark: SparkSession, base: str) -> DataFrame:
    """How far promised restoration times lay from the real end, by region and whole hours since the start."""
    feed = read_table(spark, base, "outage_snapshots")
    spans = feed.groupBy("outage_id").agg(F.min("scraped_at").alias("first_seen"), F.max("scraped_at").alias("last_seen"))
    spans = result_store(spans, scratch_path(spark, "outage-spans"))
    newest = spans.agg(F.max("last_seen")).scalar()
    ended = spans.where(F.col("last_seen") < newest - F.expr("interval 10 minutes"))
    promised = (feed.where(F.col("current_etor").isNotNull()).select("outage_id", "scraped_at", "regionName", "current_etor")
                .dropDuplicates(["outage_id", "scraped_at"]).join(ended, "outage_id"))
    micros = lambda later, earlier: F.unix_micros(later) - F.unix_micros(earlier)
    errors = promised.select(
        F.lower(trimmed("regionName")).alias("region"),
        F.floor(micros("scraped_at", "first_seen") / 3.6e9).alias("hours_out"),
        (micros("current_etor", "last_seen") / 3.6e9).alias("error"))
    errors = result_store(errors, scratch_path(spark, "restoration-errors"))
    by = ["region", "hours_out"]
    medians = grouped_medians(errors, by, ["error"], ["median_error_hours"])
    means = errors.groupBy(*by).agg(F.count("*").alias("estimates"), F.avg(F.abs("error")).alias("mean_abs_error_hours"),
                                    F.avg((F.col("error") < 0).cast("int")).alias("late_share"))
    return means.join(medians, by).select(*by, "estimates", "median_error_hours", "mean_abs_error_hours", "late_share")
