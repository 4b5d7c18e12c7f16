"""How much power is lost over time, and how soon it fails again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractscope.functions.columns import trimmed
from tractscope.operators.outages import clean_extract
from tractscope.operators.sequences import carried_along
from tractscope.session import scratch_path
from tractscope.sources.files import result_store
from tractscope.sources.tables import read_table

HOUR = 3_600_000_000                 # microseconds
DAY = 24 * HOUR


def utc_span(time: Column | str, micros: int) -> Column:
    """Number of the ``micros`` long span since 1970 (UTC) that holds ``time``."""
    return F.floor(F.unix_micros(time) / F.lit(micros))


def filled_feed(feed: DataFrame) -> DataFrame:
    """Distinct scrapes with the outage's last known customer count and the time of its next scrape.

    An outage with most of the feed is spread over tasks by day. The rows unfold to many times their shuffled
    size when they are ordered, so the feed keeps as many parts as a shuffle has.
    """
    tasks = int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scrapes = (feed.select("outage_id", "scraped_at", "regionName", "est_cust_affected", utc_span("scraped_at", DAY).alias("_day"))
               .repartition(tasks, "outage_id", "_day").dropDuplicates(["outage_id", "_day", "scraped_at"]))
    return carried_along(scrapes, "outage_id", "_day", ["scraped_at"], filled={"customers": "est_cust_affected"},
                         following={"next_scrape": "scraped_at"}).drop("_day")


def customer_hours(filled: DataFrame) -> DataFrame:
    """Outage hours and customer hours per region and UTC day; a scrape's count holds until the outage's next scrape."""
    start, end = F.unix_micros("scraped_at"), F.unix_micros("next_scrape")
    spans = filled.where(F.col("next_scrape") > F.col("scraped_at")).select(
        F.lower(trimmed("regionName")).alias("region"), "customers", start.alias("start"), end.alias("end"),
        F.explode(F.sequence(utc_span("scraped_at", DAY), F.floor((end - 1) / F.lit(DAY)))).alias("day"))
    micros = F.least("end", (F.col("day") + 1) * DAY) - F.greatest("start", F.col("day") * DAY)
    hours = lambda micros: F.coalesce(F.sum(micros), F.lit(0)) / HOUR
    return spans.withColumn("micros", micros).groupBy("region", "day").agg(
        hours(F.col("micros")).alias("outage_hours"), hours(F.col("micros").cast("double") * F.col("customers")).alias("customer_hours"),
        hours(F.when(F.col("customers").isNull(), F.col("micros"))).alias("unknown_hours")
    ).withColumn("day", F.date_from_unix_date(F.col("day").cast("int")))


def customer_hours_lost(spark: SparkSession, base: str) -> DataFrame:
    """Customer-hours without power per region and day from the raw feed.

    Gaps in the counts take the outage's last known one; the filled feed is written as a table.
    """
    filled = filled_feed(read_table(spark, base, "outage_snapshots"))
    return customer_hours(result_store(filled, scratch_path(spark, "filled-feed")))


def next_outage_in_region(spark: SparkSession, base: str) -> DataFrame:
    """Time from the start of each ended outage to the next one in its region; NULL for a region's last outage."""
    clean = clean_extract(read_table(spark, base, "outage_records"), keep=("earliest", "regionName"))
    starts = clean.select("outage_id", F.lower(trimmed("regionName")).alias("region"), F.col("earliest").alias("started_at"),
                          utc_span("earliest", HOUR).alias("_hour"))
    rows = carried_along(starts, "region", "_hour", ["started_at", "outage_id"],
                         following={"next_outage_id": "outage_id", "next_start": "started_at"})
    gap = F.unix_micros("next_start") - F.unix_micros("started_at")
    return rows.select("outage_id", "region", "started_at", "next_outage_id", (gap / HOUR).alias("hours_to_next"))
