"""Streaming rollups of the raw 10-minute outage feed.

Both jobs read the feed as a file stream.  Spark drops repeated deliveries with
``dropDuplicates`` under a watermark on ``scraped_at``, so its state holds the
scrapes of the allowed lateness only.  Each micro-batch is then folded into
tables with plain DataFrame aggregates:

* figures that can still change stay in an *open* table, one version per batch;
* an outage not seen for longer than the allowed lateness, or an hour that ended
  longer ago, is appended once to a *closed* table.

An outage that comes back later starts a new episode; readers combine the
episodes of an outage, so none of its history is lost.  A batch's output lies in
a folder named after the batch, so a batch that runs again after a stop replaces
its own rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractscope.functions.columns import trimmed
from tractscope.session import scratch_path
from tractscope.sources.tables import SCHEMAS, nan_as_null

#: How far behind the newest scrape a row may arrive.
LATE = "48 hours"
#: An outage missing from the newest scrapes for longer than this has ended.
ENDED_AFTER = "10 minutes"


def feed_stream(spark: SparkSession, base: str, name: str = "outage_snapshots",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed feed as a stream without repeated deliveries: ``<name>.parquet`` or a folder ``<name>`` in ``base``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feed = reader.parquet(f"{base}/{name}{{,.parquet}}")
    feed = feed.withColumns({c: nan_as_null(F.col(c)) for c in ("latitude", "longitude")})
    return feed.withWatermark("scraped_at", LATE)


def _batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batches of a table written batch by batch; empty before the first."""
    empty = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(path).select(*empty.columns)
    except AnalysisException:  # no batch has been written yet
        return empty


def _write_batch(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write one batch's rows, replacing those of an earlier try, and read them back."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/batch_id={batch_id}")


def _start(stream: DataFrame, fold, checkpoint: str, available_now: bool):
    writer = stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---- per-outage rollup -----------------------------------------------------------

LATEST = ["latitude", "longitude", "regionName", "cause"]
EPISODE = ("outage_id long, first_seen timestamp, last_seen timestamp, n_scrapes long, min_cust int, max_cust int, "
           "latitude double, longitude double, regionName string, cause string")


def as_episodes(scrapes: DataFrame) -> DataFrame:
    """Every scrape as an episode of its own, the starting point of :func:`combine_episodes`."""
    return scrapes.select("outage_id", F.col("scraped_at").alias("first_seen"), F.col("scraped_at").alias("last_seen"),
                          F.lit(1).cast("long").alias("n_scrapes"), F.col("est_cust_affected").alias("min_cust"),
                          F.col("est_cust_affected").alias("max_cust"), *LATEST)


def combine_episodes(episodes: DataFrame) -> DataFrame:
    """One row per outage from any number of its episodes; place, region and cause are the latest ones."""
    latest = F.max_by(F.struct(*LATEST), "last_seen")
    return episodes.groupBy("outage_id").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.sum("n_scrapes").alias("n_scrapes"), F.min("min_cust").alias("min_cust"), F.max("max_cust").alias("max_cust"),
        latest.alias("_latest")).select("outage_id", "first_seen", "last_seen", "n_scrapes", "min_cust", "max_cust",
                                        *[F.col(f"_latest.{c}").alias(c) for c in LATEST])


def _still_open(episodes: DataFrame) -> Column:
    """Whether a scrape that is not too late could still extend the episode.

    The newest scrape belongs to an open episode, so the open table itself tells it.
    """
    newest = episodes.agg(F.max("last_seen")).scalar()
    return F.col("last_seen") >= newest - F.expr(f"interval {LATE}")


def start_outage_rollup(spark: SparkSession, base: str, table_path: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the per-outage rollup into ``table_path``; returns the ``StreamingQuery``.

    ``table_path/ended`` gets every episode once, when it has ended for good.
    """
    def fold(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = _batches(session, f"{table_path}/open/batch_id={batch_id - 1}", EPISODE)
        carried = before.where(_still_open(before))
        episodes = _write_batch(combine_episodes(as_episodes(batch).unionByName(carried)), f"{table_path}/open", batch_id)
        _write_batch(episodes.where(~_still_open(episodes)), f"{table_path}/ended", batch_id)

    feed = feed_stream(spark, base, max_files_per_trigger=max_files_per_trigger)
    scrapes = feed.select("outage_id", "scraped_at", "est_cust_affected", *LATEST).dropDuplicates(["outage_id", "scraped_at"])
    return _start(scrapes, fold, checkpoint, available_now)


def outage_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Current row per outage, with its duration and whether it has ended by the newest scrape."""
    schema = f"{EPISODE}, batch_id long"
    episodes = _batches(spark, f"{table_path}/open", schema)
    last = F.lit(episodes.agg(F.max("batch_id")).scalar())
    # The last batch's open table still holds what that batch closed.
    ended = _batches(spark, f"{table_path}/ended", schema).where(F.col("batch_id") < last)
    current = combine_episodes(episodes.where(F.col("batch_id") == last).unionByName(ended))
    newest = current.agg(F.max("last_seen")).scalar()
    hours = (F.unix_micros("last_seen") - F.unix_micros("first_seen")) / F.lit(3.6e9)
    return current.select("outage_id", "first_seen", "last_seen", "n_scrapes", hours.alias("possible_duration_hours"),
                          "min_cust", "max_cust", *LATEST,
                          (F.col("last_seen") < newest - F.expr(f"interval {ENDED_AFTER}")).cast("int").alias("probably_ended"))


def snapshot_outage_rollup(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Run the per-outage rollup over what has landed and return the outage table.

    With ``out_dir`` the tables and the checkpoint stay there, and the next run goes on from them.
    """
    out = out_dir or scratch_path(spark, "snapshot_outage_rollup")
    start_outage_rollup(spark, base, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return outage_table(spark, f"{out}/table")


# ---- hourly load per region --------------------------------------------------------

SCRAPE = "region string, hour_start timestamp, scraped_at timestamp, outage_id long, est_cust_affected int"
HOUR = "region string, hour_start timestamp, active_outages long, scrapes long, peak_customers long"


def hourly_load(scrapes: DataFrame) -> DataFrame:
    """Active outages, scrapes and the peak of customers out per region and hour, from distinct scrapes."""
    hour = ["region", "hour_start"]
    load = (scrapes.groupBy(*hour, "scraped_at")
            .agg(F.count("*").alias("n"), F.sum(F.coalesce("est_cust_affected", F.lit(0))).alias("customers"))
            .groupBy(*hour).agg(F.sum("n").alias("scrapes"), F.max("customers").alias("peak_customers")))
    active = scrapes.select(*hour, "outage_id").distinct().groupBy(*hour).agg(F.count("*").alias("active_outages"))
    return load.join(active, hour).select(*hour, "active_outages", "scrapes", "peak_customers")


def _after_closed(scrapes: DataFrame, closed: DataFrame) -> DataFrame:
    """Scrapes of the hours after the last closed one; all regions close an hour together."""
    last = closed.agg(F.max("hour_start")).scalar()
    return scrapes.where(last.isNull() | (F.col("hour_start") > last))


def start_region_hourly(spark: SparkSession, base: str, table_path: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the hourly load per region into ``table_path``; returns the ``StreamingQuery``.

    ``table_path/closed`` gets every region-hour once, when no row for it can arrive any more.
    """
    def fold(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        newest = _write_batch(batch, f"{table_path}/scrapes", batch_id).agg(F.max("scraped_at")).scalar()
        known = _batches(session, f"{table_path}/scrapes", f"{SCRAPE}, batch_id long").where(F.col("batch_id") <= batch_id)
        closed = _batches(session, f"{table_path}/closed", f"{HOUR}, batch_id long").where(F.col("batch_id") < batch_id)
        over = F.col("hour_start") + F.expr("interval 1 hour") <= newest - F.expr(f"interval {LATE}")
        _write_batch(hourly_load(_after_closed(known, closed).where(over)), f"{table_path}/closed", batch_id)

    feed = feed_stream(spark, base, max_files_per_trigger=max_files_per_trigger)
    scrapes = feed.dropDuplicates(["outage_id", "scraped_at"]).select(
        F.lower(trimmed("regionName")).alias("region"), F.date_trunc("hour", "scraped_at").alias("hour_start"),
        "scraped_at", "outage_id", "est_cust_affected")
    return _start(scrapes, fold, checkpoint, available_now)


def region_hours(spark: SparkSession, table_path: str) -> DataFrame:
    """Current load of every region-hour: closed hours as stored, later ones from their scrapes so far."""
    closed = _batches(spark, f"{table_path}/closed", HOUR)
    scrapes = _batches(spark, f"{table_path}/scrapes", SCRAPE)
    return closed.unionByName(hourly_load(_after_closed(scrapes, closed)))


def snapshot_region_hourly_load(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Run the hourly load over what has landed and return every region-hour.

    With ``out_dir`` the tables and the checkpoint stay there, and the next run goes on from them.
    """
    out = out_dir or scratch_path(spark, "snapshot_region_hourly_load")
    start_region_hourly(spark, base, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return region_hours(spark, f"{out}/table")
