"""Keep a per-tract outage rollup current as daily extract landings arrive.

State lives in versioned folders under one store path:

* ``outages/v<N>``: the latest landing of every outage seen so far, already
  cleaned and geocoded (``geoids`` holds its tracts);
* ``rollup/v<N>``: one row per tract (NULL tract included);
* ``landed/v<N>`` and ``touched/v<N>``: the run's geocoded landings and the
  tracts whose rollup rows it recomputes;
* ``_commits/version=<N>``: written last, so a version exists only once both tables
  are complete.

Each run takes the landings of the next days that came after the last one applied,
keeps the latest landing per outage (a later landing replaces an earlier one),
geocodes only the new landings, and recomputes the rollup only for tracts that
gained or lost an outage.  A run stopped half way leaves no commit and is
simply redone, which makes the merge safe to resume.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tractscope.operators.outages import latest_landing, issue_column
from tractscope.operators.quantiles import grouped_medians, null_safe_join
from tractscope.operators.spatial import GridIndex, point_in_polygon_join
from tractscope.functions.columns import range_midpoint
from tractscope.session import scratch_path
from tractscope.sources.tables import read_table, zone_scan

ROLLUP_COLUMNS = ["GEOID", "n_outages", "median_outage_duration_hr", "median_mean_cust_affected", "last_extracted_at"]


def _last_commit(spark: SparkSession, store: str) -> dict | None:
    """The newest committed version and its last applied landing (UTC microseconds), or None before the first commit.

    Commit records are written through Spark like the tables, so the store can
    live on any file system the cluster shares; a record half written by a
    stopped run sits in a hidden temporary folder and is not read.
    """
    try:
        head = (spark.read.schema("last_landing long, version int").json(f"{store}/_commits")
                .agg(F.max("version").alias("version"), F.max_by("last_landing", "version").alias("last_landing")).first())
    except AnalysisException:
        return None
    return None if head is None or head["version"] is None else {"version": head["version"],
                                                                  "last_landing": head["last_landing"]}


def _commit(spark: SparkSession, store: str, info: dict) -> None:
    """Record a version once both of its tables are complete."""
    (spark.createDataFrame([(info["last_landing"],)], "last_landing long").coalesce(1)
     .write.mode("overwrite").json(f"{store}/_commits/version={info['version']}"))


def _prepare(landings: DataFrame, index: GridIndex) -> DataFrame:
    """Latest landing per outage within the batch, with its clean measures and tracts."""
    latest = latest_landing(landings)
    clean = (latest.withColumn("outage_duration_hr", F.col("possible_duration_hours"))
             .withColumn("mean_cust_affected", range_midpoint("min_estCustAffected", "max_estCustAffected"))
             .withColumn("issue", issue_column()))
    pts = clean.select("outage_id", "extracted_at", "probably_ended", "outage_duration_hr", "mean_cust_affected",
                       "longitude", "latitude")
    geo = point_in_polygon_join(pts, None, index=index, point_key="outage_id")
    return geo.groupBy("outage_id").agg(
        F.first("extracted_at").alias("extracted_at"), F.first("probably_ended").alias("probably_ended"),
        F.first("outage_duration_hr").alias("outage_duration_hr"),
        F.first("mean_cust_affected").alias("mean_cust_affected"),
        F.sort_array(F.collect_list("GEOID")).alias("geoids"))


def rollup_of(state: DataFrame) -> DataFrame:
    """Per-tract rollup of the ended outages in the state (NULL tract is one group)."""
    rows = (state.where(F.col("probably_ended") == 1)
            .select("outage_id", "extracted_at", "outage_duration_hr", "mean_cust_affected",
                    F.explode_outer("geoids").alias("GEOID")))
    counts = rows.groupBy("GEOID").agg(F.count(F.lit(1)).alias("n_outages"),
                                       F.max("extracted_at").alias("last_extracted_at"))
    med = grouped_medians(rows, ["GEOID"], ["outage_duration_hr", "mean_cust_affected"],
                          ["median_outage_duration_hr", "median_mean_cust_affected"])
    return null_safe_join(counts, med, ["GEOID"], "left").select(*ROLLUP_COLUMNS)


def apply_landings(spark: SparkSession, base: str, store: str, days_per_run: int = 31,
                   through: dt.date | None = None, max_runs: int | None = None) -> int:
    """Merge pending daily landings into the store, ``days_per_run`` days per committed version.

    Returns the number of versions committed.  Safe to call again after a stop.
    """
    records = read_table(spark, base, "outage_records")
    day = F.to_date("extracted_at")
    index = GridIndex(zone_scan(spark, base)).persist()
    runs = 0
    while max_runs is None or runs < max_runs:
        head = _last_commit(spark, store)
        pending = records if head is None else records.where(F.col("extracted_at") > F.timestamp_micros(F.lit(head["last_landing"])))
        if through is not None:
            pending = pending.where(day <= F.lit(through))
        first = pending.select(F.min(day)).first()[0]
        if first is None:
            break
        upto = first + dt.timedelta(days=days_per_run - 1)
        if through is not None and upto > through:
            upto = through
        batch = pending.where(day <= F.lit(upto))
        version = (head["version"] + 1) if head else 1
        # The batch's geocoded landings feed the merge, the touched tracts and the rollup: write them once.
        new_path = os.path.join(store, "landed", f"v{version}")
        _prepare(batch, index).write.mode("overwrite").parquet(new_path)
        new = spark.read.parquet(new_path)
        last = new.select(F.unix_micros(F.max("extracted_at"))).first()[0]
        if head:
            old = spark.read.parquet(os.path.join(store, "outages", f"v{head['version']}"))
            merged = old.unionByName(new)
            state = (merged.groupBy("outage_id").agg(F.max(F.struct("extracted_at", *[c for c in new.columns
                                                                                       if c not in ("outage_id", "extracted_at")])).alias("_r"))
                     .select("outage_id", "_r.*"))
            replaced = old.join(new.select("outage_id"), "outage_id", "left_semi")
            touched = (replaced.select(F.explode_outer("geoids").alias("GEOID"))
                       .unionByName(new.select(F.explode_outer("geoids").alias("GEOID"))).distinct())
        else:
            state, touched = new, None
        state_path = os.path.join(store, "outages", f"v{version}")
        state.write.mode("overwrite").parquet(state_path)
        state = spark.read.parquet(state_path)
        if touched is None:
            rollup = rollup_of(state)
        else:
            touched_path = os.path.join(store, "touched", f"v{version}")
            touched.write.mode("overwrite").parquet(touched_path)
            touched = spark.read.parquet(touched_path)
            prev = spark.read.parquet(os.path.join(store, "rollup", f"v{head['version']}"))
            keep = null_safe_join(prev, touched, ["GEOID"], "left_anti")
            affected_state = state.where(F.exists("geoids", lambda g: g.isNotNull()) | (F.size("geoids") == 0))
            redo = rollup_of(affected_state.join(
                state.select("outage_id", F.explode_outer("geoids").alias("GEOID"))
                .transform(lambda d: null_safe_join(d, touched, ["GEOID"], "left_semi"))
                .select("outage_id").distinct(), "outage_id", "left_semi"))
            redo = null_safe_join(redo, touched, ["GEOID"], "left_semi")
            rollup = keep.unionByName(redo)
        rollup.write.mode("overwrite").parquet(os.path.join(store, "rollup", f"v{version}"))
        _commit(spark, store, {"version": version, "last_landing": last})
        runs += 1
    index.unpersist()
    return runs


def current_rollup(spark: SparkSession, store: str) -> DataFrame:
    head = _last_commit(spark, store)
    if head is None:
        return spark.createDataFrame([], "GEOID string, n_outages long, median_outage_duration_hr double, "
                                         "median_mean_cust_affected double, last_extracted_at timestamp")
    return spark.read.parquet(os.path.join(store, "rollup", f"v{head['version']}"))


def upsert_area_rollup(spark: SparkSession, base: str, days_per_run: int = 150) -> DataFrame:
    """Merge every daily landing into a fresh rollup store, in day order, and return the final rollup."""
    store = scratch_path(spark, "area_rollup_store")
    apply_landings(spark, base, store, days_per_run=days_per_run)
    return current_rollup(spark, store)
