import datetime as dt
import os

import pytest
from conftest import assert_same, data_dir, duck_query
from pyspark.sql import functions as F

from tractscope.operators.quantiles import grouped_medians
from tractscope.plans import outages
from tractscope.plans.reference_sql import reference_sql
from tractscope.session import scratch_path
from tractscope.sources.tables import SCHEMAS, read_table
from tractscope.streaming import snapshots, upsert


@pytest.mark.parametrize("name", ["snapshot_outage_rollup", "snapshot_region_hourly_load"])
def test_streams_match_reference_sql(spark, name):
    b = data_dir("odd")
    df = getattr(snapshots, name)(spark, b)
    assert_same(df, duck_query(b, reference_sql(name)), df.columns)


def _land(spark, tmp_path):
    """A made-up feed in four files: an outage that returns after nine days, a late row and a repeated delivery."""
    at = lambda day, hour, minute=0: dt.datetime(2020, 1, day, hour, minute)
    row = lambda t, oid, cust, region="North", cause="Storm": (t, oid, cust, 38.0, -122.0, region, cause, None, None, t)
    files = [
        [row(at(1, 0), 1, 5), row(at(1, 0, 10), 1, 9), row(at(1, 0, 10), 2, 4, "north ")],
        [row(at(2, 0), 3, None), row(at(1, 0, 20), 1, 7), row(at(1, 0, 10), 1, 9)],
        [row(at(6, 0), 5, 1)],
        [row(at(10, 0), 1, 2, cause="Repair"), row(at(10, 0, 20), 4, 3)],
    ]
    for rows in files:
        spark.createDataFrame(rows, SCHEMAS["outage_snapshots"]).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "outage_snapshots"))
        yield str(tmp_path)


def test_returning_outage_keeps_its_history_over_restarts(spark, tmp_path):
    out = scratch_path(spark, "rollup")
    for base in _land(spark, tmp_path):
        table = snapshots.snapshot_outage_rollup(spark, base, out)
        again = snapshots.snapshot_outage_rollup(spark, base, out)  # nothing new has landed
        assert sorted(table.collect()) == sorted(again.collect())
    got = {r.outage_id: r for r in table.collect()}
    assert (got[1].n_scrapes, got[1].min_cust, got[1].max_cust, got[1].cause) == (4, 2, 9, "Repair")
    assert (got[1].first_seen, got[1].last_seen) == (dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 10))
    assert [got[i].probably_ended for i in (1, 2, 3, 4, 5)] == [1, 1, 1, 0, 1]
    assert_same(table, snapshots.snapshot_outage_rollup(spark, base).toPandas().astype(object).where(
        lambda d: d.notna(), None).to_dict("records"))
    ended = spark.read.parquet(f"{out}/table/ended")
    assert sorted((r.outage_id, r.n_scrapes) for r in ended.collect()) == [(1, 3), (2, 1), (3, 1), (5, 1)]


def test_closed_hours_are_appended_once(spark, tmp_path):
    out = scratch_path(spark, "hours")
    for base in _land(spark, tmp_path):
        table = snapshots.snapshot_region_hourly_load(spark, base, out)
        snapshots.snapshot_region_hourly_load(spark, base, out)
    hours = {r.hour_start.day: (r.region, r.active_outages, r.scrapes, r.peak_customers) for r in table.collect()}
    assert hours == {1: ("north", 2, 4, 13), 2: ("north", 1, 1, 0), 6: ("north", 1, 1, 1), 10: ("north", 2, 2, 3)}
    closed = spark.read.parquet(f"{out}/table/closed")
    assert sorted(r.hour_start.day for r in closed.collect()) == [1, 2, 6]


def _one_shot(spark, b):
    rec = read_table(spark, b, "outage_records")
    geo = outages.geocode_outages(spark, b)
    last = rec.groupBy("outage_id").agg(F.max("extracted_at").alias("x"))
    cnt = geo.join(last, "outage_id").groupBy("GEOID").agg(F.count(F.lit(1)).alias("n"), F.max("x").alias("x"))
    med = grouped_medians(geo, ["GEOID"], ["outage_duration_hr", "mean_cust_affected"], ["d", "m"])
    rows = cnt.join(med, cnt.GEOID.eqNullSafe(med.GEOID), "left").select(cnt.GEOID, "n", "x", "d", "m").collect()
    return {r.GEOID: (r.n, r.x, r.d, r.m) for r in rows}


def test_upsert_resumes_and_equals_one_shot(spark):
    b = data_dir("sf0.001")
    store = scratch_path(spark, "upsert_store")
    # Apply part of the history, stop, then resume: the result equals one pass over everything.
    upsert.apply_landings(spark, b, store, days_per_run=90, through=dt.date(2020, 3, 1))
    upsert.apply_landings(spark, b, store, days_per_run=200)
    got = {r.GEOID: (r.n_outages, r.last_extracted_at, r.median_outage_duration_hr, r.median_mean_cust_affected)
           for r in upsert.current_rollup(spark, store).collect()}
    assert got == _one_shot(spark, b)


def test_upsert_ignores_a_half_written_commit(spark):
    b = data_dir("sf0.001")
    store = scratch_path(spark, "upsert_store")
    assert upsert.apply_landings(spark, b, store, days_per_run=90, through=dt.date(2020, 3, 1)) >= 1
    head = upsert._last_commit(spark, store)
    # A made-up leftover of a run stopped while writing its commit record.
    leftover = os.path.join(store, "_commits", f"version={head['version'] + 1}", "_temporary", "0")
    os.makedirs(leftover)
    with open(os.path.join(leftover, "part-00000.json"), "w") as fh:
        fh.write('{"last_landing": 4070908800000000}\n')
    assert upsert._last_commit(spark, store) == head
    upsert.apply_landings(spark, b, store, days_per_run=200)
    got = {r.GEOID: (r.n_outages, r.last_extracted_at, r.median_outage_duration_hr, r.median_mean_cust_affected)
           for r in upsert.current_rollup(spark, store).collect()}
    assert got == _one_shot(spark, b)


def test_upsert_takes_later_landings_of_the_same_and_the_next_day(spark, tmp_path):
    """Landings arrive file by file after runs without an end date."""
    b, store = data_dir("sf0.001"), scratch_path(spark, "upsert_store")
    records = spark.read.parquet(f"{b}/outage_records.parquet")
    cut = F.to_timestamp(F.lit("2020-02-03 11:00:00"))
    (tmp_path / "tract_shapes.parquet").symlink_to(f"{b}/tract_shapes.parquet")
    landed = str(tmp_path / "outage_records.parquet")
    for part in (records.where(F.col("extracted_at") <= cut), records.where((F.col("extracted_at") > cut) & (F.to_date("extracted_at") <= F.to_date(cut))),
                 records.where(F.to_date("extracted_at") > F.to_date(cut))):
        part.write.mode("append").parquet(landed)
        upsert.apply_landings(spark, str(tmp_path), store, days_per_run=400)
    got = {r.GEOID: (r.n_outages, r.last_extracted_at, r.median_outage_duration_hr, r.median_mean_cust_affected)
           for r in upsert.current_rollup(spark, store).collect()}
    assert got == _one_shot(spark, b)
