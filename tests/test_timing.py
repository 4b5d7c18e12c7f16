import datetime as dt
import random

import pytest
from conftest import assert_same, data_dir, duck_query
from pyspark.sql import functions as F

from tractscope.operators.sequences import carried_along
from tractscope.plans import timing
from tractscope.plans.reference_sql import reference_sql
from tractscope.streaming.snapshots import snapshot_outage_rollup


@pytest.mark.parametrize("base", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["customer_hours_lost", "next_outage_in_region"])
def test_jobs_match_reference_sql(spark, base, name):
    df = getattr(timing, name)(spark, data_dir(base))
    assert_same(df, duck_query(data_dir(base), reference_sql(name)), df.columns)


def test_values_carried_over_span_borders_equal_a_plain_scan(spark):
    rng = random.Random(5)
    rows = [("hot" if i % 3 else f"g{i % 7}", i // 10, i, rng.choice([None, None, None, i])) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, span long, at long, v long").repartition(5)
    got = {r["at"]: (r["kept"], r["next_at"]) for r in
           carried_along(df, "g", "span", ["at"], filled={"kept": "v"}, following={"next_at": "at"}).collect()}
    last, want = {}, {}
    for g, _, at, v in rows:
        kept = v if v is not None else last.get(g, (None, None))[0]
        if g in last:
            want[last[g][1]] = (want[last[g][1]][0], at)
        want[at], last[g] = (kept, None), (kept, at)
    assert got == want


def test_one_outage_with_most_of_the_feed_is_spread_over_tasks(spark):
    start = dt.datetime(2020, 1, 1)
    rows = [(1 if i % 3 else i, start + dt.timedelta(minutes=10 * i), "r", i) for i in range(5000)]
    feed = spark.createDataFrame(rows, "outage_id long, scraped_at timestamp, regionName string, est_cust_affected int")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = timing.filled_feed(feed).where("outage_id = 1").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(tasks) == 8 and max(r["count"] for r in tasks) < 3333 / 2


def test_outage_hours_add_up_to_the_durations_of_the_feed(spark):
    base = data_dir("sf0.01")
    total = timing.customer_hours_lost(spark, base).agg(F.sum("outage_hours")).first()[0]
    assert total == pytest.approx(snapshot_outage_rollup(spark, base).agg(F.sum("possible_duration_hours")).first()[0])


def test_small_feed_parts_are_not_joined_into_large_ones(spark):
    start = dt.datetime(2020, 1, 1)
    feed = spark.createDataFrame([(i, start + dt.timedelta(minutes=10 * j), "r", 1) for i in range(100) for j in range(3)],
                                 "outage_id long, scraped_at timestamp, regionName string, est_cust_affected int")
    parts = timing.filled_feed(feed).groupBy(F.spark_partition_id().alias("part")).count().collect()
    assert sum(p["count"] for p in parts) == 300
    assert len(parts) == int(spark.conf.get("spark.sql.shuffle.partitions"))
