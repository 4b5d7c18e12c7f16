import datetime as dt
import math
import random

import pytest
from conftest import assert_same, data_dir, duck_query

from tractscope.operators.events import EARTH_RADIUS_KM, linked_events
from tractscope.plans import burden, features
from tractscope.plans.reference_sql import reference_sql


def _km(a, b):
    (x1, y1), (x2, y2) = [[math.radians(v) for v in p] for p in (a, b)]
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(h))


@pytest.mark.parametrize("spread,hours", [(0.3, 30), (0.05, 4), (3.0, 400)])
def test_linked_events_match_all_pairs(spark, spread, hours):
    """Made-up outages, some at the same point, some touching in time or lasting no time at all."""
    rng = random.Random(7)
    start = dt.datetime(2020, 10, 1)
    rows = []
    for i in range(150):
        x, y = (-121.0 + rng.random() * spread, 38.0 + rng.random() * spread) if i % 5 else (-121.0, 38.0)
        s = start + dt.timedelta(hours=rng.randrange(300))
        rows.append((1000 - i, s, s + dt.timedelta(hours=rng.randrange(hours)), x, y))
    event = {r[0]: r[0] for r in rows}
    links = [(a[0], b[0]) for a in rows for b in rows
             if a[0] < b[0] and a[1] <= b[2] and b[1] <= a[2] and _km(a[3:], b[3:]) <= 5]
    for _ in rows:
        for a, b in links:
            event[a] = event[b] = min(event[a], event[b])
    df = spark.createDataFrame(rows, "outage_id long, earliest timestamp, latest timestamp, longitude double, latitude double")
    assert {r.outage_id: r.event_id for r in linked_events(df, 5.0).collect()} == event
    assert linked_events(df.limit(0), 5.0).count() == 0


def test_shutoff_events_hold_every_shutoff_once(spark):
    b = data_dir("sf0.001")
    (want,) = duck_query(b, """
        WITH latest AS (SELECT * FROM outage_records QUALIFY row_number() OVER (PARTITION BY outage_id ORDER BY extracted_at DESC) = 1)
        SELECT count(*) AS n FROM latest WHERE probably_ended = 1 AND lower(trim(cause)) = 'public safety shutoff'
          AND latitude IS NOT NULL AND longitude IS NOT NULL AND latest >= earliest""")
    assert sum(r.outages for r in burden.shutoff_events(spark, b).collect()) == want["n"] > 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_restoration_estimate_error_matches_reference_sql(spark, name):
    b = data_dir(name)
    df = burden.restoration_estimate_error(spark, b)
    assert_same(df, duck_query(b, reference_sql("restoration_estimate_error")), df.columns)


def test_burden_is_weighted_by_members(spark):
    shares = {g: 0.0 for g in burden.GROUP_TOTALS} | {"all": 1.0}
    totals = {t: 100.0 for t in burden.GROUP_TOTALS.values()}
    tracts = [shares | totals | {"prop_white": 0.5, "interruptions": 2.0, "hours": 4.0},
              shares | totals | {"prop_white": None, "B25003_001": 300.0, "interruptions": 0.0, "hours": 0.0}]
    schema = ", ".join(f"{c} double" for c in tracts[0])
    rows = burden.burden_by_group(spark.createDataFrame([tuple(t.values()) for t in tracts], schema)).collect()
    got = {r.group_name: tuple(r)[1:] for r in rows}
    assert len(got) == 21
    assert got["all"] == (400.0, 0.5, 1.0) and got["prop_white"] == (50.0, 2.0, 4.0) and got["prop_asian"] == (0.0, None, None)
    assert len(burden.burden_by_group(spark.createDataFrame([], schema)).collect()) == 21


def test_profile_reliability_follows_the_margins(spark):
    b = data_dir("odd")
    got = {(r.GEOID, r.variable): r for r in features.profile_reliability(spark, b).collect()}
    profile = {r.GEOID: r for r in features.area_profile(spark, b, state="06").collect()}
    assert len(got) == 18 * len(profile)
    moe, est = {}, {}
    for r in duck_query(b, "SELECT * FROM acs_estimates WHERE year = 2018 AND geography = 'tract'"):
        ok = lambda v: None if v is None or math.isnan(v) else v
        moe[r["GEOID"], r["variable"]], est[r["GEOID"], r["variable"]] = ok(r["moe"]), ok(r["estimate"])
    degrees = [f"B15003_{i:03d}" for i in range(21, 26)]  # associate's to doctorate
    checked = 0
    for tract in profile:
        for share, total, lines in [("prop_white", "B03002_001", ["B03002_003"]), ("prop_renter", "B25003_001", ["B25003_003"]),
                                    ("prop_college", "B15003_001", degrees)]:
            row, t = got[tract, share], est.get((tract, total))
            errors = [moe.get((tract, v)) for v in [*lines, total]]
            if row.share is None or not t or None in errors:
                assert row.share_moe is None and row.relative_error is None
                continue
            e2, of_total = sum(e * e for e in errors[:-1]), (row.share * errors[-1]) ** 2
            want = math.sqrt(e2 - of_total if e2 >= of_total else e2 + of_total) / t
            assert math.isclose(row.share_moe, want, rel_tol=1e-9)
            assert row.relative_error is None if row.share == 0 else math.isclose(row.relative_error, want / 1.645 / row.share)
            checked += 1
    assert checked
