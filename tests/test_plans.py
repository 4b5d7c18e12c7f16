"""Physical-plan checks: no Cartesian products, no single-partition windows over
fact rows, pruned scans and pushed filters where the jobs rely on them."""

from conftest import data_dir

from tractscope.plans import features, outages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_geocode_broadcasts_the_zone_index_and_never_shuffles_points(spark):
    df = outages.geocode_outages(spark, data_dir("sf0.01"))
    plan = _plan(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan


def test_geocode_fallback_plan_has_no_cartesian_product(spark):
    df = outages.geocode_outages(spark, data_dir("sf0.01"), broadcast_bytes=0)
    plan = _plan(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # All grid levels are probed by one join on (level, cell) keys.
    assert "_lv" in plan


def test_survey_scan_prunes_columns_and_pushes_filters(spark):
    df = features.area_profile(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(year), IsNotNull(dataset), IsNotNull(geography)" in plan
    # The shapes scan for land area reads only the key and the area, never the rings.
    assert "ReadSchema: struct<GEOID:string,ALAND:double>" in plan
    assert "CartesianProduct" not in plan


def test_clean_extract_aggregates_map_side(spark):
    df = outages.clean_outage_extract(spark, data_dir("sf0.01"))
    plan = _plan(df)
    assert "partial_max" in plan or "HashAggregate" in plan
    assert "Window" not in plan
