"""With two states landed, the profile and everything built on it cover the same one."""

from conftest import data_dir
from pyspark.sql import functions as F

from tractscope.plans import features, flagship
from tractscope.sources.tables import SCHEMAS


def test_profile_and_event_tables_cover_the_same_state(spark, tmp_path):
    base = data_dir("sf0.001")
    for name in SCHEMAS:
        df = spark.read.parquet(f"{base}/{name}.parquet")
        if "GEOID" in df.columns:                                # the made-up second state copies the first one's tracts
            far = df.withColumn("GEOID", F.concat(F.lit("41"), F.substring("GEOID", 3, 20)))
            if "state" in df.columns:
                far = far.withColumn("state", F.lit("41"))
            if "rings" in df.columns:
                far = far.withColumn("rings", F.expr("transform(rings, r -> transform(r, p -> struct(p.x + 50 AS x, p.y AS y)))"))
            df = df.unionByName(far)
        if name == "outage_records":
            df = df.unionByName(df.withColumn("longitude", F.col("longitude") + 50).withColumn("outage_id", -F.col("outage_id")))
        df.write.parquet(f"{tmp_path}/{name}")
    base = str(tmp_path)
    profiled = {r.GEOID for r in features.write_area_profile(spark, base).collect()}
    assert profiled == {r.GEOID for r in features.race_features(spark, base).collect()}
    assert {g[:2] for g in profiled} == {"06"}
    events = {r.GEOID: r.prop_white for r in flagship.area_event_table_job(spark, base).collect()}
    assert {g[:2] for g in events if g} == {"06", "41"}
    assert all(white is None for g, white in events.items() if g not in profiled)
    quiet = {r.GEOID for r in flagship.tracts_without_outages(spark, base).collect()}
    assert quiet == profiled - set(events)
