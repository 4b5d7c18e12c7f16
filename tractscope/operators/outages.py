"""Ended-outage extract cleaning and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractscope.functions.columns import range_midpoint

CLEAN_COLUMNS = ["outage_id", "outage_duration_hr", "mean_cust_affected", "latitude", "longitude", "issue"]


#: What the clean extract needs of a landing.
MEASURES = ("possible_duration_hours", "min_estCustAffected", "max_estCustAffected", "latitude", "longitude", "probably_ended")


def latest_landing(records: DataFrame, columns: tuple[str, ...] = MEASURES, key: str = "outage_id",
                   version: str = "extracted_at") -> DataFrame:
    """``columns`` of the landing with the greatest ``version`` per ``key``.

    One ``max_by`` per column keeps numbers in a hash aggregate without sorts
    and lets the scan skip all other columns.  Rows equal in key and version are
    copies, so the columns come from equal rows.
    """
    return records.groupBy(key).agg(F.max(version).alias(version), *[F.max_by(c, version).alias(c) for c in columns])


def issue_column() -> F.Column:
    """First failed validation check of a cleaned outage, or NULL."""
    dur = F.col("outage_duration_hr")
    lo, hi = F.col("min_estCustAffected"), F.col("max_estCustAffected")
    return (F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("no_location"))
            .when(dur.isNull() | (dur < 0), F.lit("bad_duration"))
            .when(lo.isNull() | hi.isNull() | (lo > hi), F.lit("bad_customers")))


def clean_extract(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per ended outage (its latest landing), with derived measures and an ``issue`` flag.

    ``keep`` names further landing columns to carry along (for example ``cause``).
    """
    latest = latest_landing(records, (*MEASURES, *[c for c in keep if c not in MEASURES])).where(F.col("probably_ended") == 1)
    return (latest
            .withColumn("outage_duration_hr", F.col("possible_duration_hours"))
            .withColumn("mean_cust_affected", range_midpoint("min_estCustAffected", "max_estCustAffected"))
            .withColumn("issue", issue_column())
            .select(*CLEAN_COLUMNS, *keep))
