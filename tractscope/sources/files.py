"""CSV and Parquet sinks and sources for hand-offs and stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as CSV with a header and ``NA`` for NULL; returns the path.

    Overwrite makes a rerun after a stop replace, not duplicate, the output.
    """
    df.write.mode(mode).option("header", True).option("nullValue", "NA").csv(path)
    return path


def csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`csv_sink` with a declared schema (``NA`` and empty are NULL)."""
    return (spark.read.schema(schema).option("header", True).option("nullValue", "NA")
            .option("emptyValue", None).csv(path))


def result_store(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Keep a result table as Parquet and return a DataFrame reading it back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
