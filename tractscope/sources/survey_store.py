"""Survey estimates kept as a table in parts by year and state.

A part's folder is named after its year and its state's text behind a prefix: an empty state gets a part of its
own, and codes such as 06 stay text. The columns ``year`` and ``state`` stay in the files as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractscope.sources.tables import SCHEMAS

#: Most files that one part's rows are dealt to.
FILES_PER_PART = 16
PART_COLUMNS = [T.StructField("part_year", T.IntegerType()), T.StructField("part_state", T.StringType())]


def part_name(state: Column) -> Column:
    """Folder name of a state: its text in hexadecimal, since not every file system tells case or keeps outer blanks."""
    return F.concat(F.lit("x"), F.lower(F.hex(F.encode(state, "UTF-8"))))


def load_release(release: DataFrame, store: str) -> None:
    """Store a release of survey rows; it replaces the parts of the years and states that it holds, and no others.

    Rows equal in area, dataset, variable and year are copies and are stored once.
    """
    part = {"part_year": F.col("year"), "part_state": part_name(F.col("state")),
            "_file": F.pmod(F.xxhash64("GEOID"), F.lit(FILES_PER_PART))}
    # rows are dealt to the files that they end up in before copies are dropped: one shuffle does both
    rows = release.withColumns(part).repartition(*part).dropDuplicates([*part, "GEOID", "dataset", "variable"]).drop("_file")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part_year", "part_state").parquet(store)


def survey_parts(spark: SparkSession, store: str, years: list[int] | None = None, states: list[str] | None = None) -> DataFrame:
    """Stored rows of the wanted years and states; other parts are not read."""
    schema = T.StructType([*SCHEMAS["acs_estimates"].fields, *PART_COLUMNS])
    rows = spark.read.schema(schema).parquet(store)
    if years is not None:
        rows = rows.where(F.col("part_year").isin(years))
    if states is not None:
        names = ["x" + s.encode().hex() for s in states]
        rows = rows.where(F.col("part_state").isin(names))
    return rows.drop("part_year", "part_state")
