"""Global order without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` pulls every row into one task.
These helpers range-partition by the order key instead, number rows within
each range partition, and add the row counts of all earlier partitions (a
table with one row per partition, so tiny).  The range-partitioned frame is
checkpointed first, so the counts and the numbering see the same partitions
even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractscope.session import checkpoint_root


def _ranged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    checkpoint_root(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)


def _offsets(ranged: DataFrame, sums: dict[str, Column]) -> DataFrame:
    per = ranged.groupBy("_pid").agg(*[c.alias(k) for k, c in sums.items()])
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return per.select("_pid", *[F.coalesce(F.sum(k).over(w), F.lit(0)).alias(f"_off_{k}") for k in sums])


def global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based consecutive position of each row in ``order`` (make it total for ties)."""
    r = _ranged(df, order, partitions)
    offs = _offsets(r, {"n": F.count(F.lit(1))})
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    return (r.join(F.broadcast(offs), "_pid")
            .withColumn(name, (F.col("_off_n") + local).cast("long"))
            .drop("_pid", "_off_n"))


def running_sums(df: DataFrame, order: list[Column], values: dict[str, Column],
                 partitions: int | None = None) -> DataFrame:
    """Add cumulative sums of ``values`` (name -> expression) along a total ``order``."""
    r = _ranged(df.withColumns(values), order, partitions)
    offs = _offsets(r, {k: F.sum(k) for k in values})
    w = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = r.join(F.broadcast(offs), "_pid")
    out = out.withColumns({f"cum_{k}": F.col(f"_off_{k}") + F.sum(k).over(w) for k in values})
    return out.drop("_pid", *[f"_off_{k}" for k in values])


def rank_within(df: DataFrame, groups: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: 1-based position within each group, without a window per group.

    Groups may be few and huge (a class label), so rows are ranked globally by
    (groups, order) and each group's first global position is subtracted.
    """
    g = global_rank(df, [F.col(c) for c in groups] + order, "_g")
    first = g.groupBy(*groups).agg(F.min("_g").alias("_first"))
    return g.join(first, groups).withColumn(name, F.col("_g") - F.col("_first") + 1).drop("_g", "_first")
