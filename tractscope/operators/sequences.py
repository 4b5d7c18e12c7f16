"""Values carried along an order within groups, where one group may hold most of the rows.

A window per group would put a whole group into one task. These scans cut each group into spans
(the days or hours of a feed): a task orders the rows of its spans, and one row per span, with what its
neighbours need to know of it, carries the values over the borders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def carried_along(df: DataFrame, group: str, span: str, order: list[str], filled: dict[str, str] | None = None,
                  following: dict[str, str] | None = None) -> DataFrame:
    """Add, for every row, values from the rows before or after it in its group.

    ``filled`` maps new columns to the column whose last known value, up to the row itself, they take: NULL
    before the first one. ``following`` maps new columns to the column of the next row that they take: NULL on a group's last row.
    ``order`` must be total within a group, and ``span`` must rise with it; neither ``group`` nor ``span`` may be NULL.
    A frame that is already partitioned by ``group`` and ``span`` is not shuffled again.
    """
    filled, following = filled or {}, following or {}
    at = F.struct(*order)
    borders = df.groupBy(group, span).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), at)).alias(f"_last_{n}") for n, c in filled.items()],
        *[F.min_by(c, at).alias(f"_first_{n}") for n, c in following.items()])
    spans = Window.partitionBy(group).orderBy(span)
    borders = borders.select(
        group, span,
        *[F.last(f"_last_{n}", ignorenulls=True).over(spans.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_before_{n}") for n in filled],
        *[F.lead(f"_first_{n}").over(spans).alias(f"_after_{n}") for n in following])
    inside = Window.partitionBy(group, span).orderBy(*order)
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = df.select("*", *[F.last(c, ignorenulls=True).over(so_far).alias(n) for n, c in filled.items()],
                     *[F.lead(c).over(inside).alias(n) for n, c in following.items()],
                     F.lead(F.lit(True), 1, False).over(inside).alias("_goes_on"))
    joined = rows.join(borders, [group, span], "left")
    return joined.select(
        *df.columns, *[F.coalesce(n, f"_before_{n}").alias(n) for n in filled],
        *[F.when(F.col("_goes_on"), F.col(n)).otherwise(F.col(f"_after_{n}")).alias(n) for n in following])
