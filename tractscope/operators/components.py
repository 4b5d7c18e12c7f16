"""Connected components of a link table, as joins and aggregates.

Alternates two steps until nothing changes: every node hands its larger
neighbours to its smallest one, then its smaller neighbours.  Links thus turn
into stars around each component's smallest node in a number of rounds that
grows with the logarithm of the longest chain.  No node's neighbours are gathered: each
step needs only the smallest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractscope.session import scratch_path
from tractscope.sources.files import result_store


def _stored(df: DataFrame, name: str) -> DataFrame:
    return result_store(df, scratch_path(df.sparkSession, name))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("_least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("_least"))
    moved = links.join(least, "a").where(F.col("b") != F.col("_least")).select(F.col("b").alias("a"), F.col("_least").alias("b"))
    return moved.union(least.select("a", F.col("_least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``links`` (``a``, ``b``) but the roots themselves.

    ``root`` is the smallest node of the component.  Links to oneself and repeated
    links are fine; an empty table gives an empty result.
    """
    stars = _stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a > b").distinct(), "links")
    seen = _state(stars)
    while seen[0]:
        stars = _stored(_small_star(_large_star(stars)), "stars")
        now = _state(stars)
        if now == seen:
            break
        seen = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
