"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of documents in a seeded random order, repeated up to
``max_repeats`` times.  A document's virtual time is the tokens its source has sent up to the
document's middle, divided by the source's target.  All sources stand in one global order by that time, in
which each progresses in proportion to its target, and the order is cut where the total budget is spent.

No window runs over a whole source and nothing is sorted as a whole: running totals come from hash ranges of a source's
order, and the global cut from token sums of ever narrower ranges of time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractscope.llm.text import SPACED_WORD, stored


#: Ranges of virtual time whose tokens are added up at once, and how often the last one is divided again.
TIME_RANGES = 4096
TIME_ROUNDS = 3


def word_count(text: str = "text"):
    """Words between blanks; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("long")


def shuffled(text_col: str, keep: Sequence[str], seed: int) -> Column:
    """A document's place in its source's seeded order: 63 random bits, of which the first 12 name its range."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(c) for c in keep], F.col(text_col)), 1)


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int = 3,
                   budget_share: float = 1.0) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row per source with its ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn.  The budget
    (``budget_share`` of all tokens) is dealt by weight; a target stops at
    ``max_repeats`` times its source's size and the excess is dealt again by weight until
    no target is above its limit.  The closed form orders sources by how early
    they reach their limit and finds the common level of the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    pick = F.array(*[F.lit(float(w)) for w in weights])
    s = (sizes.withColumn("_w", F.element_at(pick, (F.row_number().over(by_name) - 1) % len(weights) + 1))
         .withColumn("_cap", F.col("source_size") * float(max_repeats)))
    order = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    before, whole = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    s = s.withColumns({
        "_level": (F.sum("source_size").over(whole) * budget_share - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        / (F.sum("_w").over(whole) - F.coalesce(F.sum("_w").over(before), F.lit(0.0)))})
    # the first source that its own level does not fill sets the level of all later ones
    unfilled = F.when(F.col("_level") * F.col("_w") <= F.col("_cap"), F.struct(F.row_number().over(order), "_level"))
    s = s.withColumn("_common", F.min(unfilled).over(whole)["_level"])
    return s.select("source", "source_size",
                    F.least("_cap", F.coalesce(F.col("_common") * F.col("_w"), F.col("_cap"))).alias("target"))


def virtual_time(copy) -> Column:
    """When the queue sends a document for the ``copy``-th time, counted from 0; null if its source has no target."""
    return F.when(F.col("target") > 0, (copy * F.col("source_size") + F.col("_sent") - F.col("size") / 2) / F.col("target"))


def cut_time(queue: DataFrame, max_repeats: int) -> float:
    """Virtual time before which all sources together send the sum of their targets, or as little less as documents allow.

    Each round adds up the tokens of ``TIME_RANGES`` ranges and looks closer at the one in which the budget runs out.
    """
    copies = queue.select("size", F.explode(F.array(*[virtual_time(F.lit(i)) for i in range(max_repeats)])).alias("time"))
    sources = queue.groupBy("source").agg(F.max("target").alias("target"))
    left = sources.agg(F.sum("target")).first()[0] or 0.0
    low, width = 0.0, (copies.agg(F.max("time")).first()[0] or 0.0) + 1.0
    for _ in range(TIME_ROUNDS):
        place = F.floor((F.col("time") - low) / (width / TIME_RANGES))
        sums = (copies.where(F.col("time").isNotNull()).groupBy(place.alias("place")).agg(F.sum("size").alias("tokens"))
                .where(F.col("place").between(0, TIME_RANGES - 1)).orderBy("place").collect())
        for r in sums:
            if r["tokens"] > left + 1e-6:
                low, width = low + r["place"] * (width / TIME_RANGES), width / TIME_RANGES
                break
            left -= r["tokens"]
        else:
            return low + width
    return low


def fair_queue(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, seed: int = 17,
               keep: Sequence[str] = ("doc_id",), text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: the ``keep`` columns, ``size``, ``source_size``, ``target``, ``repeats``, ``finish`` and ``order``.

    ``repeats`` tells how often the mix takes the document (0 to ``max_repeats``): as often as its virtual
    time comes before the global cut.  ``finish`` is when its source has first sent all of it.  As a document's middle counts,
    each source misses its share of the budget by half a document at most.  Equal input gives equal output.

    Null sources form a source of their own; null or blank texts have size 0 and
    go with their neighbours in the order.  Repeated rows count each on its own.
    An empty table gives an empty result.
    """
    d = docs.select(*[F.col(c).alias(f"_keep_{c}") for c in keep], F.col(source_col).alias("source"),
                    word_count(text_col).alias("size"),
                    shuffled(text_col, keep, seed).alias("_order"))
    d = stored(d.withColumn("_range", F.shiftright("_order", 51)), "document-sizes")
    parts = d.groupBy("source", "_range").agg(F.sum("size").alias("_sum"))
    sizes = parts.groupBy("source").agg(F.sum("_sum").alias("source_size"))
    # written, so that their known size lets Spark send them to the documents instead of gathering each source
    targets = stored(source_targets(sizes, weights, max_repeats), "source-targets")
    before = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("source", "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    starts = starts.withColumnRenamed("source", "_s")
    targets = targets.withColumnRenamed("source", "_t")
    inside = (Window.partitionBy("source", "_range").orderBy("_order", *[f"_keep_{c}" for c in keep], "size")
              .rowsBetween(Window.unboundedPreceding, 0))
    d = d.withColumn("_inside", F.sum("size").over(inside))
    d = (d.join(starts.withColumnRenamed("_range", "_r"),
                F.col("source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")))
         .join(targets, F.col("source").eqNullSafe(F.col("_t"))))
    queue = stored(d.withColumn("_sent", F.col("_start") + F.col("_inside")).drop("_start", "_inside", "_range", "_r", "_s", "_t"), "source-queues")
    end = cut_time(queue, max_repeats)
    taken = sum((F.coalesce((virtual_time(F.lit(i)) < end).cast("int"), F.lit(0)) for i in range(max_repeats)), F.lit(0))
    return queue.select(*[F.col(f"_keep_{c}").alias(c) for c in keep], "source", "size", "source_size", "target",
                        F.when(F.col("source_size") > 0, taken).otherwise(1).cast("int").alias("repeats"),
                        F.when(F.col("target") > 0, F.col("_sent") / F.col("target")).otherwise(0.0).alias("finish"),
                        F.col("_order").alias("order"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, seed: int = 17,
                  id_col: str = "doc_id") -> DataFrame:
    """The mixed corpus: whole input rows, each as often as :func:`fair_queue` takes it.

    Along a source's order the repeats only fall, by one at most, so one cut point
    per source tells them; the texts are never shuffled.  Rows that repeat both id and text are taken alike, so where
    the cut falls among them a source can miss its target by all of them.  Null texts and sources are mixed like others.
    """
    queue = fair_queue(docs, weights, max_repeats, seed, keep=(id_col,))
    cuts = queue.groupBy("source").agg(F.max(F.struct("repeats", "order")).alias("_most"),
                                       F.min("repeats").alias("_least"))
    cuts = stored(cuts.select(F.col("source").alias("_source"), "_most", "_least"), "source-cuts")
    order = shuffled("text", (id_col,), seed)
    times = F.when(order <= F.col("_most.order"), F.col("_most.repeats")).otherwise(F.col("_least"))
    return (docs.join(cuts, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times)))
            .select(*[docs[c] for c in docs.columns]))
