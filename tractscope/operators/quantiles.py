"""Exact grouped quantiles that stay safe under heavy key skew.

Spark's exact ``percentile``/``median`` buffers every value of a group in one
task, so a key holding a third of all rows would sit in one task's memory.
Here each group's quantile is found in two passes that both aggregate
map-side:

1. a mergeable ``percentile_approx`` sketch, the count and min/max per group
   bracket each target rank to a narrow value range;
2. per group, the count of values below the bracket, the counts of values
   equal to its ends and the sorted values strictly inside it (about
   ``6 / accuracy`` of the group) give the exact order statistics.

A group so large that its bracket could still hold more than ``max_window``
values first gets its bracket narrowed by sketch rounds over its own rows;
tied values at the target rank end up at a bracket end, where they are only
counted.

Linear interpolation follows the usual definition: the q-quantile of m sorted
values sits at position ``1 + q (m - 1)``; the median of an even count is the
mean of the two middle values.  Groups whose bracket misses a target (the
sketch's error bound makes this rare) are redone with the full range.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000
# Most bracketed values one group may send to a single task when its rank is resolved.
DEFAULT_MAX_WINDOW = 1_000_000


def _long(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    stacked = F.explode(F.array(*[F.struct(F.lit(v).alias("var"), F.col(v).cast("double").alias("v"))
                                  for v in values]))
    return df.select(*keys, stacked.alias("_s")).select(*keys, "_s.var", "_s.v").where(F.col("v").isNotNull())


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as an ordinary key value (a NULL group is a group)."""
    r = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_rk_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_rk_{k}" for k in keys])


def exact_quantiles(df: DataFrame, keys: list[str], values: list[str], probs: list[float],
                    accuracy: int = DEFAULT_ACCURACY, small_group: int = 2048,
                    max_window: int = DEFAULT_MAX_WINDOW) -> DataFrame:
    """Long result ``keys..., var, q, value`` for each group, value column and probability.

    NULL values are skipped; groups with no value for a column have no row.
    """
    targets = [(q, q, lambda m, q=q: F.lit(1.0) + F.lit(q) * (m - F.lit(1))) for q in probs]
    return order_statistics(_long(df, keys, values), keys + ["var"], targets, accuracy, small_group, max_window)


def order_statistics(long: DataFrame, gk: list[str], targets: list[tuple[float, float, object]],
                     accuracy: int = DEFAULT_ACCURACY, small_group: int = 2048,
                     max_window: int = DEFAULT_MAX_WINDOW) -> DataFrame:
    """Exact order statistics of ``v`` per group ``gk``.

    Each target is ``(label, approximate probability, position)`` where
    ``position(m)`` gives the 1-based (possibly fractional, then interpolated)
    rank from the group's count ``m``.  Output: ``gk..., q (the label), value``.
    """
    margin = 3.0 / accuracy
    lo_p = [max(0.0, p - 2 * margin) for _, p, _ in targets]
    hi_p = [min(1.0, p + 2 * margin) for _, p, _ in targets]
    stats = long.groupBy(*gk).agg(
        F.count("v").alias("m"), F.min("v").alias("vmin"), F.max("v").alias("vmax"),
        F.percentile_approx("v", lo_p, accuracy).alias("lo_a"),
        F.percentile_approx("v", hi_p, accuracy).alias("hi_a")).persist()
    small = F.col("m") <= small_group
    brackets = stats.select(*gk, "m", *[
        F.struct(F.when(small, F.col("vmin")).otherwise(F.col("lo_a")[i]).alias("lo"),
                 F.when(small, F.col("vmax")).otherwise(F.col("hi_a")[i]).alias("hi")).alias(f"b{i}")
        for i in range(len(targets))])
    # A sketch bracket holds about 4 * margin of its group; only groups large enough for that to pass
    # ``max_window`` values (a key holding a large share of all rows) need narrower brackets.
    big = stats.where(F.col("m") * F.lit(4 * margin) > F.lit(max_window)).select(*gk)
    if not big.isEmpty():
        brackets = _narrow(long, brackets, big, gk, targets, max_window)
    result = _resolve(long, brackets, gk, targets).persist()
    missing = result.where(F.col("value").isNull()).select(*gk).distinct()
    full = null_safe_join(stats, missing, gk, "left_semi").select(*gk, "m", *[
        F.struct(F.col("vmin").alias("lo"), F.col("vmax").alias("hi")).alias(f"b{i}") for i in range(len(targets))])
    redo = _resolve(null_safe_join(long, missing, gk, "left_semi"), full, gk, targets)
    return result.where(F.col("value").isNotNull()).unionByName(redo)


def _narrow(long: DataFrame, brackets: DataFrame, big: DataFrame, gk: list[str], targets,
            max_window: int, levels: int = 64, rounds: int = 4) -> DataFrame:
    """Shrink the brackets of very large groups until each holds at most ``max_window`` values inside.

    Each round reads only the large groups' rows: per target it counts the
    values below and inside the bracket and sketches the bracket's own values
    at ``levels + 1`` evenly spaced ranks; the new bracket is the pair of
    sketch points around the target's rank within the old one.  A round
    shrinks a bracket about ``levels / 3`` times, so a few rounds suffice even
    for a key holding a third of all rows; values tied across a whole bracket
    cannot be split further, but they sit at the bracket's ends, where they
    are only counted.
    """
    probs = [j / levels for j in range(levels + 1)]
    n = len(targets)
    cur = null_safe_join(brackets, big, gk, "left_semi")
    rest = null_safe_join(brackets, big, gk, "left_anti")
    rows = null_safe_join(long, big, gk, "left_semi")
    for _ in range(rounds):
        j = null_safe_join(rows, cur, gk)
        aggs = [F.first("m").alias("m")]
        for i in range(n):
            b = F.col(f"b{i}")
            inside = (F.col("v") >= b["lo"]) & (F.col("v") <= b["hi"])
            strictly = (F.col("v") > b["lo"]) & (F.col("v") < b["hi"])
            aggs += [F.first(b).alias(f"b{i}"), F.count_if(F.col("v") < b["lo"]).alias(f"below{i}"),
                     F.count_if(inside).alias(f"in{i}"), F.count_if(strictly).alias(f"open{i}"),
                     F.percentile_approx(F.when(inside, F.col("v")), probs, DEFAULT_ACCURACY).alias(f"sk{i}")]
        g = j.groupBy(*gk).agg(*aggs).persist()
        if g.where(reduce(lambda a, c: a | c, [F.col(f"open{i}") > max_window for i in range(n)])).isEmpty():
            g.unpersist()
            break
        cols = []
        for i, (_, _, position) in enumerate(targets):
            h = position(F.col("m").cast("double"))
            within = (h - F.col(f"below{i}")) / F.col(f"in{i}")
            lo_j = F.greatest(F.floor(within * levels) - 1, F.lit(0)).cast("int")
            hi_j = F.least(F.ceil(within * levels) + 1, F.lit(levels)).cast("int")
            sk = F.col(f"sk{i}")
            keep = (F.col(f"open{i}") <= max_window) | sk.isNull() | (within < 0) | (within > 1)
            cols.append(F.when(keep, F.col(f"b{i}")).otherwise(F.struct(
                F.element_at(sk, lo_j + 1).alias("lo"), F.element_at(sk, hi_j + 1).alias("hi"))).alias(f"b{i}"))
        prev, cur = cur, g.select(*gk, "m", *cols).persist()
        cur.count()
        g.unpersist()
        prev.unpersist()
    return rest.unionByName(cur)


def _resolve(long: DataFrame, brackets: DataFrame, gk: list[str], targets) -> DataFrame:
    """Exact values at the target ranks from the bracketed values of each group.

    Values equal to a bracket end are only counted, and only the values
    strictly inside the bracket are collected, so a run of tied values at the
    target rank costs two counters however long it is.
    """
    j = null_safe_join(long, brackets, gk)
    v = F.col("v")
    aggs = [F.first("m").alias("m")]
    for i in range(len(targets)):
        b = F.col(f"b{i}")
        aggs += [F.first(b["lo"]).alias(f"lo{i}"), F.first(b["hi"]).alias(f"hi{i}"),
                 F.count_if(v < b["lo"]).alias(f"below{i}"), F.count_if(v == b["lo"]).alias(f"at_lo{i}"),
                 F.count_if((v == b["hi"]) & (b["hi"] != b["lo"])).alias(f"at_hi{i}"),
                 F.sort_array(F.collect_list(F.when((v > b["lo"]) & (v < b["hi"]), v))).alias(f"win{i}")]
    g = j.groupBy(*gk).agg(*aggs)
    rows = []
    for i, (label, _, position) in enumerate(targets):
        h = position(F.col("m").cast("double"))
        lo_r, hi_r = F.floor(h), F.ceil(h)
        below = F.col(f"below{i}")

        def element(rank: Column, i: int = i) -> Column:
            idx = rank - below
            at_lo, at_hi, win = F.col(f"at_lo{i}"), F.col(f"at_hi{i}"), F.col(f"win{i}")
            inner = at_lo + F.size(win)
            return (F.when(idx < 1, F.lit(None).cast("double"))
                    .when(idx <= at_lo, F.col(f"lo{i}"))
                    .when(idx <= inner, F.element_at(win, (idx - at_lo).cast("int")))
                    .when(idx <= inner + at_hi, F.col(f"hi{i}")))

        v_lo, v_hi = element(lo_r), element(hi_r)
        val = F.when(h == lo_r, v_lo).otherwise(v_lo + (h - lo_r) * (v_hi - v_lo))
        rows.append(F.struct(F.lit(label).alias("q"), val.alias("value")))
    return g.select(*gk, F.explode(F.array(*rows)).alias("_r")).select(*gk, "_r.q", "_r.value")


def grouped_medians(df: DataFrame, keys: list[str], values: list[str], names: list[str] | None = None,
                    **kw) -> DataFrame:
    """One row per group with the exact median of each value column (NULL if none)."""
    names = names or [f"median_{v}" for v in values]
    long = exact_quantiles(df, keys, values, [0.5], **kw)
    wide = long.groupBy(*keys).agg(*[F.max(F.when(F.col("var") == v, F.col("value"))).alias(n)
                                     for v, n in zip(values, names)])
    return wide
