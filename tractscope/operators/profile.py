"""Column profiling and exploratory statistics over wide tables.

Wide tables are unpivoted to ``(variable, value)`` and aggregated by variable,
so one job covers every column with map-side partial aggregation.  Quantiles
use Spark's exact ``percentile``, which keeps a column's distinct values in one
task: profile tables with one row per tract this way, and the values of single events with
``quantiles.exact_quantiles``.  Pairwise correlations aggregate ``regr_*`` moments per column pair.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractscope.functions.distributions import t_p_value


def to_long(df: DataFrame, columns: list[str], ids: list[str] | None = None) -> DataFrame:
    """``(ids..., variable, value)`` with NaN as NULL; NULL values are kept."""
    ids = ids or []
    long = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        ids, columns, "variable", "value")
    return long.withColumn("value", F.when(~F.isnan("value"), F.col("value")))


def summary_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """min, q1, median, mean, q3, max and NULL count per column (linear-interpolation quartiles)."""
    stats = to_long(df, columns).groupBy("variable").agg(
        F.min("value").alias("min"), F.avg("value").alias("mean"), F.max("value").alias("max"),
        F.count_if(F.col("value").isNull()).alias("n_null"), F.percentile("value", [0.25, 0.5, 0.75]).alias("q"))
    return stats.select("variable", "min", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), "mean",
                        F.col("q")[2].alias("q3"), "max", "n_null")


def numeric_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long ``(variable, stat, value)``: completeness, mean, sd and p0..p100 per numeric column."""
    percents = [0, 25, 50, 75, 100]
    stats = to_long(df, columns).groupBy("variable").agg(
        F.count_if(F.col("value").isNull()).cast("double").alias("n_missing"),
        (F.count("value") / F.count(F.lit(1))).alias("complete_rate"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        F.percentile("value", [p / 100 for p in percents]).alias("q"))
    stats = stats.withColumns({f"p{p}": F.col("q")[i] for i, p in enumerate(percents)})
    return stats.unpivot(["variable"], ["n_missing", "complete_rate", "mean", "sd", *[f"p{p}" for p in percents]], "stat", "value")


def small_histograms(df: DataFrame, columns: list[str], bins: int = 8) -> DataFrame:
    """Rows per ``(variable, bin)`` over ``bins`` equal parts of each column's range, empty ones included.

    A value on an edge belongs to the bin below it, the least value to the first bin. Columns
    without a value give no rows. All columns share one pass, and a task sends one count per column and bin.
    """
    long = to_long(df, columns).where(F.col("value").isNotNull())
    ranges = long.groupBy("variable").agg(F.min("value").alias("least"), F.max("value").alias("greatest"))
    edge = lambda i: F.col("least") + i * ((F.col("greatest") - F.col("least")) / bins)
    inner_edges = F.array(*[edge(i) for i in range(1, bins)])
    above = F.size(F.filter(inner_edges, lambda e: F.col("value") > e))
    found = (long.join(F.broadcast(ranges), "variable")          # one row per column
             .groupBy("variable", (F.when(F.col("least") < F.col("greatest"), above).otherwise(0) + 1).alias("bin"))
             .agg(F.count(F.lit(1)).alias("found")))
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return grid.join(found, ["variable", "bin"], "left").select(
        "variable", "bin", edge(F.col("bin") - 1).alias("lower"),
        F.when(F.col("bin") == bins, F.col("greatest")).otherwise(edge(F.col("bin"))).alias("upper"),
        F.coalesce("found", F.lit(0)).cast("long").alias("rows"))


def text_profile(df: DataFrame, column: str) -> DataFrame:
    """Long ``(variable, stat, value)`` of a text column: missing, lengths, empties, uniques, blanks."""
    c = F.col(column)
    one = df.agg(
        F.count_if(c.isNull()).cast("double").alias("n_missing"),
        (F.count(c) / F.count(F.lit(1))).alias("complete_rate"),
        F.min(F.char_length(c)).cast("double").alias("min_length"),
        F.max(F.char_length(c)).cast("double").alias("max_length"),
        F.count_if(c == "").cast("double").alias("n_empty"),
        F.count_distinct(c).cast("double").alias("n_unique"),
        F.count_if(c.rlike(r"^\s+$")).cast("double").alias("n_whitespace"))
    stats = ["n_missing", "complete_rate", "min_length", "max_length", "n_empty", "n_unique", "n_whitespace"]
    return one.withColumn("variable", F.lit(column)).unpivot(["variable"], stats, "stat", "value")


def pair_moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """For each unordered column pair ``(x, y)``: pairwise-complete count and centred moments.

    Every row contributes one record per pair (a fixed number set by the
    column count), generated by index arithmetic over one value array so the
    expression stays small, and aggregated map-side by pair.
    """
    n = len(columns)
    vals = F.array(*[F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in columns])
    names = F.array(*[F.lit(c) for c in columns])
    k = F.explode(F.sequence(F.lit(0), F.lit(n * n - 1)))
    long = (df.select(vals.alias("_v"), k.alias("_k"))
            .select("_v", (F.col("_k") / n).cast("int").alias("_i"), (F.col("_k") % n).cast("int").alias("_j"))
            .where(F.col("_i") < F.col("_j"))
            .select(names[F.col("_i")].alias("x"), names[F.col("_j")].alias("y"),
                    F.col("_v")[F.col("_i")].alias("vx"), F.col("_v")[F.col("_j")].alias("vy")))
    return long.groupBy("x", "y").agg(
        F.regr_count("vy", "vx").alias("n"), F.regr_sxx("vy", "vx").alias("sxx"),
        F.regr_syy("vy", "vx").alias("syy"), F.regr_sxy("vy", "vx").alias("sxy"))


def correlation_tests(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r, pair count and two-sided t-test p-value for every ordered column pair."""
    m = pair_moments(df, columns)
    r = F.when((F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
               F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))))
    m = m.withColumn("r", r)
    t = F.col("r") * F.sqrt((F.col("n") - 2) / (F.lit(1.0) - F.col("r") * F.col("r")))
    p = (F.when(F.col("r").isNull() | (F.col("n") < 3), F.lit(None).cast("double"))
         .when(F.abs(F.col("r")) == 1.0, F.lit(0.0))
         .otherwise(t_p_value(F.when(F.abs(F.col("r")) < 1.0, t), (F.col("n") - 2).cast("double"))))
    m = m.withColumn("p", p).select("x", "y", "r", F.col("n").cast("long").alias("n"), "p")
    mirrored = m.select(F.col("y").alias("x"), F.col("x").alias("y"), "r", "n", "p")
    return m.unionByName(mirrored)


def rank_in_small_groups(df: DataFrame, groups: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Row number per group; only for result tables sized by the column count, not by rows."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*groups).orderBy(*order)).cast("long"))


def histogram(df: DataFrame, column: str, bins: int = 100) -> DataFrame:
    """Equal-width bins centred on ``min + i w``, ``w = range / (bins - 1)``, right-closed, empty bins kept."""
    v = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    bounds = v.agg(F.min("v").alias("a"), F.max("v").alias("b"))
    a = bounds.select("a").scalar()
    b = bounds.select("b").scalar()
    w = (b - a) / F.lit(bins - 1)
    idx = F.when(w == 0, F.lit(0)).otherwise(F.ceil((F.col("v") - a) / w - F.lit(0.5))).cast("int")
    counts = v.select(F.greatest(F.lit(0), F.least(F.lit(bins - 1), idx)).alias("bin")).groupBy("bin").count()
    grid = v.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (a + (F.col("bin") - F.lit(0.5)) * w).alias("lower"),
                    (a + (F.col("bin") + F.lit(0.5)) * w).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("rows"))
            .where(a.isNotNull()))


def kernel_density(df: DataFrame, columns: list[str], points: int = 512) -> DataFrame:
    """Gaussian KDE on a fixed grid per column with the rule-of-thumb bandwidth.

    Each value only touches grid points within 39 bandwidths, beyond which the
    kernel underflows to exactly 0 in double precision, so the sums are exact
    while the work per value stays bounded.
    """
    long = to_long(df, columns).where(F.col("value").isNotNull())
    basic = long.groupBy("variable").agg(
        F.count("value").alias("n"), F.stddev_samp("value").alias("s"), F.min("value").alias("lo"),
        F.max("value").alias("hi"), F.max(F.abs("value")).alias("absv"),
        (F.percentile("value", 0.75) - F.percentile("value", 0.25)).alias("iqr"))
    lo = F.least(F.col("s"), F.col("iqr") / F.lit(1.34))
    # A constant column has s = 0 and every value equal, so |first value| is |any value|.
    bw = (F.when(lo > 0, lo).when(F.col("s") > 0, F.col("s")).when(F.col("absv") > 0, F.col("absv"))
          .otherwise(F.lit(1.0)))
    params = (basic.where(F.col("n") >= 2)
              .withColumn("h", F.lit(0.9) * bw * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
              .withColumn("step", (F.col("hi") - F.col("lo")) / F.lit(points - 1))
              .select("variable", "n", "h", "lo", "step"))
    reach = F.lit(39.0) * F.col("h")
    first = F.when(F.col("step") > 0, F.greatest(F.lit(0), F.ceil((F.col("value") - reach - F.col("lo")) / F.col("step"))))\
        .otherwise(F.lit(0))
    last = F.when(F.col("step") > 0, F.least(F.lit(points - 1),
                                               F.floor((F.col("value") + reach - F.col("lo")) / F.col("step"))))\
        .otherwise(F.lit(points - 1))
    j = long.join(F.broadcast(params), "variable")
    contrib = (j.withColumn("i", F.explode(F.sequence(first.cast("int"), last.cast("int"))))
               .withColumn("x", F.col("lo") + F.col("i") * F.col("step"))
               .withColumn("k", F.exp(-F.pow((F.col("x") - F.col("value")) / F.col("h"), 2) / 2)))
    sums = contrib.groupBy("variable", "i").agg(F.sum("k").alias("ksum"))
    grid = params.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return (grid.join(sums, ["variable", "i"], "left")
            .select("variable", F.col("i").cast("int").alias("i"), (F.col("lo") + F.col("i") * F.col("step")).alias("x"),
                    (F.coalesce(F.col("ksum"), F.lit(0.0)) / norm).alias("density")))


def loess(df: DataFrame, y: str, columns: list[str], points: int = 80, span: float = 0.75) -> DataFrame:
    """Local quadratic fit of ``y`` on each column at ``points`` grid values (tricube weights).

    The neighbourhood radius at a grid value is the ``floor(span n)``-th smallest distance.  Among
    sorted values the nearest ones form a run, so the radius is the least reach of any run of that length.
    Each distinct value then adds its weighted moments to every grid point, summed map-side,
    and the 3 x 3 normal equations are solved in column expressions.  A column's sorted values sit in one row,
    so the table should have one row per tract, not per event.
    """
    base = to_long(df.withColumn("_y", F.col(y).cast("double")), columns, ["_y"]) \
        .where(F.col("value").isNotNull() & F.col("_y").isNotNull())
    values = base.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("c"), F.sum("_y").alias("sy"))
    st = (base.groupBy("variable").agg(F.sort_array(F.collect_list("value")).alias("v"))
          .select("variable", "v", F.size("v").alias("n"), F.array_min("v").alias("lo"), F.array_max("v").alias("hi"))
          .where((F.col("n") >= 4) & (F.col("hi") > F.col("lo"))).withColumn("step", (F.col("hi") - F.col("lo")) / F.lit(points - 1)))
    near = F.floor(F.lit(span) * F.col("n")).cast("int")
    st = st.withColumn("runs", F.arrays_zip(F.slice("v", F.lit(1), F.col("n") - near + 1).alias("first"),
                                            F.slice("v", near, F.col("n") - near + 1).alias("last")))

    def radius(i: Column) -> Column:
        g = F.col("lo") + i * F.col("step")
        return F.struct(i.alias("i"), g.alias("g"), F.array_min(F.transform(
            "runs", lambda r: F.greatest(g - r["first"], r["last"] - g))).alias("d"))

    grid = st.select("variable", F.inline(F.transform(F.sequence(F.lit(0), F.lit(points - 1)), radius)))
    u = F.col("value") - F.col("g")
    w = F.when(F.abs("u") < F.col("d"), F.pow(F.lit(1.0) - F.pow(F.abs("u") / F.col("d"), 3), 3)).otherwise(F.lit(0.0))
    mom = (values.join(F.broadcast(grid), "variable").withColumn("u", u).withColumn("w", w)  # columns x points rows
           .groupBy("variable", "i").agg(
               *[F.sum(F.col("w") * F.col("c") * F.pow(F.col("u"), k)).alias(f"s{k}") for k in range(5)],
               *[F.sum(F.col("w") * F.col("sy") * F.pow(F.col("u"), k)).alias(f"t{k}") for k in range(3)],
               F.count_if(F.col("w") > 0).alias("nw"), F.first("g").alias("x"), F.first("d").alias("d")))
    s0, s1, s2, s3, s4 = (F.col(f"s{k}") for k in range(5))
    t0, t1, t2 = (F.col(f"t{k}") for k in range(3))
    det = s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2)
    num = t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)
    # Three distinct abscissae with positive weight make the quadratic fit unique.
    ok = (F.col("d") > 0) & (F.col("nw") >= 3) & (det != 0)
    return mom.select("variable", F.col("i").cast("int").alias("i"), "x", F.when(ok, num / det).alias("fit"))


def standardize_long(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``(key, variable, z)`` with ``z = (v - mean) / sd`` (sample sd); NULL when sd is 0."""
    long = to_long(df, columns, [key])
    mom = long.groupBy("variable").agg(F.avg("value").alias("mu"), F.stddev_samp("value").alias("sd"))
    return (long.join(F.broadcast(mom), "variable")
            .select(key, "variable", F.try_divide(F.col("value") - F.col("mu"), F.nullif(F.col("sd"), F.lit(0.0)))
                    .alias("z")))
