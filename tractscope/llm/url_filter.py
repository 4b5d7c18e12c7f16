"""URL filtering by host and path rules.

Every URL is expanded into host-suffix and path-prefix expressions, as in
browsers' unsafe-site lists.  The expressions meet the rules in an equi-join on
a short hash prefix; a match counts once the full digest agrees, and the
longest matching rule decides.

Only the part of a URL that rules can see takes part: as many last host labels
and first path characters as the longest rule has.  Millions of URLs thus share
a few expressions, each judged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractscope.llm.text import UPPER, stored


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def _prefix(digest: Column) -> Column:
    """The first 32 bits of a digest: the short key of the equi-join."""
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per input row: ``id_col``, ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
    A rule fits its host and all subdomains if the URL's path starts with the
    rule's path.  The longest fitting rule wins; of equally long ones the one
    with the longer host, and of an expression listed twice, ``block``.  URLs that
    no rule fits have a null ``rule`` and the verdict ``default``.

    Null URLs and URLs without ``://`` have an empty host and path, which no rule
    with a host fits.  Repeated rows each keep their own result row; other input
    columns are ignored, so their names cannot clash.  Rules with a null or empty
    host are ignored.
    """
    rules = (rules.where("host <> ''").select(F.translate("host", UPPER, UPPER.lower()).alias("rule_host"),
                                             F.coalesce("path", F.lit("")).alias("rule_path"), "verdict")
             .groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("verdict")))
    reach = rules.agg(F.max(F.size(F.split("rule_host", r"\.", -1))).alias("labels"),
                      F.max(F.length("rule_path")).alias("chars"),
                      # paths that end inside a folder name fit at lengths of their own
                      F.sort_array(F.collect_set(F.when(~F.col("rule_path").endswith("/"), F.length("rule_path"))))
                      .alias("lengths")).first()
    labels, chars = reach["labels"] or 0, reach["chars"] or 0

    urls = pages.select(F.col(id_col).alias("_id"), url_host(F.col(url_col)).alias("host"),
                        url_path(F.col(url_col)).alias("path"))
    urls = urls.withColumns({"_tail": F.substring_index("host", ".", -labels), "_head": F.substring("path", 1, chars)})

    label_list = F.split("_tail", r"\.", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(label_list)),
                           lambda n: F.array_join(F.slice(label_list, -n, n), "."))
    slashes = F.filter(F.sequence(F.lit(1), F.greatest(F.length("_head"), F.lit(1))),
                       lambda i: F.substring("_head", i, F.lit(1)) == "/")
    fixed = F.filter(F.array(*[F.lit(n) for n in reach["lengths"] or []]).cast("array<int>"),
                     lambda n: n <= F.length("_head"))
    prefixes = F.transform(F.array_distinct(F.concat(slashes, fixed)), lambda n: F.substring("_head", F.lit(1), n))
    expressions = (urls.where("host <> ''").select("_tail", "_head").distinct()
                   .withColumn("_suffix", F.explode(suffixes))
                   .withColumn("_start", F.explode(prefixes))
                   .withColumn("_digest", _digest(F.concat("_suffix", F.lit("\n"), "_start")))
                   .withColumn("_key", _prefix(F.col("_digest"))))
    listed = (rules.withColumn("_full", _digest(F.concat("rule_host", F.lit("\n"), "rule_path")))
              .withColumn("_key", _prefix(F.col("_full"))))
    judged = (expressions.join(listed, "_key").where(F.col("_digest") == F.col("_full"))
              .groupBy("_tail", "_head")
              .agg(F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"),
                            F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host")))
                   .alias("_best")))
    # written, so that the join with the pages stands alone: Spark can then split a host that holds many pages
    judged = stored(judged, "judged-expressions")
    return urls.join(judged, ["_tail", "_head"], "left").select(
        F.col("_id").alias(id_col), "host", "path", F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))
