"""Licence scan by diagonal voting.

Every run of ``GRAM_WORDS`` words of a text is hashed and joined to the places
where the licence wordings have the same run.  Text place minus wording place
is the match's diagonal: an exact copy puts all its votes on one, an edited copy
on a few near ones.  Neighbouring diagonals are merged from each one that has votes,
as far as the edits that ``MIN_SHARE`` permits can shift a copy, so the place of a copy in its text
plays no part.  A span must also hold a run that tells its licence from all others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractscope.llm.license_texts import NOTICES, PHRASES
from tractscope.llm.text import ALNUM_WORD, lower_ascii, stored, text_key

GRAM_WORDS = 3
#: Share of a notice's word runs that a span must hold.
MIN_SHARE = 0.8
#: Words by which each permitted edit may shift the rest of a notice.
MAX_SHIFT = 5
#: Wording places that are sent to every task at most; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def _grams(text) -> object:
    """Each word of a text with the hash of the run it starts."""
    words = F.regexp_extract_all(lower_ascii(text), F.lit(ALNUM_WORD), F.lit(0))
    return F.flatten(F.transform(F.array(words), lambda all_: F.transform(all_, lambda w, i: F.struct(
        w.alias("word"), F.xxhash64(w, *[F.get(all_, i + k) for k in range(1, GRAM_WORDS)]).alias("hash")))))


def wording_table(spark: SparkSession, phrases: Sequence[tuple[str, str]], notices: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per run of each wording: ``wording``, ``label``, ``phrase``, ``runs``, ``reach``, ``telling``, ``at``, ``first`` and ``gram``.

    ``reach`` is how far apart the diagonals of one copy may lie.  ``telling`` marks the runs that
    no notice of another label has, and all runs of a wording without such a run.
    """
    rows = [(i, label, text, i < len(phrases)) for i, (label, text) in enumerate([*phrases, *notices])]
    w = spark.createDataFrame(rows, "wording int, label string, text string, phrase boolean")
    w = w.withColumn("grams", _grams(F.col("text")))
    runs = F.size("grams") - GRAM_WORDS + 1
    # an edit inside a notice breaks GRAM_WORDS - 1 runs or more
    edits = F.floor(F.floor(runs * (1 - MIN_SHARE) + 1e-9) / (GRAM_WORDS - 1))
    w = (w.select("wording", "label", "phrase", runs.alias("runs"), F.when(F.col("phrase"), 0).otherwise(edits * MAX_SHIFT).cast("int").alias("reach"),
                  F.posexplode("grams").alias("at", "g"))
         .where(F.col("at") < F.col("runs"))
         .select("wording", "label", "phrase", "runs", "reach", "at", F.col("g.word").alias("first"), F.col("g.hash").alias("gram")))
    owners = w.where(~F.col("phrase")).groupBy("gram").agg(F.count_distinct("label").alias("owners"))
    w = w.join(owners, "gram", "left").withColumn("telling", F.col("phrase") | (F.col("owners") == 1))
    none = ~F.max("telling").over(Window.partitionBy("wording"))
    return w.withColumn("telling", F.col("telling") | none).drop("owners")


def license_spans(docs: DataFrame, phrases: Sequence[tuple[str, str]] = tuple(PHRASES),
                  notices: Sequence[tuple[str, str]] = tuple(NOTICES), text_col: str = "text") -> DataFrame:
    """Licence wordings found in each distinct text: ``text_key``, ``label``, ``phrase``, ``begin``, ``end``, ``share``.

    ``begin`` and ``end`` count words from 0.  A phrase must stand word for word, a notice
    with at least ``MIN_SHARE`` of its runs, one of them telling; stray votes beside an edited notice may
    give it a second, overlapping span.  Wordings have ``GRAM_WORDS`` words or more.
    Null and empty texts have no spans.
    """
    wordings = stored(wording_table(docs.sparkSession, phrases, notices), "license-wordings")
    if wordings.count() <= BROADCAST_ROWS:
        wordings = F.broadcast(wordings)
    places = (docs.select(text_key(F.col(text_col)).alias("text_key"), F.posexplode(_grams(F.col(text_col))).alias("pos", "g"))
              .select("text_key", "pos", F.col("g.word").alias("word"), F.col("g.hash").alias("gram")))
    # a band holds the diagonals of its own stretch and those in reach of them
    diagonal = F.col("pos") - F.col("at")
    band = F.floor(diagonal / (F.col("reach") + 1))
    votes = (places.join(wordings, "gram").where(F.col("word") == F.col("first"))
             .select("text_key", "wording", "label", "phrase", "runs", "reach", "at", "telling", diagonal.alias("diagonal"),
                     F.explode(F.when(F.col("reach") > 0, F.array(band - 1, band)).otherwise(F.array(band))).alias("band")))
    need = F.when(F.col("phrase"), F.col("runs")).otherwise(F.ceil(F.col("runs") * MIN_SHARE - 1e-9))
    # at most one vote for each run and diagonal of a band, however long the text is and however many copies it has
    bands = (votes.groupBy("text_key", "wording", "label", "phrase", "runs", "reach", "band")
             .agg(F.collect_set(F.struct("diagonal", "at", "telling")).alias("votes")).where(F.size("votes") >= need))
    own = F.array_distinct(F.filter("votes.diagonal", lambda d: F.floor(d / (F.col("reach") + 1)) == F.col("band")))
    merged = bands.withColumn("first", F.explode(own)).withColumn(
        "votes", F.filter("votes", lambda v: v["diagonal"].between(F.col("first"), F.col("first") + F.col("reach"))))
    places = F.transform("votes", lambda v: v["diagonal"] + v["at"])
    share = F.size(F.array_distinct("votes.at")) / F.col("runs")
    spans = (merged.where((F.size(F.array_distinct("votes.at")) >= need) & F.exists("votes", lambda v: v["telling"]))
             .select("text_key", "wording", "band", "label", "phrase", share.alias("share"), F.array_min(places).alias("begin"),
                     (F.array_max(places) + GRAM_WORDS).alias("end")))
    best = F.max_by(F.struct("begin", "end", "share"), F.struct("share", -(F.col("end") - F.col("begin")), -F.col("begin")))
    return (spans.groupBy("text_key", "wording", "band", "label", "phrase").agg(best.alias("span"))
            .select("text_key", "label", "phrase", "span.begin", "span.end", "span.share"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **wordings) -> DataFrame:
    """One row per input row: ``id_col``, ``n_words``, ``n_base``, ``first_word``, ``last_word``, ``base_labels``, ``labels``, ``score``.

    ``n_base`` counts all places of phrases, ``first_word`` and ``last_word`` are the smallest and largest word
    they start at (else null).  ``labels`` adds those of notices; both lists are distinct,
    sorted and comma-joined, empty if there are none.  ``score`` is the
    largest share of a wording found.  Null texts count as empty, repeated rows each keep a row.
    """
    spans = license_spans(docs, text_col=text_col, **wordings)
    base = F.col("phrase")
    found = spans.groupBy("text_key").agg(
        F.sum(base.cast("long")).alias("n_base"), F.min(F.when(base, F.col("begin"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("begin"))).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"), F.max("share").alias("score"))
    # written, so that the join with the rows stands alone: Spark can then split a text that many rows share
    found = stored(found, "license-findings")
    # letters count in either case here, which spares lower-casing the text again
    count = F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    rows = docs.select(id_col, text_key(F.col(text_col)).alias("text_key"), count.cast("long").alias("n_words"))
    return rows.join(found, "text_key", "left").select(
        id_col, "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
