"""Benchmark decontamination: a prefix-filtered join of item windows with whole documents.

Every benchmark item is cut into windows of consecutive words.  A window's
shingles are ordered by how rare they are in the corpus.  A document that holds
the whole window holds its rarest shingle, so that one is the window's necessary
prefix.  Documents join on it; the shingle's place in the window and the document's
length bound where the window can lie, and the words there are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tractscope.llm.text import (ALNUM_TABLE, ALNUM_WORD, lower_ascii, mixed, stored, text_key, word_blocks,
                                 word_hashes, word_spans)

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
#: Cells of the table that counts shingles and tells which ones matter: ``CELLS_PER_SHINGLE`` for each one
#: of the items, so that few other words fall into a marked cell, within bounds that fit a task's memory.
CELLS_PER_SHINGLE = 32
MIN_CELLS, MAX_CELLS = 1 << 22, 1 << 26


def _shingles(data: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word spans, words per text, and for each shingle width up to ``SHINGLE_WORDS`` a hash for every word that starts one."""
    raw = np.frombuffer(data, dtype=np.uint8)
    starts, stops, words = word_spans(raw, ends)
    h = word_hashes(raw, starts, stops)
    left = np.repeat(np.cumsum(words), words) - np.arange(len(h))  # words to the text's end
    hashes, so_far = np.zeros((SHINGLE_WORDS, len(h)), dtype=np.uint64), np.zeros(len(h), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        so_far = mixed(so_far + np.roll(h, -k) + np.uint64(k + 1))
        hashes[k] = np.where(left > k, so_far, np.uint64(0))
    return starts, stops, words, left, hashes.view(np.int64)


def _item_shingles(items: DataFrame) -> DataFrame:
    """Every shingle of the distinct item texts: ``key``, ``at`` (its first word), ``width`` and ``hash``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, last, data, ends in word_blocks(b.column(1), ALNUM_TABLE):
                _, _, words, _, hashes = _shingles(data, ends)
                width = np.repeat(np.minimum(words, SHINGLE_WORDS), words)
                at = np.arange(len(width)) - np.repeat(np.cumsum(words) - words, words)
                h = hashes[width - 1, np.arange(len(width))]
                full = h != 0
                row = np.repeat(np.arange(first, last), words)[full]
                yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(row)), pa.array(at[full].astype(np.int32)),
                                                  pa.array(width[full].astype(np.int32)), pa.array(h[full])],
                                                 names=["key", "at", "width", "hash"])

    return items.mapInArrow(run, "key string, at int, width int, hash long")


def table_cells(shingles: int) -> int:
    """Size of the table for so many shingles, a power of two."""
    return min(max(1 << (shingles * CELLS_PER_SHINGLE).bit_length(), MIN_CELLS), MAX_CELLS)


def _cells(hashes: np.ndarray, cells: int) -> np.ndarray:
    return (hashes.view(np.uint64) & np.uint64(cells - 1)).astype(np.int64)


def _marked(shingles: DataFrame, n_cells: int) -> np.ndarray:
    """Whether some shingle falls into each cell."""
    cells = shingles.select(F.shiftright("cell", 3).alias("byte"), F.expr("shiftleft(1, int(cell & 7)) AS bit"))
    found = cells.groupBy("byte").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(n_cells // 8, dtype=np.uint8)
    out[found["byte"].to_numpy()] = found["bits"].to_numpy()
    return np.unpackbits(out, bitorder="little").astype(bool)


def _corpus_counts(docs: DataFrame, marked: np.ndarray) -> DataFrame:
    """How often shingles of the marked cells occur in all texts: ``cell``, ``n``."""
    bits = docs.sparkSession.sparkContext.broadcast(np.packbits(marked))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(bits.value).astype(bool)
        sums = np.zeros(len(wanted), dtype=np.int32)
        for b in batches:
            for _, _, data, ends in word_blocks(b.column(0), ALNUM_TABLE):
                for h in _shingles(data, ends)[4]:
                    cells = _cells(h[h != 0], len(wanted))
                    np.add.at(sums, cells[wanted[cells]], 1)
        found = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(sums[found].astype(np.int64))], names=["cell", "n"])

    return docs.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))


def _hits(docs: DataFrame, marked: np.ndarray, span: int) -> DataFrame:
    """One row per document with its words' number and the places of marked shingles, each with ``span`` - 1 words around."""
    bits = docs.sparkSession.sparkContext.broadcast(np.packbits(marked))
    kind = docs.schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(bits.value).astype(bool)
        for b in batches:
            for first, last, data, ends in word_blocks(b.column(1), ALNUM_TABLE):
                starts, stops, words, _, hashes = _shingles(data, ends)
                found = wanted[_cells(hashes, len(wanted))] & (hashes != 0)
                at = np.flatnonzero(found.any(axis=0))
                text_end = np.cumsum(words)
                row = np.searchsorted(text_end, at, side="right")
                begin = np.maximum(at - span + 1, (text_end - words)[row])
                end = np.minimum(at + span, text_end[row])
                around = [data[i:j] for i, j in zip(starts[begin].tolist(), stops[end - 1].tolist())]
                offsets = np.searchsorted(row, np.arange(last - first + 1)).astype(np.int32)
                places = pa.StructArray.from_arrays(
                    [pa.array(hashes[k, at]) for k in range(SHINGLE_WORDS)]
                    + [pa.array((at - (text_end - words)[row]).astype(np.int64)), pa.array((at - begin).astype(np.int32)),
                       pa.array(around, pa.binary()).cast(pa.string())],
                    names=[f"h{k + 1}" for k in range(SHINGLE_WORDS)] + ["at", "before", "around"])
                part = b.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(words.astype(np.int64)),
                                                  pa.ListArray.from_arrays(offsets, places)], names=["_id", "_key", "n_words", "places"])

    hashes = ", ".join(f"h{k + 1}: long" for k in range(SHINGLE_WORDS))
    return docs.mapInArrow(run, f"_id {kind}, _key string, n_words long, places array<struct<{hashes}, at: long, before: int, around: string>>")


def contaminated_words(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``text_key``, ``n_words``, ``n_hit``, ``n_items`` and ``items``.

    ``n_hit`` counts words inside any occurrence of an item's window of ``window``
    consecutive words; a shorter item is one window.  ``items`` lists, as sorted
    strings, the items with such an occurrence.  Null texts have no words, and
    items without words or id match nothing.  Repeated documents keep a
    row each; repeated items count once per id.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), text_key(F.col(text_col)).alias("_key"))
    items = (benchmark.where(F.col(item_col).isNotNull())
             .select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("item_text"))
             .withColumn("key", text_key(F.col("item_text"))))
    distinct_items = items.groupBy("key").agg(F.first("item_text").alias("item_text"))
    shingles = stored(_item_shingles(distinct_items.select("key", "item_text")), "item-shingles")
    n_cells = table_cells(shingles.count())
    shingles = shingles.withColumn("cell", F.col("hash").bitwiseAND(n_cells - 1))
    counts = stored(_corpus_counts(texts.select("_text"), _marked(shingles, n_cells)), "shingle-counts")

    item_words = distinct_items.select("key", F.regexp_extract_all(lower_ascii(F.col("item_text")), F.lit(ALNUM_WORD), F.lit(0)).alias("w"))
    n = F.size("w")
    windows = (item_words.where(n > 0)
               .select("key", "w", F.explode(F.sequence(F.lit(0), F.greatest(n - window, F.lit(0)))).alias("from"))
               .select("key", "from", F.slice("w", F.col("from") + 1, F.lit(window)).alias("words")))
    width = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    inside = (F.col("at") >= F.col("from")) & (F.col("at") + F.col("width") <= F.col("from") + F.size("words"))
    rarest = (windows.select("key", "from", "words", F.explode(F.sequence(F.col("from"), F.col("from") + F.size("words") - width)).alias("at"))
              .join(shingles.join(counts, "cell", "left"), ["key", "at"]).where(inside)
              .groupBy("key", "from").agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "at", "hash", "cell", "width")).alias("r"),
                                          F.first("words").alias("words"))
              .select("key", F.array_join("words", " ").alias("window"), F.size("words").alias("length"), F.col("r.hash").alias("hash"),
                      "r.cell", "r.width", (F.col("r.at") - F.col("from")).alias("offset")))
    rarest = stored(rarest, "window-prefixes")
    prefixes = rarest.select("window", "length", "hash", "width", "offset").distinct()

    rows = stored(_hits(texts, _marked(rarest, n_cells), window), "shingle-places")
    places = (rows.where(F.size("places") > 0).groupBy("_key").agg(F.first("n_words").alias("n_words"), F.first("places").alias("places"))
              .select("_key", "n_words", F.inline("places")))
    by_width = F.explode(F.array(*[F.struct(F.lit(k + 1).alias("width"), F.col(f"h{k + 1}").alias("hash")) for k in range(SHINGLE_WORDS)]))
    places = places.select("_key", "n_words", "at", "before", "around", by_width.alias("s")).select(
        "_key", "n_words", "at", "before", "around", "s.width", "s.hash")
    begin = F.col("at") - F.col("offset")
    fits = (begin >= 0) & (begin + F.col("length") <= F.col("n_words")) & (F.col("before") >= F.col("offset"))
    there = F.array_join(F.slice(F.split("around", " "), F.col("before") - F.col("offset") + 1, F.col("length")), " ")
    found = (places.join(prefixes, ["width", "hash"]).where(fits).where(there == F.col("window"))
             .select("_key", "window", begin.alias("begin"), (begin + F.col("length")).alias("end")).distinct())
    found = stored(found, "window-places")

    so_far = Window.partitionBy("_key").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.lit(0), F.col("end") - F.greatest("begin", F.coalesce(F.max("end").over(so_far), F.lit(0))))
    hit = found.select("_key", new.alias("new")).groupBy("_key").agg(F.sum("new").alias("n_hit"))
    owners = rarest.select("key", "window").distinct().join(items.select("key", "item"), "key").select("window", "item").distinct()
    named = (found.select("_key", "window").distinct().join(owners, "window")
             .groupBy("_key").agg(F.sort_array(F.collect_set("item")).alias("items")))
    # written, so that the join with the rows stands alone: Spark can then split a text that many rows share
    found = stored(hit.join(named, "_key"), "hit-texts")
    return (rows.select("_id", "_key", "n_words").join(found, "_key", "left")
            .select(F.col("_id").alias(id_col), F.col("_key").alias("text_key"), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.size(F.coalesce("items", F.array().cast("array<string>"))).cast("long").alias("n_items"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def is_contaminated(share: int = 20):
    """Whether at least one in ``share`` of a document's words is hit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, share: int = 20,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows whose text is not contaminated; the verdict depends on the text alone."""
    bad = contaminated_words(docs, benchmark, window, id_col, text_col).where(is_contaminated(share)).select(F.col("text_key").alias("_bad")).distinct()
    bad = stored(bad, "contaminated-texts")
    return docs.join(bad, text_key(F.col(text_col)) == F.col("_bad"), "left_anti")
