"""Phrases whose words keep turning up together, per language.

Candidates are found by Misra-Gries summaries. Texts are read once for each length up to three words: a task counts its
phrases, hash partitions take the counts, and each keeps a summary from which never more than the threshold is
taken off, so every frequent phrase survives. A phrase only counts if the shorter ones in it
have survived; survivors are marked in a bit table of fixed size, which every task can hold and which lets through a few others
too. A last reading counts what is left exactly, by its text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractscope.llm.text import BLOCK_BYTES, mixed, stored, word_hashes

#: Byte table that lower-cases A-Z, turns tabs into spaces and all that ends a piece into line feeds.
PIECE_TABLE = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 10 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
LONGEST = 4
THRESHOLD = 30
BUCKETS = 256
#: Bits of a survivor table: 2 ** 27 take 16 MB.
TABLE_BITS = 27
#: Distinct phrases that a task gathers before it hands them on, and that a summary holds before it is cut back at all.
ROOM = 1 << 21
#: Scores are ratios times this, rounded down.
SCALE = 2_000_000
UNKNOWN = "und"


class Summary:
    """Misra-Gries summary: counters of 64-bit keys, each short by at most ``taken`` of its key's count.

    Whenever it holds more keys than the mass so far over the threshold, and more than ``room``, all counters are lowered until
    only so many are left. What is taken off stays below the threshold: a key that occurs ``threshold`` times
    is always among :meth:`survivors`, and the summary rather grows than lose one.
    """

    def __init__(self, threshold: int, room: int = ROOM):
        self.threshold, self.room = threshold, room
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.mass = self.taken = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.mass += int(counts.sum())
        self.keys, self.counts = merged([self.keys, keys], [self.counts, counts])
        capacity = max(self.room, self.mass // self.threshold + 1)
        if len(self.keys) > capacity:
            off = int(np.partition(self.counts, len(self.counts) - capacity - 1)[len(self.counts) - capacity - 1])
            off = min(off, self.threshold - 1 - self.taken)
            left = self.counts > off
            self.keys, self.counts, self.taken = self.keys[left], self.counts[left] - off, self.taken + off

    def survivors(self) -> np.ndarray:
        return self.keys[self.counts + self.taken >= self.threshold]


def merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their summed counts."""
    every, weights = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(every)
    every = every[order]
    first = np.flatnonzero(np.concatenate(([True], every[1:] != every[:-1]))) if len(every) else np.zeros(0, np.int64)
    return every[first], np.add.reduceat(weights[order], first) if len(first) else np.zeros(0, np.int64)


def seed(lang: str) -> int:
    return int.from_bytes(hashlib.md5(lang.encode()).digest()[:8], "little")


def piece_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, np.ndarray, list[str]]]:
    """Texts as blocks ``(data, ends, langs)``: pieces end in line feeds; ``ends`` are the ends of runs of text of one language.

    A long text is cut between pieces; only a piece without an end makes a longer block.
    """
    parts, ends, langs, size = [], [], [], 0
    for b in batches:
        for text, lang in zip(b.column(0).cast(pa.binary()).to_pylist(), b.column(1).to_pylist()):
            data, at = (text or b"").translate(PIECE_TABLE) + b"\n", 0
            while at < len(data):
                end = len(data) if len(data) - at <= BLOCK_BYTES else data.index(b"\n", at + BLOCK_BYTES - 1) + 1
                parts.append(data[at:end])
                size, at = size + end - at, end
                ends.append(size)
                langs.append(UNKNOWN if lang is None else lang)
                if size >= BLOCK_BYTES:
                    yield b"".join(parts), np.array(ends), langs
                    parts, ends, langs, size = [], [], [], 0
    if parts:
        yield b"".join(parts), np.array(ends), langs


class Words:
    """Words of a block: where they start and end, which piece and run of text they are in, and phrase keys."""

    def __init__(self, data: bytes, ends: np.ndarray, langs: list[str]):
        self.data, codes = data, np.frombuffer(data, dtype=np.uint8)
        gaps = np.flatnonzero((codes == 32) | (codes == 10))
        starts = np.concatenate(([0], gaps[:-1] + 1))
        real = gaps > starts
        self.starts, self.stops = starts[real], gaps[real]
        breaks = np.cumsum(codes[gaps] == 10)
        self.piece = np.concatenate(([0], breaks[:-1]))[real]
        self.hashes = word_hashes(codes, self.starts, self.stops)
        self.run = np.searchsorted(ends, self.starts, side="right")
        seeds = {lang: seed(lang) for lang in set(langs)}
        self.seeds = np.array([seeds[lang] for lang in langs], dtype=np.uint64)[self.run]

    def levels(self, tables: list[np.ndarray], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For 1, 2, ... ``longest`` words: where phrases of possible survivors start, and their keys."""
        keys, at = mixed(self.hashes ^ self.seeds), np.arange(len(self.hashes))
        yield at, keys
        for n in range(2, longest + 1):
            alive = np.zeros(len(self.hashes) + 1, dtype=bool)
            alive[at[marked(tables[n - 2], keys)]] = True
            before = np.zeros(len(self.hashes), dtype=np.uint64)
            before[at] = keys
            at = np.flatnonzero(alive[:-1] & alive[1:])
            at = at[at + n <= len(self.hashes)]
            at = at[self.piece[at] == self.piece[at + n - 1]]
            keys = mixed(before[at] * np.uint64(0x9E3779B97F4A7C15) + self.hashes[at + n - 1])
            yield at, keys


def marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set; the bit's number is the key's highest bits."""
    at = keys >> np.uint64(64 - TABLE_BITS)
    return (table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1


def _packed(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Sorted keys and counts as one row per hash bucket."""
    cuts = np.searchsorted(keys, np.arange(BUCKETS, dtype=np.uint64) << np.uint64(56))
    rows = [(b, keys[i:j].tobytes(), counts[i:j].astype(np.uint32).tobytes()) for b, (i, j) in enumerate(zip(cuts, [*cuts[1:], len(keys)])) if j > i]
    columns = list(zip(*rows)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.binary())],
                                      names=["bucket", "keys", "counts"])


def survivor_table(texts: DataFrame, tables: list, threshold: int) -> np.ndarray:
    """Bit table of the phrases, one word longer than the last of ``tables``, that may occur ``threshold`` times in a language."""
    longest = len(tables) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, keys, counts, size = [t.value for t in tables], [], [], 0
        for block in piece_blocks(batches):
            *_, (_, found) = Words(*block).levels(known, longest)
            some, times = np.unique(found, return_counts=True)
            keys.append(some)
            counts.append(times)
            size += len(some)
            if size > 2 * ROOM:
                keys, counts = ([x] for x in merged(keys, counts))
                size = len(keys[0])
                if size > ROOM:
                    yield _packed(keys[0], counts[0])
                    keys, counts, size = [], [], 0
        if keys:
            yield _packed(*merged(keys, counts))

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries: dict[int, Summary] = {}
        for b in batches:
            for bucket, keys, counts in zip(*(c.to_pylist() for c in b.columns)):
                summaries.setdefault(bucket, Summary(threshold, ROOM // 16)).add(np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.uint32).astype(np.int64))
        for bucket, summary in summaries.items():
            bits = np.zeros((1 << TABLE_BITS) // BUCKETS, dtype=bool)
            bits[(summary.survivors() >> np.uint64(64 - TABLE_BITS)).astype(np.int64) % len(bits)] = True
            yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([np.packbits(bits, bitorder="little").tobytes()])],
                                             names=["bucket", "bits"])

    tasks = min(BUCKETS, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    parts = (texts.mapInArrow(count, "bucket int, keys binary, counts binary").repartition(tasks, "bucket")
             .mapInArrow(summarize, "bucket int, bits binary"))
    table = np.zeros((BUCKETS, (1 << TABLE_BITS) // BUCKETS // 8), dtype=np.uint8)
    for row in parts.collect():           # one part of the table per bucket, of fixed size
        table[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    return table.reshape(-1)


def phrase_counts(docs: DataFrame, threshold: int = THRESHOLD, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang``, ``words``, ``phrase`` and ``f`` of all phrases of up to four words that occur ``threshold`` times in a language.

    The row with 0 words has the number of all words of the language.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("_t"), F.col(lang_col).cast("string").alias("_l"))
    context, tables = docs.sparkSession.sparkContext, []
    for _ in range(LONGEST - 1):
        tables.append(context.broadcast(survivor_table(texts, tables, threshold)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, kept, totals = [t.value for t in tables], {}, {}
        for block in piece_blocks(batches):
            words = Words(*block)
            for run, n in zip(*np.unique(words.run, return_counts=True)):
                totals[block[2][run]] = totals.get(block[2][run], 0) + int(n)
            for n, (at, keys) in enumerate(words.levels(known, LONGEST), 1):
                if n < LONGEST:
                    at, keys = (x[marked(known[n - 1], keys)] for x in (at, keys))
                some, first, times = np.unique(keys, return_index=True, return_counts=True)
                for key, i, f in zip(some.tolist(), at[first].tolist(), times.tolist()):
                    if (entry := kept.get((n, key))) is None:
                        phrase = b" ".join(words.data[words.starts[j]:words.stops[j]] for j in range(i, i + n))
                        kept[n, key] = [block[2][words.run[i]], phrase, f]
                    else:
                        entry[2] += f
            if len(kept) > ROOM // 4:
                yield _counted(kept)
                kept = {}
        yield _counted(kept)
        yield _counted({(lang, 0): [lang, b"", n] for lang, n in totals.items()})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, int] = {}
        for b in batches:
            for _, lang, some, counts in zip(*(c.to_pylist() for c in b.columns)):
                for phrase, f in zip(some.split(b"\n"), np.frombuffer(counts, np.int64).tolist()):
                    sums[lang, phrase] = sums.get((lang, phrase), 0) + f
        left = [(lang, phrase.count(b" ") + 1 if phrase else 0, phrase, f) for (lang, phrase), f in sums.items() if f >= threshold or not phrase]
        if left:
            langs, words, some, f = zip(*left)
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(words, pa.int32()), pa.array(some, pa.binary()).cast(pa.string()),
                                              pa.array(f, pa.int64())], names=["lang", "words", "phrase", "f"])

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = texts.mapInArrow(count, "bucket int, lang string, phrases binary, counts binary").repartition(tasks, "bucket", "lang")
    return packed.mapInArrow(add_up, "lang string, words int, phrase string, f long")


def _counted(kept: dict) -> pa.RecordBatch:
    """Phrases and their counts as one row per hash bucket and language; in order, they take less room."""
    groups: dict[tuple, list] = {}
    for (_, key), (lang, phrase, f) in kept.items():
        groups.setdefault((key >> 56, lang), []).append((phrase, f))
    rows = []
    for (bucket, lang), found in groups.items():
        some, counts = zip(*sorted(found))
        rows.append((bucket, lang, b"\n".join(some), np.array(counts, np.int64).tobytes()))
    columns = list(zip(*rows)) or [[]] * 4
    types = pa.int32(), pa.string(), pa.binary(), pa.binary()
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["bucket", "lang", "phrases", "counts"])


def _within(first: int, size: int) -> F.Column:
    return F.array_join(F.slice("w", first, size), " ")


def collocations(docs: DataFrame, threshold: int = THRESHOLD, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The best ``top`` phrases of two to four words per language, by how far their words stick together.

    A phrase that occurs ``a`` times is cut in two where that hurts least: with ``l`` and ``r`` the counts of the two parts, the score is
    ``a / (l + r)`` in two-millionths, rounded down, and the lowest cut counts (the first on ties). Phrases that mostly occur
    inside a longer one are left out. Columns: ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (the language's words) and ``score``.
    Null texts count as empty, null languages as one of their own; repeated rows count as often as they occur.
    """
    counts = stored(phrase_counts(docs, threshold, text_col, lang_col), "phrase-counts")
    known = counts.where("words > 0").select("lang", "phrase", "f")
    phrases = counts.where("words > 1").select("lang", "phrase", F.col("f").alias("a"), "words", F.split("phrase", " ").alias("w"))

    cuts = phrases.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"), "w", "words")
    cuts = cuts.select("lang", "phrase", "a", "k", _within(1, F.col("k")).alias("left"), _within(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    part = lambda name, f: known.select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    cuts = cuts.withColumn("score", F.expr(f"CAST(a AS DECIMAL(20, 0)) * {SCALE} div (l + r)"))
    lowest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("c")).select("lang", "phrase", "c.*")

    # each longer phrase names those inside it, with its own count
    spots = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda first: F.array_join(F.slice("w", first, size), " "))))
    longer = (phrases.where("words > 2").select("lang", F.explode(F.array_distinct(spots)).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    left = lowest.join(longer, ["lang", "phrase"], "left").where("longer IS NULL OR 5 * longer < 4 * a")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
