"""Language-model scores by prediction by partial matching over bytes.

The model counts which byte follows each context of up to ``DEPTH`` bytes, over all
training texts.  A byte that a context has never seen costs an escape to the
next shorter context, where the bytes already ruled out no longer count (symbol
exclusion).  No context is left out, however rare.

A byte and the ``DEPTH`` bytes before it are a run.  As the trained model is fixed, each distinct run's code
length is worked out once: runs with the same nearest bytes meet in one task, which then has all
longer contexts they need.  Runs that make up 1 in ``RUN_SHARE`` of all places or more, a bounded number, are
looked up in the scoring task; the others, none of them frequent, in a join.

Word counts give a baseline, looked up in the same two ways with ``WORD_SHARE``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractscope.llm.text import SPACED_TABLE, stored, word_blocks, word_hashes, word_spans

DEPTH = 5
#: Contexts up to this length are sent to every task; the alphabet bounds their number.
NEAR = 2
RUN_SHARE = 1 << 22
WORD_SHARE = 1 << 22
END = 10
#: The end token's place among word hashes.
END_TOKEN = -1
#: Distinct entries that a task gathers before it merges them.
MERGE_AT = 1 << 22
#: Runs whose code lengths are worked out in one step, or more if they share their nearest bytes.
STEP_RUNS = 1 << 19


def _before(data: np.ndarray, ends: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """The byte 1, 2, ... ``depth`` places before each byte; before a text, line feeds."""
    begins = np.concatenate(([0], ends[:-1]))
    for d in range(1, depth + 1):
        back = np.concatenate((np.full(d, END, dtype=np.uint8), data[:-d])) if len(data) > d else np.full(len(data), END, dtype=np.uint8)
        for i in range(d):
            at = begins + i
            back[at[at < ends]] = END
        yield back


def _runs(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each byte of a block with the ``DEPTH`` bytes before it, the nearest one lowest."""
    code = data.astype(np.int64)
    for d, back in enumerate(_before(data, ends, DEPTH), 1):
        code |= back.astype(np.int64) << (8 * d)
    return code


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Counts added up by key."""
    k, n = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(k, kind="stable")
    k, n = k[order], n[order]
    first = np.flatnonzero(np.concatenate(([True], k[1:] != k[:-1]))) if len(k) else np.zeros(0, dtype=np.int64)
    return k[first], np.add.reduceat(n, first) if len(k) else n


class _Tally:
    """Counts by key: in training texts, and in all."""

    def __init__(self):
        self.keys, self.counts, self.size = [], [], 0

    def add(self, keys: np.ndarray, training: bool) -> None:
        k, n = np.unique(keys, return_counts=True)
        self.keys.append(k)
        self.counts.append(np.stack((n * training, n), axis=1))
        self.size += len(k)
        if self.size > MERGE_AT:
            k, n = _summed(self.keys, self.counts)
            self.keys, self.counts, self.size = [k], [n], 0

    def rows(self, kind: int) -> Iterator[pa.RecordBatch]:
        if self.keys:
            k, n = _summed(self.keys, self.counts)
            for at in range(0, len(k), 1 << 18):
                part = slice(at, at + (1 << 18))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(k[part]), kind, dtype=np.int32)), pa.array(k[part]),
                                                  pa.array(n[part, 0].copy()), pa.array(n[part, 1].copy())], names=["kind", "key", "n", "uses"])


def _words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, stops, words = word_spans(data, ends)
    return word_hashes(data, starts, stops).view(np.int64), words


def corpus_counts(texts: DataFrame) -> DataFrame:
    """Counts over rows of a text and whether it is for training: ``kind`` 0 for runs, 1 for training words; ``key``, ``n``, ``uses``.

    ``n`` counts training texts, ``uses`` all.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, words = _Tally(), _Tally()
        for b in batches:
            for training in (True, False):
                texts = b.column(0).filter(pc.equal(b.column(1), training))
                for _, _, block, ends in word_blocks(texts, SPACED_TABLE):
                    data = np.frombuffer(block, dtype=np.uint8)
                    runs.add(_runs(data, ends), training)
                    if training:
                        words.add(np.concatenate((_words(data, ends)[0], np.full(len(ends), END_TOKEN))), training)
        yield from runs.rows(0)
        yield from words.rows(1)

    return (texts.mapInArrow(run, "kind int, key long, n long, uses long").groupBy("kind", "key")
            .agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")))


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, 0 for those not among the sorted ``keys``."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=values.dtype)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


class Level:
    """What follows the contexts of ``depth`` bytes in training texts."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray, depth: int, shorter: Level | None):
        self.mask = (1 << 8 * (depth + 1)) - 1
        self.entries, self.counts = _summed([runs & self.mask], [counts])
        self.contexts, first = np.unique(self.entries >> 8, return_index=True)
        self.kinds = np.diff(first, append=len(self.entries))
        self.totals = np.add.reduceat(self.counts, first) if len(first) else self.counts
        #: How often the next shorter context has the bytes that this one rules out.
        self.ruled_out = np.zeros(len(first), dtype=np.int64)
        if shorter and len(first):
            self.ruled_out = np.add.reduceat(_found(shorter.entries, shorter.counts, self.entries & shorter.mask), first)


def levels(runs: np.ndarray, counts: np.ndarray, depths: range, shorter: Level | None = None) -> list[Level]:
    """The levels of ``depths``, shortest first, from training runs."""
    found = []
    for depth in depths:
        found.append(shorter := Level(runs, counts, depth, shorter))
    return found


def code_lengths(runs: np.ndarray, model: list[Level]) -> np.ndarray:
    """Log10 probability of each run's last byte after the bytes before it."""
    chance, left = np.zeros(len(runs)), np.ones(len(runs))
    known, out, out_kinds = np.zeros(len(runs), dtype=bool), 0, 0
    for level in reversed(model):
        entry = runs & level.mask
        context = entry >> 8
        all_kinds = _found(level.contexts, level.kinds, context)
        kinds = all_kinds - out_kinds
        whole = np.maximum(_found(level.contexts, level.totals, context) - out + kinds, 1)
        n = _found(level.entries, level.counts, entry)
        new = ~known & (n > 0)
        chance[new] = (left * n / whole)[new]
        known |= new
        left = np.where(kinds > 0, left * kinds / whole, left)
        out, out_kinds = _found(level.contexts, level.ruled_out, context), all_kinds
    return np.log10(np.where(known, chance, left / np.maximum(256 - out_kinds, 1)))


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Columns in steps that never part runs with the same nearest bytes; the rows come sorted by these."""
    held = None
    for b in batches:
        new = [c.to_numpy() for c in b.columns]
        held = [np.concatenate(x) for x in zip(held, new)] if held else new
        if len(held[0]) >= STEP_RUNS:
            near = held[0] >> 8 & (1 << 8 * (NEAR + 1)) - 1
            if cut := int(np.searchsorted(near, near[-1])):
                yield tuple(c[:cut] for c in held)
                held = [c[cut:] for c in held]
    if held and len(held[0]):
        yield tuple(held)


def run_scores(counts: DataFrame) -> DataFrame:
    """Log10 probability of every counted run: ``key``, ``uses`` and ``score``."""
    runs = counts.where("kind = 0").select("key", "n", "uses")
    short = (runs.where("n > 0").groupBy(F.col("key").bitwiseAND((1 << 8 * (NEAR + 1)) - 1).alias("key"))
             .agg(F.sum("n").alias("n")).toArrow())
    near = counts.sparkSession.sparkContext.broadcast(levels(short["key"].to_numpy(), short["n"].to_numpy(), range(NEAR + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, n, uses in _together(batches):
            seen = n > 0
            model = near.value + levels(key[seen], n[seen], range(NEAR + 1, DEPTH + 1), near.value[-1])
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(uses), pa.array(code_lengths(key, model))], names=["key", "uses", "score"])

    nearest = F.shiftright("key", 8).bitwiseAND((1 << 8 * (NEAR + 1)) - 1)
    return runs.repartition(nearest).sortWithinPartitions(nearest).mapInArrow(run, "key long, uses long, score double")


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row with its log10 probabilities under a model of the rows where ``training`` holds.

    Columns: ``id_col``, ``n_tokens`` (words and one end), ``n_known`` (tokens the training rows have), ``train_tokens``,
    ``base_score`` (add-one word frequencies) and ``score`` (the context model).  Null counts
    as an empty text, which is one end token.  Repeated rows count and are scored each on their own.  Without training rows
    every byte has chance 1/256 and ``base_score`` is 0.
    """
    counts = stored(corpus_counts(docs.select(text_col, F.coalesce(training, F.lit(False)).alias("_training"))), "corpus-counts")
    words = counts.where("kind = 1").select("key", "n")
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    runs = stored(run_scores(counts), "run-scores")
    places = runs.agg(F.sum("uses")).first()[0] or 0
    sc = docs.sparkSession.sparkContext

    def sent(frequent: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        table = frequent.toArrow()
        order = np.argsort(table[0].to_numpy())
        return table[0].to_numpy()[order], table[1].to_numpy()[order]

    known_words, word_counts = sent(words.where(F.col("n") * WORD_SHARE >= tokens))
    model = sc.broadcast((*sent(runs.where(F.col("uses") * RUN_SHARE >= places).select("key", "score")),
                          known_words, np.log10(word_counts + 1.0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_runs, scores, known, logs = model.value
        row = TaskContext.get().partitionId() << 33
        for b in batches:
            for first, last, block, ends in word_blocks(b.column(1), SPACED_TABLE):
                data = np.frombuffer(block, dtype=np.uint8)
                h, n = _words(data, ends)
                text = np.concatenate((np.repeat(np.arange(len(n)), n), np.arange(len(n))))
                h = np.concatenate((h, np.full(len(n), END_TOKEN)))
                at = np.minimum(np.searchsorted(known, h), max(len(known) - 1, 0))
                hit = known[at] == h if len(known) else np.zeros(len(h), dtype=bool)
                rare = np.flatnonzero(~hit)
                rare = rare[np.argsort(text[rare], kind="stable")]
                offsets = np.searchsorted(text[rare], np.arange(len(n) + 1)).astype(np.int32)
                runs = _runs(data, ends)
                score = _found(known_runs, scores, runs)  # no run is certain, so 0 means not found
                rare_runs = np.flatnonzero(score == 0)
                begins = np.concatenate(([0], ends))
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).slice(first, last - first), pa.array(row + np.arange(len(n))), pa.array((n + 1).astype(np.int64)),
                     pa.array(np.bincount(text[hit], minlength=len(n)).astype(np.int64)),
                     pa.array(np.bincount(text[hit], weights=logs[at[hit]], minlength=len(n)).astype(float)),
                     pa.ListArray.from_arrays(offsets, pa.array(h[rare])),
                     pa.ListArray.from_arrays(np.searchsorted(rare_runs, begins).astype(np.int32), pa.array(runs[rare_runs])),
                     pa.array(np.add.reduceat(score, begins[:-1]))],
                    names=["_id", "row", "n_tokens", "n_known", "logs", "rare", "rare_runs", "score"])
                row += len(n)

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).mapInArrow(
        run, f"_id {kind}, row long, n_tokens long, n_known long, logs double, rare array<long>, rare_runs array<long>, score double")
    rows = stored(rows, "scored-texts")
    others = (words.where(F.col("n") * WORD_SHARE < tokens).select(F.lit(1).alias("kind"), "key", F.log10(F.col("n") + 1).alias("log"))
              .unionAll(runs.where(F.col("uses") * RUN_SHARE < places).select(F.lit(0), "key", "score")))
    wanted = (rows.select("row", F.lit(1).alias("kind"), F.explode("rare").alias("key"))
              .unionAll(rows.select("row", F.lit(0), F.explode("rare_runs"))))
    word = F.col("kind") == 1
    found = (wanted.join(others, ["kind", "key"]).groupBy("row")
             .agg(F.count_if(word).alias("more"), F.sum(F.when(word, F.col("log"))).alias("more_logs"),
                  F.sum(F.when(~word, F.col("log"))).alias("more_score")))
    every = float(np.log10(tokens + kinds + 1))
    return rows.join(found, "row", "left").select(
        F.col("_id").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * every).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))
