"""Two tokenizers' views of the same text, aligned by the bytes that their tokens cover.

Both cut a space and the text into tokens. Where tokens of both end at the same byte, a group of tokens ends, and the two
tokens that end there are linked. The shorter list of token ends drives a galloping search into the longer one.
How often a pair of ids is linked in the whole corpus tells which token of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractscope.llm.text import stored

#: One space between other characters: where no token of either vocabulary crosses it, what lies between is encoded once.
CUT = re.compile(r"(?<=\S) (?=\S)")
#: Encoded stretches that a task remembers, and how many are encoded as one text.
REMEMBERED, TOGETHER = 1 << 17, 256
#: Bytes of text that are aligned in one step; a longer text is a step of its own.
STEP_BYTES = 1 << 18
#: Linked pairs of ids whose counts are sent to the tasks at once; more are looked up one part after another.
PAIRS_AT_ONCE = 1 << 22


def byte_level_table() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each value of ``short``, the first place in ``long`` with that value or a greater one; both rise.

    Every 8th value is placed first. The others start from there, double their step until they are past their value,
    and halve the last step to find it.
    """
    low = np.repeat(np.searchsorted(long, short[::8]), 8)[:len(short)]
    high, step, open_ = low.copy(), 1, np.flatnonzero(long[np.minimum(low, len(long) - 1)] < short)
    while len(open_):
        low[open_] = high[open_] + 1
        high[open_] = np.minimum(high[open_] + step, len(long))
        step *= 2
        inside = open_[high[open_] < len(long)]
        open_ = inside[long[high[inside]] < short[inside]]
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        less = long[middle] < short[open_]
        low[open_[less]] = middle[less] + 1
        high[open_[~less]] = middle[~less]
        open_ = open_[low[open_] < high[open_]]
    return low


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in two rising lists of ends that hold the same values."""
    if len(b) < len(a):
        at_b, at_a = common_ends(b, a)
        return at_a, at_b
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = gallop(a, b)
    hit = np.flatnonzero(at < len(b))
    hit = hit[b[at[hit]] == a[hit]]
    return hit, at[hit]


class Pair:
    """A byte-level tokenizer A and a piece tokenizer B, with the bytes of their tokens."""

    def __init__(self, path_a: str, path_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"      # Spark's tasks already use all cores
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        table, self.size_a, self.size_b = byte_level_table(), self.a.get_vocab_size(), self.b.get_piece_size()
        entries = [self.a.id_to_token(i) or "" for i in range(self.size_a)]
        self.bytes_a = [bytes(table[c] for c in e) if all(c in table for c in e) else e.encode() for e in entries]
        pieces = [self.b.id_to_piece(i) for i in range(self.size_b)]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.link_type = np.dtype("i4" if self.size_a * self.size_b < 1 << 31 else "i8")
        self.lengths = [np.array([len(x) for x in t]) for t in (self.bytes_a, self.bytes_b)]
        self.cuts = not any(CUT.search(t.decode(errors="replace")) for t in chain(self.bytes_a, self.bytes_b))
        self.forget()

    def forget(self) -> None:
        """Known stretches of text by number; their ids lie one after another, and ``whole`` tells if both tokenizers give them back as they were."""
        self.known: dict[str, int] = {}
        self.whole = np.zeros(0, dtype=bool)
        self.ids, self.first = [np.zeros(0, np.int64)] * 2, [np.zeros(1, np.int64)] * 2

    def _encoded(self, texts: list[str]) -> Iterator[tuple[bytes, list, list]]:
        """Each text behind a space as bytes, and its ids: empty where a tokenizer changes it."""
        found_a = self.a.encode_batch([" " + t for t in texts], add_special_tokens=False)
        for text, a, b in zip(texts, found_a, self.b.encode(texts, num_threads=1)):
            data, ids = (" " + text).encode(), a.ids
            same = b"".join([self.bytes_a[i] for i in ids]) == data == b"".join([self.bytes_b[i] for i in b])
            yield data, *((ids, b) if same else ([], []))

    def learn(self, parts: set[str]) -> None:
        """Encode stretches of text, many at once where they can stand side by side in a text."""
        new = [p for p in parts if p not in self.known]
        plain = [p for p in new if p == p.strip() != ""]
        groups = [plain[i:i + TOGETHER] for i in range(0, len(plain), TOGETHER)]
        alone, done = [p for p in new if p != p.strip() or not p], []
        for group, (_, *ids) in zip(groups, self._encoded([" ".join(g) for g in groups])):
            if not ids[0]:
                alone += group           # some of them are changed
                continue
            ends = np.cumsum([len(p.encode()) + 1 for p in group])
            sizes = [np.diff(np.searchsorted(np.cumsum(n[i]), ends, side="right"), prepend=0) for n, i in zip(self.lengths, ids)]
            done.append((group, ids, sizes, [True] * len(group)))
        for part, (_, *ids) in zip(alone, self._encoded(alone)):
            done.append(([part], ids, [[len(i)] for i in ids], [bool(ids[0])]))
        if done:
            names, ids, sizes, whole = zip(*done)
            self.known.update(zip(chain.from_iterable(names), range(len(self.known), len(self.known) + len(new))))
            self.whole = np.concatenate([self.whole, *whole])
            self.ids = [np.concatenate([self.ids[s], *(np.array(i[s], np.int64) for i in ids)]) for s in (0, 1)]
            self.first = [np.concatenate([self.first[s], self.first[s][-1] + np.cumsum(np.concatenate([n[s] for n in sizes]))]) for s in (0, 1)]

    def groups(self, texts: list[str | None]) -> Block:
        """Aligned tokens of texts; none where a text is null or empty, or changed by a tokenizer."""
        parts = [CUT.split(t) if t and self.cuts else [t] if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.forget()
        self.learn(set(chain.from_iterable(parts)))
        used = np.fromiter(map(self.known.__getitem__, chain.from_iterable(parts)), np.int64)
        text = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
        good = np.ones(len(texts), dtype=bool)
        good[text[~self.whole[used]]] = False
        used, text = used[good[text]], text[good[text]]
        tokens = []
        for ids, first in zip(self.ids, self.first):
            sizes = first[used + 1] - first[used]
            begins = np.cumsum(sizes) - sizes
            tokens.append((np.bincount(text, sizes, minlength=len(texts)).astype(np.int64), ids[np.repeat(first[used] - begins, sizes) + np.arange(sizes.sum())]))
        return Block(self, *tokens)


class Block:
    """Aligned tokens of some texts, one text after the other.

    ``at`` holds, for both tokenizers, the place of each group's last token: between two of them lie the tokens of a group.
    """

    def __init__(self, pair: Pair, a: tuple, b: tuple):
        self.ids = a[1], b[1]
        self.tokens = a[0], b[0]
        self.at = common_ends(*(np.cumsum(n[i]) for n, i in zip(pair.lengths, self.ids)))
        self.first = [np.concatenate(([0], np.cumsum(n))) for n in self.tokens]
        self.group = np.searchsorted(self.at[0], self.first[0])          # each text's first group

    def links(self, pair: Pair) -> np.ndarray:
        """Both ids of each link as one number."""
        return (self.ids[0][self.at[0]] * pair.size_b + self.ids[1][self.at[1]]).astype(pair.link_type)

    def written(self, names: np.ndarray, size_a: int) -> np.ndarray:
        """All tokens as text, group by group: A's, then B's. ``names`` has each id as it stands within and at the end of its side."""
        a, b = self.at
        last_a, last_b = (np.zeros(len(i), dtype=np.int64) for i in self.ids)
        last_a[a] = last_b[b] = 1
        of_a, of_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        out = np.empty(len(last_a) + len(last_b), dtype=np.int64)
        out[np.arange(len(last_a)) + np.concatenate(([0], b + 1))[of_a]] = 2 * self.ids[0] + last_a
        out[np.arange(len(last_b)) + a[of_b] + 1] = 2 * (size_a + self.ids[1]) + last_b
        return names[out]


@lru_cache(maxsize=1)
def tokenizers(path_a: str, path_b: str) -> Pair:
    return Pair(path_a, path_b)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list]]:
    """Ids and texts in steps of about ``STEP_BYTES``."""
    for b in batches:
        sizes = pc.fill_null(pc.binary_length(b.column(1)), 0).to_numpy(zero_copy_only=False)
        step = np.cumsum(sizes) // STEP_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(step)) + 1), len(step)]
        for i, j in zip(cuts, cuts[1:]):
            yield b.column(0).slice(i, j - i), b.column(1).slice(i, j - i).to_pylist()


def token_groups(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's tokens and groups: ``id_col``, ``a`` and ``b`` (ids), ``ends_a`` and ``ends_b``.

    Group ``g`` holds the tokens from the end of the group before, excluding it, up to ``ends_a[g]`` and ``ends_b[g]``, counted from 0.
    Texts that are null or empty, or that a tokenizer can't give back as they were, have none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizers(path_a, path_b)
        for ids, texts in _blocks(batches):
            x = pair.groups(texts)
            lists = [pa.ListArray.from_arrays(pa.array(x.first[s], pa.int32()), pa.array(x.ids[s], pa.int32())) for s in (0, 1)]
            for s in (0, 1):
                within = x.at[s] - np.repeat(x.first[s][:-1], np.diff(x.group))
                lists.append(pa.ListArray.from_arrays(pa.array(x.group, pa.int32()), pa.array(within, pa.int32())))
            yield pa.RecordBatch.from_arrays([ids, *lists], names=["_id", "a", "b", "ends_a", "ends_b"])

    kind, ints = docs.schema[id_col].dataType.simpleString(), "array<int>"
    return (docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_t"))
            .mapInArrow(run, f"_id {kind}, a {ints}, b {ints}, ends_a {ints}, ends_b {ints}").withColumnRenamed("_id", id_col))


def _digests(docs: DataFrame, path_a: str, path_b: str, id_col: str, text_col: str) -> DataFrame:
    """Sizes, digest and packed links of each text's groups."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizers(path_a, path_b)
        marks = [(i, end) for size, end in ((pair.size_a, "|"), (pair.size_b, ";")) for i in range(size) for end in (",", end)]
        names = np.array([f"{i}{end}" for i, end in marks], dtype=object)
        for ids, texts in _blocks(batches):
            x = pair.groups(texts)
            said, links = x.written(names, pair.size_a), x.links(pair)
            cuts = x.first[0] + x.first[1]
            digests = [hashlib.sha256("".join(said[i:j])[:-1].encode()).hexdigest() if j > i else "" for i, j in zip(cuts, cuts[1:])]
            packed = [links[i:j].tobytes() for i, j in zip(x.group, x.group[1:])]
            yield pa.RecordBatch.from_arrays([ids, pa.array(x.tokens[0]), pa.array(x.tokens[1]), pa.array(np.diff(x.group)), pa.array(digests, pa.string()),
                                              pa.array(packed, pa.binary())], names=["_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_t"))
            .mapInArrow(run, f"_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, so few at a time that their links take little memory."""
    for b in batches:
        for first in range(0, b.num_rows, 256):
            yield b.slice(first, 256)


def link_counts(texts: DataFrame, link_type: np.dtype) -> DataFrame:
    """How often each pair of ids is linked over all rows: ``link`` and ``f``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple] = []
        for b in _slices(batches):
            kept.append(np.unique(np.frombuffer(b"".join(b.column(0).to_pylist()), link_type), return_counts=True))
            if sum(len(k[0]) for k in kept) > PAIRS_AT_ONCE:
                yield from merge(kept)
                kept = []
        yield from merge(kept)

    def merge(kept: list[tuple]) -> Iterator[pa.RecordBatch]:
        if kept:
            links, at = np.unique(np.concatenate([k[0] for k in kept]), return_inverse=True)
            f = np.bincount(at, np.concatenate([k[1] for k in kept]), minlength=len(links)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(links, pa.int64()), pa.array(f)], names=["link", "f"])

    return texts.select("links").mapInArrow(count, "link long, f long").groupBy("link").agg(F.sum("f").alias("f"))


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How each text's tokens line up, and how usual its links are in the corpus.

    One row per input row: ``id_col``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the most frequent one of its B id,
    ties included), ``count_sum`` (of the pairs' corpus counts over the links) and ``groups_sha256``: the digest of
    ``a1,a2|b1;a3|b2,b3``, the groups' ids. Texts without tokens (see :func:`token_groups`) have zeros and an empty digest. Repeated rows count as often as they occur.
    """
    texts = stored(_digests(docs, path_a, path_b, id_col, text_col), "aligned-texts")
    pair = tokenizers(path_a, path_b)
    size_b, link_type = pair.size_b, pair.link_type
    counts = stored(link_counts(texts, link_type), "link-counts")
    best = counts.groupBy((F.col("link") % size_b).alias("b")).agg(F.max("f").alias("most"))
    counts = counts.join(best, F.col("link") % size_b == F.col("b")).select("link", "f", (F.col("f") == F.col("most")).alias("best"))
    parts = -(-counts.count() // PAIRS_AT_ONCE) or 1
    rows = texts.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for part in range(parts):
        found = counts.where(F.pmod(F.xxhash64("link"), F.lit(parts)) == part).toArrow().sort_by("link")
        table = docs.sparkSession.sparkContext.broadcast([found.column(c).to_numpy() for c in ("link", "f", "best")])
        if part + 1 < parts:
            rows = stored(rows.mapInArrow(_adder(table, link_type), rows.schema), "counted-texts")     # so that no task holds two parts
        else:
            rows = rows.mapInArrow(_adder(table, link_type, "links"), rows.drop("links").schema)
    return rows.select(F.col("_id").alias(id_col), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def _adder(table, link_type: np.dtype, left_out: str = ""):
    """Adds what ``table`` knows of each text's links to its sums."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, f, best = table.value
        for b in _slices(batches):
            texts = b.column("links").to_pylist()
            wanted = np.frombuffer(b"".join(texts), link_type).astype(np.int64)
            row = np.repeat(np.arange(len(texts)), [len(t) // link_type.itemsize for t in texts])
            at = np.minimum(np.searchsorted(links, wanted), max(len(links) - 1, 0))
            hit = np.flatnonzero(links[at] == wanted) if len(links) else np.zeros(0, np.int64)
            more = {"n_best": best[at[hit]].astype(np.int64), "count_sum": f[at[hit]]}
            columns = {name: column for name, column in zip(b.schema.names, b.columns) if name != left_out}
            for name, values in more.items():
                sums = np.zeros(len(texts), dtype=np.int64)
                np.add.at(sums, row[hit], values)
                columns[name] = pa.array(columns[name].to_numpy() + sums)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
    return add
