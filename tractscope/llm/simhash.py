"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Fingerprints within ``max_bits`` of each other agree on at least one choice of
blocks of their bits, so they meet under that key.  Inside a key's group a table
of distances to reference fingerprints discards most pairs: two fingerprints
cannot be closer than their largest difference in any column.  Survivors are
compared bit by bit.

Groups stay bounded whatever the data: a group above ``GROUP_LIMIT`` is dealt
again by keys over its free bits, after which at most 16 bits are free and a
group holds 65,536 distinct fingerprints at most.  Each group returns links to its
components' smallest members, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractscope.operators.components import connected_components
from tractscope.llm.text import SPACED_TABLE, stored, text_key, word_blocks, word_spans

#: Distinct fingerprints that one key's group may hold before it is dealt again.
GROUP_LIMIT = 2048
#: Reference fingerprints in a group's distance table.
PIVOTS = 12


def fingerprints(texts: pa.Array, shingle: int = 3) -> np.ndarray:
    """SimHash of each text: bit i is set if it is set in over half the XXH64 values of its word shingles."""
    out = np.zeros(len(texts), dtype=np.uint64)
    for first, last, data, ends in word_blocks(texts, SPACED_TABLE):
        starts, stops, words = word_spans(np.frombuffer(data, dtype=np.uint8), ends)
        ends_at = np.cumsum(words)
        begins_at = ends_at - words
        n = np.where(words > 0, np.maximum(words - shingle + 1, 1), 0)
        if not n.sum():
            continue
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        one = np.repeat(begins_at, n) + inside
        two = np.minimum(one + shingle, np.repeat(ends_at, n)) - 1
        slices = map(data.__getitem__, map(slice, starts[one].tolist(), stops[two].tolist()))
        h = np.frombuffer(b"".join(map(xxhash.xxh64_digest, slices, repeat(42))), dtype=np.uint8).reshape(-1, 8)
        full = n > 0
        ones = np.add.reduceat(np.unpackbits(h, axis=1), (np.cumsum(n) - n)[full], axis=0, dtype=np.int64)
        bits = np.packbits(ones * 2 > n[full, None], axis=1)
        out[first:last][full] = bits.copy().view(">u8")[:, 0]
    return out


def fingerprint_documents(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``id_col``, ``text_key`` and ``fp`` (the fingerprint's 64 bits as a long) of each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(2), pa.array(fingerprints(b.column(1), shingle).view(np.int64))],
                                             names=["_id", "text_key", "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), text_key(F.col(text_col)).alias("text_key"))
    return rows.mapInArrow(run, f"_id {kind}, text_key string, fp long").withColumnRenamed("_id", id_col)


def linked(fps: np.ndarray, max_bits: int = 3) -> list[tuple[int, int]]:
    """Links (member, smallest member) for each component of distinct fingerprints in one group."""
    fps = np.sort(fps)
    if len(fps) == 2:  # most groups
        a, b = fps.tolist()
        return [(b, a)] if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits else []
    bits = fps.view(np.uint64)
    pivots = bits[np.linspace(0, len(bits) - 1, min(PIVOTS, len(bits))).astype(int)]
    table = np.bitwise_count(bits[:, None] ^ pivots).astype(np.int8)
    left, links = np.arange(len(bits)), []
    while len(left):
        root, left = left[0], left[1:]
        frontier = [root]
        while frontier and len(left):
            at = frontier.pop()
            near = np.abs(table[left, 0] - table[at, 0]) <= max_bits
            close = left[near]
            close = close[(np.abs(table[close] - table[at]) <= max_bits).all(axis=1)]
            close = close[np.bitwise_count(bits[close] ^ bits[at]) <= max_bits]
            if len(close):
                links += [(int(fps[x]), int(fps[root])) for x in close]
                left = left[~np.isin(left, close)]
                frontier += close.tolist()
    return links


def _blocks(free: list[int], parts: int) -> list[list[int]]:
    return [list(x) for x in np.array_split(np.array(free), parts)]


def _mask(bits: list[int]) -> int:
    m = sum(1 << b for b in bits)
    return m - (1 << 64) if m >= 1 << 63 else m


def key_masks(max_bits: int) -> list[tuple[int, list[int]]]:
    """Masks of half of 2 * max_bits blocks, each with finer masks that fix half of its free bits too.

    Two fingerprints that differ in up to ``max_bits`` bits agree under one mask at least, and then under one of its finer masks.
    """
    out = []
    blocks = _blocks(list(range(64)), 2 * max_bits)
    for held in combinations(range(2 * max_bits), max_bits):
        fixed = [b for i in held for b in blocks[i]]
        free = [b for i, x in enumerate(blocks) if i not in held for b in x]
        finer = [_mask(fixed + [b for i in more for b in part[i]])
                 for part in [_blocks(free, 2 * max_bits)] for more in combinations(range(2 * max_bits), max_bits)]
        out.append((_mask(fixed), finer))
    return out


def _group_links(groups: DataFrame, max_bits: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lists = b.column(0)
            values, offsets = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            found = {x for i, j in zip(offsets, offsets[1:]) for x in linked(values[i:j], max_bits)}
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.int64())],
                                             names=["a", "b"])

    return groups.where(F.size("fps") > 1).select("fps").mapInArrow(run, "a long, b long")


def fingerprint_links(fps: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` whose components are those of all pairs of ``fp`` within ``max_bits`` bits.

    Null fingerprints take no part; repeated ones count once.
    """
    masks = key_masks(max_bits)
    coarse = F.array(*[F.struct(F.lit(i).alias("m"), F.col("fp").bitwiseAND(F.lit(m)).alias("v")) for i, (m, _) in enumerate(masks)])
    keyed = fps.where("fp is not null").select("fp").distinct().select("fp", F.explode(coarse).alias("key"))
    keyed = keyed.select("fp", "key.m", "key.v")
    sizes = keyed.groupBy("m", "v").agg(F.count("*").alias("n")).where("n > 1")
    sizes = stored(sizes, "group-sizes")
    some = keyed.join(sizes.where(F.col("n") <= GROUP_LIMIT), ["m", "v"])
    groups = some.groupBy("m", "v").agg(F.collect_list("fp").alias("fps"))
    links = _group_links(groups, max_bits)
    crowded = sizes.where(F.col("n") > GROUP_LIMIT)
    if crowded.isEmpty():
        return links
    finer = F.element_at(F.array(*[F.array(*[F.lit(x) for x in more]) for _, more in masks]), F.col("m") + 1)
    again = (keyed.join(crowded, ["m", "v"]).select("fp", F.posexplode(finer).alias("f", "mask"), "m")
             .groupBy("m", "f", F.col("fp").bitwiseAND(F.col("mask")).alias("v")).agg(F.collect_list("fp").alias("fps")))
    return links.union(_group_links(again, max_bits))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``text_key``, ``fingerprint`` (16 hex digits), ``component_id`` and ``root``.

    ``component_id`` is the smallest id that a chain of links reaches, each link
    joining fingerprints that differ in ``max_bits`` bits or fewer.  Null and blank
    texts have fingerprint zero and are linked like any other.  A component without any
    id has a null ``component_id``; ``root``, a fingerprint, tells such components apart.  Repeated rows stay; an empty table gives an empty result.
    """
    rows = stored(fingerprint_documents(docs, shingle, id_col, text_col), "fingerprints")
    firsts = rows.groupBy("fp").agg(F.min(id_col).alias("_first"))
    roots = connected_components(fingerprint_links(rows, max_bits))
    member = firsts.join(roots, firsts["fp"] == roots["node"], "left").select("fp", "_first", F.coalesce("root", "fp").alias("_root"))
    group = member.groupBy("_root").agg(F.min("_first").alias("component_id"))
    named = member.join(group, "_root").select("fp", "component_id", F.col("_root").alias("root"))
    return rows.join(named, "fp").select(id_col, "text_key", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                                         "component_id", "root")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The input rows of one document per near-duplicate group: the smallest id, nulls last.

    Of repeated rows with that id and text one stays, whichever comes first.
    """
    found = near_duplicates(docs, shingle, max_bits, id_col, text_col)
    keep = (found.groupBy("root").agg(
        F.min(F.struct(F.col(id_col).isNull(), F.col(id_col).alias("id"), F.col("text_key"))).alias("_k"))
        .select(F.col("_k.id").alias("_id"), F.col("_k.text_key").alias("_key")))
    keep = stored(keep, "kept")
    copies = (found.groupBy(F.col(id_col).alias("_id"), F.col("text_key").alias("_key")).agg(F.count("*").alias("n")).where("n > 1"))
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (text_key(F.col(text_col)) == F.col("_key"))
    copies = stored(copies.join(keep, (copies["_id"].eqNullSafe(keep["_id"])) & (copies["_key"] == keep["_key"]), "left_semi"), "copies")
    if copies.isEmpty():
        return docs.join(keep, same, "left_semi")
    single = keep.join(copies, keep["_id"].eqNullSafe(copies["_id"]) & (keep["_key"] == copies["_key"]), "left_anti")
    repeated = docs.join(copies.select("_id", "_key"), same, "left_semi").dropDuplicates([id_col, text_col])
    return docs.join(single, same, "left_semi").union(repeated)
