"""Nearest neighbours by inner product with randomly rotated one-bit codes.

Every vector is rotated at random and kept as one sign bit per dimension, with
two scalars: one turns a product with the bits into an estimate of the inner
product, the other bounds the estimate's error.  A query scans all codes and takes exact
products only with vectors whose upper bound reaches its k-th best exact product so far.

Queries and vectors meet in blocks of fixed size, so a task's memory does not
depend on the tables.  The work is queries times vectors; halving the number of queries halves it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VECTOR_BLOCK = 16_384
QUERY_BLOCK = 2_048
#: Standard deviations of the estimate that the error bound spans.
SURE = 3.0
#: The first exact products of a query go to the ``FIRST * k`` vectors of highest estimate: the better
#: the k-th best of them, the fewer vectors may still reach it.
FIRST = 10
#: Bound on the rounding error of a product, per dimension and unit of length.
ROUNDING = 4 * np.finfo(float).eps


def rotation(dim: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(dim).standard_normal((dim, dim)))[0]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits of the rotated vectors, the estimates' factor and their error per unit of query length."""
    dim = vectors.shape[1]
    length = np.linalg.norm(vectors, axis=1)
    turned = vectors @ rotation(dim).T
    aligned = np.abs(turned).sum(axis=1) / length / np.sqrt(dim)  # product of the unit vector with its own code
    error = length * np.sqrt(np.maximum(1 - aligned**2, 0)) / aligned / np.sqrt(max(dim - 1, 1))
    return np.packbits(turned > 0, axis=1), length / aligned / np.sqrt(dim), SURE * error


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, codes: np.ndarray,
                 factor: np.ndarray, error: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its ``k`` best vectors of the block: query id, vector ids, inner products."""
    dim = vectors.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dim).astype(np.float32) * 2 - 1
    turned = (queries @ rotation(dim).T).astype(np.float32)
    for at in range(0, len(queries), 64):
        guess = turned[at:at + 64] @ signs.T * factor.astype(np.float32)
        for q, own, est in zip(queries[at:at + 64], query_ids[at:at + 64], guess):
            est[ids == own] = -np.inf
            length = np.linalg.norm(q)
            off = ROUNDING * dim**1.5 * factor.max() * length
            first = np.argpartition(est, -FIRST * k)[-FIRST * k:] if len(est) > FIRST * k else np.arange(len(est))
            first = first[est[first] > -np.inf]
            reached = vectors[first] @ q
            floor = np.partition(reached, -k)[-k] - off if len(reached) >= k else -np.inf
            may_reach = (est + error * length >= floor) & (est > -np.inf)
            may_reach[first] = True
            near = np.flatnonzero(may_reach)
            if len(near) > k:  # matrix products round differently from place to place, so what is close stays
                rough = vectors[near] @ q
                near = near[rough >= np.partition(rough, -k)[-k] - 2 * off]
            exact = (vectors[near] * q).sum(axis=1)
            best = np.lexsort((ids[near], -exact))[:k]
            yield int(own), ids[near[best]], exact[best]


def _usable(vec: str):
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vec, lambda x: x != 0), F.lit(False))


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows (``id``, ``vec``) packed into lists of about ``size``, per dimension."""
    n = max(1, -(-rows.count() // size))
    return (rows.groupBy(F.size("vec").alias("dim"), F.pmod(F.monotonically_increasing_id(), F.lit(n)).alias("block"))
            .agg(F.collect_list(F.struct("id", "vec")).alias("rows")))


def _matrix(rows: pa.Scalar, dim: int) -> tuple[np.ndarray, np.ndarray]:
    flat = rows.values
    return flat.field(0).to_numpy(zero_copy_only=False), flat.field(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for dim, rows in zip(b["dim"].to_pylist(), b["rows"]):
            ids, vectors = _matrix(rows, dim)
            codes, factor, error = encode(vectors)
            yield pa.RecordBatch.from_pylist([{"dim": dim, "ids": ids.tobytes(), "vectors": vectors.tobytes(), "codes": codes.tobytes(),
                                               "factor": factor.tobytes(), "error": error.tobytes()}],
                                             pa.schema([("dim", pa.int32())] + [(c, pa.binary()) for c in ("ids", "vectors", "codes", "factor", "error")]))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` nearest vectors: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    ``queries`` has the columns of ``vectors``; a query never finds rows with its
    own id.  ``score`` is the inner product in double precision, ties go to the smaller
    id.  Vectors that are null, zero, or hold null or non-finite components take no
    part, and only vectors of the query's length are compared.  A query id that
    repeats is searched once, with its smallest vector.
    """
    def rows(df: DataFrame) -> DataFrame:
        return df.where(F.col(id_col).isNotNull() & _usable(vec_col)).select(
            F.col(id_col).cast("long").alias("id"), F.col(vec_col).cast("array<double>").alias("vec"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r in range(b.num_rows):
                dim, part = b["dim"][r].as_py(), {c: b[c][r].as_buffer() for c in ("ids", "vectors", "codes", "factor", "error")}
                query_ids, wanted = _matrix(b["rows"][r], dim)
                found = list(search_block(
                    wanted, query_ids, np.frombuffer(part["vectors"]).reshape(-1, dim), np.frombuffer(part["ids"], dtype=np.int64),
                    np.frombuffer(part["codes"], dtype=np.uint8).reshape(-1, -(-dim // 8)), np.frombuffer(part["factor"]),
                    np.frombuffer(part["error"]), k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)),
                     pa.array(np.concatenate([f[1] for f in found])), pa.array(np.concatenate([f[2] for f in found]))],
                    names=["query_id", "vec_id", "score"])

    spark = vectors.sparkSession
    lanes = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = (_blocks(rows(vectors), VECTOR_BLOCK).mapInArrow(_encoded, "dim int, ids binary, vectors binary, codes binary, factor binary, error binary")
             .withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes))))
    asked = rows(queries).groupBy("id").agg(F.min("vec").alias("vec"))
    asked = _blocks(asked, QUERY_BLOCK).select("dim", "rows", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))).alias("lane"))
    found = index.join(asked, ["dim", "lane"]).mapInArrow(run, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
