"""Shared text helpers: table access, text keys and word kernels for Arrow batches.

Rows are matched by :func:`text_key`, a digest of the text, wherever a result
depends on the text alone.  Null or repeated ids then need no special case, and
a text that a third of all rows share is worked out once per task, not per row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractscope.session import scratch_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ALNUM_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPACED_WORD = r"[^\x20\x09-\x0D]+"

#: Byte tables for ``bytes.translate``: lower-case A-Z; the first also blanks all that ends an ``ALNUM_WORD``.
ALNUM_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or b >= 97 and b <= 122 or b >= 128 else 32
                    for b in range(256))
SPACED_TABLE = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: Text bytes that one numpy step handles; a longer text forms a step of its own.
BLOCK_BYTES = 1 << 20


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back, so no later step repeats its work."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """128-bit digest of a text; null counts as empty."""
    return F.md5(F.coalesce(text, F.lit("")))


def lower_ascii(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def word_blocks(texts: pa.Array, table: bytes) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
    """Cut a column of texts into blocks of normalized text.

    Yields ``(first, last, data, ends)``: rows ``first`` to ``last`` (excluded),
    their words joined by one space with a line feed after each text, and the
    position after each text's line feed.  Null counts as empty.
    """
    first, size, parts = 0, 0, []
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        part = b" ".join((text or b"").translate(table).split()) + b"\n"
        if parts and size + len(part) > BLOCK_BYTES:
            yield first, row, b"".join(parts), np.cumsum([len(p) for p in parts])
            first, size, parts = row, 0, []
        parts.append(part)
        size += len(part)
    if parts:
        yield first, first + len(parts), b"".join(parts), np.cumsum([len(p) for p in parts])


def word_spans(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in a block, and how many words each text has."""
    gaps = np.flatnonzero((data == 32) | (data == 10))
    starts = np.concatenate(([0], gaps[:-1] + 1)) if len(gaps) else gaps
    real = gaps > starts
    starts, stops = starts[real], gaps[real]
    return starts, stops, np.diff(np.searchsorted(starts, ends), prepend=0)


_RNG = np.random.default_rng(20240229)
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, dtype=np.uint64)
    out[1:] = np.uint64(base)
    return np.cumprod(out, dtype=np.uint64)


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n, kept for the next block."""
    if len(_POWERS.get(base, ())) < n:
        _POWERS[base] = _powers(base, max(n, BLOCK_BYTES + 1))
    return _POWERS[base][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread hash values over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def word_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """64-bit hash of each word, from running sums over the whole block."""
    base = int(_STEP)
    inverse = pow(base, -1, 2**64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(base, len(data)), out=sums[1:])
    h = (sums[stops] - sums[starts]) * powers(inverse, len(data))[starts]
    return mixed(h + (stops - starts).astype(np.uint64))
