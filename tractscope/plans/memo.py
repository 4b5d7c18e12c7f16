"""Per-session memo of small model state (coefficients, R factors), renewed when the landed files change."""

from __future__ import annotations

import functools
import threading

from pyspark.sql import SparkSession

from tractscope.sources.tables import read_table

#: Tables that the models and the flagship table are built from.
INPUTS = ("outage_records", "tract_shapes", "acs_estimates", "census_counts", "variable_catalog")

_guard = threading.Lock()
_locks: dict = {}
_store: dict = {}


def landed_files(spark: SparkSession, base: str) -> tuple[str, ...]:
    """The data files behind the model inputs; a new landing adds one, so results kept for the old list are not used again."""
    return tuple(sorted(f for name in INPUTS for f in read_table(spark, base, name).inputFiles()))


def kept(key: tuple, make):
    """The value stored under ``key``, made once; other keys can be made meanwhile."""
    with _guard:
        lock = _locks.setdefault(key, threading.RLock())
    with lock:
        if key not in _store:
            _store[key] = make()
        return _store[key]


def session_memo(fn):
    """Cache ``fn(spark, base, *args)`` per Spark application, landed files and arguments."""

    @functools.wraps(fn)
    def wrapper(spark, base, *args, **kwargs):
        key = (fn.__module__, fn.__qualname__, spark.sparkContext.applicationId, landed_files(spark, base), args,
               tuple(sorted(kwargs.items())))
        return kept(key, lambda: fn(spark, base, *args, **kwargs))

    return wrapper
