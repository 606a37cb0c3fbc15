"""Running streaming queries to the end of the input available now."""

from __future__ import annotations

import threading
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_LOCKS: dict[str, threading.Lock] = {}
_GUARD = threading.Lock()


@contextmanager
def exclusive(key: str):
    """One running query per checkpoint within this process."""
    with _GUARD:
        lock = _LOCKS.setdefault(key, threading.Lock())
    with lock:
        yield


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None):
    """Set the shuffle partition count for queries started inside the block.

    For a stateful query this fixes the number of state partitions when its
    checkpoint is created; later restarts keep the checkpoint's number.
    """
    if not n:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, old)


@contextmanager
def current_watermark(spark: SparkSession):
    """Make a query that starts inside the block drop late rows by its latest watermark.

    Spark otherwise filters with the watermark of the batch before, which chained
    stateful operators need; queries here hold one such operator each.
    """
    key = "spark.sql.streaming.statefulOperator.allowMultiple"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, old)


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Process everything available now (in rate-limited micro-batches), then stop."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    q = w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"streaming query failed: {q.exception()}")
    return q
