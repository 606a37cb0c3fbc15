"""Exact-size, repeatable samples per group, drawn before any parsing.

For a group of ``n`` rows exactly ``k = floor(fraction * n)`` rows are kept
(``k`` computed in double precision, so 0.29 * 100 gives 28).  A row's rank
is a 64-bit hash of (seed, key): the same seed and rows give the same
sample whatever the listing order or partitioning, and every row of a group
is equally likely.

So each group has one last row, and a row belongs to the sample if it comes no
later by (hash, key).  That last row is found from the keys alone: the hash
range is cut into fixed buckets, a small partial aggregate counts the rows of
each, and only the bucket where the sample ends is ranked.  Everything else in
a row, such as a file's bytes, is read once, after the filter is known, and
never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The hash's top 16 bits pick the bucket: at most 65,536 buckets per group.
BUCKET_BITS = 16


def check_fraction(fraction: float) -> float:
    fraction = float(fraction)
    if not (0.0 < fraction <= 1.0):
        raise ValueError(f"fraction must be in (0, 1], got {fraction}")
    return fraction


def exact_sample(df: DataFrame, fraction: float, seed: int, by: str = "corpus", key: str = "path") -> DataFrame:
    """Keep exactly floor(fraction * n) rows of each ``by`` group.

    ``key`` must tell the rows of a group apart; ``by`` should have few values,
    since every task gets one cut-off for each.
    """
    fraction = check_fraction(fraction)
    if fraction == 1.0:
        return df
    h = F.xxhash64(F.lit(int(seed)), F.col(key))
    keys = df.select(by, h.alias("_h"), F.col(key).alias("_key")).withColumn("_b", F.shiftright("_h", 64 - BUCKET_BITS))

    counts = keys.groupBy(by, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w_all = Window.partitionBy(by)
    w_run = w_all.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_buckets = (
        counts.withColumn("_k", F.floor(F.lit(fraction) * F.sum("_c").over(w_all)))
        .withColumn("_before", F.sum("_c").over(w_run) - F.col("_c"))
        .where((F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_before") + F.col("_c")))
        .select(by, "_b", (F.col("_k") - F.col("_before")).alias("_need"))
    )
    rank = F.row_number().over(Window.partitionBy(by, "_b").orderBy("_h", "_key"))
    last_rows = keys.join(F.broadcast(last_buckets), [by, "_b"]).withColumn("_r", rank).where("_r = _need")
    last_rows = last_rows.select(by, F.struct("_h", "_key").alias("_last"))
    return df.join(F.broadcast(last_rows), by).where(F.struct(h.alias("_h"), F.col(key).alias("_key")) <= F.col("_last")).select(*df.columns)
