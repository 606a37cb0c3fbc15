"""Hourly statistics beside the saved batch baseline.

An inner equi-join on (dataset, key): hourly rows without a baseline entry
give nothing, so an outcome the baseline never saw is never compared.  The
baseline is validated to have unique keys, so the join never multiplies
rows.  A baseline of bounded size arrives inlined and marked for broadcast
(see ``kifu.sources.baseline``); a longer one is joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_lengths(hourly_stats: DataFrame, baseline: DataFrame) -> DataFrame:
    """Hourly count/max/mean/min beside the baseline value and |difference|."""
    base = baseline.withColumnRenamed("value", "batch_value")
    return hourly_stats.join(base, ["dataset_name", "stat"], "inner").select(
        "window_start", "window_end", "dataset_name", "stat",
        F.col("value").alias("stream_value"), "batch_value",
        F.abs(F.col("value") - F.col("batch_value")).alias("diff"),
    )


def compare_shares(hourly_shares: DataFrame, baseline: DataFrame) -> DataFrame:
    """Hourly shares beside the baseline share and |difference| in float32."""
    base = baseline.withColumnRenamed("share", "batch_share")
    joined = hourly_shares.join(base, ["dataset_name", "winner"], "inner")
    stream_share = F.col("share").cast("float")
    batch_share = F.col("batch_share").cast("float")
    return joined.select(
        "window_start", "window_end", "dataset_name", "winner",
        stream_share.alias("stream_share"), batch_share.alias("batch_share"),
        F.abs(stream_share - batch_share).cast("float").alias("diff"),
    )
