"""Hours that a stream still has open, read without disturbing it.

The totals of unfinished hours live in the state of the window aggregation.
Spark's state reader shows them at any moment; the stream goes on, later rows
still count, and each hour is written once when it closes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kifu.operators.stats import truncated_mean
from kifu.streaming.end_of_input import END_OF_INPUT
from kifu.streaming.hourly import HourlyPipeline

#: The totals of ``hourly_partials`` in the order in which Spark keeps them.
TOTALS = "struct<n: bigint, length_sum: bigint, length_min: bigint, length_max: bigint, black: bigint, white: bigint>"


def _hours(state: DataFrame, batch: Column) -> DataFrame:
    return state.where(F.col("key.window.start") < F.lit(END_OF_INPUT)).select(
        batch.cast("long").alias("batch_id"), F.col("key.window.start").alias("window_start"), F.col("key.window.end").alias("window_end"),
        F.col("key.dataset_name").alias("dataset_name"), F.col("value").cast(TOTALS).alias("totals"),
    )


def _watermarks(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Per finished micro-batch: the watermark that it left, from the stream's commit log."""
    commits = spark.read.text(f"{checkpoint}/commits").where(F.col("value").startswith("{"))
    return commits.select(
        F.col("_metadata.file_name").cast("long").alias("batch_id"),
        F.timestamp_millis(F.get_json_object("value", "$.nextBatchWatermarkMs").cast("long")).alias("watermark"),
    )


def open_hours(pipeline: HourlyPipeline, history: bool = False) -> DataFrame:
    """Per open hour and dataset: the statistics of the rows counted so far.

    Read after the latest micro-batch, or with ``history`` after each one whose
    state Spark still keeps (``spark.sql.streaming.minBatchesToRetain``).  All
    of them come from one reading of the state's changes: an hour's totals hold
    from the micro-batch that changed them to the next one that does.  A stream
    that has not run yet is an error.
    """
    spark, checkpoint = pipeline.spark, pipeline.path("checkpoints", "partials")
    kept = spark.read.format("state-metadata").load(checkpoint).agg(F.min("minBatchId"), F.max("maxBatchId")).first()
    last = kept[1]
    first = kept[0] if history else last
    state = spark.read.format("statestore")
    changes = _hours(state.option("batchId", first).load(checkpoint), F.lit(first))
    if first < last:
        later = spark.read.format("statestore").option("readChangeFeed", True).option("changeStartBatchId", first + 1)
        changes = changes.unionByName(_hours(later.option("changeEndBatchId", last).load(checkpoint), F.col("batch_id")))
    following = F.lead("batch_id", 1, last + 1).over(Window.partitionBy("window_start", "dataset_name").orderBy("batch_id"))
    held = changes.withColumn("_until", following - 1).where(F.col("totals").isNotNull())
    readings = held.withColumn("batch_id", F.explode(F.sequence("batch_id", "_until")))
    rows = readings.join(_watermarks(spark, checkpoint), "batch_id").where(F.col("window_end") > F.col("watermark"))
    return rows.select("batch_id", "window_start", "window_end", "dataset_name", "totals.*").select(
        "batch_id", "window_start", "window_end", "dataset_name", "n", "length_min", "length_max", truncated_mean().alias("mean"),
        "black", "white", (F.col("n") - F.col("black") - F.col("white")).alias("none"),
    )
