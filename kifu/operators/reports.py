"""Readable report lines in the project's printed format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kifu.functions.text import float32_text, pad_right, tuple_line

# Column widths of the printed comparison lines.
LENGTH_STREAM_WIDTH = 20
SHARE_STREAM_WIDTH = 25
BATCH_WIDTH = 20


def length_comparison_lines(compared: DataFrame) -> DataFrame:
    ds, stat = F.col("dataset_name"), F.col("stat")
    line = F.concat(
        F.lit("stream-1h-stat: "), pad_right(tuple_line(ds, stat, F.col("stream_value")), LENGTH_STREAM_WIDTH),
        F.lit(", batch-stat: "), pad_right(tuple_line(ds, stat, F.col("batch_value")), BATCH_WIDTH),
        F.lit(", diff: "), F.col("diff").cast("string"),
    )
    return compared.select("window_start", "dataset_name", F.lit("compare").alias("kind"), "stat", line.alias("line"))


def mean_forecast_lines(forecasts: DataFrame) -> DataFrame:
    line = F.concat(
        F.lit("Predicted "), F.col("dataset_name"), F.lit(" mean game length for the next hour: "),
        F.col("predicted_mean").cast("string"),
    )
    return forecasts.select(
        (F.col("forecast_start") - F.expr("INTERVAL 1 HOUR")).alias("window_start"),
        "dataset_name", F.lit("forecast").alias("kind"), F.lit("mean").alias("stat"), line.alias("line"),
    )


def share_comparison_lines(compared: DataFrame) -> DataFrame:
    ds, w = F.col("dataset_name"), F.col("winner")
    line = F.concat(
        F.lit("stream-1h-stat: "),
        pad_right(tuple_line(ds, w, float32_text(F.col("stream_share"))), SHARE_STREAM_WIDTH),
        F.lit(", batch-stat: "), pad_right(tuple_line(ds, w, float32_text(F.col("batch_share"))), BATCH_WIDTH),
        F.lit(", diff: "), float32_text(F.col("diff")),
    )
    return compared.select("window_start", "dataset_name", F.lit("compare").alias("kind"), "winner", line.alias("line"))


def share_forecast_lines(forecasts: DataFrame) -> DataFrame:
    line = F.concat(
        F.lit("Predicted win percentages for the next hour: "),
        tuple_line(F.col("dataset_name"), F.col("winner"), float32_text(F.col("predicted_share"))),
    )
    return forecasts.select(
        (F.col("forecast_start") - F.expr("INTERVAL 1 HOUR")).alias("window_start"),
        "dataset_name", F.lit("forecast").alias("kind"), "winner", line.alias("line"),
    )
