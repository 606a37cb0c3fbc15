"""Per dataset and event-time hour: the hourly partial aggregate and its views.

Hours are UTC, half-open ``[start, start + 1 h)`` and epoch-aligned (Spark's
tumbling ``window``).  One aggregate, the *hourly partials*, carries
everything the hourly reports, comparisons and forecasts need:
``n, length_sum, length_min, length_max, black, white, none``.  The same
function serves bounded tables and streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kifu.operators.stats import share, truncated_mean

WINDOW = "1 hour"
PARTIAL_COLUMNS = (
    "window_start", "window_end", "dataset_name",
    "n", "length_sum", "length_min", "length_max", "black", "white", "none",
)


def hourly_partials(games: DataFrame, time_col: str = "event_time", window: str = WINDOW) -> DataFrame:
    """One row per non-empty (hour, dataset) with counts, length sum/min/max."""
    agg = games.groupBy(F.window(time_col, window).alias("w"), "dataset_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("game_length").cast("long")).alias("length_sum"),
        F.min("game_length").cast("long").alias("length_min"),
        F.max("game_length").cast("long").alias("length_max"),
        F.count_if(F.col("winner") == "black").alias("black"),
        F.count_if(F.col("winner") == "white").alias("white"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "dataset_name", "n", "length_sum", "length_min", "length_max", "black", "white",
        (F.col("n") - F.col("black") - F.col("white")).alias("none"),
    )


def partials_length_stats(partials: DataFrame) -> DataFrame:
    """Four rows per (hour, dataset): count, max, mean, min."""
    return partials.select(
        "window_start", "window_end", "dataset_name",
        F.inline(F.array(
            F.struct(F.lit("count").alias("stat"), F.col("n").alias("value")),
            F.struct(F.lit("max").alias("stat"), F.col("length_max").alias("value")),
            F.struct(F.lit("mean").alias("stat"), truncated_mean().alias("value")),
            F.struct(F.lit("min").alias("stat"), F.col("length_min").alias("value")),
        )),
    )


def partials_win_shares(partials: DataFrame) -> DataFrame:
    """Exactly three rows per (hour, dataset): black, white, none; zeros kept."""
    n = F.col("n")
    return partials.select(
        "window_start", "window_end", "dataset_name",
        F.inline(F.array(
            F.struct(F.lit("black").alias("winner"), share(F.col("black"), n).alias("share")),
            F.struct(F.lit("white").alias("winner"), share(F.col("white"), n).alias("share")),
            F.struct(F.lit("none").alias("winner"), share(F.col("none"), n).alias("share")),
        )),
    )


def partials_outcome_counts(partials: DataFrame) -> DataFrame:
    return partials.select("window_start", "window_end", "dataset_name", "black", "white", "none", "n")
