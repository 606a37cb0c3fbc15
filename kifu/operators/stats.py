"""Per-dataset statistics over a bounded game table.

Each report is one aggregation (partial aggregation on the map side, so a
dataset holding most rows costs one small partial per task), followed by a
reshape of a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LENGTH_STATS = ("count", "max", "mean", "min")


def length_aggregates(games: DataFrame, *keys: str) -> DataFrame:
    """count, max, min and the truncated mean of game_length per key."""
    return games.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.max("game_length").cast("long").alias("length_max"),
        F.min("game_length").cast("long").alias("length_min"),
        F.sum(F.col("game_length").cast("long")).alias("length_sum"),
    )


def truncated_mean(total: str = "length_sum", count: str = "n") -> Column:
    """Integer quotient: 201 / 2 is 100."""
    return F.expr(f"{total} div {count}")


def unpivot_length_stats(wide: DataFrame, *keys: str) -> DataFrame:
    """Four rows per key: count, max, mean, min."""
    return wide.select(
        *keys,
        F.inline(F.array(
            F.struct(F.lit("count").alias("stat"), F.col("n").cast("long").alias("value")),
            F.struct(F.lit("max").alias("stat"), F.col("length_max").alias("value")),
            F.struct(F.lit("mean").alias("stat"), truncated_mean().alias("value")),
            F.struct(F.lit("min").alias("stat"), F.col("length_min").alias("value")),
        )),
    )


def length_stats(games: DataFrame) -> DataFrame:
    """count, max, mean, min game length per dataset, sorted."""
    wide = length_aggregates(games, "dataset_name")
    return unpivot_length_stats(wide, "dataset_name").orderBy("dataset_name", "stat")


def outcome_counts(games: DataFrame) -> DataFrame:
    """Games per dataset and observed outcome, with the dataset total."""
    counts = games.groupBy("dataset_name", "winner").agg(F.count(F.lit(1)).alias("games"))
    # The grouped table has at most three rows per dataset, so the window is tiny.
    return counts.withColumn("total", F.sum("games").over(Window.partitionBy("dataset_name")))


def share(count: Column, total: Column) -> Column:
    """float32(count / total); exact for counts below 2**24."""
    return (count / total).cast("float")


def win_shares(games: DataFrame) -> DataFrame:
    """Share of each observed outcome per dataset, sorted."""
    return (
        outcome_counts(games)
        .select("dataset_name", "winner", share(F.col("games"), F.col("total")).alias("share"))
        .orderBy("dataset_name", "winner")
    )
