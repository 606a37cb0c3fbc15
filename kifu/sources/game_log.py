"""The game log: already-extracted game records as delivered upstream.

A delivered row is valid when it names a dataset and a non-negative game
length.  Dataset names are kept exactly as delivered (case and spaces
matter); any winner other than black or white counts as undecided.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Outcomes of a game; anything else delivered counts as undecided.
OUTCOMES = ("black", "white", "none")

GAME_COLUMNS = ("file_name", "dataset_name", "game_length", "winner", "event_time")


def is_valid() -> Column:
    return F.col("dataset_name").isNotNull() & F.col("game_length").isNotNull() & (F.col("game_length") >= 0)


def reject_reason() -> Column:
    """First reason a delivered row is invalid, or null for a valid row."""
    return (
        F.when(F.col("dataset_name").isNull(), F.lit("null_dataset"))
        .when(F.col("game_length").isNull(), F.lit("null_length"))
        .when(F.col("game_length") < 0, F.lit("negative_length"))
    )


def outcome(winner: Column) -> Column:
    """black / white as delivered; everything else, null included, is none."""
    return F.when(winner.isin("black", "white"), winner).otherwise(F.lit("none"))


def valid_games(log: DataFrame, *keep: str) -> DataFrame:
    """The game table rows of a game log: valid rows, outcomes normalised; ``keep`` names further columns."""
    return log.where(is_valid()).select(
        "file_name", "dataset_name", "game_length", outcome(F.col("winner")).alias("winner"), "event_time", *keep
    )


def latest_versions(deliveries: DataFrame) -> DataFrame:
    """One row per file name: its latest delivery.

    Deliveries received at the same time are told apart by event time, length,
    dataset and outcome, so the choice never depends on the order of rows. The
    maximum is taken in each task first, so a record sent very often costs little.
    """
    order = ("received_at", "event_time", "game_length", "dataset_name", "winner")
    latest = deliveries.groupBy("file_name").agg(F.max(F.struct(*order)).alias("latest"))
    return latest.select("file_name", *[F.col(f"latest.{c}") for c in (*GAME_COLUMNS[1:], "received_at")])


def rejected_rows(log: DataFrame) -> DataFrame:
    """Every invalid delivered row, unchanged, with the reason it is rejected."""
    return log.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull())
