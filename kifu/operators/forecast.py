"""Next-hour forecasts from running pooled totals.

After each closed hour a dataset's forecast is computed from all its games
so far, the hour just closed included: the pooled mean length (total length
div total games, never an average of hourly means) and the pooled outcome
shares.  Nothing decays.  On a bounded partials table these are cumulative
window sums per dataset ordered by hour; the partials table has one row per
dataset and hour, so each window partition stays small however many games
there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kifu.operators.stats import share
from kifu.sources.game_log import OUTCOMES

# Datasets that are forecast.
FORECAST_DATASETS = ("KGS", "GoGoD")


def running_totals(partials: DataFrame, datasets=FORECAST_DATASETS) -> DataFrame:
    """Cumulative n, length_sum and outcome counts per dataset through each hour."""
    if datasets is not None:
        partials = partials.where(F.col("dataset_name").isin(*datasets))
    w = Window.partitionBy("dataset_name").orderBy("window_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return partials.select(
        "dataset_name", "window_start", F.col("window_end").alias("forecast_start"),
        *[F.sum(c).over(w).alias(f"total_{c}") for c in ("n", "length_sum", "black", "white", "none")],
    )


def mean_forecast_from_totals(totals: DataFrame) -> DataFrame:
    return totals.select(
        "dataset_name", "forecast_start",
        F.expr("total_length_sum div total_n").alias("predicted_mean"),
    )


def share_forecast_from_totals(totals: DataFrame) -> DataFrame:
    n = F.col("total_n")
    return totals.select(
        "dataset_name", "forecast_start",
        F.inline(F.array(*[
            F.struct(F.lit(o).alias("winner"), share(F.col(f"total_{o}"), n).alias("predicted_share"))
            for o in ("black", "white", "none")
        ])),
    )


def forecast_mean(partials: DataFrame, datasets=FORECAST_DATASETS) -> DataFrame:
    """Per dataset and closed hour: predicted mean length for the next hour."""
    return mean_forecast_from_totals(running_totals(partials, datasets))


def judged_forecasts(partials: DataFrame, datasets=FORECAST_DATASETS) -> DataFrame:
    """Each forecast beside what its hour then brought; hours without games judge nothing.

    ``stat`` is 'mean', 'black', 'white' or 'none'. Both sides have one row per
    dataset and hour, so the join is small however many games there are.
    """
    def values(mean: str, total: str, prefix: str = "") -> Column:
        shares = [share(F.col(f"{prefix}{o}"), F.col(total)).cast("double") for o in OUTCOMES]
        return F.array(F.expr(f"{mean} div {total}").cast("double"), *shares)

    forecasts = running_totals(partials, datasets).select(
        "dataset_name", "forecast_start", values("total_length_sum", "total_n", "total_").alias("predicted"))
    observed = partials.select(
        "dataset_name", F.col("window_start").alias("forecast_start"), values("length_sum", "n").alias("observed"))
    stats = F.array(*[F.lit(s) for s in ("mean", *OUTCOMES)])
    return forecasts.join(observed, ["dataset_name", "forecast_start"]).select(
        "dataset_name", "forecast_start", F.inline(F.arrays_zip(stats.alias("stat"), "predicted", "observed")),
    ).toDF("dataset_name", "forecast_start", "stat", "predicted", "observed").withColumn(
        "error", F.abs(F.col("predicted") - F.col("observed")))


def forecast_shares(partials: DataFrame, datasets=FORECAST_DATASETS) -> DataFrame:
    """Per dataset and closed hour: predicted black/white/none shares."""
    return share_forecast_from_totals(running_totals(partials, datasets))
