"""Running forecast totals kept as keyed streaming state.

The input is a stream of closed hourly partials.  Each dataset's state is
five running totals (games, length sum, black, white, none); every closed
hour adds its partial and emits the totals through that hour.  A group in
one micro-batch holds only the hours that closed in that batch, never the
games, so the Python side sees a handful of rows per key.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from kifu.operators.forecast import FORECAST_DATASETS
from kifu.operators.stats import share

TOTALS = ("n", "length_sum", "black", "white", "none")

STATE = T.StructType([T.StructField(f"total_{c}", T.LongType()) for c in TOTALS])
OUTPUT = T.StructType(
    [
        T.StructField("dataset_name", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("forecast_start", T.TimestampType()),
    ]
    + [T.StructField(f"total_{c}", T.LongType()) for c in TOTALS]
)


def _fold(key, batches, state):
    prior = list(state.get) if state.exists else [0] * len(TOTALS)
    rows = pd.concat(list(batches), ignore_index=True).sort_values("window_start", kind="stable")
    out = pd.DataFrame({
        "dataset_name": rows["dataset_name"],
        "window_start": rows["window_start"],
        "forecast_start": rows["window_end"],
    })
    for i, c in enumerate(TOTALS):
        out[f"total_{c}"] = rows[c].astype("int64").cumsum() + int(prior[i])
    state.update(tuple(int(out[f"total_{c}"].iloc[-1]) for c in TOTALS))
    yield out


def forecast_stream(partials: DataFrame, datasets=FORECAST_DATASETS) -> DataFrame:
    """Running totals with the next hour's predicted mean and outcome shares."""
    totals = running_totals_stream(partials, datasets)
    n = F.col("total_n")
    return totals.select(
        "*",
        F.expr("total_length_sum div total_n").alias("predicted_mean"),
        *[share(F.col(f"total_{o}"), n).alias(f"predicted_{o}") for o in ("black", "white", "none")],
    )


def running_totals_stream(partials: DataFrame, datasets=FORECAST_DATASETS) -> DataFrame:
    """Per dataset and closed hour: totals through that hour, kept across micro-batches."""
    if datasets is not None:
        partials = partials.where(F.col("dataset_name").isin(*datasets))
    return partials.groupBy("dataset_name").applyInPandasWithState(
        _fold, OUTPUT, STATE, "append", GroupStateTimeout.NoTimeout
    )
