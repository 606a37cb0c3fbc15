"""The four jobs in order: offline, analyze, compare, predict.

offline  raw SGF files -> saved length and win-share reports (text)
analyze  game-record stream -> hourly length statistics and win shares
compare  hourly statistics beside the saved offline reports; refused when
         no offline report has been saved
predict  running forecasts of the next hour's mean length and shares

Returns one row per output with its row count. ``finish`` declares the stream ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kifu import session
from kifu.plans import corpus_jobs
from kifu.sinks import latest_run
from kifu.sources import baseline as B
from kifu.streaming.hourly import HourlyPipeline


def saved_baselines(spark: SparkSession, reports_dir: str) -> tuple[DataFrame, DataFrame]:
    """The latest saved offline reports as baselines; fails if none was saved."""
    found = []
    for name in ("length_report", "share_report"):
        run = latest_run(spark, f"{reports_dir}/{name}")
        if run is None:
            raise B.BaselineError(f"no saved offline {name.replace('_', ' ')}: run the offline job first")
        found.append(spark.read.text(run).withColumnRenamed("value", "line"))
    return B.parse_length_baseline(found[0]), B.parse_share_baseline(found[1])


def compare_with_offline(spark: SparkSession, tables_dir: str, stream: HourlyPipeline, reports_dir: str | None = None,
                         finish: bool = False) -> DataFrame:
    """Runs the offline job, then sets each hour of the stream beside the reports just saved.

    One row per hourly statistic that the reports hold: ``report`` is 'lengths' or 'shares'.
    """
    session.use_utc(spark)
    reports = reports_dir or session.fresh_work_path(spark, "reports")
    corpus_jobs.offline_reports(spark, tables_dir, reports_dir=reports)
    length_base, share_base = saved_baselines(spark, reports)

    def rows(found: DataFrame, report: str, label: str, value: str, batch: str) -> DataFrame:
        stream_value, batch_value = F.col(value).cast("double"), F.col(batch).cast("double")
        return found.select(
            "window_start", "window_end", "dataset_name", F.lit(report).alias("report"), F.col(label).alias("label"),
            stream_value.alias("stream_value"), batch_value.alias("batch_value"), F.abs(stream_value - batch_value).alias("diff"),
        )

    return rows(stream.length_comparison(length_base, finish), "lengths", "stat", "stream_value", "batch_value").unionByName(
        rows(stream.share_comparison(share_base, finish), "shares", "winner", "stream_share", "batch_share"))


def run_all_jobs(spark: SparkSession, tables_dir: str, stream: HourlyPipeline, fraction: float = 1.0,
                 seed: int = corpus_jobs.BATCH_SEED, reports_dir: str | None = None, finish: bool = False,
                 steps=("offline", "analyze", "compare", "predict")) -> DataFrame:
    session.use_utc(spark)
    reports = reports_dir or session.work_path(spark, "reports")
    outputs: list[tuple[str, str, int]] = []
    if "offline" in steps:
        found = corpus_jobs.offline_reports(spark, tables_dir, fraction, seed, reports_dir=reports)
        outputs += [
            ("offline", "length_report", found.where("report = 'lengths'").count()),
            ("offline", "share_report", found.where("report = 'shares'").count()),
        ]
    if "analyze" in steps:
        outputs += [
            ("analyze", "hourly_length_stats", stream.length_analysis(finish).count()),
            ("analyze", "hourly_win_shares", stream.win_share_analysis(finish).count()),
        ]
    if "compare" in steps:
        length_base, share_base = saved_baselines(spark, reports)
        outputs += [
            ("compare", "length_comparison", stream.length_comparison(length_base, finish).count()),
            ("compare", "share_comparison", stream.share_comparison(share_base, finish).count()),
        ]
    if "predict" in steps:
        outputs += [
            ("predict", "mean_forecast", stream.mean_forecast(finish).count()),
            ("predict", "share_forecast", stream.share_forecast(finish).count()),
        ]
    return spark.createDataFrame(outputs, "step string, output string, rows bigint")
