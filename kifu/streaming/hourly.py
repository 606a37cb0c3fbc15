"""The hourly pipeline on a stream of game records.

Stage one is the only stateful step: valid game records, united with the
end-of-input control stream, get a 60 s event-time watermark and are folded
per dataset and UTC hour by Spark's window aggregation, so each hour is
written once, when the watermark passes its end.  A row whose hour has
already closed is dropped; ``late_counts`` tells how many.  Closed hours are
appended to the *partials* table with a checkpoint.

Every hourly result is a second, cheap streaming query over the partials
table: the long-format length statistics and win shares (to text sinks),
the comparisons with a saved baseline (a stream-static join), and the
forecasts (keyed running totals).  Each has its own checkpoint, so each can
stop and restart independently and none recomputes the aggregation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kifu import schema as S
from kifu import session
from kifu.functions.text import float32_text, tuple_line
from kifu.operators import compare, hourly
from kifu.streaming import end_of_input as EOI
from kifu.streaming import forecast as SF
from kifu.streaming.runner import current_watermark, exclusive, run_available, shuffle_partitions

DELAY_SECONDS = 60
# Hour folders of the text sinks, named so that they are never type-inferred.
HOUR_DIR_FORMAT = "'h'yyyyMMddHH"
TUPLE = r"^\((.*),([^,]*),([^,]*)\)$"


def folder_key(path: str, *settings: object) -> str:
    """Work-folder name of an input folder read with the given settings."""
    return hashlib.sha1(repr((path.rstrip("/"), *settings)).encode()).hexdigest()[:16]


def content_key(rows: DataFrame) -> str:
    """A short name for the rows of a small table, whatever their order."""
    n, mixed = rows.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*rows.columns))).first()
    return f"{n}-{(mixed or 0) & (2**64 - 1):016x}"


class HourlyPipeline:
    """Hourly partials and everything derived from them, for one input.

    ``games`` builds the streaming DataFrame of game records (file_name,
    dataset_name, game_length, winner, event_time) from the input; it is
    called each time a query starts.  ``delivered`` builds the same records
    as a bounded table of all that has landed, to count late rows with.  ``feed``,
    if given, runs first, to bring what has arrived to where ``games`` reads.
    All tables and checkpoints live under ``work_dir``.

    Each job processes what has arrived and leaves unfinished hours open.
    With ``finish`` it also declares the input ended: every hour is closed,
    and rows that land afterwards are late.
    """

    def __init__(self, spark: SparkSession, games: Callable[[], DataFrame], work_dir: str,
                 delivered: Callable[[], DataFrame], delay_seconds: int = DELAY_SECONDS,
                 state_partitions: int | None = None, feed: Callable[[], None] | None = None):
        self.spark = spark
        self.feed = feed
        self.games = games
        self.delivered = delivered
        self.work = work_dir.rstrip("/")
        self.delay_seconds = delay_seconds
        self.state_partitions = state_partitions

    # ---- paths
    def path(self, *parts: str) -> str:
        return "/".join([self.work, *parts])

    @property
    def control(self) -> str:
        return self.path("control")

    @property
    def partials_dir(self) -> str:
        return self.path("tables", "partials")

    # ---- stage one
    def run_partials(self, finish: bool = False) -> str:
        """Aggregate all input available now; with ``finish`` also close every open hour."""
        session.use_utc(self.spark)
        ckpt = self.path("checkpoints", "partials")
        with exclusive(ckpt):
            if self.feed:
                self.feed()
            EOI.run_to_end(self.spark, lambda: self._run_partials_once(ckpt), [self.control], S.GAMES, finish)
        return self.partials_dir

    def _run_partials_once(self, ckpt: str):
        games = EOI.with_end_of_input(self.games().select(*S.GAMES.fieldNames()), self.control)
        partials = hourly.hourly_partials(games.withWatermark("event_time", f"{self.delay_seconds} seconds"))
        with shuffle_partitions(self.spark, self.state_partitions), current_watermark(self.spark):
            writer = partials.writeStream.format("parquet").outputMode("append").option("path", self.partials_dir)
            run_available(writer, ckpt)

    def partials(self) -> DataFrame:
        """The partials table written so far (a bounded read of the sink)."""
        return self.spark.read.schema(S.HOURLY_PARTIALS).parquet(self.partials_dir)

    def late_counts(self) -> DataFrame:
        """Per dataset and closed hour with late rows: how many were dropped.

        These are the valid rows that have landed less those counted, so call it
        after a run that has read all of them.
        """
        games = self.delivered()
        landed = games.groupBy(F.window("event_time", hourly.WINDOW).alias("w"), "dataset_name").agg(
            F.count(F.lit(1)).alias("landed")
        )
        if not EOI.has_data_files(self.spark, self.control):
            last = games.agg(F.max("event_time") - F.expr(f"INTERVAL {self.delay_seconds} SECONDS")).first()[0]
            landed = landed.where(F.col("w.end") <= F.lit(last))
        landed = landed.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "dataset_name", "landed")
        counted = self.partials().select("window_start", "dataset_name", "n")
        dropped = F.col("landed") - F.coalesce("n", F.lit(0))
        return (
            landed.join(counted, ["window_start", "dataset_name"], "left").where(dropped > 0)
            .select("window_start", "window_end", "dataset_name", dropped.alias("dropped"))
        )

    # ---- stage two
    def closed_hours(self) -> DataFrame:
        return self.spark.readStream.schema(S.HOURLY_PARTIALS).parquet(self.partials_dir)

    def _run_downstream(self, name: str, df: DataFrame, fmt: str = "parquet", partition_by=None) -> str:
        out = self.path("tables", name)
        ckpt = self.path("checkpoints", name)
        with exclusive(ckpt):
            writer = df.writeStream.format(fmt).outputMode("append").option("path", out)
            if partition_by:
                writer = writer.partitionBy(partition_by)
            run_available(writer, ckpt)
        return out

    def _text_lines(self, name: str, long_rows: DataFrame, key: str, value) -> DataFrame:
        lines = long_rows.select(
            F.date_format("window_start", HOUR_DIR_FORMAT).alias("hour"),
            tuple_line(F.col("dataset_name"), F.col(key), value).alias("value"),
        )
        out = self._run_downstream(name, lines, fmt="text", partition_by="hour")
        text = self.spark.read.option("basePath", out).text(out)
        if "hour" not in text.columns:  # nothing closed yet
            text = text.withColumn("hour", F.lit(None).cast("string"))
        start = F.to_timestamp("hour", HOUR_DIR_FORMAT)
        return text.select(
            start.alias("window_start"),
            (start + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
            F.regexp_extract("value", TUPLE, 1).alias("dataset_name"),
            F.regexp_extract("value", TUPLE, 2).alias(key),
            F.regexp_extract("value", TUPLE, 3).alias("_v"),
        )

    def length_analysis(self, finish: bool = False) -> DataFrame:
        """Hourly count/max/mean/min lines in a text sink, read back as rows."""
        self.run_partials(finish)
        rows = self._text_lines("length_lines", hourly.partials_length_stats(self.closed_hours()), "stat",
                                F.col("value"))
        return rows.withColumn("value", F.col("_v").cast("long")).drop("_v")

    def win_share_analysis(self, finish: bool = False) -> DataFrame:
        """Hourly black/white/none share lines in a text sink, read back as rows."""
        self.run_partials(finish)
        rows = self._text_lines("share_lines", hourly.partials_win_shares(self.closed_hours()), "winner",
                                float32_text(F.col("share")))
        return rows.withColumn("share", F.col("_v").cast("float")).drop("_v")

    def length_comparison(self, baseline: DataFrame, finish: bool = False) -> DataFrame:
        self.run_partials(finish)
        df = compare.compare_lengths(hourly.partials_length_stats(self.closed_hours()), baseline)
        return self.spark.read.parquet(self._run_downstream(f"length_comparison-{content_key(baseline)}", df))

    def share_comparison(self, baseline: DataFrame, finish: bool = False) -> DataFrame:
        self.run_partials(finish)
        df = compare.compare_shares(hourly.partials_win_shares(self.closed_hours()), baseline)
        return self.spark.read.parquet(self._run_downstream(f"share_comparison-{content_key(baseline)}", df))

    def running_totals(self, finish: bool = False) -> DataFrame:
        """Per dataset and closed hour: running totals and the forecasts made from them.

        The forecast sink is appended as hours close (keyed streaming state).
        """
        self.run_partials(finish)
        with shuffle_partitions(self.spark, self.state_partitions):
            out = self._run_downstream("forecasts", SF.forecast_stream(self.closed_hours()))
        return self.spark.read.parquet(out)

    def mean_forecast(self, finish: bool = False) -> DataFrame:
        return self.running_totals(finish).select("dataset_name", "forecast_start", "predicted_mean")

    def share_forecast(self, finish: bool = False) -> DataFrame:
        return self.running_totals(finish).select(
            "dataset_name", "forecast_start",
            F.inline(F.array(*[
                F.struct(F.lit(o).alias("winner"), F.col(f"predicted_{o}").alias("predicted_share"))
                for o in ("black", "white", "none")
            ])),
        )
