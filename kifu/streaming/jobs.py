"""Streaming jobs over a game-log landing folder or a raw-file landing folder.

A *landing folder* receives Parquet files as records arrive (the game-log
schema, or raw file listing rows).  Every job reads it as a stream with an
explicit schema and keeps its progress in checkpoints under the shared
checkpoint folder, so a stop and restart neither loses nor repeats output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kifu import schema as S
from kifu import session
from kifu.functions import paths as P
from kifu.operators import corpus
from kifu.operators.hourly import hourly_partials
from kifu.sources import game_log as G
from kifu.streaming import end_of_input as EOI
from kifu.streaming import sources
from kifu.streaming.end_of_input import with_end_of_input
from kifu.streaming.hourly import DELAY_SECONDS, HourlyPipeline, content_key, folder_key
from kifu.streaming.intake import FileIntake, GameLogIntake
from kifu.streaming.runner import current_watermark, exclusive, run_available, shuffle_partitions


# ---- game log
def game_log_pipeline(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = 1,
                      state_partitions: int | None = None, work_dir: str | None = None) -> HourlyPipeline:
    """Hourly pipeline over delivered game records; invalid rows never reach it."""

    def games() -> DataFrame:
        return G.valid_games(sources.game_log_stream(spark, landing_dir, files_per_trigger))

    def delivered() -> DataFrame:
        return G.valid_games(spark.read.schema(S.GAME_LOG).parquet(landing_dir))

    work = work_dir or session.work_path(spark, "streams", folder_key(landing_dir))
    return HourlyPipeline(spark, games, work, delivered, state_partitions=state_partitions)


def late_rows(pipeline: HourlyPipeline) -> DataFrame:
    """Per (hour, dataset) with late rows: rows dropped and rows counted."""
    late = pipeline.late_counts()
    counted = pipeline.partials().select("window_start", "dataset_name", F.col("n").alias("counted"))
    joined = late.join(counted, ["window_start", "dataset_name"], "left")
    return joined.select(
        "window_start", "window_end", "dataset_name", "dropped",
        F.coalesce(F.col("counted"), F.lit(0)).cast("long").alias("counted"),
    ).where(F.col("dropped") > 0)


def flushed_hours(pipeline: HourlyPipeline, delivered: DataFrame, delay_seconds: int = 60) -> DataFrame:
    """Hours still open when input ended, emitted only by the end-of-input flush.

    The final watermark is the latest valid event time minus the delay; an
    hour ending after it cannot have closed before the flush.
    """
    last = G.valid_games(delivered).agg(F.max("event_time").alias("last")).first()["last"]
    if last is None:
        return pipeline.partials().limit(0).select(
            "window_start", "window_end", "dataset_name", "n", "length_min", "length_max",
            F.expr("length_sum div n").alias("mean"),
        )
    final_wm = F.lit(last) - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    return (
        pipeline.partials()
        .where(F.col("window_end") > final_wm)
        .select(
            "window_start", "window_end", "dataset_name", "n", "length_min", "length_max",
            F.expr("length_sum div n").alias("mean"),
        )
    )


def union_corpora_counts(spark: SparkSession, landing_dir: str, work_dir: str | None = None,
                         datasets=("KGS", "GoGoD"), files_per_trigger: int | None = 1,
                         state_partitions: int | None = None, finish: bool = False) -> DataFrame:
    """Hourly game counts over one stream per corpus, each with its own watermark.

    Each corpus stream gets its own end-of-input control stream and
    watermark; the united stream follows the smaller of the two (Spark's
    default multiple-watermark policy).  Unfinished hours stay open unless
    ``finish`` declares both streams ended.
    """
    session.use_utc(spark)
    work = (work_dir or session.work_path(spark, "streams", folder_key(landing_dir) + "-union")).rstrip("/")
    ckpt, out = f"{work}/checkpoints/counts", f"{work}/tables/counts"

    def build() -> DataFrame:
        parts = []
        for ds in datasets:
            s = sources.game_log_stream(spark, landing_dir, files_per_trigger)
            s = s.where((F.col("dataset_name") == ds) & F.col("game_length").isNotNull() & (F.col("game_length") >= 0))
            s = with_end_of_input(s.select(*S.GAMES.fieldNames()), f"{work}/control-{ds}")
            parts.append(s.withWatermark("event_time", f"{DELAY_SECONDS} seconds"))
        united = parts[0]
        for p in parts[1:]:
            united = united.unionByName(p)
        # The united stream's watermark is the smaller of the two; hours close by it.
        return hourly_partials(united).select("window_start", "window_end", "dataset_name", "n")

    def counts() -> DataFrame:
        return spark.read.schema("window_start timestamp, window_end timestamp, dataset_name string, n bigint").parquet(out)

    def run():
        with shuffle_partitions(spark, state_partitions), current_watermark(spark):
            run_available(build().writeStream.format("parquet").outputMode("append").option("path", out), ckpt)

    with exclusive(ckpt):
        EOI.run_to_end(spark, run, [f"{work}/control-{ds}" for ds in datasets], S.GAMES, finish)
    return counts()


def load_game_log_stream(spark: SparkSession, landing_dir: str, work_dir: str,
                         files_per_trigger: int | None = None) -> GameLogIntake:
    """Take newly delivered records into the game table, invalid ones into quarantine, from one reading."""
    intake = GameLogIntake(spark, lambda: sources.game_log_stream(spark, landing_dir, files_per_trigger), work_dir)
    intake.run()
    return intake


# ---- raw SGF files
def file_intake(spark: SparkSession, landing_dir: str, work_dir: str, sample: DataFrame | None = None,
                files_per_trigger: int | None = None, state_partitions: int | None = None, kgs_root: str | None = P.KGS_ROOT,
                gogod_root: str | None = P.GOGOD_ROOT, raw_files: bool = False) -> FileIntake:
    """Intake of newly listed SGF files: games, quarantine and an hourly account.

    ``landing_dir`` holds listing rows as Parquet files, or, with
    ``raw_files``, is a corpus folder whose '.sgf' files are read directly.
    ``sample`` (bounded, with a ``path`` column) restricts the intake to a
    sample drawn beforehand; it is applied before any parsing.
    """

    def listing() -> DataFrame:
        read = sources.corpus_file_stream if raw_files else sources.file_listing_stream
        files = read(spark, landing_dir, files_per_trigger)
        return files if sample is None else files.join(sample.select("path"), "path", "left_semi")

    return FileIntake(spark, listing, work_dir, kgs_root, gogod_root, state_partitions)


def file_pipeline(spark: SparkSession, landing_dir: str, sample: DataFrame | None = None,
                  files_per_trigger: int | None = None, state_partitions: int | None = None,
                  work_dir: str | None = None, kgs_root: str | None = P.KGS_ROOT,
                  gogod_root: str | None = P.GOGOD_ROOT, raw_files: bool = False) -> HourlyPipeline:
    """Hourly pipeline over raw SGF files; event time is the modification time.

    The files pass through ``file_intake``, whose arguments these are: each is
    read once, and unreadable ones are left in its quarantine.  A file that
    is taken in after an earlier run has closed its hour is dropped and shows
    in ``late_counts``.
    """

    if sample is not None:
        # Drawn once, before streaming: pin it so micro-batches do not redraw it.
        sample = sample.select("path").checkpoint(eager=True)
    key = folder_key(landing_dir, kgs_root, gogod_root, raw_files, sample is not None and content_key(sample))
    work = work_dir or session.work_path(spark, "streams", key)
    intake = file_intake(spark, landing_dir, work, sample, files_per_trigger, state_partitions, kgs_root, gogod_root, raw_files)
    return HourlyPipeline(spark, intake.games_stream, work, intake.games, state_partitions=state_partitions, feed=intake.run)


def stream_sample(listing: DataFrame, fraction: float, seed: int = 69,
                  kgs_root: str | None = P.KGS_ROOT, gogod_root: str | None = P.GOGOD_ROOT) -> DataFrame | None:
    """The exact-size sample of the files listed now, for a sampled file stream.

    Exact sizes need each corpus's file count, so the sample is drawn from a
    bounded listing before the stream starts.  Fraction 1 keeps every file
    and needs no sample.
    """
    from kifu.operators import sampling

    if sampling.check_fraction(fraction) == 1.0:
        return None
    return sampling.exact_sample(corpus.corpus_files(listing, kgs_root, gogod_root), fraction, seed)


__all__ = [
    "game_log_pipeline", "late_rows", "flushed_hours", "union_corpora_counts",
    "load_game_log_stream", "file_intake", "file_pipeline", "stream_sample",
]
