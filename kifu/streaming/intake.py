"""Continuous intake: one reading decides where every arriving record goes.

Each stream has a single file sink, partitioned by what became of a record and
by dataset.  The game table and the quarantine are parts of that one table, so
Spark commits a micro-batch to both at once: after any stop and restart they
agree with each other, and nothing is read or written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kifu import schema as S
from kifu import session
from kifu.functions import paths as P
from kifu.operators import corpus, extract
from kifu.operators.hourly import WINDOW
from kifu.sources import game_log as G
from kifu.streaming import end_of_input as EOI
from kifu.streaming.runner import current_watermark, exclusive, run_available, shuffle_partitions

#: What becomes of a record.
GAME, QUARANTINED, SKIPPED = "game", "quarantined", "skipped"

FILE_FATES = (
    "path string, length bigint, corpus string, reason string, game_length int, winner string, event_time timestamp, "
    "fate string, dataset_name string"
)
RECORD_FATES = (
    "file_name string, game_length int, winner string, event_time timestamp, reason string, "
    f"delivered {S.GAME_LOG.simpleString()}, fate string, dataset_name string"
)


def file_fates(listing: DataFrame, kgs_root: str | None = P.KGS_ROOT, gogod_root: str | None = P.GOGOD_ROOT) -> DataFrame:
    """Every file under the corpus folders with its fate, and the game that it holds.

    Files that no corpus rule keeps are skipped without a look at their content;
    kept ones that are no readable record are quarantined with the reason.
    """
    path = F.col("path")
    kept = corpus.accepting_corpus(path, kgs_root, gogod_root).isNotNull()
    files = listing.withColumn("corpus", corpus.containing_corpus(path, kgs_root, gogod_root)).where(F.col("corpus").isNotNull())
    parsed = extract.parse_files(files.withColumn("_kept", kept).withColumn("content", F.when(kept, F.col("content"))), "corpus", "_kept")
    fate = F.when(~F.col("_kept"), SKIPPED).when(F.col("reason").isNotNull(), QUARANTINED).otherwise(GAME)
    return parsed.select(
        "path", "length", "corpus", F.when(F.col("_kept"), F.col("reason")).alias("reason"), "game_length", "winner", "event_time",
        fate.alias("fate"), P.dataset_label(path).alias("dataset_name"),
    )


def record_fates(log: DataFrame) -> DataFrame:
    """Every delivered game record with its fate; invalid ones also whole, as delivered."""
    rejected = F.col("reason").isNotNull()
    return log.withColumn("reason", G.reject_reason()).select(
        "file_name", "game_length", G.outcome(F.col("winner")).alias("winner"), "event_time", "reason",
        F.when(rejected, F.struct(*S.GAME_LOG.fieldNames())).alias("delivered"),
        F.when(rejected, QUARANTINED).otherwise(GAME).alias("fate"), "dataset_name",
    )


class Intake:
    """The table of records taken in from one stream, and its parts.

    ``fates`` builds the stream of records with their fates; it is called each
    time the intake runs.  Batches may be of any size, since nothing is late.
    """

    def __init__(self, spark: SparkSession, fates: Callable[[], DataFrame], schema: str, work_dir: str) -> None:
        self.spark, self.fates, self.schema = spark, fates, schema
        self.work = work_dir.rstrip("/")
        self.table_dir = f"{self.work}/tables/intake"

    def run(self) -> None:
        """Take in all that has arrived since the last run."""
        session.use_utc(self.spark)
        checkpoint = f"{self.work}/checkpoints/intake"
        with exclusive(checkpoint):
            writer = self.fates().writeStream.format("parquet").outputMode("append").partitionBy("fate", "dataset_name")
            run_available(writer.option("path", self.table_dir), checkpoint)

    def taken(self) -> DataFrame:
        """Every record taken in so far.

        Spark keeps empty and null partition values in one folder; a game always has
        a dataset name, so there the name is empty.
        """
        return self._named(self.spark.read.schema(self.schema).parquet(self.table_dir))

    def taken_stream(self) -> DataFrame:
        return self._named(self.spark.readStream.schema(self.schema).parquet(self.table_dir))

    @staticmethod
    def _named(rows: DataFrame) -> DataFrame:
        return rows.withColumn("dataset_name", F.coalesce("dataset_name", F.lit("")))


class FileIntake(Intake):
    """Raw SGF files into games, with a quarantine and an hourly account of all files."""

    def __init__(self, spark: SparkSession, listing: Callable[[], DataFrame], work_dir: str, kgs_root: str | None = P.KGS_ROOT,
                 gogod_root: str | None = P.GOGOD_ROOT, state_partitions: int | None = None) -> None:
        super().__init__(spark, lambda: file_fates(listing(), kgs_root, gogod_root), FILE_FATES, work_dir)
        self.state_partitions = state_partitions

    @staticmethod
    def _games(taken: DataFrame) -> DataFrame:
        return taken.where(F.col("fate") == GAME).withColumn("file_name", P.strip_scheme(F.col("path"))).select(*S.GAMES.names)

    def games(self) -> DataFrame:
        return self._games(self.taken())

    def games_stream(self) -> DataFrame:
        return self._games(self.taken_stream())

    def quarantine(self) -> DataFrame:
        return self.taken().where(F.col("fate") == QUARANTINED).select("path", "length", "reason")

    def hourly_account(self, finish: bool = False, delay_seconds: int = 60) -> DataFrame:
        """Per hour and corpus folder: the files taken in, and how many were skipped, quarantined or games.

        Runs the intake first.  Hours close as later files arrive; ``finish``
        declares the input ended and closes them all.
        """
        self.run()
        out, checkpoint, control = f"{self.work}/tables/account", f"{self.work}/checkpoints/account", f"{self.work}/account-control"
        columns = "event_time timestamp, corpus string, fate string"

        def count_files() -> None:
            files = EOI.with_end_of_input(self.taken_stream().select("event_time", "corpus", "fate"), control)
            hours = files.withWatermark("event_time", f"{delay_seconds} seconds").groupBy(F.window("event_time", WINDOW).alias("w"), "corpus")
            counts = hours.agg(F.count(F.lit(1)).alias("files"), *[
                F.count_if(F.col("fate") == fate).alias(name)
                for fate, name in ((SKIPPED, "skipped"), (QUARANTINED, "quarantined"), (GAME, "games"))
            ])
            rows = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *counts.columns[1:])
            with shuffle_partitions(self.spark, self.state_partitions), current_watermark(self.spark):
                run_available(rows.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)

        with exclusive(checkpoint):
            EOI.run_to_end(self.spark, count_files, [control], columns, finish)
        return self.spark.read.schema(
            "window_start timestamp, window_end timestamp, corpus string, files bigint, skipped bigint, quarantined bigint, games bigint"
        ).parquet(out)


class GameLogIntake(Intake):
    """Delivered game records into the game table and the quarantine."""

    def __init__(self, spark: SparkSession, log: Callable[[], DataFrame], work_dir: str) -> None:
        super().__init__(spark, lambda: record_fates(log()), RECORD_FATES, work_dir)

    def games(self) -> DataFrame:
        return self.taken().where(F.col("fate") == GAME).select(*S.GAMES.names)

    def quarantine(self) -> DataFrame:
        """The invalid records as delivered, with the reason."""
        return self.taken().where(F.col("fate") == QUARANTINED).select("delivered.*", "reason")
