"""Batch jobs over raw SGF files: listing, corpus rules, sampling, extraction,
the game table and the offline reports.

The file table has the columns of Spark's ``binaryFile`` source
(``path, modification_time, length, content``); ``read_listing`` reads it
from a tables folder and ``read_corpus_directory`` straight from a corpus
root on storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kifu import session
from kifu.functions.text import float32_text, tuple_line
from kifu.operators import corpus, extract, openings, players, sampling, stats
from kifu.plans.game_log_jobs import read_game_table
from kifu.sinks import new_run_dir, write_table, write_text_report
from kifu.sources.tables import read_table

# Default sample: 1% of each corpus; seeds of the offline and streaming jobs.
DEFAULT_FRACTION = 0.01
BATCH_SEED = 42
STREAM_SEED = 69


def read_listing(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """The raw-file table, dealt to ``partitions`` tasks if given."""
    session.use_utc(spark)
    return read_table(spark, tables_dir, "sgf_files", partitions)


def read_corpus_directory(spark: SparkSession, root: str) -> DataFrame:
    """All '.sgf' files under a root on storage, recursively, as a file table."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.sgf")
        .load(root)
        .withColumnRenamed("modificationTime", "modification_time")
    )


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or session.work_path(spark, "tables", name)


def sgf_file_scan(spark: SparkSession, tables_dir: str, roots=corpus.DEFAULT_ROOTS) -> DataFrame:
    return corpus.sgf_file_scan(read_listing(spark, tables_dir), roots)


def corpus_path_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.corpus_files(read_listing(spark, tables_dir))


def exact_sample(spark: SparkSession, tables_dir: str, fraction: float = DEFAULT_FRACTION,
                 seed: int = BATCH_SEED) -> DataFrame:
    """Repeatable exact-size sample of each corpus's kept files."""
    sampling.check_fraction(fraction)
    return sampling.exact_sample(corpus.corpus_files(read_listing(spark, tables_dir)), fraction, seed)


def sgf_extract(spark: SparkSession, tables_dir: str, out_dir: str | None = None, partitions: int | None = None) -> DataFrame:
    """Every listed file (no path rule) as a game record.

    One reading writes what was found in each file; those that can't be read stand apart
    there, under ``rejected=true``, with the reason.
    """
    parsed = extract.parse_files(read_listing(spark, tables_dir, partitions)).withColumn("rejected", F.col("reason").isNotNull())
    run = write_table(parsed, _out(spark, out_dir, "parsed_files"), "rejected")
    return extract.games_from_parsed(spark.read.schema(parsed.schema).parquet(run).where("not rejected"))


def sgf_unparsable_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.unparsable_records(read_listing(spark, tables_dir))


def kept_files(listing: DataFrame, fraction: float = 1.0, seed: int = BATCH_SEED) -> DataFrame:
    """Corpus files with their bytes, sampled per corpus before parsing."""
    sampling.check_fraction(fraction)
    kept = corpus.corpus_files(listing, keep=("path", "modification_time", "length", "content"))
    return sampling.exact_sample(kept, fraction, seed)


def parse_and_quarantine(spark: SparkSession, files: DataFrame, quarantine_dir: str | None) -> DataFrame:
    """Parse files once; write unparsable ones to the quarantine table.

    Returns the parsed rows persisted (no file bytes), so the caller's
    outputs reuse one parse.  The caller unpersists.
    """
    parsed = extract.parse_files(files).persist()
    write_table(extract.rejects_from_parsed(parsed), _out(spark, quarantine_dir, "sgf_quarantine"))
    return parsed


def corpus_to_game_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         quarantine_dir: str | None = None, partitions: int | None = None) -> DataFrame:
    """Extract every kept file into the game table, partitioned by dataset.

    ``partitions`` deals the files to so many tasks, for a listing stored in few row groups.
    """
    parsed = parse_and_quarantine(spark, kept_files(read_listing(spark, tables_dir, partitions)), quarantine_dir)
    try:
        run = write_table(extract.games_from_parsed(parsed), _out(spark, out_dir, "corpus_games"), "dataset_name")
    finally:
        parsed.unpersist()
    return read_game_table(spark, run)


def _offline_games(spark, listing, fraction, seed, quarantine_dir):
    parsed = parse_and_quarantine(spark, kept_files(listing, fraction, seed), quarantine_dir)
    return parsed, extract.games_from_parsed(parsed)


def offline_length_report(spark: SparkSession, tables_dir: str, fraction: float = 1.0, seed: int = BATCH_SEED,
                          out_dir: str | None = None, quarantine_dir: str | None = None,
                          partitions: int | None = None) -> DataFrame:
    """Offline job: raw files -> sorted per-dataset length report, saved as text."""
    parsed, games = _offline_games(spark, read_listing(spark, tables_dir, partitions), fraction, seed, quarantine_dir)
    try:
        report = stats.length_stats(games)
        run = new_run_dir(_out(spark, out_dir, "offline_length_report"))
        report.select(tuple_line(F.col("dataset_name"), F.col("stat"), F.col("value")).alias("value")) \
            .coalesce(1).write.text(run)
        result = spark.read.text(run)
    finally:
        parsed.unpersist()
    return _length_lines_to_rows(result)


def offline_win_share_report(spark: SparkSession, tables_dir: str, fraction: float = 1.0, seed: int = BATCH_SEED,
                             out_dir: str | None = None, quarantine_dir: str | None = None,
                             partitions: int | None = None) -> DataFrame:
    """Offline job: raw files -> sorted per-dataset win shares, saved as text."""
    parsed, games = _offline_games(spark, read_listing(spark, tables_dir, partitions), fraction, seed, quarantine_dir)
    try:
        report = stats.win_shares(games)
        run = new_run_dir(_out(spark, out_dir, "offline_share_report"))
        report.select(
            tuple_line(F.col("dataset_name"), F.col("winner"), float32_text(F.col("share"))).alias("value")
        ).coalesce(1).write.text(run)
        result = spark.read.text(run)
    finally:
        parsed.unpersist()
    return _share_lines_to_rows(result)


def offline_reports(spark: SparkSession, tables_dir: str | None = None, fraction: float = 1.0, seed: int = BATCH_SEED,
                    reports_dir: str | None = None, quarantine_dir: str | None = None, files: DataFrame | None = None) -> DataFrame:
    """Both offline reports from one parse of the corpus, each saved as sorted text.

    The corpus is the listing in the tables folder, dealt to all cores however few
    row groups hold it, or ``files`` where given.
    Returns report ('lengths' or 'shares'), dataset_name, label, value and share.
    """
    session.use_utc(spark)
    files = files if files is not None else read_listing(spark, tables_dir, 4 * spark.sparkContext.defaultParallelism)
    reports = (reports_dir or session.work_path(spark, "tables", "offline_reports")).rstrip("/")
    parsed, games = _offline_games(spark, files, fraction, seed, quarantine_dir)
    try:
        lengths = spark.read.text(write_text_report(
            stats.length_stats(games), f"{reports}/length_report", "dataset_name", "stat", "value"))
        shares = stats.win_shares(games).withColumn("share", float32_text(F.col("share")))
        shares = spark.read.text(write_text_report(shares, f"{reports}/share_report", "dataset_name", "winner", "share"))
    finally:
        parsed.unpersist()
    lengths = _length_lines_to_rows(lengths).select(
        F.lit("lengths").alias("report"), "dataset_name", F.col("stat").alias("label"), "value",
        F.lit(None).cast("float").alias("share"))
    shares = _share_lines_to_rows(shares).select(
        F.lit("shares").alias("report"), "dataset_name", F.col("winner").alias("label"),
        F.lit(None).cast("long").alias("value"), "share")
    return lengths.unionByName(shares).orderBy("report", "dataset_name", "label")


def player_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games, wins, losses and undecided games of every player in each dataset."""
    return players.player_records(corpus.corpus_files(read_listing(spark, tables_dir), keep=("path", "content")))


def opening_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each opening of up to ten moves was played in each dataset, and who won."""
    return openings.opening_book(corpus.corpus_files(read_listing(spark, tables_dir), keep=("path", "content")))


def duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw files whose bytes also lie under another path, with a content hash and the number of copies."""
    files = read_listing(spark, tables_dir).select("path", F.sha2("content", 256).alias("content_hash"))
    copies = files.groupBy("content_hash").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    return files.join(copies, "content_hash").select("path", "content_hash", "copies")


def _length_lines_to_rows(text: DataFrame) -> DataFrame:
    from kifu.sources import baseline as B

    return B.parse_length_baseline(text.withColumnRenamed("value", "line")).orderBy("dataset_name", "stat")


def _share_lines_to_rows(text: DataFrame) -> DataFrame:
    from kifu.sources import baseline as B

    return B.parse_share_baseline(text.withColumnRenamed("value", "line")).orderBy("dataset_name", "winner")
