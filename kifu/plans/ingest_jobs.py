"""Archive jobs: links on index pages, pending and downloaded archives, zip
expansion into corpus files or straight into game records, and the ingest log.

An ingest writes the members of new archives as files into the corpus folder, where
the offline jobs find them, and adds the archives to the ingest log. Any number of
ingests may run at the same time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kifu import schema as S
from kifu import session, versions
from kifu.functions import paths as P
from kifu.operators import extract, ingest, stats
from kifu.plans import corpus_jobs
from kifu.plans.game_log_jobs import read_game_table
from kifu.sinks import write_table
from kifu.sources import archives as A
from kifu.sources import folders
from kifu.sources.tables import read_table


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    session.use_utc(spark)
    return read_table(spark, tables_dir, name)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or session.work_path(spark, "tables", name)


def archive_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.archive_links(_read(spark, tables_dir, "index_pages"))


def archive_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.archive_file_names(archive_links(spark, tables_dir))


def _pending(spark: SparkSession, tables_dir: str, log: DataFrame | None = None) -> DataFrame:
    names = archive_file_names(spark, tables_dir)
    return ingest.pending_archives(names, log if log is not None else _read(spark, tables_dir, "ingested_archives"))


def _log(spark: SparkSession, tables_dir: str, parts: dict[str, str]) -> DataFrame:
    """The ingest log of a version, or the table's before the first."""
    run = parts.get(versions.WHOLE)
    return spark.read.schema(S.INGEST_LOG).parquet(run) if run else _read(spark, tables_dir, "ingested_archives")


def pending_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pending(spark, tables_dir).select("archive_name", "links")


def pending_not_downloaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, missing = ingest.split_downloaded(_pending(spark, tables_dir), _read(spark, tables_dir, "sgf_archives"))
    return missing.select("archive_name", "url")


def invalid_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.invalid_archives(_read(spark, tables_dir, "sgf_archives"))


def archive_expand(spark: SparkSession, tables_dir: str, kgs_root: str = P.KGS_ROOT,
                   report_dir: str | None = None) -> DataFrame:
    """Member rows of every valid zip; files that are not valid zips are reported."""
    archives = _read(spark, tables_dir, "sgf_archives")
    write_table(A.invalid_archives(archives), _out(spark, report_dir, "invalid_archives"))
    return A.expand_archives(archives, kgs_root)


def _member_files(archives: DataFrame, kgs_root: str) -> DataFrame:
    """Kept members (KGS path rule) as a file table, timed by their archive's download."""
    members = A.expand_archives(archives, kgs_root, with_time=True)
    return members.where(P.kgs_rule(F.col("path")))


def archive_to_game_table(spark: SparkSession, tables_dir: str, kgs_root: str = P.KGS_ROOT,
                          out_dir: str | None = None, quarantine_dir: str | None = None) -> DataFrame:
    """Expand zips straight into game records (KGS path rule), game table by dataset."""
    parsed = _archive_games_parsed(spark, tables_dir, kgs_root, quarantine_dir)
    try:
        run = write_table(extract.games_from_parsed(parsed), _out(spark, out_dir, "archive_games"), "dataset_name")
    finally:
        parsed.unpersist()
    return read_game_table(spark, run)


def _archive_games_parsed(spark, tables_dir, kgs_root, quarantine_dir):
    archives = _read(spark, tables_dir, "sgf_archives")
    write_table(A.invalid_archives(archives), _out(spark, None, "invalid_archives"))
    files = _member_files(archives, kgs_root)
    parsed = extract.parse_files(files).persist()
    write_table(extract.rejects_from_parsed(parsed), _out(spark, quarantine_dir, "archive_quarantine"))
    return parsed


def archive_length_report(spark: SparkSession, tables_dir: str, kgs_root: str = P.KGS_ROOT) -> DataFrame:
    """Per-dataset length report straight from the zip archives."""
    files = _member_files(_read(spark, tables_dir, "sgf_archives"), kgs_root)
    return stats.length_stats(extract.extract_games(files))


def ingest_archives(spark: SparkSession, tables_dir: str, kgs_folder: str, log_dir: str,
                    archives: DataFrame | None = None) -> DataFrame:
    """Expand the new downloaded zips into files under ``kgs_folder`` and log them; returns path and archive_name of each file.

    Links come from the index pages; archives in the log are skipped. Pending archives
    without a download and fetched files that are not valid zips are reported in tables.
    ``archives`` limits a run to some of the downloads. Each archive is opened once. A
    file that lies at a member's path already stays. Runs may overlap in time and in
    their archives: the log holds the entries of all of them, each archive once.
    A valid zip without files is logged with no members.
    """
    archives = archives if archives is not None else _read(spark, tables_dir, "sgf_archives")
    logged = _log(spark, tables_dir, versions.newest(spark, log_dir)[1])
    run_time = _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
    fetched, missing = ingest.split_downloaded(_pending(spark, tables_dir, logged), archives)
    write_table(missing.select("archive_name", "url"), _out(spark, None, "archives_not_downloaded"))
    todo = archives.join(
        fetched.select("archive_name"), ingest.downloaded_name(F.col("path")) == F.col("archive_name"), "left_semi"
    )
    path = F.concat(P.drop_extension(F.col("archive_name")), F.lit("/"), F.col("member"))
    opened = folders.write_files(A.unpack_archives(todo).withColumn("path", path), kgs_folder)
    invalid = opened.where(~F.col("valid")).select("archive_name", F.col("archive_length").alias("length"))
    write_table(invalid, _out(spark, None, "invalid_archives"))
    expanded = opened.where("valid").groupBy("archive_name").agg(F.count_distinct("path").alias("members"))

    def add(parts: dict[str, str]) -> dict[str, str]:
        old = _log(spark, tables_dir, parts)
        if parts and expanded.join(old, "archive_name", "left_anti").isEmpty():
            return {}
        return {versions.WHOLE: versions.write_run(ingest.merge_ingest_log(old, expanded, F.lit(run_time)), log_dir)}

    versions.update(spark, log_dir, add)
    return opened.where("path is not null").select("path", "archive_name", "member")


def archive_ingest(spark: SparkSession, tables_dir: str, kgs_root: str = P.KGS_ROOT,
                   kgs_folder: str | None = None, log_dir: str | None = None) -> DataFrame:
    """Run an ingest and return the files it left in the corpus, with their content.

    ``kgs_folder`` is where the files are written and ``kgs_root`` the place they are known
    under. Without a folder or a log of its own, a run starts from an empty corpus and
    the given log.
    """
    kgs_folder = kgs_folder or session.fresh_work_path(spark, "corpus", "KGS")
    log_dir = log_dir or session.fresh_work_path(spark, "tables", "ingest_log")
    added = ingest_archives(spark, tables_dir, kgs_folder, log_dir)
    files = folders.read_files(spark, kgs_folder, "")
    return files.join(added, "path").select(
        "archive_name", "member", F.concat(F.lit(kgs_root), "path").alias("path"), "length", "content"
    )


def ingest_log_merge(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Run the ingest and return the merged ingest log it wrote."""
    log_dir = log_dir or session.fresh_work_path(spark, "tables", "ingest_log")
    ingest_archives(spark, tables_dir, session.fresh_work_path(spark, "corpus", "KGS"), log_dir)
    return _log(spark, tables_dir, versions.newest(spark, log_dir)[1]).select("archive_name", "members", "ingested_at")


def logged_files(spark: SparkSession, tables_dir: str, kgs_folder: str, log_dir: str) -> DataFrame:
    """Every logged archive with its members and the number of its files that lie in the corpus folder."""
    log = _log(spark, tables_dir, versions.newest(spark, log_dir)[1])
    found = folders.list_files(spark, kgs_folder).groupBy(F.substring_index("path", "/", 1).alias("folder")).agg(F.count(F.lit(1)).alias("files"))
    log = log.select("archive_name", "members", P.drop_extension(F.col("archive_name")).alias("folder"))
    return log.join(found, "folder", "left").select("archive_name", "members", F.coalesce("files", F.lit(0)).alias("files"))


def refresh_corpus(spark: SparkSession, tables_dir: str, corpus_folder: str, log_dir: str,
                   named_root: str = P.DATA_ROOT) -> DataFrame:
    """Ingest new archives into the corpus folders, then run both offline reports from the folders alone.

    ``corpus_folder`` holds the folders KGS and GoGoD, known under ``named_root``. A refresh
    without new downloads adds nothing and reports the same.
    """
    ingest_archives(spark, tables_dir, f"{corpus_folder}/KGS", log_dir)
    return corpus_jobs.offline_reports(spark, files=folders.read_files(spark, corpus_folder, named_root))
