"""Batch jobs over the game log (already-extracted game records).

Every job takes the session and the folder holding the input tables, and
returns a DataFrame.  Jobs that must leave a table behind (quarantine, game
table, saved report) write it to a new run folder under the shared
checkpoint folder, or under ``out_dir`` when given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kifu import schema as S
from kifu import session, versions
from kifu.functions.text import TIME_FORMAT, tuple_line
from kifu.operators import compare, forecast, hourly, reports, stats
from kifu.sinks import write_table, write_text_report
from kifu.sources import baseline as B
from kifu.sources import game_log as G
from kifu.sources.tables import read_table

# Parts that a kept game table is dealt to; fixed for the life of a table.
GAME_PARTS = 64


def _games(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.use_utc(spark)
    return G.valid_games(read_table(spark, tables_dir, "game_log"))


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or session.work_path(spark, "tables", name)


def game_table_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid game as its tuple text line, with its epoch milliseconds."""
    g = _games(spark, tables_dir)
    line = tuple_line(
        F.col("file_name"), F.col("dataset_name"), F.col("game_length"), F.col("winner"),
        F.date_format("event_time", TIME_FORMAT),
    )
    return g.select(
        "file_name", line.alias("line"),
        F.unix_millis(F.date_trunc("second", "event_time")).alias("event_millis"),
    )


def length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.length_stats(_games(spark, tables_dir))


def win_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.win_shares(_games(spark, tables_dir))


def outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.outcome_counts(_games(spark, tables_dir))


def length_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = B.report_lines(read_table(spark, tables_dir, "stat_lines"), "lengths")
    return B.parse_length_baseline(lines)


def share_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = B.report_lines(read_table(spark, tables_dir, "stat_lines"), "shares")
    return B.parse_share_baseline(lines)


def report_text_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the length report as one sorted text file and read it back as a baseline."""
    report = stats.length_stats(_games(spark, tables_dir))
    run = write_text_report(report, _out(spark, out_dir, "length_report"), "dataset_name", "stat", "value")
    return B.parse_length_baseline(spark.read.text(run).withColumnRenamed("value", "line"))


def hourly_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly.hourly_partials(_games(spark, tables_dir))


def hourly_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly.partials_length_stats(hourly_partials(spark, tables_dir))


def hourly_win_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly.partials_win_shares(hourly_partials(spark, tables_dir))


def hourly_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly.partials_outcome_counts(hourly_partials(spark, tables_dir))


def compare_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = length_baseline(spark, tables_dir)
    return compare.compare_lengths(hourly_length_stats(spark, tables_dir), base)


def compare_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = share_baseline(spark, tables_dir)
    return compare.compare_shares(hourly_win_shares(spark, tables_dir), base)


def forecast_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.forecast_mean(hourly_partials(spark, tables_dir))


def forecast_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.forecast_shares(hourly_partials(spark, tables_dir))


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Printed lines of hourly length comparisons and mean forecasts."""
    return reports.length_comparison_lines(compare_lengths(spark, tables_dir)).unionByName(
        reports.mean_forecast_lines(forecast_mean(spark, tables_dir))
    )


def share_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Printed lines of hourly share comparisons and share forecasts."""
    return reports.share_comparison_lines(compare_shares(spark, tables_dir)).unionByName(
        reports.share_forecast_lines(forecast_shares(spark, tables_dir))
    )


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each forecast mean length and share beside what the forecast hour then brought."""
    return forecast.judged_forecasts(hourly_partials(spark, tables_dir))


def game_log_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every invalid delivered row, with its reason, to the quarantine table."""
    session.use_utc(spark)
    rejected = G.rejected_rows(read_table(spark, tables_dir, "game_log"))
    run = write_table(rejected, _out(spark, out_dir, "game_log_quarantine"))
    return spark.read.schema(rejected.schema).parquet(run)


def game_log_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  quarantine_dir: str | None = None) -> DataFrame:
    """Validate the game log, quarantine invalid rows, write the game table by dataset.

    The two outputs are two scans with complementary filters, both pushed
    to the Parquet reader; nothing is cached, so the log may be any size.
    """
    session.use_utc(spark)
    log = read_table(spark, tables_dir, "game_log")
    write_table(G.rejected_rows(log), _out(spark, quarantine_dir, "game_log_quarantine"))
    run = write_table(G.valid_games(log), _out(spark, out_dir, "games"), partition_by="dataset_name")
    return read_game_table(spark, run)


def merge_game_log(spark: SparkSession, tables_dir: str, table_dir: str | None = None,
                   quarantine_dir: str | None = None) -> DataFrame:
    """Merge deliveries into the game table, so that each record stands once, in its latest valid version.

    Runs that share ``table_dir`` continue from each other's table, also while others are
    merging into it, and merging the same deliveries again changes nothing. Without one, a
    run starts a new table. Records are dealt to parts by their file name; only the parts
    that the deliveries touch are written anew, each partitioned by dataset. Invalid rows
    go to quarantine and replace nothing.
    """
    session.use_utc(spark)
    table_dir = table_dir or session.fresh_work_path(spark, "tables", "current_games")
    log = read_table(spark, tables_dir, "game_log")
    write_table(G.rejected_rows(log), _out(spark, quarantine_dir, "game_log_quarantine"))
    part = F.pmod(F.xxhash64("file_name"), F.lit(GAME_PARTS)).cast("int")
    deliveries = G.valid_games(log, "received_at")
    touched = {str(r[0]) for r in deliveries.select(part).distinct().collect()}

    def merge(parts: dict[str, str]) -> dict[str, str]:
        if not touched:
            return {}
        rows = deliveries
        if parts.keys() & touched:
            rows = rows.unionByName(_current_games(spark, table_dir, {k: v for k, v in parts.items() if k in touched}))
        # Rebalancing gives few files a folder, and splits the large ones.
        merged = G.latest_versions(rows).withColumn("part", part).hint("rebalance", "part", "dataset_name")
        run = versions.write_run(merged, table_dir, "part", "dataset_name")
        return {k: f"{run}/part={k}" for k in touched}

    return _current_games(spark, table_dir, versions.update(spark, table_dir, merge))


def _current_games(spark: SparkSession, table_dir: str, parts: dict[str, str]) -> DataFrame:
    """The rows of the given parts of a game table."""
    if not parts:
        return spark.createDataFrame([], S.GAME_LOG)
    return read_game_table(spark, table_dir, S.GAME_LOG, list(parts.values()))


def read_game_table(spark: SparkSession, path: str, schema: StructType = S.GAMES, folders: list[str] | None = None) -> DataFrame:
    """A game table written partitioned by dataset_name, or some of its folders, read back exactly.

    Partition values are read as strings and never type-inferred, so names
    such as 'GoGoD ' keep their spaces.  A game always has a dataset name, so
    the folder that Spark makes for null holds the games whose name is empty.
    """
    table = spark.read.schema(schema).option("basePath", path).parquet(*(folders or [path]))
    return table.withColumn("dataset_name", F.coalesce("dataset_name", F.lit(""))).select(*schema.names)


def game_log_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: records, those delivered more than once, exact repeats and later re-sends.

    A record is a file name within a dataset. Equal rows are exact repeats of one
    another; a record's further different rows are re-sends.
    """
    log = read_table(spark, tables_dir, "game_log")
    rows = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("rows"))
    records = rows.groupBy("dataset_name", "file_name").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return records.groupBy("dataset_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("rows") > 1).alias("redelivered"),
        F.sum(F.col("rows") - F.col("versions")).alias("exact_repeats"),
        F.sum(F.col("versions") - 1).alias("resends"),
    )
