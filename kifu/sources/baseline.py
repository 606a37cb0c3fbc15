"""Saved batch reports read back as baselines for comparison.

A report is a set of lines ``(dataset,key,value)``.  Lines are trimmed of
white space (carriage returns included) and blank lines skipped.  A missing
or empty report, a malformed line, or a key that occurs twice fails the job:
a comparison against a wrong baseline is worse than none, and a repeated key
would multiply rows in the comparison join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kifu.session import fresh_work_path

EDGE_SPACE = r"^\s+|\s+$"
TUPLE = r"^\(([^,]*),([^,]*),([^,]*)\)$"
INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

class BaselineError(ValueError):
    """The saved baseline is missing, empty, malformed or has repeated keys."""


def _parse(lines: DataFrame, key: str, value_pattern: str, value_type: str, value_name: str) -> DataFrame:
    text = F.regexp_replace(F.col("line"), EDGE_SPACE, "")
    parsed = lines.select(text.alias("text")).where(F.col("text") != "").select(
        "text",
        F.regexp_extract("text", TUPLE, 1).alias("dataset_name"),
        F.regexp_extract("text", TUPLE, 2).alias(key),
        F.regexp_extract("text", TUPLE, 3).alias("raw"),
        F.col("text").rlike(TUPLE).alias("tuple_ok"),
    )
    ok: Column = F.col("tuple_ok") & F.col("raw").rlike(value_pattern)
    return parsed.select(
        "dataset_name", key,
        F.when(ok, F.col("raw").cast(value_type)).alias(value_name),
        ok.alias("ok"),
    )


def _validate(parsed: DataFrame, key: str, what: str) -> None:
    # One small aggregate: line count, malformed lines, repeated keys.
    per_key = parsed.groupBy("dataset_name", key).agg(
        F.count(F.lit(1)).alias("c"), F.count_if(~F.col("ok")).alias("bad")
    )
    summary = per_key.agg(
        F.coalesce(F.sum("c"), F.lit(0)).alias("lines"),
        F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"),
        F.count_if(F.col("c") > 1).alias("repeated"),
    ).first()
    if summary is None or summary["lines"] == 0:
        raise BaselineError(f"no saved {what} baseline: run the offline report first")
    if summary["bad"]:
        raise BaselineError(f"{summary['bad']} malformed line(s) in the saved {what} baseline")
    if summary["repeated"]:
        raise BaselineError(f"{summary['repeated']} repeated key(s) in the saved {what} baseline")


def _pinned(df: DataFrame) -> DataFrame:
    """The validated baseline as a table, so that every use (each micro-batch) sees the same rows.

    Its files tell Spark how large it is, and so whether to broadcast it.
    """
    path = fresh_work_path(df.sparkSession, "baselines")
    df.coalesce(1).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parse_length_baseline(lines: DataFrame) -> DataFrame:
    """Lines '(dataset,stat,integer)' -> dataset_name, stat, value BIGINT."""
    parsed = _parse(lines, "stat", INTEGER, "long", "value")
    _validate(parsed, "stat", "length")
    return _pinned(parsed.select("dataset_name", "stat", "value"))


def parse_share_baseline(lines: DataFrame) -> DataFrame:
    """Lines '(dataset,winner,float)' -> dataset_name, winner, share FLOAT."""
    parsed = _parse(lines, "winner", DECIMAL, "float", "share")
    _validate(parsed, "winner", "win-share")
    return _pinned(parsed.select("dataset_name", "winner", "share"))


def report_lines(stat_lines: DataFrame, report: str) -> DataFrame:
    """The lines of one saved report in a stat_lines table."""
    return stat_lines.where(F.col("report") == report).select("line")
