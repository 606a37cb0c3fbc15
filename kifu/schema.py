"""Explicit schemas of the tables this library reads and writes."""

from pyspark.sql import types as T

# An already-extracted game record as delivered upstream, with arrival time.
GAME_LOG = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("dataset_name", T.StringType()),
    T.StructField("game_length", T.IntegerType()),
    T.StructField("winner", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

# The game table: one row per game record.
GAMES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("dataset_name", T.StringType()),
    T.StructField("game_length", T.IntegerType()),
    T.StructField("winner", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
])

# A listing of raw files with their bytes (SGF records or zip archives).
FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

INDEX_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

INGEST_LOG = T.StructType([
    T.StructField("archive_name", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("members", T.IntegerType()),
])

STAT_LINES = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Per dataset and event-time hour: the aggregate behind every hourly result.
HOURLY_PARTIALS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("dataset_name", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("length_sum", T.LongType()),
    T.StructField("length_min", T.LongType()),
    T.StructField("length_max", T.LongType()),
    T.StructField("black", T.LongType()),
    T.StructField("white", T.LongType()),
    T.StructField("none", T.LongType()),
])

LENGTH_STATS = T.StructType([
    T.StructField("dataset_name", T.StringType()),
    T.StructField("stat", T.StringType()),
    T.StructField("value", T.LongType()),
])

WIN_SHARES = T.StructType([
    T.StructField("dataset_name", T.StringType()),
    T.StructField("winner", T.StringType()),
    T.StructField("share", T.FloatType()),
])
