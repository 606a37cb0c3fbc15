"""Streaming readers, always with an explicit schema.

Landing folders receive Parquet files as data arrives; Spark's file source
reads new files in modification-time order and records every file it has
read in the checkpoint, so each file is processed exactly once across
restarts.  ``max_files_per_trigger`` sets the micro-batch size: one file
per trigger replays arrivals file by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kifu import schema as S

# The fixed schema of Spark's binaryFile source.
BINARY_FILE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def parquet_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def game_log_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Delivered game records (the game log schema)."""
    return parquet_stream(spark, folder, S.GAME_LOG, max_files_per_trigger)


def file_listing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw files as listing rows: path, modification_time, length, content."""
    return parquet_stream(spark, folder, S.FILES, max_files_per_trigger)


def corpus_file_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New '.sgf' files appearing under a corpus root, read with their bytes."""
    reader = (
        spark.readStream.format("binaryFile").schema(BINARY_FILE)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.sgf")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(root).withColumnRenamed("modificationTime", "modification_time")
