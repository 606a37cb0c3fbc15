"""Readers for the input tables, always with an explicit schema.

A *tables folder* holds one Parquet dataset per table, named
``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kifu import schema as S

SCHEMAS = {
    "game_log": S.GAME_LOG,
    "sgf_files": S.FILES,
    "sgf_archives": S.FILES,
    "index_pages": S.INDEX_PAGES,
    "ingested_archives": S.INGEST_LOG,
    "stat_lines": S.STAT_LINES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """One input table, read with its declared schema.

    A Parquet row group is read by one task. Where a table has few large ones,
    ``partitions`` deals its rows to more tasks before they are parsed.
    """
    rows = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    return rows.repartition(partitions) if partitions else rows
