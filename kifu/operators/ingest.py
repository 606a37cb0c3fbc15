"""Incremental archive ingest: links on index pages, names, pending archives,
and the ingest log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kifu.functions import links as L
from kifu.functions import paths as P


def archive_links(pages: DataFrame) -> DataFrame:
    """page_id, link_no (1-based, page order), url; computed within each page row."""
    return pages.select("page_id", F.posexplode(L.page_links(F.col("html"))).alias("pos", "url")).select(
        "page_id", (F.col("pos") + 1).cast("int").alias("link_no"), "url"
    )


def archive_file_names(links: DataFrame) -> DataFrame:
    """Distinct URLs with their file name and base name."""
    urls = links.select("url").distinct()
    name = L.url_file_name(F.col("url"))
    return urls.select("url", name.alias("file_name"), P.drop_extension(name).alias("base_name"))


def pending_archives(names: DataFrame, ingest_log: DataFrame) -> DataFrame:
    """Linked file names not in the ingest log (exact match), with their link count."""
    logged = ingest_log.select(F.col("archive_name").alias("file_name")).distinct()
    return (
        names.join(logged, "file_name", "left_anti")
        .groupBy("file_name")
        .agg(F.count_distinct("url").alias("links"), F.min("url").alias("url"))
        .withColumnRenamed("file_name", "archive_name")
    )


def downloaded_name(path: Column) -> Column:
    """The archive name a downloaded file answers to: the last path segment."""
    return P.last_segment(path)


def split_downloaded(pending: DataFrame, archives: DataFrame):
    """(pending archives with a downloaded file, pending archives without one)."""
    names = archives.select(downloaded_name(F.col("path")).alias("archive_name")).distinct()
    return pending.join(names, "archive_name", "left_semi"), pending.join(names, "archive_name", "left_anti")


def merge_ingest_log(ingest_log: DataFrame, expanded: DataFrame, run_time: Column) -> DataFrame:
    """One row per archive name: earlier entries collapsed, newly expanded ones added.

    ``expanded`` has archive_name and members for the archives expanded now.
    A logged name keeps its largest non-null member count and earliest time.
    """
    old = ingest_log.groupBy("archive_name").agg(
        F.max("members").alias("members"), F.min("ingested_at").alias("ingested_at")
    )
    new = expanded.join(old.select("archive_name"), "archive_name", "left_anti").select(
        "archive_name", F.col("members").cast("int").alias("members"), run_time.alias("ingested_at")
    )
    return old.select("archive_name", F.col("members").cast("int"), "ingested_at").unionByName(new)
