"""Writing results: versioned run folders and single sorted text files.

Jobs never delete earlier output.  Each run writes a new folder
``<base>/run-<UTC time>-<id>``; the newest complete run is the current
version, so a rerun replaces the previous result for every reader without
removing anything.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from kifu.functions.text import tuple_line

RUN_PREFIX = "run-"


def new_run_dir(base: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/{RUN_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def latest_run(spark: SparkSession, base: str) -> str | None:
    """Newest complete run folder under ``base`` (one with a _SUCCESS marker)."""
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()),
        reverse=True,
    )
    for name in names:
        if name.startswith(RUN_PREFIX):
            run = f"{base.rstrip('/')}/{name}"
            f2, marker = _fs(spark, f"{run}/_SUCCESS")
            if f2.exists(marker):
                return run
    return None


def write_text_report(rows: DataFrame, base: str, *cols: str) -> str:
    """One sorted text file of tuple lines '(a,b,c)' in a new run folder.

    ``rows`` must already be sorted; a single-partition coalesce keeps the
    order (the report is a handful of rows per dataset).
    """
    run = new_run_dir(base)
    from pyspark.sql import functions as F

    rows.select(tuple_line(*[F.col(c) for c in cols]).alias("value")).coalesce(1).write.text(run)
    return run


def write_table(df: DataFrame, base: str, partition_by: str | None = None) -> str:
    """Parquet table in a new run folder, optionally partitioned."""
    run = new_run_dir(base)
    writer = df.write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(run)
    return run


def print_lines(rows: DataFrame, *cols: str) -> None:
    """Print every row as a tuple line '(a,b,c)' on the console, in order, one partition at a time."""
    from pyspark.sql import functions as F

    for r in rows.select(tuple_line(*[F.col(c) for c in cols]).alias("line")).toLocalIterator():
        print(r.line)


def console_stream(stream: DataFrame, checkpoint: str, *cols: str):
    """Print every row of a stream as a tuple line as it is emitted."""
    return (
        stream.writeStream.foreachBatch(lambda batch, _: print_lines(batch, *cols)).outputMode("append")
        .option("checkpointLocation", checkpoint).start()
    )
